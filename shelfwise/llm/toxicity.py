"""Toxicity scores by a counterfactually regularised logistic classifier.

A text's features are the beginnings of its words (4 to 8 bytes, lower case),
so one weight covers a word in all its endings.  The model learns which
beginnings mark toxic texts.  For each labelled sentence that names a group
of people, training swaps the name for another of its kind and penalises any
change of the score, so that the mention itself carries no weight.

Training reads a bounded sample of labelled rows; scoring reads every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import text_slices

PREFIX_BYTES = (4, 5, 6, 8)
THRESHOLD = 0.7

# Names of groups, one line for each kind; a name is swapped for others of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def packed(word: str | bytes) -> int:
    """The first eight bytes of a word as one number; shorter words end in zeros."""
    word = word.encode() if isinstance(word, str) else word
    return int.from_bytes(word[:8].ljust(8, b"\0"), "big")


_IDENTITY = np.array(sorted({packed(w) for kind in IDENTITY_TERMS for w in kind}), np.uint64)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of each word beginning; words are runs of letters.

    An identity term has one feature, its own eight bytes with the last bit
    set, whatever its beginnings are.
    """
    data = _LOWER[data]
    # In UTF-8, the capitals of Latin-1 follow byte C3 and lie 32 below their small letters.
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[capital] += 32
    inside = np.append(_LETTER[data], np.zeros(8, bool))
    begins = inside[:len(data)].copy()
    begins[1:] &= ~inside[:len(begins[1:])]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, "right") - 1
    room = offsets[text + 1] - starts
    data = np.append(data, np.zeros(8, np.uint8))
    value, alive, length = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), np.zeros(len(starts), np.int64)
    for k in range(8):
        alive &= inside[starts + k] & (k < room)
        value = (value << np.uint64(8)) | np.where(alive, data[starts + k], 0).astype(np.uint64)
        length += alive
    at = np.minimum(np.searchsorted(_IDENTITY, value), len(_IDENTITY) - 1)
    named = _IDENTITY[at] == value
    texts, features = [text[named]], [value[named] | np.uint64(1)]
    for n in PREFIX_BYTES:
        long = (length >= n) & ~named
        cut = np.uint64(8 * (8 - n))
        texts.append(text[long])
        features.append(((value[long] >> cut) << cut) ^ np.uint64(n << 1 if n < 8 else 0))
    return np.concatenate(texts), np.concatenate(features)


class FeatureIndex:
    """Finds the few known features among very many: a bit table first, then binary search."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self._slot(self.features)] = True

    @staticmethod
    def _slot(features: np.ndarray) -> np.ndarray:
        return (features * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def present(self, texts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, index of a known feature)."""
        maybe = np.flatnonzero(self.bits[self._slot(features)])
        if not len(maybe) or not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, features[maybe]), len(self.features) - 1)
        known = self.features[at] == features[maybe]
        pairs = np.unique(texts[maybe][known] * len(self.features) + at[known])
        return pairs // len(self.features), pairs % len(self.features)


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray, index: FeatureIndex) -> np.ndarray:
        texts, found = index.present(*text_features(data, offsets))
        total = np.bincount(texts, self.weights[found], minlength=len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _counted(batches):
    """Per batch, the texts of each label that have a feature."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for row, end, data, offsets in text_slices(batch.column("text")):
            texts, features = text_features(data, offsets)
            order = np.lexsort((texts, features))
            texts, features = texts[order], features[order]
            new = np.append(True, (features[1:] != features[:-1]) | (texts[1:] != texts[:-1]))[:len(features)]
            texts, features = texts[new], features[new]
            values, first = np.unique(features, return_index=True)
            if len(values):
                label = toxic[row:end][texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(np.add.reduceat(label, first)),
                     pa.array(np.add.reduceat(1 - label, first))], ["feature", "toxic", "clean"])


def _present(index: FeatureIndex):
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                texts, found = index.present(*text_features(data, offsets))
                cuts = np.searchsorted(texts, np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(row, end - row),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(found.astype(np.int32)))],
                    ["toxic", "found"])
    return run


def _swapped(x: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows of x with an identity term, the same rows with the next term of its kind instead)."""
    column = {int(f): k for k, f in enumerate(features)}
    before, after = [np.zeros((0, x.shape[1]), x.dtype)], [np.zeros((0, x.shape[1]), x.dtype)]
    for kind in IDENTITY_TERMS:
        for term, other in zip(kind, kind[1:] + kind[:1], strict=True):
            a, b = column[packed(term) | 1], column[packed(other) | 1]
            rows = x[x[:, a] > 0]
            swap = rows.copy()
            swap[:, a], swap[:, b] = 0, 1
            before.append(rows)
            after.append(swap)
    return np.concatenate(before), np.concatenate(after)


def fit(x: np.ndarray, y: np.ndarray, features: np.ndarray, fairness: float = 10.0,
        decay: float = 1e-4, steps: int = 600) -> ToxicityModel:
    """Logistic regression that also keeps the score when an identity term is swapped."""
    before, after = _swapped(x, features)
    gap = after - before
    w, bias = np.zeros(x.shape[1], np.float32), np.float32(np.log((y.sum() + 1) / ((1 - y).sum() + 1)))
    balance = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
    m, v = np.zeros(len(w) + 1, np.float32), np.zeros(len(w) + 1, np.float32)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(x @ w + bias))) - y) * balance
        slope = np.append(x.T @ error + decay * w, error.sum())
        if len(gap):
            slope[:-1] += fairness * 2 * (gap.T @ (gap @ w)) / len(gap)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1].astype(np.float32), bias - np.float32(move[-1])
    return ToxicityModel(features, w.astype(np.float64), float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, max_features: int = 512) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic) from the texts of ``docs``.

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id.  An id with several labels counts as toxic if one of them says
    so; null labels and ids are left out.  Without toxic or without clean
    examples, every score is the share of toxic examples.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sizes = dict(rows.groupBy("toxic").count().collect())
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    identity = _IDENTITY | np.uint64(1)
    if not n1 or not n0:
        share = (n1 + 1) / (n1 + n0 + 2)
        return ToxicityModel(np.sort(identity), np.zeros(len(identity)), float(np.log(share / (1 - share))))
    counts = (rows.mapInArrow(_counted, "feature bigint, toxic bigint, clean bigint")
              .groupBy("feature").agg(F.sum("toxic").alias("k1"), F.sum("clean").alias("k0")))
    # Twice the log-likelihood gain of a feature's own rate over the common one.
    part = lambda k, n: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / n / ((F.col("k1") + F.col("k0")) / (n1 + n0)))).otherwise(0.0)
    found = (counts.where(F.col("k1") * n0 > F.col("k0") * n1).withColumn("gain", 2 * (part("k1", float(n1)) + part("k0", float(n0))))
             .where("gain > 20").orderBy(F.desc("gain"), "feature").limit(max_features).collect())
    learned = np.array([r.feature for r in found], np.int64).view(np.uint64)
    index = FeatureIndex(np.union1d(learned, identity))
    sample = rows.mapInArrow(_present(index), "toxic int, found array<int>").toArrow()
    y = sample.column("toxic").to_numpy().astype(np.float32)
    x = np.zeros((len(y), len(index.features)), np.float32)
    lists = sample.column("found").combine_chunks()
    x[np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    return fit(x, y, index.features)


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; null counts as the empty text."""
    index = FeatureIndex(model.features)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [model.scores(data, offsets, index)
                 for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string(), from_pandas=True))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(column, score(F.col("text")))
