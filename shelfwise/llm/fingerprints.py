"""Short document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; the hash picks a bin and competes for
the smallest value there.  Empty bins copy the first filled bin in a fixed
random order of their own (optimal densification, Shrivastava 2017).  Only
the low four bits of each bin are kept, two bins to a byte, and the share of
bins that agree by chance is taken out of the estimate.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import mix, shingle_hashes, text_slices, word_hashes

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
_DONORS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_TURN = np.argsort(_DONORS, axis=1).astype(np.int16)
_NONE = np.uint64(2**64 - 1)


def _densified(bins: np.ndarray) -> np.ndarray:
    """``bins`` with each empty one (``_NONE``) filled from its first filled donor."""
    filled = bins != _NONE
    out = bins.copy()
    row, at = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for turn in range(12):
        donor = _DONORS[at, turn]
        found = filled[row, donor]
        out[row[found], at[found]] = bins[row[found], donor[found]]
        row, at = row[~found], at[~found]
    # Texts with few filled bins are left: look among those bins only.
    for text, begin, end in zip(*_groups(row), strict=True):
        donors = np.flatnonzero(filled[text])
        empty = at[begin:end]
        out[text, empty] = bins[text, donors[_TURN[np.ix_(empty, donors)].argmin(axis=1)]]
    return out


def _groups(row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    value, begin = np.unique(row, return_index=True)
    return value, begin, np.searchsorted(row, value, "right")


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of packed bytes per text; texts without words have all zeros."""
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        shingles, runs = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        bins = np.full(len(runs) * BINS, _NONE)
        own = np.repeat(np.arange(len(runs)), runs) * BINS + (shingles >> np.uint64(55)).astype(np.int64)
        np.minimum.at(bins, own, shingles & np.uint64((1 << 55) - 1))
        low = (mix(_densified(bins.reshape(-1, BINS))) & np.uint64(15)).astype(np.uint8)
        low[runs == 0] = 0
        out.append(low[:, ::2] << 4 | low[:, 1::2])
    return np.concatenate(out) if out else np.zeros((0, BINS // 2), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles for each pair of fingerprints, 0 to 1."""
    apart = a ^ b
    same = ((apart & 15) == 0).sum(axis=1) + ((apart >> 4) == 0).sum(axis=1)
    chance = 2.0**-BITS
    return np.clip((same / BINS - chance) / (1 - chance), 0, 1)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_descending_runs(docs: DataFrame, runs: int) -> DataFrame:
    """doc_id, text, run, guest: rows by descending doc_id in each run, then the row that follows the run.

    Runs are ranges of ids, cut at sampled quantiles, and never split between
    tasks.  The row after the last is the first.  Rows with equal ids follow
    each other by their text's hash; null ids come last.
    """
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("place"))
    cuts = np.unique(keyed.stat.approxQuantile("place", [k / runs for k in range(1, runs)], 0.25 / runs) if runs > 1 else [])
    run_of = lambda places: len(cuts) - np.searchsorted(cuts, np.asarray(places, float), "left")
    own = F.pandas_udf(lambda places: pd.Series(run_of(places)), "int", F.PandasUDFType.SCALAR)
    # One row per run: its first id.  That row also closes the run before.
    first = dict(keyed.select("place").groupBy(own("place").alias("run")).agg(F.max("place")).collect())
    order = sorted(first)
    closes = {first[after]: before for before, after in zip(order, order[1:] + order[:1], strict=True)}

    def runs_of(places):
        at = run_of(places)
        return pd.Series([[int(r), closes[p]] if p in closes else [int(r)] for r, p in zip(at, places, strict=True)], dtype=object)

    both = F.pandas_udf(runs_of, "array<int>", F.PandasUDFType.SCALAR)
    placed = keyed.withColumn("runs", both("place")).select("*", F.posexplode("runs").alias("guest", "run")).drop("runs")
    return (placed.repartition("run").sortWithinPartitions("run", "guest", F.desc("place"), F.xxhash64("text"), "text")
            .select("doc_id", "text", "run", "guest"))


def _compared(batches):
    waiting = None
    for batch in batches:
        for at in range(0, len(batch), 512):
            rows = batch.slice(at, 512).to_pylist()
            rows = [waiting, *rows] if waiting else rows
            waiting = rows[-1] if not rows[-1]["guest"] else None
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a["guest"]]
            if pairs:
                yield _table(pairs)


def _table(pairs: list[tuple[dict, dict]]) -> pa.RecordBatch:
    texts = [a["text"] or "" for a, _ in pairs]
    following = [b["text"] or "" for _, b in pairs]
    changed = [edited(a, b) for a, b in zip(texts, following, strict=True)]
    own, new = fingerprints([*texts, following[-1]]), fingerprints(changed)
    # Each text is followed by the next one's, but for the last of a run.
    after = np.append(own[1:-1], own[-1:], axis=0)
    for k in range(len(pairs) - 1):
        if pairs[k][1] is not pairs[k + 1][0]:
            after[k] = fingerprints([following[k]])[0]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([a["doc_id"] for a, _ in pairs], pa.int64()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": [f.tobytes().hex() for f in own[:-1]],
        "edited_fingerprint": [f.tobytes().hex() for f in new],
        "near_edited": likeness(own[:-1], new), "near_next": likeness(own[:-1], after)})


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    The edited form ends in the beginning of the next document by descending
    doc_id (``edited``); the first document follows the last.  Null counts as
    the empty text.  ``near_next`` compares with that next document.
    """
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_descending_runs(docs, runs).mapInArrow(
        _compared, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")
