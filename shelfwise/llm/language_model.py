"""Log probabilities of whole texts, by word frequencies and by a self-attention model.

Word frequencies come from all training documents.  Words common enough that
only a bounded number can be so common are looked up in a broadcast table;
the rest are joined, which spreads them over the cluster.

The model reads subword tokens.  Every subword is described by what follows it
in all training texts.  The model predicts a token's class; the classes are the
most frequent tokens, and bands of rarer ones that share their chance by
frequency.  Training is distributed: every task improves the same start values
on its share of the texts, and the results are averaged.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from shelfwise.llm import attention
from shelfwise.llm.hashing import text_slices, word_hashes
from shelfwise.llm.storage import stored

CLASSES = 1024
OWN_CLASS = 991             # tokens with a class of their own; class 0 is the end of a text
FIRST_SHARE = 16            # one text in so many gives all tasks a common start; the others follow
PROJECTED = 64              # numbers that sum up what follows a subword, before the model's are chosen
SLICE_TOKENS = 1 << 18      # texts are worked on in runs of about so many tokens
WORDS_KEPT = 200_000        # words whose subwords a task remembers
COMMON = 500_000            # at most so many words have over 1 / COMMON of all tokens
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = np.int64(-1)         # stands for the end of a text among word hashes


class Subwords:
    """Subword ids of texts; words seen lately are not encoded again."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_word = None

    def __getstate__(self):
        return {"ranks": self.ranks, "of_word": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, ids per text); lower case, white space counts as one blank."""
        if self.of_word is None:
            encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
            self.of_word = lru_cache(WORDS_KEPT)(lambda word: encoding.encode_ordinary(" " + word) if word else [])
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = lists.flatten().dictionary_encode()
        ids = list(map(self.of_word, words.dictionary.to_pylist()))
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.int32, size.sum())
        index = words.indices.to_numpy()
        count = size[index]
        at = np.repeat((np.cumsum(size) - size)[index] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        return flat[at], np.bincount(text, count, len(texts)).astype(np.int64)


def load_subwords(rank_file: str | None = None) -> Subwords:
    """``rank_file`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return Subwords({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


@dataclass
class SubwordModel:
    subwords: Subwords
    token_class: np.ndarray     # by subword id
    within: np.ndarray          # natural log of a token's chance in its class
    features: np.ndarray        # by subword id; the last row stands for a text's beginning
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        return self.token_scores(*self.subwords.encode(texts))

    def token_scores(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """As ``scores``, for texts given as subword ids."""
        inputs, targets, lengths = _sequences(self.token_class, ids, sizes)
        each = attention.log_likelihoods(self.weights, CLASSES, self.features, inputs, targets, lengths)
        text = np.arange(len(sizes))
        return (np.bincount(np.repeat(text, lengths), each, len(sizes))
                + np.bincount(np.repeat(text, sizes), self.within[ids], len(sizes))) / np.log(10)


def _sequences(kind: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(subwords, classes that follow them, lengths) of texts; each begins with an extra id and ends with class 0."""
    ends = np.cumsum(sizes)
    return np.insert(ids.astype(np.int64), ends - sizes, len(kind)), np.insert(kind[ids], ends, 0), sizes + 1


def _classes(counts: np.ndarray, words_begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class and the log of its chance within the class."""
    order = np.argsort(-counts, kind="stable")
    kind = np.empty(len(counts), np.int64)
    kind[order[:OWN_CLASS]] = np.arange(1, OWN_CLASS + 1)
    rest = order[OWN_CLASS:]
    bands = (CLASSES - OWN_CLASS - 1) // 2
    share = np.cumsum(counts[rest] + 0.1) / (counts[rest] + 0.1).sum()
    kind[rest] = OWN_CLASS + 1 + 2 * np.minimum((share * bands).astype(np.int64), bands - 1) + words_begin[rest]
    smooth = counts + 0.1
    return kind, np.log(smooth / np.bincount(kind, smooth, CLASSES)[kind])


def _id_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids end to end, ids per text) for runs of whole texts of about SLICE_TOKENS."""
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    ids, ends = column.flatten().to_numpy(), np.append(0, np.cumsum(sizes))
    row = 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_TOKENS, "right")) - 1)
        yield ids[ends[row]:ends[end]], sizes[row:end]
        row = end


def _tally(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each key occurs (key, n), where ``keys`` gives those of a batch of texts."""
    def counted(batches):
        for ids, sizes in (part for batch in batches for part in _id_slices(batch.column("ids"))):
            found, n = np.unique(keys(ids, sizes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["key", "n"])

    return texts.select("ids").mapInArrow(counted, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _features(texts: DataFrame, kind: np.ndarray) -> np.ndarray:
    """``attention.WIDTH`` numbers for each subword id, and for a text's beginning.

    They are the principal components, over all training tokens, of the square
    roots of the chances of each class to follow.  Before that, a seeded random
    projection brings the classes down to ``PROJECTED`` numbers.
    """
    def pairs(ids, sizes):
        inputs, targets, _ = _sequences(kind, ids, sizes)
        return inputs * CLASSES + targets

    axes = np.random.default_rng(5).standard_normal((CLASSES, PROJECTED)) / PROJECTED**0.5

    def projected(batches):
        for batch in batches:
            lists = batch.column("followers")
            each, starts = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy()) - lists.value_lengths().to_numpy()
            roots = np.sqrt(each.field("n").to_numpy())[:, None] * axes[each.field("kind").to_numpy()]
            sums = np.add.reduceat(roots, starts) if len(starts) else roots
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n"),
                 pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), PROJECTED).cast(pa.list_(pa.float64()))],
                ["id", "n", "sums"])

    # A subword has at most CLASSES followers, and there is one row for each subword.
    followers = F.sort_array(F.collect_list(F.struct((F.col("key") % CLASSES).alias("kind"), "n"))).alias("followers")
    rows = (_tally(texts, pairs).groupBy(F.floor(F.col("key") / CLASSES).alias("id")).agg(F.sum("n").alias("n"), followers)
            .mapInArrow(projected, "id bigint, n bigint, sums array<double>").toArrow().sort_by("id"))
    features = np.zeros((len(kind) + 1, attention.WIDTH), np.float32)
    if rows.num_rows:
        n = rows.column("n").to_numpy().astype(float)
        chances = rows.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, PROJECTED) / np.sqrt(n)[:, None]
        share = n / n.sum()
        chances = (chances - share @ chances) * (n / (n + 5))[:, None]
        spread, turned = np.linalg.eigh(chances.T @ (chances * share[:, None]))
        spread, turned = spread[::-1][:attention.WIDTH], turned[:, ::-1][:, :attention.WIDTH]
        features[rows.column("id").to_numpy()] = chances @ turned / np.sqrt(np.maximum(spread, 0) + 0.01 * spread[0] + 1e-9)
    return features


def encode_texts(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """``docs`` stored with the subword ids of each text (ids), and whether it is among the first to learn from (first)."""
    def encoded(batches):
        seen = 0
        for batch in batches:
            for row, end, _, _ in text_slices(batch.column("text"), 4 << 20):
                own = batch.slice(row, end - row)
                ids, sizes = subwords.encode(own.column("text"))
                cuts = np.append(0, np.cumsum(sizes)).astype(np.int32)
                first = (seen + np.arange(len(sizes))) % FIRST_SHARE == 0
                seen += len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids)), pa.array(first)],
                    [*own.schema.names, "ids", "first"])

    schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("first", BooleanType())])
    return stored(docs.mapInArrow(encoded, schema), "subwords")


def train_model(texts: DataFrame, subwords: Subwords) -> SubwordModel:
    """A model of all encoded ``texts``; each is learned from once, and all count in the statistics."""
    size = max(subwords.ranks.values()) + 1
    counts, begins = np.zeros(size), np.zeros(size, np.int64)
    seen = _tally(texts, lambda ids, sizes: ids).toArrow()
    counts[seen.column("key").to_numpy()] = seen.column("n").to_numpy()
    for piece, rank in subwords.ranks.items():
        begins[rank] = piece[:1] == b" "
    kind, within = _classes(counts, begins)
    frequency = np.bincount(kind, counts, CLASSES) + 1
    features = _features(texts, kind)
    weights = attention.initial(CLASSES, frequency / frequency.sum())
    for share in (F.col("first"), ~F.col("first")):
        weights = _improved(texts.where(share).select("ids"), weights, features, kind)
    return SubwordModel(subwords, kind, within, features, weights)


def _improved(texts: DataFrame, start: np.ndarray, features: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The mean of what the tasks make of ``start`` on their texts, weighted by their tokens."""
    def trained(batches):
        trainer, tokens = attention.Trainer(start, CLASSES, features, TaskContext.get().partitionId()), 0
        for ids, sizes in (part for batch in batches for part in _id_slices(batch.column("ids"))):
            sequences = _sequences(kind, ids, sizes)
            trainer.learn(*sequences)
            tokens += int(sequences[2].sum())
        if tokens:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(start)), "value": trainer.flat.astype(float) * tokens,
                                              "tokens": np.full(len(start), tokens)})

    means = (texts.mapInArrow(trained, "place bigint, value double, tokens bigint")
             .groupBy("place").agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow())
    if not means.num_rows:
        return start
    weights = np.zeros(len(start), np.float32)
    weights[means.column("place").to_numpy()] = means.column("value").to_numpy()
    return weights


def _word_counts(batches):
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text"), 1 << 20):
            words, n = np.unique(word_hashes(_LOWER[data], offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words.view(np.int64), _END)), pa.array(np.append(n, end - row))], ["word", "n"])


def _scored(common: np.ndarray, counts: np.ndarray, model: SubwordModel):
    """Sums over common words, the other words with their number, and the model's score."""
    def run(batches):
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            scores = np.concatenate([model.token_scores(*part) for part in _id_slices(batch.column("ids"))] or [np.zeros(0)])
            for row, end, data, offsets in text_slices(batch.column("text")):
                words, size = word_hashes(_LOWER[data], offsets)
                words = words.view(np.int64)
                text = np.repeat(np.arange(end - row), size)
                at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                total = np.bincount(text[known], counts[at[known]], end - row).astype(float)
                rare = np.flatnonzero(~known)
                cuts = np.append(0, np.cumsum(np.bincount(text[rare], minlength=end - row))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row_id, row_id + end - row)), batch.column("doc_id").slice(row, end - row),
                     batch.column("held_out").slice(row, end - row), pa.array(size + 1),
                     pa.array(np.bincount(text[known], minlength=end - row)), pa.array(total),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(words[rare])),
                     pa.array(scores[row:end])],
                    ["row", "doc_id", "held_out", "n_tokens", "n_common", "common_score", "rare", "score"])
                row_id += end - row
    return run


def score_texts(docs: DataFrame, held_out: Column, subwords: Subwords) -> DataFrame:
    """Scores of every whole text of ``docs`` (doc_id, text), learned where ``held_out`` is false.

    Tokens are the words in lower case and one end per text.  ``base_score``
    sums log10((c + 0.1) / (N + 0.1 (V + 1))) over them, for a token seen c
    times among N training tokens of V kinds; ``n_known`` counts those with
    c > 0.  ``score`` is the model's log10 probability.  Null texts count as
    empty: one token, the end.  A null ``held_out`` counts as held out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    docs = encode_texts(docs, subwords)
    training = docs.where("not held_out")
    counts = stored(training.select("text").mapInArrow(_word_counts, "word bigint, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    below = np.log10(tokens + 0.1 * (kinds + 1))
    common = counts.where(F.col("n") * COMMON > tokens).toArrow().sort_by("word")
    seen = common.column("n").to_numpy()
    model = train_model(training, subwords)
    rows = stored(docs.select("doc_id", "text", "held_out", "ids").mapInArrow(
        _scored(common.column("word").to_numpy(), np.log10(seen + 0.1) - below, model),
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_common bigint, common_score double, "
        "rare array<bigint>, score double"), "texts")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(below)).alias("rare_score")))
    end = counts.where(F.col("word") == int(_END)).first()
    end_score = float(np.log10((end.n if end else 0) + 0.1) - below)
    zero = F.lit(0)
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero) + (1 if end else 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + end_score).alias("base_score"), "score")
