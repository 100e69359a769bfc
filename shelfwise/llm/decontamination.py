"""Benchmark passages in documents, also paraphrased, by latent semantic retrieval.

Documents are cut into overlapping passages.  A randomised singular value
decomposition of the passages' TF-IDF matrix, summed over all documents, gives
a small latent space.  Each item is then compared with passages of about its own
length, so that a short one doesn't drown in other words.  Passages whose cosine
with an item is high there are candidates.  A candidate counts if its longest common subsequence
with the item covers most of the item's words and, where the benchmark has an
``answer`` column, also half of the answer.

A text's known words are placed in the latent space once.  Running sums of
their vectors then give the vector of any passage as a difference.

Terms are the benchmark's own telling words, so the matrix has a bounded
width; its rows are never stored.  Benchmarks larger than ``BLOCK_ITEMS`` are
searched in blocks.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import text_slices, word_hashes

PASSAGE_WORDS = 64      # a passage starts every so many words and is twice as long
SHORT_HOPS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)     # the same for items of up to twice as many words; three times as long
RANK = 64               # dimensions of the latent space
COSINE = 0.5
COVERED = 0.7           # share of an item's words that a passage repeats in order
ANSWER_COVERED = 0.5
BLOCK_ITEMS = 20_000
COMMON_SHARE, COMMON = 0.01, 20     # terms in more passages than this share and number don't tell items apart


def hashed_words(texts) -> list[np.ndarray]:
    """The word hashes of each text."""
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string(), from_pandas=True)):
        words, counts = word_hashes(data, offsets)
        out += np.split(words, np.cumsum(counts)[:-1])
    return out


class TermIndex:
    """Positions of known words among very many: a bit table first, then binary search."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self.terms >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places of known words in ``words``, their terms' positions)."""
        maybe = np.flatnonzero(self.bits[words >> np.uint64(44)])
        if not len(maybe) or not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, words[maybe]), len(self.terms) - 1)
        known = self.terms[at] == words[maybe]
        return maybe[known], at[known]


def passage_terms(words: np.ndarray, counts: np.ndarray, index: TermIndex, hop: int = PASSAGE_WORDS, hops: int = 2
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(passage, term, frequency) triples by passage, and each text's first passage number.

    Passage p of a text covers its words from ``hop`` p up to ``hop`` (p + ``hops``).
    """
    first = np.append(0, np.cumsum(-(-counts // hop)))
    place, term = index.find(words)
    last = np.cumsum(counts)
    text = np.searchsorted(last, place, "right")
    own = first[text] + (place - (last - counts)[text]) // hop
    inside = [own - back >= first[text] for back in range(hops)]
    keys = np.concatenate([(own[i] - back) * len(index.terms) + term[i] for back, i in enumerate(inside)])
    keys, times = np.unique(keys, return_counts=True)
    return keys // max(len(index.terms), 1), keys % max(len(index.terms), 1), times, first


class Sequence:
    """A list of words whose longest common subsequence with others is asked for often."""

    def __init__(self, words: list[int]):
        self.size = len(words)
        self.places: dict[int, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def covered(self, words: list[int], least: float = 0.0) -> float:
        """The share of this list's words in the longest common subsequence; 0 if it can't reach ``least``."""
        hits = list(filter(None, map(self.places.get, words)))
        present = functools.reduce(operator.or_, hits, 0).bit_count()
        if not present or present < least * self.size:
            return 0.0
        row = full = (1 << self.size) - 1
        for hit in hits:
            hit &= row
            row = ((row + hit) | (row - hit)) & full
        return (self.size - row.bit_count()) / self.size


@dataclass
class LatentSpace:
    index: TermIndex
    weight: np.ndarray      # inverse passage frequency of each term
    axes: np.ndarray        # terms x dimensions

    def vectors(self, term: np.ndarray) -> np.ndarray:
        """The weighted place of each term."""
        return self.weight[term][:, None] * self.axes[term]


def _slices(batches):
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            yield batch, row, end, *word_hashes(data, offsets)


def _frequencies(index: TermIndex):
    def run(batches):
        seen, passages = np.zeros(len(index.terms), np.int64), 0
        for _, _, _, words, counts in _slices(batches):
            _, term, _, first = passage_terms(words, counts, index)
            seen += np.bincount(term, minlength=len(seen))
            passages += int(first[-1])
        at = np.flatnonzero(seen)
        yield record_batch(term=np.append(at, -1), n=np.append(seen[at], passages))
    return run


def record_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _range_sketch(index: TermIndex, weight: np.ndarray, test: np.ndarray):
    """Each task's part of A'A times ``test``, for the TF-IDF matrix A of its passages."""
    def run(batches):
        total = np.zeros(test.shape)
        for _, _, _, words, counts in _slices(batches):
            passage, term, times, _ = passage_terms(words, counts, index)
            if not len(passage):
                continue
            value = ((1 + np.log(times)) * weight[term])[:, None]
            new = np.append(True, passage[1:] != passage[:-1])
            rows = np.add.reduceat(value * test[term], np.flatnonzero(new))
            spread = value * rows[np.cumsum(new) - 1]
            order = np.argsort(term, kind="stable")
            cut = np.flatnonzero(np.append(True, term[order][1:] != term[order][:-1]))
            total[term[order][cut]] += np.add.reduceat(spread[order], cut)
        at = np.flatnonzero(total.any(axis=1))
        yield record_batch(term=at, **{f"d{k}": total[at, k] for k in range(total.shape[1])})
    return run


def latent_space(texts: DataFrame, items: list[np.ndarray], rank: int = RANK) -> LatentSpace | None:
    """The leading right singular space of the texts' TF-IDF passages, over the items' telling words; None if no text has any."""
    candidates = TermIndex(np.concatenate(items))
    seen = {r.term: r.n for r in texts.mapInArrow(_frequencies(candidates), "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    passages = seen.pop(-1, 0)
    often = np.zeros(len(candidates.terms))
    often[list(seen)] = list(seen.values())
    # Words that no text has can't be found, and would only blur an item.
    telling = (often > 0) & (often <= max(COMMON_SHARE * passages, COMMON))
    for words in items:     # an item without telling words keeps its rarest
        at = np.searchsorted(candidates.terms, np.unique(words))
        at = at[often[at] > 0]
        if telling[at].sum() < 8:
            telling[at[np.argsort(often[at], kind="stable")[:8]]] = True
    if not telling.any():
        return None
    index = TermIndex(candidates.terms[telling])
    weight = np.log((passages + 1) / (often[telling] + 1)) + 1

    rank = min(rank, len(index.terms))
    test = np.random.default_rng(5).standard_normal((len(index.terms), rank))
    names = [f"d{k}" for k in range(rank)]
    schema = ", ".join(["term bigint", *[f"{n} double" for n in names]])
    parts = (texts.mapInArrow(_range_sketch(index, weight, test), schema)
             .groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    product = np.zeros((len(index.terms), rank))
    product[parts["term"].to_numpy(np.int64)] = parts[names].to_numpy()
    # The items themselves belong to the matrix, so that every item has a place.
    for words in items:
        place, term = index.find(np.unique(words))
        value = weight[term]
        product[term] += value[:, None] * (value @ test[term])
    # A Nyström step turns the single pass into singular directions, largest first.
    core = test.T @ product
    values, turn = np.linalg.eigh((core + core.T) / 2)
    keep = values > values.max(initial=0) * 1e-10
    left, _, _ = np.linalg.svd(product @ (turn[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return LatentSpace(index, weight, left)


def _by_length(sizes: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(hop, hops, items) for each length of passages; a passage of its length holds every short item whole."""
    kind = np.searchsorted(2 * np.array(SHORT_HOPS), sizes)
    return [(*((SHORT_HOPS[k], 3) if k < len(SHORT_HOPS) else (PASSAGE_WORDS, 2)), np.flatnonzero(kind == k))
            for k in np.unique(kind)]


def _matches(space: LatentSpace, ids: np.ndarray, items: list[np.ndarray], answers: list[np.ndarray]):
    sequences, answer_sequences = [Sequence(w.tolist()) for w in items], [Sequence(w.tolist()) for w in answers]
    item_vectors = np.stack([space.vectors(space.index.find(words)[1]).sum(0) for words in items])
    length = np.linalg.norm(item_vectors, axis=1)
    item_vectors = (item_vectors / np.maximum(length, 1e-12)[:, None]).astype(np.float32)
    groups = [(hop, hops, own[length[own] > 0]) for hop, hops, own in _by_length(np.array([len(w) for w in items]))]

    def run(batches):
        for batch, row, end, words, counts in _slices(batches):
            begin = np.cumsum(counts) - counts
            place, term = space.index.find(words)
            if not len(place):
                continue
            sums = np.concatenate([np.zeros((1, space.axes.shape[1])), np.cumsum(space.vectors(term), axis=0)])
            known = np.searchsorted(place, np.arange(len(words) + 1))
            best: dict[tuple[int, int], float] = {}
            for hop, hops, own in groups:
                text = np.repeat(np.arange(len(counts)), -(-counts // hop))
                first = np.searchsorted(text, np.arange(len(counts)))
                start = begin[text] + (np.arange(len(text)) - first[text]) * hop
                low, high = known[start], known[np.minimum(start + hops * hop, (begin + counts)[text])]
                some = np.flatnonzero(high > low)
                vectors = (sums[high[some]] - sums[low[some]]).astype(np.float32)
                near = vectors @ item_vectors[own].T >= COSINE * np.linalg.norm(vectors, axis=1)[:, None]
                for p, i in zip(*np.nonzero(near), strict=True):
                    i, at = int(own[i]), some[p]
                    in_text = int(text[at])
                    # A changed item may reach beyond the passage on both sides.
                    more = sequences[i].size - (PASSAGE_WORDS if hop == PASSAGE_WORDS else 0)
                    stretch = words[max(begin[in_text], start[at] - more):
                                    min(begin[in_text] + counts[in_text], start[at] + hops * hop + more)].tolist()
                    covered = sequences[i].covered(stretch, COVERED)
                    if covered >= COVERED and (not answer_sequences[i].size
                                               or answer_sequences[i].covered(stretch) >= ANSWER_COVERED):
                        best[in_text, i] = max(best.get((in_text, i), 0.0), covered)
            if best:
                texts, found = np.array(list(best)).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, end - row).take(pa.array(texts)), pa.array(ids[found]),
                     pa.array(list(best.values()))], ["row", "item", "covered"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, row: str = "doc_id") -> DataFrame:
    """(row, item, covered) for each document that repeats a benchmark item.

    ``row`` names the column of ``docs`` that identifies its rows; ``item`` is
    the benchmark's item_id.  An item whose ``answer`` is null or empty, or that
    has none, is judged by its own words alone.  Null and empty texts match nothing, on either
    side.  Without items or documents there are no matches.
    """
    texts = docs.select(F.col(row).alias("row"), "text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("item_id is not null and text rlike '[^ \\t\\n\\r\\f\\x0B]'")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    schema = f"row {dict(texts.dtypes)['row']}, item {dict(items.dtypes)['item_id']}, covered double"
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if part.empty:
            continue
        words = hashed_words(part["text"])
        answers = hashed_words(part["answer"].astype(object))
        space = latent_space(texts, words)
        if space is None:
            continue
        found.append(texts.mapInArrow(_matches(space, part["item_id"].to_numpy(), words, answers), schema))
    return functools.reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)
