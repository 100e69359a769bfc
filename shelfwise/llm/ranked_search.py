"""Ranked search of documents by the terms of many short texts.

The index is a grid with a row for each term and a column for each document;
a cell holds the term's impact in that document.  The grid is kept as a
compressed quadtree: a node stands for a square of cells, and keeps the
largest impact inside and which of its four quarters hold anything.

A search follows the rows of all its terms down the tree at once.  For a range
of documents, the terms' nodes bound the score that any document of the range
can reach, so the most promising ranges are opened first, and a range is
dropped once enough documents score higher than its bound.

Documents are indexed in blocks of bounded size where Spark reads them, so
nothing is shuffled; a search keeps each task's best results only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.hashing import mix, text_slices
from shelfwise.llm.storage import stored

# Terms are runs of ASCII letters and digits and of all other non-ASCII
# characters; in UTF-8 the latter are the bytes from 0x80 on.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[48:58] = _IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True
_VALUE = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

# Text that one block of the index covers, and terms of the searches that are answered together.
BLOCK_BYTES, SEARCH_TERMS = 1 << 22, 1 << 20
# Cells, terms times documents, that are searched at a time within a block.
SEARCH_CELLS = 1 << 20
# Ranges that each search opens first; every further round opens twice as many.
OPENED = 32


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each term of texts that lie end to end, and each text's number of terms."""
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    # Each byte is weighted by its place in the term.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    weighted = np.where(inside, _VALUE[_LOWER[data]], np.uint64(0)) * powers[place]
    return mix(np.add.reduceat(weighted, starts)), counts


@dataclass
class Grid:
    """A quadtree over a square grid of impacts; see the module's text."""

    quarters: list[np.ndarray]
    maxima: list[np.ndarray]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Grid:
        """The tree of the given cells, all different."""
        size = int(max(rows.max(), columns.max())) + 1
        levels = max(1, (size - 1).bit_length())
        code = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        quarters, maxima = [], [best]
        for _ in range(levels):
            above = code >> np.uint64(2)
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            filled = np.zeros((len(first), 4), bool)
            filled[np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code)))), (code & np.uint64(3)).astype(int)] = True
            quarters.append(filled)
            code, best = above[first], np.maximum.reduceat(best, first)
            maxima.append(best)
        return cls(quarters[::-1], maxima[::-1])

    def pack(self) -> tuple[bytes, bytes]:
        """One bit for each quarter of each node, and the maxima as what they fall below their parent's.

        Most of these are 0, so both compress well, the numbers byte by byte.
        """
        bits = np.packbits(np.concatenate([q.ravel() for q in self.quarters]))
        falls = [self.maxima[0]] + [np.repeat(up, q.sum(1)) - low
                                    for up, low, q in zip(self.maxima, self.maxima[1:], self.quarters)]
        falls = np.concatenate(falls).astype(np.int32).view(np.uint8).reshape(-1, 4)
        return zstandard.compress(bits.tobytes(), 1), zstandard.compress(falls.T.tobytes(), 1)

    @classmethod
    def unpack(cls, bits: bytes, falls: bytes) -> Grid:
        flags = np.unpackbits(np.frombuffer(zstandard.decompress(bits), np.uint8)).view(bool)
        falls = np.frombuffer(zstandard.decompress(falls), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
        quarters, maxima, at, seen = [], [falls[:1].astype(np.int64)], 0, 1
        while seen < len(falls):
            q = flags[at:at + 4 * len(maxima[-1])].reshape(-1, 4)
            at += q.size
            below = int(q.sum())
            maxima.append(np.repeat(maxima[-1], q.sum(1)) - falls[seen:seen + below])
            quarters.append(q)
            seen += below
        return cls(quarters, maxima)


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 32 bits of x, each followed by a gap of one."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def best_columns(grid: Grid, rows: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int,
                 least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, column, score) of every column that may be among a search's ``k`` best.

    Search i has the grid rows ``rows[bounds[i]:bounds[i + 1]]`` and their
    ``weights``; a column's score is the weighted sum of its impacts.  Columns
    scoring below ``least`` of their search, or below its k-th best, may be
    missing, and equal ones are not.
    """
    levels = len(grid.quarters)
    child = [np.cumsum(q.ravel()) - 1 for q in grid.quarters]
    threshold = least.copy()
    # The open ranges of all searches; a range's live terms are the stretch ``start``:``start + size`` of ``term``, ``node``.
    search = np.flatnonzero(np.diff(bounds) > 0)
    size = np.diff(bounds)[search]
    root = np.zeros(len(rows), np.int64)
    pools = {0: (search, np.zeros(len(search), np.int64), _sums(weights * grid.maxima[0][0], size), size,
                 np.arange(len(rows)), root)}
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    best = np.zeros((len(threshold), k), np.int64)
    wanted = OPENED
    while pools:
        # Best first: of all open ranges, those with the highest bounds of each search.
        where = np.concatenate([np.full(len(p[0]), level) for level, p in pools.items()])
        index = np.concatenate([np.arange(len(p[0])) for p in pools.values()])
        owner = np.concatenate([p[0] for p in pools.values()])
        bound = np.concatenate([p[2] for p in pools.values()])
        alive = bound >= threshold[owner]
        order = np.lexsort((-where, -bound, owner))
        order = order[alive[order]]
        owners = owner[order]
        nth = np.arange(len(order)) - np.searchsorted(owners, owners)
        opened = np.zeros(len(owner), bool)
        opened[order[nth < wanted]] = True
        following: dict[int, list] = {}
        for level in list(pools):
            mine = where == level
            chosen, kept = index[mine & opened], index[mine & alive & ~opened]
            if len(kept):
                following.setdefault(level, []).append(_take(pools[level], kept))
            if len(chosen):
                made = _halves(_take(pools[level], chosen), grid, child, level, rows, weights)
                made = _take(made, np.flatnonzero((made[2] > 0) & (made[2] >= threshold[made[0]])))
                if level + 1 < levels:
                    if len(made[0]):
                        following.setdefault(level + 1, []).append(made)
                elif len(made[0]):
                    done.append(made[:3])
                    _raise(best, made[0], made[2])
                    threshold = np.maximum(threshold, best[:, 0])
        wanted *= 2
        pools = {level: tuple(map(np.concatenate, zip(*parts))) for level, parts in following.items()}
    if not done:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    search, column, score = map(np.concatenate, zip(*done))
    good = score >= threshold[search]
    return search[good], column[good], score[good]


def _in_parts(grid: Grid, rows: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int, least: np.ndarray,
              terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``best_columns`` for a few searches at a time, with about ``terms`` terms together."""
    found, first = [], 0
    while first < len(least):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + terms, "right")) - 1)
        end = min(end, len(least))
        mine = slice(bounds[first], bounds[end])
        search, column, score = best_columns(grid, rows[mine], weights[mine], bounds[first:end + 1] - bounds[first], k,
                                             least[first:end])
        found.append((search + first, column, score))
        first = end
    return tuple(map(np.concatenate, zip(*found)))


def _sums(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with the given sizes."""
    running = np.append(0, np.cumsum(values))
    end = np.cumsum(size)
    return running[end] - running[end - size]


def _take(pool: tuple, index: np.ndarray) -> tuple:
    """The ranges at ``index`` with their terms."""
    search, first, bound, size, term, node = pool
    start = (np.cumsum(size) - size)[index]
    size = size[index]
    at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
    return search[index], first[index], bound[index], size, term[at], node[at]


def _halves(pool: tuple, grid: Grid, child: list, level: int, rows: np.ndarray, weights: np.ndarray) -> tuple:
    """The two halves of each range, with the terms that occur in them and their new bounds."""
    search, first, _, size, term, node = pool
    low = rows[term] >> (len(grid.quarters) - 1 - level) & 1
    made = []
    for half in (0, 1):
        slot = 4 * node + 2 * low + half
        there = grid.quarters[level].ravel()[slot]
        left = _sums(there, size)
        below = child[level][slot[there]]
        impact = weights[term[there]] * grid.maxima[level + 1][below]
        made.append((search, 2 * first + half, _sums(impact, left), left, term[there], below))
    return tuple(map(np.concatenate, zip(*made)))


def _raise(best: np.ndarray, search: np.ndarray, score: np.ndarray) -> None:
    """Put new scores among each search's best ones, kept in rising order."""
    k = best.shape[1]
    order = np.lexsort((-score, search))
    search, score = search[order], score[order]
    nth = np.arange(len(search)) - np.searchsorted(search, search)
    new = np.zeros_like(best)
    new[search[nth < k], nth[nth < k]] = score[nth < k]
    best[:] = np.sort(np.concatenate([best, new], axis=1), axis=1)[:, k:]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = terms = 0
    for batch in batches:
        for _, _, data, offsets in text_slices(batch["text"]):
            counts = term_hashes(data, offsets)[1]
            texts, terms = texts + int((counts > 0).sum()), terms + int(counts.sum())
    yield pa.record_batch({"texts": [texts], "terms": [terms]})


BLOCK_SCHEMA = "ids array<bigint>, terms binary, counts binary, bits binary, falls binary"


@dataclass
class SearchIndex:
    """An index of all documents: its blocks, the number of texts with a term, and of all terms."""

    blocks: DataFrame
    texts: int
    terms: int


def build_index(docs: DataFrame, key: str = "doc_id") -> SearchIndex:
    """Index every whole text of ``docs``; null texts and texts without terms have no column in the grid.

    A term's impact falls with the text's length relative to the mean.  Long
    texts are never cut: a block takes at least one.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), "text")
    texts, terms = docs.select("text").mapInArrow(_count_terms, "texts bigint, terms bigint").agg(
        F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, counts, held = [], [], [], 0
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                found = term_hashes(data, offsets)
                ids += batch["id"].slice(row, end - row).to_pylist()
                hashes.append(found[0])
                counts.append(found[1])
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield from _block(ids, np.concatenate(hashes), np.concatenate(counts), texts, terms)
                    ids, hashes, counts, held = [], [], [], 0
        if ids:
            yield from _block(ids, np.concatenate(hashes), np.concatenate(counts), texts, terms)

    return SearchIndex(stored(docs.mapInArrow(blocks, BLOCK_SCHEMA), "search-index"), texts, terms)


def _block(ids: list, hashes: np.ndarray, counts: np.ndarray, texts: int, terms: int) -> Iterator[pa.RecordBatch]:
    """The index of some documents.

    Documents stand by length and terms by the number of documents that have
    them, so that neighbouring cells are alike and a square's largest impact
    is close to the others.
    """
    if not len(hashes):
        return
    by_length = np.argsort(counts, kind="stable")
    by_length = by_length[np.searchsorted(counts[by_length], 1):]
    column = np.zeros(len(counts), np.int64)
    column[by_length] = np.arange(len(by_length))
    known, row = np.unique(hashes, return_inverse=True)
    cell, tf = np.unique(row * len(by_length) + np.repeat(column, counts), return_counts=True)
    row, column = np.divmod(cell, len(by_length))
    frequency = np.bincount(row)
    order = np.argsort(-frequency, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    length = 10 + 90 * counts[by_length] * texts // terms
    impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[column])
    bits, falls = Grid.build(place[row], column, impact).pack()
    yield pa.record_batch({
        "ids": pa.array([[ids[i] for i in by_length]], pa.list_(pa.int64())), "terms": [known[order].tobytes()],
        "counts": [frequency[order].astype(np.int32).tobytes()], "bits": [bits], "falls": [falls]})


def _find(terms: bytes, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` hashes a block has, and their rows."""
    known = np.frombuffer(terms, np.uint64)
    order = np.argsort(known)
    at = np.minimum(np.searchsorted(known, wanted, sorter=order), len(known) - 1)
    there = known[order[at]] == wanted
    return there, order[at][there]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch["text"]):
            hashes, counts = term_hashes(data, offsets)
            parts = np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
            yield pa.record_batch({"item": batch["item"].slice(row, end - row),
                                   "terms": pa.array([np.unique(p) for p in parts], pa.list_(pa.int64()))})


def search(index: SearchIndex, items: DataFrame, k: int = 10, key: str = "item_id", doc_key: str = "doc_id") -> DataFrame:
    """(``key``, rank, ``doc_key``, score): the ``k`` best documents of each row of ``items`` (``key``, text).

    A document scores the weighted impacts of the text's different terms;
    rarer terms weigh more.  Only scores above 0 count, and equal ones stand by
    ascending document key, null last.  Items are searched in groups with a
    bounded number of terms; each group passes over the index once.
    """
    kind = dict(items.dtypes)[key]
    rows = stored(items.select(F.col(key).alias("item"), "text").mapInArrow(
        _item_terms, f"item {kind}, terms array<bigint>").where("size(terms) > 0"), "item-terms")
    schema = f"item {kind}, rank int, id bigint, score bigint"
    found = rows.sparkSession.createDataFrame([], schema)
    for names, terms in _groups(rows):
        found = found.union(stored(_search_group(index, names, terms, k, kind), "found"))
    return found.withColumnsRenamed({"item": key, "id": doc_key})


def _groups(rows: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    names, terms, held = [], [], 0
    for row in rows.toLocalIterator():
        names.append(row.item)
        terms.append(np.array(row.terms, np.int64).view(np.uint64))
        held += len(row.terms)
        if held >= SEARCH_TERMS:
            yield names, terms
            names, terms, held = [], [], 0
    if names:
        yield names, terms


def _search_group(index: SearchIndex, names: list, item_terms: list[np.ndarray], k: int, kind: str) -> DataFrame:
    different, term = np.unique(np.concatenate(item_terms), return_inverse=True)
    owner = np.repeat(np.arange(len(names)), [len(t) for t in item_terms])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(different), np.int64)
        for batch in batches:
            for known, counts in zip(batch["terms"], batch["counts"]):
                there, row = _find(known.as_py(), different)
                total[there] += np.frombuffer(counts.as_py(), np.int32)[row]
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": at, "n": total[at]})

    df = np.zeros(len(different), np.int64)
    counted = (index.blocks.select("terms", "counts").mapInArrow(frequencies, "at bigint, n bigint")
               .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    df[counted["at"].to_numpy()] = counted["n"].to_numpy()
    weight = np.floor(1000 * np.log((2 * index.texts + 2) / (2 * df + 1))).astype(np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(names), np.int64)
        kept = [np.zeros(0, np.int64) for _ in range(4)]
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch[name][i] for name in batch.schema.names}
                there, row = _find(block["terms"].as_py(), different)
                rows = np.full(len(different), -1)
                rows[there] = row
                mine = np.flatnonzero(rows[term] >= 0)
                bounds = np.searchsorted(owner[mine], np.arange(len(names) + 1))
                grid = Grid.unpack(block["bits"].as_py(), block["falls"].as_py())
                item, column, score = _in_parts(grid, rows[term[mine]], weight[term[mine]], bounds, k, least,
                                                SEARCH_CELLS // len(block["ids"]))
                ids = block["ids"].values
                new = (item, score, ids.is_null().to_numpy(zero_copy_only=False)[column].astype(np.int64),
                       ids.fill_null(0).to_numpy()[column])
                item, score, unnamed, doc = map(np.concatenate, zip(kept, new))
                order = np.lexsort((doc, unnamed, -score, item))
                nth = np.arange(len(order)) - np.searchsorted(item[order], item[order])
                kept = [x[order[nth < k]] for x in (item, score, unnamed, doc)]
                full = order[nth == k - 1]
                least[item[full]] = score[full]
        item, score, unnamed, doc = kept
        yield pa.record_batch({"search": item, "id": pa.array(doc, mask=unnamed.astype(bool)), "score": score})

    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    ranked = (index.blocks.mapInArrow(best, "search bigint, id bigint, score bigint")
              .withColumn("rank", rank).where(F.col("rank") <= k))
    searches = index.blocks.sparkSession.createDataFrame(
        list(enumerate(names)), f"search bigint, item {kind}")
    return ranked.join(searches, "search").select("item", "rank", "id", "score")
