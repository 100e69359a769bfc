"""Nearest vectors by counting collisions on random lines.

Every vector is projected on LINES random directions, and each direction
keeps its projections as one sorted array.  A query opens a window around its
own place in every array.  Vectors that are near the query lie in most windows,
others in few, so only those within enough windows are compared exactly.  If
the neighbours found are farther away than the windows were made for, the
windows widen and the count is taken again; no number of candidates ends the
search.

Nearness is the inner product.  One more coordinate gives all vectors the same
length, after which the largest product and the smallest distance agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import finite, matrix

LINES = 64
# Half a window's width, in standard deviations of the projected distance, and
# how many standard deviations below the expected number of collisions a
# vector at exactly that distance may fall.
WIDTH, SLACK = 1.4, 1.0
_HIT = erf(WIDTH / sqrt(2))
ENOUGH = LINES * _HIT - SLACK * sqrt(LINES * _HIT * (1 - _HIT))
# Numbers held by one block of vectors, and queries that visit it together.
BLOCK_VALUES, QUERY_VALUES = 1 << 21, 1 << 20
SAMPLE = 16


def directions(dims: int, lines: int = LINES, seed: int = 11) -> np.ndarray:
    """``lines`` random unit vectors as columns, at right angles in sets of ``dims``."""
    rnd = np.random.default_rng(seed)
    sets = [np.linalg.qr(rnd.normal(size=(dims, dims)))[0] for _ in range(ceil(lines / dims))]
    return np.concatenate(sets, axis=1)[:, :lines]


class Lines:
    """The sorted projections of a block of points, and each point's place in every array."""

    def __init__(self, points: np.ndarray, axes: np.ndarray):
        on_lines = np.ascontiguousarray((points @ axes).T)
        order = np.argsort(on_lines, axis=1)
        self.sorted = np.take_along_axis(on_lines, order, axis=1)
        self.places = np.empty(order.shape, np.uint16 if len(points) < 1 << 16 else np.uint32)
        np.put_along_axis(self.places, order, np.arange(len(points), dtype=self.places.dtype)[None], axis=1)

    def windows(self, centres: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place and length of each query's window in each array."""
        low = [np.searchsorted(row, c - half, "left") for row, c in zip(self.sorted, centres.T)]
        high = [np.searchsorted(row, c + half, "right") for row, c in zip(self.sorted, centres.T)]
        low = np.stack(low, 1)
        return low.astype(self.places.dtype), (np.stack(high, 1) - low).astype(self.places.dtype)

    def collisions(self, low: np.ndarray, length: np.ndarray) -> np.ndarray:
        """In how many of one query's windows each point lies."""
        # Places before the window wrap around to large numbers.
        return np.less(self.places - low[:, None], length[:, None]).view(np.uint8).sum(0, dtype=np.uint8)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 longest: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's place, places of its nearest vectors, their products), nearest first, ties by id."""
    dims = vectors.shape[1]
    points = np.empty((len(vectors), dims + 1))
    points[:, :dims] = vectors / longest
    points[:, dims] = np.sqrt(np.maximum(0, 1 - (points[:, :dims] ** 2).sum(1)))
    unit = np.concatenate([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros((len(queries), 1))], axis=1)
    axes = directions(dims + 1)
    lines, centres = Lines(points, axes), unit @ axes
    # Single precision finds the nearest; their products are taken again from the originals.
    points, unit = points.astype(np.float32), unit.astype(np.float32)
    # Windows start at the distance at which a sample expects the k-th neighbour.
    sample = points[::SAMPLE]
    nth = min(ceil(k / SAMPLE), len(sample) - 1)
    distance = lambda cosine: np.sqrt(np.maximum(0, 2 - 2 * cosine))
    radius = distance(-np.partition(-(unit @ sample.T), nth, axis=1)[:, nth])
    deviation = WIDTH / sqrt(dims + 1)
    best: dict[int, np.ndarray] = {}
    left = np.arange(len(queries))
    while len(left):
        low, length = lines.windows(centres[left], radius[left] * deviation + 1e-6)
        wider = []
        for q, a, b in zip(left, low, length):
            near = np.flatnonzero(lines.collisions(a, b) >= ENOUGH) if radius[q] < 2 else np.arange(len(ids))
            near = near[ids[near] != query_ids[q]]
            cosine = points[near] @ unit[q]
            if len(near) > k:
                kth = np.partition(cosine, len(near) - k)[len(near) - k]
                near = near[cosine >= kth - 1e-5]
                found = distance(kth)
            else:
                found = 2.0
            if found > radius[q] and radius[q] < 2:
                radius[q] = found
                wider.append(q)
            else:
                best[q] = near
        left = np.array(wider, np.int64)
    for q, near in best.items():
        # Summed row by row, so that equal vectors have equal products.
        product = (vectors[near] * queries[q]).sum(1)
        first = np.lexsort((ids[near], -product))[:k]
        yield q, near[first], product[first]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both tables have an integer ``key`` and a ``column`` of numbers.  Rows with
    the query's own key are no neighbours of it.  Rows without a key or with an
    unusable or all-zero vector take no part, and nor do vectors of another
    length than most.  Equal scores stand by ascending key.  Vectors are dealt
    out in blocks and queries in groups, both of bounded size; each group
    visits each block once, and no table is collected or broadcast.
    """
    usable = finite(column) & F.exists(column, lambda v: v != 0) & F.col(key).isNotNull()
    clean = lambda df: df.where(usable).select(F.col(key).cast("bigint").alias("id"), F.col(column).cast("array<double>").alias("v"))
    schema = "query_id bigint, id bigint, score double"
    rows = stored(clean(vectors), "vectors")
    common = rows.groupBy(F.size("v").alias("dims")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")
    ).orderBy(F.desc("n"), F.desc("dims")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    dims, longest = common.dims, sqrt(common.longest) * (1 + 1e-12)
    asked = stored(clean(queries).where(F.size("v") == dims), "queries")
    blocks = ceil(common.n * dims / BLOCK_VALUES)
    groups = max(1, ceil(asked.count() * dims / QUERY_VALUES))
    # The stored rows have a fixed order, so a repeated task deals them out alike.
    deal = lambda n, seed: F.floor(F.rand(seed) * n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where(F.size("v") == dims).withColumn("block", deal(blocks, 1)).withColumn("group", every(groups))
    right = asked.withColumn("group", deal(groups, 2)).withColumn("block", every(blocks))

    def visit(block: pa.Table, group: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(group):
            ids, query_ids = block["id"].to_numpy(), group["id"].to_numpy()
            for q, near, score in search_block(ids, matrix(block["v"]), query_ids, matrix(group["v"]), k, longest):
                found.append((np.full(len(near), query_ids[q]), ids[near], score))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(visit, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
