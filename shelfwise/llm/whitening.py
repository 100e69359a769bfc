"""Whitening of integer vectors by shifted Cholesky QR.

The centred rows A of a distributed table are factored as A = QR without ever
being together: each pass sums the Gram matrix of the current rows over the
executors, takes its Cholesky factor, and the next pass makes the rows more
orthogonal by solving with that triangle.  The first factor is shifted, so that
nearly dependent dimensions don't break it, and the product of all factors is
R.  R has the singular values and right vectors of A, which are the principal
components, found without squaring their condition.

Only matrices of dims x dims numbers reach the driver, whatever the number of
rows.  Sums of entries are exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.vectors import matrix

PASSES = 4


@dataclass
class Whitening:
    """Principal components of a table's distinct vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean, rounded once."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Each row's coordinates on the components, with unit variance."""
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))


def _summed(rows: DataFrame, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows' ``part(matrix of vectors)``, an array of ``shape``, added up on the executors."""
    dtype = np.int64 if kind == "bigint" else np.float64

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if len(batch):
                total += part(matrix(batch["x"]))
        yield pa.record_batch({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    out = np.zeros(int(np.prod(shape)), dtype)
    added = rows.mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out[added["at"].to_numpy()] = added["value"].to_numpy()
    return out.reshape(shape)


def _usable(rows: DataFrame, dims: int | None = None) -> DataFrame:
    whole = rows.where("size(x) > 0 AND NOT exists(x, v -> v IS NULL)")
    return whole if dims is None else whole.where(F.size("x") == dims)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix plus the least workable shift from ``shift`` on."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, column: str, count: int = 16) -> Whitening | None:
    """The first ``count`` components of the distinct vectors in ``column`` (array<bigint>), by falling variance.

    Repeated vectors count once.  Null and empty vectors, those with null
    entries and those of another length than most take no part.  Components
    without variance don't exist, so fewer may be returned; without any vector
    there is no fit.
    """
    rows = stored(_usable(vectors.select(F.col(column).alias("x"))).distinct(), "distinct-vectors")
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return None
    dims, n = common
    rows = _usable(rows, dims)
    sums = _summed(rows, (dims,), lambda x: x.sum(0), "bigint")
    r = np.eye(dims)
    for step in range(PASSES):
        def gram(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, ((n * x - sums) / n).T)
            return q @ q.T

        g = _summed(rows, (dims, dims), gram, "double")
        norm = np.trace(g)
        if norm == 0:
            return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)
        # The customary shift of the first pass; later ones need none, unless dimensions depend on each other.
        shift = 11 * (n * dims + dims * (dims + 1)) * np.finfo(float).eps * np.linalg.norm(g, 2) if step == 0 else 0.0
        r = _factor(g, min(shift, 1e-3 * norm)) @ r
        if np.abs(g - np.eye(dims)).max() < 1e-12:
            break
    _, singular, right = np.linalg.svd(r / np.sqrt(n))
    kept = np.flatnonzero(singular > 1e-9 * singular[0])[:count]
    fit = Whitening(n, sums, right[kept].T, singular[kept] ** 2, float((singular ** 2).sum()), 0.0)

    def second_moment(x: np.ndarray) -> np.ndarray:
        w = fit.whitened(x)
        return w.T @ w / n

    covariance = _summed(rows, (len(kept), len(kept)), second_moment, "double")
    fit.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return fit


def with_whitened(vectors: DataFrame, column: str, fit: Whitening, key: str) -> DataFrame:
    """(``key``, deviation, whitened) of every row whose vector the fit's components apply to.

    ``deviation`` is the sum of (n*x - sums)^2 over the dimensions, an exact
    integer, and ``whitened`` the row's array of coordinates.
    """
    rows = _usable(vectors.select(F.col(key).alias("key"), F.col(column).alias("x")), len(fit.sums))
    kind = dict(rows.dtypes)["key"]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                off = fit.n * x - fit.sums
                yield pa.record_batch({"key": batch["key"], "deviation": (off * off).sum(1),
                                       "whitened": pa.array(list(fit.whitened(x)), pa.list_(pa.float64()))})

    schema = f"key {kind}, deviation bigint, whitened array<double>"
    return rows.mapInArrow(transform, schema).withColumnRenamed("key", key)
