"""Columns of vectors: which are usable, and their values as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """Whether a vector is there, has entries, and none is null, NaN or infinite."""
    bad = lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf"))
    return F.coalesce(F.size(column) > 0, F.lit(False)) & ~F.coalesce(F.exists(column, bad), F.lit(True))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, none null, as rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
