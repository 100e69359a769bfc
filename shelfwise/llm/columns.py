"""Keeping a table's further columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_rest_apart(df: DataFrame, names: list[str], step: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()
                    ) -> DataFrame:
    """``step`` applied to the columns ``names`` of ``df``; all others come back as they were.

    The others travel in one struct, so whatever they are called, they can't
    clash with what the step uses.  ``added`` are columns that the step adds;
    they replace any of the same name.
    """
    own = [c for c in df.columns if c in names]
    rest = [c for c in df.columns if c not in names and c not in added]
    done = step(df.select(*own, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("further_columns")))
    return done.select(*[F.col(c) if c in own else F.col(f"further_columns.`{c}`").alias(c)
                         for c in df.columns if c in own or c in rest], *added)
