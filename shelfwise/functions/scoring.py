"""Quartile scores, Tukey fences, popularity bands and discrete percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discrete_percentile(c: str, p: float) -> Column:
    """The observed value at 1-based rank ceil(p * n) of the non-NULL values.

    Never interpolates.  Returned as double.  The aggregate keeps a map of
    distinct values and their counts, merged across partial aggregates.
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)").cast("double")


def quartile_score(x: Column, lo: Column, p25: Column, p50: Column, p75: Column,
                   hi: Column, flat_top: float | None = None) -> Column:
    """Four-piece linear map of ``x`` onto 0..100 over its group's quartiles.

    The first true line applies::

        x >= p75: 80 + 20 (x - p75) / (hi - p75)
        x >= p50: 50 + 30 (x - p50) / (p75 - p50)
        x >= p25: 20 + 30 (x - p25) / (p50 - p25)
        else:          20 (x - lo)  / (p25 - lo)

    A division by zero gives NULL.  Only the top line can divide by zero (a
    group whose maximum equals its p75: three peers or fewer, or a tie at the
    top); ``flat_top`` replaces that NULL when given.  Run the result through
    ``clamp_score``.
    """
    top = F.lit(80) + F.try_divide(F.lit(20) * (x - p75), hi - p75)
    if flat_top is not None:
        top = F.coalesce(top, F.lit(float(flat_top)))
    return (F.when(x >= p75, top)
            .when(x >= p50, F.lit(50) + F.try_divide(F.lit(30) * (x - p50), p75 - p50))
            .when(x >= p25, F.lit(20) + F.try_divide(F.lit(30) * (x - p25), p50 - p25))
            .otherwise(F.try_divide(F.lit(20) * (x - lo), p25 - lo)))


def clamp_score(score: Column) -> Column:
    """Clamp to [0, 100]; NULL becomes 0 because ``greatest`` skips NULLs."""
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)).cast("double")


def tukey_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    """Lower and upper Tukey fences: q1 - k*IQR and q3 + k*IQR."""
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def popularity_tier(score: Column) -> Column:
    """Named band of a 0..100 popularity score; the first matching band wins."""
    return (F.when(score >= 80, "top")
            .when(score > 50, "above_average")
            .when(score == 50, "median")
            .when(score >= 20, "below_average")
            .otherwise("lowest"))
