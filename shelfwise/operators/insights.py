"""Group statistics joined back to their members: popularity and special days.

Both reports are two-level aggregations: totals per member, then exact
discrete quartiles of those totals per group, joined back on the group key.
The second level runs on already-aggregated rows (brands per month, days per
month), so exact quantiles stay cheap; the statistics table has one row per
group, bounded by the calendar, and AQE broadcasts it when its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scoring import (
    clamp_score, discrete_percentile, quartile_score, tukey_fences,
)


def total_quantiles(totals: DataFrame, group: list[str], value: str) -> DataFrame:
    """Minimum, discrete quartiles and maximum of ``value`` per ``group``.

    NULL values are ignored; a group with none gets NULL statistics.
    """
    return (totals.groupBy(*group)
            .agg(F.min(value).alias("min_sold"),
                 discrete_percentile(value, 0.25).alias("p25"),
                 discrete_percentile(value, 0.5).alias("p50"),
                 discrete_percentile(value, 0.75).alias("p75"),
                 F.max(value).alias("max_sold")))


def monthly_brand_quantiles(units_by_month: DataFrame) -> DataFrame:
    """Per (month, year): min, p25, p50, p75 and max of the brands' unit totals."""
    return total_quantiles(units_by_month, ["month", "year"], "total_units_sold").select(
        "month", "year", "min_sold", "p25", "p50", "p75", "max_sold")


def join_on_group(left: DataFrame, right: DataFrame, group: list[str],
                  how: str = "inner") -> DataFrame:
    """Join ``right``'s per-group columns to ``left``, NULL group keys matching NULL."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.`{g}`").eqNullSafe(F.col(f"_r.`{g}`")) for g in group]
    extra = [F.col(f"_r.`{c}`") for c in right.columns if c not in group]
    return l.join(r, cond, how).select("_l.*", *extra)


def score_against_peers(totals: DataFrame, group: list[str], value: str,
                        flat_top: float | None = None) -> DataFrame:
    """Score each row 0..100 against the other rows of its group.

    NULL group keys form groups of their own.  See
    ``quartile_score`` for the map and ``flat_top``; the clamp turns NULL
    (a NULL total, or the flat-top case without ``flat_top``) into 0.
    """
    stats = total_quantiles(totals, group, value)
    x = F.col(value)
    score = quartile_score(x, F.col("min_sold"), F.col("p25"), F.col("p50"), F.col("p75"),
                           F.col("max_sold"), flat_top)
    return (join_on_group(totals, stats, group)
            .withColumn("popularity_score", clamp_score(score)))


def popularity(units_by_month: DataFrame, flat_top: float | None = None) -> DataFrame:
    """Monthly popularity score of each brand against the brands of its month.

    With ``flat_top`` unset, a month's best seller scores 0 whenever the
    month's maximum equals its 75th percentile; ``flat_top=100`` scores it 100.
    """
    known = units_by_month.where(F.col("month").isNotNull() & F.col("year").isNotNull())
    scored = score_against_peers(known, ["month", "year"], "total_units_sold", flat_top)
    return scored.select("month", "year", "product_name", "total_units_sold", "min_sold",
                         "max_sold", "popularity_score")


def popularity_by_country(enriched_sales: DataFrame) -> DataFrame:
    """Popularity of each brand against its peers in the same country and month."""
    totals = (enriched_sales
              .where(F.col("month").isNotNull() & F.col("year").isNotNull())
              .groupBy("country_name", "month", "year", "product_name")
              .agg(F.sum("units_sold").alias("total_units_sold")))
    scored = score_against_peers(totals, ["country_name", "month", "year"],
                                 "total_units_sold")
    return scored.select("country_name", "month", "year", "product_name",
                         "total_units_sold", "popularity_score")


def daily_fences(daily_totals: DataFrame, group: list[str], k: float = 1.5) -> DataFrame:
    """Discrete q1 and q3 of the daily totals per group and Tukey fences."""
    stats = (daily_totals.groupBy(*group)
             .agg(discrete_percentile("daily_sales", 0.25).alias("q1"),
                  discrete_percentile("daily_sales", 0.75).alias("q3")))
    lower, upper = tukey_fences(F.col("q1"), F.col("q3"), k)
    return stats.select(*group, "q1", "q3", lower.alias("monthly_lower_bound"),
                        upper.alias("monthly_upper_bound"))


def outside_fences(daily_totals: DataFrame, fences: DataFrame, group: list[str]) -> DataFrame:
    """Days strictly below the lower or above the upper fence of their group.

    A value on a fence is inside; a NULL total is never kept.
    """
    d = F.col("daily_sales")
    return (join_on_group(daily_totals, fences, group)
            .where((d < F.col("monthly_lower_bound")) | (d > F.col("monthly_upper_bound"))))


def special_days(daily_totals: DataFrame, k: float = 1.5) -> DataFrame:
    """Company-wide days outside their month's Tukey fences."""
    keyed = daily_totals.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    fences = daily_fences(keyed, ["year", "month"], k)
    return outside_fences(keyed, fences, ["year", "month"]).select(
        "year", "month", "day", "daily_sales", "monthly_lower_bound", "monthly_upper_bound")


def special_days_by_country(enriched_sales: DataFrame, k: float = 1.5) -> DataFrame:
    """Days whose items in a country lie outside that country's monthly fences."""
    daily = (enriched_sales
             .where(F.col("year").isNotNull() & F.col("month").isNotNull()
                    & F.col("day").isNotNull())
             .groupBy("country_name", "year", "month", "day")
             .agg(F.sum("items_sold").alias("daily_sales")))
    group = ["country_name", "year", "month"]
    fences = daily_fences(daily, group, k)
    return outside_fences(daily, fences, group).select(
        "country_name", "year", "month", "day", "daily_sales", "monthly_lower_bound",
        "monthly_upper_bound")
