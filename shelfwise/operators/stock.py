"""Stock-level analytics: day levels, stock-out spells and rates, cover.

A pair's day level is the smallest non-NULL parsed stock among its rows for
a date (a few days carry two different counts); it is unknown when none
parses.  Every per-pair window below is bounded by the calendar (at most one
row per pair and day), so no window partition grows with the number of
sites or SKUs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_whole_number

PAIR = ["site_code", "sku"]


def day_levels(stock_levels: DataFrame) -> DataFrame:
    """(site_code, sku, date, level) for every pair-date with a known level.

    Few counts share a day, so summing up before the shuffle would keep nearly
    every row in memory.  Each pair's rows are brought together first and
    sorted, which later steps per pair reuse.
    """
    counts = (stock_levels
              .select(*PAIR, parse_date("date").alias("date"),
                      parse_whole_number("stock").alias("level"))
              .where(F.col("date").isNotNull())
              .repartition(*PAIR))
    least = Window.partitionBy(*PAIR, "date").orderBy(F.col("level").asc_nulls_last())
    return (counts.withColumn("_nth", F.row_number().over(least))
            .where((F.col("_nth") == 1) & F.col("level").isNotNull()).drop("_nth"))


def stockout_spells(levels: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar dates whose level is exactly 0.

    Consecutive dates minus their row number within the pair's zero days are
    constant along a run (gaps and islands), so a run is one group.
    """
    zeros = levels.where(F.col("level") == 0).select(*PAIR, "date")
    w = Window.partitionBy(*PAIR).orderBy("date")
    islands = zeros.withColumn(
        "_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return (islands.groupBy(*PAIR, "_island")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
            .select(*PAIR, "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days")))


def stockout_rate_by_site_month(levels: DataFrame) -> DataFrame:
    """Share of known pair-days with level 0, per site and calendar month."""
    return (levels.groupBy("site_code", F.year("date").alias("year"),
                           F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("pair_days"),
                 F.count(F.when(F.col("level") == 0, True)).alias("stockout_pair_days"))
            .withColumn("stockout_rate", F.col("stockout_pair_days") / F.col("pair_days")))


def missing_days(stock_levels: DataFrame) -> DataFrame:
    """Dates with no row inside each pair's series, between its first and last date.

    A row with an unusable stock value still counts as present.  Each gap is
    expanded from the pair's next present date, so work is proportional to the
    missing days, not to the series length.
    """
    present = (stock_levels.select(*PAIR, parse_date("date").alias("date"))
               .where(F.col("date").isNotNull()).distinct())
    w = Window.partitionBy(*PAIR).orderBy("date")
    gaps = (present.withColumn("_next", F.lead("date").over(w))
            .where(F.datediff("_next", "date") > 1))
    return gaps.select(*PAIR, F.explode(F.sequence(F.date_add("date", 1),
                                                   F.date_sub("_next", 1))).alias("missing_date"))


def level_on(levels: DataFrame, as_of: dt.date) -> DataFrame:
    """Each pair's known level on ``as_of``."""
    return levels.where(F.col("date") == F.lit(as_of)).select(*PAIR, "level")


def latest_level_by(levels: DataFrame, as_of: dt.date) -> DataFrame:
    """Each pair's latest known level dated on or before ``as_of``."""
    return (levels.where(F.col("date") <= F.lit(as_of))
            .groupBy(*PAIR).agg(F.max_by("level", "date").alias("level")))


def latest_levels_by_each(levels: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(site_code, sku, stock_date, level): ``latest_level_by`` for each of ``dates`` in one pass.

    A level is good from the first date it can serve until a newer one takes
    over, so only one row per pair and period is kept before they are spread
    over the dates.
    """
    dates = sorted(set(dates))
    period = F.array_size(F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d < F.col("date")))
    newest = (levels.where(F.col("date") <= F.lit(dates[-1]))
              .groupBy(*PAIR, period.alias("_from")).agg(F.max_by("level", "date").alias("level")))
    until = F.coalesce(F.lead("_from").over(Window.partitionBy(*PAIR).orderBy("_from")), F.lit(len(dates)))
    return newest.withColumn("_until", until).select(
        *PAIR, F.explode(F.slice(F.array(*[F.lit(d) for d in dates]), F.col("_from") + 1, F.col("_until") - F.col("_from")))
        .alias("stock_date"), "level")


def dead_stock(levels: DataFrame, sales: DataFrame, as_of: dt.date,
               quiet_days: int = 30) -> DataFrame:
    """Pairs holding stock on ``as_of`` with no positive sale in the last ``quiet_days``.

    ``sales`` is the final keyed sales table.  ``last_sale_date`` is the latest
    positive sale on or before ``as_of``, NULL if none.
    """
    stocked = level_on(levels, as_of).where(F.col("level") > 0)
    positive = sales.where((F.col("quantity") > 0) & (F.col("sale_date") <= F.lit(as_of)))
    last = positive.groupBy(*PAIR).agg(F.max("sale_date").alias("last_sale_date"))
    window_start = as_of - dt.timedelta(days=quiet_days - 1)
    return (stocked.join(last, PAIR, "left")
            .where(F.col("last_sale_date").isNull()
                   | (F.col("last_sale_date") < F.lit(window_start)))
            .select(*PAIR, F.col("level").alias("stock"), "last_sale_date"))


def days_of_cover(levels: DataFrame, sales: DataFrame, as_of: dt.date,
                  window_days: int = 28) -> DataFrame:
    """Days the stock on ``as_of`` lasts at the mean daily sales of the last ``window_days``.

    Missing days count as zero sales; NULL when there were no sales.
    """
    start = as_of - dt.timedelta(days=window_days - 1)
    recent = (sales.where(F.col("sale_date").between(F.lit(start), F.lit(as_of)))
              .groupBy(*PAIR).agg(F.sum("quantity").alias("_sold")))
    avg = F.coalesce(F.col("_sold"), F.lit(0)) / F.lit(float(window_days))
    return (level_on(levels, as_of).join(recent, PAIR, "left")
            .select(*PAIR, F.col("level").alias("on_hand"), avg.alias("avg_daily_sales"))
            .withColumn("days_of_cover",
                        F.when(F.col("avg_daily_sales") != 0,
                               F.col("on_hand") / F.col("avg_daily_sales"))))


def sales_above_stock(sales: DataFrame, levels: DataFrame) -> DataFrame:
    """Final sales above the same pair's start-of-day level, or with no known level."""
    lv = levels.select(*PAIR, F.col("date").alias("sale_date"), F.col("level").alias("stock"))
    return (sales.where(F.col("quantity").isNotNull())
            .join(lv, [*PAIR, "sale_date"], "left")
            .where(F.col("stock").isNull() | (F.col("quantity") > F.col("stock")))
            .select(*PAIR, "sale_date", "quantity", "stock"))


def stockout_alerts(levels: DataFrame) -> DataFrame:
    """Days a pair's level is 0 while its previous known level was positive.

    The batch form of the streaming alert job: the previous known level is
    the pair's latest earlier date with a known level.
    """
    w = Window.partitionBy(*PAIR).orderBy("date")
    prev = levels.select(*PAIR, "date", "level",
                         F.lag("date").over(w).alias("previous_date"),
                         F.lag("level").over(w).alias("previous_level"))
    return (prev.where((F.col("level") == 0) & (F.col("previous_level") > 0))
            .select(*PAIR, F.col("date").alias("alert_date"), "previous_date",
                    "previous_level"))
