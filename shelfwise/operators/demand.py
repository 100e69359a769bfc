"""Demand planning: event windows, adjusted demand, fulfilment and lost sales.

The calendar lookups have sizes fixed by the calendar: weekday factors one
row per weekday, season factors one per category and month, event windows at
most one per date.  They are broadcast explicitly, which also keeps a join
on a seven-value weekday key from ever becoming a shuffle with seven hot
partitions.  The per-SKU and per-site factor tables grow with the catalogue
and are joined without a forced broadcast, leaving the choice to AQE's
measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import weekday_index

PAIR = ["site_code", "sku"]


def event_windows(events: DataFrame, radius: int = 3) -> DataFrame:
    """One row per date within ``radius`` days of an event, with the winning event.

    Among the events covering a date the one with the smallest priority wins
    (not the nearest or the largest).  The range condition becomes an
    equi-join key by expanding each event into its dates.
    """
    days = events.select(
        F.explode(F.sequence(F.date_sub("event_date", radius),
                             F.date_add("event_date", radius))).alias("event_day"),
        F.struct("priority", "event_name", "factor").alias("_e"))
    return (days.groupBy("event_day").agg(F.min("_e").alias("_e"))
            .select("event_day", "_e.priority", "_e.event_name", "_e.factor"))


def adjusted_demand(base: DataFrame, product_factors: DataFrame, site_factors: DataFrame,
                    windows: DataFrame, weekday_factors: DataFrame,
                    season_factors: DataFrame) -> DataFrame:
    """Whole-item demand from the baseline plan and its multipliers.

    value = base x product x site x event x weekday x season (left to right, in
    double precision, a missing factor being 1.0), plus the adjustment (0 when
    NULL); demand is that value rounded half to even and floored at 0.  Rows
    with a NULL base or zero demand are dropped; repeated plan rows count once.
    """
    pf = product_factors.select("sku", F.col("factor").alias("_pf"))
    sf = site_factors.select("site_code", F.col("factor").alias("_sf"))
    ef = windows.select(F.col("event_day").alias("date"), F.col("factor").alias("_ef"))
    wf = weekday_factors.select(F.col("weekday").alias("_wd"), F.col("factor").alias("_wf"))
    mf = (season_factors.select("category", F.col("month").alias("_mo"),
                                F.col("factor").alias("_mf")).distinct())
    plan = (base.distinct()
            .withColumns({"_wd": weekday_index("date"), "_mo": F.month("date")}))
    joined = (plan.join(pf, "sku", "left").join(sf, "site_code", "left")
              .join(F.broadcast(ef), "date", "left").join(F.broadcast(wf), "_wd", "left")
              .join(mf, ["category", "_mo"], "left"))
    one = F.lit(1.0)
    value = (F.col("base") * F.coalesce("_pf", one) * F.coalesce("_sf", one)
             * F.coalesce("_ef", one) * F.coalesce("_wf", one) * F.coalesce("_mf", one)
             + F.coalesce(F.col("adjustment"), F.lit(0.0)))
    demand = F.greatest(F.bround(value, 0), F.lit(0.0)).cast("bigint")
    return (joined.where(F.col("base").isNotNull())
            .select("date", "site_code", "sku", "category", demand.alias("demand"))
            .where(F.col("demand") != 0))


def fulfil(demand: DataFrame, ledger: DataFrame) -> DataFrame:
    """Demand capped by projected start-of-day stock; rows selling nothing dropped."""
    stock = ledger.select(*PAIR, "date", F.col("stock").alias("_stock"))
    s = F.coalesce(F.col("_stock"), F.lit(0)).cast("bigint")
    return (demand.join(stock, [*PAIR, "date"], "left")
            .select("date", *PAIR, "demand", s.alias("stock"),
                    F.least(F.col("demand"), s).alias("sold"))
            .where(F.col("sold") != 0))


def lost_sales_by_category(demand: DataFrame, fulfilled: DataFrame) -> DataFrame:
    """Demand that projected stock cannot meet, per category and month."""
    sold = fulfilled.select(*PAIR, "date", "sold")
    lost = F.col("demand") - F.coalesce(F.col("sold"), F.lit(0))
    return (demand.join(sold, [*PAIR, "date"], "left")
            .groupBy("category", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("demand").alias("demand"), F.sum(lost).alias("lost"))
            .withColumn("lost_share", F.col("lost") / F.col("demand")))


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, as ``sale_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sale_date"))


def dense_grid(pairs: DataFrame, sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Items sold for every pair and every day of [start, end], zero-filled.

    Pairs and sales are both hash-partitioned by (site, SKU) first; the pairs
    are then expanded to their days with ``explode(sequence)`` (a generator,
    not a cross join) after that shuffle, and the join on (site, SKU, date)
    needs no further exchange, so the dense grid itself is never shuffled.
    """
    days = (pairs.repartition(*PAIR)
            .select(*PAIR, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("sale_date")))
    s = (sales.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
         .select(*PAIR, "sale_date", F.col("quantity").alias("_q"))
         .repartition(*PAIR))
    return (days.join(s, [*PAIR, "sale_date"], "left")
            .select(*PAIR, "sale_date",
                    F.coalesce(F.col("_q"), F.lit(0)).cast("bigint").alias("items_sold")))


def event_uplift(sales: DataFrame, windows: DataFrame, events: DataFrame, start: dt.date,
                 end: dt.date) -> DataFrame:
    """Mean company-wide daily items on each event's won days against event-free days.

    Daily totals cover every date of [start, end] (0 without sales).  The base
    of an event is the mean over the dates of the same (year, month) as any of
    its won days that no event covers.
    """
    totals = (sales.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
              .groupBy("sale_date").agg(F.sum("quantity").alias("_t")))
    days = (calendar_days(sales.sparkSession, start, end)
            .join(totals, "sale_date", "left")
            .join(F.broadcast(windows.select(F.col("event_day").alias("sale_date"),
                                             "priority")), "sale_date", "left")
            .select("sale_date", F.coalesce("_t", F.lit(0)).alias("total"), "priority",
                    F.year("sale_date").alias("year"), F.month("sale_date").alias("month")))
    won = days.where(F.col("priority").isNotNull())
    per_event = (won.groupBy("priority")
                 .agg(F.count(F.lit(1)).cast("int").alias("won_days"),
                      F.avg("total").alias("event_avg")))
    months = won.select("priority", "year", "month").distinct()
    free = days.where(F.col("priority").isNull()).select("year", "month", "total")
    base = (months.join(free, ["year", "month"])
            .groupBy("priority").agg(F.avg("total").alias("base_avg")))
    names = events.select("priority", "event_name")
    return (per_event.join(base, "priority", "left").join(names, "priority", "left")
            .select("priority", "event_name", "won_days", "event_avg", "base_avg",
                    F.when(F.col("base_avg") != 0,
                           F.col("event_avg") / F.col("base_avg")).alias("uplift")))
