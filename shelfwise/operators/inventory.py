"""Day-by-day stock ledger per site and SKU.

The recurrence floors after spoilage, so it is not a running sum and cannot
be a window aggregate::

    sold[t]       = min(stock[t], demand[t])
    next_stock[t] = max(0, floor((stock[t] - sold[t]) * retention[t]) + receipts[t])
    stock[t + 1]  = next_stock[t]

Each pair's days are gathered in one array, in date order, and Spark's
``aggregate`` carries the level along it.  An array has one entry per day of
the horizon, so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["site_code", "sku"]
_LEDGER_DAY = "struct<date: date, stock: bigint, demand: bigint, sold: bigint, received: bigint, next_stock: bigint>"
# What is left of the morning's level after the day's sales and the night.
_LEFT = "cast(floor((past.level - least(past.level, day.demand)) * day.retention) AS bigint)"


def roll_forward(days: str, opening: str, receipts: str = "day.receipts") -> Column:
    """The ledger of one pair as an array, from its ``days`` in date order and its ``opening`` level.

    ``receipts`` is a SQL expression of ``day`` and of ``past.level``, that day's morning level.
    """
    following = f"greatest(0L, {_LEFT} + {receipts})"
    return F.expr(f"""
        aggregate({days}, struct({opening} AS level, cast(array() AS array<{_LEDGER_DAY}>) AS days),
          (past, day) -> struct(
            {following} AS level,
            array_append(past.days, struct(
              day.date AS date, past.level AS stock, day.demand AS demand, least(past.level, day.demand) AS sold,
              {receipts} AS received, {following} AS next_stock)) AS days),
          past -> past.days)""")


def ledger_inputs(movements: DataFrame, opening: DataFrame, start: dt.date,
                  end: dt.date) -> DataFrame:
    """Every pair of ``movements`` and every day of [start, end] with its movements.

    Missing days or fields take demand 0, retention 1.0 and receipts 0; the
    opening level of a pair without one is 0.  Every input is hash-partitioned
    by (site, SKU) before the day grid is generated, so the joins and the
    per-pair grouping that follows need no further shuffle of the grid.
    """
    pairs = movements.select(*PAIR).distinct().repartition(*PAIR)
    days = pairs.select(*PAIR, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    mv = (movements.select(*PAIR, "date", "demand", "retention", "receipts").distinct()
          .repartition(*PAIR))
    op = opening.select(*PAIR, F.col("level").alias("opening")).repartition(*PAIR)
    return (days.join(mv, [*PAIR, "date"], "left")
            .join(op, PAIR, "left")
            .select(*PAIR, "date",
                    F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
                    F.coalesce("retention", F.lit(1.0)).cast("double").alias("retention"),
                    F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
                    F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening")))


def opening_levels(levels: DataFrame, on: dt.date) -> DataFrame:
    """Each pair's known level on ``on``, negatives raised to 0."""
    return (levels.where(F.col("date") == F.lit(on))
            .select(*PAIR, F.greatest(F.col("level"), F.lit(0)).alias("level")))


def inventory_ledger(movements: DataFrame, opening: DataFrame, start: dt.date,
                     end: dt.date) -> DataFrame:
    """One row per pair and day: start stock, demand, sold and next day's stock."""
    return (_pairs(ledger_inputs(movements, opening, start, end), "receipts")
            .select(*PAIR, F.inline(roll_forward("days", "opening"))).drop("received"))


def _pairs(days: DataFrame, *extra: str) -> DataFrame:
    """One row per pair, with its opening level and its days in date order."""
    day = F.struct("date", "demand", "retention", *extra)
    return days.groupBy(*PAIR).agg(F.array_sort(F.collect_list(day)).alias("days"), F.first("opening").alias("opening"))


# The fewest items of which enough survive the night: rounding may put the quotient one off.
_KEEP = """
CASE WHEN {need} = 0 THEN 0L
     WHEN floor((ceil({need} / day.retention) - 1) * day.retention) >= {need} THEN ceil({need} / day.retention) - 1
     WHEN floor(ceil({need} / day.retention) * day.retention) >= {need} THEN ceil({need} / day.retention)
     ELSE ceil({need} / day.retention) + 1 END"""


def weekly_deliveries(days: DataFrame) -> DataFrame:
    """(site_code, sku, delivery_date, items): what must arrive on Sunday evenings so that no demand is unmet.

    ``days`` has a row for each pair and day, with demand, retention and the
    pair's opening level.  Going backwards, each morning needs its own demand
    and enough left over for the next morning's need, except on Sundays, when a
    delivery comes.  Going forwards, the delivery fills what is left on Sunday
    night up to Monday's need.
    """
    needs = F.expr(f"""
        aggregate(reverse(days),
          struct(0L AS need, cast(array() AS array<struct<date: date, demand: bigint, retention: double, due: bigint>>) AS days),
          (later, day) -> struct(
            day.demand + {_KEEP.format(need="if(weekday(day.date) = 6, 0L, later.need)")} AS need,
            array_prepend(later.days, struct(
              day.date AS date, day.demand AS demand, day.retention AS retention,
              if(weekday(day.date) = 6, later.need, 0L) AS due)) AS days),
          later -> later.days)""")
    return (_pairs(days).withColumn("days", needs)
            .select(*PAIR, F.inline(roll_forward("days", "opening", f"greatest(0L, day.due - {_LEFT})")))
            .where("received > 0")
            .select(*PAIR, F.col("date").alias("delivery_date"), F.col("received").alias("items")))
