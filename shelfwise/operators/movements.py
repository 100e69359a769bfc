"""What happened to each pair's stock: lost sales, unexplained flows, transfers.

``pair_days`` brings counted stock and recorded sales together in a single
aggregation: both facts are dealt out by (site, SKU) once, and everything that
follows per pair, its windows included, stays where it is.  A pair has one row
per calendar day, so no group grows with the number of sites or SKUs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_whole_number
from shelfwise.operators.latest import arrival_rank, typed_sales
from shelfwise.operators.stock import PAIR, level_on


def pair_days(stock_levels: DataFrame, pos_sales: DataFrame) -> DataFrame:
    """(site_code, sku, date, level, sold) for each day whose stock level is known.

    ``level`` is the smallest parsed count of the day.  ``sold`` is the quantity
    of the day's latest delivered sales row, 0 if there is none or it is NULL.
    """
    counted = stock_levels.select(
        *PAIR, parse_date("date").alias("date"), parse_whole_number("stock").alias("level"),
        F.lit(None).cast("struct<loaded_at:timestamp,quantity:bigint>").alias("sale"))
    sales = typed_sales(pos_sales).select(
        *PAIR, F.col("sale_date").alias("date"), F.lit(None).cast("bigint").alias("level"),
        arrival_rank().alias("sale"))
    return (counted.where(F.col("date").isNotNull()).unionByName(sales)
            .repartition(*PAIR)
            .groupBy(*PAIR, "date").agg(F.min("level").alias("level"), F.max("sale").alias("_sale"))
            .where(F.col("level").isNotNull())
            .select(*PAIR, "date", "level", F.coalesce("_sale.quantity", F.lit(0)).cast("bigint").alias("sold")))


def stockout_lost_sales(days: DataFrame, start: dt.date, end: dt.date, weeks: int = 8) -> DataFrame:
    """Items not sold for lack of stock, per pair and year of [start, end].

    A stock-out day is compared with the same weekday of the ``weeks`` weeks
    before, counting only days with stock.  What their mean sales exceed the
    day's own by is lost; without such a day the loss is unknown.
    """
    same_weekday = (Window.partitionBy(*PAIR, F.weekday("date")).orderBy(F.unix_date("date"))
                    .rangeBetween(-7 * weeks, -7))
    usual = F.avg(F.when(F.col("level") > 0, F.col("sold"))).over(same_weekday)
    out = (days.withColumn("_usual", usual)
           .where((F.col("level") == 0) & F.col("date").between(F.lit(start), F.lit(end))))
    lost = F.when(F.col("_usual").isNotNull(), F.greatest(F.lit(0.0), F.col("_usual") - F.col("sold")))
    return (out.groupBy(*PAIR, F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("stockout_days"), F.count("_usual").alias("estimated_days"),
                 F.sum(lost).alias("lost_items")))


def stock_reconciliation(days: DataFrame) -> DataFrame:
    """Items that arrived or vanished without a record, per pair and month.

    Between two consecutive days with known levels, stock should fall by what
    was sold.  More stock than that is a receipt, less is a loss.  A negative
    count means an empty shelf.
    """
    nxt = Window.partitionBy(*PAIR).orderBy("date")
    level = F.greatest(F.col("level"), F.lit(0))
    pairs = (days.select(*PAIR, "date", "sold", level.alias("level"))
             .withColumns({"_next": F.lead("level").over(nxt), "_next_date": F.lead("date").over(nxt)})
             .where(F.datediff("_next_date", "date") == 1)
             .withColumn("_gap", F.col("_next") - F.col("level") + F.col("sold")))
    return (pairs.groupBy(*PAIR, F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("sold").alias("items_sold"),
                 F.sum(F.greatest("_gap", F.lit(0))).alias("net_receipts"),
                 F.sum(F.greatest(-F.col("_gap"), F.lit(0))).alias("net_losses")))


def reorder_points(days: DataFrame, as_of: dt.date, lead_days: int = 7, percent: int = 95,
                   history_days: int = 365) -> DataFrame:
    """The stock level at which each pair with a known level on ``as_of`` must be reordered.

    It covers the sales of ``lead_days`` days in ``percent`` of the cases seen
    in the last ``history_days``.  A case is a run of consecutive days with
    stock on every one, since a stock-out hides demand; runs overlap.
    """
    start = as_of - dt.timedelta(days=history_days - 1)
    run = Window.partitionBy(*PAIR).orderBy(F.unix_date("date")).rangeBetween(1 - lead_days, 0)
    stocked = F.col("level") > 0
    total = F.when(F.count(F.when(stocked, 1)).over(run) == lead_days, F.sum("sold").over(run))
    # At most one total for each day of the history, so a pair's list stays short.
    pairs = (days.where(F.col("date").between(F.lit(start), F.lit(as_of))).withColumn("_total", total)
             .groupBy(*PAIR).agg(F.max(F.when(F.col("date") == F.lit(as_of), F.col("level"))).alias("on_hand"),
                                 F.sort_array(F.collect_list("_total")).alias("_totals"))
             .where(F.col("on_hand").isNotNull()))
    n = F.size("_totals")
    rank = F.floor((n * percent + 99) / 100).cast("int")
    return (pairs.withColumn("reorder_point", F.when(n > 0, F.get("_totals", rank - 1)))
            .select(*PAIR, "on_hand", n.cast("bigint").alias("n_windows"), "reorder_point",
                    (F.col("on_hand") <= F.col("reorder_point")).alias("order_now")))


def stock_transfers(levels: DataFrame, sales: DataFrame, as_of: dt.date, window_days: int = 28,
                    cover_days: int = 14) -> DataFrame:
    """Which site sends how many items of a SKU to which other site.

    A site needs what it sells in ``cover_days`` at the pace of the last
    ``window_days``, rounded up.  ``levels`` and ``sales`` are the known day
    levels and the final keyed sales.  See ``match_in_order`` for who serves whom.
    """
    start = as_of - dt.timedelta(days=window_days - 1)
    recent = (sales.where(F.col("sale_date").between(F.lit(start), F.lit(as_of)))
              .groupBy(*PAIR).agg(F.sum("quantity").alias("_sold")))
    sold = F.greatest(F.coalesce("_sold", F.lit(0)), F.lit(0))
    need = F.ceil(sold * cover_days / window_days)
    balance = (level_on(levels, as_of).join(recent, PAIR, "left")
               .select(*PAIR, (F.greatest("level", F.lit(0)) - need).cast("bigint").alias("balance")))
    return (match_in_order(balance, "sku", "site_code", "balance")
            .select("sku", F.col("giver").alias("from_site"), F.col("taker").alias("to_site"), F.col("amount").alias("items")))


def match_in_order(balances: DataFrame, group: str, member: str, balance: str) -> DataFrame:
    """(group, giver, taker, amount): positive balances fill negative ones, largest first.

    In each group the first giver with something left serves the first taker
    still short; ties stand by ``member``.  Laid end to end in that order,
    both sides' amounts cut the same line into stretches: a stretch belongs to
    one giver and one taker, who exchange its length.  The cuts are running
    sums, so no member is compared with another.
    """
    amount = F.abs(F.col(balance))
    side = F.col(balance) > 0
    line = Window.partitionBy(group, "_gives").orderBy(F.desc("_amount"), member).rowsBetween(Window.unboundedPreceding, 0)
    cuts = (balances.where(F.col(balance) != 0)
            .select(group, member, side.alias("_gives"), amount.alias("_amount"))
            .withColumn("_end", F.sum("_amount").over(line))
            .groupBy(group, "_end")
            .agg(F.max(F.when(F.col("_gives"), F.col(member))).alias("_giver"),
                 F.max(F.when(~F.col("_gives"), F.col(member))).alias("_taker")))
    # The owner of a stretch is the one whose own end comes next.
    back = Window.partitionBy(group).orderBy(F.desc("_end")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy(F.desc("_end"))
    return (cuts.select(group, F.last("_giver", True).over(back).alias("giver"),
                        F.last("_taker", True).over(back).alias("taker"),
                        (F.col("_end") - F.coalesce(F.lead("_end").over(before), F.lit(0))).alias("amount"))
            .where(F.col("giver").isNotNull() & F.col("taker").isNotNull()))
