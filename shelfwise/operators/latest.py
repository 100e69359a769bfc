"""Latest-arrival-wins view of raw sales.

Sales keys (sale date, site, SKU) can be delivered more than once: exact
re-sends and corrections with a later ``loaded_at``.  The final row of a key
is the one with the greatest ``loaded_at``; among rows tied on it, the one
with the greatest quantity, NULL lowest.  Because the choice is a maximum
over the rows of a key, it does not depend on the order or grouping in which
rows arrive, which is what makes batch, incremental and streaming merges
agree.

Few rows share a key, so choosing before the shuffle would spare little and keep
nearly all rows in memory.  The rows of a site and SKU are brought together
first; later steps per site and SKU need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import MICROS_PER_DAY, parse_date, parse_whole_number

SALES_KEY = ["sale_date", "site_code", "sku"]
FINAL_SALES = ["sale_date", "site_code", "sku", "quantity", "loaded_at"]


def typed_sales(pos_sales: DataFrame) -> DataFrame:
    """Raw sales with a strictly parsed date and quantity; unparsable dates dropped."""
    return (pos_sales
            .select(parse_date("date").alias("sale_date"), "site_code", "sku",
                    parse_whole_number("quantity").alias("quantity"), "loaded_at",
                    "batch_id")
            .where(F.col("sale_date").isNotNull()))


def arrival_rank(loaded_at: Column | str = "loaded_at",
                 quantity: Column | str = "quantity") -> Column:
    """Ordering key of competing rows: later arrival, then larger quantity (NULL lowest)."""
    return F.struct(F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at,
                    F.col(quantity) if isinstance(quantity, str) else quantity)


def latest_wins(typed: DataFrame) -> DataFrame:
    """One row per sales key: the latest arrival (see module doc)."""
    order = [F.col("loaded_at").desc_nulls_last(), F.col("quantity").desc_nulls_last()]
    latest = Window.partitionBy("site_code", "sku", "sale_date").orderBy(*order)
    return (typed.select(*FINAL_SALES).repartition("site_code", "sku")
            .withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") == 1).select(*FINAL_SALES))


def final_sales(pos_sales: DataFrame) -> DataFrame:
    """The final keyed sales table that merging all batches produces."""
    return latest_wins(typed_sales(pos_sales))


def correction_audit(pos_sales: DataFrame) -> DataFrame:
    """Sales keys delivered in more than one load, with first and final quantity.

    The first row is the earliest arrival; among rows tied on it the greatest
    quantity wins (NULL lowest).  ``bitwise_not`` reverses the order of
    quantities without the overflow a negation could hit.  Loads are counted
    from a set, as short as one key's deliveries, so the sales shuffle once.
    """
    q = F.col("quantity")
    first_key = F.struct(F.col("loaded_at"), q.isNull(), F.bitwise_not(q), q.alias("q"))
    return (typed_sales(pos_sales).groupBy(*SALES_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.size(F.collect_set("loaded_at")).cast("bigint").alias("n_loads"),
                 F.min(first_key).alias("_first"),
                 F.max(arrival_rank()).alias("_final"))
            .where(F.col("n_loads") >= 2)
            .select(*SALES_KEY, "n_rows", "n_loads",
                    F.col("_first.q").alias("first_quantity"),
                    F.col("_final.quantity").alias("final_quantity")))


def refined_sales_bridge(pos_sales: DataFrame, products: DataFrame, sites: DataFrame) -> DataFrame:
    """Per month, what leads from the items sold to those in the refined sales table.

    ``final_items`` counts each key's latest delivery.  Earlier deliveries add
    ``resent_items``, SKUs on several catalogue rows ``catalogue_items``, and
    sites listed several times ``site_items``.  Both kinds of sums are taken per
    site, SKU and month before the lists are joined.
    """
    months = [F.year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    sums = (typed_sales(pos_sales).groupBy(*SALES_KEY)
            .agg(F.sum("quantity").alias("_sent"), F.max(arrival_rank()).alias("_best"))
            .groupBy("site_code", "sku", *months)
            .agg(F.coalesce(F.sum("_sent"), F.lit(0)).alias("_sent"),
                 F.coalesce(F.sum("_best.quantity"), F.lit(0)).alias("_final")))
    listed = lambda rows, key, n: rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(n))
    times = lambda n: F.coalesce(F.col(n), F.lit(1))
    joined = (sums.join(listed(products, "sku", "_k"), "sku", "left")
              .join(listed(sites, "site_code", "_m"), "site_code", "left"))
    return (joined.groupBy("year", "month")
            .agg(F.sum("_final").alias("final_items"), F.sum(F.col("_sent") - F.col("_final")).alias("resent_items"),
                 F.sum(F.col("_sent") * (times("_k") - 1)).alias("catalogue_items"),
                 F.sum(F.col("_sent") * times("_k") * (times("_m") - 1)).alias("site_items"),
                 F.sum(F.col("_sent") * times("_k") * times("_m")).alias("refined_items")))


def month_close_restatement(pos_sales: DataFrame, close_day: int = 4) -> DataFrame:
    """Monthly items per site as known when the month closed, and as known now.

    A month closes at 00:00 UTC on ``close_day`` of the next month.  Both
    states of the keyed table come from one aggregation over the arrivals: the
    latest arrival of a key, and the latest one before the close.
    """
    close = F.date_add(F.last_day("sale_date"), close_day)
    in_time = F.unix_micros("loaded_at") < F.unix_date(close).cast("bigint") * MICROS_PER_DAY
    keys = (typed_sales(pos_sales).groupBy(*SALES_KEY)
            .agg(F.max(arrival_rank()).alias("_final"), F.max(F.when(in_time, arrival_rank())).alias("_closed")))
    closed, final = F.col("_closed.quantity"), F.col("_final.quantity")
    known = F.col("_closed").isNotNull()
    return (keys.groupBy("site_code", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.coalesce(F.sum(closed), F.lit(0)).alias("closed_items"),
                 F.coalesce(F.sum(final), F.lit(0)).alias("final_items"),
                 F.count(F.when(~known, 1)).alias("added_keys"),
                 F.count(F.when(known & ~closed.eqNullSafe(final), 1)).alias("changed_keys")))
