"""Comparisons over time and rankings of brands, sites and SKUs.

Rankings keep ties (rank = 1 + number of strictly larger values) and filter
directly on the rank, which lets Spark insert a per-task group limit before
the shuffle, so only the leading candidates of each group travel.  Running
and trailing totals use range frames over a day number, so dates without a
total add nothing and need no zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.running import ordered_running_sum


def _known_monthly(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("month").isNotNull() & F.col("year").isNotNull()
                         & F.col("product_name").isNotNull()
                         & F.col("items_sold").isNotNull())


def compare_to_earlier(monthly: DataFrame, months_back: int) -> DataFrame:
    """Each brand-month next to the same brand's items ``months_back`` months earlier.

    ``monthly`` has one row per brand and month.  The earlier row is found by
    its month number (not by position), so a missing month gives NULL instead
    of pairing with an older one.
    """
    by_month = (Window.partitionBy("product_name").orderBy(F.col("year") * 12 + F.col("month"))
                .rangeBetween(-months_back, -months_back))
    change = F.col("items_sold") - F.col("prev_items_sold")
    return (_known_monthly(monthly)
            .withColumn("prev_items_sold", F.max("items_sold").over(by_month))
            .select("product_name", "year", "month", "items_sold", "prev_items_sold",
                    change.alias("change"),
                    F.when(F.col("prev_items_sold") != 0,
                           change / F.col("prev_items_sold")).alias("pct_change")))


def month_over_month(monthly: DataFrame) -> DataFrame:
    return compare_to_earlier(monthly, 1)


def year_over_year(monthly: DataFrame) -> DataFrame:
    return compare_to_earlier(monthly, 12)


def seasonality_index(monthly: DataFrame) -> DataFrame:
    """Mean of a brand's calendar month across years relative to its average month."""
    known = _known_monthly(monthly)
    overall = known.groupBy("product_name").agg(F.avg("items_sold").alias("_overall"))
    per_month = (known.groupBy("product_name", "month")
                 .agg(F.count(F.lit(1)).alias("n_years"), F.avg("items_sold").alias("month_avg")))
    return (per_month.join(overall, "product_name")
            .select("product_name", "month", "n_years", "month_avg",
                    F.when(F.col("_overall") != 0,
                           F.col("month_avg") / F.col("_overall")).alias("index")))


def brand_daily_totals(refined_sales: DataFrame) -> DataFrame:
    """Items per brand and date; rows without a date or brand and NULL sums dropped."""
    return (refined_sales
            .where(F.col("year").isNotNull() & F.col("month").isNotNull()
                   & F.col("day").isNotNull() & F.col("product_name").isNotNull())
            .groupBy("product_name", F.make_date("year", "month", "day").alias("sale_date"))
            .agg(F.sum("items_sold").alias("items_sold"))
            .where(F.col("items_sold").isNotNull()))


def trailing_total(daily: DataFrame, days: int = 28) -> DataFrame:
    """Each brand-day with the sum of the brand's totals over the last ``days`` days."""
    w = (Window.partitionBy("product_name").orderBy(F.unix_date("sale_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn(f"rolling_{days}_day", F.sum("items_sold").over(w))


def year_to_date(daily: DataFrame) -> DataFrame:
    """Each brand-day with the running total since January 1 of its year."""
    w = (Window.partitionBy("product_name", F.year("sale_date")).orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ytd_items_sold", F.sum("items_sold").over(w))


def top_with_ties(df: DataFrame, group: list[str], value: str, n: int) -> DataFrame:
    """Rows whose rank by ``value`` (descending) within ``group`` is at most ``n``."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def top_brands_per_month(units_by_month: DataFrame, n: int = 5) -> DataFrame:
    known = units_by_month.where(F.col("month").isNotNull() & F.col("year").isNotNull()
                                 & F.col("product_name").isNotNull()
                                 & F.col("total_units_sold").isNotNull())
    return top_with_ties(known, ["year", "month"], "total_units_sold", n).select(
        "year", "month", "product_name", "total_units_sold", "rank")


def top_sites_per_brand(enriched_sales: DataFrame, n: int = 3) -> DataFrame:
    per_site = (enriched_sales.where(F.col("product_name").isNotNull())
                .groupBy("product_name", "site_code")
                .agg(F.sum("items_sold").alias("items_sold"))
                .where(F.col("items_sold").isNotNull()))
    return top_with_ties(per_site, ["product_name"], "items_sold", n).select(
        "product_name", "site_code", "items_sold", "rank")


def peak_days(daily: DataFrame) -> DataFrame:
    """Every date on which a brand sold its largest daily total (ties kept)."""
    best = daily.groupBy("product_name").agg(F.max("items_sold").alias("items_sold"))
    return daily.join(best, ["product_name", "items_sold"], "left_semi").select(
        "product_name", "sale_date", "items_sold")


def abc_classes(final_sales: DataFrame, year: int = 2025, a_share: float = 0.8,
                b_share: float = 0.95) -> DataFrame:
    """A/B/C class of each SKU at a site by the cumulative share of the site's items.

    SKUs are ordered by items descending, ties by SKU.  A SKU is A while the
    share of the SKUs before it is below ``a_share``, B below ``b_share``,
    else C.  Sites whose total is not above 0 are left out.  The running
    sums are spread over range blocks (``ordered_running_sum``), so a site
    with a very large assortment is not ranked inside one task.
    """
    per_sku = (final_sales
               .where((F.year("sale_date") == year) & F.col("quantity").isNotNull())
               .groupBy("site_code", "sku").agg(F.sum("quantity").alias("items_sold")))
    site_total = per_sku.groupBy("site_code").agg(F.sum("items_sold").alias("_total"))
    kept = per_sku.join(site_total.where(F.col("_total") > 0), "site_code")
    ranked = ordered_running_sum(kept, ["site_code"],
                                 [F.col("items_sold").desc(), F.col("sku").asc()],
                                 "items_sold", "_cum")
    prev_share = (F.col("_cum") - F.col("items_sold")) / F.col("_total")
    return ranked.select(
        "site_code", "sku", "items_sold",
        (F.col("_cum") / F.col("_total")).alias("cum_share"),
        F.when(prev_share < a_share, "A").when(prev_share < b_share, "B").otherwise("C")
        .alias("class"))
