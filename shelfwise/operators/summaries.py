"""Sums and counts over the enriched facts.

NULL keys form their own groups, every fact row counts (repeats and rows
multiplied by repeated dimension keys included) and NULL amounts are ignored;
a group whose amounts are all NULL sums to NULL.  All totals are 64-bit.
Each aggregate is computed partially before the shuffle, so a hot key only
ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import fold_label


def sales_by_month(enriched_sales: DataFrame) -> DataFrame:
    """Items sold per calendar month, year and brand."""
    return (enriched_sales.groupBy("month", "year", "product_name")
            .agg(F.sum("items_sold").alias("items_sold")))


def sales_by_weekday(enriched_sales: DataFrame) -> DataFrame:
    """Total (not mean) items sold per weekday name, month, year and brand."""
    return (enriched_sales.groupBy("weekday_name", "month", "year", "product_name")
            .agg(F.sum("items_sold").alias("items_sold")))


def units_by_month(enriched_sales: DataFrame) -> DataFrame:
    """Units (items times pack size) sold per month, year and brand."""
    return (enriched_sales.groupBy("month", "year", "product_name")
            .agg(F.sum("units_sold").alias("total_units_sold")))


def sales_by_day(enriched_sales: DataFrame) -> DataFrame:
    """Company-wide items sold per calendar day; unparsed dates form one group."""
    return (enriched_sales.groupBy("year", "month", "day")
            .agg(F.sum("items_sold").alias("daily_sales")))


def stockout_counts(enriched_stock: DataFrame) -> DataFrame:
    """Zero-stock rows per brand and country, in a column named ``count``.

    Only a level of exactly 0 counts; NULL and negative levels do not.  Two
    sites out on the same day count 2.  The filter runs before the joins.
    """
    return (enriched_stock.where(F.col("items_in_stock") == 0)
            .groupBy("product_name", "country_name").count())


def stockout_counts_before_join(stock: DataFrame, products: DataFrame,
                                sites: DataFrame) -> DataFrame:
    """``stockout_counts`` with the zero-stock rows counted per site and SKU first.

    A (site, SKU) count meeting k product rows and m site rows contributes
    k x m copies of itself, exactly as its rows would, so summing the counts
    after the joins equals counting joined rows; the joins see one row per
    stocked-out pair instead of one per stock-out day.
    """
    zero = (stock.where(F.col("quantity") == 0)
            .groupBy("site_code", "sku").agg(F.count(F.lit(1)).alias("_n")))
    joined = (zero.join(products.select("sku", F.col("brand_name").alias("product_name")),
                        "sku", "left")
              .join(sites.select("site_code", "country_name"), "site_code", "left"))
    return (joined.groupBy("product_name", "country_name")
            .agg(F.sum("_n").alias("count")))


def sales_by_country_month(enriched_sales: DataFrame) -> DataFrame:
    """Items and units sold and distinct selling sites per country and month."""
    return (enriched_sales.groupBy("country_name", "year", "month")
            .agg(F.sum("items_sold").alias("items_sold"),
                 F.sum("units_sold").alias("units_sold"),
                 F.countDistinct("site_code").alias("n_sites")))


def sales_by_channel_month(enriched_sales: DataFrame) -> DataFrame:
    """Items sold and rows per folded channel label and month."""
    return (enriched_sales.withColumn("channel_key", fold_label("channel"))
            .groupBy("channel_key", "year", "month")
            .agg(F.sum("items_sold").alias("items_sold"),
                 F.count(F.lit(1)).alias("n_rows")))


def weekday_share(enriched_sales: DataFrame) -> DataFrame:
    """Share of each brand's items that falls on each weekday, over all history."""
    per_day = (enriched_sales
               .where(F.col("weekday_name").isNotNull() & F.col("product_name").isNotNull())
               .groupBy("product_name", "weekday_name")
               .agg(F.sum("items_sold").alias("items_sold")))
    brand = (per_day.groupBy("product_name")
             .agg(F.sum("items_sold").alias("brand_total")))
    return (per_day.join(brand, "product_name")
            .select("product_name", "weekday_name", "items_sold",
                    F.when(F.col("brand_total") != 0,
                           F.col("items_sold") / F.col("brand_total")).alias("share")))
