"""Raw extracts to the typed trusted layer.

No row is dropped, merged or added here: repeated and dirty rows pass
through with NULL where a value does not parse, so the trusted tables keep
the row counts of their sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import with_calendar
from shelfwise.functions.parsing import parse_date, parse_whole_number, units_per_package
from shelfwise.schemas import TRUSTED_PRODUCTS, TRUSTED_SALES, TRUSTED_SITES, TRUSTED_STOCK


def trusted_products(products: DataFrame) -> DataFrame:
    """Catalogue rows with ``units_per_package`` added; leading zeros kept."""
    return (products
            .withColumn("units_per_package", units_per_package("package_type"))
            .select(*TRUSTED_PRODUCTS))


def country_lookup(country_codes: DataFrame) -> DataFrame:
    """Code to name lookup with the trusted column names."""
    return country_codes.select("country_code", "country_name")


def trusted_sites(sites: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sites with ``country`` renamed to ``country_code`` and the country name.

    The lookup is an exact, case-sensitive left join: 'mx', unknown and NULL
    codes keep their row with a NULL name.  The lookup has one row per code, so
    every site row appears exactly once.  It holds ISO country codes (a few
    hundred rows at most), so it is broadcast.
    """
    return (sites.withColumnRenamed("country", "country_code")
            .join(country_lookup(country_codes), "country_code", "left")
            .select(*TRUSTED_SITES))


def trusted_sales(pos_sales: DataFrame) -> DataFrame:
    """Typed sales rows with calendar parts; every raw row is kept."""
    typed = pos_sales.select(
        parse_date("date").alias("full_date"),
        "site_code", "sku",
        parse_whole_number("quantity").alias("quantity"),
    )
    return with_calendar(typed, "full_date").select(*TRUSTED_SALES)


def trusted_stock(stock_levels: DataFrame) -> DataFrame:
    """Typed stock levels, ``stock`` renamed to ``quantity``, with calendar parts."""
    typed = stock_levels.select(
        "site_code", "sku",
        parse_date("date").alias("full_date"),
        parse_whole_number("stock").alias("quantity"),
    )
    return with_calendar(typed, "full_date").select(*TRUSTED_STOCK)
