"""Facts joined to product and site attributes, and the serving tables.

Both joins are exact, case-sensitive left joins, in the order products then
sites.  A fact meeting k product rows and m site rows yields k x m rows, so
repeated dimension keys multiply facts exactly as a plain join does; a fact
with no match stays once with NULL attributes.

Scale: the dimensions grow with the catalogue, so no broadcast is forced.
With AQE on, Spark measures each side after its shuffle and switches to a
broadcast join only when the measured side is small, otherwise it keeps the
sort-merge join and splits partitions of hot keys (one distributor site can
hold a large share of the fact rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import ENRICHED_SALES, ENRICHED_STOCK, REFINED_SALES, REFINED_STOCK

_PRODUCT_ATTRS = ["sku", "category", "package_type", "brand_name", "barcode",
                  "units_per_package"]
_SITE_ATTRS = ["site_code", "city", "zip_code", "channel", "country_name"]


def _enrich(fact: DataFrame, products: DataFrame, sites: DataFrame, amount: str,
            units: str, countries: DataFrame | None = None) -> DataFrame:
    joined = fact.join(products.select(*_PRODUCT_ATTRS), "sku", "left")
    if countries is None:
        joined = joined.join(sites.select(*_SITE_ATTRS), "site_code", "left")
    else:
        # Spark takes the size of a join for the product of its sides.  Joined one after
        # the other, small tables are known to be small, and the facts aren't shuffled.
        joined = (joined.join(sites.select(*_SITE_ATTRS[:-1], "country_code"), "site_code", "left")
                  .join(countries.select("country_code", "country_name"), "country_code", "left"))
    return (joined
            .withColumnRenamed("brand_name", "product_name")
            .withColumnRenamed("quantity", amount)
            .withColumn(units, F.try_multiply(F.col(amount),
                                             F.col("units_per_package").cast("bigint"))))


def enrich_sales(sales: DataFrame, products: DataFrame, sites: DataFrame,
                 countries: DataFrame | None = None) -> DataFrame:
    """Trusted sales with product and site attributes and ``units_sold``.

    With ``countries`` (country_code, country_name) ``sites`` needs no country names.
    """
    return _enrich(sales, products, sites, "items_sold", "units_sold", countries).select(*ENRICHED_SALES)


def enrich_sales_totals(sales: DataFrame, products: DataFrame, sites: DataFrame,
                        keys: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Enriched sales summed to (site_code, sku, *keys) before the joins.

    Aggregating first is exact for sums: a group that meets k product rows
    and m site rows yields k x m rows each carrying the group's sum, just as
    its raw rows would have (a group of only NULL quantities stays NULL).
    Totals of ``items_sold`` and ``units_sold`` over any grouping of these
    columns therefore equal those over ``enrich_sales``; row counts do not.
    The fact table is reduced (partially, before its shuffle) to one row per
    site, SKU and period, so the dimension joins no longer shuffle raw rows.
    ``units_sold`` is the group's items times the pack size.
    """
    pre = (sales.groupBy("site_code", "sku", *keys)
           .agg(F.sum("quantity").alias("quantity")))
    cols = ["site_code", "sku", "items_sold", *keys, "category", "product_name",
            "units_per_package", "city", "channel", "country_name", "units_sold"]
    return _enrich(pre, products, sites, "items_sold", "units_sold").select(*cols)


def enrich_stock(stock: DataFrame, products: DataFrame, sites: DataFrame,
                 countries: DataFrame | None = None) -> DataFrame:
    """Trusted stock with product and site attributes and ``units_in_stock``; see ``enrich_sales``."""
    return _enrich(stock, products, sites, "items_in_stock",
                   "units_in_stock", countries).select(*ENRICHED_STOCK)


def refined_sales(enriched_sales: DataFrame) -> DataFrame:
    """Wide serving table of sales without units, zip code, barcode and package type."""
    return enriched_sales.select(*REFINED_SALES)


def refined_stock(enriched_stock: DataFrame) -> DataFrame:
    """Wide serving table of stock without units, zip code, barcode and package type."""
    return enriched_stock.select(*REFINED_STOCK)
