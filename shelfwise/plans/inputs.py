"""Binding raw tables and building the shared trusted and enriched layers lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import enrich, standardize
from shelfwise.sources.tables import read_raw


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw extract below ``root``, columns bound by name."""
    return read_raw(spark, root, name)


def trusted_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with units per package."""
    return standardize.trusted_products(raw(spark, root, "products"))


def trusted_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites with country code and country name."""
    return standardize.trusted_sites(raw(spark, root, "sites"), raw(spark, root, "country_codes"))


def trusted_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales rows with calendar parts."""
    return standardize.trusted_sales(raw(spark, root, "pos_sales"))


def trusted_stock(spark: SparkSession, root: str) -> DataFrame:
    """Typed stock rows with calendar parts."""
    return standardize.trusted_stock(raw(spark, root, "stock_levels"))


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales joined to product and site attributes, with units sold."""
    return enrich.enrich_sales(trusted_sales(spark, root), trusted_products(spark, root),
                               raw(spark, root, "sites").withColumnRenamed("country", "country_code"),
                               standardize.country_lookup(raw(spark, root, "country_codes")))


def enriched_sales_summed(spark: SparkSession, root: str,
                          keys: tuple[str, ...] = ()) -> DataFrame:
    """Enriched sales summed per site, SKU and ``keys`` before the dimension joins."""
    return enrich.enrich_sales_totals(trusted_sales(spark, root), trusted_products(spark, root),
                                      trusted_sites(spark, root), keys)


def enriched_sales_by_month(spark: SparkSession, root: str,
                            extra: tuple[str, ...] = ()) -> DataFrame:
    """Enriched sales summed per site, SKU, year and month (and ``extra`` keys)."""
    return enriched_sales_summed(spark, root, ("year", "month", *extra))


def enriched_stock(spark: SparkSession, root: str) -> DataFrame:
    """Typed stock levels joined to product and site attributes, with units in stock."""
    return enrich.enrich_stock(trusted_stock(spark, root), trusted_products(spark, root),
                               raw(spark, root, "sites").withColumnRenamed("country", "country_code"),
                               standardize.country_lookup(raw(spark, root, "country_codes")))


def refined_sales(spark: SparkSession, root: str) -> DataFrame:
    """Wide serving table of sales."""
    return enrich.refined_sales(enriched_sales(spark, root))


def refined_stock(spark: SparkSession, root: str) -> DataFrame:
    """Wide serving table of stock levels."""
    return enrich.refined_stock(enriched_stock(spark, root))


# Reference SQL (DuckDB dialect) of the shared layers, over the raw tables
# registered as views under their names.  The jobs' own reference queries
# append their CTEs and final SELECT to this prefix; tests compare each job
# with its reference query.
def _sql_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _sql_number(c: str) -> str:
    t = f"regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


SHARED_CTES_SQL = f"""
WITH trusted_products AS (
  SELECT sku, category, package_type, brand_name, barcode,
         CASE WHEN lower(package_type) = 'single' THEN 1
              ELSE TRY_CAST(NULLIF(regexp_extract(package_type, '^([0-9]+)', 1), '') AS INTEGER)
         END AS units_per_package
  FROM products),
trusted_sites AS (
  SELECT s.country AS country_code, s.site_code, s.city, s.zip_code, s.channel, c.country_name
  FROM sites s LEFT JOIN country_codes c ON s.country = c.country_code),
trusted_sales AS (
  SELECT d AS full_date, site_code, sku, q AS quantity, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         dayname(d) AS weekday_name
  FROM (SELECT *, {_sql_date('date')} AS d, {_sql_number('quantity')} AS q FROM pos_sales)),
trusted_stock AS (
  SELECT site_code, sku, d AS full_date, q AS quantity, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         dayname(d) AS weekday_name
  FROM (SELECT *, {_sql_date('date')} AS d, {_sql_number('stock')} AS q FROM stock_levels)),
enriched_sales AS (
  SELECT f.site_code, f.sku, f.quantity AS items_sold, f.year, f.month, f.day, f.weekday_name,
         p.category, p.package_type, p.brand_name AS product_name, p.barcode,
         p.units_per_package, s.city, s.zip_code, s.channel, s.country_name,
         f.quantity * p.units_per_package AS units_sold
  FROM trusted_sales f LEFT JOIN trusted_products p ON f.sku = p.sku
  LEFT JOIN trusted_sites s ON f.site_code = s.site_code),
enriched_stock AS (
  SELECT f.site_code, f.sku, f.quantity AS items_in_stock, f.year, f.month, f.day,
         f.weekday_name, p.category, p.package_type, p.brand_name AS product_name, p.barcode,
         p.units_per_package, s.city, s.zip_code, s.channel, s.country_name,
         f.quantity * p.units_per_package AS units_in_stock
  FROM trusted_stock f LEFT JOIN trusted_products p ON f.sku = p.sku
  LEFT JOIN trusted_sites s ON f.site_code = s.site_code),
refined_sales AS (
  SELECT site_code, sku, items_sold, year, month, day, weekday_name, category, product_name,
         units_per_package, city, channel, country_name FROM enriched_sales),
refined_stock AS (
  SELECT site_code, sku, items_in_stock, year, month, day, weekday_name, category,
         product_name, units_per_package, city, channel, country_name FROM enriched_stock),
typed_sales AS (
  SELECT {_sql_date('date')} AS sale_date, site_code, sku, {_sql_number('quantity')} AS quantity,
         loaded_at, batch_id
  FROM pos_sales),
final_sales AS (
  SELECT sale_date, site_code, sku, quantity, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_date, site_code, sku
                                 ORDER BY loaded_at DESC, quantity DESC NULLS LAST) AS rn
    FROM typed_sales WHERE sale_date IS NOT NULL) WHERE rn = 1),
day_levels AS (
  SELECT site_code, sku, date, min(level) AS level FROM (
    SELECT site_code, sku, {_sql_date('date')} AS date, {_sql_number('stock')} AS level
    FROM stock_levels) WHERE date IS NOT NULL
  GROUP BY site_code, sku, date HAVING min(level) IS NOT NULL),
monthly_units AS (
  SELECT month, year, product_name, sum(units_sold) AS total_units_sold
  FROM enriched_sales GROUP BY month, year, product_name),
brand_daily AS (
  SELECT product_name, make_date(year, month, day) AS sale_date, sum(items_sold) AS items_sold
  FROM refined_sales
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND product_name IS NOT NULL
  GROUP BY product_name, make_date(year, month, day)
  HAVING sum(items_sold) IS NOT NULL)
"""

TRUSTED_PRODUCTS_SQL = SHARED_CTES_SQL + "SELECT * FROM trusted_products"
TRUSTED_SITES_SQL = SHARED_CTES_SQL + "SELECT * FROM trusted_sites"
TRUSTED_SALES_SQL = SHARED_CTES_SQL + "SELECT * FROM trusted_sales"
TRUSTED_STOCK_SQL = SHARED_CTES_SQL + "SELECT * FROM trusted_stock"
ENRICHED_SALES_SQL = SHARED_CTES_SQL + "SELECT * FROM enriched_sales"
ENRICHED_STOCK_SQL = SHARED_CTES_SQL + "SELECT * FROM enriched_stock"
REFINED_SALES_SQL = SHARED_CTES_SQL + "SELECT * FROM refined_sales"
REFINED_STOCK_SQL = SHARED_CTES_SQL + "SELECT * FROM refined_stock"

RECURSIVE_SHARED_CTES_SQL = SHARED_CTES_SQL.replace("WITH ", "WITH RECURSIVE ", 1)

# Raw sales with exact-match flags for unknown site and SKU codes.
FLAGGED_SALES_SQL = """,
flagged AS (
  SELECT r.*, r.site_code IS NULL OR r.site_code NOT IN (SELECT site_code FROM sites
                                                         WHERE site_code IS NOT NULL)
           AS unknown_site,
         r.sku IS NULL OR r.sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)
           AS unknown_sku
  FROM pos_sales r)"""

