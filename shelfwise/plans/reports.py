"""Sales and stock reports over the enriched layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import insights, summaries
from shelfwise.plans import inputs


# Sum-only reports start from sales pre-aggregated per site, SKU and month
# (``enrich_sales_totals``): exact for sums, and the dimension joins then see
# one row per site, SKU and month instead of every raw row.

def summary_sales_month(spark: SparkSession, root: str) -> DataFrame:
    """Items sold per calendar month, year and brand."""
    return summaries.sales_by_month(inputs.enriched_sales_by_month(spark, root))


def summary_sales_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Total items sold per weekday name, month, year and brand."""
    return summaries.sales_by_weekday(
        inputs.enriched_sales_by_month(spark, root, ("weekday_name",)))


def monthly_units_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per month, year and brand."""
    return summaries.units_by_month(inputs.enriched_sales_by_month(spark, root))


def monthly_brand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per month: min, discrete quartiles and max of the brands' unit totals."""
    return insights.monthly_brand_quantiles(monthly_units_by_brand(spark, root))


def monthly_popularity_score(spark: SparkSession, root: str) -> DataFrame:
    """Each brand scored 0..100 against the brands of its month."""
    return insights.popularity(monthly_units_by_brand(spark, root))


def popularity_score_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each brand scored against its peers in the same country and month."""
    return insights.popularity_by_country(inputs.enriched_sales_by_month(spark, root))


def daily_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide items sold per calendar day."""
    return summaries.sales_by_day(inputs.enriched_sales(spark, root))


def daily_sales_fences(spark: SparkSession, root: str) -> DataFrame:
    """Per year and month: discrete quartiles of daily totals and Tukey fences."""
    return insights.daily_fences(daily_sales_totals(spark, root), ["year", "month"])


def special_days_for_sales(spark: SparkSession, root: str) -> DataFrame:
    """Days whose company-wide items lie strictly outside their month's fences."""
    return insights.special_days(daily_sales_totals(spark, root))


def special_days_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Days whose items in a country lie outside that country's monthly fences."""
    return insights.special_days_by_country(inputs.enriched_sales(spark, root))


def summary_no_stock_days(spark: SparkSession, root: str) -> DataFrame:
    """Zero-stock site-SKU-day rows per brand and country."""
    return summaries.stockout_counts_before_join(inputs.trusted_stock(spark, root),
                                                 inputs.trusted_products(spark, root),
                                                 inputs.trusted_sites(spark, root))


def sales_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Items, units and active sites per country and month."""
    return summaries.sales_by_country_month(inputs.enriched_sales_by_month(spark, root))


def sales_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    """Items sold per folded channel label and month."""
    return summaries.sales_by_channel_month(inputs.enriched_sales(spark, root))


def weekday_share_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Share of each brand's items sold on each weekday."""
    return summaries.weekday_share(inputs.enriched_sales_summed(spark, root, ("weekday_name",)))


# Reference SQL (DuckDB dialect) of these jobs over the raw tables; see inputs.
_S = inputs.SHARED_CTES_SQL

SUMMARY_SALES_MONTH_SQL = _S + """
SELECT month, year, product_name, sum(items_sold) AS items_sold
FROM enriched_sales GROUP BY month, year, product_name"""

SUMMARY_SALES_PER_WEEKDAY_SQL = _S + """
SELECT weekday_name, month, year, product_name, sum(items_sold) AS items_sold
FROM enriched_sales GROUP BY weekday_name, month, year, product_name"""

MONTHLY_UNITS_BY_BRAND_SQL = _S + "SELECT * FROM monthly_units"

_QUANTILES = """
  SELECT month, year, min(total_units_sold) AS min_sold,
         CAST(quantile_disc(total_units_sold, 0.25) AS DOUBLE) AS p25,
         CAST(quantile_disc(total_units_sold, 0.5) AS DOUBLE) AS p50,
         CAST(quantile_disc(total_units_sold, 0.75) AS DOUBLE) AS p75,
         max(total_units_sold) AS max_sold
  FROM monthly_units GROUP BY month, year"""

MONTHLY_BRAND_QUANTILES_SQL = _S + _QUANTILES


def _score_sql(x: str, top_default: str) -> str:
    top = f"80 + (20 * ({x} - p75)) / nullif(max_sold - p75, 0)"
    if top_default:
        top = f"coalesce({top}, {top_default})"
    raw = (f"CASE WHEN {x} >= p75 THEN {top} "
           f"WHEN {x} >= p50 THEN 50 + (30 * ({x} - p50)) / nullif(p75 - p50, 0) "
           f"WHEN {x} >= p25 THEN 20 + (30 * ({x} - p25)) / nullif(p50 - p25, 0) "
           f"ELSE (20 * ({x} - min_sold)) / nullif(p25 - min_sold, 0) END")
    return f"CAST(least(greatest(coalesce({raw}, 0), 0), 100) AS DOUBLE)"


MONTHLY_POPULARITY_SCORE_SQL = _S + f""",
q AS ({_QUANTILES})
SELECT u.month, u.year, u.product_name, u.total_units_sold, q.min_sold, q.max_sold,
       {_score_sql('u.total_units_sold', '')} AS popularity_score
FROM monthly_units u JOIN q ON u.month = q.month AND u.year = q.year"""

POPULARITY_SCORE_BY_COUNTRY_SQL = _S + f""",
t AS (SELECT country_name, month, year, product_name, sum(units_sold) AS total_units_sold
      FROM enriched_sales WHERE month IS NOT NULL AND year IS NOT NULL
      GROUP BY country_name, month, year, product_name),
q AS (SELECT country_name, month, year, min(total_units_sold) AS min_sold,
             CAST(quantile_disc(total_units_sold, 0.25) AS DOUBLE) AS p25,
             CAST(quantile_disc(total_units_sold, 0.5) AS DOUBLE) AS p50,
             CAST(quantile_disc(total_units_sold, 0.75) AS DOUBLE) AS p75,
             max(total_units_sold) AS max_sold
      FROM t GROUP BY country_name, month, year)
SELECT t.country_name, t.month, t.year, t.product_name, t.total_units_sold,
       {_score_sql('t.total_units_sold', '')} AS popularity_score
FROM t JOIN q ON t.country_name IS NOT DISTINCT FROM q.country_name
 AND t.month = q.month AND t.year = q.year"""

_DAILY = """
daily AS (SELECT year, month, day, sum(items_sold) AS daily_sales
          FROM enriched_sales GROUP BY year, month, day),
fences AS (
  SELECT year, month, q1, q3, q1 - 1.5 * (q3 - q1) AS monthly_lower_bound,
         q3 + 1.5 * (q3 - q1) AS monthly_upper_bound
  FROM (SELECT year, month, CAST(quantile_disc(daily_sales, 0.25) AS DOUBLE) AS q1,
               CAST(quantile_disc(daily_sales, 0.75) AS DOUBLE) AS q3
        FROM daily GROUP BY year, month))"""

DAILY_SALES_TOTALS_SQL = _S + "," + _DAILY + "\nSELECT * FROM daily"
DAILY_SALES_FENCES_SQL = _S + "," + _DAILY + "\nSELECT * FROM fences"
SPECIAL_DAYS_FOR_SALES_SQL = _S + "," + _DAILY + """
SELECT d.year, d.month, d.day, d.daily_sales, f.monthly_lower_bound, f.monthly_upper_bound
FROM daily d JOIN fences f ON d.year = f.year AND d.month = f.month
WHERE d.daily_sales < f.monthly_lower_bound OR d.daily_sales > f.monthly_upper_bound"""

SPECIAL_DAYS_BY_COUNTRY_SQL = _S + """,
daily AS (SELECT country_name, year, month, day, sum(items_sold) AS daily_sales
          FROM enriched_sales
          WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
          GROUP BY country_name, year, month, day),
fences AS (
  SELECT country_name, year, month, q1 - 1.5 * (q3 - q1) AS monthly_lower_bound,
         q3 + 1.5 * (q3 - q1) AS monthly_upper_bound
  FROM (SELECT country_name, year, month,
               CAST(quantile_disc(daily_sales, 0.25) AS DOUBLE) AS q1,
               CAST(quantile_disc(daily_sales, 0.75) AS DOUBLE) AS q3
        FROM daily GROUP BY country_name, year, month))
SELECT d.country_name, d.year, d.month, d.day, d.daily_sales, f.monthly_lower_bound,
       f.monthly_upper_bound
FROM daily d JOIN fences f ON d.country_name IS NOT DISTINCT FROM f.country_name
 AND d.year = f.year AND d.month = f.month
WHERE d.daily_sales < f.monthly_lower_bound OR d.daily_sales > f.monthly_upper_bound"""

SUMMARY_NO_STOCK_DAYS_SQL = _S + """
SELECT product_name, country_name, count(*) AS count
FROM enriched_stock WHERE items_in_stock = 0 GROUP BY product_name, country_name"""

SALES_BY_COUNTRY_MONTH_SQL = _S + """
SELECT country_name, year, month, sum(items_sold) AS items_sold, sum(units_sold) AS units_sold,
       count(DISTINCT site_code) AS n_sites
FROM enriched_sales GROUP BY country_name, year, month"""

SALES_BY_CHANNEL_MONTH_SQL = _S + """
SELECT regexp_replace(lower(regexp_replace(channel, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')), '[ \\t\\n\\x0B\\f\\r]+', '-', 'g')
         AS channel_key,
       year, month, sum(items_sold) AS items_sold, count(*) AS n_rows
FROM enriched_sales GROUP BY ALL"""

WEEKDAY_SHARE_BY_BRAND_SQL = _S + """,
w AS (SELECT product_name, weekday_name, sum(items_sold) AS items_sold
      FROM enriched_sales WHERE weekday_name IS NOT NULL AND product_name IS NOT NULL
      GROUP BY product_name, weekday_name)
SELECT product_name, weekday_name, items_sold,
       items_sold / nullif(sum(items_sold) OVER (PARTITION BY product_name), 0) AS share
FROM w"""
