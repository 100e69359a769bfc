"""Jobs comparing brands over time and ranking brands and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import trends
from shelfwise.plans import inputs, reports


def brand_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's monthly items next to its previous calendar month."""
    return trends.month_over_month(reports.summary_sales_month(spark, root))


def brand_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's monthly items next to the same month one year earlier."""
    return trends.year_over_year(reports.summary_sales_month(spark, root))


def brand_seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """A brand's mean items per calendar month relative to its average month."""
    return trends.seasonality_index(reports.summary_sales_month(spark, root))


def brand_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Items per brand and date from the serving sales."""
    return trends.brand_daily_totals(inputs.refined_sales(spark, root))


def rolling_28_day_brand_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's daily items with the trailing 28-day total."""
    return trends.trailing_total(brand_daily_totals(spark, root), 28)


def brand_sales_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's daily items with the running total since January 1."""
    return trends.year_to_date(brand_daily_totals(spark, root))


def peak_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Every day on which each brand sold its largest daily total."""
    return trends.peak_days(brand_daily_totals(spark, root))


def top_brands_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling brands by units in each month, ties kept."""
    return trends.top_brands_per_month(reports.monthly_units_by_brand(spark, root))


def top_sites_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """The three sites selling the most items of each brand, ties kept."""
    return trends.top_sites_per_brand(inputs.enriched_sales_summed(spark, root))


# Reference SQL (DuckDB dialect) of these jobs over the raw tables; see inputs.
_S = inputs.SHARED_CTES_SQL
_MONTHLY = """,
m AS (SELECT product_name, year, month, sum(items_sold) AS items_sold
      FROM enriched_sales GROUP BY month, year, product_name),
k AS (SELECT *, year * 12 + month - 1 AS mi FROM m
      WHERE month IS NOT NULL AND year IS NOT NULL AND product_name IS NOT NULL
        AND items_sold IS NOT NULL)"""


def _compare_sql(back: int) -> str:
    return _S + _MONTHLY + f"""
SELECT c.product_name, c.year, c.month, c.items_sold, p.items_sold AS prev_items_sold,
       c.items_sold - p.items_sold AS change,
       (c.items_sold - p.items_sold) / nullif(p.items_sold, 0) AS pct_change
FROM k c LEFT JOIN k p ON c.product_name = p.product_name AND p.mi = c.mi - {back}"""


BRAND_MONTH_OVER_MONTH_SQL = _compare_sql(1)
BRAND_YEAR_OVER_YEAR_SQL = _compare_sql(12)

BRAND_SEASONALITY_INDEX_SQL = _S + _MONTHLY + """,
o AS (SELECT product_name, avg(items_sold) AS overall FROM k GROUP BY product_name)
SELECT k.product_name, k.month, count(*) AS n_years, avg(k.items_sold) AS month_avg,
       avg(k.items_sold) / nullif(any_value(o.overall), 0) AS index
FROM k JOIN o ON k.product_name = o.product_name GROUP BY k.product_name, k.month"""

ROLLING_28_DAY_BRAND_SALES_SQL = _S + """
SELECT product_name, sale_date, items_sold,
       sum(items_sold) OVER (PARTITION BY product_name ORDER BY sale_date
                             RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
         AS rolling_28_day
FROM brand_daily"""

BRAND_SALES_YEAR_TO_DATE_SQL = _S + """
SELECT product_name, sale_date, items_sold,
       sum(items_sold) OVER (PARTITION BY product_name, year(sale_date) ORDER BY sale_date)
         AS ytd_items_sold
FROM brand_daily"""

PEAK_SALES_DAYS_SQL = _S + """
SELECT product_name, sale_date, items_sold FROM brand_daily
QUALIFY items_sold = max(items_sold) OVER (PARTITION BY product_name)"""

TOP_BRANDS_PER_MONTH_SQL = _S + """
SELECT year, month, product_name, total_units_sold,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY total_units_sold DESC) AS INTEGER)
         AS rank
FROM monthly_units
WHERE month IS NOT NULL AND year IS NOT NULL AND product_name IS NOT NULL
  AND total_units_sold IS NOT NULL
QUALIFY rank <= 5"""

TOP_SITES_PER_BRAND_SQL = _S + """
SELECT product_name, site_code, items_sold,
       CAST(rank() OVER (PARTITION BY product_name ORDER BY items_sold DESC) AS INTEGER) AS rank
FROM (SELECT product_name, site_code, sum(items_sold) AS items_sold FROM enriched_sales
      WHERE product_name IS NOT NULL GROUP BY product_name, site_code
      HAVING sum(items_sold) IS NOT NULL)
QUALIFY rank <= 3"""
