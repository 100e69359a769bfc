"""Read-only SQL retrieval over the refined serving tables.

``register_serving_views`` exposes the refined tables as temporary views;
``ask`` runs a caller's SELECT with bound parameters.  The statement is
embedded as a subquery, where only a query is valid, so DDL and DML are
rejected by Spark's own parser before anything runs.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import inputs, layers, reports
from shelfwise.session import work_dir

SERVING_VIEWS = ["sales", "stock", "summary_sales_month", "summary_sales_per_weekday",
                 "monthly_popularity_score", "special_days_for_sales", "summary_no_stock_days"]


def serving_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The refined serving tables built from the raw extracts below ``root``."""
    raw = {n: inputs.raw(spark, root, n)
           for n in ("products", "sites", "pos_sales", "stock_levels", "country_codes")}
    return layers.build_refined(layers.build_trusted(raw))


def register_serving_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view under its name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def ask(spark: SparkSession, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run a read-only query (SELECT or WITH) with named ``:param`` markers bound."""
    statement = sql.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM ({statement}\n) AS answer", args=args or {})


def register_stored_views(spark: SparkSession, refined_root: str, fmt: str = "parquet") -> list[str]:
    """Offer the refined tables stored below ``refined_root`` to SQL by name.

    Only these tables are read, so raw and trusted data may be gone.
    """
    return register_serving_views(spark, layers.read_refined(spark, refined_root, fmt))


# A sample retrieval: each brand's best day of a given year, from the serving sales.
BEST_DAY_OF_YEAR_SQL = """
WITH daily AS (
  SELECT product_name, make_date(year, month, day) AS sale_date, sum(items_sold) AS items_sold
  FROM sales
  WHERE year = :year AND product_name IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY product_name, make_date(year, month, day)
)
SELECT product_name, sale_date, items_sold
FROM (SELECT *, rank() OVER (PARTITION BY product_name ORDER BY items_sold DESC) AS r
      FROM daily WHERE items_sold IS NOT NULL)
WHERE r = 1
"""


def adhoc_sql_retrieval(spark: SparkSession, root: str, sql: str = BEST_DAY_OF_YEAR_SQL,
                        args: dict[str, Any] | None = None) -> DataFrame:
    """Register the serving views over ``root`` and answer ``sql`` with ``args``."""
    register_serving_views(spark, serving_tables(spark, root))
    return ask(spark, sql, args if args is not None else {"year": 2025})


# A year of every brand, from the stored summaries alone.
BRAND_SCORECARD_SQL = """
WITH year_sales AS (
  SELECT product_name, sum(items_sold) AS items_sold,
         max_by(month, struct(items_sold, -month)) FILTER (WHERE items_sold IS NOT NULL) AS best_month
  FROM summary_sales_month WHERE year = :year AND product_name IS NOT NULL GROUP BY product_name),
scores AS (
  SELECT product_name, avg(popularity_score) AS mean_score
  FROM monthly_popularity_score WHERE year = :year GROUP BY product_name),
outs AS (
  SELECT product_name, sum(`count`) AS no_stock_days FROM summary_no_stock_days GROUP BY product_name)
SELECT s.product_name, s.items_sold, s.best_month, p.mean_score, coalesce(o.no_stock_days, 0) AS no_stock_days
FROM year_sales s LEFT JOIN scores p ON s.product_name = p.product_name
LEFT JOIN outs o ON s.product_name = o.product_name
"""


def stored_layer_brand_scorecard(spark: SparkSession, root: str, year: int = 2025,
                                 refined_root: str | None = None) -> DataFrame:
    """A year's sales, best month, popularity and stock-outs of every brand, asked in SQL.

    With ``refined_root`` the stored tables there answer, and ``root`` isn't
    read; otherwise the refined layer is stored from ``root`` first.
    """
    if refined_root is None:
        base = work_dir(spark, "layers")
        refined_root = f"{base}/refined"
        layers.full_refresh(spark, root, f"{base}/trusted", refined_root)
    register_stored_views(spark, refined_root)
    return ask(spark, BRAND_SCORECARD_SQL, {"year": year})


STORED_LAYER_BRAND_SCORECARD_SQL = inputs.SHARED_CTES_SQL + f""",
months AS ({reports.SUMMARY_SALES_MONTH_SQL}),
popular AS (SELECT product_name, avg(popularity_score) AS mean_score
            FROM ({reports.MONTHLY_POPULARITY_SCORE_SQL}) WHERE year = 2025 GROUP BY product_name),
outs AS (SELECT product_name, count(*) AS n FROM enriched_stock WHERE items_in_stock = 0 GROUP BY product_name)
SELECT m.product_name, sum(m.items_sold) AS items_sold, arg_max(m.month, (m.items_sold, -m.month))
         FILTER (WHERE m.items_sold IS NOT NULL) AS best_month,
       any_value(p.mean_score) AS mean_score, CAST(coalesce(any_value(o.n), 0) AS BIGINT) AS no_stock_days
FROM months m LEFT JOIN popular p ON m.product_name = p.product_name LEFT JOIN outs o ON m.product_name = o.product_name
WHERE m.year = 2025 AND m.product_name IS NOT NULL GROUP BY m.product_name"""

# Reference SQL (DuckDB dialect) of the default retrieval (year 2025) over the
# raw tables; see inputs.
ADHOC_SQL_RETRIEVAL_SQL = inputs.SHARED_CTES_SQL + """,
daily AS (
  SELECT product_name, make_date(year, month, day) AS sale_date, sum(items_sold) AS items_sold
  FROM refined_sales
  WHERE year = 2025 AND product_name IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  GROUP BY product_name, make_date(year, month, day))
SELECT product_name, sale_date, items_sold FROM daily
WHERE items_sold IS NOT NULL
QUALIFY rank() OVER (PARTITION BY product_name ORDER BY items_sold DESC) = 1"""
