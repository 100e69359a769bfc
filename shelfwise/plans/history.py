"""History, popularity, forecast and restock jobs (answers for all brands at once)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import enrich, history, insights, stock, summaries
from shelfwise.plans import inputs, reports
from shelfwise.plans.params import AS_OF, REPLAY_FIRST, REPLAY_LAST, TARGET_MONTH, TARGET_YEAR
from shelfwise.session import work_dir


def _dated(spark: SparkSession, root: str, as_of: dt.date, *keys: str) -> DataFrame:
    """Sales dated up to ``as_of``, summed per site, SKU and ``keys`` before the dimensions are joined."""
    dated = inputs.trusted_sales(spark, root).where(F.col("full_date") <= F.lit(as_of))
    return enrich.enrich_sales_totals(dated, inputs.trusted_products(spark, root), inputs.trusted_sites(spark, root), keys)


def sales_history_by_year(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Items per brand and year up to the cutoff."""
    return history.history_by_year(_dated(spark, root, as_of, "year"))


def sales_history_by_month(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per brand and calendar month: statistics of that month's totals across years up to the cutoff."""
    return history.history_by_month(_dated(spark, root, as_of, "year", "month"))


def sales_history_by_day(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per brand and calendar day: statistics of that day's totals across years up to the cutoff."""
    return history.history_by_day(_dated(spark, root, as_of, "year", "month", "day"))


def planning_scores(spark: SparkSession, root: str) -> DataFrame:
    """Monthly popularity where a month's flat top scores 100 instead of 0."""
    return insights.popularity(reports.monthly_units_by_brand(spark, root), flat_top=100.0)


def popularity_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per brand and calendar month: years scored and mean, min and max score up to the cutoff."""
    return history.popularity_history(planning_scores(spark, root), as_of)


def popularity_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly popularity score with its named band."""
    return history.tiers(planning_scores(spark, root))


def product_trend(spark: SparkSession, root: str) -> DataFrame:
    """Brands scoring high (rising star) or low (review) over three calendar months."""
    return history.trend(planning_scores(spark, root))


def stored_sales_months(spark: SparkSession, root: str) -> DataFrame:
    """Enriched sales per site, SKU and month, written once for the jobs that need them several times."""
    path = work_dir(spark, "sales-months")
    months = inputs.enriched_sales_by_month(spark, root)
    months.write.parquet(path)
    return spark.read.schema(months.schema).parquet(path)


def _scores(months: DataFrame) -> DataFrame:
    return insights.popularity(summaries.units_by_month(months), flat_top=100.0)


def forecast_scenarios(spark: SparkSession, root: str, year: int = TARGET_YEAR,
                       month: int = TARGET_MONTH, as_of: dt.date | None = None) -> DataFrame:
    """Pessimistic, expected and optimistic items per brand for the target month.

    Uses the months that ended by ``as_of``, by default the day before the target month.
    """
    as_of = as_of or dt.date(year, month, 1) - dt.timedelta(days=1)
    months = stored_sales_months(spark, root)
    return history.forecast(history.month_totals(months), history.popularity_history(_scores(months), as_of),
                            year, month, as_of)


def restock_plan(spark: SparkSession, root: str, year: int = TARGET_YEAR,
                 month: int = TARGET_MONTH, as_of: dt.date | None = None,
                 stock_date: dt.date | None = None) -> DataFrame:
    """Items of each brand to restock at each site for the target month.

    By default, stock is that of the month's first day, and history ends the
    day before it.
    """
    stock_date = stock_date or dt.date(year, month, 1)
    as_of = as_of or dt.date(year, month, 1) - dt.timedelta(days=1)
    by = ("product_name", "site_code")
    months = stored_sales_months(spark, root)
    per_site = history.forecast(history.month_totals(months, by),
                                history.popularity_history(_scores(months), as_of), year, month, as_of, by=by)
    latest = stock.latest_level_by(stock.day_levels(inputs.raw(spark, root, "stock_levels")),
                                   stock_date)
    on_hand = history.brand_on_hand(inputs.raw(spark, root, "products"), latest)
    return history.restock(per_site, on_hand)


def restock_plan_replay(spark: SparkSession, root: str, first: dt.date = REPLAY_FIRST,
                        last: dt.date = REPLAY_LAST) -> DataFrame:
    """The restock plan of each month from ``first`` to ``last``, held against what was then sold.

    Every month is planned from earlier years and the stock of its first day,
    as ``restock_plan`` would have done then.  All months share one pass over
    sales and one over stock.
    """
    starts = [dt.date(n // 12, n % 12 + 1, 1)
              for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    targets = spark.createDataFrame([(d.year, d.month, d) for d in starts], "year int, month int, stock_date date")
    by = ("product_name", "site_code")
    months = stored_sales_months(spark, root)
    totals = history.month_totals(months, by)
    levels = stock.latest_levels_by_each(stock.day_levels(inputs.raw(spark, root, "stock_levels")), starts)
    on_hand = (history.brand_on_hand(inputs.raw(spark, root, "products"), levels, ("stock_date", *by))
               .join(F.broadcast(targets), "stock_date").drop("stock_date"))
    keys = ("year", "month", *by)
    plan = history.restock(history.forecast_months(totals, _scores(months), targets, by), on_hand, keys)
    sold = F.coalesce("items_sold", F.lit(0))
    return (plan.join(totals, list(keys), "left")
            .select(*plan.columns, sold.alias("items_sold"),
                    F.greatest(sold - F.col("on_hand") - F.col("restock_expected"), F.lit(0)).alias("short_items")))


# Reference SQL (DuckDB dialect) of these jobs over the raw tables; see inputs.
_S = inputs.SHARED_CTES_SQL
_DATED = """,
dated AS (SELECT * FROM refined_sales
          WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
            AND product_name IS NOT NULL AND make_date(year, month, day) <= DATE '2025-12-31')"""
_SPREAD = ("count(*) AS n_years, sum(items_sold) AS total, avg(items_sold) AS mean, "
           "median(items_sold) AS median, min(items_sold) AS min, max(items_sold) AS max")

SALES_HISTORY_BY_YEAR_SQL = _S + _DATED + """
SELECT product_name, year, sum(items_sold) AS items_sold FROM dated GROUP BY product_name, year"""

SALES_HISTORY_BY_MONTH_SQL = _S + _DATED + f"""
SELECT product_name, month, {_SPREAD} FROM (
  SELECT product_name, year, month, sum(items_sold) AS items_sold FROM dated
  GROUP BY product_name, year, month HAVING sum(items_sold) IS NOT NULL)
GROUP BY product_name, month"""

SALES_HISTORY_BY_DAY_SQL = _S + _DATED + f"""
SELECT product_name, month, day, {_SPREAD} FROM (
  SELECT product_name, year, month, day, sum(items_sold) AS items_sold FROM dated
  GROUP BY product_name, year, month, day HAVING sum(items_sold) IS NOT NULL)
GROUP BY product_name, month, day"""

_SCORES = f""",
q AS ({reports._QUANTILES}),
scores AS (
  SELECT u.month, u.year, u.product_name,
         {reports._score_sql('u.total_units_sold', '100')} AS popularity_score
  FROM monthly_units u JOIN q ON u.month = q.month AND u.year = q.year),
pop_history AS (
  SELECT product_name, month, count(*) AS n_months, avg(popularity_score) AS mean_score,
         min(popularity_score) AS min_score, max(popularity_score) AS max_score
  FROM scores WHERE product_name IS NOT NULL
   AND last_day(make_date(year, month, 1)) <= DATE '2025-12-31'
  GROUP BY product_name, month)"""

POPULARITY_HISTORY_SQL = _S + _SCORES + "\nSELECT * FROM pop_history"

POPULARITY_TIERS_SQL = _S + _SCORES + """
SELECT month, year, product_name, popularity_score,
       CASE WHEN popularity_score >= 80 THEN 'top'
            WHEN popularity_score > 50 THEN 'above_average'
            WHEN popularity_score = 50 THEN 'median'
            WHEN popularity_score >= 20 THEN 'below_average'
            ELSE 'lowest' END AS tier
FROM scores"""

PRODUCT_TREND_SQL = _S + _SCORES + """
SELECT a.product_name, a.year, a.month, CAST(count(*) AS INTEGER) AS months_present,
       min(b.popularity_score) AS min_score, max(b.popularity_score) AS max_score,
       CASE WHEN count(*) = 3 AND min(b.popularity_score) >= 80 THEN 'rising_star'
            WHEN count(*) = 3 AND max(b.popularity_score) < 20 THEN 'review'
            ELSE 'steady' END AS trend
FROM scores a JOIN scores b ON a.product_name = b.product_name
 AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 2 AND a.year * 12 + a.month
WHERE a.product_name IS NOT NULL
GROUP BY a.product_name, a.year, a.month"""

_FORECAST = """,
bm AS (SELECT {keys}, year, month, sum(items_sold) AS items_sold FROM dated
       GROUP BY {keys}, year, month HAVING sum(items_sold) IS NOT NULL),
fc AS (SELECT {keys}, count(*) AS n_years, min(items_sold) AS pessimistic,
              max(items_sold) AS optimistic
       FROM bm WHERE month = 1 AND year < 2026
        AND last_day(make_date(year, month, 1)) <= DATE '2025-12-31'
       GROUP BY {keys}),
fcs AS (SELECT fc.*, coalesce(h.mean_score, 50.0) AS ms FROM fc
        LEFT JOIN (SELECT * FROM pop_history WHERE month = 1) h
          ON fc.product_name = h.product_name)"""

FORECAST_SCENARIOS_SQL = _S + _DATED + _SCORES + _FORECAST.format(keys="product_name") + """
SELECT product_name, 2026 AS year, 1 AS month, n_years, pessimistic,
       pessimistic + (optimistic - pessimistic) * ms / 100.0 AS expected, optimistic,
       ms AS mean_score
FROM fcs"""

RESTOCK_PLAN_SQL = _S + _DATED + _SCORES + _FORECAST.format(keys="product_name, site_code") + """,
latest AS (SELECT site_code, sku, arg_max(level, date) AS level FROM day_levels
           WHERE date <= DATE '2026-01-01' GROUP BY site_code, sku),
brand_skus AS (SELECT DISTINCT brand_name AS product_name, sku FROM products
               WHERE brand_name IS NOT NULL),
oh AS (SELECT b.product_name, l.site_code, sum(l.level) AS on_hand
       FROM brand_skus b JOIN latest l ON b.sku = l.sku GROUP BY b.product_name, l.site_code),
f AS (SELECT fcs.product_name, fcs.site_code, CAST(coalesce(oh.on_hand, 0) AS BIGINT) AS on_hand,
             pessimistic AS p, pessimistic + (optimistic - pessimistic) * ms / 100.0 AS e,
             optimistic AS o
      FROM fcs LEFT JOIN oh ON fcs.product_name = oh.product_name
       AND fcs.site_code = oh.site_code)
SELECT product_name, site_code, on_hand,
       CAST(greatest(0, CAST(ceil(p) AS BIGINT) - on_hand) AS BIGINT) AS restock_pessimistic,
       CAST(greatest(0, CAST(ceil(e) AS BIGINT) - on_hand) AS BIGINT) AS restock_expected,
       CAST(greatest(0, CAST(ceil(o) AS BIGINT) - on_hand) AS BIGINT) AS restock_optimistic
FROM f"""


# One month's plan after the other, each from the rows of its own history.
RESTOCK_PLAN_REPLAY_SQL = _S + _SCORES + """,
targets AS (SELECT 2025 AS ty, CAST(range AS INTEGER) AS tm, make_date(2025, CAST(range AS INTEGER), 1) AS day1
            FROM range(1, 13)),
bm AS (SELECT product_name, site_code, year, month, sum(items_sold) AS items FROM refined_sales
       WHERE product_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL HAVING sum(items_sold) IS NOT NULL),
fc AS (SELECT ty, tm, product_name, site_code, min(items) AS p, max(items) AS o
       FROM targets JOIN bm ON month = tm AND year < ty GROUP BY ALL),
ms AS (SELECT ty, tm, product_name, avg(popularity_score) AS score
       FROM targets JOIN scores ON month = tm AND year < ty GROUP BY ALL),
latest AS (SELECT ty, tm, site_code, sku, arg_max(level, date) AS level
           FROM targets JOIN day_levels ON date <= day1 GROUP BY ALL),
brand_skus AS (SELECT DISTINCT brand_name AS product_name, sku FROM products WHERE brand_name IS NOT NULL),
oh AS (SELECT ty, tm, product_name, site_code, sum(level) AS on_hand
       FROM brand_skus JOIN latest USING (sku) GROUP BY ALL),
f AS (SELECT fc.*, CAST(coalesce(oh.on_hand, 0) AS BIGINT) AS on_hand,
             p + (o - p) * coalesce(ms.score, 50.0) / 100.0 AS e, CAST(coalesce(bm.items, 0) AS BIGINT) AS items_sold
      FROM fc LEFT JOIN ms USING (ty, tm, product_name) LEFT JOIN oh USING (ty, tm, product_name, site_code)
      LEFT JOIN bm ON bm.product_name = fc.product_name AND bm.site_code = fc.site_code AND year = ty AND month = tm),
r AS (SELECT *, CAST(greatest(0, p - on_hand) AS BIGINT) AS rp,
             CAST(greatest(0, CAST(ceil(e) AS BIGINT) - on_hand) AS BIGINT) AS re,
             CAST(greatest(0, o - on_hand) AS BIGINT) AS ro FROM f)
SELECT ty AS year, tm AS month, product_name, site_code, on_hand, rp AS restock_pessimistic,
       re AS restock_expected, ro AS restock_optimistic, items_sold,
       CAST(greatest(0, items_sold - on_hand - re) AS BIGINT) AS short_items
FROM r"""
