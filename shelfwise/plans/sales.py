"""Jobs over the final (latest-arrival) sales, stock levels and raw-data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx, latest, movements, quality, stock, trends
from shelfwise.plans import inputs
from shelfwise.plans.params import AS_OF, HISTORY_END, HISTORY_START


def final_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per (sale date, site, SKU): the latest delivered row."""
    return latest.final_sales(inputs.raw(spark, root, "pos_sales"))


def day_levels(spark: SparkSession, root: str) -> DataFrame:
    """Known stock level per site, SKU and date (smallest parsed count of the date)."""
    return stock.day_levels(inputs.raw(spark, root, "stock_levels"))


def sales_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales keys delivered in more than one load, with first and final quantity."""
    return latest.correction_audit(inputs.raw(spark, root, "pos_sales"))


def stockout_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive stock-out days per site and SKU."""
    return stock.stockout_spells(day_levels(spark, root))


def stockout_rate_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of known site-SKU-days out of stock, per site and month."""
    return stock.stockout_rate_by_site_month(day_levels(spark, root))


def missing_stock_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates without a stock record inside each site-SKU series."""
    return stock.missing_days(inputs.raw(spark, root, "stock_levels"))


def dead_stock_pairs(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Pairs holding stock at the cutoff with no sale in the preceding 30 days."""
    return stock.dead_stock(day_levels(spark, root), final_sales(spark, root), as_of)


def days_of_cover(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days the stock at the cutoff lasts at the last 28 days' mean daily sales."""
    return stock.days_of_cover(day_levels(spark, root), final_sales(spark, root), as_of)


def sales_above_stock(spark: SparkSession, root: str) -> DataFrame:
    """Final sales above the start-of-day stock of the same pair, or without one."""
    return stock.sales_above_stock(final_sales(spark, root), day_levels(spark, root))


def stockout_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days a pair's stock falls to 0 after a positive known level (batch form of the stream)."""
    return stock.stockout_alerts(day_levels(spark, root))


def pair_days(spark: SparkSession, root: str) -> DataFrame:
    """Known stock level and items sold per site, SKU and day."""
    return movements.pair_days(inputs.raw(spark, root, "stock_levels"), inputs.raw(spark, root, "pos_sales"))


def stockout_lost_sales(spark: SparkSession, root: str, start: dt.date = HISTORY_START,
                        end: dt.date = HISTORY_END) -> DataFrame:
    """Items each site failed to sell for lack of stock, from the same weekdays before."""
    return movements.stockout_lost_sales(pair_days(spark, root), start, end)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Items that arrived or vanished unexplained, per site, SKU and month."""
    return movements.stock_reconciliation(pair_days(spark, root))


def reorder_points(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stock level at which each site must reorder each SKU, and whether it is there now."""
    return movements.reorder_points(pair_days(spark, root), as_of)


def refined_sales_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Why monthly refined sales totals differ from what was sold."""
    return latest.refined_sales_bridge(inputs.raw(spark, root, "pos_sales"), inputs.raw(spark, root, "products"),
                                       inputs.raw(spark, root, "sites"))


def stock_transfer_plan(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Transfers of each SKU from sites with spare stock to sites that will run short."""
    return movements.stock_transfers(day_levels(spark, root), final_sales(spark, root), as_of)


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly items per site at the month's close and now, with the keys that made the difference."""
    return latest.month_close_restatement(inputs.raw(spark, root, "pos_sales"))


def sales_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales rows whose site or SKU matches no dimension row."""
    return quality.sales_orphans(inputs.raw(spark, root, "pos_sales"),
                                 inputs.raw(spark, root, "sites"),
                                 inputs.raw(spark, root, "products"))


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue SKUs and site codes on more than one row."""
    return quality.duplicate_keys(inputs.raw(spark, root, "products"),
                                  inputs.raw(spark, root, "sites"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: rows, late rows, worst lateness and unparsable dates."""
    return quality.late_arrivals(inputs.raw(spark, root, "pos_sales"))


def abc_classes_per_site(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C class of each site's SKUs by cumulative share of 2025 items."""
    return trends.abc_classes(final_sales(spark, root))


def approx_distinct_skus_per_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct SKUs with a positive sale per site and month (HyperLogLog++)."""
    return approx.distinct_skus_per_site_month(final_sales(spark, root))


def approx_site_daily_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of SKU-day quantities per site and year."""
    return approx.site_daily_quantiles(final_sales(spark, root))


def approx_top_skus_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best-selling SKUs of each country by items, with their totals."""
    return approx.top_skus_per_country(final_sales(spark, root),
                                       inputs.trusted_sites(spark, root))


# Reference SQL (DuckDB dialect) of these jobs over the raw tables; see inputs.
_S = inputs.SHARED_CTES_SQL

SALES_CORRECTION_AUDIT_SQL = _S + """
SELECT sale_date, site_code, sku, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       arg_min_null(quantity, (loaded_at, quantity IS NULL, -quantity)) AS first_quantity,
       arg_max_null(quantity, (loaded_at, quantity IS NOT NULL, quantity)) AS final_quantity
FROM typed_sales WHERE sale_date IS NOT NULL
GROUP BY sale_date, site_code, sku HAVING count(DISTINCT loaded_at) >= 2"""

STOCKOUT_SPELLS_SQL = _S + """
SELECT site_code, sku, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY site_code, sku ORDER BY date)
                            AS INTEGER) AS island
      FROM day_levels WHERE level = 0)
GROUP BY site_code, sku, island"""

STOCKOUT_RATE_BY_SITE_MONTH_SQL = _S + """
SELECT site_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS pair_days, count(*) FILTER (WHERE level = 0) AS stockout_pair_days,
       count(*) FILTER (WHERE level = 0) / count(*) AS stockout_rate
FROM day_levels GROUP BY ALL"""

MISSING_STOCK_DAYS_SQL = _S + """,
present AS (SELECT DISTINCT site_code, sku, date FROM (
  SELECT site_code, sku, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date FROM stock_levels)
  WHERE date IS NOT NULL),
span AS (SELECT site_code, sku, min(date) AS lo, max(date) AS hi FROM present
         GROUP BY site_code, sku),
cal AS (SELECT site_code, sku, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE)
               AS missing_date FROM span)
SELECT c.site_code, c.sku, c.missing_date FROM cal c
ANTI JOIN present p ON c.site_code = p.site_code AND c.sku = p.sku AND c.missing_date = p.date"""

DEAD_STOCK_PAIRS_SQL = _S + """,
stocked AS (SELECT site_code, sku, level FROM day_levels
            WHERE date = DATE '2025-12-31' AND level > 0),
last AS (SELECT site_code, sku, max(sale_date) AS last_sale_date FROM final_sales
         WHERE quantity > 0 AND sale_date <= DATE '2025-12-31' GROUP BY site_code, sku)
SELECT s.site_code, s.sku, s.level AS stock, l.last_sale_date FROM stocked s
LEFT JOIN last l ON s.site_code = l.site_code AND s.sku = l.sku
WHERE l.last_sale_date IS NULL OR l.last_sale_date < DATE '2025-12-02'"""

DAYS_OF_COVER_SQL = _S + """,
recent AS (SELECT site_code, sku, sum(quantity) AS sold FROM final_sales
           WHERE sale_date BETWEEN DATE '2025-12-04' AND DATE '2025-12-31'
           GROUP BY site_code, sku)
SELECT d.site_code, d.sku, d.level AS on_hand, coalesce(r.sold, 0) / 28.0 AS avg_daily_sales,
       d.level / nullif(coalesce(r.sold, 0) / 28.0, 0) AS days_of_cover
FROM day_levels d LEFT JOIN recent r ON d.site_code = r.site_code AND d.sku = r.sku
WHERE d.date = DATE '2025-12-31'"""

SALES_ABOVE_STOCK_SQL = _S + """
SELECT s.site_code, s.sku, s.sale_date, s.quantity, d.level AS stock
FROM final_sales s LEFT JOIN day_levels d
  ON s.site_code = d.site_code AND s.sku = d.sku AND s.sale_date = d.date
WHERE s.quantity IS NOT NULL AND (d.level IS NULL OR s.quantity > d.level)"""

SALES_ORPHANS_SQL = _S + inputs.FLAGGED_SALES_SQL + """
SELECT date, site_code, sku, quantity, loaded_at, unknown_site, unknown_sku FROM flagged
WHERE unknown_site OR unknown_sku"""

DUPLICATE_DIMENSION_KEYS_SQL = _S + """
SELECT 'products' AS table_name, sku AS key_value, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT sku, category, package_type, brand_name, barcode, count(*) AS n FROM products
      WHERE sku IS NOT NULL GROUP BY ALL)
GROUP BY sku HAVING sum(n) >= 2
UNION ALL
SELECT 'sites', site_code, sum(n), count(*)
FROM (SELECT site_code, country, city, zip_code, channel, count(*) AS n FROM sites
      WHERE site_code IS NOT NULL GROUP BY ALL)
GROUP BY site_code HAVING sum(n) >= 2"""

LATE_ARRIVAL_REPORT_SQL = _S + """
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE lag > 2) AS n_late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT batch_id, d, CAST(timezone('UTC', loaded_at) AS DATE) - d AS lag FROM (
        SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
        FROM pos_sales))
GROUP BY batch_id"""

ABC_CLASSES_PER_SITE_SQL = _S + """,
per AS (SELECT site_code, sku, sum(quantity) AS items_sold FROM final_sales
        WHERE year(sale_date) = 2025 AND quantity IS NOT NULL GROUP BY site_code, sku),
r AS (SELECT *, sum(items_sold) OVER (PARTITION BY site_code) AS total,
             sum(items_sold) OVER (PARTITION BY site_code ORDER BY items_sold DESC, sku
                                   ROWS UNBOUNDED PRECEDING) AS cum
      FROM per)
SELECT site_code, sku, items_sold, cum / total AS cum_share,
       CASE WHEN (cum - items_sold) / total < 0.8 THEN 'A'
            WHEN (cum - items_sold) / total < 0.95 THEN 'B' ELSE 'C' END AS class
FROM r WHERE total > 0"""

STOCKOUT_ALERTS_SQL = _S + """
SELECT site_code, sku, date AS alert_date, previous_date, previous_level FROM (
  SELECT *, lag(date) OVER w AS previous_date, lag(level) OVER w AS previous_level
  FROM day_levels WINDOW w AS (PARTITION BY site_code, sku ORDER BY date))
WHERE level = 0 AND previous_level > 0"""


_PAIR_DAYS = """,
pair_days AS (
  SELECT d.site_code, d.sku, d.date, d.level, coalesce(f.quantity, 0) AS sold
  FROM day_levels d LEFT JOIN final_sales f
    ON d.site_code = f.site_code AND d.sku = f.sku AND d.date = f.sale_date)"""

STOCKOUT_LOST_SALES_SQL = _S + _PAIR_DAYS + """,
outs AS (SELECT * FROM pair_days WHERE level = 0 AND date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'),
usual AS (
  SELECT o.site_code, o.sku, o.date, greatest(0, avg(c.sold) - any_value(o.sold)) AS lost
  FROM outs o JOIN pair_days c ON o.site_code = c.site_code AND o.sku = c.sku AND c.level > 0
   AND o.date - c.date IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY o.site_code, o.sku, o.date)
SELECT o.site_code, o.sku, CAST(year(o.date) AS INTEGER) AS year, count(*) AS stockout_days,
       count(u.date) AS estimated_days, sum(u.lost) AS lost_items
FROM outs o LEFT JOIN usual u ON o.site_code = u.site_code AND o.sku = u.sku AND o.date = u.date
GROUP BY o.site_code, o.sku, year(o.date)"""

STOCK_RECONCILIATION_SQL = _S + _PAIR_DAYS + """,
gaps AS (
  SELECT a.site_code, a.sku, a.date, a.sold, greatest(b.level, 0) - greatest(a.level, 0) + a.sold AS gap
  FROM pair_days a JOIN pair_days b ON a.site_code = b.site_code AND a.sku = b.sku AND b.date = a.date + 1)
SELECT site_code, sku, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_days, sum(sold) AS items_sold, sum(greatest(gap, 0)) AS net_receipts,
       sum(greatest(-gap, 0)) AS net_losses
FROM gaps GROUP BY site_code, sku, year(date), month(date)"""

# The overlap of a sender's and a receiver's stretch, found by comparing all pairs of a SKU.
STOCK_TRANSFER_PLAN_SQL = _S + """,
recent AS (SELECT site_code, sku, greatest(sum(quantity), 0) AS sold FROM final_sales
           WHERE sale_date BETWEEN DATE '2025-12-04' AND DATE '2025-12-31' GROUP BY site_code, sku),
balance AS (
  SELECT d.site_code, d.sku, greatest(d.level, 0) - CAST(ceil(coalesce(r.sold, 0) / 2) AS BIGINT) AS b
  FROM day_levels d LEFT JOIN recent r ON d.site_code = r.site_code AND d.sku = r.sku
  WHERE d.date = DATE '2025-12-31'),
line AS (
  SELECT site_code, sku, b > 0 AS gives, abs(b) AS amount,
         sum(abs(b)) OVER (PARTITION BY sku, b > 0 ORDER BY abs(b) DESC, site_code ROWS UNBOUNDED PRECEDING) AS up_to
  FROM balance WHERE b <> 0)
SELECT g.sku, g.site_code AS from_site, t.site_code AS to_site,
       CAST(least(g.up_to, t.up_to) - greatest(g.up_to - g.amount, t.up_to - t.amount) AS BIGINT) AS items
FROM line g JOIN line t ON g.sku = t.sku AND g.gives AND NOT t.gives
WHERE least(g.up_to, t.up_to) > greatest(g.up_to - g.amount, t.up_to - t.amount)"""

MONTH_CLOSE_RESTATEMENT_SQL = _S + """,
closed AS (
  SELECT sale_date, site_code, sku, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_date, site_code, sku
                                 ORDER BY loaded_at DESC, quantity DESC NULLS LAST) AS rn
    FROM typed_sales
    WHERE sale_date IS NOT NULL AND timezone('UTC', loaded_at) < last_day(sale_date) + 4) WHERE rn = 1)
SELECT f.site_code, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       coalesce(sum(c.quantity), 0) AS closed_items, coalesce(sum(f.quantity), 0) AS final_items,
       count(*) FILTER (WHERE c.sale_date IS NULL) AS added_keys,
       count(*) FILTER (WHERE c.sale_date IS NOT NULL AND c.quantity IS DISTINCT FROM f.quantity) AS changed_keys
FROM final_sales f LEFT JOIN closed c
  ON f.sale_date = c.sale_date AND f.site_code = c.site_code AND f.sku = c.sku
GROUP BY f.site_code, year(f.sale_date), month(f.sale_date)"""

REORDER_POINTS_SQL = _S + _PAIR_DAYS + """,
runs AS (
  SELECT a.site_code, a.sku, a.date, sum(b.sold) AS total
  FROM pair_days a JOIN pair_days b ON a.site_code = b.site_code AND a.sku = b.sku
   AND b.date BETWEEN a.date - 6 AND a.date AND b.level > 0
  WHERE a.date BETWEEN DATE '2025-01-07' AND DATE '2025-12-31'
  GROUP BY a.site_code, a.sku, a.date HAVING count(*) = 7),
points AS (
  SELECT site_code, sku, count(*) AS n, quantile_disc(total, 0.95) AS point FROM runs GROUP BY site_code, sku)
SELECT d.site_code, d.sku, d.level AS on_hand, coalesce(n, 0) AS n_windows, CAST(point AS BIGINT) AS reorder_point,
       d.level <= point AS order_now
FROM day_levels d LEFT JOIN points p ON d.site_code = p.site_code AND d.sku = p.sku
WHERE d.date = DATE '2025-12-31'"""

REFINED_SALES_BRIDGE_SQL = _S + """,
final AS (SELECT year(sale_date) AS y, month(sale_date) AS m, sum(quantity) AS n FROM final_sales GROUP BY ALL),
sent AS (SELECT year AS y, month AS m, sum(quantity) AS n FROM trusted_sales WHERE year IS NOT NULL GROUP BY ALL),
listed AS (SELECT t.year AS y, t.month AS m, sum(t.quantity) AS n
           FROM trusted_sales t LEFT JOIN products p ON t.sku = p.sku WHERE t.year IS NOT NULL GROUP BY ALL),
refined AS (SELECT year AS y, month AS m, sum(items_sold) AS n FROM refined_sales WHERE year IS NOT NULL GROUP BY ALL)
SELECT s.y AS year, s.m AS month, coalesce(f.n, 0) AS final_items, coalesce(s.n, 0) - coalesce(f.n, 0) AS resent_items,
       coalesce(l.n, 0) - coalesce(s.n, 0) AS catalogue_items, coalesce(r.n, 0) - coalesce(l.n, 0) AS site_items,
       coalesce(r.n, 0) AS refined_items
FROM sent s JOIN final f USING (y, m) JOIN listed l USING (y, m) JOIN refined r USING (y, m)"""
