"""Demand planning, stock ledger and demand forecasting jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import demand, forecast, inventory, latest, stock
from shelfwise.plans import inputs
from shelfwise.plans.params import (
    FORECAST_CUTOFF, FORECAST_END, HISTORY_END, HISTORY_START, HORIZON_END, HORIZON_START,
)
from shelfwise.session import work_dir


def event_windows(spark: SparkSession, root: str) -> DataFrame:
    """Dates within three days of a promotion with the winning event."""
    return demand.event_windows(inputs.raw(spark, root, "calendar_events"))


def adjusted_demand(spark: SparkSession, root: str) -> DataFrame:
    """Whole-item demand from the baseline plan and its factors."""
    def r(name: str) -> DataFrame:
        return inputs.raw(spark, root, name)

    return demand.adjusted_demand(r("base_demand"), r("product_factors"), r("site_factors"),
                                  event_windows(spark, root), r("weekday_factors"),
                                  r("season_factors"))


def inventory_ledger(spark: SparkSession, root: str, start: dt.date = HORIZON_START,
                     end: dt.date = HORIZON_END) -> DataFrame:
    """Projected stock per site, SKU and day of the horizon."""
    levels = stock.day_levels(inputs.raw(spark, root, "stock_levels"))
    return inventory.inventory_ledger(inputs.raw(spark, root, "stock_movements"),
                                      inventory.opening_levels(levels, start), start, end)


def weekly_delivery_plan(spark: SparkSession, root: str, start: dt.date = HORIZON_START,
                         end: dt.date = HORIZON_END) -> DataFrame:
    """Items to deliver to each site every Sunday so that the planned demand of the week is met.

    Stock keeps as the planned movements say; a share outside 0.97 to 1 is taken for 1.
    """
    plan = inputs.raw(spark, root, "base_demand").select("site_code", "sku").distinct()
    wanted = adjusted_demand(spark, root).select("site_code", "sku", "date", "demand")
    kept = (inputs.raw(spark, root, "stock_movements").where(F.col("retention").between(0.97, 1.0))
            .groupBy("site_code", "sku", "date").agg(F.min("retention").alias("retention")))
    movements = (wanted.join(kept, ["site_code", "sku", "date"], "full")
                 .join(plan, ["site_code", "sku"], "right").withColumn("receipts", F.lit(0)))
    levels = stock.day_levels(inputs.raw(spark, root, "stock_levels"))
    return inventory.weekly_deliveries(
        inventory.ledger_inputs(movements, inventory.opening_levels(levels, start), start, end))


def fulfilled_demand(spark: SparkSession, root: str) -> DataFrame:
    """Planned demand capped by projected start-of-day stock."""
    return demand.fulfil(adjusted_demand(spark, root), inventory_ledger(spark, root))


def lost_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Demand projected stock cannot meet, per category and month."""
    d = adjusted_demand(spark, root)
    return demand.lost_sales_by_category(d, demand.fulfil(d, inventory_ledger(spark, root)))


def event_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily items on each event's won days relative to event-free days."""
    events = inputs.raw(spark, root, "calendar_events")
    return demand.event_uplift(latest.final_sales(inputs.raw(spark, root, "pos_sales")),
                               demand.event_windows(events), events, HISTORY_START,
                               HISTORY_END)


def dense_sales_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily items for every stocked pair and day of the history, zero-filled."""
    pairs = inputs.raw(spark, root, "stock_levels").select("site_code", "sku").distinct()
    sales = latest.final_sales(inputs.raw(spark, root, "pos_sales"))
    return demand.dense_grid(pairs, sales, HISTORY_START, HISTORY_END)


def demand_forecast_model(spark: SparkSession, root: str, out_dir: str | None = None,
                          cutoff: dt.date = FORECAST_CUTOFF,
                          end: dt.date = FORECAST_END) -> DataFrame:
    """Fit the daily demand model on history up to ``cutoff`` and forecast to ``end``.

    The dense history is written once (cutting its lineage, since the fit
    reads it several times), the fitted model tables are saved below
    ``out_dir/model`` and the predictions below ``out_dir/predictions``;
    the returned DataFrame reads the written predictions.
    """
    out = (out_dir or work_dir(spark, "demand-forecast")).rstrip("/")
    dense_sales_grid(spark, root).write.mode("overwrite").parquet(f"{out}/history")
    grid = spark.read.parquet(f"{out}/history")
    windows = event_windows(spark, root)
    model = forecast.fit(grid, windows, cutoff, end)
    forecast.save_model(model, f"{out}/model")
    model = forecast.load_model(spark, f"{out}/model", cutoff)
    pairs = grid.select("site_code", "sku").distinct()
    preds = forecast.predict(model, pairs, windows, cutoff + dt.timedelta(days=1), end)
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def demand_forecast_backtest(spark: SparkSession, root: str, out_dir: str | None = None,
                             cutoff: dt.date = FORECAST_CUTOFF,
                             end: dt.date = FORECAST_END) -> DataFrame:
    """One row: weighted absolute error of the demand model and of the 364-day naive forecast.

    Both are measured on the quarter after ``cutoff`` against the dense daily
    history; ``ratio`` below 1 means the model beats the naive forecast.
    """
    out = (out_dir or work_dir(spark, "demand-backtest")).rstrip("/")
    preds = demand_forecast_model(spark, root, out, cutoff, end)
    grid = spark.read.parquet(f"{out}/history")
    err = forecast.forecast_error(preds, grid)
    return err.withColumn("ratio", F.col("model_wape") / F.col("naive_wape"))


# Reference SQL (DuckDB dialect) of these jobs over the raw tables; see inputs.
_EVENT_WINDOWS = """,
ew AS (SELECT event_day, min(priority) AS priority, arg_min(event_name, priority) AS event_name,
              arg_min(factor, priority) AS factor
       FROM (SELECT CAST(unnest(generate_series(event_date - 3, event_date + 3,
                                                INTERVAL 1 DAY)) AS DATE) AS event_day,
                    priority, event_name, factor FROM calendar_events)
       GROUP BY event_day)"""

_ADJUSTED = _EVENT_WINDOWS + """,
mf AS (SELECT DISTINCT category, month, factor FROM season_factors),
adjusted AS (
  SELECT * FROM (
    SELECT b.date, b.site_code, b.sku, b.category,
           CAST(greatest(round_even(b.base * coalesce(pf.factor, 1.0) * coalesce(sf.factor, 1.0)
                                    * coalesce(ew.factor, 1.0) * coalesce(wf.factor, 1.0)
                                    * coalesce(mf.factor, 1.0) + coalesce(b.adjustment, 0.0), 0),
                         0) AS BIGINT) AS demand
    FROM (SELECT DISTINCT * FROM base_demand) b
    LEFT JOIN product_factors pf ON b.sku = pf.sku
    LEFT JOIN site_factors sf ON b.site_code = sf.site_code
    LEFT JOIN ew ON b.date = ew.event_day
    LEFT JOIN weekday_factors wf ON isodow(b.date) - 1 = wf.weekday
    LEFT JOIN mf ON b.category = mf.category AND month(b.date) = mf.month
    WHERE b.base IS NOT NULL)
  WHERE demand <> 0)"""

_LEDGER = """,
lpairs AS (SELECT DISTINCT site_code, sku FROM stock_movements),
ldays AS (SELECT site_code, sku, date, row_number() OVER (PARTITION BY site_code, sku
                                                          ORDER BY date) AS t
          FROM (SELECT site_code, sku, CAST(unnest(generate_series(DATE '2026-01-01',
                       DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS date FROM lpairs)),
linp AS (SELECT d.site_code, d.sku, d.date, d.t, coalesce(m.demand, 0) AS demand,
                coalesce(m.retention, 1.0) AS retention, coalesce(m.receipts, 0) AS receipts
         FROM ldays d LEFT JOIN (SELECT DISTINCT site_code, sku, date, demand, retention,
                                        receipts FROM stock_movements) m
           ON d.site_code = m.site_code AND d.sku = m.sku AND d.date = m.date),
lopen AS (SELECT site_code, sku, greatest(level, 0) AS level FROM day_levels
          WHERE date = DATE '2026-01-01'),
ledger AS (
  SELECT i.site_code, i.sku, i.date, i.t, coalesce(o.level, 0) AS stock, i.demand,
         least(coalesce(o.level, 0), i.demand) AS sold,
         greatest(0, CAST(floor((coalesce(o.level, 0) - least(coalesce(o.level, 0), i.demand))
                                * i.retention) AS BIGINT) + i.receipts) AS next_stock
  FROM linp i LEFT JOIN lopen o ON i.site_code = o.site_code AND i.sku = o.sku WHERE i.t = 1
  UNION ALL
  SELECT i.site_code, i.sku, i.date, i.t, l.next_stock, i.demand,
         least(l.next_stock, i.demand),
         greatest(0, CAST(floor((l.next_stock - least(l.next_stock, i.demand)) * i.retention)
                          AS BIGINT) + i.receipts)
  FROM ledger l JOIN linp i ON i.site_code = l.site_code AND i.sku = l.sku AND i.t = l.t + 1),
fulfilled AS (
  SELECT a.date, a.site_code, a.sku, a.demand, coalesce(l.stock, 0) AS stock,
         least(a.demand, coalesce(l.stock, 0)) AS sold
  FROM adjusted a LEFT JOIN ledger l
    ON a.site_code = l.site_code AND a.sku = l.sku AND a.date = l.date)"""

_R = inputs.RECURSIVE_SHARED_CTES_SQL

EVENT_WINDOWS_SQL = inputs.SHARED_CTES_SQL + _EVENT_WINDOWS + "\nSELECT * FROM ew"
ADJUSTED_DEMAND_SQL = inputs.SHARED_CTES_SQL + _ADJUSTED + "\nSELECT * FROM adjusted"
INVENTORY_LEDGER_SQL = _R + _ADJUSTED + _LEDGER + """
SELECT site_code, sku, date, stock, demand, sold, next_stock FROM ledger"""
FULFILLED_DEMAND_SQL = _R + _ADJUSTED + _LEDGER + "\nSELECT * FROM fulfilled WHERE sold <> 0"
LOST_SALES_BY_CATEGORY_SQL = _R + _ADJUSTED + _LEDGER + """
SELECT a.category, CAST(year(a.date) AS INTEGER) AS year, CAST(month(a.date) AS INTEGER) AS month,
       sum(a.demand) AS demand, sum(a.demand - coalesce(f.sold, 0)) AS lost,
       sum(a.demand - coalesce(f.sold, 0)) / sum(a.demand) AS lost_share
FROM adjusted a LEFT JOIN (SELECT * FROM fulfilled WHERE sold <> 0) f
  ON a.site_code = f.site_code AND a.sku = f.sku AND a.date = f.date
GROUP BY ALL"""

DENSE_SALES_GRID_SQL = inputs.SHARED_CTES_SQL + """,
pairs AS (SELECT DISTINCT site_code, sku FROM stock_levels),
g AS (SELECT site_code, sku, CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31',
                                                          INTERVAL 1 DAY)) AS DATE) AS sale_date
      FROM pairs)
SELECT g.site_code, g.sku, g.sale_date, coalesce(f.quantity, 0) AS items_sold
FROM g LEFT JOIN final_sales f
  ON g.site_code = f.site_code AND g.sku = f.sku AND g.sale_date = f.sale_date"""

EVENT_UPLIFT_SQL = inputs.SHARED_CTES_SQL + _EVENT_WINDOWS + """,
cal AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31',
                                           INTERVAL 1 DAY)) AS DATE) AS d),
tot AS (SELECT sale_date, sum(quantity) AS t FROM final_sales GROUP BY sale_date),
days AS (SELECT cal.d, coalesce(tot.t, 0) AS total, ew.priority, year(cal.d) AS y,
                month(cal.d) AS m
         FROM cal LEFT JOIN tot ON cal.d = tot.sale_date LEFT JOIN ew ON cal.d = ew.event_day),
won AS (SELECT priority, count(*) AS won_days, avg(total) AS event_avg FROM days
        WHERE priority IS NOT NULL GROUP BY priority),
months AS (SELECT DISTINCT priority, y, m FROM days WHERE priority IS NOT NULL),
base AS (SELECT mo.priority, avg(d.total) AS base_avg FROM months mo
         JOIN days d ON d.y = mo.y AND d.m = mo.m AND d.priority IS NULL GROUP BY mo.priority)
SELECT w.priority, e.event_name, CAST(w.won_days AS INTEGER) AS won_days, w.event_avg,
       b.base_avg, w.event_avg / nullif(b.base_avg, 0) AS uplift
FROM won w LEFT JOIN base b ON w.priority = b.priority
LEFT JOIN calendar_events e ON w.priority = e.priority"""
