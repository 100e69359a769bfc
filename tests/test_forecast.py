"""The demand model: no look-ahead, and better than the seasonal naive forecast."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.operators import forecast
from shelfwise.plans import planning
from tests.helpers import rows_of

CUTOFF, END = dt.date(2025, 9, 30), dt.date(2025, 12, 31)


def test_model_ignores_rows_after_the_cutoff(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    grid = planning.dense_sales_grid(spark, root)
    windows = planning.event_windows(spark, root)
    changed = grid.withColumn("items_sold", F.when(F.col("sale_date") > F.lit(CUTOFF),
                                                   F.col("items_sold") * 7 + 3)
                              .otherwise(F.col("items_sold")))
    a = forecast.fit(grid, windows, CUTOFF, END)
    b = forecast.fit(changed, windows, CUTOFF, END)
    for name in ("weekday", "level", "season"):
        assert rows_of(a.tables()[name]) == rows_of(b.tables()[name]), name


def test_model_beats_seasonal_naive(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    result = planning.demand_forecast_backtest(spark, root, scratch).first()
    assert result.ratio <= 0.95
    preds = spark.read.parquet(f"{scratch}/predictions")
    grid = spark.read.parquet(f"{scratch}/history")
    n_pairs = grid.select("site_code", "sku").distinct().count()
    assert preds.count() == n_pairs * 92
    assert preds.where(F.col("predicted") < 0).count() == 0
    assert spark.read.parquet(f"{scratch}/model/level").count() > 0


def test_dense_grid_covers_every_pair_and_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    grid = planning.dense_sales_grid(spark, root)
    pairs = spark.read.parquet(f"{root}/stock_levels.parquet").select("site_code", "sku").distinct()
    assert grid.count() == pairs.count() * 1826
