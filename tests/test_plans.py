"""Physical-plan properties of the jobs: no cartesian joins, no Python, pruned and
pushed-down Parquet scans."""

import os

import pytest

from shelfwise.plans import history, inputs, planning, reports, sales, trends

LAZY_JOBS = [
    (inputs, ["trusted_products", "trusted_sites", "trusted_sales", "trusted_stock",
              "enriched_sales", "enriched_stock", "refined_sales", "refined_stock"]),
    (reports, ["summary_sales_month", "summary_sales_per_weekday", "monthly_units_by_brand",
               "monthly_brand_quantiles", "monthly_popularity_score",
               "popularity_score_by_country", "daily_sales_totals", "daily_sales_fences",
               "special_days_for_sales", "special_days_by_country", "summary_no_stock_days",
               "sales_by_country_month", "sales_by_channel_month", "weekday_share_by_brand"]),
    (trends, ["brand_month_over_month", "brand_year_over_year", "brand_seasonality_index",
              "rolling_28_day_brand_sales", "brand_sales_year_to_date", "peak_sales_days",
              "top_brands_per_month", "top_sites_per_brand"]),
    (history, ["sales_history_by_year", "sales_history_by_month", "sales_history_by_day",
               "popularity_history", "popularity_tiers", "product_trend", "forecast_scenarios",
               "restock_plan"]),
    (sales, ["sales_correction_audit", "stockout_spells", "stockout_rate_by_site_month",
             "missing_stock_days", "dead_stock_pairs", "days_of_cover", "sales_above_stock",
             "sales_orphans", "duplicate_dimension_keys", "late_arrival_report",
             "abc_classes_per_site", "approx_distinct_skus_per_site_month",
             "approx_site_daily_quantiles", "approx_top_skus_per_country"]),
    (planning, ["event_windows", "adjusted_demand", "inventory_ledger", "fulfilled_demand",
                "lost_sales_by_category", "event_uplift", "dense_sales_grid"]),
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("mod,name", [pytest.param(m, n, id=n) for m, ns in LAZY_JOBS for n in ns])
def test_plan_shape(spark, data_dir, capsys, mod, name):
    plan = plan_text(getattr(mod, name)(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir, capsys):
    plan = plan_text(reports.summary_sales_month(spark, os.path.join(data_dir, "sf0.001")),
                     capsys)
    sales_scans = [line for line in plan.splitlines()
                   if "ReadSchema" in line and "quantity" in line]
    assert sales_scans and all("loaded_at" not in s and "batch_id" not in s for s in sales_scans)


def test_batch_filter_reaches_the_scan(spark, data_dir, capsys):
    from pyspark.sql import functions as F

    from shelfwise.operators import latest
    from shelfwise.sources.tables import read_raw
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"), "pos_sales")
    df = latest.typed_sales(raw).where(F.col("batch_id") > 20250101)
    assert "PushedFilters: [IsNotNull(batch_id), GreaterThan(batch_id,20250101)]" in plan_text(df, capsys)
