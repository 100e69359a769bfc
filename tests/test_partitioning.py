"""Results do not depend on how many shuffle partitions the session uses."""

import os

import pytest

from shelfwise.plans import inputs, layers, planning, reports, sales, trends
from tests.helpers import rows_of

JOBS = [reports.monthly_popularity_score, reports.special_days_for_sales,
        sales.abc_classes_per_site, sales.stockout_spells, sales.sales_correction_audit,
        trends.top_sites_per_brand, planning.inventory_ledger, planning.event_uplift]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_one_or_many_partitions(spark, data_dir, job):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("job", [inputs.enriched_stock, inputs.refined_stock, inputs.enriched_sales,
                                 inputs.refined_sales], ids=lambda j: j.__name__)
def test_small_dimensions_spare_the_facts_a_shuffle(spark, data_dir, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")    # each dimension has less
        plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stockout_alerts_shuffle_the_counts_once(spark, data_dir):
    """Without an aggregation of nearly distinct rows before the shuffle, which would keep them all in memory."""
    plan = sales.stockout_alerts(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_facts_are_dealt_by_month_before_texts_are_joined(spark, data_dir, scratch, monkeypatch):
    plans, write = {}, layers.write_layer

    def noted(df, root, name, *rest):
        plans[root, name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, root, name, *rest)

    monkeypatch.setattr(layers, "write_layer", noted)
    layers.full_refresh(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/trusted", f"{scratch}/refined")
    for name in ("sales", "stock"):
        plan = plans[f"{scratch}/refined", name]
        assert 0 < plan.rindex("Join") < plan.index("RebalancePartitions")
