"""The monthly update of the refined sales tables equals building them anew."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import enrich, standardize
from shelfwise.plans import inputs, layers, refresh
from tests.helpers import rows_of


@pytest.mark.parametrize("cutoff", [20230615, 20251130])
def test_update_equals_a_full_refresh_and_leaves_other_months(spark, data_dir, scratch, cutoff):
    root, out = os.path.join(data_dir, "sf0.001"), f"{scratch}/refined"
    raw = inputs.raw(spark, root, "pos_sales")
    refresh.store_months(spark, root, raw.where(F.col("batch_id") <= cutoff), out)
    months = refresh.touched_months(raw.where(F.col("batch_id") > cutoff))
    names = {f"year={y}/month={m}" for y, m in months}
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(out) for f in fs
                     if f.endswith(".parquet") and not any(d.endswith(n) for n in names) and "HIVE_DEFAULT" not in d}
    before = files()
    for _ in range(2):  # applying the same deliveries again changes nothing
        refresh.store_months(spark, root, raw, out, months)
        assert files() == before
        sales = enrich.refined_sales(enrich.enrich_sales(
            standardize.trusted_sales(raw), inputs.trusted_products(spark, root), inputs.trusted_sites(spark, root)))
        for name, df in {"sales": sales, **layers.sales_summaries(sales)}.items():
            stored = refresh.read_sales_table(spark, out, name)
            assert stored.dtypes == df.dtypes and rows_of(stored) == rows_of(df), name
