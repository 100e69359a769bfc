"""Keyed merges, restarts, streams and layer writes over the smallest test tables."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import latest, stock
from shelfwise.plans import ingest, layers, serving
from shelfwise.sources.tables import read_raw
from shelfwise.streaming import sales as sales_stream
from shelfwise.streaming import stock as stock_stream
from tests.helpers import RAW_SALES, rows_of


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_upsert_does_not_depend_on_run_grouping(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    expected = rows_of(latest.final_sales(raw))
    one_run = ingest.upsert_sales_batches(spark, raw, f"{scratch}/a", batches_per_run=100_000)
    many_runs = ingest.upsert_sales_batches(spark, raw, f"{scratch}/b", batches_per_run=400)
    assert rows_of(one_run) == expected
    assert rows_of(many_runs) == expected


def test_upsert_resumes_after_last_committed_batch(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    path = f"{scratch}/t"
    ingest.upsert_sales_batches(spark, raw.where(F.col("batch_id") < 20230101), path)
    table = ingest.sales_table(spark, path)
    first = table.committed()
    assert first is not None and first < 20230101
    result = ingest.upsert_sales_batches(spark, raw, path)
    assert rows_of(result) == rows_of(latest.final_sales(raw))
    last = table.committed()
    # Reapplying everything changes nothing and commits nothing new.
    again = ingest.upsert_sales_batches(spark, raw, path)
    assert table.committed() == last
    assert rows_of(again) == rows_of(result)


def test_publish_recovers_from_staging_after_a_stop(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    typed = latest.typed_sales(raw)
    path = f"{scratch}/k"
    table = ingest.sales_table(spark, path)
    table.merge(typed.where(F.col("batch_id") < 20240101), 1)
    later = typed.where(F.col("batch_id") >= 20240101)
    table.stage(later, 2)
    # Stopped while replacing partitions: one touched month was lost.
    lost = (spark.read.parquet(table.data_path).select("part_month").distinct()
            .orderBy(F.desc("part_month")).first()[0])
    (spark.read.parquet(table.data_path).where(F.col("part_month") == lost).limit(0)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part_month").parquet(table.data_path))
    ingest.sales_table(spark, path).merge(later, 2)
    assert rows_of(table.read()) == rows_of(latest.final_sales(raw))


def test_quarantine_splits_every_row_once(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    clean, bad = ingest.split_sales(spark, raw, read_raw(spark, small, "sites"),
                                    read_raw(spark, small, "products"), scratch)
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    assert n_clean + n_bad == raw.count()
    reasons = {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "bad_quantity", "unknown_site", "unknown_sku"}


def stage_by_year(df, landing, year_col):
    years = sorted(r[0] for r in df.select(year_col).distinct().collect() if r[0] is not None)
    for y in years:
        df.where(year_col == y).coalesce(1).write.mode("append").parquet(landing)
    return years


def test_sales_stream_survives_restart(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    early = raw.where(F.year("loaded_at") < 2023)
    stage_by_year(early, landing, F.year("loaded_at"))
    sales_stream.start_sales_ingest(spark, landing, table, ckpt).awaitTermination()
    stage_by_year(raw.where(F.year("loaded_at") >= 2023), landing, F.year("loaded_at"))
    sales_stream.start_sales_ingest(spark, landing, table, ckpt).awaitTermination()
    got = sales_stream.sales_table(spark, table).read()
    assert rows_of(got) == rows_of(latest.final_sales(raw))
    # A restart with nothing new changes nothing.
    sales_stream.start_sales_ingest(spark, landing, table, ckpt).awaitTermination()
    assert rows_of(sales_stream.sales_table(spark, table).read()) == rows_of(got)


def test_sales_stream_parses_each_date_once_to_find_its_months(spark, scratch):
    # Made-up sales: a repeated row, a correction, a missing quantity and dates that aren't any.
    rows = [("2024-01-01", "S1", "k", "4", 2), ("2024-01-01", "S1", "k", "4", 2), ("2024-01-01", "S1", "k", "5", 3),
            ("2024-02-01", "S1", "k", None, 2), ("soon", "S1", "k", "1", 2), (None, "S2", "k", "1", 2)]
    raw = [(d, s, k, q, dt.datetime(2024, 3, day), 20240300 + day) for d, s, k, q, day in rows]
    for part in (raw[4:], raw[:2], raw[2:]):
        spark.createDataFrame(part, RAW_SALES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        sales_stream.start_sales_ingest(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c").awaitTermination()
    table = sales_stream.sales_table(spark, f"{scratch}/t")
    assert sorted((r.sale_date.month, r.quantity) for r in table.read().collect()) == [(1, 5), (2, None)]
    months = sales_stream.rows_per_month(spark.createDataFrame(raw, RAW_SALES), table)
    assert sorted(map(tuple, months.collect()), key=str) == [(202401, 3), (202402, 1), (None, 2)]
    # The dates are parsed for the groups of equal texts, not for every row that goes into them.
    by_text, rows_below = months._jdf.queryExecution().optimizedPlan().toString().rsplit("Aggregate", 1)[1].split("\n", 1)
    assert by_text.startswith(" [date") and "RLIKE" not in rows_below


def test_brand_totals_stream_matches_batch(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    products = read_raw(spark, small, "products")
    landing = f"{scratch}/in"
    stage_by_year(raw, landing, F.year("loaded_at"))
    sales_stream.start_daily_brand_totals(spark, landing, products, f"{scratch}/t",
                                          f"{scratch}/c").awaitTermination()
    got = sales_stream.read_brand_totals(spark, f"{scratch}/t")
    from shelfwise.operators import standardize
    ts = standardize.trusted_sales(raw)
    expected = (ts.join(products.select("sku", F.col("brand_name").alias("product_name")), "sku", "left")
                .groupBy(F.col("full_date").alias("sale_date"), "product_name")
                .agg(F.sum("quantity").alias("items_sold")))
    assert rows_of(got) == rows_of(expected)


def test_stockout_alert_stream_matches_batch(spark, small, scratch):
    raw = read_raw(spark, small, "stock_levels")
    landing = f"{scratch}/in"
    stage_by_year(raw.orderBy("date"), landing, F.substring("date", 1, 4))
    stock_stream.start_stockout_alerts(spark, landing, f"{scratch}/a",
                                       f"{scratch}/c").awaitTermination()
    got = stock_stream.read_alerts(spark, f"{scratch}/a")
    assert rows_of(got) == rows_of(stock.stockout_alerts(stock.day_levels(raw)))


def test_full_refresh_is_repeatable(spark, small, scratch):
    t_root, r_root = f"{scratch}/trusted", f"{scratch}/refined"
    first = rows_of(layers.full_refresh(spark, small, t_root, r_root))
    snapshot = rows_of(spark.read.parquet(f"{r_root}/summary_sales_month"))
    second = rows_of(layers.full_refresh(spark, small, t_root, r_root))
    assert first == second and len(first) == 11
    assert rows_of(spark.read.parquet(f"{r_root}/summary_sales_month")) == snapshot


def test_csv_layers_keep_values(spark, small, scratch):
    layers.raw_to_trusted(spark, small, f"{scratch}/tp", "parquet").collect()
    layers.raw_to_trusted(spark, small, f"{scratch}/tc", "csv").collect()
    parquet = layers.read_trusted(spark, f"{scratch}/tp", "parquet")
    csv = layers.read_trusted(spark, f"{scratch}/tc", "csv")
    for name in ("sales", "stock"):
        assert csv[name].dtypes == parquet[name].dtypes
        assert rows_of(csv[name]) == rows_of(parquet[name])


def test_ask_binds_parameters_and_rejects_writes(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string").createOrReplaceTempView("t_ask")
    assert [r.s for r in serving.ask(spark, "SELECT s FROM t_ask WHERE n = :n", {"n": 2}).collect()] == ["b"]
    with pytest.raises(Exception):
        serving.ask(spark, "DROP VIEW t_ask")
    assert spark.table("t_ask").count() == 2


def test_refined_layer_round_trip_keeps_rows(spark, small, scratch):
    from shelfwise.plans import inputs
    from shelfwise.schemas import REFINED_SALES, REFINED_STOCK
    from shelfwise.sources.tables import read_layer
    layers.full_refresh(spark, small, f"{scratch}/t", f"{scratch}/r").collect()
    sales = read_layer(spark, f"{scratch}/r", "sales", columns=REFINED_SALES)
    stock_ = read_layer(spark, f"{scratch}/r", "stock", columns=REFINED_STOCK)
    assert sales.dtypes == inputs.refined_sales(spark, small).dtypes
    assert rows_of(sales) == rows_of(inputs.refined_sales(spark, small))
    assert rows_of(stock_) == rows_of(inputs.refined_stock(spark, small))


def test_refined_summaries_equal_the_report_jobs(spark, small, scratch):
    from shelfwise.plans import reports
    from shelfwise.sources.tables import read_layer
    layers.full_refresh(spark, small, f"{scratch}/t", f"{scratch}/r").collect()
    for name in ("summary_sales_month", "summary_sales_per_weekday", "monthly_popularity_score",
                 "special_days_for_sales", "summary_no_stock_days"):
        job = getattr(reports, name)(spark, small)
        written = read_layer(spark, f"{scratch}/r", name)
        assert written.columns == job.columns
        assert rows_of(written) == rows_of(job), name


def test_alert_and_totals_streams_survive_restart(spark, small, scratch):
    stock_raw = read_raw(spark, small, "stock_levels")
    year = F.substring("date", 1, 4)
    stage_by_year(stock_raw.where(year < "2023"), f"{scratch}/s_in", year)
    stock_stream.start_stockout_alerts(spark, f"{scratch}/s_in", f"{scratch}/a",
                                       f"{scratch}/s_ck").awaitTermination()
    stage_by_year(stock_raw.where(year >= "2023"), f"{scratch}/s_in", year)
    stock_stream.start_stockout_alerts(spark, f"{scratch}/s_in", f"{scratch}/a",
                                       f"{scratch}/s_ck").awaitTermination()
    assert rows_of(stock_stream.read_alerts(spark, f"{scratch}/a")) == rows_of(
        stock.stockout_alerts(stock.day_levels(stock_raw)))

    raw = read_raw(spark, small, "pos_sales")
    products = read_raw(spark, small, "products")
    loaded = F.year("loaded_at")
    stage_by_year(raw.where(loaded < 2023), f"{scratch}/t_in", loaded)
    sales_stream.start_daily_brand_totals(spark, f"{scratch}/t_in", products, f"{scratch}/t",
                                          f"{scratch}/t_ck").awaitTermination()
    stage_by_year(raw.where(loaded >= 2023), f"{scratch}/t_in", loaded)
    sales_stream.start_daily_brand_totals(spark, f"{scratch}/t_in", products, f"{scratch}/t",
                                          f"{scratch}/t_ck").awaitTermination()
    from shelfwise.operators import standardize
    expected = (standardize.trusted_sales(raw)
                .join(products.select("sku", F.col("brand_name").alias("product_name")), "sku",
                      "left")
                .groupBy(F.col("full_date").alias("sale_date"), "product_name")
                .agg(F.sum("quantity").alias("items_sold")))
    assert rows_of(sales_stream.read_brand_totals(spark, f"{scratch}/t")) == rows_of(expected)


def test_a_stopped_run_is_finished_before_a_newer_batch(spark, scratch):
    # Made-up sales: batch 1 sold 5, batch 2 adds a day, batch 3 another one in the same month.
    row = lambda day, n: (dt.date(2024, 1, day), "DE1", "00000001", n, dt.datetime(2024, 1, day, 12))
    frame = lambda *rows: spark.createDataFrame(rows, ingest.SALES_TABLE_SCHEMA)
    table = ingest.sales_table(spark, f"{scratch}/t")
    table.merge(frame(row(1, 5)), 1)
    table.stage(frame(row(2, 6)), 2)
    # Stopped while publishing: the month's old files are gone, the new ones not there yet.
    table._stored().limit(0).coalesce(1).write.mode("overwrite").parquet(table.data_path)
    later = ingest.sales_table(spark, f"{scratch}/t")
    later.merge(frame(row(3, 7)), 3)
    assert sorted(r.quantity for r in later.read().collect()) == [5, 6, 7]
    assert later.committed() == 3


def test_a_new_checkpoint_on_an_existing_table_skips_nothing(spark, small, scratch):
    raw = read_raw(spark, small, "pos_sales")
    for k, part in enumerate((F.year("loaded_at") < 2023, F.year("loaded_at") >= 2023)):
        raw.where(part).coalesce(1).write.parquet(f"{scratch}/in{k}")
        sales_stream.start_sales_ingest(spark, f"{scratch}/in{k}", f"{scratch}/t",
                                        f"{scratch}/c{k}").awaitTermination()
    assert rows_of(sales_stream.sales_table(spark, f"{scratch}/t").read()) == rows_of(latest.final_sales(raw))


def test_counts_of_one_day_in_two_files_decide_together(spark, scratch):
    # Made-up counts: the second file lowers S1's day to 0 (alert) and S2's below 0 (no alert).
    files = [[("S1", "k", "2024-01-01", "4"), ("S2", "k", "2024-01-01", "4"),
              ("S1", "k", "2024-01-02", "3"), ("S2", "k", "2024-01-02", "0")],
             [("S1", "k", "2024-01-02", "0"), ("S2", "k", "2024-01-02", "-1"), ("S1", "k", "2024-01-01", "9")]]
    for rows in files:
        spark.createDataFrame(rows, "site_code string, sku string, date string, stock string").coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/in")
        stock_stream.start_stockout_alerts(spark, f"{scratch}/in", f"{scratch}/a", f"{scratch}/c").awaitTermination()
    alerts = stock_stream.read_alerts(spark, f"{scratch}/a").collect()
    assert [tuple(r) for r in alerts] == [("S1", "k", dt.date(2024, 1, 2), dt.date(2024, 1, 1), 4)]
    late = stock_stream.read_late_counts(spark, f"{scratch}/a").collect()
    assert [tuple(r) for r in late] == [("S1", "k", dt.date(2024, 1, 1), 9)]


def test_readers_of_a_stopped_run_write_nothing(spark, scratch):
    # Made-up sales: run 2 stopped after its months were staged.
    row = lambda month, n: (dt.date(2024, month, 1), "DE1", "00000001", n, dt.datetime(2024, month, 2, 12))
    frame = lambda *rows: spark.createDataFrame(rows, ingest.SALES_TABLE_SCHEMA)
    table = ingest.sales_table(spark, f"{scratch}/t")
    table.merge(frame(row(1, 5), row(2, 5)), 1)
    table.stage(frame(row(2, 6)), 2)
    files = lambda: sorted((d, f, os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, fs in os.walk(scratch) for f in fs)
    before = files()
    reader = ingest.sales_table(spark, f"{scratch}/t")
    assert sorted(r.quantity for r in reader.read().collect()) == [5, 6]
    assert files() == before
    assert sorted(r.quantity for r in reader.resume().read().collect()) == [5, 6] and reader.committed() == 2
