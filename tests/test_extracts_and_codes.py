"""CSV extracts as input, repaired codes, stored layers under SQL, and command-line parameters."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.cli import main, parameters
from shelfwise.plans import history, ingest, layers, reports, serving
from shelfwise.sources.tables import read_raw, write_extract
from tests.helpers import COUNTRIES, PRODUCTS, RAW_SALES, RAW_STOCK, SITES, rows_of, write_tables

# Made-up values with everything that CSV tends to lose.
ODD = ["", " ", "a,b", 'say "hi"', '"', "two\nlines", "\r\n", "\\n", "\\", "\\e", "007", "tab\t", "ß€😀", None, "N/A"]


def sales_rows(texts):
    at = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    return [(t, f"{t}", "x", t, None if i % 5 == 4 else at + dt.timedelta(microseconds=i), i) for i, t in enumerate(texts)]


def test_line_safe_extracts_lose_nothing(spark, scratch):
    df = spark.createDataFrame(sales_rows(ODD) + sales_rows(ODD[:3]), RAW_SALES).repartition(2)
    write_extract(df, scratch, "pos_sales")
    back = read_raw(spark, scratch, "pos_sales")
    assert back.dtypes == df.dtypes and rows_of(back) == rows_of(df)
    # Every record is one line, so large files can be split.
    lines = spark.read.text(f"{scratch}/pos_sales.lines.csv").where("value not like 'date,site_code%'").count()
    assert lines == df.count()
    write_extract(df.limit(0), scratch, "pos_sales")
    assert read_raw(spark, scratch, "pos_sales").count() == 0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(st.characters(exclude_categories=["Cs"], exclude_characters="\0"), max_size=8)),
                min_size=1, max_size=30))
def test_any_text_survives_an_extract(spark, scratch, texts):
    df = spark.createDataFrame([(t, "k", "d", t) for t in texts], RAW_STOCK)
    write_extract(df, scratch, "stock_levels")
    assert rows_of(read_raw(spark, scratch, "stock_levels")) == rows_of(df)


def test_plain_csv_from_other_tools(spark, scratch):
    os.makedirs(f"{scratch}/pos_sales.csv")
    with open(f"{scratch}/pos_sales.csv/a.csv", "w", newline="") as f:
        f.write('batch_id,sku,site_code,date,loaded_at,quantity\n'
                '20240101,00000012,"DE1, ""north""\nwing",2024-01-01,2024-01-02 03:00:00.000001,\n'
                '7,"",DE2, x ,2024-01-02T05:00:00+02:00,3\n')
    got = read_raw(spark, scratch, "pos_sales").withColumn("loaded_at", F.unix_micros("loaded_at"))
    at = int(dt.datetime(2024, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [tuple(r) for r in got.collect()] == [
        ("2024-01-01", 'DE1, "north"\nwing', "00000012", None, at + 1, 20240101),
        (" x ", "DE2", "", "3", at, 7)]
    with open(f"{scratch}/pos_sales.csv/b.csv", "w") as f:  # another order of columns must not shift values
        f.write("sku,batch_id,site_code,date,loaded_at,quantity\n1,2,3,4,5,6\n")
    with pytest.raises(Exception):
        read_raw(spark, scratch, "pos_sales").collect()


def test_profile_of_odd_and_empty_tables(spark, scratch):
    root = write_tables(spark, scratch, {
        "pos_sales": (sales_rows(ODD), RAW_SALES), "stock_levels": ([], RAW_STOCK),
        "products": ([("01", "x", None, "é", "01"), ("01", "X", None, "é", "1")], PRODUCTS),
        "sites": ([("DE1", None, None, None, None)], SITES)})
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in ingest.csv_extract_intake(spark, root, f"{scratch}/x").collect()}
    assert len(got) == 20
    assert got["stock_levels", "stock"] == (0, 0, 0, 0)
    assert got["products", "sku"] == (2, 0, 1, 4) and got["products", "category"] == (2, 0, 2, 2)
    assert got["products", "package_type"] == (2, 2, 0, 0)
    assert got["pos_sales", "date"] == (15, 1, 14, sum(len(t or "") for t in ODD))
    assert got["pos_sales", "loaded_at"] == (15, 3, 12, None)


def test_refresh_and_reports_take_extracts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("products", "sites", "pos_sales", "stock_levels", "country_codes"):
        write_extract(read_raw(spark, root, name), scratch, name)
    assert rows_of(reports.summary_sales_month(spark, scratch)) == rows_of(reports.summary_sales_month(spark, root))
    assert rows_of(layers.raw_to_trusted(spark, scratch)) == rows_of(layers.raw_to_trusted(spark, root))


def test_repaired_codes(spark, scratch):
    # Made-up codes: 'mx5' is ambiguous among sites, '000' has no digits left.
    sales = [(s, k) for s, k in (("MX0500", "00000012"), ("mx0500 ", "12"), ("\tMX0500\n", "0012"), ("mx5", "12"),
                                 ("MX0500", "77"), ("nowhere", "000"), ("MX5", "12"), ("mx0500", "12"), ("mx0500", "12"))]
    root = write_tables(spark, scratch, {
        "pos_sales": ([("2024-01-01", s, k, "1", dt.datetime(2024, 1, 2), 1) for s, k in sales], RAW_SALES),
        "sites": ([(c, "MX", None, None, None) for c in ("MX0500", "MX0500", "MX5", "Mx5", None)], SITES),
        "products": ([(c, "x", None, None, None) for c in ("00000012", "00000012", "00000034")], PRODUCTS)})
    got = ingest.sales_code_repair(spark, root, f"{scratch}/out")
    assert sorted((r.site_code, r.sku, r.fixed_site_code, r.fixed_sku) for r in got.fillna("?").collect()) == sorted([
        ("mx0500 ", "12", "MX0500", "00000012"), ("\tMX0500\n", "0012", "MX0500", "00000012"), ("mx5", "12", "?", "00000012"),
        ("MX0500", "77", "MX0500", "?"), ("nowhere", "000", "?", "?"), ("MX5", "12", "MX5", "00000012"),
        ("mx0500", "12", "MX0500", "00000012"), ("mx0500", "12", "MX0500", "00000012")])
    known = spark.read.parquet(f"{scratch}/out/sales/resolved=true")
    assert {(r.site_code, r.sku) for r in known.collect()} == {("MX0500", "00000012"), ("MX5", "00000012")}
    unknown = spark.read.parquet(f"{scratch}/out/sales/resolved=false")
    assert {(r.site_code, r.sku) for r in unknown.collect()} == {("mx5", "12"), ("MX0500", "77"), ("nowhere", "000")}
    assert known.count() + unknown.count() == len(sales)


def test_both_tables_of_repaired_codes_exist_without_unknown_codes(spark, scratch):
    ingest.sales_code_repair(spark, small_business(spark, scratch), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/sales/resolved=true").count() == 4
    assert spark.read.parquet(f"{scratch}/out/sales/resolved=false").count() == 0


def small_business(spark, scratch):
    """Two brands over three years (made up): Alpha sells 10, 30 and 50 each January, Beta 5 in 2025 only."""
    day = lambda y, n, sku: (f"{y}-01-15", "DE1", sku, str(n), dt.datetime(y, 1, 16), 1)
    return write_tables(spark, scratch, {
        "pos_sales": ([day(2023, 10, "1"), day(2024, 30, "1"), day(2025, 50, "1"), day(2025, 5, "2")], RAW_SALES),
        "stock_levels": ([("DE1", "1", "2024-12-30", "7"), ("DE1", "1", "2025-01-02", "0"), ("DE1", "2", "2025-01-02", "0")], RAW_STOCK),
        "products": ([("1", "x", "single", "Alpha", "1"), ("2", "x", "single", "Beta", "2")], PRODUCTS),
        "sites": ([("DE1", "DE", "A", "1", "retailer")], SITES), "country_codes": ([("DE", "Germany")], COUNTRIES)})


def test_replayed_plans_know_only_earlier_years(spark, scratch):
    root = small_business(spark, scratch)
    # A brand alone in its month scores 100, so the expected sales are the largest past ones: 30.
    got = history.restock_plan_replay(spark, root).collect()
    assert [tuple(r) for r in got] == [(2025, 1, "Alpha", "DE1", 7, 3, 23, 23, 50, 20)]
    one = history.restock_plan(spark, root, 2025, 1).collect()
    assert [tuple(r) for r in one] == [("Alpha", "DE1", 7, 3, 23, 23)]
    two_years = history.restock_plan_replay(spark, root, dt.date(2024, 1, 1), dt.date(2025, 2, 1)).collect()
    assert sorted((r.year, r.on_hand, r.restock_expected, r.short_items) for r in two_years) == [(2024, 0, 10, 20), (2025, 7, 23, 20)]


def test_stored_tables_answer_without_raw_data(spark, scratch, capsys):
    root = small_business(spark, f"{scratch}/raw")
    for fmt in ("parquet", "csv"):
        refined = f"{scratch}/{fmt}/refined"
        layers.full_refresh(spark, root, f"{scratch}/{fmt}/trusted", refined, fmt)
        serving.register_stored_views(spark, refined, fmt)
        got = serving.ask(spark, serving.BRAND_SCORECARD_SQL, {"year": 2025}).orderBy("product_name").collect()
        # With two brands, the month's largest total is also its third quartile and scores 0.
        assert [(r.product_name, r.items_sold, r.best_month, r.no_stock_days) for r in got] == [
            ("Alpha", 50, 1, 1), ("Beta", 5, 1, 1)]
    elsewhere = serving.stored_layer_brand_scorecard(spark, "/nowhere", 2023, f"{scratch}/parquet/refined").collect()
    assert [(r.product_name, r.items_sold) for r in elsewhere] == [("Alpha", 10)]


def test_parameters_on_the_command_line(spark, scratch):
    assert parameters(["year=2025", "as_of=2024-12-31", "sku=x=1", "share=0.5"]) == {
        "year": 2025, "as_of": dt.date(2024, 12, 31), "sku": "x=1", "share": 0.5}
    root = small_business(spark, scratch)
    main(["run", "restock_plan", root, f"{scratch}/plan", "--set", "year=2025", "--set", "month=1"])
    assert spark.read.parquet(f"{scratch}/plan").first().restock_expected == 23
    with pytest.raises(SystemExit):
        main(["run", "restock_plan", root, f"{scratch}/plan", "--set", "moth=1"])
