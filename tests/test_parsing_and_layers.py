"""Parsing rules, the trusted layer and enrichment on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.parsing import (
    fold_label, parse_date, parse_whole_number, units_per_package, utc_date,
)
from shelfwise.operators import enrich, standardize, summaries
from shelfwise.plans import layers
from shelfwise.sources.tables import read_layer, write_layer
from tests.helpers import COUNTRIES, PRODUCTS, SITES


def one_col(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_accepts_only_real_iso_dates(spark):
    values = ["2024-02-29", "2023-02-29", "2024-02-30", "2025-13-01", "", "01/02/2024", None,
              "2024-2-5", " 2024-01-01", "2024-01-01 ", "12024-01-01"]
    got = one_col(spark, values, parse_date)
    assert got == [dt.date(2024, 2, 29)] + [None] * 10


def test_parse_whole_number(spark):
    values = ["7", " 7", "-2", "-1", "3.0", "12.5", "1e3", "n/a", "", None, "\t42\t",
              "99999999999999999999"]
    got = one_col(spark, values, parse_whole_number)
    assert got == [7, 7, -2, -1, None, None, None, None, None, None, 42, None]


def test_units_per_package(spark):
    values = ["5 pack", "Single", "SINGLE", "single", " single", " 6 pack", "bulk",
              "pack of 12", "assorted tin", "12 units box", "25 piece pack", None]
    got = one_col(spark, values, units_per_package)
    assert got == [5, 1, 1, 1, None, None, None, None, None, 12, 25, None]


def test_fold_label(spark):
    values = ["self service", "Self-Service", " self-service ", "DISTRIBUTOR ", "Retailer",
              None, "self   service"]
    got = one_col(spark, values, fold_label)
    assert got == ["self-service", "self-service", "self-service", "distributor", "retailer",
                   None, "self-service"]


def test_utc_date_ignores_session_time_zone(spark):
    # 23:30 UTC stays on the same UTC day whatever the session zone says.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def star(spark):
    products = spark.createDataFrame([
        ("1", "gum", "5 pack", "Alpha", "0000000000017"),
        ("2", "gum", "Single", "Alpha", "0000000000024"),
        ("3", "candy", "bulk", "Beta", "0000000000031"),
    ], PRODUCTS)
    sites = spark.createDataFrame([
        ("US1", "US", "Austin", "00501", "retailer"),
        ("ZZ2", "ZZ", "Nowhere", "00002", "wholesaler"),
    ], SITES)
    countries = spark.createDataFrame([("US", "United States")], COUNTRIES)
    sales = spark.createDataFrame([
        ("2024-02-29", "US1", "1", "3"),
        ("2024-02-29", "ZZ2", "2", "4"),
        ("2024-02-28", "US1", "3", "2"),
        ("2024-03-01", "US1", "9", "6"),
        ("2024-03-01", "XX9", "1", "7"),
        ("2023-02-29", "US1", "1", "1"),
    ], "date string, site_code string, sku string, quantity string")
    stock = spark.createDataFrame([
        ("US1", "1", "2024-02-29", "0"), ("US1", "2", "2024-02-29", "0"),
        ("ZZ2", "1", "2024-02-29", "0"), ("US1", "3", "2024-02-29", "8"),
    ], "site_code string, sku string, date string, stock string")
    return (standardize.trusted_products(products),
            standardize.trusted_sites(sites, countries),
            standardize.trusted_sales(sales), standardize.trusted_stock(stock))


def test_trusted_and_enriched_star(spark):
    products, sites, sales, stock = star(spark)
    assert [r.weekday_name for r in sales.collect()] == [
        "Thursday", "Thursday", "Wednesday", "Friday", "Friday", None]
    assert [r.units_per_package for r in products.collect()] == [5, 1, None]
    assert {r.site_code: r.country_name for r in sites.collect()} == {
        "US1": "United States", "ZZ2": None}
    es = enrich.enrich_sales(sales, products, sites)
    assert sorted((r.units_sold is None, r.units_sold or 0) for r in es.collect()) == sorted(
        [(False, 15), (False, 4), (True, 0), (True, 0), (False, 35), (False, 5)])
    month = {(r.month, r.year, r.product_name): r.items_sold
             for r in summaries.sales_by_month(es).collect()}
    assert month == {(2, 2024, "Alpha"): 7, (2, 2024, "Beta"): 2, (3, 2024, "Alpha"): 7,
                     (3, 2024, None): 6, (None, None, "Alpha"): 1}
    est = enrich.enrich_stock(stock, products, sites)
    outs = {(r.product_name, r.country_name): r["count"]
            for r in summaries.stockout_counts(est).collect()}
    assert outs == {("Alpha", "United States"): 2, ("Alpha", None): 1}


def test_repeated_dimension_keys_multiply_facts(spark):
    products = standardize.trusted_products(spark.createDataFrame([
        ("1", "gum", "2 pack", "Alpha", "1"), ("1", "gum", "3 pack", "Alpha", "1")], PRODUCTS))
    sites = standardize.trusted_sites(spark.createDataFrame([
        ("S", "US", "a", "1", "x"), ("S", "US", "b", "1", "x"), ("S", "US", "c", "1", "x")],
        SITES), spark.createDataFrame([("US", "United States")], COUNTRIES))
    sales = standardize.trusted_sales(spark.createDataFrame(
        [("2024-01-01", "S", "1", "1")], "date string, site_code string, sku string, quantity string"))
    es = enrich.enrich_sales(sales, products, sites)
    assert es.count() == 6
    assert sorted(r.units_sold for r in es.collect()) == [2, 2, 2, 3, 3, 3]


def test_refresh_reports_empty_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for name in ("products", "sites", "stock_levels", "country_codes", "pos_sales"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        (df.limit(0) if name == "pos_sales" else df).write.parquet(f"{scratch}/{name}.parquet")
    counts = {(r.layer, r.table_name): r.row_count for r in layers.full_refresh(spark, scratch).collect()}
    assert len(counts) == 11
    assert counts["trusted", "sales"] == counts["refined", "special_days_for_sales"] == 0
    assert counts["trusted", "stock"] > 0


def test_csv_layer_keeps_text_exactly(spark, scratch):
    rows = [("a\nb", 1), ("", 2), (None, 3), (" pad ", 4), ('say "x", \\n', 5), ("\\", 6), ("c\r", 7)]
    write_layer(spark.createDataFrame(rows, "t string, n int"), scratch, "texts", "csv")
    got = read_layer(spark, scratch, "texts", "csv").collect()
    assert sorted((int(r.n), r.t) for r in got) == [(n, t) for t, n in rows]
