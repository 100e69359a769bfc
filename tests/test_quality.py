"""Data-quality and cutoff jobs on small hand-made tables with odd rows."""

import datetime as dt

from shelfwise.operators import quality, stock
from tests.helpers import PRODUCTS, RAW_SALES, RAW_STOCK, SITES, ts

D = dt.date


def dims(spark):
    products = spark.createDataFrame([
        ("00000001", "gum", "5 pack", "Alpha", "1"),
        ("00000001", "gum", "5 pack", "Alpha", "1"),          # an exact copy
        ("00000002", "gum", None, None, None),
        ("00000002", "gum", None, None, None),                # a copy with NULLs
        ("00000002", "gum", "6 pack", None, None),            # a second version
        ("00000003", "candy", "single", "Beta", None),
        (None, "candy", "single", "Beta", None)], PRODUCTS)
    sites = spark.createDataFrame([
        ("MX0500", "MX", "Lúnamo", "01234", "distributor"),
        ("US0001", "US", "Austin ", None, "Retailer")], SITES)
    return products, sites


def test_quarantine_reasons_in_check_order(spark):
    products, sites = dims(spark)
    # Invented sales rows covering each failing check and its order.
    raw = spark.createDataFrame([
        ("2024-02-30", "zz", "x", "n/a", ts("2024-03-01"), 20240301),    # bad date first
        ("2024-02-28", "zz", "x", "0", ts("2024-03-01"), 20240301),      # then quantity
        ("2024-02-28", "mx0500", "x", " 7 ", ts("2024-03-01"), 20240301),  # then site
        ("2024-02-28", "MX0500", "1", "7", ts("2024-03-01"), 20240301),  # then sku
        ("2024-02-28", "MX0500", "00000001", "-2", ts("2024-03-01"), 20240301),
        ("2024-02-28", "MX0500", "00000001", "12.5", ts("2024-03-01"), 20240301),
        ("2024-02-28", "MX0500", "00000001", "007", ts("2024-03-01"), 20240301),  # clean
        ("28/02/2024", "MX0500", "00000001", "1", ts("2024-03-01"), 20240301),
        (None, "MX0500", "00000001", "1", ts("2024-03-01"), 20240301),
    ], RAW_SALES)
    reasoned = quality.quarantine_reasons(raw, sites, products)
    got = [r.reason for r in reasoned.orderBy("quantity", "date").collect()]
    by_qty = {r.quantity: r.reason for r in reasoned.collect() if r.date == "2024-02-28"}
    assert by_qty == {"0": "bad_quantity", " 7 ": "unknown_site", "7": "unknown_sku",
                      "-2": "bad_quantity", "12.5": "bad_quantity", "007": None}
    assert got.count("bad_date") == 3
    clean = quality.clean_sales(reasoned).collect()
    assert [(r.sale_date, r.quantity) for r in clean] == [(D(2024, 2, 28), 7)]
    assert quality.quarantined_sales(reasoned).count() + len(clean) == raw.count()


def test_orphans_compare_exactly(spark):
    products, sites = dims(spark)
    raw = spark.createDataFrame([
        ("2024-01-01", "MX0500", "00000003", "1", ts("2024-01-02"), 20240102),
        ("2024-01-01", "MX0500 ", "00000003", "1", ts("2024-01-02"), 20240102),
        ("2024-01-01", "MX0500", "3", "1", ts("2024-01-02"), 20240102),
        ("2024-01-01", "MX0500", "3", "1", ts("2024-01-02"), 20240102)], RAW_SALES)
    got = sorted((r.site_code, r.sku, r.unknown_site, r.unknown_sku)
                 for r in quality.sales_orphans(raw, sites, products).collect())
    assert got == [("MX0500", "3", False, True), ("MX0500", "3", False, True),
                   ("MX0500 ", "00000003", True, False)]


def test_duplicate_keys_count_versions_with_nulls_equal(spark):
    products, sites = dims(spark)
    got = {(r.table_name, r.key_value): (r.n_rows, r.n_versions)
           for r in quality.duplicate_keys(products, sites).collect()}
    assert got == {("products", "00000001"): (2, 1), ("products", "00000002"): (3, 2)}


def test_late_arrivals_use_utc_dates(spark):
    utc = dt.timezone.utc
    raw = spark.createDataFrame([
        ("2024-01-01", "S", "K", "1", dt.datetime(2024, 1, 3, 23, 59, tzinfo=utc), 1),
        ("2024-01-01", "S", "K", "1", dt.datetime(2024, 1, 4, 0, 1, tzinfo=utc), 1),
        ("bad", "S", "K", "1", dt.datetime(2024, 1, 4, 0, 1, tzinfo=utc), 1),
        ("bad", "S", "K", "1", dt.datetime(2024, 1, 4, 0, 1, tzinfo=utc), 2)], RAW_SALES)
    got = {r.batch_id: (r.n_rows, r.n_bad_date, r.n_late, r.max_lag_days)
           for r in quality.late_arrivals(raw).collect()}
    assert got == {1: (3, 1, 1, 3), 2: (1, 1, 0, None)}


def test_dead_stock_and_cover(spark):
    levels = stock.day_levels(spark.createDataFrame([
        ("S", "A", "2025-12-31", "5"), ("S", "A", "2025-12-31", "n/a"),
        ("S", "B", "2025-12-31", "0"), ("S", "C", "2025-12-31", "9"),
        ("S", "D", "2025-12-30", "9")], RAW_STOCK))
    final = spark.createDataFrame([
        (D(2025, 12, 1), "S", "A", 4, None),      # 30 days before: outside the quiet window
        (D(2025, 12, 2), "S", "C", 0, None),      # zero sales do not count
        (D(2025, 12, 2), "S", "C", None, None),
        (D(2025, 12, 10), "S", "C", 2, None)],
        "sale_date date, site_code string, sku string, quantity bigint, loaded_at timestamp")
    dead = {r.sku: (r.stock, r.last_sale_date) for r in
            stock.dead_stock(levels, final, D(2025, 12, 31)).collect()}
    assert dead == {"A": (5, D(2025, 12, 1))}
    cover = {r.sku: (r.on_hand, r.avg_daily_sales, r.days_of_cover) for r in
             stock.days_of_cover(levels, final, D(2025, 12, 31)).collect()}
    assert cover == {"A": (5, 0.0, None), "B": (0, 0.0, None), "C": (9, 2 / 28, 9 / (2 / 28))}
