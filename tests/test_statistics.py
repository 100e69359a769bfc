"""Popularity scores, Tukey fences, forecasts and rankings on hand-derived cases."""

import datetime as dt

import pytest

from shelfwise.operators import history, insights, trends


def scores(spark, totals, flat_top=None):
    df = spark.createDataFrame([(1, 2024, f"b{i}", t) for i, t in enumerate(totals)],
                               "month int, year int, product_name string, total_units_sold bigint")
    out = insights.popularity(df, flat_top).orderBy("product_name").collect()
    return [round(r.popularity_score, 9) for r in out]


@pytest.mark.parametrize("totals,expected", [
    ([10, 20, 30, 40, 50, 60, 70, 80], [0, 20, 35, 50, 65, 80, 90, 100]),
    ([0, 5, 10, 20, 30, 40, 50, 60, 70], [0, 10, 20, 35, 50, 65, 80, 90, 100]),
    ([1, 2, 3, 4, 9000], [0, 20, 50, 80, 100]),
    ([10, 20, 30, 40], [20, 50, 80, 100]),
    ([10, 20, 30], [20, 50, 0]),
    ([10, 20], [50, 0]),
    ([10], [0]),
    ([10, 20, 30, 50, 50], [0, 20, 50, 0, 0]),
    ([None, 10, 20, 30, 40], [0, 20, 50, 80, 100]),
])
def test_popularity_score(spark, totals, expected):
    assert scores(spark, totals) == expected


def test_flat_top_scores_the_tied_top(spark):
    assert scores(spark, [10, 20, 30], flat_top=100.0) == [20, 50, 100]
    assert scores(spark, [10, 20, 30, 50, 50], flat_top=100.0) == [0, 20, 50, 100, 100]


def test_null_month_is_not_scored(spark):
    df = spark.createDataFrame([(None, None, "a", 5), (1, 2024, "a", 5)],
                               "month int, year int, product_name string, total_units_sold bigint")
    assert insights.popularity(df).count() == 1


@pytest.mark.parametrize("totals,fences,flagged", [
    ([1, 20, 21, 22, 23, 24, 25, 90], (14, 30), [1, 90]),
    ([14, 20, 21, 22, 23, 24, 25, 30], (14, 30), []),
    ([5, 5, 5, 5, 6], (5, 5), [6]),
    ([1, 2, 900], (-1347.5, 2248.5), []),
])
def test_special_days(spark, totals, fences, flagged):
    df = spark.createDataFrame([(2024, 1, i + 1, t) for i, t in enumerate(totals)],
                               "year int, month int, day int, daily_sales bigint")
    f = insights.daily_fences(df, ["year", "month"]).first()
    assert (f.monthly_lower_bound, f.monthly_upper_bound) == fences
    assert sorted(r.daily_sales for r in insights.special_days(df).collect()) == flagged


def test_forecast_and_restock_example(spark):
    totals = spark.createDataFrame(
        [("A", "S1", 2021 + i, 12, t) for i, t in enumerate([100, 140, 120])],
        "product_name string, site_code string, year int, month int, items_sold bigint")
    pops = spark.createDataFrame([("A", 12, 75.0)], "product_name string, month int, mean_score double")
    fc = history.forecast(totals, pops, 2024, 12, dt.date(2024, 11, 30),
                          by=("product_name", "site_code")).first()
    assert (fc.pessimistic, fc.expected, fc.optimistic, fc.n_years) == (100, 130.0, 140, 3)
    on_hand = spark.createDataFrame([("A", "S1", 110)], "product_name string, site_code string, on_hand bigint")
    plan = history.restock(history.forecast(totals, pops, 2024, 12, dt.date(2024, 11, 30),
                                            by=("product_name", "site_code")), on_hand).first()
    assert (plan.restock_pessimistic, plan.restock_expected, plan.restock_optimistic) == (0, 20, 30)


def test_forecast_ignores_months_not_ended_and_defaults_score(spark):
    totals = spark.createDataFrame([("A", 2023, 1, 10), ("A", 2024, 1, 30)],
                                   "product_name string, year int, month int, items_sold bigint")
    pops = spark.createDataFrame([], "product_name string, month int, mean_score double")
    fc = history.forecast(totals, pops, 2025, 1, dt.date(2024, 1, 30)).first()
    assert (fc.n_years, fc.pessimistic, fc.optimistic, fc.mean_score) == (1, 10, 10, 50.0)


def test_rank_keeps_ties(spark):
    df = spark.createDataFrame(
        [(2024, 1, b, t) for b, t in [("a", 9), ("b", 9), ("c", 8), ("d", 7), ("e", 7), ("f", 7),
                                      ("g", 1)]],
        "year int, month int, product_name string, total_units_sold bigint")
    got = {r.product_name: r.rank for r in trends.top_brands_per_month(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4, "f": 4}


def test_month_over_month_uses_calendar_neighbours(spark):
    df = spark.createDataFrame([(12, 2023, "A", 10), (1, 2024, "A", 15), (3, 2024, "A", 0),
                                (4, 2024, "A", 5)],
                               "month int, year int, product_name string, items_sold bigint")
    got = {(r.year, r.month): (r.prev_items_sold, r.change, r.pct_change)
           for r in trends.month_over_month(df).collect()}
    assert got == {(2023, 12): (None, None, None), (2024, 1): (10, 5, 0.5),
                   (2024, 3): (None, None, None), (2024, 4): (0, 5, None)}


def test_trailing_total_skips_missing_days(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1), ("A", dt.date(2024, 1, 28), 2),
                                ("A", dt.date(2024, 1, 29), 4)],
                               "product_name string, sale_date date, items_sold bigint")
    got = [r.rolling_28_day for r in trends.trailing_total(df).orderBy("sale_date").collect()]
    assert got == [1, 3, 6]


def test_abc_classes(spark):
    rows = [(dt.date(2025, 5, 1), "S", sku, q, None) for sku, q in
            [("a", 80), ("b", 10), ("c", 6), ("d", 4)]]
    rows.append((dt.date(2024, 5, 1), "S", "e", 500, None))
    rows.append((dt.date(2025, 5, 1), "Z", "a", 0, None))
    df = spark.createDataFrame(rows, "sale_date date, site_code string, sku string, quantity bigint, loaded_at timestamp")
    got = {r.sku: (r["class"], round(r.cum_share, 6)) for r in trends.abc_classes(df).collect()}
    assert got == {"a": ("A", 0.8), "b": ("B", 0.9), "c": ("B", 0.96), "d": ("C", 1.0)}


def test_trend_needs_all_months(spark):
    rows = [("A", 2024, m, 90.0) for m in (1, 2, 3)] + [("A", 2024, 5, 10.0)]
    rows += [("B", 2024, m, 10.0) for m in (10, 11, 12)] + [("B", 2025, 1, 5.0)]
    df = spark.createDataFrame(rows, "product_name string, year int, month int, popularity_score double")
    got = {(r.product_name, r.year, r.month): (r.months_present, r.trend)
           for r in history.trend(df).collect()}
    assert got[("A", 2024, 3)] == (3, "rising_star")
    assert got[("A", 2024, 5)] == (2, "steady")
    assert got[("B", 2024, 12)] == (3, "review")
    assert got[("B", 2025, 1)] == (3, "review")
