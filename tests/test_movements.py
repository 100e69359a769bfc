"""Lost sales, unexplained stock flows, transfers and restated months on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.operators import latest, movements
from tests.helpers import RAW_SALES, RAW_STOCK, ts


def day(n: int) -> str:
    return str(dt.date(2024, 1, 1) + dt.timedelta(n))


def sale(n: int, items, loaded: int | None = None, site: str = "S"):
    return (day(n), site, "k", items, ts(day(n + 1 if loaded is None else loaded)), 1)


def days(spark, stock, sales):
    return movements.pair_days(spark.createDataFrame([("S", "k", day(n), level) for n, level in stock], RAW_STOCK),
                               spark.createDataFrame(sales, RAW_SALES))


def test_lost_sales_compare_with_stocked_weekdays(spark):
    stock = [(0, "9"), (7, "9"), (14, "0"), (21, "n/a"), (28, "0"), (28, "5"), (8, "0"), (84, "0"), (56, "-1")]
    sales = [sale(0, "4"), sale(7, "1"), sale(7, "8", 20), sale(14, "1"), sale(28, None)]
    got = movements.stockout_lost_sales(days(spark, stock, sales), dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    # Day 14 sold 1 and day 28 nothing, where days 0 and 7 sold 4 and 8; days 8 and 84 have no stocked weekday before.
    assert [tuple(r) for r in got] == [("S", "k", 2024, 4, 2, 5.0 + 6.0)]
    none = movements.stockout_lost_sales(days(spark, [(0, "0")], []), dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    assert [tuple(r) for r in none] == [("S", "k", 2024, 1, 0, None)]


def test_reconciliation_explains_every_level_change(spark):
    stock = [(0, "10"), (1, "5"), (2, "20"), (4, "3"), (5, "-2"), (31, "1"), (32, "1")]
    got = movements.stock_reconciliation(days(spark, stock, [sale(0, "4"), sale(1, "1"), sale(4, "3"), sale(2, "9")])).collect()
    assert sorted(map(tuple, got)) == [("S", "k", 2024, 1, 3, 8, 16, 1), ("S", "k", 2024, 2, 1, 0, 0, 0)]


def test_first_givers_serve_first_takers(spark):
    balances = [("a", "A", 10), ("a", "B", 5), ("a", "C", -9), ("a", "D", -8), ("a", "E", 0),
                ("b", "A", 3), ("c", "B", -3), ("d", "B", 2), ("d", "A", 2), ("d", "C", -2), ("d", "D", -2)]
    df = spark.createDataFrame(balances, "g string, m string, b bigint")
    got = sorted(map(tuple, movements.match_in_order(df, "g", "m", "b").collect()))
    assert got == [("a", "A", "C", 9), ("a", "A", "D", 1), ("a", "B", "D", 5), ("d", "A", "C", 2), ("d", "B", "D", 2)]


def test_matching_equals_serving_one_after_the_other(spark):
    rnd = random.Random(5)
    balances = [(g, f"m{i}", rnd.randint(-9, 9)) for g in range(12) for i in range(g)]
    expected = []
    for g in range(12):
        order = lambda sign: sorted(([sign * b, m] for k, m, b in balances if k == g and sign * b > 0), key=lambda x: (-x[0], x[1]))
        givers, takers = order(1), order(-1)
        while givers and takers:
            n = min(givers[0][0], takers[0][0])
            expected.append((g, givers[0][1], takers[0][1], n))
            for side in (givers, takers):
                side[0][0] -= n
                if not side[0][0]:
                    side.pop(0)
    df = spark.createDataFrame(balances, "g int, m string, b bigint")
    assert sorted(map(tuple, movements.match_in_order(df, "g", "m", "b").collect())) == sorted(expected)


def test_transfer_needs_half_of_four_weeks_rounded_up(spark):
    as_of = dt.date(2024, 1, 28)
    levels = spark.createDataFrame([("A", "k", as_of, 10), ("B", "k", as_of, -4), ("C", "x", as_of, 5)],
                                   "site_code string, sku string, date date, level bigint")
    sales = spark.createDataFrame([(dt.date(2024, 1, 1), "A", "k", 5), (as_of, "B", "k", 7), (dt.date(2023, 12, 31), "B", "k", 90)],
                                  "sale_date date, site_code string, sku string, quantity bigint")
    got = movements.stock_transfers(levels, sales, as_of).collect()
    assert [tuple(r) for r in got] == [("k", "A", "B", 4)]


def test_restated_months(spark):
    # January closes on 4 February (day 34) at 00:00 UTC.
    sales = [sale(0, "5"), sale(0, "5"), sale(1, "3"), sale(1, "2", 40), sale(2, "7", 34), sale(3, None), sale(3, "x", 50),
             ("2024-01-05", "S", "k", "1", dt.datetime(2024, 2, 3, 23, 59, 59), 1), sale(40, "1")]
    got = latest.month_close_restatement(spark.createDataFrame(sales, RAW_SALES)).collect()
    assert sorted(map(tuple, got)) == [("S", 2024, 1, 9, 15, 1, 1), ("S", 2024, 2, 1, 1, 0, 0)]


def test_pair_jobs_shuffle_the_facts_once(spark, capsys):
    stock = spark.createDataFrame([("S", "k", day(0), "1")], RAW_STOCK)
    frame = movements.stock_reconciliation(movements.pair_days(stock, spark.createDataFrame([sale(0, "1")], RAW_SALES)))
    frame.explain("formatted")
    assert capsys.readouterr().out.count("Exchange\n") == 1


def test_reorder_point_covers_95_percent_of_the_weeks(spark):
    # Day n sells n items, so the week ending on day n sells 7n - 21; 26 days hold 20 weeks.
    stock, sales = [(n, "99") for n in range(26)], [sale(n, str(n)) for n in range(26)]
    as_of = dt.date(2024, 1, 26)
    got = movements.reorder_points(days(spark, stock, sales), as_of).collect()
    assert [tuple(r) for r in got] == [("S", "k", 99, 20, 7 * 24 - 21, True)]
    broken = [(n, "0" if n % 7 == 3 else "500") for n in range(26)]
    assert [tuple(r) for r in movements.reorder_points(days(spark, broken, sales), as_of).collect()] == [("S", "k", 500, 0, None, None)]


def test_bridge_from_sold_to_refined_items(spark):
    # 5 items corrected to 4; the SKU is listed twice, the site once.
    sales = spark.createDataFrame([sale(0, "5"), sale(0, "4", 9), sale(40, None)], RAW_SALES)
    codes = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    got = latest.refined_sales_bridge(sales, codes("sku", "k", "k", None), codes("site_code", "S")).collect()
    assert sorted(map(tuple, got)) == [(2024, 1, 4, 5, 9, 0, 18), (2024, 2, 0, 0, 0, 0, 0)]
