"""Stock analytics, demand planning and the stock ledger on small hand-made tables."""

import datetime as dt
import math
import random

from shelfwise.operators import demand, inventory, latest, stock
from tests.helpers import RAW_SALES, RAW_STOCK, rows_of, ts

D = dt.date


def test_ledger_recurrence(spark):
    start = D(2026, 1, 1)
    moves = spark.createDataFrame(
        [("S", "K", start + dt.timedelta(days=i), d, r, rc) for i, (d, r, rc) in
         enumerate([(4, 1.0, 0), (9, 1.0, 0), (5, 0.97, 100), (1, 0.97, 0), (0, 0.995, 0)])],
        "site_code string, sku string, date date, demand bigint, retention double, receipts bigint")
    opening = spark.createDataFrame([("S", "K", 10)], "site_code string, sku string, level bigint")
    got = [(r.stock, r.sold, r.next_stock) for r in inventory.inventory_ledger(
        moves, opening, start, D(2026, 1, 5)).orderBy("date").collect()]
    assert got == [(10, 4, 6), (6, 6, 0), (0, 0, 100), (100, 1, 96), (96, 0, 95)]


def test_ledger_fills_missing_days_and_opening(spark):
    moves = spark.createDataFrame(
        [("S", "K", D(2026, 1, 2), None, None, 7)],
        "site_code string, sku string, date date, demand bigint, retention double, receipts bigint")
    opening = spark.createDataFrame([], "site_code string, sku string, level bigint")
    got = [(r.date.day, r.stock, r.demand, r.next_stock) for r in inventory.inventory_ledger(
        moves, opening, D(2026, 1, 1), D(2026, 1, 3)).orderBy("date").collect()]
    assert got == [(1, 0, 0, 0), (2, 0, 0, 7), (3, 7, 0, 7)]


def test_ledger_matches_a_plain_loop(spark):
    rnd = random.Random(7)
    start, days = D(2026, 1, 1), 30
    rows, expected = [], {}
    for pair in range(4):
        level = rnd.randint(0, 50)
        opening = level
        for t in range(days):
            d, r, rc = rnd.randint(0, 20), rnd.choice([0.97, 0.985, 1.0]), rnd.choice([0, 0, 40])
            rows.append((f"S{pair}", "K", start + dt.timedelta(days=t), d, r, rc))
            sold = min(level, d)
            nxt = max(0, int((level - sold) * r // 1) + rc)
            expected[(f"S{pair}", t)] = (level, sold, nxt)
            level = nxt
        expected[(f"S{pair}", "open")] = opening
    moves = spark.createDataFrame(rows, "site_code string, sku string, date date, demand bigint, retention double, receipts bigint")
    opening = spark.createDataFrame([(f"S{p}", "K", expected[(f"S{p}", "open")]) for p in range(4)],
                                    "site_code string, sku string, level bigint")
    for r in inventory.inventory_ledger(moves, opening, start,
                                        start + dt.timedelta(days=days - 1)).collect():
        t = (r.date - start).days
        assert (r.stock, r.sold, r.next_stock) == expected[(r.site_code, t)]


def test_event_windows_smallest_priority_wins(spark):
    events = spark.createDataFrame([(2, D(2024, 10, 31), 1.8, "b"), (1, D(2024, 11, 3), 1.4, "a"),
                                    (3, D(2024, 12, 25), 2.5, "c")],
                                   "priority bigint, event_date date, factor double, event_name string")
    got = {r.event_day: r.priority for r in demand.event_windows(events).collect()}
    assert got[D(2024, 10, 28)] == 2 and got[D(2024, 10, 31)] == 1 and got[D(2024, 11, 6)] == 1
    assert len(got) == 10 + 7 and D(2024, 12, 21) not in got


def test_adjusted_demand_rounds_half_to_even(spark):
    base = spark.createDataFrame([
        (D(2024, 12, 28), "S", "K", "chocolate", 10.0, None),
        (D(2024, 12, 28), "S", "K", "chocolate", 10.0, None),
        (D(2024, 12, 28), "S", "Z", "gum", None, 3.0),
        (D(2024, 12, 30), "S", "Z", "gum", 0.4, None),
        (D(2024, 12, 30), "S", "Y", "gum", 1.0, -5.0)],
        "date date, site_code string, sku string, category string, base double, adjustment double")
    pf = spark.createDataFrame([("K", 2.0)], "sku string, factor double")
    sf = spark.createDataFrame([("S", 1.0)], "site_code string, factor double")
    ev = demand.event_windows(spark.createDataFrame([(1, D(2024, 12, 25), 2.5, "x")],
                                                    "priority bigint, event_date date, factor double, event_name string"))
    wf = spark.createDataFrame([(5, 1.5)], "weekday int, factor double")
    mf = spark.createDataFrame([("chocolate", 12, 1.5), ("chocolate", 12, 1.5)],
                               "category string, month int, factor double")
    got = rows_of(demand.adjusted_demand(base, pf, sf, ev, wf, mf).select("sku", "demand"))
    assert got == [("K", 112)]


def test_latest_wins_tie_rules(spark):
    rows = [
        ("2024-01-01", "S", "K", "5", ts("2024-01-02"), 20240102),
        ("2024-01-01", "S", "K", "9", ts("2024-01-02"), 20240102),
        ("2024-01-01", "S", "K", "n/a", ts("2024-01-02"), 20240102),
        ("2024-01-02", "S", "K", None, ts("2024-01-03"), 20240103),
        ("2024-01-02", "S", "K", "4", ts("2024-01-03"), 20240103),
        ("2024-01-03", "S", "K", "4", ts("2024-01-04"), 20240104),
        ("2024-01-03", "S", "K", None, ts("2024-01-09"), 20240109),
        ("2024-02-30", "S", "K", "4", ts("2024-03-01"), 20240301),
    ]
    raw = spark.createDataFrame(rows, RAW_SALES)
    got = {r.sale_date.day: r.quantity for r in latest.final_sales(raw).collect()}
    assert got == {1: 9, 2: 4, 3: None}
    audit = {r.sale_date.day: (r.n_rows, r.n_loads, r.first_quantity, r.final_quantity)
             for r in latest.correction_audit(raw).collect()}
    assert audit == {3: (2, 2, 4, None)}


def test_stockout_spells_and_alerts_match_brute_force(spark):
    rnd = random.Random(3)
    rows, levels = [], {}
    for pair in ("A", "B"):
        for i in range(60):
            d = D(2024, 1, 1) + dt.timedelta(days=i)
            if rnd.random() < 0.1:
                continue  # a missing day
            v = rnd.choice(["0", "0", "0", "5", "n/a", "-1"])
            rows.append((pair, "K", d.isoformat(), v))
            if rnd.random() < 0.1:
                rows.append((pair, "K", d.isoformat(), "3"))  # a second count that day
    raw = spark.createDataFrame(rows, RAW_STOCK)
    for p, _, d, v in rows:
        n = int(v) if v.lstrip("-").isdigit() else None
        if n is not None:
            levels[(p, d)] = min(levels.get((p, d), n), n)
    spells, alerts = [], []
    for pair in ("A", "B"):
        known = sorted((D.fromisoformat(d), lv) for (p, d), lv in levels.items() if p == pair)
        run = None
        for i, (d, lv) in enumerate(known):
            if lv == 0 and run and (d - run[1]).days == 1:
                run[1] = d
            elif lv == 0:
                if run:
                    spells.append((pair, run[0], run[1]))
                run = [d, d]
            else:
                if run:
                    spells.append((pair, run[0], run[1]))
                run = None
            if lv == 0 and i > 0 and known[i - 1][1] > 0:
                alerts.append((pair, d, known[i - 1][0], known[i - 1][1]))
        if run:
            spells.append((pair, run[0], run[1]))
    dl = stock.day_levels(raw)
    got = sorted((r.site_code, r.start_date, r.end_date) for r in stock.stockout_spells(dl).collect())
    assert got == sorted(spells)
    got_alerts = sorted((r.site_code, r.alert_date, r.previous_date, r.previous_level)
                        for r in stock.stockout_alerts(dl).collect())
    assert got_alerts == sorted(alerts)


def test_missing_days_between_first_and_last(spark):
    raw = spark.createDataFrame([("S", "K", "2024-01-01", "1"), ("S", "K", "2024-01-04", None),
                                 ("S", "K", "2024-01-04", "2"), ("S", "K", "2024-01-05", "x")],
                                RAW_STOCK)
    got = [r.missing_date for r in stock.missing_days(raw).orderBy("missing_date").collect()]
    assert got == [D(2024, 1, 2), D(2024, 1, 3)]


def test_dense_grid_zero_fills(spark):
    pairs = spark.createDataFrame([("S", "K")], "site_code string, sku string")
    sales = spark.createDataFrame([(D(2024, 1, 2), "S", "K", 5, None), (D(2024, 1, 3), "S", "K", None, None),
                                   (D(2024, 1, 2), "T", "K", 9, None)],
                                  "sale_date date, site_code string, sku string, quantity bigint, loaded_at timestamp")
    got = [r.items_sold for r in demand.dense_grid(pairs, sales, D(2024, 1, 1), D(2024, 1, 4))
           .orderBy("sale_date").collect()]
    assert got == [0, 5, 0, 0]


def test_weekly_deliveries_meet_all_demand_with_the_least(spark):
    """Made-up demand; a plain loop finds each Sunday's delivery by trying every number."""
    rnd = random.Random(4)
    start, end = dt.date(2026, 1, 1), dt.date(2026, 1, 27)
    days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    rows = [("S", f"k{k}", d, rnd.choice([0, 0, 3, 9, 40]) if k else 0, rnd.choice([1.0, 0.97, 0.985]), 0, k * 12)
            for k in range(5) for d in days]

    def left(level, row):
        return math.floor((level - min(level, row[3])) * row[4])

    expected = []
    for k in range(5):
        mine = [r for r in rows if r[1] == f"k{k}"]
        level = mine[0][6]
        for i, row in enumerate(mine):
            level = left(level, row)
            if row[2].weekday() == 6:
                def enough(extra, level=level, week=mine[i + 1:i + 8]):
                    level += extra
                    for r in week:
                        if level < r[3]:
                            return False
                        level = left(level, r)
                    return True
                extra = next(n for n in range(10_000) if enough(n))
                level += extra
                if extra:
                    expected.append(("S", f"k{k}", row[2], extra))
    df = spark.createDataFrame(rows, "site_code string, sku string, date date, demand bigint, retention double, receipts bigint, opening bigint")
    got = inventory.weekly_deliveries(df.repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 8
