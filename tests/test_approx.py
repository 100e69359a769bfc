"""Approximate summaries against exact answers, within their stated error bounds."""

import math
import os

import duckdb
import pytest

from shelfwise.plans import inputs, sales

RAW = ["products", "sites", "pos_sales", "stock_levels", "country_codes"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(root):
        pytest.skip("no such folder")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_distinct_skus_within_five_percent(spark, case):
    root, con = case
    exact = {(s, y, m): n for s, y, m, n in con.sql(inputs.SHARED_CTES_SQL + """
        SELECT site_code, year(sale_date), month(sale_date), count(DISTINCT sku)
        FROM final_sales WHERE quantity > 0 GROUP BY ALL""").fetchall()}
    got = {(r.site_code, r.year, r.month): r.distinct_skus
           for r in sales.approx_distinct_skus_per_site_month(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_site_quantiles_within_rank_bound(spark, case):
    root, con = case
    values = {}
    for s, y, q in con.sql(inputs.SHARED_CTES_SQL + """
            SELECT site_code, year(sale_date), list(quantity ORDER BY quantity)
            FROM final_sales WHERE quantity IS NOT NULL GROUP BY ALL""").fetchall():
        values[(s, y)] = q
    got = sales.approx_site_daily_quantiles(spark, root).collect()
    assert {(r.site_code, r.year) for r in got} == set(values)
    for r in got:
        v = values[(r.site_code, r.year)]
        n = len(v)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert v[lo - 1] <= est <= v[hi - 1], (r.site_code, r.year, p)


def test_top_skus_within_bound(spark, case):
    root, con = case
    per_sku = con.sql(inputs.SHARED_CTES_SQL + """,
        sc AS (SELECT site_code, min(country_name) AS country_name FROM trusted_sites
               GROUP BY site_code
               HAVING count(country_name) = 0
                   OR (count(country_name) = count(*) AND min(country_name) = max(country_name)))
        SELECT sc.country_name, f.sku, sum(f.quantity) AS items
        FROM final_sales f JOIN sc ON f.site_code = sc.site_code
        WHERE f.quantity IS NOT NULL GROUP BY ALL""").fetchall()
    by_country = {}
    for c, sku, items in per_sku:
        by_country.setdefault(c, {})[sku] = items
    got = {}
    for r in sales.approx_top_skus_per_country(spark, root).collect():
        got.setdefault(r.country_name, {})[r.sku] = r.items_sold
    assert set(got) == set(by_country)
    for c, skus in by_country.items():
        total = sum(skus.values())
        ranked = sorted(skus.values(), reverse=True)
        twentieth = ranked[min(20, len(ranked)) - 1]
        assert len(got[c]) == min(20, len(skus))
        for sku, est in got[c].items():
            assert skus[sku] >= twentieth - 0.0005 * total
            assert abs(est - skus[sku]) <= 0.0005 * total


def test_distinct_skus_hold_one_sketch_at_a_time(spark, case):
    plan = sales.approx_distinct_skus_per_site_month(spark, case[0])._jdf.queryExecution().executedPlan().toString()
    sketched = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketched and not any("Aggregate" in line for line in sketched)
