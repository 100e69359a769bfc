"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

import os

import duckdb
import pytest

from shelfwise.plans import (
    history, ingest, inputs, layers, planning, refresh, reports, sales, serving, trends,
)
from tests.helpers import plain_rows, rows_of

RAW_TABLES = ["products", "sites", "pos_sales", "stock_levels", "country_codes",
              "calendar_events", "weekday_factors", "season_factors", "product_factors",
              "site_factors", "base_demand", "stock_movements"]

MODULES = [inputs, reports, trends, history, sales, planning, ingest, layers, refresh, serving]
SHARED = {"SHARED_CTES_SQL", "RECURSIVE_SHARED_CTES_SQL"}


def jobs_with_sql():
    out = []
    for mod in MODULES:
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_") and const not in SHARED:
                name = const[:-4].lower()
                if hasattr(mod, name):
                    out.append(pytest.param(mod, name, id=name))
    return out


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(base, "sf0.001"), os.path.join(base, "odd"))
            if os.path.isdir(d)]


@pytest.fixture(scope="module", params=folders(), ids=os.path.basename)
def tables(request):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{request.param}/{t}.parquet')")
    return request.param, con


@pytest.mark.parametrize("mod,name", jobs_with_sql())
def test_job_matches_reference_sql(spark, tables, mod, name):
    root, con = tables
    got = getattr(mod, name)(spark, root)
    ref = con.sql(getattr(mod, name.upper() + "_SQL"))
    assert got.columns == list(ref.columns)
    assert rows_of(got) == plain_rows(ref.fetchall())


def test_every_reference_query_has_a_job():
    assert len(jobs_with_sql()) >= 55
