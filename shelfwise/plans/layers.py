"""Layer refresh: raw extracts to the trusted layer, trusted to the refined layer.

Each table is written with overwrite semantics, so a rerun (also after a run
that stopped part-way) leaves exactly the tables the inputs define.  The
trusted layer is the only hand-over between the two steps: the refined step
reads it back instead of reusing in-memory plans, so its types must survive
the round trip (Parquet keeps them; CSV is re-typed on read).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import enrich, insights, standardize, summaries
from shelfwise.plans import inputs
from shelfwise.schemas import (
    REFINED_SALES, REFINED_STOCK, TRUSTED_PRODUCTS, TRUSTED_SALES, TRUSTED_SITES, TRUSTED_STOCK, TRUSTED_TYPES,
)
from shelfwise.session import work_dir
from shelfwise.sources.tables import layer_path, read_layer, read_raw, write_layer

TRUSTED_TABLES = ["products", "sites", "sales", "stock"]
# Fact tables are stored in one folder per (year, month): later jobs prune by
# month and read many files in parallel.  No shuffle is added for the layout;
# each task writes the months its (usually date-clustered) input holds.
FACT_LAYOUT = ("year", "month")
PARTITIONED = {"sales", "stock"}
REFINED_TABLES = ["sales", "stock", "summary_sales_month", "summary_sales_per_weekday",
                  "monthly_popularity_score", "special_days_for_sales", "summary_no_stock_days"]
_TRUSTED_COLUMNS = {"products": TRUSTED_PRODUCTS, "sites": TRUSTED_SITES,
                    "sales": TRUSTED_SALES, "stock": TRUSTED_STOCK}


def written_counts(spark: SparkSession, root: str, names: list[str],
                   fmt: str = "parquet") -> DataFrame:
    """(table_name, row_count) of tables written below ``root``, read back from storage."""
    parts = [read_layer(spark, root, n, fmt, schema="year int, month int").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def build_trusted(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four trusted tables from the raw extracts and the country lookup."""
    return {
        "products": standardize.trusted_products(raw["products"]),
        "sites": standardize.trusted_sites(raw["sites"], raw["country_codes"]),
        "sales": standardize.trusted_sales(raw["pos_sales"]),
        "stock": standardize.trusted_stock(raw["stock_levels"]),
    }


def raw_to_trusted(spark: SparkSession, raw_root: str, trusted_root: str | None = None,
                   fmt: str = "parquet", raw_fmt: str | None = None) -> DataFrame:
    """Standardise the raw extracts and write the four trusted tables.

    Returns (table_name, row_count) of the written tables.
    """
    out = trusted_root or layer_path(work_dir(spark, "layers"), "trusted")
    raw = {n: read_raw(spark, raw_root, n, raw_fmt)
           for n in ("products", "sites", "pos_sales", "stock_levels", "country_codes")}
    for name, df in build_trusted(raw).items():
        write_layer(df, out, name, fmt, FACT_LAYOUT if name in PARTITIONED else ())
    return written_counts(spark, out, TRUSTED_TABLES, fmt)


def read_trusted(spark: SparkSession, trusted_root: str,
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    return {n: read_layer(spark, trusted_root, n, fmt, _TRUSTED_COLUMNS[n],
                          ", ".join(f"{c} {TRUSTED_TYPES[n][c]}" for c in _TRUSTED_COLUMNS[n]))
            for n in TRUSTED_TABLES}


def build_refined(trusted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven refined tables from the trusted tables (lazily, nothing written)."""
    es = enrich.enrich_sales(trusted["sales"], trusted["products"], trusted["sites"])
    est = enrich.enrich_stock(trusted["stock"], trusted["products"], trusted["sites"])
    sales, stock = enrich.refined_sales(es), enrich.refined_stock(est)
    return {"sales": sales, "stock": stock, **summaries_from_refined(sales, stock)}


def summaries_from_refined(sales: DataFrame, stock: DataFrame) -> dict[str, DataFrame]:
    """The five refined summaries from the refined serving tables.

    The serving tables keep items and pack size, so units are rebuilt as
    items x units_per_package, exactly as enrichment defines them.
    """
    return {**sales_summaries(sales), "summary_no_stock_days": summaries.stockout_counts(stock)}


def sales_summaries(sales: DataFrame) -> dict[str, DataFrame]:
    """The four refined summaries of sales; each row depends on the sales of its own month only."""
    es = sales.withColumn("units_sold", F.try_multiply(
        F.col("items_sold"), F.col("units_per_package").cast("bigint")))
    return {
        "summary_sales_month": summaries.sales_by_month(es),
        "summary_sales_per_weekday": summaries.sales_by_weekday(es),
        "monthly_popularity_score": insights.popularity(summaries.units_by_month(es)),
        "special_days_for_sales": insights.special_days(summaries.sales_by_day(es)),
    }


def trusted_to_refined(spark: SparkSession, trusted_root: str, refined_root: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Enrich the trusted facts and write the seven refined tables.

    The two wide serving tables are written first; the five summaries are
    then computed from those written tables.  Each summary reads only the
    columns it needs, nothing is held in executor memory between writes, and
    the written tables cut the lineage back to the joins (a lost executor
    never forces the enrichment to run again).  Returns (table_name, row_count).
    """
    out = refined_root or layer_path(work_dir(spark, "layers"), "refined")
    trusted = read_trusted(spark, trusted_root, fmt)
    # Rebalanced by month, so that a month has few files, however many tasks write.  The facts
    # are narrow before product and site texts are joined, and small lists keep them in place.
    by_month = lambda df: df.hint("rebalance", *FACT_LAYOUT)
    es = enrich.enrich_sales(by_month(trusted["sales"]), trusted["products"], trusted["sites"])
    est = enrich.enrich_stock(by_month(trusted["stock"]), trusted["products"], trusted["sites"])
    write_layer(enrich.refined_sales(es), out, "sales", fmt, FACT_LAYOUT)
    write_layer(enrich.refined_stock(est), out, "stock", fmt, FACT_LAYOUT)
    sales = read_layer(spark, out, "sales", fmt, REFINED_SALES, serving_ddl(REFINED_SALES))
    stock = read_layer(spark, out, "stock", fmt, REFINED_STOCK, serving_ddl(REFINED_STOCK))
    if fmt == "csv":
        sales = sales.select(*[F.col(c).try_cast(t).alias(c) for c, t in serving_types(REFINED_SALES)])
        stock = stock.select(*[F.col(c).try_cast(t).alias(c) for c, t in serving_types(REFINED_STOCK)])
    for name, df in summaries_from_refined(sales, stock).items():
        write_layer(df, out, name, fmt)
    return written_counts(spark, out, REFINED_TABLES, fmt)


REFINED_TYPES = {
    "summary_sales_month": "month int, year int, product_name string, items_sold bigint",
    "summary_sales_per_weekday": "weekday_name string, month int, year int, product_name string, items_sold bigint",
    "monthly_popularity_score": ("month int, year int, product_name string, total_units_sold bigint, "
                                 "min_sold bigint, max_sold bigint, popularity_score double"),
    "special_days_for_sales": ("year int, month int, day int, daily_sales bigint, "
                               "monthly_lower_bound double, monthly_upper_bound double"),
    "summary_no_stock_days": "product_name string, country_name string, count bigint",
}


def read_refined(spark: SparkSession, refined_root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The refined tables stored below ``refined_root``, typed also when stored as CSV."""
    tables = {}
    for name in REFINED_TABLES:
        columns = {"sales": REFINED_SALES, "stock": REFINED_STOCK}.get(name)
        ddl = serving_ddl(columns) if columns else REFINED_TYPES[name]
        df = read_layer(spark, refined_root, name, fmt, columns, ddl)
        if fmt == "csv":
            df = df.select(*[F.col(c).try_cast(t).alias(c) for c, t in (part.split(" ") for part in ddl.split(", "))])
        tables[name] = df
    return tables


def serving_types(columns: list[str]) -> list[tuple[str, str]]:
    """Declared types of the refined serving columns (CSV hands back text)."""
    ints = {"year", "month", "day", "units_per_package"}
    longs = {"items_sold", "items_in_stock"}
    return [(c, "int" if c in ints else "bigint" if c in longs else "string") for c in columns]


def serving_ddl(columns: list[str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in serving_types(columns))


def full_refresh(spark: SparkSession, raw_root: str, trusted_root: str | None = None,
                 refined_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw to trusted, then trusted to refined: eleven table writes.

    Returns (layer, table_name, row_count) for the eleven written tables.
    """
    base = work_dir(spark, "layers")
    t_root = trusted_root or layer_path(base, "trusted")
    r_root = refined_root or layer_path(base, "refined")
    trusted = raw_to_trusted(spark, raw_root, t_root, fmt)
    refined = trusted_to_refined(spark, t_root, r_root, fmt)
    return (trusted.select(F.lit("trusted").alias("layer"), "table_name", "row_count")
            .unionByName(refined.select(F.lit("refined").alias("layer"), "table_name",
                                        "row_count")))


def trusted_to_refined_from_raw(spark: SparkSession, raw_root: str,
                                fmt: str = "parquet") -> DataFrame:
    """Write the trusted layer from ``raw_root``, then refine it; (table_name, row_count)."""
    base = work_dir(spark, "layers")
    t_root, r_root = layer_path(base, "trusted"), layer_path(base, "refined")
    raw_to_trusted(spark, raw_root, t_root, fmt)
    return trusted_to_refined(spark, t_root, r_root, fmt)


# Reference SQL (DuckDB dialect) of the row counts these jobs report, over the
# raw tables: each count wraps the full reference query of the table's job.
def _counts_sql(layer: str | None, tables: list[tuple[str, str]]) -> str:
    head = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {head}'{name}' AS table_name, count(*) AS row_count FROM ({sql})"
        for name, sql in tables)


def _trusted_counts() -> list[tuple[str, str]]:
    return [("products", inputs.TRUSTED_PRODUCTS_SQL), ("sites", inputs.TRUSTED_SITES_SQL),
            ("sales", inputs.TRUSTED_SALES_SQL), ("stock", inputs.TRUSTED_STOCK_SQL)]


def _refined_counts() -> list[tuple[str, str]]:
    from shelfwise.plans import reports
    return [("sales", inputs.REFINED_SALES_SQL), ("stock", inputs.REFINED_STOCK_SQL),
            ("summary_sales_month", reports.SUMMARY_SALES_MONTH_SQL),
            ("summary_sales_per_weekday", reports.SUMMARY_SALES_PER_WEEKDAY_SQL),
            ("monthly_popularity_score", reports.MONTHLY_POPULARITY_SCORE_SQL),
            ("special_days_for_sales", reports.SPECIAL_DAYS_FOR_SALES_SQL),
            ("summary_no_stock_days", reports.SUMMARY_NO_STOCK_DAYS_SQL)]


RAW_TO_TRUSTED_SQL = _counts_sql(None, _trusted_counts())
TRUSTED_TO_REFINED_FROM_RAW_SQL = _counts_sql(None, _refined_counts())
FULL_REFRESH_SQL = (_counts_sql("trusted", _trusted_counts()) + "\nUNION ALL\n"
                    + _counts_sql("refined", _refined_counts()))


def full_refresh_csv(spark: SparkSession, raw_root: str, trusted_root: str | None = None,
                     refined_root: str | None = None) -> DataFrame:
    """``full_refresh`` with both layers stored as headered CSV.

    For hand-off to tools that read text; values and types survive the round
    trip (text is written untrimmed, empty strings stay distinct from NULL,
    and the trusted tables are re-typed on read), so the counts equal the
    Parquet refresh's.
    """
    return full_refresh(spark, raw_root, trusted_root, refined_root, fmt="csv")


FULL_REFRESH_CSV_SQL = FULL_REFRESH_SQL
