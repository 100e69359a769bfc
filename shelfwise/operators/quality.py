"""Data-quality checks on the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, trim_space, utc_date

RAW_SALES_COLUMNS = ["date", "site_code", "sku", "quantity", "loaded_at", "batch_id"]


def _flag_known(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[key]`` equals no value of ``keys[key]`` (exact).

    The key list is reduced to distinct values first, so repeated dimension
    rows never multiply the checked rows.
    """
    known = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    return (df.join(known, df[key] == known["_k"], "left")
            .withColumn(flag, F.col("_hit").isNull())
            .drop("_k", "_hit"))


def orphan_flags(pos_sales: DataFrame, sites: DataFrame, products: DataFrame) -> DataFrame:
    """Raw sales with ``unknown_site`` and ``unknown_sku`` (exact, case-sensitive)."""
    flagged = _flag_known(pos_sales, sites, "site_code", "unknown_site")
    return _flag_known(flagged, products, "sku", "unknown_sku")


def sales_orphans(pos_sales: DataFrame, sites: DataFrame, products: DataFrame) -> DataFrame:
    """Raw sales rows whose site or SKU code matches no dimension row, repeats kept."""
    return (orphan_flags(pos_sales, sites, products)
            .where(F.col("unknown_site") | F.col("unknown_sku"))
            .select("date", "site_code", "sku", "quantity", "loaded_at", "unknown_site",
                    "unknown_sku"))


def quarantine_reasons(pos_sales: DataFrame, sites: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw sales row with ``reason``: its first failed check, NULL if clean.

    Checks in order: bad_date (not a real date written exactly yyyy-MM-dd),
    bad_quantity (trimmed text not a run of digits worth at least 1),
    unknown_site and unknown_sku (exact matches against the dimensions).
    """
    flagged = orphan_flags(pos_sales.select(*RAW_SALES_COLUMNS), sites, products)
    q = trim_space("quantity")
    # Digits only, not all zeros: a value of at least 1, however long.
    good_quantity = q.rlike(r"^[0-9]+$") & q.rlike(r"[1-9]")
    reason = (F.when(parse_date("date").isNull(), "bad_date")
              .when(~F.coalesce(good_quantity, F.lit(False)), "bad_quantity")
              .when(F.col("unknown_site"), "unknown_site")
              .when(F.col("unknown_sku"), "unknown_sku"))
    return flagged.withColumn("reason", reason).drop("unknown_site", "unknown_sku")


def clean_sales(reasoned: DataFrame) -> DataFrame:
    """Typed rows of the sales that passed every check."""
    return (reasoned.where(F.col("reason").isNull())
            .select(parse_date("date").alias("sale_date"), "site_code", "sku",
                    trim_space("quantity").try_cast("bigint").alias("quantity"),
                    "loaded_at", "batch_id"))


def quarantined_sales(reasoned: DataFrame) -> DataFrame:
    """Raw rows that failed a check, unchanged, with the first failed reason."""
    return reasoned.where(F.col("reason").isNotNull()).select(*RAW_SALES_COLUMNS, "reason")


def duplicate_keys(products: DataFrame, sites: DataFrame) -> DataFrame:
    """Dimension keys on more than one row, with their number of distinct versions.

    Whole rows are compared with NULL equal to NULL (grouping semantics).
    """
    def one(df: DataFrame, table: str, key: str) -> DataFrame:
        versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).count()
        return (versions.groupBy(key)
                .agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
                .where(F.col("n_rows") >= 2)
                .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                        "n_rows", "n_versions"))
    return one(products, "products", "sku").unionByName(one(sites, "sites", "site_code"))


def late_arrivals(pos_sales: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per load batch: rows, unparsable dates, late rows and the worst lateness.

    Lateness is the UTC calendar date of ``loaded_at`` minus the sale date.
    """
    lag = F.datediff(utc_date("loaded_at"), parse_date("date"))
    return (pos_sales.withColumn("_lag", lag)
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(parse_date("date").isNull(), True)).alias("n_bad_date"),
                 F.count(F.when(F.col("_lag") > late_after_days, True)).alias("n_late"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, distinct values and characters.

    Values compare exactly.  ``n_chars`` counts the code points of a text
    column (0 if it has no value) and is NULL for other columns.  Equal values
    are counted before they are shuffled, so a value that most rows share
    costs one row per task.
    """
    text = {name: kind == "string" for name, kind in df.dtypes}
    as_text = {name: F.unix_micros(name).cast("string") if kind == "timestamp" else F.col(name).cast("string")
               for name, kind in df.dtypes}
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), as_text[name].alias("value")) for i, name in enumerate(df.columns)])).alias("_c"))
    counts = values.groupBy("_c.column", "_c.value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"), F.sum(F.length("value") * F.col("n")).alias("n_chars"))
    names = df.sparkSession.createDataFrame(
        [(i, name, text[name]) for i, name in enumerate(df.columns)], "column int, column_name string, is_text boolean")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return names.join(found, "column", "left").select(
        "column_name", count("n_rows"), count("n_null"), count("n_distinct"),
        F.when(F.col("is_text"), F.coalesce("n_chars", F.lit(0))).cast("bigint").alias("n_chars"))
