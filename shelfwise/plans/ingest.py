"""Loading raw sales: validation with quarantine, and the incremental keyed merge."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import codes, latest, quality
from shelfwise.plans import inputs
from shelfwise.schemas import RAW_COLUMNS
from shelfwise.session import work_dir
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.tables import read_raw, write_extract

SALES_TABLE_SCHEMA = ("sale_date date, site_code string, sku string, quantity bigint, "
                      "loaded_at timestamp")


def sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed sales table: one row per (sale_date, site_code, sku), latest arrival wins."""
    return KeyedTable(spark, path, latest.SALES_KEY, ["loaded_at", "quantity"], "sale_date",
                      SALES_TABLE_SCHEMA)


def upsert_sales_batches(spark: SparkSession, pos_sales: DataFrame, table_path: str,
                         batches_per_run: int | None = None) -> DataFrame:
    """Merge the raw sales batches not yet committed into the keyed table.

    Batches are taken in ascending ``batch_id`` and merged in runs of
    ``batches_per_run`` consecutive batches (default: everything pending in
    one run, the cheapest for a backfill); each run commits the id of its
    last batch, so a restart resumes after the last committed batch and a
    committed batch is never applied twice.  The table does not depend on how
    batches are grouped into runs.  Returns the table after the merge.
    """
    table = sales_table(spark, table_path).resume()
    done = table.committed()
    typed = latest.typed_sales(pos_sales)
    pending = typed if done is None else typed.where(F.col("batch_id") > done)
    # Load batch ids: one per load day, a calendar-bounded list.
    ids = sorted(r[0] for r in pending.select("batch_id").distinct().collect())
    step = batches_per_run or max(len(ids), 1)
    for i in range(0, len(ids), step):
        run = ids[i:i + step]
        rows = pending.where(F.col("batch_id").between(run[0], run[-1]))
        table.merge(rows, run[-1])
    return table.read()


def incremental_sales_upsert(spark: SparkSession, root: str, table_path: str | None = None,
                             batches_per_run: int | None = None) -> DataFrame:
    """Merge every raw sales batch into a keyed sales table and return the table."""
    path = table_path or work_dir(spark, "sales-upsert")
    return upsert_sales_batches(spark, inputs.raw(spark, root, "pos_sales"), path,
                                batches_per_run)


def split_sales(spark: SparkSession, pos_sales: DataFrame, sites: DataFrame,
                products: DataFrame, out_root: str) -> tuple[str, str]:
    """Write clean typed sales and quarantined raw rows (with reason) below ``out_root``.

    Every raw row lands in exactly one of the two tables.  The checked rows
    are persisted so both writes share one pass over the joins.
    """
    reasoned = quality.quarantine_reasons(pos_sales, sites, products) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    clean_path, quarantine_path = f"{out_root}/clean_sales", f"{out_root}/quarantine"
    try:
        quality.clean_sales(reasoned).write.mode("overwrite").parquet(clean_path)
        quality.quarantined_sales(reasoned).write.mode("overwrite").parquet(quarantine_path)
    finally:
        reasoned.unpersist()
    return clean_path, quarantine_path


def sales_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate raw sales, write clean and quarantined rows, return the quarantined ones."""
    out = (out_root or work_dir(spark, "sales-quarantine")).rstrip("/")
    _, quarantine_path = split_sales(spark, inputs.raw(spark, root, "pos_sales"),
                                     inputs.raw(spark, root, "sites"),
                                     inputs.raw(spark, root, "products"), out)
    return spark.read.parquet(quarantine_path)


def sales_code_repair(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Recover sales with mangled site or SKU codes, and set aside those that stay unknown.

    Two tables below ``out_root`` have rows that add up to the input:
    ``resolved=true`` has all sales with two known codes, given as
    listed, and ``resolved=false`` the others, unchanged.  The codes as
    delivered and as repaired stand beside them.  Returns the raw rows having
    a code that isn't listed, with the repaired codes (NULL if unknown).
    """
    path = f"{(out_root or work_dir(spark, 'sales-codes')).rstrip('/')}/sales"
    raw = inputs.raw(spark, root, "pos_sales")
    found = codes.with_listed_codes(raw, inputs.raw(spark, root, "sites"), inputs.raw(spark, root, "products"))
    both = F.col("fixed_site_code").isNotNull() & F.col("fixed_sku").isNotNull()
    # Written one by one, for a single write to both folders would first sort all sales by folder.
    for resolved in (True, False):
        served = {c: F.col(f"fixed_{c}" if resolved else c).alias(c) for c in ("site_code", "sku")}
        (found.where(both if resolved else ~both)
         .select(*[served.get(c, F.col(c)) for c in raw.columns],
                 F.col("site_code").alias("delivered_site_code"), F.col("sku").alias("delivered_sku"),
                 "fixed_site_code", "fixed_sku")
         .write.mode("overwrite").parquet(f"{path}/resolved={str(resolved).lower()}"))
    written = spark.read.parquet(path)
    exact = (F.col("delivered_site_code").eqNullSafe(F.col("fixed_site_code"))
             & F.col("delivered_sku").eqNullSafe(F.col("fixed_sku")) & F.col("resolved"))
    return written.where(~exact).select(
        "date", F.col("delivered_site_code").alias("site_code"), F.col("delivered_sku").alias("sku"),
        "quantity", "loaded_at", "batch_id", "fixed_site_code", "fixed_sku")


EXTRACTS = ("products", "sites", "pos_sales", "stock_levels")


def csv_extract_intake(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the raw tables as CSV extracts, load them back and profile every column.

    The folder written is a raw root of its own: every job takes it as input.
    """
    out = out_root or work_dir(spark, "extracts")
    profiles = []
    for name in EXTRACTS:
        write_extract(inputs.raw(spark, root, name), out, name)
        profiles.append(quality.column_profile(read_raw(spark, out, name, "lines.csv"))
                        .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


# Reference SQL (DuckDB dialect) of these jobs over the raw tables; see inputs.
INCREMENTAL_SALES_UPSERT_SQL = inputs.SHARED_CTES_SQL + "SELECT * FROM final_sales"

SALES_QUARANTINE_SQL = inputs.SHARED_CTES_SQL + inputs.FLAGGED_SALES_SQL + """
SELECT date, site_code, sku, quantity, loaded_at, batch_id, reason FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN NOT coalesce(regexp_full_match(regexp_replace(quantity, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                                         '[0-9]*[1-9][0-9]*'), false) THEN 'bad_quantity'
    WHEN unknown_site THEN 'unknown_site'
    WHEN unknown_sku THEN 'unknown_sku' END AS reason
  FROM flagged)
WHERE reason IS NOT NULL"""



CSV_EXTRACT_INTAKE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct, "
    + ("CAST(NULL AS BIGINT)" if c in ("loaded_at", "batch_id") else f"CAST(coalesce(sum(length({c})), 0) AS BIGINT)")
    + f" AS n_chars FROM {t}" for t in EXTRACTS for c in RAW_COLUMNS[t])

SALES_CODE_REPAIR_SQL = """
WITH site_forms AS (
  SELECT upper(trim(site_code, ' ' || chr(9) || chr(10) || chr(13))) AS form, min(site_code) AS code
  FROM sites WHERE site_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT site_code) = 1),
sku_forms AS (
  SELECT ltrim(trim(sku, ' ' || chr(9) || chr(10) || chr(13)), '0') AS form, min(sku) AS code
  FROM products WHERE sku IS NOT NULL GROUP BY 1 HAVING count(DISTINCT sku) = 1),
fixed AS (
  SELECT p.*,
         CASE WHEN p.site_code IN (SELECT site_code FROM sites) THEN p.site_code ELSE s.code END AS fixed_site_code,
         CASE WHEN p.sku IN (SELECT sku FROM products) THEN p.sku ELSE k.code END AS fixed_sku
  FROM pos_sales p
  LEFT JOIN site_forms s ON upper(trim(p.site_code, ' ' || chr(9) || chr(10) || chr(13))) = s.form
  LEFT JOIN sku_forms k ON ltrim(trim(p.sku, ' ' || chr(9) || chr(10) || chr(13)), '0') = k.form)
SELECT date, site_code, sku, quantity, loaded_at, batch_id, fixed_site_code, fixed_sku FROM fixed
WHERE fixed_site_code IS DISTINCT FROM site_code OR fixed_sku IS DISTINCT FROM sku"""
