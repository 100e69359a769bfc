"""Keeping the stored refined sales tables up to date month by month.

Every refined sales table has its rows in folders by year and month, and each
row depends on the sales of its own month only.  New deliveries therefore
change no other month: the months they touch are built again from the raw rows
and take the place of their old folders.  Since nothing is added to stored
rows, applying a delivery twice, or again after a stop, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import enrich, standardize
from shelfwise.plans import inputs, layers, reports
from shelfwise.schemas import REFINED_SALES
from shelfwise.session import work_dir

SALES_TABLES = {"sales": layers.serving_ddl(REFINED_SALES)} | {
    name: layers.REFINED_TYPES[name]
    for name in ("summary_sales_month", "summary_sales_per_weekday", "monthly_popularity_score", "special_days_for_sales")}
MONTH = ("year", "month")

Months = list[tuple[int | None, int | None]]


def touched_months(pos_sales: DataFrame) -> Months:
    """The months in which raw sales are dated; (None, None) stands for rows without a valid date."""
    return [tuple(r) for r in standardize.trusted_sales(pos_sales).select(*MONTH).distinct().collect()]


def _in(months: Months) -> Column:
    numbers = [y * 12 + m for y, m in months if y is not None]
    dated = F.coalesce((F.col("year") * 12 + F.col("month")).isin(numbers), F.lit(False))
    return dated | F.col("year").isNull() if (None, None) in months else dated


def read_sales_table(spark: SparkSession, refined_root: str, name: str) -> DataFrame:
    """One stored refined sales table."""
    columns = [part.split(" ")[0] for part in SALES_TABLES[name].split(", ")]
    rows = spark.read.schema(SALES_TABLES[name]).parquet(f"{refined_root}/{name}").select(*columns)
    return rows.where("day IS NOT NULL") if name == "special_days_for_sales" else rows


def store_months(spark: SparkSession, root: str, pos_sales: DataFrame, refined_root: str, months: Months | None = None) -> None:
    """Build the given months (default: all) of the refined sales tables, replacing what is stored of them."""
    wanted = F.lit(True) if months is None else _in(months)
    sales = enrich.refined_sales(enrich.enrich_sales(
        standardize.trusted_sales(pos_sales).where(wanted), inputs.trusted_products(spark, root),
        inputs.trusted_sites(spark, root)))

    def write(name: str, df: DataFrame) -> None:
        (df.hint("rebalance", *MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*MONTH).parquet(f"{refined_root}/{name}"))

    write("sales", sales)
    stored = read_sales_table(spark, refined_root, "sales").where(wanted)
    for name, df in layers.sales_summaries(stored).items():
        if name == "special_days_for_sales":
            # A row without a day keeps the folder of a month that has no special day, or none any more.
            df = df.unionByName(stored.where("year IS NOT NULL").select(*MONTH).distinct(), allowMissingColumns=True)
        write(name, df)


def incremental_refined_refresh(spark: SparkSession, root: str, cutoff: int = 20251130,
                                refined_root: str | None = None) -> DataFrame:
    """Store the refined sales tables up to the batch ``cutoff``, then bring in the later batches.

    Returns the monthly brand totals and scores of the touched months before
    and after the update.
    """
    out = refined_root or work_dir(spark, "refined-sales")
    raw = inputs.raw(spark, root, "pos_sales")
    store_months(spark, root, raw.where(F.col("batch_id") <= cutoff), out)
    months = touched_months(raw.where(F.col("batch_id") > cutoff))

    def state() -> DataFrame:
        changed = lambda name: read_sales_table(spark, out, name).where(_in(months))
        key = ("year", "month", "product_name")
        sums = changed("summary_sales_month").select(*key, "items_sold", F.lit(True).alias("has"))
        scores = changed("monthly_popularity_score").select(*key, F.col("popularity_score").alias("score"))
        return sums.unionByName(scores, allowMissingColumns=True)

    before = work_dir(spark, "months-before")
    state().write.parquet(before)
    store_months(spark, root, raw, out, months)
    both = spark.read.parquet(before).withColumn("new", F.lit(False)).unionByName(state().withColumn("new", F.lit(True)))
    pick = lambda column, new: F.max(F.when(F.col("new") == new, F.col(column)))
    return (both.groupBy("year", "month", "product_name")
            .agg(pick("items_sold", False).alias("items_before"), pick("items_sold", True).alias("items_after"),
                 pick("score", False).alias("score_before"), pick("score", True).alias("score_after"),
                 pick("has", True).alias("_stored"))
            .where("_stored").drop("_stored"))


def _up_to(sql: str, condition: str) -> str:
    """Reference SQL over only the raw sales that meet ``condition``."""
    return sql.replace("FROM pos_sales)", f"FROM pos_sales WHERE {condition})")


INCREMENTAL_REFINED_REFRESH_SQL = f"""
WITH touched AS (
  SELECT DISTINCT year AS y, month AS m FROM ({_up_to(inputs.TRUSTED_SALES_SQL, "batch_id > 20251130")})),
s0 AS ({_up_to(reports.SUMMARY_SALES_MONTH_SQL, "batch_id <= 20251130")}),
s1 AS ({reports.SUMMARY_SALES_MONTH_SQL}),
p0 AS ({_up_to(reports.MONTHLY_POPULARITY_SCORE_SQL, "batch_id <= 20251130")}),
p1 AS ({reports.MONTHLY_POPULARITY_SCORE_SQL})
SELECT s1.year, s1.month, s1.product_name, s0.items_sold AS items_before, s1.items_sold AS items_after,
       p0.popularity_score AS score_before, p1.popularity_score AS score_after
FROM s1 JOIN touched t ON s1.year IS NOT DISTINCT FROM t.y AND s1.month IS NOT DISTINCT FROM t.m
LEFT JOIN s0 ON s0.year IS NOT DISTINCT FROM s1.year AND s0.month IS NOT DISTINCT FROM s1.month
 AND s0.product_name IS NOT DISTINCT FROM s1.product_name
LEFT JOIN p0 ON p0.year = s1.year AND p0.month = s1.month AND p0.product_name IS NOT DISTINCT FROM s1.product_name
LEFT JOIN p1 ON p1.year = s1.year AND p1.month = s1.month AND p1.product_name IS NOT DISTINCT FROM s1.product_name"""
