"""Streaming ingest of raw sales into the keyed sales table, and daily brand totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.parsing import parse_date, parse_whole_number
from shelfwise.operators import latest
from shelfwise.plans.ingest import sales_table
from shelfwise.schemas import RAW_SALES_SCHEMA
from shelfwise.sources.keyed import KeyedTable

BRAND_TOTALS_SCHEMA = "sale_date date, product_name string, items_sold bigint, epoch bigint"


def read_sales_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Raw sales files arriving in ``source_dir``, oldest file first."""
    return (spark.readStream.schema(RAW_SALES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream of this checkpoint folder; a new folder has a new one."""
    return spark.read.json(f"{checkpoint_dir}/metadata").first()["id"]


def rows_per_month(pos_sales: DataFrame, table: KeyedTable) -> DataFrame:
    """Raw sales counted by month of ``table``, NULL for invalid dates.

    Many rows share a date, so they are counted by its text first and each text is parsed once.
    """
    return (pos_sales.groupBy("date").count()
            .groupBy(table.month(parse_date("date")).alias("month")).agg(F.sum("count").alias("n_rows")))


def start_sales_ingest(spark: SparkSession, source_dir: str, table_path: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the keyed sales table current from arriving raw sales files.

    Rows with an invalid date are skipped; each micro-batch is merged by key,
    the latest ``loaded_at`` (then the greatest quantity) winning, whatever
    the lateness.  The stream's id and the micro-batch number name the merge,
    so a replayed micro-batch is not applied twice, and a new checkpoint on an
    existing table starts with numbers of its own.
    """
    table = sales_table(spark, table_path).resume()
    raw = read_sales_stream(spark, source_dir, max_files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(latest.typed_sales(batch), epoch, stream_id(spark, checkpoint_dir),
                    [r[0] for r in rows_per_month(batch, table).collect() if r[0] is not None])

    writer = (raw.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def brand_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Items per (sale_date, product_name); the latest micro-batch's value wins."""
    return KeyedTable(spark, path, ["sale_date", "product_name"], ["epoch"], "sale_date",
                      BRAND_TOTALS_SCHEMA)


def start_daily_brand_totals(spark: SparkSession, source_dir: str, products: DataFrame,
                             table_path: str, checkpoint_dir: str,
                             available_now: bool = True,
                             max_files_per_trigger: int = 1) -> StreamingQuery:
    """Keep items sold per day and brand current while raw sales arrive.

    Every arriving row counts (repeats included).  Late rows of any age update
    their day, so the stream's state keeps one running sum per day and brand.
    Each micro-batch emits the groups it changed, which replace their rows in
    the totals table.
    """
    raw = read_sales_stream(spark, source_dir, max_files_per_trigger)
    brands = products.select("sku", F.col("brand_name").alias("product_name"))
    typed = raw.select(parse_date("date").alias("sale_date"), "sku",
                       parse_whole_number("quantity").alias("quantity"))
    totals = (typed.join(brands, "sku", "left")
              .groupBy("sale_date", "product_name")
              .agg(F.sum("quantity").alias("items_sold"))
              .select("sale_date", "product_name", "items_sold"))
    table = brand_totals_table(spark, table_path).resume()

    def merge(batch: DataFrame, epoch: int) -> None:
        # The table's own count of runs orders them, also across checkpoints.
        numbered = batch.withColumn("epoch", F.lit(table.number + 1).cast("bigint"))
        # The merge reads the changed groups twice, which would update the stream's state twice.
        numbered.persist()
        try:
            table.merge(numbered, epoch, stream_id(spark, checkpoint_dir))
        finally:
            numbered.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_brand_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return brand_totals_table(spark, table_path).read().select(
        "sale_date", "product_name", "items_sold")
