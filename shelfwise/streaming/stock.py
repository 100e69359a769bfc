"""Streaming stock-out alerts from arriving stock counts.

A (site, SKU) pair's level of a day is the smallest count of that day.  A day
whose level is 0 raises an alert if the level before was positive.  State
keeps the current day and the one before, so further counts of the current
day still change its level: they may raise the alert or withdraw it.  Counts
of days before the current one are set aside (``read_late_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfwise.functions.parsing import parse_date, parse_whole_number
from shelfwise.schemas import RAW_STOCK_SCHEMA
from shelfwise.sources.keyed import read_if_present

ALERT_SCHEMA = ("site_code string, sku string, alert_date date, previous_date date, "
                "previous_level bigint")
CHANGE_SCHEMA = ALERT_SCHEMA + ", level bigint, status string"
STATE_SCHEMA = "day int, level bigint, day_before int, level_before bigint"


def make_alert_step():
    """Build the per-pair state step as a closure (shipped to executors by value)."""
    def step(key, batches, state):
        import datetime as dt

        import pandas as pd

        epoch = dt.date(1970, 1, 1)
        pdf = pd.concat(list(batches), ignore_index=True)
        known = pdf[pdf["level"].notna()]
        # Day level: the smallest known count of the date.
        levels = known.groupby("date", sort=True)["level"].min()
        day, level, day_before, level_before = state.get if state.exists else (None,) * 4
        out = []
        for date, count in levels.items():
            n, count = (date - epoch).days, int(count)
            if day is not None and n < day:
                out.append((*key, date, None, None, count, "late"))
                continue
            if n == day:
                alerted = level == 0 and (level_before or 0) > 0
                level = min(level, count)
            else:
                alerted = False
                day, level, day_before, level_before = n, count, day, level
            if alerted != (level == 0 and (level_before or 0) > 0):
                out.append((*key, date, epoch + dt.timedelta(days=day_before), level_before, level,
                            "withdrawn" if alerted else "alert"))
        if day is not None:
            state.update((day, level, day_before, level_before))
        yield pd.DataFrame(out, columns=["site_code", "sku", "alert_date", "previous_date", "previous_level",
                                         "level", "status"]).astype({"previous_level": "Int64", "level": "Int64"})

    return step


def start_stockout_alerts(spark: SparkSession, source_dir: str, alerts_path: str,
                          checkpoint_dir: str, available_now: bool = True,
                          max_files_per_trigger: int = 1) -> StreamingQuery:
    """Write stock-out alerts below ``alerts_path`` as stock count files arrive.

    Each micro-batch's alerts go to their own folder, overwritten on replay,
    so a restart neither loses nor repeats alerts.
    """
    counts = (spark.readStream.schema(RAW_STOCK_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
              .select("site_code", "sku", parse_date("date").alias("date"),
                      parse_whole_number("stock").alias("level"))
              .where(F.col("date").isNotNull()))
    alerts = counts.groupBy("site_code", "sku").applyInPandasWithState(
        make_alert_step(), CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts_path}/epoch={epoch}")

    writer = (alerts.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _changes(spark: SparkSession, alerts_path: str) -> DataFrame:
    return read_if_present(spark, alerts_path, CHANGE_SCHEMA + ", epoch bigint")


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts that stand: the last change of each pair and day raised it."""
    last = F.max_by(F.struct("previous_date", "previous_level", "status"), "epoch").alias("last")
    return (_changes(spark, alerts_path).where("status <> 'late'").groupBy("site_code", "sku", "alert_date").agg(last)
            .where("last.status = 'alert'")
            .select("site_code", "sku", "alert_date", "last.previous_date", "last.previous_level"))


def read_late_counts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Counts (site_code, sku, date, level) that arrived after a later day's and changed no alert."""
    return _changes(spark, alerts_path).where("status = 'late'").select(
        "site_code", "sku", F.col("alert_date").alias("date"), "level")
