"""A keyed Parquet table that absorbs runs of new rows, latest version winning.

Rows are stored partitioned by calendar month of their date.  Merging a run
rewrites only the months the run touches: it reads those months, combines
them with the new rows, keeps the winning row of each key (the greatest
``order`` struct, see ``shelfwise.operators.latest``) and replaces just those
partitions.  Work per run is proportional to the touched months, not to the
whole table.

Crash safety.  Each run has a number that grows with every run of its writer
(the last source batch, or a stream's micro-batch) and goes through three
steps::

    1. write the merged months to ``_staging``, then record the run as ready
    2. replace the touched partitions from ``_staging``
    3. record the run as committed

A writer first finishes a run that is ready but not committed, so the only
good copy of half-replaced months is never overwritten.  A reader writes
nothing: it takes the months of such a run from ``_staging`` and all others
from the table.  A rerun of
a committed run changes nothing.  Any other rerun starts over, and since the
winner of a key is a maximum, re-merging rows that already made it into the
table yields the same table.  The record keeps each writer's last run; it is
written to two folders in turn, so a stop while writing one leaves the other.
One job at a time may write to a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "part_month"


PROGRESS = "number bigint, writer string, run bigint, ready boolean"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if the path does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class KeyedTable:
    """A Parquet table with one row per ``keys``; the greatest ``order`` wins."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str],
                 date_col: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.strip().split(" ")[0] for f in schema.split(",")]
        self.keys, self.order, self.date_col = keys, order, date_col
        self._load()

    def _load(self) -> None:
        """Take over the recorded progress: the last run of each writer, and a run that is ready."""
        records = [r for slot in (0, 1)
                   for r in read_if_present(self.spark, f"{self.path}/_progress/{slot}", PROGRESS).collect()]
        self.number = max((r.number for r in records), default=0)
        latest = [r for r in records if r.number == self.number]
        self._runs = {r.writer: r.run for r in latest if not r.ready}
        self._ready = next(((r.run, r.writer) for r in latest if r.ready), None)

    def resume(self) -> KeyedTable:
        """Finish a run that stopped between its steps; for writers only."""
        if self._ready:
            self.publish(*self._ready)
        return self

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def staging_path(self) -> str:
        return f"{self.path}/_staging"

    def month(self, c: Column | str) -> Column:
        """The part of the table that rows of this date belong to."""
        return (F.year(c) * 100 + F.month(c)).cast("int")

    def committed(self, writer: str = "batches") -> int | None:
        """The writer's last committed run, or None."""
        return self._runs.get(writer)

    def _stored(self) -> DataFrame:
        return read_if_present(self.spark, self.data_path, f"{self.schema}, {PARTITION} int")

    def read(self) -> DataFrame:
        """The current table (empty without any run), with the months of a ready run."""
        self._load()
        if not self._ready:
            return self._stored().select(*self.columns)
        staged = self._staged()
        # At most one value for each calendar month.
        months = [r[0] for r in staged.select(PARTITION).distinct().collect()]
        replaced = F.coalesce(F.col(PARTITION).isin([m for m in months if m is not None]), F.lit(None in months))
        return self._stored().where(~replaced).unionByName(staged).select(*self.columns)

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PARTITION} int").parquet(self.staging_path)

    def _record(self, run_id: int, writer: str, ready: bool) -> None:
        if not ready:
            self._runs[writer] = run_id
        self._ready = (run_id, writer) if ready else None
        self.number += 1
        rows = [(self.number, w, r, False) for w, r in self._runs.items()] + [(self.number, writer, run_id, True)] * ready
        (self.spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path}/_progress/{self.number % 2}"))

    def merge(self, rows: DataFrame, run_id: int, writer: str = "batches",
              months: list[int | None] | None = None) -> None:
        """Merge ``rows`` (with ``columns``) as run ``run_id`` of ``writer``; see module doc.

        ``months`` are those of the rows, for callers that can tell them at less cost.
        """
        self.resume()
        if run_id <= self._runs.get(writer, run_id - 1):
            return
        if self.stage(rows, run_id, writer, months):
            self.publish(run_id, writer)
        else:
            self._record(run_id, writer, ready=False)  # nothing to merge

    def stage(self, rows: DataFrame, run_id: int, writer: str = "batches",
              months: list[int | None] | None = None) -> bool:
        """Step 1: write the merged touched months to ``_staging`` and mark the run ready.

        Returns False (and writes nothing) when ``rows`` is empty.
        """
        new = rows.select(*self.columns).withColumn(PARTITION, self.month(self.date_col))
        # The touched months: at most one per calendar month, a small list.
        if months is None:
            months = [r[0] for r in new.select(PARTITION).distinct().collect()]
        if not months:
            return False
        known = [m for m in months if m is not None]
        touched = F.col(PARTITION).isin(known)
        if len(known) < len(months):
            touched = touched | F.col(PARTITION).isNull()
        combined = self._stored().where(touched).select(*self.columns, PARTITION).unionByName(new)
        others = [c for c in self.columns if c not in self.keys]
        rest = [c for c in others if c not in self.order]
        best = F.max(F.struct(*self.order, *rest))
        merged = (combined.groupBy(*self.keys, PARTITION).agg(best.alias("_w"))
                  .select(*self.keys, *[F.col(f"_w.{c}").alias(c) for c in others], PARTITION))
        merged.write.mode("overwrite").partitionBy(PARTITION).parquet(self.staging_path)
        self._record(run_id, writer, ready=True)
        return True

    def publish(self, run_id: int, writer: str = "batches") -> None:
        """Steps 2 and 3: replace the touched partitions from ``_staging``, then commit."""
        (self._staged().select(*self.columns, PARTITION).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.data_path))
        self._record(run_id, writer, ready=False)
