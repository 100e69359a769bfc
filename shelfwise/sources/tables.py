"""Reading raw extracts and reading and writing layer tables.

Raw inputs are bound by column name, never by position, so an extract whose
columns arrive in another order still lands in the right place.  Layer tables
are written as Parquet by default so later jobs get typed columns, column
pruning and filter pushdown; CSV is available for hand-off to other tools and
is re-typed on read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parsing import ISO_DATE_PATTERN
from shelfwise.schemas import RAW_COLUMNS, RAW_TYPES, TRUSTED_TYPES


# CSV layer tables keep text exactly: padded codes are not trimmed, and what a
# line of CSV can't hold is written as a backslash and a letter.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "escape": '"'}
CSV_MARKS = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}
CSV_EMPTY = "\\e"


def _to_csv_text(df: DataFrame) -> DataFrame:
    def one(name: str):
        text = F.col(name)
        for char, mark in CSV_MARKS.items():
            text = F.replace(text, F.lit(char), F.lit(mark))
        return F.when(F.col(name) == "", CSV_EMPTY).otherwise(text)
    return df.withColumns({name: one(name) for name, kind in df.dtypes if kind == "string"})


def _from_csv_text(df: DataFrame) -> DataFrame:
    def one(name: str):
        text = F.col(name)
        for char, mark in reversed(CSV_MARKS.items()):
            text = F.replace(text, F.lit(mark), F.lit(char))
        return F.when(F.col(name) == CSV_EMPTY, "").otherwise(text)
    return df.withColumns({name: one(name) for name, kind in df.dtypes if kind == "string"})


# Extracts may be stored as Parquet, as line-safe CSV (written by
# ``write_extract``) or as the CSV that other tools export, looked for in this
# order.  The format is also the file name's ending.
EXTRACT_FORMATS = ("parquet", "lines.csv", "csv")
# Plain CSV: values in quotes may hold commas, doubled quotes and line breaks.
# A file with line breaks inside values can't be split, so one task reads it.
# An empty value is NULL, and a pair of quotes is an empty text.
PLAIN_CSV_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\\N"}
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def raw_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _typed(column: str, kind: str) -> Column:
    """Extract text as ``kind``; a time without a zone is UTC whatever the session's zone."""
    text = F.col(column)
    if kind == "timestamp":
        text = (F.when(text.rlike(r"[ T][0-9:.]+$"), F.concat(text, F.lit("Z")))
                .when(text.rlike(ISO_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z"))).otherwise(text))
    return text.try_cast(kind).alias(column)


def read_raw(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw extract ``<root>/<name>.<fmt>`` with its columns bound by name.

    ``fmt`` is one of EXTRACT_FORMATS; by default the first that exists.  In
    CSV, files of one extract must agree on their header; another order of
    columns in a later file is an error, never a silent shift.
    """
    if fmt is None:
        for fmt in EXTRACT_FORMATS[:-1]:
            try:
                return read_raw(spark, root, name, fmt)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        fmt = EXTRACT_FORMATS[-1]
    path, columns = raw_path(root, name, fmt), RAW_COLUMNS.get(name)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*columns) if columns else df
    if fmt == "lines.csv":
        df = _from_csv_text(spark.read.options(**CSV_OPTIONS, enforceSchema="false").csv(path))
    else:
        df = spark.read.options(**PLAIN_CSV_OPTIONS, enforceSchema="false").csv(path)
    types = RAW_TYPES.get(name, {})
    return df.select(*[_typed(c, types[c]) if c in types else F.col(c) for c in columns or df.columns])


def write_extract(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the line-safe CSV extract ``<root>/<name>.lines.csv``; nothing is lost.

    The files have a header and one record per line, so Spark splits large
    ones.  Line breaks and backslashes inside a text are written as a
    backslash and a letter, and so is an empty text, which tells it from NULL.
    Timestamps keep their microseconds and are in UTC.
    """
    path = raw_path(root, name, "lines.csv")
    (_to_csv_text(df).write.mode("overwrite").options(**CSV_OPTIONS, timestampFormat=TIMESTAMP_TEXT, timeZone="UTC")
     .csv(path))
    return path


def layer_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# Folders that a task writes at once.  Each open file may hold up to about 10 MB of
# dictionaries when a column has very many values, and none of that can spill.
OPEN_FOLDERS = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to several folders at once, within this block.

    By default Spark first sorts all rows of a task by folder, which holds them in
    memory and spills.  Open files hold encoded columns instead, which take far less.
    Only rows that come after a task has ``OPEN_FOLDERS`` open are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_layer(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> str:
    """Write one layer table, fully replacing any earlier version of it.

    The folder is overwritten as a whole (never appended to), so a rerun after
    an interrupted run leaves exactly the table the inputs define.
    """
    path = layer_path(root, name)
    writer = (_to_csv_text(df) if fmt == "csv" else df).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Static overwrite: the whole table is replaced, whatever the session's
    # partition overwrite mode says.
    with unsorted_writes(df.sparkSession):
        writer.option("partitionOverwriteMode", "static").save(path)
    return path


def read_layer(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               columns: list[str] | None = None, schema: str | None = None) -> DataFrame:
    """Read a layer table written by ``write_layer``.

    A partitioned table without rows has no file to tell its columns; with
    ``schema`` it reads as an empty table.

    CSV loses types, so trusted tables read from CSV are cast back to their
    declared types; ``columns`` restores the column order (partition columns
    move to the end on read).
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    try:
        df = reader.load(layer_path(root, name))
    except AnalysisException as error:
        if schema is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        df = _from_csv_text(df)
    types = TRUSTED_TYPES.get(name)
    if fmt == "csv" and types and set(types) <= set(df.columns):
        df = df.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])
    if columns:
        df = df.select(*columns)
    return df
