"""Layer tables stored in one folder per month are written without sorting their rows."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from shelfwise.plans import layers
from shelfwise.sources import tables
from tests.helpers import rows_of

SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SCHEMA = "site_code string, brand string, year int, month int"


@pytest.mark.parametrize("open_folders", [32, 2])
def test_every_row_is_written_once(spark, scratch, monkeypatch, open_folders):
    # Made-up rows: months take turns, some rows come twice, and dates and codes are missing.
    monkeypatch.setattr(tables, "OPEN_FOLDERS", open_folders)
    rows = [(f"S{n % 3}", f"B{n % 2}", 2024, n % 5 + 1) for n in range(40)]
    rows += [(None, "B4", 2024, 1), ("S1", None, None, None), ("S1", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    for fmt in ("parquet", "csv"):
        tables.write_layer(df, f"{scratch}/{fmt}", "t", fmt, ("year", "month"))
        back = tables.read_layer(spark, f"{scratch}/{fmt}", "t", fmt, df.columns)
        assert rows_of(back) == rows_of(df)


def test_tasks_keep_several_folders_open_only_while_writing(spark, scratch, monkeypatch):
    seen, save = [], DataFrameWriter.save

    def noted(self, *args, **options):
        seen.append(int(spark.conf.get(SETTING)))
        return save(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    before = spark.conf.get(SETTING)
    tables.write_layer(spark.createDataFrame([], SCHEMA), scratch, "t", partition_by=("year", "month"))
    assert seen == [tables.OPEN_FOLDERS] and spark.conf.get(SETTING) == before
    assert tables.read_layer(spark, scratch, "t", schema=SCHEMA).count() == 0


def test_full_refresh_sorts_no_facts_for_its_folders(spark, data_dir, scratch, monkeypatch):
    open_folders, save = {}, DataFrameWriter.save

    def noted(self, path=None, *args, **options):
        open_folders[os.path.relpath(path, scratch)] = int(spark.conf.get(SETTING))
        return save(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    layers.full_refresh(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/trusted", f"{scratch}/refined")
    for facts in ("trusted/sales", "trusted/stock", "refined/sales", "refined/stock"):
        assert open_folders[facts] == tables.OPEN_FOLDERS
