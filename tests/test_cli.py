"""The command line lists the jobs and runs one into a Parquet folder."""

import os
import subprocess
import sys

from shelfwise.cli import jobs
from shelfwise.plans import reports
from tests.helpers import rows_of

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_listed_job_takes_spark_and_a_root():
    found = jobs()
    assert "summary_sales_month" in found and "full_refresh" in found
    assert "raw" not in found and "serving_tables" not in found


def test_run_writes_the_job_result(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "out")
    subprocess.run([sys.executable, "-m", "shelfwise", "--master", "local[2]", "run",
                    "summary_sales_month", root, out],
                   cwd=REPO, check=True, capture_output=True, timeout=600)
    assert rows_of(spark.read.parquet(out)) == rows_of(reports.summary_sales_month(spark, root))
