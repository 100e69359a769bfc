"""Session settings and shared work folders.

The library never creates or stops a session; callers own it.  ``builder``
returns a builder with the settings the jobs are written for, and
``work_dir`` hands out fresh folders below the cluster's shared checkpoint
folder, where jobs write the intermediate tables that cut long lineages.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  AQE re-plans joins from measured shuffle sizes:
# it turns a join into a broadcast join only when the side it measured is
# below the threshold, splits skewed partitions (one site can hold a large
# share of all fact rows) and coalesces small shuffle partitions, so
# ``spark.sql.shuffle.partitions`` can be set generously for the cluster
# (AQE merges what turns out small).  Streaming state (one entry per day and
# brand, or per site-SKU pair) is kept in RocksDB on local disk rather than
# on the JVM heap, and checkpointed incrementally.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "shelfwise", master: str | None = None,
            extra: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder carrying ``RECOMMENDED_CONF`` plus ``extra``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(key, value)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach.
    Only when a session names none (a local run) is a private temporary
    folder created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below ``shared_dir`` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by registering ``shared_dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
