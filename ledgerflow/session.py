"""Spark session settings and the shared working folder.

The jobs are written for a large cluster: adaptive query execution
re-plans joins from runtime sizes, splits skewed shuffle partitions (one
account can hold a large share of all transactions) and coalesces small
ones. Broadcasts happen only under Spark's size check
(``spark.sql.autoBroadcastJoinThreshold``), never by hint on a table that
grows with the data.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects. Sizes are per shuffle partition / file split and
# hold at any scale; the number of shuffle partitions is left to the cluster
# (AQE coalesces it down at run time).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and test failures.

    Taken from the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private folder of its own, so that tests and
    single-machine runs work; on a cluster the setting is required because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
