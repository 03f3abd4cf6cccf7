"""Session construction and the shared work folder.

Jobs that write result tables, snapshots, checkpoints or saved models put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
A session built here sets that folder only when the caller supplies one;
on a cluster it comes from the cluster configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every tracklake session should carry.  AQE re-plans joins with
# runtime sizes (broadcast only when the measured side is small) and splits
# skewed shuffle partitions; the session zone makes dates and hours UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Long-lived drivers (streams, schedulers) keep a short history of finished work.
    "spark.sql.ui.retainedExecutions": "100",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (every window of a stream with no watermark) lives in RocksDB on
    # local disk, with only changelogs uploaded at each checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tracklake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with tracklake's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, conf[key])
    if checkpoint_dir and not _checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs write beneath it."""
    directory = _checkpoint_dir(spark)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: tracklake writes result tables, "
            "snapshots and checkpoints under the shared folder it names"
        )
    return directory.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tracklake/{job}/{uuid.uuid4().hex}"
