"""Session construction and the shared working folder for stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every aeroframe session should carry.  Times are wall-clock
# readings without a zone, so the session zone is pinned to UTC to keep any
# zoned conversion neutral.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Tasks that write few partitions keep their files open instead of sorting rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state (first deliveries, latest status) lives in RocksDB on
    # local disk rather than on the executor heap, with changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "aeroframe",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the aeroframe defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        # Listing partition folders on a local disk is quicker on the driver
        # than as a Spark job; remote stores keep Spark's parallel listing.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "4096"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context).  Only a local session without one gets a fresh folder of its
    own; on a cluster the setting is required, because a machine-local folder
    would not be visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the driver and executors"
            )
        path = tempfile.mkdtemp(prefix="aeroframe-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new folder for one run of ``job`` under ``base`` or the shared folder."""
    root = (base or shared_dir(spark)).rstrip("/")
    path = f"{root}/aeroframe/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
