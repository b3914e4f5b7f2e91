"""Session construction and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from logweave.streaming.fs import make_folder

# Settings every job relies on: UTC time semantics, AQE for runtime re-planning
# (partition coalescing and skew-join splitting) and Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# State-store settings for streaming jobs whose state outgrows executor heaps: RocksDB keeps
# state in native memory and on local disk, and changelog checkpointing uploads only the
# changes of each micro-batch.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "logweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  large_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults. ``large_state`` selects
    the RocksDB state store for streaming jobs (the in-heap default is faster for small
    state, RocksDB holds state far larger than executor memory)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if large_state:
        conf.update(LARGE_STATE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh private folder, so a cluster job
    never writes state to a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="logweave-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def saved(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and go on from the files.

    Also lets Spark split a hot key of a join with it: that works only where both sides are plain
    shuffles, not on top of an aggregate by the same key."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the work root for one run of a job."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    make_folder(spark, path)
    return path
