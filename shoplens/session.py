"""Session construction and shared working folders.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables
write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
On a cluster that setting must name shared storage (HDFS, object store); only
a local-mode session without it gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "shoplens",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for this library: AQE on, UTC, Arrow, no web UI.

    Streaming state lives in RocksDB off the JVM heap, with changelog
    checkpoints, so per-customer running totals can grow past executor
    memory and each micro-batch uploads only the changed keys.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is created and
    registered; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an hdfs:// or s3a:// folder) before running this job"
        )
    root = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a random sub-folder; keep our own root for tables.
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let twice as many tasks as there are cores list the folders and files that are read within.

    Spark would start one task for each of up to 10,000 folders, and every task sends
    the driver several times as much about itself as about the file that it found.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
