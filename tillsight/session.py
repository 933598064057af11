"""Session settings and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster's own values win when already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (bills seen per hour, open bills) lives in RocksDB on executor disk
    # and is checkpointed to the query's checkpoint folder, not held on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillsight") -> SparkSession:
    """A session for command-line runs and tests. On a cluster, pass the session the
    cluster gives you to the jobs instead."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a local-mode
    session without the setting gets a fresh private folder, so tests and one-machine
    runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="tillsight-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared work root for one run of a job."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared work root
    and read it back, cutting the lineage: later jobs start from the table, and a lost
    executor costs re-reading files, not recomputing the plan that made them."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Writes started inside keep a file open for each of up to ``most`` partition values. Otherwise each
    task sorts its rows by the value first, and holds them all for that."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
