"""Running a streaming query to the end of the data that has landed, and reading the
newest complete snapshot that a query keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Process everything that has landed, then stop. Progress is kept in the query's
    checkpoint location, so the next run starts where this one ended."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def snapshot_writer(path: str):
    """A ``foreachBatch`` function that stores the complete result of each micro-batch
    as version ``batch_id`` under ``path``. Replaying a batch rewrites the same version,
    so a restart never leaves two copies."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/version={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version written by ``snapshot_writer``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name.split("=", 1)[1]))
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={max(versions)}")
