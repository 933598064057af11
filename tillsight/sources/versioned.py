"""Tables kept as numbered versions under one folder.

A version is a complete Parquet folder ``<root>/version=<n>`` and counts once its
``_SUCCESS`` marker exists, so a reader never sees a half-written version, and a job
that stops midway is simply rerun and rewrites the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, root: str, prefix: str = "version=") -> list[int]:
    jvm, hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(prefix):]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root}/version={version}"


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))
