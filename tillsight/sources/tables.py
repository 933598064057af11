"""Reading the stored input tables.

Input tables are Parquet, one folder or file per table under a tables folder. Reading
through Spark keeps predicate pushdown and column pruning: later projections and
filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECEIPT_LINES = "receipt_lines"
RECEIPT_FILES = "receipt_files"
BASKET_EXPORT = "basket_export"
RECEIPT_HISTORY = "receipt_history"
RETURN_SLIPS = "return_slips"

# The raw text columns of a receipt line, in their usual order.
RAW_LINE_COLUMNS = (
    "line_id",
    "order_id",
    "order_time",
    "store_number",
    "department",
    "register",
    "upc",
    "name",
    "description",
    "amount",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` when present, else ``<dir>/<name>``."""
    with_suffix = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(with_suffix):
        return with_suffix
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECEIPT_LINES)


def read_receipt_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECEIPT_FILES)


def read_receipt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECEIPT_HISTORY)


def read_return_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETURN_SLIPS)


def read_basket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BASKET_EXPORT)


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of the files that land in it.

    A table stored as one ``<name>.parquet`` file is streamed from its folder with a file
    name filter, since the stream source watches folders.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if path.endswith(".parquet") and not os.path.isdir(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
