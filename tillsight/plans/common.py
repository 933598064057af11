"""Shared inputs of the jobs: typed and classed lines read from a tables folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.sources import tables


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_receipt_lines(spark, tables_dir)


def classed_lines(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    """Every line typed and classed; calendar parts in UTC or in zone ``tz``."""
    return cleaning.clean_lines(raw_lines(spark, tables_dir), keep_extra=False, tz=tz)


def sale_lines(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    """Typed sale lines; calendar parts in UTC or in zone ``tz``."""
    return cleaning.sale_lines(raw_lines(spark, tables_dir), tz=tz)


def history_lines(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    """Every line of the receipt history typed and classed, with its cashier; ``classed`` if these lines are at hand."""
    if classed is not None:
        return classed
    return cleaning.clean_lines(tables.read_receipt_history(spark, tables_dir)).select(*cleaning.CLASSED_COLUMNS, "cashier_id")


def history_sales(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    """The sale lines among ``history_lines``."""
    return cleaning.lines_of_class(history_lines(spark, tables_dir, classed), cleaning.SALE)


def written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``out_dir`` (replacing it) and return the
    table as read back; without ``out_dir`` return ``df`` unchanged."""
    if out_dir is None:
        return df
    path = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_reports(spark: SparkSession, reports: Iterable[tuple[str, DataFrame]], out_dir: str) -> DataFrame:
    """Write each report as a table under ``out_dir`` and return (output_name, row_count), counted from
    the written tables. Reports may come one by one, so that each is planned when it is its turn."""
    counts = [
        written(spark, df, out_dir, name).agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in reports
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB) of the classed lines, over a view ``receipt_lines`` of the raw
# table; the reference SQL of each report builds on it as a common table expression.
CLASSED_LINES_SQL = """
WITH parsed AS (
  SELECT
    NULLIF(line_id, 'NA') AS line_id,
    NULLIF(order_id, 'NA') AS order_id,
    TRY_CAST(trim(order_time, ' ') AS DECIMAL(38,18)) AS ms_d,
    TRY_CAST(trim(store_number, ' ') AS DECIMAL(38,18)) AS store_d,
    TRY_CAST(trim(department, ' ') AS DECIMAL(38,18)) AS dept_d,
    TRY_CAST(trim(register, ' ') AS DECIMAL(38,18)) AS reg_d,
    NULLIF(upc, 'NA') AS upc,
    NULLIF(name, 'NA') AS name,
    NULLIF(description, 'NA') AS description,
    TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) AS amount
  FROM receipt_lines
), typed AS (
  SELECT
    line_id, order_id,
    CASE WHEN ms_d = floor(ms_d) AND ms_d BETWEEN -62135596800000 AND 253402300799999
         THEN CAST(ms_d AS BIGINT) END AS ms,
    CASE WHEN store_d = floor(store_d) AND store_d BETWEEN -2147483648 AND 2147483647
         THEN CAST(store_d AS INTEGER) END AS store_number,
    CASE WHEN dept_d = floor(dept_d) AND dept_d BETWEEN -2147483648 AND 2147483647
         THEN CAST(dept_d AS INTEGER) END AS department,
    CASE WHEN reg_d = floor(reg_d) AND reg_d BETWEEN -2147483648 AND 2147483647
         THEN CAST(reg_d AS INTEGER) END AS register,
    upc, name, description, amount
  FROM parsed
), classed AS (
  SELECT *,
    CASE WHEN amount IS NULL THEN 'rejected'
         WHEN amount <= 0 THEN 'deduction'
         WHEN department IS NULL THEN 'rejected'
         WHEN department = 86 THEN 'excluded'
         ELSE 'sale' END AS line_class
  FROM typed
), lines AS (
  SELECT
    line_id, order_id, epoch_ms(ms) AS order_time, store_number, department, register, upc, name,
    CASE WHEN line_class = 'sale' AND (description IS NULL OR description = 'NULL') THEN name
         ELSE description END AS description,
    amount,
    dayname(epoch_ms(ms)) AS day_name,
    CAST(hour(epoch_ms(ms)) AS INTEGER) AS hour_of_day,
    strftime(epoch_ms(ms), '%d/%m/%Y') AS date_label,
    line_class
  FROM classed
), sales AS (
  SELECT * FROM lines WHERE line_class = 'sale'
)
"""
