"""Running per-store hourly sales, bills and products from a stream of receipt lines.

Two stateful queries share the source. The sums keep one state row per (store, clock
hour), a bounded number. The bill count de-duplicates (store, hour, bill) in the state
store, partitioned over tasks, so a bill whose lines arrive in different batches or
hours late is counted once and no late line is dropped (there is no watermark). Each
query keeps its complete result as a versioned snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import calendar
from tillsight.operators import cleaning
from tillsight.session import fresh_work_dir
from tillsight.sources import tables
from tillsight.streaming.common import latest_snapshot, run_available, snapshot_writer

SUMS_SCHEMA = "store_number int, hour_start timestamp, sales decimal(28,2), products bigint"
BILLS_SCHEMA = "store_number int, hour_start timestamp, unique_bills bigint"


def _hourly_sales(lines: DataFrame) -> DataFrame:
    sales = cleaning.lines_of_class(cleaning.clean_lines(lines, keep_extra=False), cleaning.SALE)
    return sales.select(
        "store_number",
        calendar.hour_start(F.unix_millis(F.col("order_time"))).alias("hour_start"),
        "order_id",
        "amount",
        "upc",
    )


def _timed_snapshots(path: str):
    """Stores each micro-batch's result as ``snapshot_writer`` does, without the row of sales that have no time.

    Asked of each line instead, the time would be parsed once more in its filter, and the generated code would
    grow beyond the size that the JVM compiles."""
    write = snapshot_writer(path)
    return lambda batch, batch_id: write(batch.filter(F.col("hour_start").isNotNull()), batch_id)


def start_hourly_stream(lines: DataFrame, out_dir: str) -> None:
    sales = _hourly_sales(lines)
    sums = sales.groupBy("store_number", "hour_start").agg(
        F.sum("amount").cast("decimal(28,2)").alias("sales"), F.count("upc").alias("products")
    )
    run_available(
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/sums")
        .foreachBatch(_timed_snapshots(f"{out_dir}/sums"))
    )
    bills = (
        sales.select("store_number", "hour_start", "order_id")
        .dropDuplicates(["store_number", "hour_start", "order_id"])
        .groupBy("store_number", "hour_start")
        .agg(F.count("order_id").alias("unique_bills"))
    )
    run_available(
        bills.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/bills")
        .foreachBatch(_timed_snapshots(f"{out_dir}/bills"))
    )


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = latest_snapshot(spark, f"{out_dir}/sums", SUMS_SCHEMA)
    bills = latest_snapshot(spark, f"{out_dir}/bills", BILLS_SCHEMA)
    cond = sums["store_number"].eqNullSafe(bills["store_number"]) & (sums["hour_start"] == bills["hour_start"])
    return sums.join(bills, cond, "left").select(
        sums["store_number"],
        sums["hour_start"],
        F.coalesce(bills["unique_bills"], F.lit(0)).alias("unique_bills"),
        sums["sales"],
        sums["products"],
    )


def stream_hourly_trend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or fresh_work_dir(spark, "stream_hourly_trend")
    start_hourly_stream(tables.read_stream(spark, tables_dir, tables.RECEIPT_LINES), target)
    return read_hourly(spark, target)
