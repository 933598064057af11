"""Checking refunds against the bills they name, while sales and returns stream in.

Both streams are put together: the state holds what was paid and refunded for each product of a
bill, so a refund may come months after its sale or before it. Each line counts once, however often
it is delivered. A batch writes the totals that it changed; the newest of each are the result.
There is no watermark, because one would drop late refunds, so the state grows with the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.plans.returns import classed_slips
from tillsight.session import fresh_work_dir
from tillsight.sources import tables, versioned
from tillsight.streaming.common import run_available, snapshot_writer

KEY = ("sale_order_id", "upc")
TOTALS = "sale_order_id string, upc string, paid decimal(28,2), refunded decimal(28,2), sales bigint, refunds bigint, version int"


def start_refund_stream(sales: DataFrame, slips: DataFrame, out_dir: str) -> None:
    """Take in what has landed of both streams of raw lines and write the changed totals under ``out_dir``."""
    sold = cleaning.lines_of_class(cleaning.clean_lines(sales, keep_extra=False), cleaning.SALE)
    back = cleaning.lines_of_class(classed_slips(slips), cleaning.DEDUCTION)
    no_money = F.lit(0).cast("decimal(18,2)")
    lines = sold.select(
        F.lit("sale").alias("kind"), "line_id", F.col("order_id").alias("sale_order_id"), "upc", F.col("amount").alias("paid"), no_money.alias("refunded")
    ).unionByName(back.select(F.lit("refund").alias("kind"), "line_id", *KEY, no_money.alias("paid"), (-F.col("amount")).cast("decimal(18,2)").alias("refunded")))
    totals = (
        lines.where("sale_order_id <> '' and upc <> ''")
        .dropDuplicates(["kind", "line_id"])
        .groupBy(*KEY)
        .agg(
            *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("paid", "refunded")],
            F.count_if(F.col("kind") == "sale").alias("sales"),
            F.count_if(F.col("kind") == "refund").alias("refunds"),
        )
    )
    store = snapshot_writer(f"{out_dir}/totals")
    run_available(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/totals")
        .foreachBatch(lambda batch, number: store(batch.where("refunds > 0"), number))
    )


def read_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest totals of each refunded product of a bill, and what they say."""
    root = f"{out_dir}/totals"
    written = [versioned.version_path(root, v) for v in versioned.complete_versions(spark, root)]
    totals = (
        spark.read.schema(TOTALS).option("basePath", root).parquet(*written) if written else spark.createDataFrame([], TOTALS)
    )
    newest = totals.groupBy(*KEY).agg(F.max_by(F.struct("paid", "refunded", "sales"), "version").alias("t"))
    verdict = F.when(F.col("t.sales") == 0, "no sale").when(F.col("t.refunded") > F.col("t.paid"), "too much").otherwise("fine")
    return newest.select(*KEY, "t.refunded", "t.paid", verdict.alias("verdict"))


def stream_refund_check(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Refunds beside what their bill paid for the product; a rerun with the same ``out_dir`` goes on where it stopped."""
    target = out_dir or fresh_work_dir(spark, "stream_refund_check")
    streams = [tables.read_stream(spark, tables_dir, t, max_files_per_trigger) for t in (tables.RECEIPT_HISTORY, tables.RETURN_SLIPS)]
    start_refund_stream(*streams, target)
    return read_verdicts(spark, target)


# Reference SQL (DuckDB): refunds and sales added up for each product of a named bill.
STREAM_REFUND_CHECK_SQL = """
WITH refunds AS (
  SELECT DISTINCT line_id, NULLIF(sale_order_id, 'NA') AS sale_order_id, NULLIF(upc, 'NA') AS upc,
         -TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) AS refund
  FROM return_slips WHERE TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) <= 0
), sales AS (
  SELECT DISTINCT line_id, order_id, upc, TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) AS amount
  FROM receipt_history
  WHERE TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) > 0 AND TRY_CAST(trim(department, ' ') AS DOUBLE) % 1 = 0
    AND TRY_CAST(trim(department, ' ') AS DOUBLE) <> 86
), paid AS (SELECT order_id AS sale_order_id, upc, sum(amount) AS paid FROM sales GROUP BY ALL)
SELECT sale_order_id, upc, CAST(sum(refund) AS DECIMAL(28,2)) AS refunded,
       CAST(coalesce(any_value(paid), 0) AS DECIMAL(28,2)) AS paid,
       CASE WHEN any_value(paid) IS NULL THEN 'no sale' WHEN sum(refund) > any_value(paid) THEN 'too much' ELSE 'fine' END AS verdict
FROM refunds LEFT JOIN paid USING (sale_order_id, upc)
WHERE sale_order_id <> '' AND upc <> '' GROUP BY sale_order_id, upc"""
