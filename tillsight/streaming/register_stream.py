"""Register error rates kept current from a stream of receipt lines.

The state is one row of running sums per register number (sale amount, deductions and
line counts of each class), a bounded number; each micro-batch stores the complete
sums as a versioned snapshot, and the ranking is computed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning, ranking, registers
from tillsight.session import fresh_work_dir
from tillsight.sources import tables
from tillsight.streaming.common import latest_snapshot, run_available, snapshot_writer

TOTALS_SCHEMA = "register int, amount decimal(28,2), deduction decimal(28,2), sale_lines bigint, deduction_lines bigint"


def start_register_stream(lines: DataFrame, out_dir: str) -> None:
    totals = registers.register_totals(cleaning.clean_lines(lines, keep_extra=False))
    run_available(
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/totals")
        .foreachBatch(snapshot_writer(f"{out_dir}/totals"))
    )


def read_register_performance(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = latest_snapshot(spark, f"{out_dir}/totals", TOTALS_SCHEMA)
    both = totals.filter((F.col("sale_lines") > 0) & (F.col("deduction_lines") > 0))
    rated = both.select("register", "amount", "deduction", registers.error_rate().alias("error_rate"))
    order = [F.desc_nulls_last("error_rate"), F.asc_nulls_last("register")]
    return ranking.with_position(rated, order, "rank").select("register", "amount", "deduction", "error_rate", "rank")


def stream_register_performance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or fresh_work_dir(spark, "stream_register_performance")
    start_register_stream(tables.read_stream(spark, tables_dir, tables.RECEIPT_LINES), target)
    return read_register_performance(spark, target)
