"""Stream receipt lines into the four line-class tables, surviving restarts.

Each line's class depends on the line alone, so the stream is stateless: lines are typed
and classed as they arrive and appended by Spark's file sink, whose commit log makes
the output exactly once across stops and restarts. Rejected raw lines go to a
quarantine table by a second query on the same source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning
from tillsight.session import fresh_work_dir, open_partitions
from tillsight.sources import tables
from tillsight.streaming.common import run_available


def start_clean_stream(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Run the class and quarantine streams over ``lines`` (a streaming DataFrame) up to
    the data that has landed. Returns the paths of the class table and the quarantine."""
    classed = cleaning.clean_lines(lines, keep_extra=False)
    classes_path = f"{out_dir}/lines_by_class"
    quarantine_path = f"{out_dir}/quarantine"
    with open_partitions(lines.sparkSession, len(cleaning.LINE_CLASSES)):
        run_available(
            classed.writeStream.format("parquet")
            .partitionBy("line_class")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/classes"),
            classes_path,
        )
    run_available(
        cleaning.quarantine(lines, tables.RAW_LINE_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine"),
        quarantine_path,
    )
    return classes_path, quarantine_path


def stream_clean_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the line table through cleaning and return the classed lines written."""
    target = out_dir or fresh_work_dir(spark, "stream_clean_lines")
    classes_path, _ = start_clean_stream(tables.read_stream(spark, tables_dir, tables.RECEIPT_LINES), target)
    return spark.read.parquet(classes_path).select(*cleaning.CLASSED_COLUMNS)
