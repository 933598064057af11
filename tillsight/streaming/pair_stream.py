"""Bill items kept from a stream of receipt lines, so that association rules can be read
at any time.

The state is the set of distinct (bill, item) pairs seen so far, in the state store. Pairs
new to it are appended to a table exactly once, whatever the batch, order or repetition of
their lines. Rules are mined from that table when they are read, so rare items drop out
before any item pair is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import baskets, cleaning
from tillsight.session import fresh_work_dir
from tillsight.sources import tables
from tillsight.streaming.common import run_available

ITEM_SCHEMA = "trans_id string, item string"


def start_item_stream(lines: DataFrame, out_dir: str) -> str:
    """Append the bill items of ``lines`` not seen before to a table; return its path."""
    sales = cleaning.lines_of_class(cleaning.clean_lines(lines, keep_extra=False), cleaning.SALE)
    items = sales.filter(F.col("order_id").isNotNull() & F.col("description").isNotNull()).select(
        F.col("order_id").alias("trans_id"), F.col("description").alias("item")
    )
    path = f"{out_dir}/bill_items"
    run_available(
        items.dropDuplicates(["trans_id", "item"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/bill_items"),
        path,
    )
    return path


def rules_from_items(
    spark: SparkSession,
    items_path: str,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
) -> DataFrame:
    rules = baskets.pair_rules(spark.read.schema(ITEM_SCHEMA).parquet(items_path), (), min_support, min_confidence)
    return rules.withColumn("label", baskets.rule_label()).select(
        "lhs", "rhs", "pair_count", "support", "confidence", "coverage", "rhs_support", "lift", "label"
    )


def stream_pair_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    target = out_dir or fresh_work_dir(spark, "stream_pair_counts")
    path = start_item_stream(tables.read_stream(spark, tables_dir, tables.RECEIPT_LINES, max_files_per_trigger), target)
    return rules_from_items(spark, path)
