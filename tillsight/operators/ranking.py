"""Ordering helpers that stay distributed.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one task. The
full rankings here (registers, rules) instead range-partition the rows, number them
inside each partition, and add the counts of the partitions before them; only one
count per partition ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir

_PART = "__part"
_ROW_ID = "__row_id"
_PART_ROWS = "__part_rows"
_OFFSET = "__offset"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order``. Give ``order`` a total order (add
    tie-breakers), or rows that tie get positions in an arbitrary order.

    Range bounds are sampled each time a range exchange runs, so the numbered rows are
    checkpointed once (to the shared checkpoint folder) and both the numbering and the
    per-partition counts read that one copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or _partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition; the window below sees at most ``n`` rows.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_PART_ROWS))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum(_PART_ROWS).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    # monotonically_increasing_id is (partition index << 33) + row number in the partition.
    within = F.col(_ROW_ID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + within + 1).cast("int"))
        .drop(_PART, _ROW_ID, _OFFSET)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a take-ordered: each task keeps its own best ``k`` and
    only those meet, so the window that numbers them sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group. Filtering ``row_number() <= k`` lets Spark
    insert a per-task group limit before the shuffle, so a hot group ships at most
    ``k`` rows from each task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def rank_with_ties(group: Sequence[str], value: str) -> Column:
    """1 plus the number of rows of the same group with a strictly larger ``value``."""
    return F.rank().over(Window.partitionBy(*group).orderBy(F.desc(value))).cast("int")
