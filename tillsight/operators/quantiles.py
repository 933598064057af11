"""Exact quantiles, interpolated linearly between order statistics, without one task
holding a whole group.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not scale for a column such as bill time. Here values are first counted per
distinct value (map-side combined), the counts are range-partitioned across tasks in
(group, value) order and summed cumulatively, and each wanted order statistic is found
by a broadcast lookup of the few target positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir

_PART = "__part"
_LOCAL = "__local"
_PART_SUM = "__part_sum"
_OFFSET = "__offset"


def running_sum(df: DataFrame, order: Sequence[Column], weight: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to and including this one in
    ``order`` (a total order), computed across range partitions."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range bounds are sampled each time the exchange runs; checkpointing the tagged rows
    # once makes the running sums and the partition totals read the same partitions.
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    local = tagged.withColumn(
        _LOCAL,
        F.sum(weight).over(Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)),
    )
    # One row per partition.
    sums = tagged.groupBy(_PART).agg(F.sum(weight).alias(_PART_SUM))
    offsets = sums.select(
        _PART,
        F.coalesce(
            F.sum(_PART_SUM).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(out, F.col(_OFFSET) + F.col(_LOCAL))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Rows ``group..., p, value`` for each group with at least one non-null value.

    The quantile at ``p`` sits at position ``1 + p (n - 1)`` of the sorted values; a
    fractional position interpolates between its two neighbours.
    """
    group = list(group)
    vals = df.select(*[F.col(g) for g in group], F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = vals.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("w"))
    return quantiles_of_counts(counts, group, probs)


def quantiles_of_counts(counts: DataFrame, group: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """As ``exact_quantiles``, from distinct values ``v`` with their counts ``w``."""
    group = list(group)
    counts = counts.filter(F.col("v").isNotNull())
    ordered = running_sum(counts, [*[F.asc(g) for g in group], F.asc("v")], "w", "cum")
    # One row per group: its size and the global position just before its first value.
    sizes = ordered.groupBy(*group).agg(F.sum("w").alias("n"), F.min(F.col("cum") - F.col("w")).alias("start"))
    pos = F.lit(1.0) + F.col("p") * (F.col("n") - 1)
    targets = (
        sizes.select(*group, "n", "start", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .withColumn("pos", pos)
        .withColumn("frac", F.col("pos") - F.floor("pos"))
        .select(
            *group,
            "p",
            "frac",
            F.explode(
                F.array(
                    F.struct(F.lit("lo").alias("side"), (F.col("start") + F.floor("pos")).alias("k")),
                    F.struct(F.lit("hi").alias("side"), (F.col("start") + F.ceil("pos")).alias("k")),
                )
            ).alias("t"),
        )
        .select(*group, "p", "frac", "t.side", F.col("t.k").cast("long").alias("k"))
    )
    # Targets number (groups x probabilities x 2); the value rows stream past them.
    t = F.broadcast(targets).alias("t")
    o = ordered.alias("o")
    cond = (F.col("o.cum") - F.col("o.w") < F.col("t.k")) & (F.col("t.k") <= F.col("o.cum"))
    for g in group:
        cond = F.col(f"o.{g}").eqNullSafe(F.col(f"t.{g}")) & cond
    hits = o.join(t, cond).select(*[F.col(f"t.{g}").alias(g) for g in group], "t.p", "t.frac", "t.side", "o.v")
    picked = hits.groupBy(*group, "p").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    )
    return picked.select(
        *group,
        "p",
        (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
    )
