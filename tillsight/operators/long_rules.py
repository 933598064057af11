"""Association rules with several items on the left, from frequent item sets of any size.

Spark's parallel FP-growth finds the sets: each task gets the parts of the baskets that matter for
its items and mines them as a prefix tree. Rules then come from joins of the sets with themselves.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import write_and_read


def frequent_sets(items: DataFrame, min_support: float, min_bills: int) -> tuple[DataFrame, int]:
    """``items, n`` for each set held by enough bills, and the number of bills.

    ``items`` has distinct ``trans_id, item`` rows. Rare items are dropped before baskets are formed:
    no frequent set holds one, and what is left of a basket is bounded by the support.
    """
    bills = items.select(F.count_distinct("trans_id")).first()[0]
    least = max(min_bills, math.ceil(min_support * bills * (1 - 1e-12)))
    # Written, so that Spark knows how few these are and need not bring a very common item's bills together.
    common = write_and_read(items.groupBy("item").count().where(F.col("count") >= least).select("item"), "common-items")
    baskets = items.join(common, "item").groupBy("trans_id").agg(F.collect_list("item").alias("items"))
    baskets = write_and_read(baskets.select("items"), "baskets")
    kept = baskets.count()
    if not kept:
        return items.select(F.array("item").alias("items"), F.lit(0).cast("long").alias("n")).limit(0), bills
    # The support is a share of the baskets given; half a bill less keeps rounding from losing a set.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / kept).fit(baskets)
    found = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("n"))
    return write_and_read(found, "frequent-sets"), bills


def long_rules(items: DataFrame, min_support: float = 0.001, min_bills: int = 5, min_confidence: float = 0.05) -> DataFrame:
    """Rules ``lhs => rhs`` with two or more items in ``lhs`` (in order) and one in ``rhs``, with their measures."""
    sets, bills = frequent_sets(items, min_support, min_bills)
    ruled = sets.where(F.size("items") > 2).select("items", "n", F.explode("items").alias("rhs"))
    ruled = ruled.select(F.array_remove("items", F.col("rhs")).alias("lhs"), "rhs", "n")
    left = sets.where(F.size("items") > 1).select(F.col("items").alias("lhs"), F.col("n").alias("n_lhs"))
    right = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("rhs"), F.col("n").alias("n_rhs"))
    n, total = F.col("n").cast("double"), F.lit(float(bills))
    return (
        ruled.join(left, "lhs")
        .join(right, "rhs")
        .select(
            "lhs",
            "rhs",
            F.col("n").alias("bill_count"),
            (n / total).alias("support"),
            (n / F.col("n_lhs")).alias("confidence"),
            (n * total / (F.col("n_lhs").cast("double") * F.col("n_rhs").cast("double"))).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )
