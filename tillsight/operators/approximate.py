"""Bounded-memory estimates for dashboards over very large line tables.

* distinct bills per hour: a HyperLogLog sketch per group (``hll_sketch_agg``), which
  merges map-side and never holds the bill ids of a group;
* amount percentiles: ``percentile_approx`` (a mergeable quantile summary);
* frequent products: ``approx_top_k`` (a frequent-items sketch);
* frequent pairs: supports over all bills, from items pruned at a lower support first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import baskets
from tillsight.operators.trends import TREND_KEYS

# 2^14 registers: relative standard error about 0.8%, exact for small groups.
HLL_LG_K = 14
DEFAULT_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Rank error 1/accuracy of n.
QUANTILE_ACCURACY = 10_000
# The sketch tracks this many times the items that can reach the threshold, up to its limit.
TRACKED_PER_ITEM = 100
MOST_TRACKED = 1_000_000


def approx_hourly_unique_bills(sales: DataFrame, keys: Sequence[str] = TREND_KEYS) -> DataFrame:
    return sales.groupBy(*keys).agg(
        # The sketch skips empty text, so bill ids go in with a letter before them.
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("b"), "order_id"), HLL_LG_K)), F.lit(0))
        .cast("double")
        .alias("est_unique_bills"),
        F.sum("amount").cast("decimal(28,2)").alias("sales"),
        F.count("upc").alias("products"),
    )


def approx_amount_quantiles(sales: DataFrame, probs: Sequence[float] = DEFAULT_PROBS) -> DataFrame:
    probs = [float(p) for p in probs]
    per_store = sales.groupBy("store_number").agg(
        F.count("amount").alias("n"),
        F.percentile_approx("amount", probs, QUANTILE_ACCURACY).alias("values"),
    )
    return per_store.select(
        "store_number",
        F.posexplode(F.col("values")).alias("i", "value"),
        "n",
    ).select(
        "store_number",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "n",
        F.col("value").cast("decimal(18,2)").alias("value"),
    )


def approx_top_products(sales: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Descriptions whose line count in the store is about ``threshold`` of its lines or
    more, from a frequent-items sketch per store.

    At most 1/threshold items can reach the threshold, so asking the sketch for a few
    more than that returns all of them; reporting from 0.95 of the threshold keeps
    items the sketch slightly undercounts.
    """
    k = int(math.ceil(1.0 / (0.9 * threshold))) + 1
    described = sales.filter(F.col("description").isNotNull())
    per_store = described.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("description"), F.lit(k), F.lit(min(MOST_TRACKED, TRACKED_PER_ITEM * k))).alias("top"),
    )
    return (
        per_store.select("store_number", "n", F.explode("top").alias("t"))
        .select("store_number", F.col("t.item").alias("description"), F.col("t.count").cast("long").alias("est_line_count"), "n")
        .filter(F.col("est_line_count") >= F.lit(0.95 * threshold) * F.col("n"))
    )


def approx_frequent_pairs(items: DataFrame, min_support: float = baskets.MIN_SUPPORT) -> DataFrame:
    """Unordered item pairs with a support of at least ``min_support`` over all bills."""
    items = baskets.materialized(items)
    _, frequent = baskets.frequent_items(items, [], min_support)
    pairs = baskets.frequent_pairs(items, frequent, [], min_support)
    return pairs.select(
        "item_a",
        "item_b",
        (F.col("pair_count").cast("double") / F.col("n_bills").cast("double")).alias("est_support"),
        F.col("n_bills").cast("long").alias("n_bills"),
    )
