"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Components shrink to stars in about the
    logarithm of their size. Each round is written once, so a lost executor rereads the last
    round. Links only move; a node with a third of all links is joined, never collected.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    pairs = write_and_read(links.where("a <> b").select(high.alias("u"), low.alias("v")).distinct(), "links")
    seen = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = write_and_read(least.select("u", F.col("m").alias("v")).union(small).distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
