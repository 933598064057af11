"""Segments of bills by the departments they buy from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import write_and_read


def bill_profiles(sales: DataFrame) -> DataFrame:
    """``order_id, profile``: the share of a bill's amount in each department, in department order.
    Only the list of departments, as long as the shop's range of them, passes through the driver."""
    bought = sales.where("order_id is not null")
    departments = [r[0] for r in bought.select("department").distinct().orderBy("department").collect()]
    spent = bought.groupBy("order_id").pivot("department", departments).agg(F.sum("amount"))
    amounts = F.transform(F.array(*[F.col(f"`{d}`").cast("double") for d in departments]), lambda x: F.coalesce(x, F.lit(0.0)))
    total = F.aggregate("amounts", F.lit(0.0), lambda a, b: a + b)
    # Outside the function of each amount, the total is added up once for a bill.
    totals = F.array_repeat(total, len(departments))
    return spent.select("order_id", amounts.alias("amounts")).select(
        "order_id", F.zip_with("amounts", totals, lambda x, t: x / t).alias("profile")
    )


def segment_bills(profiles: DataFrame, k: int = 5, attempts: int = 5) -> DataFrame:
    """``order_id, segment, distance`` of each bill, by k-means over the profiles.

    Segments are numbered from 1 by their number of bills, largest first. Bills with equal profiles
    are clustered as one weighted point, so common small bills cost little. With ``k`` distinct
    profiles or fewer, each is a segment. A clustering that leaves a segment empty is tried again
    from another start.
    """
    key = (F.xxhash64("profile").alias("key"), F.xxhash64(F.lit(1), "profile").alias("key2"))
    # Bills find their profile's segment again by 128 bits of hash, not by the whole profile.
    bills = write_and_read(profiles.select("*", *key), "bill_profiles")
    points = write_and_read(bills.groupBy("profile").agg(F.count("*").alias("bills")), "distinct_profiles")
    centres = [r[0] for r in points.select("profile").limit(k + 1).collect()]
    if not centres:
        return bills.select("order_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    few = len(centres) <= k
    for seed in range(attempts):
        if not few:
            vectors = points.select(array_to_vector("profile").alias("features"), F.col("bills").cast("double").alias("weight"))
            model = KMeans(k=k, weightCol="weight", maxIter=200, tol=1e-9, seed=seed).fit(vectors)
            centres = [c.tolist() for c in model.clusterCenters()]
        nearest = F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(n).alias("centre")) for n, c in enumerate(centres)]))
        placed = write_and_read(points.select(*key, "bills", nearest.alias("nearest")).select("key", "key2", "bills", "nearest.*"), "placed_profiles")
        sizes = placed.groupBy("centre").agg(F.sum("bills").alias("bills")).orderBy(F.desc("bills"), "centre").collect()
        if few or len(sizes) == k:
            break
    number = F.array_position(F.array(*[F.lit(r["centre"]) for r in sizes]), F.col("centre")).cast("int")
    found = placed.select("key", "key2", number.alias("segment"), "distance")
    return bills.select("order_id", "key", "key2").join(found, ["key", "key2"]).select("order_id", "segment", "distance")


def _distance(centre: Sequence[float]) -> Column:
    squares = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))
