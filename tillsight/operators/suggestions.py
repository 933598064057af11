"""Products to offer with a basket, learnt from what past baskets hold together.

Each product has a short list of those it is most often bought with. A candidate's score is the sum
over the basket's products of ``(both - 1) / ((n + 10) ** 0.7 * (c + 10) ** 0.3)``: how many past
baskets hold both, damped by how many hold the product in the basket and, less so, the candidate. Products
that met only once say nothing. Whatever is missing to the wanted number is filled with the most
popular products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.operators.baskets import bill_pairs
from tillsight.session import write_and_read

PARTNERS = 60  # longest list of a product
BLOCK_ITEMS = 4_000_000  # products shown by the baskets that one task scores
AT_ONCE = 4_000_000
HELD = -(1 << 50)


def partners(history: DataFrame, most: int = PARTNERS) -> DataFrame:
    """``item, candidate, score``: what each product of past baskets is bought with, from distinct
    ``trans_id, item`` rows. The list of a product is bounded, so a basket meets few candidates even
    if it holds one that is in every other basket."""
    counts = history.groupBy("item").agg(F.count("*").alias("n"))
    pairs = bill_pairs(history, ()).groupBy("item_a", "item_b").agg(F.count("*").alias("both")).where("both > 1")
    ways = F.array(*[F.struct(F.col(a).alias("item"), F.col(b).alias("candidate")) for a, b in (("item_a", "item_b"), ("item_b", "item_a"))])
    directed = pairs.select(F.explode(ways).alias("w"), "both").select("w.*", "both")
    damped = F.pow(F.col("n") + 10, F.lit(0.7)) * F.pow(F.col("c") + 10, F.lit(0.3))
    scored = (
        directed.join(counts, "item")
        .join(counts.select(F.col("item").alias("candidate"), F.col("n").alias("c")), "candidate")
        # Whole numbers, so that equal baskets get equal sums in whatever order they are added.
        .select("item", "candidate", F.round(1e9 * (F.col("both") - 1) / damped).cast("long").alias("score"))
    )
    return ranking.top_k_per_group(scored, ["item"], [F.desc("score"), F.asc("candidate")], most).drop("rank")


def suggest(history: DataFrame, baskets: DataFrame, k: int = 5) -> DataFrame:
    """``shown, suggested, popular`` for each distinct array ``shown`` of ``baskets``, both with ``k``
    products that are not in it, best first. ``history`` has distinct ``trans_id, item`` rows.

    Baskets are dealt into blocks, and each block gets every product's list once. Baskets thus meet
    their candidates inside a task, and no row per basket and candidate is ever shuffled."""
    history = write_and_read(history, "past-baskets")
    sets = write_and_read(baskets.select("shown").distinct().withColumn("set", F.monotonically_increasing_id()), "shown-sets")
    largest, n_items = sets.select(F.max(F.size("shown")), F.sum(F.size("shown"))).first()
    # Products are numbered in text order, so that ties fall as between their codes.
    products = write_and_read(
        ranking.with_position(history.groupBy("item").agg(F.count("*").alias("n")), [F.asc("item")], "number"), "past-products"
    )
    numbers = products.select("item", "number")
    past = history.join(numbers, "item").select("trans_id", F.col("number").alias("item"))
    lists = partners(past).groupBy("item").agg(F.collect_list(F.struct("candidate", F.col("score").cast("int").alias("score"))).alias("partners"))
    blocks = max(history.sparkSession.sparkContext.defaultParallelism, (n_items or 0) // BLOCK_ITEMS + 1)
    offers = (
        numbers.withColumnRenamed("item", "text")
        .join(lists.withColumnRenamed("item", "number"), "number", "left")
        .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "number", "text", F.coalesce("partners", F.array()).alias("partners"))
    )
    asked = sets.select(F.pmod(F.hash("set"), F.lit(blocks)).alias("block"), "set", F.explode("shown").alias("item"))
    best = (
        asked.join(numbers, "item")
        .select("block", "set", F.col("number").alias("item"))
        .groupBy("block")
        .cogroup(offers.groupBy("block"))
        .applyInArrow(lambda shown, offered: _best(shown, offered, k), "set bigint, best array<string>")
    )
    # As many popular products as the largest basket could hold, and k more.
    common = products.orderBy(F.desc("n"), "item").limit((largest or 0) + k).collect()
    ranked = F.array(*[F.lit(r["item"]) for r in common]).cast("array<string>")
    return sets.join(best, "set", "left").select(
        "shown", F.slice(F.array_except(ranked, "shown"), 1, k).alias("popular"), F.coalesce("best", F.array().cast("array<string>")).alias("best")
    ).select("shown", F.slice(F.array_distinct(F.concat("best", "popular")), 1, k).alias("suggested"), "popular")


def _best(shown: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """``set, best``: the codes of the ``k`` candidates with the highest sums for each basket of a block."""
    offered, shown = offered.sort_by("number"), shown.sort_by("set")
    lists = offered["partners"].combine_chunks()
    candidates, scores = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in lists.flatten().flatten())
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    numbers, sets, items = offered["number"].to_numpy(), shown["set"].to_numpy(), shown["item"].to_numpy().astype(np.int64)
    place = np.searchsorted(numbers, items)
    n, starts = lengths[place], (lengths.cumsum() - lengths)[place]
    # Whole baskets are scored together, about ``AT_ONCE`` candidates at a time.
    ends = np.flatnonzero(np.r_[sets[1:] != sets[:-1], True][: len(sets)]) + 1
    cuts = ends[np.flatnonzero(np.diff(n.cumsum()[ends - 1] // AT_ONCE))]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(sets)]):
        m = n[a:b]
        basket = np.r_[0, (sets[a + 1 : b] != sets[a : b - 1]).cumsum()][: b - a]
        at = np.arange(m.sum()) + np.repeat(starts[a:b] - (m.cumsum() - m), m)
        # What the basket holds gets a sum below zero.
        pairs = np.r_[np.repeat(basket, m) << 32 | candidates[at], basket << 32 | items[a:b]]
        order = pairs.argsort()
        first = np.flatnonzero(np.r_[True, np.diff(pairs[order]) != 0][: len(pairs)])
        sums, pairs = np.add.reduceat(np.r_[scores[at], np.full(b - a, HELD)][order], first) if len(first) else first, pairs[order][first]
        pairs, sums = pairs[sums >= 0], sums[sums >= 0]
        order = np.lexsort((pairs, -sums, pairs >> 32))
        of = pairs[order] >> 32
        order = order[np.arange(len(of)) - np.searchsorted(of, of) < k]
        firsts = np.flatnonzero(np.r_[True, np.diff(basket) != 0][: b - a])
        found.append((sets[a:b][firsts][pairs[order] >> 32], pairs[order] & 0xFFFFFFFF))
    of, best = (np.concatenate(c) for c in zip(*found))
    first = np.flatnonzero(np.r_[True, np.diff(of) != 0][: len(of)])
    texts = offered["text"].combine_chunks().take(pa.array(np.searchsorted(numbers, best)))
    return pa.table({"set": of[first], "best": pa.ListArray.from_arrays(pa.array(np.r_[first, len(of)], pa.int32()), texts)})
