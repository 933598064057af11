"""Market-basket mining: two-item association rules from bills.

A basket is the set of distinct items of one bill. Mining is plain Spark:

1. de-duplicate (bill, item) so repeated lines and items count once per bill;
2. count bills per item and keep the frequent ones. A pair can only be frequent when
   both its items are, so rare items are dropped before any pair is formed. Their number
   is bounded by (mean basket size / min_support), whatever the data volume;
3. give the frequent items whole numbers in text order, form each bill's pairs of numbers,
   count bills per pair, keep pairs meeting the support, and put the text back;
4. turn each pair into its two directed rules and keep those meeting the confidence.

Pairs are formed per bill, so work spreads over bills. A bill's frequent items are bounded
as in step 2, and its pairs stream out one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.session import write_and_read

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.05


def basket_pairs(sales: DataFrame) -> DataFrame:
    """Distinct (trans_id, prod_id) pairs of sale lines; nulls are kept as values."""
    return sales.select(F.col("order_id").alias("trans_id"), F.col("description").alias("prod_id")).distinct()


def bill_items(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct (keys, trans_id, item) with null bills and items dropped."""
    return (
        pairs.filter(F.col("trans_id").isNotNull() & F.col("prod_id").isNotNull())
        .select(*keys, "trans_id", F.col("prod_id").alias("item"))
        .distinct()
    )


def materialized(items: DataFrame) -> DataFrame:
    """Write the distinct bill items once as a Parquet table under the shared work folder.

    Mining reads them several times (bill count, item counts, pair join); reading the
    table avoids repeating the scan, cleaning and de-duplication for each, reads only the
    columns each step needs, and the cut lineage survives lost executors."""
    return write_and_read(items, "bill_items")


def _support(count: str, n: str = "n_bills"):
    return F.col(count).cast("double") / F.col(n).cast("double")


def frequent_items(items: DataFrame, keys: Sequence[str], min_support: float) -> tuple[DataFrame, DataFrame]:
    """(bill counts per group, frequent items per group with their bill count)."""
    keys = list(keys)
    n_bills = items.groupBy(*keys).agg(F.countDistinct("trans_id").alias("n_bills"))
    counts = items.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("item_count"))
    with_n = counts.join(n_bills, keys) if keys else counts.withColumn("n_bills", n_bills.select("n_bills").scalar())
    frequent = with_n.filter(_support("item_count") >= F.lit(min_support))
    return n_bills, frequent


def frequent_pairs(items: DataFrame, frequent: DataFrame, keys: Sequence[str], min_support: float) -> DataFrame:
    """Unordered pairs (item_a < item_b by code point) of frequent items with their bill
    count ``pair_count``, the items' own ``count_a`` and ``count_b`` and the group's ``n_bills``."""
    keys = list(keys)
    # A group's frequent items are few whatever the data volume, so each window is small.
    numbered = write_and_read(
        frequent.select(*keys, "item", "item_count", "n_bills", F.row_number().over(Window.partitionBy(*keys).orderBy("item")).alias("number")),
        "frequent_items",
    )
    known = items.join(numbered, [*keys, "item"]).select(*keys, "trans_id", F.col("number").alias("item"))
    counted = bill_pairs(known, keys).groupBy(*keys, "item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count"))
    n_bills = numbered.select(*keys, "n_bills").distinct()
    with_n = counted.join(n_bills, keys) if keys else counted.withColumn("n_bills", n_bills.select(F.max("n_bills")).scalar())
    kept = with_n.filter(_support("pair_count") >= F.lit(min_support))
    for side in ("a", "b"):
        of_item = numbered.select(
            *keys, F.col("number").alias(f"item_{side}"), F.col("item").alias(f"text_{side}"), F.col("item_count").alias(f"count_{side}")
        )
        kept = kept.join(of_item, [*keys, f"item_{side}"])
    texts = (F.col(f"text_{side}").alias(f"item_{side}") for side in ("a", "b"))
    return kept.select(*keys, *texts, "pair_count", "count_a", "count_b", "n_bills")


def bill_pairs(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every pair ``item_a < item_b`` of distinct items sharing a bill, from distinct
    (keys, trans_id, item) rows. One shuffle brings a bill's items together."""
    keys = list(keys)
    bills = items.groupBy(*keys, "trans_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    first = bills.filter(F.size("items") > 1).select(*keys, "items", F.posexplode("items").alias("at", "item_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return first.select(*keys, "item_a", F.explode(later).alias("item_b"))


def pair_rules(
    items: DataFrame,
    keys: Sequence[str] = (),
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Directed rules lhs => rhs with pair_count, support, confidence, coverage,
    rhs_support and lift, per group of ``keys``.

    lift is (nAB * N) / (nA * nB) in doubles, written in that form so that a rule and its
    reverse tie exactly.
    """
    keys = list(keys)
    items = materialized(items)
    _, frequent = frequent_items(items, keys, min_support)
    pairs = frequent_pairs(items, frequent, keys, min_support)
    return directed_rules(pairs, keys, min_confidence)


def directed_rules(pairs: DataFrame, keys: Sequence[str], min_confidence: float) -> DataFrame:
    """Both rules of each counted pair of ``frequent_pairs``, with the measures, keeping those
    meeting ``min_confidence``."""
    keys = list(keys)

    def rule(left: str, right: str) -> Column:
        of = {"lhs": f"item_{left}", "rhs": f"item_{right}", "n_lhs": f"count_{left}", "n_rhs": f"count_{right}"}
        return F.struct(*[F.col(c).alias(name) for name, c in of.items()])

    both = F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("r")
    joined = pairs.select(*keys, "pair_count", "n_bills", both).select(*keys, "pair_count", "n_bills", "r.*")
    n = F.col("n_bills").cast("double")
    nab = F.col("pair_count").cast("double")
    na = F.col("n_lhs").cast("double")
    nb = F.col("n_rhs").cast("double")
    rules = joined.select(
        *keys,
        "lhs",
        "rhs",
        F.col("pair_count").cast("long").alias("pair_count"),
        (nab / n).alias("support"),
        (nab / na).alias("confidence"),
        (na / n).alias("coverage"),
        (nb / n).alias("rhs_support"),
        ((nab * n) / (na * nb)).alias("lift"),
    )
    return rules.filter(F.col("confidence") >= F.lit(min_confidence))


def rule_stability(monthly_rules: DataFrame, months_observed: Column) -> DataFrame:
    """For each rule of any month: the months it holds in, and its least and greatest lift there."""
    return monthly_rules.groupBy("lhs", "rhs").agg(
        F.count("*").cast("int").alias("months_held"),
        months_observed.cast("int").alias("months_observed"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min("lift").alias("min_lift"),
        F.max("lift").alias("max_lift"),
    )


def lasting_rules(monthly_rules: DataFrame, months_observed: DataFrame, least_run: int = 2) -> DataFrame:
    """Rules that hold in a store for at least ``least_run`` months running, from its rules of each month.

    ``months_observed`` has one row per store. ``stores_held`` counts the stores that keep the rule."""
    rule = ("store_number", "lhs", "rhs")
    month = F.year("month") * 12 + F.month("month")
    # Months that follow one another are as far from their row number as the first of them.
    run = (month - F.row_number().over(Window.partitionBy(*rule).orderBy("month"))).alias("run")
    runs = monthly_rules.select(*rule, run).groupBy(*rule, "run").count()
    held = runs.groupBy(*rule).agg(F.sum("count").cast("int").alias("months_held"), F.max("count").cast("int").alias("longest_run"))
    held = write_and_read(held.where(F.col("longest_run") >= least_run), "lasting-rules")
    stores = held.groupBy("lhs", "rhs").agg(F.count("*").cast("int").alias("stores_held"))
    return (
        held.join(months_observed, "store_number")
        .join(stores, ["lhs", "rhs"])
        .select(*rule, "months_held", "longest_run", "months_observed", "stores_held")
    )


def rule_label(lhs: str = "lhs", rhs: str = "rhs"):
    """``{A} => {B}``."""
    return F.concat(F.lit("{"), F.col(lhs), F.lit("} => {"), F.col(rhs), F.lit("}"))


def confidence_order() -> list:
    """Confidence descending, then lhs and rhs ascending by code point."""
    return [F.desc("confidence"), F.asc("lhs"), F.asc("rhs")]


def lift_order() -> list:
    """Lift descending, then confidence descending, then lhs and rhs ascending."""
    return [F.desc("lift"), F.desc("confidence"), F.asc("lhs"), F.asc("rhs")]


def labelled_rules(rules: DataFrame) -> DataFrame:
    """Rules with their label and 1-based rank by confidence, then lhs and rhs."""
    return ranking.with_position(rules.withColumn("label", rule_label()), confidence_order(), "rank")


def itemsets(items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent single items and pairs: sorted ``items``, ``bill_count`` and ``support``."""
    items = materialized(items)
    _, frequent = frequent_items(items, [], min_support)
    singles = frequent.select(F.array("item").alias("items"), F.col("item_count").alias("bill_count"), "n_bills")
    pairs = frequent_pairs(items, frequent, [], min_support).select(
        F.array("item_a", "item_b").alias("items"), F.col("pair_count").alias("bill_count"), "n_bills"
    )
    both = singles.unionByName(pairs)
    return both.select("items", F.col("bill_count").cast("long").alias("bill_count"), _support("bill_count").alias("support"))


def rule_graph_edges(top_rules: DataFrame) -> DataFrame:
    """Edges item -> rule and rule -> item of the given rules."""
    label = rule_label()
    return top_rules.select(
        F.explode(
            F.array(
                F.struct(F.col("lhs").alias("src"), label.alias("dst"), F.lit("item").alias("src_kind"), F.lit("rule").alias("dst_kind")),
                F.struct(label.alias("src"), F.col("rhs").alias("dst"), F.lit("rule").alias("src_kind"), F.lit("item").alias("dst_kind")),
            )
        ).alias("e"),
        "support",
        "lift",
    ).select("e.src", "e.dst", "e.src_kind", "e.dst_kind", "support", "lift")


def rule_graph_vertices(top_rules: DataFrame) -> DataFrame:
    """Vertices of the rule graph: each rule, and each item with no measures."""
    rules = top_rules.select(
        rule_label().alias("id"), F.lit("rule").alias("kind"), rule_label().alias("label"), "support", "lift"
    )
    items = (
        top_rules.select(F.explode(F.array("lhs", "rhs")).alias("id"))
        .distinct()
        .select("id", F.lit("item").alias("kind"), F.col("id").alias("label"),
                F.lit(None).cast("double").alias("support"), F.lit(None).cast("double").alias("lift"))
    )
    return rules.unionByName(items)


def basket_sizes(sales: DataFrame, keys: Sequence[str] = ("store_number", "day_name")) -> DataFrame:
    """Number of bills, and least, quartiles and most of their distinct items, per ``keys``."""
    known = sales.filter(F.col("order_id").isNotNull() & F.col("description").isNotNull())
    sizes = known.groupBy(*keys, "order_id").agg(F.countDistinct("description").alias("size"))
    # ``percentile`` keeps one count per distinct size, of which there are few.
    quartiles = F.percentile("size", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        sizes.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("bills"), F.min("size").alias("min_items"), quartiles.alias("q"), F.max("size").alias("max_items"))
        .select(*keys, "bills", "min_items", *[F.col("q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))], "max_items")
    )
