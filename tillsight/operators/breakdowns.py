"""Department and product breakdowns, shares and leader boards over sale lines.

Each report is one ``groupBy`` with map-side partial aggregation. Totals that a share
divides by come from a scalar subquery over an already aggregated (small) frame, or
from a conditional sum in the same pass; no report joins raw lines to anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.operators.slicing import PEAK, SliceSpec, description_matches, slice_lines

MONEY_SUM = "decimal(28,2)"


def _sales_sum() -> Column:
    return F.sum("amount").cast(MONEY_SUM).alias("sales")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as doubles, null when ``den`` is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def department_summary(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sales and distinct non-null bills per department (and ``keys``). Bills do not add
    up across departments: one bill can span several."""
    return sales.groupBy(*keys, "department").agg(_sales_sum(), F.countDistinct("order_id").alias("unique_bills"))


def product_summary(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Lines with a description and sales per department and exact description text."""
    return sales.groupBy(*keys, "department", "description").agg(
        F.count("description").alias("line_count"), _sales_sum()
    )


def combined_product_summary(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``product_summary`` by ``keys`` from a summary by these and further keys, as lines and sales add up."""
    return summary.groupBy(*keys, "department", "description").agg(
        F.sum("line_count").alias("line_count"), F.sum("sales").cast(MONEY_SUM).alias("sales")
    )


def sliced_department_summary(sales: DataFrame, spec: SliceSpec) -> DataFrame:
    return department_summary(slice_lines(sales, spec))


def sliced_product_summary(sales: DataFrame, spec: SliceSpec) -> DataFrame:
    return product_summary(slice_lines(sales, spec))


def sales_share(sales: DataFrame, spec: SliceSpec = PEAK) -> DataFrame:
    """A slice's sales over the sales of every store and time, in one pass."""
    in_slice = spec.condition()
    totals = sales.agg(
        F.coalesce(F.sum(F.when(in_slice, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("slice_sales"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_sales"),
    )
    return totals.withColumn("share", _ratio(F.col("slice_sales"), F.col("total_sales")))


def peak_department_shares(sales: DataFrame, spec: SliceSpec = PEAK) -> DataFrame:
    """Departments of the slice with their sales, bills and share of all sales.

    The lines are read once and aggregated per department, with the department's slice
    measures and its sales over all lines side by side. The all-sales total is then a
    sum over that aggregate, one row per department, so it never needs a second pass
    over the lines.
    """
    in_slice = F.col("in_slice")
    tagged = sales.select("department", "order_id", "amount", spec.condition().alias("in_slice"))
    by_dept = tagged.groupBy("department").agg(
        F.count_if(in_slice).alias("slice_lines"),
        F.sum(F.when(in_slice, F.col("amount"))).alias("sales"),
        F.countDistinct(F.when(in_slice, F.col("order_id"))).alias("unique_bills"),
        F.sum("amount").alias("all_sales"),
    )
    # Departments are a small, fixed set of codes, so this window's single partition holds
    # one row per department, whatever the number of lines.
    total = F.sum("all_sales").over(Window.partitionBy())
    return (
        by_dept.withColumn("total_sales", total)
        .filter(F.col("slice_lines") > 0)
        .select(
            "department",
            F.col("sales").cast(MONEY_SUM).alias("sales"),
            "unique_bills",
            _ratio(F.col("sales"), F.col("total_sales")).alias("share"),
        )
    )


def ranked_department_report(sales: DataFrame, group: str) -> DataFrame:
    """Sales and bills per ``group`` and department with the sales rank in the group
    (ties share a rank)."""
    summary = department_summary(sales, (group,))
    return summary.withColumn("sales_rank", ranking.rank_with_ties((group,), "sales"))


def department_sales_share(sales: DataFrame) -> DataFrame:
    """Each department's share of its store's sales and of all sales, with its rank."""
    summary = sales.groupBy("store_number", "department").agg(F.sum("amount").alias("sales"))
    total = summary.select(F.sum("sales")).scalar()
    # A store's departments form one small window partition.
    joined = summary.withColumn("store_sales", F.sum("sales").over(Window.partitionBy("store_number")))
    return joined.select(
        "store_number",
        "department",
        F.col("sales").cast(MONEY_SUM).alias("sales"),
        _ratio(F.col("sales"), F.col("store_sales")).alias("store_share"),
        _ratio(F.col("sales"), total).alias("total_share"),
        ranking.rank_with_ties(("store_number",), "sales").alias("sales_rank"),
    )


def store_share(sales: DataFrame) -> DataFrame:
    """Each store's sale lines and distinct bills and their shares of all sale lines and
    of all distinct bills (a bill counts once in the total even if both stores have it)."""
    # One pass over the lines: line counts per (store, bill), combined map-side. Store
    # figures and both totals come from this much smaller table. Both totals sit in one
    # scalar subquery, so it reuses that table's shuffle instead of scanning the lines again.
    bill_lines = sales.groupBy("store_number", "order_id").agg(F.count(F.lit(1)).alias("n"))
    per_store = bill_lines.groupBy("store_number").agg(
        F.sum("n").alias("lines"), F.count("order_id").alias("bills")
    )
    totals = bill_lines.select(
        F.struct(F.sum("n").alias("lines"), F.countDistinct("order_id").alias("bills"))
    ).scalar()
    all_lines = totals.getField("lines")
    all_bills = totals.getField("bills")
    return per_store.select(
        "store_number",
        "lines",
        _ratio(F.col("lines"), all_lines).alias("line_share"),
        "bills",
        _ratio(F.col("bills"), all_bills).alias("bill_share"),
    )


def top_departments(sales: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` leading departments by sales per store and weekday."""
    known = sales.filter(F.col("store_number").isNotNull() & F.col("day_name").isNotNull())
    summary = department_summary(known, ("store_number", "day_name"))
    order = [F.desc("sales"), F.asc("department")]
    return ranking.top_k_per_group(summary, ("store_number", "day_name"), order, k).select(
        "store_number", "day_name", "rank", "department", "sales", "unique_bills"
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most bought products by line count per store and weekday."""
    known = sales.filter(F.col("store_number").isNotNull() & F.col("day_name").isNotNull())
    summary = product_summary(known, ("store_number", "day_name"))
    order = [F.desc("line_count"), F.asc_nulls_last("department"), F.asc_nulls_last("description")]
    return ranking.top_k_per_group(summary, ("store_number", "day_name"), order, k).select(
        "store_number", "day_name", "rank", "department", "description", "line_count", "sales"
    )


def compare_top_sets(
    sales: DataFrame,
    slices: Sequence[tuple[str, SliceSpec]] = (
        ("peak", PEAK),
        ("friday", SliceSpec.of(weekdays=["Friday"])),
        ("sunday", SliceSpec.of(weekdays=["Sunday"])),
    ),
    k: int = 4,
) -> DataFrame:
    """Whether the leading departments of each slice lead in the others too.

    Slices may overlap, so each line is tagged with every slice it is in and the
    department summary of all slices is computed in one pass.
    """
    tags = F.array(*[F.when(spec.condition(), F.lit(label)) for label, spec in slices])
    # The outer explode and a null filter drop untagged entries without a lambda, so the
    # scan stage stays in generated code and no inferred filter recomputes the tags.
    tagged = (
        sales.select("department", "order_id", "amount", F.explode_outer(tags).alias("slice"))
        .filter(F.col("slice").isNotNull())
    )
    summary = tagged.groupBy("slice", "department").agg(F.sum("amount").alias("sales"))
    leaders = ranking.top_k_per_group(summary, ("slice",), [F.desc("sales"), F.asc("department")], k)
    ranks = [F.max(F.when(F.col("slice") == label, F.col("rank"))).alias(f"{label}_rank") for label, _ in slices]
    wide = leaders.groupBy("department").agg(*ranks)
    in_all = F.lit(True)
    for label, _ in slices:
        in_all = in_all & F.col(f"{label}_rank").isNotNull()
    return wide.withColumn("status", F.when(in_all, F.lit("all")).otherwise(F.lit("some")))


def description_search(sales: DataFrame, pattern: str = "chips") -> DataFrame:
    """Sale lines whose description matches ``pattern`` (any case), per store and description."""
    hits = sales.filter(description_matches(pattern))
    return hits.groupBy("store_number", "description").agg(
        F.count(F.lit(1)).alias("line_count"), _sales_sum(), F.countDistinct("order_id").alias("unique_bills")
    )


def money_transfer_summary(excluded: DataFrame) -> DataFrame:
    """Money-transfer lines per store and (unfilled) description."""
    return excluded.groupBy("store_number", "description").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        F.max("amount").cast("decimal(18,2)").alias("max_amount"),
    )


def filled_descriptions(filled_sales: DataFrame) -> DataFrame:
    """Products whose missing description was filled from the register label."""
    return filled_sales.groupBy("department", "upc", "name").agg(F.count(F.lit(1)).alias("lines"), _sales_sum())


def leading_departments(sales: DataFrame, spec: SliceSpec = PEAK, k: int = 4) -> DataFrame:
    """The ``k`` departments of the slice with most sales, and their rank by bills in it."""
    peak = sliced_department_summary(sales, spec).withColumn("bills_rank", ranking.rank_with_ties((), "unique_bills"))
    return ranking.top_k(peak, [F.desc("sales"), F.asc("department")], k).select(
        "rank", "department", "sales", "unique_bills", "bills_rank"
    )


def product_catalog(sales: DataFrame) -> DataFrame:
    """One row per product code with its most usual label and department."""
    counts = (
        sales.filter(F.col("upc") != "")
        .groupBy("upc", "description", "department")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sales"))
    )

    def usual(column: str) -> DataFrame:
        values = counts.filter(F.col(column).isNotNull()).groupBy("upc", column).agg(F.sum("n").alias("n"))
        first = F.min(F.struct(-F.col("n"), F.col(column).alias("value"))).getField("value")
        return values.groupBy("upc").agg(first.alias(column), F.count(F.lit(1)).alias(f"{column}_values"))

    totals = counts.groupBy("upc").agg(F.sum("n").alias("line_count"), F.sum("sales").cast(MONEY_SUM).alias("sales"))
    return (
        totals.join(usual("description"), "upc", "left")
        .join(usual("department"), "upc", "left")
        .select(
            "upc",
            "description",
            F.coalesce("description_values", F.lit(0)).alias("spellings"),
            "department",
            "line_count",
            "sales",
        )
    )
