"""Register performance: deductions over sales per till.

Sales and deductions are summed in one ``groupBy`` over the classed lines (conditional
sums per class) instead of two aggregates and a join, so the lines are shuffled once
and a register present on one side only is recognised by its line counts. Grouping by
``register`` alone merges equal numbers of different stores, as the weekend analysis
does; pass ``keys=("store_number", "register")`` to keep stores apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.operators.cleaning import DEDUCTION, SALE

MONEY_SUM = "decimal(28,2)"


def _is(cls: str):
    return F.col("line_class") == F.lit(cls)


def register_sales(sales: DataFrame, keys: Sequence[str] = ("register",)) -> DataFrame:
    return sales.groupBy(*keys).agg(F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count(F.lit(1)).alias("lines"))


def register_deductions(deductions: DataFrame, keys: Sequence[str] = ("register",)) -> DataFrame:
    """Deductions as positive values: the sum of minus amount, never negative."""
    return deductions.groupBy(*keys).agg(
        F.sum(-F.col("amount")).cast(MONEY_SUM).alias("deduction"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount") == 0).alias("zero_lines"),
    )


def class_amounts(classed: DataFrame, keys: Sequence[str] = ("register",)) -> DataFrame:
    """The amount of each line class per key. As amounts add up, the register jobs give the same sales,
    deductions and rates from this small table as from its lines; only their line counts need the lines."""
    return classed.groupBy("line_class", *keys).agg(F.sum("amount").alias("amount"))


def register_totals(classed: DataFrame, keys: Sequence[str] = ("register",)) -> DataFrame:
    """Per key: sale amount, deduction and the number of sale and deduction lines.
    A null key is its own group, so it meets only the null group of the other side."""
    relevant = classed.filter(F.col("line_class").isin(SALE, DEDUCTION))
    return relevant.groupBy(*keys).agg(
        F.sum(F.when(_is(SALE), F.col("amount"))).cast(MONEY_SUM).alias("amount"),
        F.sum(F.when(_is(DEDUCTION), -F.col("amount"))).cast(MONEY_SUM).alias("deduction"),
        F.count_if(_is(SALE)).alias("sale_lines"),
        F.count_if(_is(DEDUCTION)).alias("deduction_lines"),
    )


def error_rate() -> F.Column:
    """Deductions over sales as a double; it can exceed 1, and is null for zero sales."""
    return F.when(F.col("amount") != 0, F.col("deduction").cast("double") / F.col("amount").cast("double"))


def register_performance(classed: DataFrame, keys: Sequence[str] = ("register",)) -> DataFrame:
    """Registers with both sales and deductions, ranked from the worst error rate down
    (ties by the keys ascending, nulls last; ranks are distinct)."""
    both = register_totals(classed, keys).filter((F.col("sale_lines") > 0) & (F.col("deduction_lines") > 0))
    rated = both.select(*keys, "amount", "deduction", error_rate().alias("error_rate"))
    order = [F.desc_nulls_last("error_rate"), *[F.asc_nulls_last(k) for k in keys]]
    return ranking.with_position(rated, order, "rank")


def top_registers(classed: DataFrame, k: int = 5, keys: Sequence[str] = ("register",)) -> DataFrame:
    both = register_totals(classed, keys).filter((F.col("sale_lines") > 0) & (F.col("deduction_lines") > 0))
    rated = both.select(*keys, "amount", "deduction", error_rate().alias("error_rate"))
    order = [F.desc_nulls_last("error_rate"), *[F.asc_nulls_last(k) for k in keys]]
    return ranking.top_k(rated, order, k, "rank")


def return_only_registers(classed: DataFrame, keys: Sequence[str] = ("register",)) -> DataFrame:
    """Registers with deduction lines and no sale line, which the register match hides."""
    totals = register_totals(classed, keys)
    return totals.filter((F.col("sale_lines") == 0) & (F.col("deduction_lines") > 0)).select(
        *keys, "deduction", "deduction_lines"
    )


def error_rates(classed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales, deductions and their ratio for every key with either; a side without lines is 0."""
    totals = register_totals(classed, keys)
    zero = F.lit(0).cast(MONEY_SUM)
    return totals.select(
        *keys, F.coalesce("amount", zero).alias("amount"), F.coalesce("deduction", zero).alias("deduction")
    ).withColumn("error_rate", error_rate())


def cashier_error_rates(classed: DataFrame) -> DataFrame:
    """Error rates per till and cashier, beside the till's own and the cashier's own."""
    both = error_rates(classed, ("store_number", "register", "cashier_id"))

    def over(keys: Sequence[str], name: str) -> DataFrame:
        # From the table of tills and cashiers, which is small beside the lines.
        totals = both.groupBy(*keys).agg(F.sum("amount").alias("amount"), F.sum("deduction").alias("deduction"))
        return totals.select(*[F.col(k).alias(f"of_{k}") for k in keys], error_rate().alias(name))

    tills, cashiers = over(("store_number", "register"), "register_rate"), over(("cashier_id",), "cashier_rate")
    same_till = both["store_number"].eqNullSafe(F.col("of_store_number")) & both["register"].eqNullSafe(F.col("of_register"))
    return (
        both.join(tills, same_till)
        .join(cashiers, both["cashier_id"] == F.col("of_cashier_id"))
        .select(*both.columns, "register_rate", "cashier_rate")
    )
