"""Returned goods and the sales they undo.

A return is matched to the latest earlier sale of its product, an as-of join. A popular product
may hold a large part of all lines, so its sales are not put in one order as a whole: each day of
a product is ordered by itself, if anything was returned on it, and only each day's last sale is
carried on to later days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import calendar
from tillsight.session import write_and_read

HISTORY, SLIPS = "receipt_history", "return_slips"
_DAY, _LATEST = "__day", "__latest"


def _day(time: str):
    return calendar.utc_date(F.unix_millis(time))


def latest_sale(returns: DataFrame, sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``returns`` with ``sale_time``, the latest ``sale_time`` of ``sales`` with the same ``keys`` that
    is not after ``return_time``; null where there is none. Null keys and times match nothing."""
    keys = list(keys)
    sold = sales.where("sale_time is not null").select(*keys, "sale_time").withColumn(_DAY, _day("sale_time"))
    back = returns.withColumn(_DAY, _day("return_time"))
    # Of the return's own day: sales and returns in order, sales first at equal times.
    moments = back.unionByName(sold.join(back.select(*keys, _DAY), [*keys, _DAY], "left_semi"), allowMissingColumns=True)
    in_order = Window.partitionBy(*keys, _DAY).orderBy(F.coalesce("sale_time", "return_time"), F.col("sale_time").isNull())
    same_day = moments.withColumn(_LATEST, F.last("sale_time", ignorenulls=True).over(in_order)).where("sale_time is null")
    # Of earlier days: one row for each day with a sale or a return.
    days = back.select(*keys, _DAY).unionByName(sold, allowMissingColumns=True).groupBy(*keys, _DAY).agg(F.max("sale_time").alias("last"))
    before = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*keys, _DAY, F.last("last", ignorenulls=True).over(before).alias("earlier"))
    usable = F.col("return_time").isNotNull()
    for key in keys:
        usable = usable & F.col(key).isNotNull()
    found = F.when(usable, F.coalesce(_LATEST, "earlier"))
    return same_day.join(earlier, [*keys, _DAY], "left").select(*returns.columns, found.alias("sale_time"))


def return_lags(history: DataFrame, slips: DataFrame) -> DataFrame:
    """For each returned line of the history and of the return slips, the sale it most likely undoes.

    A slip that names its bill meets only sales of that bill; other returns meet the latest earlier
    sale of the product at the store. Both inputs are classed lines, slips with ``sale_order_id``.
    """
    sales = history.where("line_class = 'sale' and upc <> ''").select(
        "store_number", "upc", F.col("order_id").alias("sale_order_id"), F.col("order_time").alias("sale_time")
    )
    columns = ("line_id", "store_number", "upc", "sale_order_id", F.col("order_time").alias("return_time"))
    returns = (
        history.withColumn("sale_order_id", F.lit(None).cast("string"))
        .where("amount < 0")
        .select(F.lit(HISTORY).alias("source"), *columns)
        .unionByName(slips.where("amount < 0").select(F.lit(SLIPS).alias("source"), *columns))
        .distinct()
    )
    returns = write_and_read(returns, "returns")
    by_bill = F.coalesce(F.col("sale_order_id") != "", F.lit(False))
    of_bill = returns.where(by_bill)
    named = latest_sale(of_bill, sales.join(of_bill, "sale_order_id", "left_semi"), ("sale_order_id", "store_number", "upc"))
    others = latest_sale(returns.where(~by_bill), sales.drop("sale_order_id"), ("store_number", "upc"))
    return named.unionByName(others).select(
        "source",
        "line_id",
        "store_number",
        "upc",
        by_bill.alias("by_bill"),
        "return_time",
        "sale_time",
        F.date_diff(_day("return_time"), _day("sale_time")).alias("lag_days"),
    )
