"""When tills were in use, and when they lost the most.

A till is a register of a store. Its lines are first summed up per bill and moment or per day, so
that only these few rows are put in order, never a till's lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import calendar
from tillsight.operators.cleaning import DEDUCTION, SALE

TILL = ("store_number", "register")
MONEY_SUM = "decimal(28,2)"


def _of_tills(classed: DataFrame) -> DataFrame:
    return classed.where("store_number is not null and register is not null and order_time is not null")


def _sum_of(line_class: str, amount=None):
    value = F.when(F.col("line_class") == line_class, F.col("amount") if amount is None else amount)
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def till_shifts(classed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each stretch in which a till rang up lines at most ``gap_minutes`` apart, with its bills and sales.

    Each day of a till is cut into stretches by itself; stretches that go on across midnight are
    then joined. So the lines of a busy till spread over as many tasks as it has days.
    """
    moments = (
        _of_tills(classed)
        .groupBy(*TILL, "order_time", "order_id")
        .agg(_sum_of(SALE).alias("sales"))
        .withColumn("day", calendar.utc_date(F.unix_millis("order_time")))
    )

    def starts(time: str, last: str, window) -> F.Column:
        pause = F.unix_millis(time) - F.unix_millis(F.lag(last).over(window))
        return F.when(pause <= gap_minutes * 60_000, 0).otherwise(1)

    of_day = Window.partitionBy(*TILL, "day").orderBy("order_time")
    parts = moments.withColumn("start", starts("order_time", "order_time", of_day)).withColumn("part", F.sum("start").over(of_day))
    bills = parts.groupBy(*TILL, "day", "part", "order_id").agg(
        F.min("order_time").alias("first"), F.max("order_time").alias("last"), F.sum("sales").alias("sales")
    )
    stretches = bills.groupBy(*TILL, "day", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    of_till = Window.partitionBy(*TILL).orderBy("first")
    opened = F.max(F.when(F.col("start") == 1, F.col("first"))).over(of_till)
    shifts = stretches.withColumn("start", starts("first", "last", of_till)).select(*TILL, "day", "part", opened.alias("opened"))
    return (
        bills.join(shifts, [*TILL, "day", "part"])
        .groupBy(*TILL, "opened")
        .agg(
            F.max("last").alias("closed"),
            F.count_distinct("order_id").alias("unique_bills"),
            F.sum("sales").cast(MONEY_SUM).alias("sales"),
        )
    )


def till_error_periods(classed: DataFrame, allowed_rate: Decimal = Decimal("0.01")) -> DataFrame:
    """The period in which each till's deductions exceeded ``allowed_rate`` of its sales by the most.

    The excess of a period is the difference of two running totals, so the best period that ends on
    a day starts after the day with the least total before it. Equally great periods: the shortest,
    then the earliest. Tills without sales, or never in excess, have no row.
    """
    days = (
        _of_tills(classed)
        .where(F.col("line_class").isin(SALE, DEDUCTION))
        .groupBy(*TILL, calendar.utc_date(F.unix_millis("order_time")).alias("day"))
        .agg(
            _sum_of(SALE).alias("sales"),
            _sum_of(DEDUCTION, -F.col("amount")).alias("deduction"),
            F.count_if(F.col("line_class") == SALE).alias("sale_lines"),
        )
    )
    excess = (F.col("deduction") - F.col("sales") * F.lit(allowed_rate)).cast("decimal(30,4)")
    so_far = Window.partitionBy(*TILL).orderBy("day")
    totals = days.withColumn("excess", excess).select(
        *TILL,
        "day",
        *[F.sum(c).over(so_far).alias(c) for c in ("excess", "sales", "deduction")],
        *[(F.sum(c).over(so_far) - F.col(c)).alias(f"{c}_before") for c in ("excess", "sales", "deduction")],
        F.sum("sale_lines").over(Window.partitionBy(*TILL)).alias("sale_lines"),
    )
    # Of equally low totals the latest day, which makes the period shorter.
    start = F.struct("excess_before", (-F.unix_date("day")).alias("back"), "day", "sales_before", "deduction_before")
    ending = totals.where("sale_lines > 0").withColumn("start", F.min(start).over(so_far))
    length = F.date_diff("day", "start.day")
    period = F.struct(
        (F.col("excess") - F.col("start.excess_before")).cast("decimal(30,4)").alias("excess"),
        (-length).alias("shortness"),
        (-F.unix_date("day")).alias("earliness"),
        F.col("start.day").alias("first_date"),
        F.col("day").alias("last_date"),
        (F.col("sales") - F.col("start.sales_before")).cast(MONEY_SUM).alias("sales"),
        (F.col("deduction") - F.col("start.deduction_before")).cast(MONEY_SUM).alias("deduction"),
    )
    worst = ending.groupBy(*TILL).agg(F.max(period).alias("p")).where("p.excess > 0")
    return worst.select(*TILL, *[f"p.{c}" for c in ("first_date", "last_date", "sales", "deduction", "excess")])
