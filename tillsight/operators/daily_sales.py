"""Daily sales of stores: how they move through the week, month and year, and where they head."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import calendar


def daily_sales(sales: DataFrame) -> DataFrame:
    """``store_number, sale_date, sales`` for each UTC date on which a store sold something.
    Sale lines without a store or a time are left out."""
    return (
        sales.where("store_number is not null and order_time is not null")
        .groupBy("store_number", calendar.utc_date(F.unix_millis("order_time")).alias("sale_date"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("sales"))
    )


def sales_cycles(daily: DataFrame) -> DataFrame:
    """Average daily sales at each place of the week (Monday 1 to Sunday 7), the month (day 1 to
    31) and the year (month 1 to 12), and their ratio to the store's average trading day."""
    position = {"week": F.weekday("sale_date") + 1, "month": F.dayofmonth("sale_date"), "year": F.month("sale_date")}
    places = F.array(*[F.struct(F.lit(c).alias("cycle"), p.alias("position")) for c, p in position.items()])
    cycle = Window.partitionBy("store_number", "cycle")  # 31 rows at most
    average = F.col("total").cast("double") / F.col("trading_days")
    overall = F.sum("total").over(cycle).cast("double") / F.sum("trading_days").over(cycle)
    return (
        daily.select("store_number", "sales", F.inline(places))
        .groupBy("store_number", "cycle", "position")
        .agg(F.count("*").alias("trading_days"), F.sum("sales").alias("total"))
        .select(
            "store_number", "cycle", "position", "trading_days", average.alias("average_sales"), (average / overall).alias("sales_index")
        )
    )


def forecast(daily: DataFrame, first_day: date, days: int = 28, recent_days: int = 91) -> DataFrame:
    """Predicted, actual and last week's sales of each store for ``days`` dates from ``first_day`` on.

    The prediction is the store's average day over the last ``recent_days`` (or since its first
    sale, if later), times how much of its past sales fell on that weekday against a seventh.
    It uses days before ``first_day`` only. ``baseline_sales`` are the sales of the same weekday in
    the week before ``first_day``. Stores without past sales have no rows.
    """
    start = F.lit(first_day)
    age = F.datediff(start, "sale_date")

    def by_weekday(last: Column) -> Column:
        """Sales of each weekday, Monday first, over the days that ``last`` holds for."""
        on = lambda k: F.sum(F.when(last & (F.weekday("sale_date") == k), F.col("sales")))
        return F.array(*[F.coalesce(on(k), F.lit(0)) for k in range(7)])

    stores = (
        daily.where(age > 0)
        .groupBy("store_number")
        .agg(
            F.sum("sales").alias("total"),
            F.coalesce(F.sum(F.when(age <= recent_days, F.col("sales"))), F.lit(0)).alias("recent"),
            F.least(F.max(age), F.lit(recent_days)).alias("recent_days"),
            by_weekday(F.lit(True)).alias("all_weeks"),
            by_weekday(age <= 7).alias("last_week"),
        )
    )
    dates = F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("sale_date")
    on_day = lambda weeks: F.get(weeks, F.weekday("sale_date"))
    share = on_day("all_weeks").cast("double") / F.col("total").cast("double")
    return (
        stores.select("*", dates)
        .join(daily.where((age <= 0) & (age > -days)), ["store_number", "sale_date"], "left")
        .select(
            "store_number",
            "sale_date",
            (7 * share * F.col("recent").cast("double") / F.col("recent_days")).alias("predicted_sales"),
            F.coalesce("sales", F.lit(0)).cast("decimal(28,2)").alias("actual_sales"),
            on_day("last_week").cast("decimal(28,2)").alias("baseline_sales"),
        )
    )
