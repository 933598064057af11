"""Hourly trends of bills, sales and products, and the series behind the trend charts.

Every trend is one ``groupBy`` over typed sale lines. ``countDistinct`` next to plain
aggregates is planned as two aggregation levels, (keys, bill) first and keys second,
with map-side partial aggregation at both, so a busy store or hour never ships its raw
lines to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import calendar

TREND_KEYS = ("store_number", "day_name", "hour_of_day")
SERIES_METRICS = ("sales", "unique_bills", "products")


def bill_value(sales: Column, bills: Column) -> Column:
    """Average bill: sales over distinct bills as a double, null when there are no bills."""
    return F.when(bills != 0, sales.cast("double") / bills.cast("double"))


def trend_measures() -> list[Column]:
    return [
        F.countDistinct("order_id").alias("unique_bills"),
        F.sum("amount").cast("decimal(28,2)").alias("sales"),
        F.count("upc").alias("products"),
    ]


def hourly_trend(sales: DataFrame, keys: Sequence[str] = TREND_KEYS) -> DataFrame:
    """``unique_bills`` (distinct non-null bills), ``sales``, ``products`` (lines with a
    UPC, not distinct products) and ``bill_value`` per key. Hours without sale lines
    give no row; a null key is its own group."""
    return (
        sales.groupBy(*keys)
        .agg(*trend_measures())
        .withColumn("bill_value", bill_value(F.col("sales"), F.col("unique_bills")))
    )


def calendar_hourly_trend(sales: DataFrame) -> DataFrame:
    """As ``hourly_trend`` but keyed by the UTC calendar date, so weeks stay apart."""
    dated = sales.withColumn(
        "sale_date", calendar.utc_date(F.unix_millis(F.col("order_time")))
    )
    return hourly_trend(dated, ("store_number", "sale_date", "hour_of_day")).select(
        "store_number", "sale_date", "hour_of_day", "unique_bills", "sales", "products", "bill_value"
    )


def department_hourly_trend(sales: DataFrame) -> DataFrame:
    """Sales, bills and lines per store, weekday, hour and department."""
    return sales.groupBy("store_number", "day_name", "hour_of_day", "department").agg(
        F.sum("amount").cast("decimal(28,2)").alias("sales"),
        F.countDistinct("order_id").alias("unique_bills"),
        F.count(F.lit(1)).alias("lines"),
    )


def hourly_series(trend: DataFrame) -> DataFrame:
    """Long form of a trend: one row per trend row and metric, the value as a double."""
    complete = trend.filter(
        F.col("store_number").isNotNull() & F.col("day_name").isNotNull() & F.col("hour_of_day").isNotNull()
    )
    values = complete.select(
        *TREND_KEYS, *[F.col(m).cast("double").alias(m) for m in SERIES_METRICS]
    )
    return values.unpivot(list(TREND_KEYS), list(SERIES_METRICS), "metric", "value")


def hour_range(sales: DataFrame) -> DataFrame:
    """Every hour from each store's first to its last hour with sales, gaps included."""
    bounds = (
        sales.filter(F.col("store_number").isNotNull() & F.col("hour_of_day").isNotNull())
        .groupBy("store_number")
        .agg(F.min("hour_of_day").alias("lo"), F.max("hour_of_day").alias("hi"))
    )
    return bounds.select("store_number", F.explode(F.sequence("lo", "hi")).alias("hour_of_day"))


def busiest_hours(trend: DataFrame, width: int = 3) -> DataFrame:
    """Best run of ``width`` consecutive hours by sales per store and weekday.

    Every hour present is a candidate start. The window is a range frame over the hour
    value, so missing hours count as zero instead of stretching the run; each
    (store, weekday) partition holds at most 24 rows.
    """
    rows = trend.filter(
        F.col("store_number").isNotNull() & F.col("day_name").isNotNull() & F.col("hour_of_day").isNotNull()
    )
    day = Window.partitionBy("store_number", "day_name")
    run = day.orderBy("hour_of_day").rangeBetween(0, width - 1)
    best = day.orderBy(F.desc("window_sales"), F.asc("start_hour"))
    return (
        rows.select(
            "store_number",
            "day_name",
            F.col("hour_of_day").alias("start_hour"),
            F.sum("sales").over(run).cast("decimal(28,2)").alias("window_sales"),
            F.sum("sales").over(day).alias("day_sales"),
        )
        .withColumn("pick", F.row_number().over(best))
        .filter(F.col("pick") == 1)
        .select(
            "store_number",
            "day_name",
            "start_hour",
            (F.col("start_hour") + F.lit(width)).cast("int").alias("end_hour"),
            "window_sales",
            F.when(F.col("day_sales") != 0, F.col("window_sales").cast("double") / F.col("day_sales").cast("double")).alias(
                "day_share"
            ),
        )
    )


def weekly_trend(sales: DataFrame) -> DataFrame:
    """Sales, bills and bill value per store and ISO week of the order time in UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis("order_time") / 86_400_000).cast("int"))
    thursday = F.date_add(day, 3 - F.weekday(day))  # a week belongs to the year of its Thursday
    return (
        sales.select("store_number", F.year(thursday).alias("iso_year"), F.weekofyear(day).alias("iso_week"), "amount", "order_id")
        .groupBy("store_number", "iso_year", "iso_week")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("sales"), F.countDistinct("order_id").alias("unique_bills"))
        .withColumn("bill_value", bill_value(F.col("sales"), F.col("unique_bills")))
    )
