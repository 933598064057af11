"""Jobs for the hourly trends and the data behind the trend charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import smoothing, trends
from tillsight.plans.common import CLASSED_LINES_SQL, history_sales, sale_lines, written


def store_hourly_trend(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, tz: str | None = None
) -> DataFrame:
    """Bills, sales, products and average bill per store, weekday and hour of day (UTC,
    or the wall clock of zone ``tz``)."""
    trend = trends.hourly_trend(sale_lines(spark, tables_dir, tz))
    return written(spark, trend, out_dir, "store_hourly_trend")


def calendar_hourly_trend(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    return trends.calendar_hourly_trend(sale_lines(spark, tables_dir, tz))


def department_hourly_trend(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    return trends.department_hourly_trend(sale_lines(spark, tables_dir, tz))


def hourly_series(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    return trends.hourly_series(trends.hourly_trend(sale_lines(spark, tables_dir, tz)))


def smoothed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothing.smoothed_trend(hourly_series(spark, tables_dir))


def smoothed_trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothing.smoothed_trend_band(hourly_series(spark, tables_dir))


def hour_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.hour_range(sale_lines(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str, width: int = 3) -> DataFrame:
    return trends.busiest_hours(trends.hourly_trend(sale_lines(spark, tables_dir)), width)


# Reference SQL (DuckDB): the hourly trend of sale lines per store, weekday and hour.
STORE_HOURLY_TREND_SQL = (
    CLASSED_LINES_SQL
    + """
SELECT store_number, day_name, hour_of_day,
       count(DISTINCT order_id) AS unique_bills,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(upc) AS products,
       CASE WHEN count(DISTINCT order_id) <> 0
            THEN CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) END AS bill_value
FROM sales GROUP BY ALL
"""
)

# Reference SQL (DuckDB): the hourly trend keyed by UTC calendar date.
CALENDAR_HOURLY_TREND_SQL = (
    CLASSED_LINES_SQL
    + """
SELECT store_number, CAST(order_time AS DATE) AS sale_date, hour_of_day,
       count(DISTINCT order_id) AS unique_bills,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(upc) AS products,
       CASE WHEN count(DISTINCT order_id) <> 0
            THEN CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) END AS bill_value
FROM sales GROUP BY ALL
"""
)

# Reference SQL (DuckDB): sales, bills and lines per store, weekday, hour and department.
DEPARTMENT_HOURLY_TREND_SQL = (
    CLASSED_LINES_SQL
    + """
SELECT store_number, day_name, hour_of_day, department,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT order_id) AS unique_bills,
       count(*) AS lines
FROM sales GROUP BY ALL
"""
)

# Reference SQL (DuckDB): the hourly trend in long form, one row per metric.
HOURLY_SERIES_SQL = (
    CLASSED_LINES_SQL
    + """
, trend AS (
  SELECT store_number, day_name, hour_of_day,
         CAST(count(DISTINCT order_id) AS DOUBLE) AS unique_bills,
         CAST(sum(amount) AS DOUBLE) AS sales,
         CAST(count(upc) AS DOUBLE) AS products
  FROM sales
  WHERE store_number IS NOT NULL AND day_name IS NOT NULL AND hour_of_day IS NOT NULL
  GROUP BY ALL
)
SELECT store_number, day_name, hour_of_day, 'sales' AS metric, sales AS value FROM trend
UNION ALL SELECT store_number, day_name, hour_of_day, 'unique_bills', unique_bills FROM trend
UNION ALL SELECT store_number, day_name, hour_of_day, 'products', products FROM trend
"""
)

# Reference SQL (DuckDB): every hour from each store's first to last hour with sales.
HOUR_RANGE_SQL = (
    CLASSED_LINES_SQL
    + """
, bounds AS (
  SELECT store_number, min(hour_of_day) AS lo, max(hour_of_day) AS hi
  FROM sales WHERE store_number IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY store_number
)
SELECT store_number, CAST(h AS INTEGER) AS hour_of_day
FROM bounds, LATERAL (SELECT unnest(range(lo, hi + 1)) AS h)
"""
)

# Reference SQL (DuckDB): the best run of three consecutive hours per store and weekday.
BUSIEST_HOURS_SQL = (
    CLASSED_LINES_SQL
    + """
, trend AS (
  SELECT store_number, day_name, hour_of_day, sum(amount) AS sales
  FROM sales
  WHERE store_number IS NOT NULL AND day_name IS NOT NULL AND hour_of_day IS NOT NULL
  GROUP BY ALL
), runs AS (
  SELECT s.store_number, s.day_name, s.hour_of_day AS start_hour,
         (SELECT sum(t.sales) FROM trend t
          WHERE t.store_number = s.store_number AND t.day_name = s.day_name
            AND t.hour_of_day >= s.hour_of_day AND t.hour_of_day < s.hour_of_day + 3) AS window_sales,
         (SELECT sum(t.sales) FROM trend t
          WHERE t.store_number = s.store_number AND t.day_name = s.day_name) AS day_sales
  FROM trend s
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_number, day_name
                               ORDER BY window_sales DESC, start_hour) AS pick
  FROM runs
)
SELECT store_number, day_name, start_hour, CAST(start_hour + 3 AS INTEGER) AS end_hour,
       CAST(window_sales AS DECIMAL(28,2)) AS window_sales,
       CAST(window_sales AS DOUBLE) / CAST(day_sales AS DOUBLE) AS day_share
FROM ranked WHERE pick = 1
"""
)


def weekly_store_trend(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    """Sales and bills of the receipt history per store and ISO week."""
    return trends.weekly_trend(history_sales(spark, tables_dir, classed))


WEEKLY_STORE_TREND_SQL = CLASSED_LINES_SQL.replace("FROM receipt_lines", "FROM receipt_history") + """
SELECT store_number, CAST(isoyear(order_time) AS INTEGER) AS iso_year, CAST(week(order_time) AS INTEGER) AS iso_week,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS unique_bills,
       CASE WHEN count(DISTINCT order_id) > 0
            THEN CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) END AS bill_value
FROM sales GROUP BY 1, 2, 3"""
