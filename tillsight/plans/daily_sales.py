"""Reports on the daily sales of stores over their receipt history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import daily_sales
from tillsight.plans.common import CLASSED_LINES_SQL, history_sales


def history(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    return daily_sales.daily_sales(history_sales(spark, tables_dir, classed))


def sales_cycle_index(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    """How each store's daily sales move through the week, the month and the year."""
    return daily_sales.sales_cycles(history(spark, tables_dir, classed))


def daily_sales_forecast(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2017, 6, 19),
    days: int = 28,
    classed: DataFrame | None = None,
) -> DataFrame:
    """Each store's daily sales four weeks ahead, beside what it then sold."""
    return daily_sales.forecast(history(spark, tables_dir, classed), first_day, days)


# Reference SQL (DuckDB): average daily sales by place in the week, the month and the year.
SALES_CYCLE_INDEX_SQL = CLASSED_LINES_SQL.replace("FROM receipt_lines", "FROM receipt_history") + """
, daily AS (
  SELECT store_number, CAST(order_time AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS sales
  FROM sales WHERE store_number IS NOT NULL AND order_time IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT *, 'week' AS cycle, isodow(day) AS position FROM daily
  UNION ALL SELECT *, 'month', day(day) FROM daily
  UNION ALL SELECT *, 'year', month(day) FROM daily
)
, overall AS (SELECT store_number, avg(sales) AS average FROM daily GROUP BY ALL)
SELECT store_number, cycle, CAST(position AS INTEGER) AS position, count(*) AS trading_days,
       avg(sales) AS average_sales, avg(sales) / any_value(average) AS sales_index
FROM placed JOIN overall USING (store_number) GROUP BY store_number, cycle, position"""
