"""Jobs on the tills: when they were in use, and when they lost the most."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import tills
from tillsight.plans.common import CLASSED_LINES_SQL, classed_lines, history_lines


def till_shifts(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Stretches in which each till was in use during the weekend."""
    return tills.till_shifts(classed_lines(spark, tables_dir), gap_minutes)


def till_error_periods(
    spark: SparkSession, tables_dir: str, allowed_rate: Decimal = Decimal("0.01"), classed: DataFrame | None = None
) -> DataFrame:
    """The period of the receipt history in which each till lost the most to returns and voids."""
    return tills.till_error_periods(history_lines(spark, tables_dir, classed), allowed_rate)


# Reference SQL (DuckDB): a till's lines in order; a pause of over 30 minutes begins a shift.
TILL_SHIFTS_SQL = CLASSED_LINES_SQL + """
, known AS (
  SELECT * FROM lines WHERE store_number IS NOT NULL AND register IS NOT NULL AND order_time IS NOT NULL
), marked AS (
  SELECT *, coalesce(order_time - lag(order_time) OVER till > INTERVAL 30 MINUTE, true) AS starts
  FROM known WINDOW till AS (PARTITION BY store_number, register ORDER BY order_time)
), numbered AS (
  SELECT *, count_if(starts) OVER (PARTITION BY store_number, register ORDER BY order_time) AS shift FROM marked
)
SELECT store_number, register, min(order_time) AS opened, max(order_time) AS closed,
       count(DISTINCT order_id) AS unique_bills,
       CAST(coalesce(sum(amount) FILTER (line_class = 'sale'), 0) AS DECIMAL(28,2)) AS sales
FROM numbered GROUP BY store_number, register, shift"""

# Reference SQL (DuckDB): all periods of each till between two days with lines.
TILL_ERROR_PERIODS_SQL = CLASSED_LINES_SQL.replace("FROM receipt_lines", "FROM receipt_history") + """
, days AS (
  SELECT store_number, register, CAST(order_time AS DATE) AS day,
         coalesce(sum(amount) FILTER (line_class = 'sale'), 0) AS sales,
         coalesce(sum(-amount) FILTER (line_class = 'deduction'), 0) AS deduction
  FROM lines JOIN (SELECT DISTINCT store_number, register FROM sales) USING (store_number, register)
  WHERE order_time IS NOT NULL AND line_class IN ('sale', 'deduction') GROUP BY ALL
), periods AS (
  SELECT store_number, register, a.day AS first_date, b.day AS last_date, sum(c.sales) AS sales, sum(c.deduction) AS deduction
  FROM days a JOIN days b USING (store_number, register) JOIN days c USING (store_number, register)
  WHERE a.day <= b.day AND c.day BETWEEN a.day AND b.day GROUP BY ALL
), rated AS (SELECT *, CAST(deduction - 0.01 * sales AS DECIMAL(30,4)) AS excess FROM periods)
SELECT store_number, register, first_date, last_date, CAST(sales AS DECIMAL(28,2)) AS sales,
       CAST(deduction AS DECIMAL(28,2)) AS deduction, excess
FROM rated WHERE excess > 0
QUALIFY row_number() OVER (PARTITION BY store_number, register ORDER BY excess DESC, last_date - first_date, first_date) = 1"""
