"""Jobs for register performance and the register regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, regression, registers
from tillsight.plans.common import CLASSED_LINES_SQL, classed_lines, history_lines, raw_lines, sale_lines, written


def register_performance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registers with sales and deductions, ranked by deductions over sales."""
    perf = registers.register_performance(classed_lines(spark, tables_dir)).select(
        "register", "amount", "deduction", "error_rate", "rank"
    )
    return written(spark, perf, out_dir, "register_performance")


def sort_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registers.register_performance(classed_lines(spark, tables_dir)).select(
        "rank", "register", "amount", "deduction", "error_rate"
    )


def top_registers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return registers.top_registers(classed_lines(spark, tables_dir), k).select(
        "rank", "register", "amount", "deduction", "error_rate"
    )


def store_register_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ("store_number", "register")
    return registers.register_performance(classed_lines(spark, tables_dir), keys).select(
        *keys, "amount", "deduction", "error_rate", "rank"
    )


def return_only_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registers.return_only_registers(classed_lines(spark, tables_dir))


def register_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registers.register_sales(sale_lines(spark, tables_dir))


def register_deductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registers.register_deductions(cleaning.deduction_lines(raw_lines(spark, tables_dir)))


def department_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deductions over sales per store and department."""
    return registers.error_rates(classed_lines(spark, tables_dir), ("store_number", "department")).withColumnRenamed(
        "amount", "sales"
    )


def register_hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deductions over sales per till and hour of day, weekdays pooled."""
    return registers.error_rates(classed_lines(spark, tables_dir), ("store_number", "register", "hour_of_day"))


def cashier_error_rate(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    """Deductions over sales per till and cashier of the receipt history."""
    return registers.cashier_error_rates(history_lines(spark, tables_dir, classed))


def register_regression(
    spark: SparkSession, tables_dir: str, y: str = "register", x: str = "sales", keys=("register",)
) -> DataFrame:
    """Least squares of ``y`` on ``x`` over per-register totals, with inference."""
    return regression.register_regression(sale_lines(spark, tables_dir), y=y, x=x, keys=keys)


def _sql(body: str) -> str:
    return CLASSED_LINES_SQL + body


def _error_rate_sql(keys: str, sales: str = "amount") -> str:
    """Reference SQL of error rates per ``keys``."""
    return _sql(f"""
, totals AS (
  SELECT {keys},
         CAST(coalesce(sum(amount) FILTER (WHERE line_class = 'sale'), 0) AS DECIMAL(28,2)) AS s,
         CAST(coalesce(sum(-amount) FILTER (WHERE line_class = 'deduction'), 0) AS DECIMAL(28,2)) AS deduction
  FROM lines WHERE line_class IN ('sale', 'deduction') GROUP BY {keys}
)
SELECT {keys}, s AS {sales}, deduction, CASE WHEN s <> 0 THEN CAST(deduction AS DOUBLE) / CAST(s AS DOUBLE) END AS error_rate
FROM totals""")


DEPARTMENT_ERROR_RATE_SQL = _error_rate_sql("store_number, department", "sales")
REGISTER_HOURLY_ERROR_RATE_SQL = _error_rate_sql("store_number, register, hour_of_day")

_REGISTER_TOTALS = """
, totals AS (
  SELECT register,
         CAST(sum(amount) FILTER (WHERE line_class = 'sale') AS DECIMAL(28,2)) AS amount,
         CAST(sum(-amount) FILTER (WHERE line_class = 'deduction') AS DECIMAL(28,2)) AS deduction,
         count(*) FILTER (WHERE line_class = 'sale') AS sale_lines,
         count(*) FILTER (WHERE line_class = 'deduction') AS deduction_lines
  FROM lines WHERE line_class IN ('sale', 'deduction') GROUP BY register
), perf AS (
  SELECT register, amount, deduction,
         CASE WHEN amount <> 0 THEN CAST(deduction AS DOUBLE) / CAST(amount AS DOUBLE) END AS error_rate
  FROM totals WHERE sale_lines > 0 AND deduction_lines > 0
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY error_rate DESC NULLS LAST, register ASC NULLS LAST) AS INTEGER) AS rank
  FROM perf
)
"""

# Reference SQL (DuckDB): registers with sales and deductions ranked by error rate.
REGISTER_PERFORMANCE_SQL = _sql(_REGISTER_TOTALS + "SELECT register, amount, deduction, error_rate, rank FROM ranked")

# Reference SQL (DuckDB): the full register ranking.
SORT_REGISTERS_SQL = _sql(_REGISTER_TOTALS + "SELECT rank, register, amount, deduction, error_rate FROM ranked")

# Reference SQL (DuckDB): the five worst registers.
TOP_REGISTERS_SQL = _sql(
    _REGISTER_TOTALS + "SELECT rank, register, amount, deduction, error_rate FROM ranked WHERE rank <= 5"
)

# Reference SQL (DuckDB): register performance keeping stores apart.
STORE_REGISTER_PERFORMANCE_SQL = _sql("""
, totals AS (
  SELECT store_number, register,
         CAST(sum(amount) FILTER (WHERE line_class = 'sale') AS DECIMAL(28,2)) AS amount,
         CAST(sum(-amount) FILTER (WHERE line_class = 'deduction') AS DECIMAL(28,2)) AS deduction,
         count(*) FILTER (WHERE line_class = 'sale') AS sale_lines,
         count(*) FILTER (WHERE line_class = 'deduction') AS deduction_lines
  FROM lines WHERE line_class IN ('sale', 'deduction') GROUP BY store_number, register
), perf AS (
  SELECT store_number, register, amount, deduction,
         CASE WHEN amount <> 0 THEN CAST(deduction AS DOUBLE) / CAST(amount AS DOUBLE) END AS error_rate
  FROM totals WHERE sale_lines > 0 AND deduction_lines > 0
)
SELECT *, CAST(row_number() OVER (ORDER BY error_rate DESC NULLS LAST, store_number ASC NULLS LAST,
                                  register ASC NULLS LAST) AS INTEGER) AS rank
FROM perf
""")

# Reference SQL (DuckDB): registers with deductions and no sales.
RETURN_ONLY_REGISTERS_SQL = _sql("""
SELECT register, CAST(sum(-amount) FILTER (WHERE line_class = 'deduction') AS DECIMAL(28,2)) AS deduction,
       count(*) FILTER (WHERE line_class = 'deduction') AS deduction_lines
FROM lines WHERE line_class IN ('sale', 'deduction') GROUP BY register
HAVING count(*) FILTER (WHERE line_class = 'sale') = 0
""")

# Reference SQL (DuckDB): sale amount and lines per register number.
REGISTER_SALES_SQL = _sql("""
SELECT register, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines FROM sales GROUP BY register
""")

# Reference SQL (DuckDB): deductions, lines and zero lines per register number.
REGISTER_DEDUCTIONS_SQL = _sql("""
SELECT register, CAST(sum(-amount) AS DECIMAL(28,2)) AS deduction, count(*) AS lines,
       count(*) FILTER (WHERE amount = 0) AS zero_lines
FROM lines WHERE line_class = 'deduction' GROUP BY register
""")
