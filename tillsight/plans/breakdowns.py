"""Jobs for department and product breakdowns, shares and leader boards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import breakdowns
from tillsight.operators.slicing import PEAK, SliceSpec, slice_lines
from tillsight.plans.common import CLASSED_LINES_SQL, sale_lines, written
from tillsight.session import fresh_work_dir, write_and_read


def saturday_peak_drilldown(
    spark: SparkSession, tables_dir: str, spec: SliceSpec = PEAK, out_dir: str | None = None
) -> DataFrame:
    """Departments of the peak window with their share of all sales.

    What sold in the window is written beside it, under ``out_dir`` (a new folder under the shared
    work root when omitted): tables ``peak_product_summary`` and ``peak_leading_departments``. Both
    come from the window's lines, which are set apart once."""
    sales = sale_lines(spark, tables_dir)
    peak = write_and_read(slice_lines(sales, spec), "peak-lines")
    out_dir = out_dir or fresh_work_dir(spark, "peak")
    written(spark, breakdowns.sliced_product_summary(peak, spec), out_dir, "peak_product_summary")
    written(spark, breakdowns.leading_departments(peak, spec, 4), out_dir, "peak_leading_departments")
    return breakdowns.peak_department_shares(sales, spec)


def peak_product_summary(spark: SparkSession, tables_dir: str, spec: SliceSpec = PEAK) -> DataFrame:
    """What sold in the peak window, per department and product."""
    return breakdowns.sliced_product_summary(sale_lines(spark, tables_dir), spec)


def peak_leading_departments(spark: SparkSession, tables_dir: str, spec: SliceSpec = PEAK, k: int = 4) -> DataFrame:
    """The departments that lead the peak window by sales, with their standing by bills."""
    return breakdowns.leading_departments(sale_lines(spark, tables_dir), spec, k)


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product code with its usual label and department."""
    return breakdowns.product_catalog(sale_lines(spark, tables_dir))


def weekday_department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.ranked_department_report(sale_lines(spark, tables_dir), "day_name")


def weekday_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.product_summary(sale_lines(spark, tables_dir), ("day_name",))


def store_department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.ranked_department_report(sale_lines(spark, tables_dir), "store_number")


def store_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.product_summary(sale_lines(spark, tables_dir), ("store_number",))


def department_summary(
    spark: SparkSession,
    tables_dir: str,
    stores: Iterable[int] | None = None,
    weekdays: Iterable[str] | None = None,
    first_hour: int | None = None,
    end_hour: int | None = None,
) -> DataFrame:
    """Sales and bills per department of any slice (default: all sale lines)."""
    spec = SliceSpec.of(stores, weekdays, first_hour, end_hour)
    return breakdowns.sliced_department_summary(sale_lines(spark, tables_dir), spec)


def product_summary(
    spark: SparkSession,
    tables_dir: str,
    stores: Iterable[int] | None = None,
    weekdays: Iterable[str] | None = None,
    first_hour: int | None = None,
    end_hour: int | None = None,
) -> DataFrame:
    spec = SliceSpec.of(stores, weekdays, first_hour, end_hour)
    return breakdowns.sliced_product_summary(sale_lines(spark, tables_dir), spec)


def sales_share(spark: SparkSession, tables_dir: str, spec: SliceSpec = PEAK) -> DataFrame:
    return breakdowns.sales_share(sale_lines(spark, tables_dir), spec)


def store_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.store_share(sale_lines(spark, tables_dir))


def department_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.department_sales_share(sale_lines(spark, tables_dir))


def top_departments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return breakdowns.top_departments(sale_lines(spark, tables_dir), k)


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return breakdowns.top_products(sale_lines(spark, tables_dir), k)


def compare_top_sets(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return breakdowns.compare_top_sets(sale_lines(spark, tables_dir), k=k)


def description_search(spark: SparkSession, tables_dir: str, pattern: str = "chips") -> DataFrame:
    return breakdowns.description_search(sale_lines(spark, tables_dir), pattern)


def _sql(body: str) -> str:
    return CLASSED_LINES_SQL + body


# Reference SQL (DuckDB): departments of the store 2222 Saturday 16-19 peak with their
# share of all sales.
SATURDAY_PEAK_DRILLDOWN_SQL = _sql("""
SELECT department, CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT order_id) AS unique_bills,
       CAST(sum(amount) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM sales) AS share
FROM sales
WHERE store_number = 2222 AND day_name = 'Saturday' AND hour_of_day >= 16 AND hour_of_day < 19
GROUP BY department
""")

# Reference SQL (DuckDB): departments per weekday with their sales rank in the day.
WEEKDAY_DEPARTMENT_REPORT_SQL = _sql("""
SELECT day_name, department, CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT order_id) AS unique_bills,
       CAST(rank() OVER (PARTITION BY day_name ORDER BY sum(amount) DESC) AS INTEGER) AS sales_rank
FROM sales GROUP BY day_name, department
""")

# Reference SQL (DuckDB): line counts and sales per weekday, department and description.
WEEKDAY_PRODUCT_REPORT_SQL = _sql("""
SELECT day_name, department, description, count(description) AS line_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales
FROM sales GROUP BY day_name, department, description
""")

# Reference SQL (DuckDB): departments per store with their sales rank in the store.
STORE_DEPARTMENT_REPORT_SQL = _sql("""
SELECT store_number, department, CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT order_id) AS unique_bills,
       CAST(rank() OVER (PARTITION BY store_number ORDER BY sum(amount) DESC) AS INTEGER) AS sales_rank
FROM sales GROUP BY store_number, department
""")

# Reference SQL (DuckDB): line counts and sales per store, department and description.
STORE_PRODUCT_REPORT_SQL = _sql("""
SELECT store_number, department, description, count(description) AS line_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales
FROM sales GROUP BY store_number, department, description
""")

# Reference SQL (DuckDB): sales and bills per department of all sale lines.
DEPARTMENT_SUMMARY_SQL = _sql("""
SELECT department, CAST(sum(amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS unique_bills
FROM sales GROUP BY department
""")

# Reference SQL (DuckDB): line counts and sales per department and description.
PRODUCT_SUMMARY_SQL = _sql("""
SELECT department, description, count(description) AS line_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS sales
FROM sales GROUP BY department, description
""")

# Reference SQL (DuckDB): the peak window's share of all sales.
SALES_SHARE_SQL = _sql("""
SELECT CAST(coalesce(sum(amount) FILTER (WHERE store_number = 2222 AND day_name = 'Saturday'
                 AND hour_of_day >= 16 AND hour_of_day < 19), 0) AS DECIMAL(28,2)) AS slice_sales,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN coalesce(sum(amount), 0) <> 0 THEN
         CAST(coalesce(sum(amount) FILTER (WHERE store_number = 2222 AND day_name = 'Saturday'
              AND hour_of_day >= 16 AND hour_of_day < 19), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE)
       END AS share
FROM sales
""")

# Reference SQL (DuckDB): each store's share of sale lines and of distinct bills.
STORE_SHARE_SQL = _sql("""
SELECT store_number, count(*) AS lines,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM sales) AS line_share,
       count(DISTINCT order_id) AS bills,
       CAST(count(DISTINCT order_id) AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM sales) AS bill_share
FROM sales GROUP BY store_number
""")

# Reference SQL (DuckDB): each department's share of its store's and of all sales.
DEPARTMENT_SALES_SHARE_SQL = _sql("""
, d AS (SELECT store_number, department, sum(amount) AS sales FROM sales GROUP BY ALL)
SELECT store_number, department, CAST(sales AS DECIMAL(28,2)) AS sales,
       CAST(sales AS DOUBLE) / CAST(sum(sales) OVER (PARTITION BY store_number) AS DOUBLE) AS store_share,
       CAST(sales AS DOUBLE) / CAST((SELECT sum(amount) FROM sales) AS DOUBLE) AS total_share,
       CAST(rank() OVER (PARTITION BY store_number ORDER BY sales DESC) AS INTEGER) AS sales_rank
FROM d
""")

# Reference SQL (DuckDB): the four leading departments per store and weekday.
TOP_DEPARTMENTS_SQL = _sql("""
, d AS (
  SELECT store_number, day_name, department, sum(amount) AS sales, count(DISTINCT order_id) AS unique_bills
  FROM sales WHERE store_number IS NOT NULL AND day_name IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_number, day_name ORDER BY sales DESC, department) AS rk FROM d
)
SELECT store_number, day_name, CAST(rk AS INTEGER) AS rank, department,
       CAST(sales AS DECIMAL(28,2)) AS sales, unique_bills
FROM r WHERE rk <= 4
""")

# Reference SQL (DuckDB): the ten most bought products per store and weekday.
TOP_PRODUCTS_SQL = _sql("""
, d AS (
  SELECT store_number, day_name, department, description, count(description) AS line_count,
         sum(amount) AS sales
  FROM sales WHERE store_number IS NOT NULL AND day_name IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_number, day_name
      ORDER BY line_count DESC, department NULLS LAST, description NULLS LAST) AS rk FROM d
)
SELECT store_number, day_name, CAST(rk AS INTEGER) AS rank, department, description, line_count,
       CAST(sales AS DECIMAL(28,2)) AS sales
FROM r WHERE rk <= 10
""")

# Reference SQL (DuckDB): whether the peak's four leading departments lead on Friday and Sunday.
COMPARE_TOP_SETS_SQL = _sql("""
, tagged AS (
  SELECT 'peak' AS slice, department, amount FROM sales
  WHERE store_number = 2222 AND day_name = 'Saturday' AND hour_of_day >= 16 AND hour_of_day < 19
  UNION ALL SELECT 'friday', department, amount FROM sales WHERE day_name = 'Friday'
  UNION ALL SELECT 'sunday', department, amount FROM sales WHERE day_name = 'Sunday'
), d AS (SELECT slice, department, sum(amount) AS sales FROM tagged GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY slice ORDER BY sales DESC, department) AS rk FROM d),
t AS (SELECT * FROM r WHERE rk <= 4)
SELECT department,
       CAST(max(rk) FILTER (WHERE slice = 'peak') AS INTEGER) AS peak_rank,
       CAST(max(rk) FILTER (WHERE slice = 'friday') AS INTEGER) AS friday_rank,
       CAST(max(rk) FILTER (WHERE slice = 'sunday') AS INTEGER) AS sunday_rank,
       CASE WHEN count(DISTINCT slice) = 3 THEN 'all' ELSE 'some' END AS status
FROM t GROUP BY department
""")

# Reference SQL (DuckDB): sale lines whose description contains 'chips' in any case.
DESCRIPTION_SEARCH_SQL = _sql("""
SELECT store_number, description, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(28,2)) AS sales,
       count(DISTINCT order_id) AS unique_bills
FROM sales WHERE regexp_matches(description, 'chips', 'i') GROUP BY store_number, description
""")

_PEAK_SQL = CLASSED_LINES_SQL + """
, peak AS (
  SELECT * FROM sales WHERE store_number = 2222 AND day_name = 'Saturday' AND hour_of_day >= 16 AND hour_of_day < 19
)"""

PEAK_PRODUCT_SUMMARY_SQL = _PEAK_SQL + """
SELECT department, description, count(description) AS line_count, CAST(sum(amount) AS DECIMAL(28,2)) AS sales
FROM peak GROUP BY department, description"""

PEAK_LEADING_DEPARTMENTS_SQL = _PEAK_SQL + """
, departments AS (
  SELECT department, CAST(sum(amount) AS DECIMAL(28,2)) AS sales, count(DISTINCT order_id) AS unique_bills
  FROM peak GROUP BY department
)
SELECT row_number() OVER (ORDER BY sales DESC, department) AS rank, department, sales, unique_bills,
       rank() OVER (ORDER BY unique_bills DESC) AS bills_rank
FROM departments ORDER BY sales DESC, department LIMIT 4"""

PRODUCT_CATALOG_SQL = CLASSED_LINES_SQL + """
, products AS (SELECT * FROM sales WHERE upc <> ''),
labels AS (
  SELECT upc, description, row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, description) AS place
  FROM products WHERE description IS NOT NULL GROUP BY upc, description
), departments AS (
  SELECT upc, department, row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, department) AS place
  FROM products GROUP BY upc, department
), totals AS (
  SELECT upc, count(DISTINCT description) AS spellings, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(28,2)) AS sales
  FROM products GROUP BY upc
)
SELECT t.upc, l.description, t.spellings, d.department, t.line_count, t.sales
FROM totals t LEFT JOIN labels l ON t.upc = l.upc AND l.place = 1 JOIN departments d ON t.upc = d.upc AND d.place = 1"""
