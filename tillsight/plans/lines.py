"""Jobs over the lines themselves: cleaning, ingestion of raw files, de-duplication,
quarantine, quality counts, profiles and slices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import breakdowns, cleaning, profiling
from tillsight.operators.slicing import SliceSpec, slice_lines
from tillsight.plans.common import CLASSED_LINES_SQL, classed_lines, raw_lines, sale_lines, written
from tillsight.sources import receipt_files, tables

INGEST_COLUMNS = ("file_id", "line_no") + cleaning.CLASSED_COLUMNS + ("till_version",)


def clean_receipt_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, tz: str | None = None
) -> DataFrame:
    """Every raw line typed, derived and classed (repeats stay).

    With ``out_dir`` the sale, deduction and excluded lines are written as tables, the
    rejected raw lines go to a quarantine table, and the classed lines are returned as
    read back from those tables. Calendar parts are in UTC, or in zone ``tz``.
    """
    raw = raw_lines(spark, tables_dir)
    classed = cleaning.clean_lines(raw, keep_extra=True, tz=tz)
    if out_dir is None:
        return classed.select(*cleaning.CLASSED_COLUMNS)
    paths = cleaning.write_line_classes(classed, raw, out_dir)
    return spark.read.parquet(paths["all"]).select(*cleaning.CLASSED_COLUMNS)


def scan_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw receipt files as text rows bound to each file's header names."""
    return receipt_files.scan_tsv(tables.read_receipt_files(spark, tables_dir))


def ingest_files(files: DataFrame) -> DataFrame:
    """Parse, type and class receipt-file rows as the line table's rows are."""
    text = receipt_files.scan_tsv(files)
    classed = cleaning.clean_lines(text, keep_extra=True)
    return classed.select(*INGEST_COLUMNS)


def ingest_receipt_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed and classed data lines of the raw receipt files, with file and line number.

    With ``out_dir`` the four line classes are written as tables, as for the line table.
    """
    files = tables.read_receipt_files(spark, tables_dir)
    if out_dir is None:
        return ingest_files(files)
    text = receipt_files.scan_tsv(files)
    classed = cleaning.clean_lines(text, keep_extra=True)
    paths = cleaning.write_line_classes(classed, text, out_dir)
    return spark.read.parquet(paths["all"]).select(*INGEST_COLUMNS)


def dedupe_receipt_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One raw row per line identity, unchanged."""
    deduped = cleaning.dedupe_by_line_id(raw_lines(spark, tables_dir)).select(*tables.RAW_LINE_COLUMNS)
    return written(spark, deduped, out_dir, "deduped_lines")


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows that cannot be classed, with the reason, for fixing and replay."""
    raw = raw_lines(spark, tables_dir)
    return written(spark, cleaning.quarantine(raw, tables.RAW_LINE_COLUMNS), out_dir, "quarantine")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.data_quality_report(raw_lines(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_columns(classed_lines(spark, tables_dir))


def slice_sale_lines(
    spark: SparkSession,
    tables_dir: str,
    stores: Iterable[int] | None = None,
    weekdays: Iterable[str] | None = None,
    first_hour: int | None = None,
    end_hour: int | None = None,
    departments: Iterable[int] | None = None,
) -> DataFrame:
    """Typed sale lines of one slice, each chosen by its own columns."""
    spec = SliceSpec.of(stores, weekdays, first_hour, end_hour, departments)
    return slice_lines(sale_lines(spark, tables_dir), spec)


def filled_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose missing description was filled from the register label."""
    raw = raw_lines(spark, tables_dir).withColumn(
        "raw_description_missing", cleaning.description_missing(F.col("description"))
    )
    classed = cleaning.clean_lines(raw, keep_extra=True)
    filled = classed.filter((F.col("line_class") == cleaning.SALE) & F.col("raw_description_missing"))
    return breakdowns.filled_descriptions(filled)


def money_transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.money_transfer_summary(cleaning.excluded_lines(raw_lines(spark, tables_dir)))


def _sql(body: str) -> str:
    return CLASSED_LINES_SQL + body


# Reference SQL (DuckDB): every raw line typed, derived and classed.
CLEAN_RECEIPT_LINES_SQL = _sql("SELECT * FROM lines")

# Reference SQL (DuckDB): one raw row per line identity.
DEDUPE_RECEIPT_LINES_SQL = "SELECT DISTINCT ON (line_id) * FROM receipt_lines"

# Reference SQL (DuckDB): rejected raw lines with the reason.
QUARANTINE_REJECTED_LINES_SQL = """
SELECT *, CASE WHEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) IS NULL THEN 'bad_amount'
               ELSE 'bad_department' END AS reason
FROM receipt_lines
WHERE TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) IS NULL
   OR (TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) > 0
       AND NOT coalesce(TRY_CAST(trim(department, ' ') AS DECIMAL(38,18)) = floor(TRY_CAST(trim(department, ' ') AS DECIMAL(38,18)))
                        AND TRY_CAST(trim(department, ' ') AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647, false))
"""

# Reference SQL (DuckDB): counts and shares of what cleaning sets apart.
DATA_QUALITY_REPORT_SQL = _sql("""
, flagged AS (
  SELECT l.line_class, l.amount, l.line_id FROM lines l
), counts AS (
  SELECT count(*) AS total_lines,
         count(*) FILTER (WHERE line_class = 'sale') AS sale_lines,
         count(*) FILTER (WHERE line_class = 'deduction') AS deduction_lines,
         count(*) FILTER (WHERE line_class = 'excluded') AS excluded_lines,
         count(*) FILTER (WHERE line_class = 'rejected') AS rejected_lines,
         count(*) FILTER (WHERE line_class = 'deduction' AND amount = 0) AS zero_lines,
         count(DISTINCT line_id) AS distinct_ids
  FROM flagged
), filled AS (
  SELECT count(*) AS filled_description_lines FROM classed
  WHERE line_class = 'sale' AND (description IS NULL OR description = 'NULL')
)
SELECT total_lines, sale_lines, deduction_lines, excluded_lines, rejected_lines, zero_lines,
       filled_description_lines, total_lines - distinct_ids AS repeated_lines,
       CAST(deduction_lines AS DOUBLE) / total_lines AS deduction_share,
       CAST(excluded_lines AS DOUBLE) / total_lines AS excluded_share,
       CAST(rejected_lines AS DOUBLE) / total_lines AS rejected_share,
       CAST(filled_description_lines AS DOUBLE) / total_lines AS filled_description_share,
       CAST(total_lines - distinct_ids AS DOUBLE) / total_lines AS repeated_share
FROM counts, filled
""")

# Reference SQL (DuckDB): money-transfer lines per store and description.
MONEY_TRANSFER_SUMMARY_SQL = _sql("""
SELECT store_number, description, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(max(amount) AS DECIMAL(18,2)) AS max_amount
FROM lines WHERE line_class = 'excluded' GROUP BY store_number, description
""")

# Reference SQL (DuckDB): products whose description was filled from the label.
FILLED_DESCRIPTIONS_SQL = _sql("""
SELECT department, upc, name, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS sales
FROM classed WHERE line_class = 'sale' AND (description IS NULL OR description = 'NULL')
GROUP BY department, upc, name
""")

# Reference SQL (DuckDB): with no slice condition, every sale line.
SLICE_SALE_LINES_SQL = _sql("""
SELECT line_id, order_id, order_time, store_number, department, register, upc, name, description, amount,
       day_name, hour_of_day, date_label FROM sales
""")

# Reference SQL (DuckDB): the column profile of all lines and of deduction lines.
PROFILE_COLUMNS_SQL = _sql("""
, sub AS (
  SELECT 'all' AS subset, * FROM lines
  UNION ALL SELECT 'deduction', * FROM lines WHERE line_class = 'deduction'
), long AS (
  SELECT subset, c.column_name, c.data_type, c.v, c.is_null FROM sub,
  LATERAL (VALUES
    ('line_id', 'text', NULL::DOUBLE, line_id IS NULL),
    ('order_id', 'text', NULL::DOUBLE, order_id IS NULL),
    ('order_time', 'timestamp', epoch_us(order_time) / 1e6, order_time IS NULL),
    ('store_number', 'number', CAST(store_number AS DOUBLE), store_number IS NULL),
    ('department', 'number', CAST(department AS DOUBLE), department IS NULL),
    ('register', 'number', CAST(register AS DOUBLE), register IS NULL),
    ('upc', 'text', NULL::DOUBLE, upc IS NULL),
    ('name', 'text', NULL::DOUBLE, name IS NULL),
    ('description', 'text', NULL::DOUBLE, description IS NULL),
    ('amount', 'number', CAST(amount AS DOUBLE), amount IS NULL),
    ('day_name', 'text', NULL::DOUBLE, day_name IS NULL),
    ('hour_of_day', 'number', CAST(hour_of_day AS DOUBLE), hour_of_day IS NULL),
    ('date_label', 'text', NULL::DOUBLE, date_label IS NULL)
  ) AS c(column_name, data_type, v, is_null)
)
SELECT subset, column_name, data_type, count(*) AS n, count(*) FILTER (WHERE is_null) AS n_missing,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY subset, column_name, data_type
""")
