"""Jobs on returned goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import missing_text
from tillsight.operators import cleaning, returns
from tillsight.plans.common import CLASSED_LINES_SQL, history_lines
from tillsight.sources import tables


def classed_slips(slips: DataFrame) -> DataFrame:
    """Typed and classed lines of return slips, with the bill number of the sale they name."""
    return cleaning.clean_lines(slips).withColumn("sale_order_id", missing_text(F.col("sale_order_id")))


def return_lag(spark: SparkSession, tables_dir: str, classed: DataFrame | None = None) -> DataFrame:
    """Days between each return and the sale it most likely undoes."""
    return returns.return_lags(history_lines(spark, tables_dir, classed), classed_slips(tables.read_return_slips(spark, tables_dir)))


def _classed_sql(table: str) -> str:
    return "(" + CLASSED_LINES_SQL.replace("FROM receipt_lines", f"FROM {table}") + "SELECT * FROM lines)"


# Reference SQL (DuckDB): every return beside all sales that it may undo, of which the latest counts.
RETURN_LAG_SQL = f"""
WITH history AS {_classed_sql("receipt_history")}, slips AS {_classed_sql("return_slips")},
named AS (SELECT DISTINCT line_id, NULLIF(sale_order_id, 'NA') AS sale_order_id FROM return_slips),
returned AS (
  SELECT DISTINCT 'receipt_history' AS source, line_id, store_number, upc, order_time, NULL AS sale_order_id
  FROM history WHERE amount < 0
  UNION ALL
  SELECT DISTINCT 'return_slips', line_id, store_number, upc, order_time, sale_order_id
  FROM slips JOIN named USING (line_id) WHERE amount < 0
), matched AS (
  SELECT r.source, r.line_id, r.store_number, r.upc, coalesce(r.sale_order_id <> '', false) AS by_bill,
         r.order_time AS return_time, max(s.order_time) AS sale_time
  FROM returned r LEFT JOIN history s
    ON s.line_class = 'sale' AND s.upc = r.upc AND s.upc <> '' AND s.store_number = r.store_number
   AND s.order_time <= r.order_time AND (coalesce(r.sale_order_id, '') = '' OR s.order_id = r.sale_order_id)
  GROUP BY ALL
)
SELECT *, CAST(date_diff('day', CAST(sale_time AS DATE), CAST(return_time AS DATE)) AS INTEGER) AS lag_days FROM matched"""
