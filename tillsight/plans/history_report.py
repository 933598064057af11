"""All analyses of the many-store receipt history and its returns in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import baskets, daily_sales, registers, returns, tills, trends
from tillsight.plans.common import history_lines, write_reports
from tillsight.session import fresh_work_dir, write_and_read

REPORTS = (
    trends.weekly_store_trend,
    daily_sales.sales_cycle_index,
    daily_sales.daily_sales_forecast,
    baskets.monthly_rule_stability,
    baskets.monthly_store_rules,
    registers.cashier_error_rate,
    tills.till_error_periods,
    returns.return_lag,
)


def full_history_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report as a table named like it under ``out_dir`` (a new folder under the shared work
    root when omitted), replacing what an earlier run wrote; return (output_name, row_count).

    The history's lines are typed and classed once, into a table that all reports read."""
    classed = write_and_read(history_lines(spark, tables_dir), "classed-history")
    reports = ((job.__name__, job(spark, tables_dir, classed=classed)) for job in REPORTS)
    return write_reports(spark, reports, out_dir or fresh_work_dir(spark, "history_report"))
