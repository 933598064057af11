"""The whole weekend analysis in one run: raw lines in, every report table out.

Each report is written as a table named like the report under the output folder,
replacing what an earlier run wrote there, together with the four line-class tables.
The result lists each written report with its row count, counted from the written
table, so the listing always describes what is on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import breakdowns, cleaning, profiling, registers, regression, smoothing, trends
from tillsight.operators.slicing import PEAK, SliceSpec
from tillsight.plans import baskets as basket_plans
from tillsight.plans import lines
from tillsight.plans.common import raw_lines, write_reports
from tillsight.session import fresh_work_dir, write_and_read


def weekend_reports(spark: SparkSession, tables_dir: str, out_dir: str, classed: DataFrame, peak: SliceSpec = PEAK,
                    min_support: float = 0.001, min_confidence: float = 0.05) -> dict[str, DataFrame]:
    """The reports of one run, each as a lazy DataFrame over ``classed``, the run's
    written line-class table, so the raw lines are parsed once for all reports.

    What several reports sum up alike is written once as a small table, which they read instead of the lines."""
    all_lines = classed.select(*cleaning.CLASSED_COLUMNS)
    sales = cleaning.lines_of_class(classed, cleaning.SALE).select(*cleaning.TYPED_COLUMNS)
    trend = write_and_read(trends.hourly_trend(sales), "hourly_trend")
    products = write_and_read(breakdowns.product_summary(sales, ("store_number", "day_name")), "product_totals")
    tills = write_and_read(registers.class_amounts(all_lines), "till_amounts")
    return {
        "clean_receipt_lines": all_lines,
        # Counting repeats and filled descriptions needs the raw lines themselves.
        "data_quality_report": lines.data_quality_report(spark, tables_dir),
        "profile_columns": profiling.profile_columns(all_lines),
        "store_hourly_trend": trend,
        "smoothed_trend": smoothing.smoothed_trend(trends.hourly_series(trend)),
        "saturday_peak_drilldown": breakdowns.peak_department_shares(sales, peak),
        "sales_share": breakdowns.sales_share(sales, peak),
        "weekday_department_report": breakdowns.ranked_department_report(sales, "day_name"),
        "weekday_product_report": breakdowns.combined_product_summary(products, ("day_name",)),
        "store_department_report": breakdowns.ranked_department_report(sales, "store_number"),
        "store_product_report": breakdowns.combined_product_summary(products, ("store_number",)),
        "register_performance": registers.register_performance(tills).select(
            "register", "amount", "deduction", "error_rate", "rank"
        ),
        "register_regression": regression.register_regression(cleaning.lines_of_class(tills, cleaning.SALE)),
        "market_basket_rules": basket_plans.rules_through_export(
            spark, sales, f"{out_dir}/basket_csv", min_support, min_confidence
        ),
    }


def full_weekend_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, peak: SliceSpec = PEAK,
                        min_support: float = 0.001, min_confidence: float = 0.05) -> DataFrame:
    """Write the line-class tables and every report; return (output_name, row_count).

    The raw lines are parsed and classed once, into the line-class tables; the reports
    read those tables, each taking only the columns and classes it needs."""
    out_dir = out_dir or fresh_work_dir(spark, "weekend_report")
    raw = raw_lines(spark, tables_dir)
    paths = cleaning.write_line_classes(cleaning.clean_lines(raw, keep_extra=True), raw, f"{out_dir}/line_classes")
    classed = spark.read.parquet(paths["all"])
    reports = weekend_reports(spark, tables_dir, out_dir, classed, peak, min_support, min_confidence)
    return write_reports(spark, reports.items(), out_dir)
