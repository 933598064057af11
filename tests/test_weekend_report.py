"""The one-run weekend report writes the same tables the single jobs return."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import normalized
from tillsight.operators import breakdowns as breakdown_operators
from tillsight.operators import cleaning, regression
from tillsight.operators import registers as register_operators
from tillsight.plans import baskets, breakdowns, lines, registers, trends, weekend_report
from tillsight.sources.tables import RAW_LINE_COLUMNS

SINGLE_JOBS = {
    "clean_receipt_lines": lines.clean_receipt_lines,
    "data_quality_report": lines.data_quality_report,
    "profile_columns": lines.profile_columns,
    "store_hourly_trend": trends.store_hourly_trend,
    "smoothed_trend": trends.smoothed_trend,
    "saturday_peak_drilldown": breakdowns.saturday_peak_drilldown,
    "sales_share": breakdowns.sales_share,
    "weekday_department_report": breakdowns.weekday_department_report,
    "weekday_product_report": breakdowns.weekday_product_report,
    "store_department_report": breakdowns.store_department_report,
    "store_product_report": breakdowns.store_product_report,
    "register_performance": registers.register_performance,
    "register_regression": registers.register_regression,
    "market_basket_rules": baskets.market_basket_rules,
}


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_report_tables_equal_the_single_jobs(spark, request, table_set):
    tables_dir = request.getfixturevalue(table_set)
    out_dir = os.path.join(tempfile.mkdtemp(prefix="tillsight-test-weekend-"), "report")
    listing = {r.output_name: r.row_count for r in weekend_report.full_weekend_report(spark, tables_dir, out_dir).collect()}
    assert set(listing) == set(SINGLE_JOBS)
    for name, job in SINGLE_JOBS.items():
        expected = job(spark, tables_dir)
        written = spark.read.parquet(f"{out_dir}/{name}").select(*expected.columns)
        got = normalized([tuple(r) for r in written.collect()])
        want = normalized([tuple(r) for r in expected.collect()])
        assert got == want, name
        assert listing[name] == len(want), name


# Made up for the tests: a line that comes twice, missing registers, descriptions, stores and times, a till with
# returns only, a money transfer and an amount that is no number.
RAW_LINES = [
    ("a", "b1", "1500739200000", "1", "5", "3", "u1", "MILK", "milk", "2.50"),
    ("a", "b1", "1500739200000", "1", "5", "3", "u1", "MILK", "milk", "2.50"),
    ("b", "b1", "1500739200000", "1", "5", "3", "u2", "", None, "1.00"),
    ("c", "b2", "1500825600000", "2", "5", None, "u1", "MILK", "milk", "2.75"),
    ("d", None, None, None, "7", "4", None, None, "NA", "4.00"),
    ("e", "b3", "1500825600000", "2", "7", "4", "u3", "TEA", "NULL", "3.00"),
    ("f", "b3", "1500825600000", "2", "7", "4", "u3", "TEA", "tea", "-3.00"),
    ("g", "b4", "1500825600000", "2", "7", None, "u3", "TEA", "tea", "0"),
    ("h", "b4", "1500825600000", "2", "7", "9", "u3", "TEA", "tea", "-1.00"),
    ("i", "b4", "1500825600000", "2", "86", "4", "u4", "SENT", "sent", "50.00"),
    ("j", "b4", "1500825600000", "2", "7", "4", "u3", "TEA", "tea", "x"),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(RAW_LINES, ", ".join(f"{c} string" for c in RAW_LINE_COLUMNS))


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_summed_amounts_and_products_give_the_same_reports_as_the_lines(raw):
    classed = cleaning.clean_lines(raw)
    sales = cleaning.lines_of_class(classed, cleaning.SALE)
    amounts = register_operators.class_amounts(classed)
    assert _rows(register_operators.register_performance(amounts)) == _rows(register_operators.register_performance(classed))
    sale_amounts = cleaning.lines_of_class(amounts, cleaning.SALE)
    assert _rows(regression.register_regression(sale_amounts)) == _rows(regression.register_regression(sales))
    products = breakdown_operators.product_summary(sales, ("store_number", "day_name"))
    for keys in (("store_number",), ("day_name",), ()):
        combined = breakdown_operators.combined_product_summary(products, keys)
        assert _rows(combined) == _rows(breakdown_operators.product_summary(sales, keys))


def test_reports_with_shared_totals_do_not_read_the_lines_again(spark, raw):
    top = tempfile.mkdtemp(prefix="tillsight-test-weekend-")
    raw.write.parquet(f"{top}/receipt_lines")
    cleaning.clean_lines(raw).write.partitionBy("line_class").parquet(f"{top}/classed")
    reports = weekend_report.weekend_reports(spark, top, f"{top}/out", spark.read.parquet(f"{top}/classed"))
    assert any("/classed/" in f for f in reports["sales_share"].inputFiles())
    for name in ("store_hourly_trend", "smoothed_trend", "weekday_product_report", "store_product_report"):
        assert not any("/classed/" in f for f in reports[name].inputFiles()), name
