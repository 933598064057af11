"""Every report with reference SQL equals it, on the regular and on the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillsight.plans import baskets, breakdowns, daily_sales, lines, registers, returns, tills, trends
from tillsight.streaming import refund_stream

CASES = [
    (lines.clean_receipt_lines, lines.CLEAN_RECEIPT_LINES_SQL),
    (lines.dedupe_receipt_lines, lines.DEDUPE_RECEIPT_LINES_SQL),
    (lines.quarantine_rejected_lines, lines.QUARANTINE_REJECTED_LINES_SQL),
    (lines.data_quality_report, lines.DATA_QUALITY_REPORT_SQL),
    (lines.money_transfer_summary, lines.MONEY_TRANSFER_SUMMARY_SQL),
    (lines.filled_descriptions, lines.FILLED_DESCRIPTIONS_SQL),
    (lines.slice_sale_lines, lines.SLICE_SALE_LINES_SQL),
    (lines.profile_columns, lines.PROFILE_COLUMNS_SQL),
    (trends.store_hourly_trend, trends.STORE_HOURLY_TREND_SQL),
    (trends.calendar_hourly_trend, trends.CALENDAR_HOURLY_TREND_SQL),
    (trends.department_hourly_trend, trends.DEPARTMENT_HOURLY_TREND_SQL),
    (trends.hourly_series, trends.HOURLY_SERIES_SQL),
    (trends.hour_range, trends.HOUR_RANGE_SQL),
    (trends.busiest_hours, trends.BUSIEST_HOURS_SQL),
    (breakdowns.saturday_peak_drilldown, breakdowns.SATURDAY_PEAK_DRILLDOWN_SQL),
    (breakdowns.weekday_department_report, breakdowns.WEEKDAY_DEPARTMENT_REPORT_SQL),
    (breakdowns.weekday_product_report, breakdowns.WEEKDAY_PRODUCT_REPORT_SQL),
    (breakdowns.store_department_report, breakdowns.STORE_DEPARTMENT_REPORT_SQL),
    (breakdowns.store_product_report, breakdowns.STORE_PRODUCT_REPORT_SQL),
    (breakdowns.department_summary, breakdowns.DEPARTMENT_SUMMARY_SQL),
    (breakdowns.product_summary, breakdowns.PRODUCT_SUMMARY_SQL),
    (breakdowns.sales_share, breakdowns.SALES_SHARE_SQL),
    (breakdowns.store_share, breakdowns.STORE_SHARE_SQL),
    (breakdowns.department_sales_share, breakdowns.DEPARTMENT_SALES_SHARE_SQL),
    (breakdowns.top_departments, breakdowns.TOP_DEPARTMENTS_SQL),
    (breakdowns.top_products, breakdowns.TOP_PRODUCTS_SQL),
    (breakdowns.compare_top_sets, breakdowns.COMPARE_TOP_SETS_SQL),
    (breakdowns.description_search, breakdowns.DESCRIPTION_SEARCH_SQL),
    (registers.register_performance, registers.REGISTER_PERFORMANCE_SQL),
    (registers.sort_registers, registers.SORT_REGISTERS_SQL),
    (registers.top_registers, registers.TOP_REGISTERS_SQL),
    (registers.store_register_performance, registers.STORE_REGISTER_PERFORMANCE_SQL),
    (registers.return_only_registers, registers.RETURN_ONLY_REGISTERS_SQL),
    (registers.register_sales, registers.REGISTER_SALES_SQL),
    (registers.register_deductions, registers.REGISTER_DEDUCTIONS_SQL),
    (baskets.basket_items, baskets.BASKET_ITEMS_SQL),
    (baskets.sink_basket_csv, baskets.SINK_BASKET_CSV_SQL),
    (baskets.scan_baskets, baskets.SCAN_BASKETS_SQL),
    (baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
    (baskets.market_basket_rules, baskets.MARKET_BASKET_RULES_SQL),
    (baskets.top_rules_by_confidence, baskets.TOP_RULES_BY_CONFIDENCE_SQL),
    (baskets.top_rules_by_lift, baskets.TOP_RULES_BY_LIFT_SQL),
    (baskets.top_lift_rule_graph, baskets.TOP_LIFT_RULE_GRAPH_SQL),
    (baskets.store_association_rules, baskets.STORE_ASSOCIATION_RULES_SQL),
    (baskets.monthly_rule_stability, baskets.MONTHLY_RULE_STABILITY_SQL),
    (baskets.basket_export_rules, baskets.BASKET_EXPORT_RULES_SQL),
    (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
    (baskets.basket_size_distribution, baskets.BASKET_SIZE_DISTRIBUTION_SQL),
    (breakdowns.peak_product_summary, breakdowns.PEAK_PRODUCT_SUMMARY_SQL),
    (breakdowns.peak_leading_departments, breakdowns.PEAK_LEADING_DEPARTMENTS_SQL),
    (breakdowns.product_catalog, breakdowns.PRODUCT_CATALOG_SQL),
    (registers.department_error_rate, registers.DEPARTMENT_ERROR_RATE_SQL),
    (registers.register_hourly_error_rate, registers.REGISTER_HOURLY_ERROR_RATE_SQL),
    (trends.weekly_store_trend, trends.WEEKLY_STORE_TREND_SQL),
    (baskets.monthly_store_rules, baskets.MONTHLY_STORE_RULES_SQL),
    (returns.return_lag, returns.RETURN_LAG_SQL),
    (tills.till_shifts, tills.TILL_SHIFTS_SQL),
    (tills.till_error_periods, tills.TILL_ERROR_PERIODS_SQL),
    (refund_stream.stream_refund_check, refund_stream.STREAM_REFUND_CHECK_SQL),
    (daily_sales.sales_cycle_index, daily_sales.SALES_CYCLE_INDEX_SQL),
]


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, request, table_set, job, sql):
    tables_dir = request.getfixturevalue(table_set)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
