"""A 16-line hand-made receipt table with values worked out by hand.

The rows are made up for the test: two stores, a repeated item, a bill without UPC, a
money transfer, a return, a free item, a return-only register and a bad amount.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.operators import (
    baskets,
    breakdowns,
    cleaning,
    profiling,
    regression,
    registers,
    trends,
)
from tillsight.operators.slicing import PEAK, slice_lines

COLUMNS = "order_id,order_time,store_number,department,register,upc,name,description,amount,note".split(",")
ROWS = [
    ("001", "1500667200000", "2222", "95", "1", "0001", "CHIPS 8OZ", "CHIPS", "3.00", "Fri 20:00"),
    ("001", "1500667200000", "2222", "95", "1", "0002", "SALSA JAR", "SALSA", "2.00", "same bill"),
    ("002", "1500739199000", "2222", "2", "1", "0003", "SOAP BAR", "SOAP", "5.00", "Sat 15:59:59"),
    ("003", "1500739200000", "2222", "95", "2", "0001", "CHIPS 8OZ", "CHIPS", "3.00", "Sat 16:00"),
    ("003", "1500739200000", "2222", "95", "2", "0001", "CHIPS 8OZ", "CHIPS", "3.00", "repeated item"),
    ("003", "1500739200000", "2222", "95", "2", "0002", "SALSA JAR", "SALSA", "2.00", "same bill"),
    ("004", "1500741000000", "2222", "2", "2", "0003", "SOAP BAR", "SOAP", "5.00", "second bill"),
    ("005", "1500749999000", "2222", "38", "2", "0004", "RX ITEM", "NULL", "12.00", "Sat 18:59:59"),
    ("006", "1500750000000", "2222", "95", "1", "NA", "CHIPS 8OZ", "CHIPS", "3.00", "Sat 19:00 no UPC"),
    ("007", "1500742800000", "3333", "56", "1", "0005", "APPLE BAG", "APPLES", "7.00", "other store"),
    ("008", "1500768000000", "3333", "56", "3", "0005", "APPLE BAG", "APPLES", "5.00", "Sun 00:00"),
    ("009", "1500811200000", "2222", "86", "4", "0006", "TRANSFER", "Wire Send", "500.00", "money transfer"),
    ("010", "1500811200000", "2222", "2", "2", "0003", "SOAP BAR", "SOAP", "-5.00", "return"),
    ("011", "1500811200000", "2222", "95", "1", "0002", "SALSA JAR", "SALSA", "0.00", "free item"),
    ("012", "1500811200000", "2222", "86", "9", "0006", "TRANSFER", "NULL", "-20.00", "return-only register"),
    ("013", "1500811200000", "2222", "2", "1", "0003", "SOAP BAR", "SOAP", "abc", "bad amount"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(f"{r[0]}+{r[5]}+{i}",) + r for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, ",".join(f"{c} string" for c in ["line_id"] + COLUMNS))


@pytest.fixture(scope="module")
def classed(raw):
    return cleaning.clean_lines(raw)


@pytest.fixture(scope="module")
def sales(raw):
    return cleaning.sale_lines(raw)


def test_split_of_the_lines(classed):
    counts = {r["line_class"]: r["n"] for r in classed.groupBy("line_class").agg(F.count("*").alias("n")).collect()}
    assert counts == {"sale": 11, "deduction": 3, "excluded": 1, "rejected": 1}
    total = classed.filter(F.col("line_class") == "sale").agg(F.sum("amount")).first()[0]
    assert total == Decimal("50.00")


def test_unknown_columns_pass_through(classed):
    assert classed.columns[-1] == "note"


def test_descriptions_filled_only_for_sales(classed):
    by_bill = {r["order_id"]: r["description"] for r in classed.select("order_id", "description").collect()}
    assert by_bill["005"] == "RX ITEM"
    assert by_bill["012"] == "NULL"


def test_peak_slice_and_share(sales):
    peak = slice_lines(sales, PEAK)
    assert peak.count() == 5
    row = breakdowns.sales_share(sales).first()
    assert row["slice_sales"] == Decimal("25.00")
    assert row["share"] == pytest.approx(0.5)


def test_weekday_slices(sales):
    days = {r["day_name"]: r["n"] for r in sales.groupBy("day_name").agg(F.count("*").alias("n")).collect()}
    assert days["Friday"] == 2 and days["Sunday"] == 1


def test_hourly_trend_of_the_larger_store(sales):
    trend = trends.hourly_trend(sales.filter(F.col("store_number") == 2222))
    got = {
        (r["day_name"], r["hour_of_day"]): (r["unique_bills"], float(r["sales"]), r["products"], r["bill_value"])
        for r in trend.collect()
    }
    assert got == {
        ("Friday", 20): (1, 5.0, 2, 5.0),
        ("Saturday", 15): (1, 5.0, 1, 5.0),
        ("Saturday", 16): (2, 13.0, 4, 6.5),
        ("Saturday", 18): (1, 12.0, 1, 12.0),
        ("Saturday", 19): (1, 3.0, 0, 3.0),
    }


def test_peak_departments_and_products(sales):
    peak = slice_lines(sales, PEAK)
    depts = {r["department"]: (float(r["sales"]), r["unique_bills"]) for r in breakdowns.department_summary(peak).collect()}
    assert depts == {2: (5.0, 1), 38: (12.0, 1), 95: (8.0, 1)}
    prods = {r["description"]: (r["line_count"], float(r["sales"])) for r in breakdowns.product_summary(peak).collect()}
    assert prods == {"CHIPS": (2, 6.0), "SALSA": (1, 2.0), "SOAP": (1, 5.0), "RX ITEM": (1, 12.0)}


def test_deduction_amount_profile(classed):
    prof = profiling.profile_columns(classed).filter(
        (F.col("subset") == "deduction") & (F.col("column_name") == "amount")
    ).first()
    assert (prof["min"], prof["q1"], prof["median"], prof["q3"], prof["max"]) == (-20.0, -12.5, -5.0, -2.5, 0.0)
    assert prof["mean"] == pytest.approx(-25 / 3)
    assert prof["n"] == 3 and prof["n_missing"] == 0


def test_register_sales_merge_stores(sales):
    got = {r["register"]: float(r["amount"]) for r in registers.register_sales(sales).collect()}
    assert got == {1: 20.0, 2: 25.0, 3: 5.0}


def test_register_ranking_and_return_only(classed):
    perf = registers.register_performance(classed).orderBy("rank").collect()
    assert [(r["register"], r["error_rate"], r["rank"]) for r in perf] == [(2, 0.2, 1), (1, 0.0, 2)]
    only = registers.return_only_registers(classed).collect()
    assert [r["register"] for r in only] == [9]


def test_regression_coefficients(sales):
    row = regression.register_regression(sales).first()
    assert row["n"] == 3
    assert row["slope"] == pytest.approx(-9 / 130)
    assert row["intercept"] == pytest.approx(41 / 13)
    assert row["r_squared"] == pytest.approx(27 / 52)


def test_rules_with_eight_bills(sales):
    items = baskets.bill_items(baskets.basket_pairs(sales))
    rules = {(r["lhs"], r["rhs"]): r for r in baskets.pair_rules(items).collect()}
    assert set(rules) == {("SALSA", "CHIPS"), ("CHIPS", "SALSA")}
    assert rules[("SALSA", "CHIPS")]["confidence"] == 1.0
    assert rules[("CHIPS", "SALSA")]["confidence"] == pytest.approx(2 / 3)
    for r in rules.values():
        assert r["support"] == 0.25
        assert r["lift"] == pytest.approx(8 / 3)
    assert rules[("SALSA", "CHIPS")]["lift"] == rules[("CHIPS", "SALSA")]["lift"]
    strict = baskets.pair_rules(items, min_confidence=0.95).collect()
    assert [(r["lhs"], r["rhs"]) for r in strict] == [("SALSA", "CHIPS")]


def test_rule_graph(sales):
    rules = baskets.pair_rules(baskets.bill_items(baskets.basket_pairs(sales)))
    assert baskets.rule_graph_edges(rules).count() == 4
    assert baskets.rule_graph_vertices(rules).count() == 4


def test_hour_range(sales):
    got = {}
    for r in trends.hour_range(sales).collect():
        got.setdefault(r["store_number"], []).append(r["hour_of_day"])
    assert sorted(got[2222]) == list(range(15, 21))
    assert sorted(got[3333]) == list(range(0, 18))


def test_busiest_hours_uses_a_range_frame(sales):
    best = trends.busiest_hours(trends.hourly_trend(sales)).filter(
        (F.col("store_number") == 2222) & (F.col("day_name") == "Saturday")
    ).first()
    assert best["start_hour"] == 16 and best["end_hour"] == 19
    assert best["window_sales"] == Decimal("25.00")


def test_quarantine_reason(raw):
    rows = cleaning.quarantine(raw).collect()
    assert [(r["order_id"], r["reason"]) for r in rows] == [("013", "bad_amount")]


def test_golden_register_rows(spark):
    """The five registers and rates pasted in the original analysis."""
    golden = [(96, "81.81", "91.26", 1.1155116), (28, "66.99", "27.86", 0.4158830), (17, "274.54", "99.88", 0.3638086),
              (30, "144.64", "34.80", 0.2405973), (74, "2369.84", "473.66", 0.1998700)]
    rows = []
    for reg, amount, deduction, _ in golden:
        rows.append((f"s{reg}", f"s{reg}", "1500667200000", "2222", "1", str(reg), "1", "X", "X", amount))
        rows.append((f"d{reg}", f"d{reg}", "1500667200000", "2222", "1", str(reg), "1", "X", "X", "-" + deduction))
    cols = "line_id,order_id,order_time,store_number,department,register,upc,name,description,amount"
    raw = spark.createDataFrame(rows, ",".join(f"{c} string" for c in cols.split(",")))
    perf = registers.top_registers(cleaning.clean_lines(raw)).orderBy("rank").collect()
    assert [r["register"] for r in perf] == [g[0] for g in golden]
    for r, g in zip(perf, golden):
        assert math.isclose(round(r["error_rate"], 7), g[3], abs_tol=1e-9)


def test_calendar_parts_on_a_local_wall_clock(raw):
    from datetime import datetime, timezone
    from zoneinfo import ZoneInfo

    zone = ZoneInfo("America/Chicago")
    local = cleaning.clean_lines(raw, tz="America/Chicago").filter(F.col("order_time").isNotNull())
    rows = local.select(F.unix_millis("order_time").alias("ms"), "day_name", "hour_of_day", "date_label").collect()
    assert rows
    for r in rows:
        wall = datetime.fromtimestamp(r["ms"] / 1000, tz=timezone.utc).astimezone(zone)
        assert r["day_name"] == wall.strftime("%A")
        assert r["hour_of_day"] == wall.hour
        assert r["date_label"] == wall.strftime("%d/%m/%Y")
    # The instant itself does not move.
    utc = cleaning.clean_lines(raw).filter(F.col("order_time").isNotNull())
    assert local.select("line_id", "order_time").exceptAll(utc.select("line_id", "order_time")).count() == 0


def test_regression_on_chosen_columns(sales):
    import numpy as np

    totals = regression.register_totals(sales).collect()
    x = np.array([r["sales"] for r in totals])
    y = np.array([float(r["sale_lines"]) for r in totals])
    slope, intercept = np.polyfit(x, y, 1)
    row = regression.register_regression(sales, y="sale_lines", x="sales").first()
    assert row["n"] == len(totals)
    assert row["slope"] == pytest.approx(slope)
    assert row["intercept"] == pytest.approx(intercept)
