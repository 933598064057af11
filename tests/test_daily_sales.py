"""Forecasts of daily sales on a made-up store and on the receipt history."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tillsight.operators.daily_sales import forecast
from tillsight.plans.daily_sales import daily_sales_forecast, history

FIRST = date(2024, 3, 4)  # a Monday
SCHEMA = "store_number int, sale_date date, sales decimal(28,2)"


def test_a_steady_week_goes_on(spark):
    week = [10, 20, 30, 40, 50, 60, 0]  # closed on Sundays
    past = [(1, FIRST - timedelta(n), Decimal(week[-n % 7])) for n in range(1, 141) if week[-n % 7]]
    later = [(1, FIRST, Decimal(7)), (2, FIRST, Decimal(9))]  # store 2 has no past
    rows = forecast(spark.createDataFrame(past + later, SCHEMA), FIRST, 14).orderBy("sale_date").collect()
    assert [r.store_number for r in rows] == [1] * 14 and rows[0].sale_date == FIRST
    assert all(abs(r.predicted_sales - week[k % 7]) < 1e-9 and r.baseline_sales == week[k % 7] for k, r in enumerate(rows))
    assert [r.actual_sales for r in rows] == [7] + [0] * 13


def test_a_store_closed_of_late_and_one_just_opened(spark):
    rows = [(1, FIRST - timedelta(200), Decimal(5)), (2, FIRST - timedelta(1), Decimal(5))]
    got = forecast(spark.createDataFrame(rows, SCHEMA), FIRST, 7)
    sums = {r[0]: r[1] for r in got.groupBy("store_number").agg(F.sum("predicted_sales")).collect()}
    assert sums == {1: 0.0, 2: 35.0}


def test_forecast_learns_from_the_past_only_and_is_near_the_truth(spark, sf001):
    cut = date(2017, 6, 19)
    rows = daily_sales_forecast(spark, sf001).collect()
    past = history(spark, sf001).where(F.col("sale_date") < F.lit(cut))
    key = lambda r: (r.store_number, r.sale_date, round(r.predicted_sales, 6))
    assert sorted(map(key, rows)) == sorted(map(key, forecast(past, cut).collect()))
    error = lambda name: sum((float(r[name]) - float(r.actual_sales)) ** 2 for r in rows)
    assert error("predicted_sales") < error("baseline_sales")
