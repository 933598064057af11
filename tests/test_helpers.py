"""Distributed helpers against brute force: positions, quantiles, smoothing, t tests,
column parsing."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.functions import calendar, parsing
from tillsight.functions.distributions import t_quantile, t_two_sided_p
from tillsight.operators import baskets, quantiles, ranking, smoothing


def test_position_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.random(), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b double, id int").repartition(7)
    order = [F.desc("a"), F.asc("b"), F.asc("id")]
    got = ranking.with_position(df, order, "pos", partitions=5)
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert got.select("id", "pos").exceptAll(expected.select("id", "pos")).count() == 0
    assert got.count() == 3000


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(-40, 40))) for g in ("x", "y", "z") for _ in range(rnd.randint(1, 400))]
    rows.append(("x", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in quantiles.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("x", "y", "z"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_loess_reproduces_a_quadratic(spark):
    rows = [(2222, "sales", x, 2 + 3 * x - 0.1 * x * x) for x in range(24)]
    series = spark.createDataFrame(rows, "store_number int, metric string, hour_of_day int, value double")
    fit = smoothing.smoothed_trend(series).orderBy("grid_index").collect()
    assert len(fit) == 80
    for r in fit:
        assert r["fit"] == pytest.approx(2 + 3 * r["x"] - 0.1 * r["x"] ** 2, abs=1e-8)


def _loess_brute(x, y, x0, span=0.75):
    d = np.abs(x - x0)
    h = np.sort(d)[int(np.floor(span * len(x))) - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    coef = np.polyfit(x - x0, y, 2, w=np.sqrt(w))
    return coef[-1]


def test_loess_matches_weighted_polyfit(spark):
    rnd = random.Random(11)
    rows = [(1, "m", h, float(rnd.gauss(h, 3))) for h in range(24) for _ in range(3)]
    series = spark.createDataFrame(rows, "store_number int, metric string, hour_of_day int, value double")
    x = np.array([r[2] for r in rows], dtype=float)
    y = np.array([r[3] for r in rows])
    for r in smoothing.smoothed_trend(series).collect():
        assert r["fit"] == pytest.approx(_loess_brute(x, y, r["x"]), rel=1e-9, abs=1e-9)


def test_band_contains_the_fit(spark):
    rnd = random.Random(5)
    rows = [(1, "m", h, float(rnd.gauss(10 + h, 2))) for h in range(24) for _ in range(4)]
    series = spark.createDataFrame(rows, "store_number int, metric string, hour_of_day int, value double")
    band = smoothing.smoothed_trend_band(series).collect()
    assert len(band) == 80
    assert all(r["lower"] < r["fit"] < r["upper"] for r in band)


def test_t_distribution_values():
    # Two-sided 5% critical values from standard tables.
    assert t_two_sided_p(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert t_two_sided_p(1.96, 1e6) == pytest.approx(0.05, abs=2e-4)
    assert t_quantile(0.975, 10) == pytest.approx(2.228, abs=1e-3)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert math.isclose(t_two_sided_p(-2.0, 7), t_two_sided_p(2.0, 7))


def test_number_parsing(spark):
    cases = {
        "95.0": 95, " 95": 95, "95.5": None, "1.5e1": 15, "abc": None, "": None, "NA": None,
        "1,299": None, "2147483648": None, "-3": -3,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["i"] for r in df.select("s", parsing.whole_int(F.col("s")).alias("i")).collect()}
    assert got == cases


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("4.845",), ("-4.845",), (" 7.71",), ("1,299.00",), ("1e2",)], "s string")
    got = [r[0] for r in df.select(parsing.money(F.col("s"))).collect()]
    assert [str(v) if v is not None else None for v in got] == ["4.85", "-4.85", "7.71", None, "100.00"]


def test_calendar_parts_ignore_the_session_zone(spark):
    ms = 1500667200000  # Friday 2017-07-21 20:00 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            calendar.weekday_name(F.lit(ms)).alias("d"),
            calendar.hour_of_day(F.lit(ms)).alias("h"),
            calendar.date_label(F.lit(ms)).alias("l"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["d"], row["h"], row["l"]) == ("Friday", 20, "21/07/2017")


def test_bill_pairs_match_brute_force(spark):
    # Made-up bills: one with 11 items, a few small ones, a one-item bill, two stores.
    rng = random.Random(7)
    names = [f"item {i}" for i in range(15)] + ["Item 1", "item 1 ", "é"]
    rows = []
    for store, bill, size in [(1, "b1", 11), (1, "b2", 3), (1, "b3", 1), (2, "b1", 5), (2, "b4", 2)]:
        for item in rng.sample(names, size):
            rows.append((store, bill, item))
    items = spark.createDataFrame(rows, "store_number int, trans_id string, item string")
    got = sorted(tuple(r) for r in baskets.bill_pairs(items, ["store_number"]).collect())
    want = []
    for store, bill in {(s, b) for s, b, _ in rows}:
        basket = sorted(i for s, b, i in rows if (s, b) == (store, bill))
        want += [(store, x, y) for n, x in enumerate(basket) for y in basket[n + 1:]]
    assert got == sorted(want)
