"""Bill segments against distances worked out in numpy."""

import numpy as np

from tillsight.operators.segments import bill_profiles, segment_bills
from tillsight.plans.baskets import bill_segments
from tillsight.plans.common import sale_lines


def test_every_bill_is_in_the_segment_with_the_nearest_centre(spark, sf001):
    profiles = {r.order_id: np.array(r.profile) for r in bill_profiles(sale_lines(spark, sf001)).collect()}
    rows = bill_segments(spark, sf001).collect()
    assert sorted(profiles) == sorted(r.order_id for r in rows)
    x, segment = np.array([profiles[r.order_id] for r in rows]), np.array([r.segment for r in rows])
    assert np.allclose(x.sum(1), 1)
    sizes = np.bincount(segment)[1:]
    assert len(sizes) == 5 and sizes.min() > 0 and (np.diff(sizes) <= 0).all()
    centres = np.array([x[segment == k].mean(0) for k in range(1, 6)])
    distances = np.linalg.norm(x[:, None] - centres, axis=2)
    own = distances[np.arange(len(x)), segment - 1]
    assert np.allclose(own, [r.distance for r in rows], atol=1e-6)
    assert (own <= distances.min(1) + 1e-6).mean() >= 0.99


def test_few_profiles_and_none(spark):
    rows = [("a", 1, 5), ("b", 1, 7), ("c", 1, 1), ("c", 2, 3), (None, 3, 9)]
    sales = spark.createDataFrame(rows, "order_id string, department int, amount int")
    got = sorted(map(tuple, segment_bills(bill_profiles(sales)).collect()))
    assert got == [("a", 1, 0.0), ("b", 1, 0.0), ("c", 2, 0.0)]
    assert segment_bills(bill_profiles(sales.where("amount > 99"))).count() == 0


def test_bills_are_not_joined_by_their_profiles(spark, capsys):
    profiles = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.0]), ("c", [0.5, 0.5])], "order_id string, profile array<double>")
    placed = segment_bills(profiles)
    placed.explain()
    plan = capsys.readouterr().out
    assert "Join [key" in plan and "Join [profile" not in plan
    assert {r["order_id"]: r["segment"] for r in placed.collect()} == {"a": 1, "b": 1, "c": 2}
