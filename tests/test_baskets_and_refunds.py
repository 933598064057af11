"""Rules of several items, suggestions and refund checks on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.compare import normalized
from tillsight.operators import long_rules, suggestions
from tillsight.plans import history_report, registers, returns, tills, trends
from tillsight.sources import tables
from tillsight.streaming import refund_stream
from tillsight.sources.tables import RAW_LINE_COLUMNS


def random_bills(seed: int, n: int) -> list[set[str]]:
    r = random.Random(seed)
    return [{f"i{min(r.randrange(12), r.randrange(12))}" for _ in range(r.randrange(1, 9))} for _ in range(n)]


def as_items(spark, bills):
    return spark.createDataFrame([(str(b), i) for b, items in enumerate(bills) for i in items], "trans_id string, item string")


def test_long_rules_equal_counting_every_set(spark):
    bills = random_bills(2, 150)
    held = {}
    for items in bills:
        for size in range(1, len(items) + 1):
            for s in combinations(sorted(items), size):
                held[s] = held.get(s, 0) + 1
    expected = {}
    for s, n in held.items():
        for rhs in s if len(s) > 2 and n / 150 >= 0.03 and n >= 5 else ():
            lhs = tuple(i for i in s if i != rhs)
            if n / held[lhs] >= 0.5:
                expected[lhs, rhs] = (n, n / 150, n / held[lhs], n * 150 / (held[lhs] * held[(rhs,)]))
    got = {(tuple(r["lhs"]), r["rhs"]): tuple(r)[2:] for r in long_rules.long_rules(as_items(spark, bills), 0.03, 5, 0.5).collect()}
    assert got.keys() == expected.keys() and max(len(lhs) for lhs, _ in got) > 2
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert long_rules.long_rules(as_items(spark, [{"a", "b", "c"}])).count() == 0


def test_suggestions_equal_a_plain_search(spark):
    past = random_bills(5, 200)
    count = {i: sum(i in b for b in past) for i in set().union(*past)}
    shown = [["i1"], ["i0", "i3", "i7"], ["i11"], ["new"], sorted(count)]
    baskets = spark.createDataFrame([(s,) for s in shown + shown[:2]], "shown array<string>")
    got = {tuple(r["shown"]): r for r in suggestions.suggest(as_items(spark, past), baskets).collect()}
    assert len(got) == 5
    for s in shown:
        score = {
            c: sum(
                round(1e9 * (both - 1) / ((count[i] + 10) ** 0.7 * (count[c] + 10) ** 0.3))
                for i in s
                if i in count and (both := sum({i, c} <= b for b in past)) > 1
            )
            for c in count
            if c not in s
        }
        popular = sorted(score, key=lambda c: (-count[c], c))[:5]
        best = sorted((c for c in score if score[c]), key=lambda c: (-score[c], c))[:5]
        assert got[tuple(s)]["popular"] == popular
        assert got[tuple(s)]["suggested"] == list(dict.fromkeys(best + popular))[:5]


def test_candidates_of_baskets_are_not_shuffled(spark, capsys):
    baskets = spark.createDataFrame([(["i1", "i2"],), (["i3"],)], "shown array<string>")
    suggestions.suggest(as_items(spark, random_bills(5, 50)), baskets).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and not re.search(r"hashpartitioning\(set#\d+L?, candidate", plan)


def test_refunds_in_any_order_and_across_restarts(spark, tmp_path):
    def line(number, bill, upc, amount):
        return (number, bill, "1500000000000", "1", "5", "1", upc, "n", "d", amount)

    columns = ",".join(f"{c} string" for c in RAW_LINE_COLUMNS)
    batches = [  # refunds before their sale, repeated lines, and a second refund in a later batch
        ([line("s1", "A", "1", "5.00")], [("A", line("r1", "x", "1", "-5.00")), ("B", line("r2", "x", "1", "-2.00"))]),
        ([line("s2", "B", "1", "3.00"), line("s1", "A", "1", "5.00")], [("A", line("r1", "x", "1", "-5.00")), ("C", line("r3", "x", "1", "-1.00"))]),
        ([line("s3", "D", "1", "3.00")], [("B", line("r4", "y", "1", "-2.00")), ("NA", line("r5", "y", "1", "-2.00"))]),
    ]
    expected = [
        {("A", "fine"), ("B", "no sale")},
        {("A", "fine"), ("B", "fine"), ("C", "no sale")},
        {("A", "fine"), ("B", "too much"), ("C", "no sale")},
    ]
    for (sales, slips), verdicts in zip(batches, expected):
        spark.createDataFrame(sales, columns).write.mode("append").parquet(str(tmp_path / "receipt_history"))
        rows = [(*row, bill) for bill, row in slips]
        spark.createDataFrame(rows, columns + ", sale_order_id string").write.mode("append").parquet(str(tmp_path / "return_slips"))
        got = refund_stream.stream_refund_check(spark, str(tmp_path), str(tmp_path / "out")).collect()
        assert {(r["sale_order_id"], r["verdict"]) for r in got} == verdicts


def test_history_report_lists_what_it_wrote(spark, data_root, tmp_path):
    tables_dir = str(data_root / "sf0.001")
    for _ in range(2):
        listed = {r["output_name"]: r["row_count"] for r in history_report.full_history_report(spark, tables_dir, str(tmp_path)).collect()}
        assert listed.keys() == {job.__name__ for job in history_report.REPORTS}
        assert all(spark.read.parquet(str(tmp_path / name)).count() == n for name, n in listed.items())


def test_history_report_reads_the_history_once(spark, data_root, tmp_path, monkeypatch):
    tables_dir, read, reads = str(data_root / "sf0.001"), tables.read_receipt_history, []
    monkeypatch.setattr(tables, "read_receipt_history", lambda *of: reads.append(of) or read(*of))
    history_report.full_history_report(spark, tables_dir, str(tmp_path))
    assert len(reads) == 1
    for job in (returns.return_lag, registers.cashier_error_rate, tills.till_error_periods, trends.weekly_store_trend):
        single, written = job(spark, tables_dir), spark.read.parquet(str(tmp_path / job.__name__))
        assert written.dtypes == single.dtypes
        assert normalized([tuple(r) for r in written.collect()]) == normalized([tuple(r) for r in single.collect()])
