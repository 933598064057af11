"""Reruns, restarts and edge values, on small made-up tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tillsight import session
from tillsight.operators import approximate, cleaning, profiling, regression, registers
from tillsight.plans import baskets, incremental, lines, weekend_report
from tillsight.plans.common import sale_lines
from tillsight.sources import receipt_files, tables, versioned


def _fresh(tag: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"tillsight-test-{tag}-"), "out")


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


class _NoCheckpointSetting:
    """A session's context and settings without ``spark.checkpoint.dir``."""

    def __init__(self, spark):
        self.sparkContext, self.conf, self.folder = self, self, None
        self.master = spark.sparkContext.master

    def get(self, key, default=None):
        return default

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_a_session_without_checkpoint_setting_gets_one_folder(spark):
    bare = _NoCheckpointSetting(spark)
    root = session.checkpoint_root(bare)
    assert root and session.checkpoint_root(bare) == root


def test_weekend_report_runs_twice_into_one_folder(spark, data_root):
    small, out = str(data_root / "sf0.001"), _fresh("report")
    first = _rows(weekend_report.full_weekend_report(spark, small, out))
    assert _rows(weekend_report.full_weekend_report(spark, small, out)) == first


def test_trend_stopped_before_its_commit_counts_nothing_twice(spark, data_root, monkeypatch):
    small, out = str(data_root / "sf0.001"), _fresh("trend")
    want = _rows(incremental.incremental_store_hourly_trend(spark, small, _fresh("whole")))
    write = versioned.write_version

    def stop(df, root, version):
        if root.endswith("trend") and version == 1:
            raise KeyboardInterrupt
        return write(df, root, version)

    monkeypatch.setattr(versioned, "write_version", stop)
    with pytest.raises(KeyboardInterrupt):
        incremental.incremental_store_hourly_trend(spark, small, out, files_at_once=1)
    monkeypatch.undo()
    assert _rows(incremental.incremental_store_hourly_trend(spark, small, out, files_at_once=1)) == want
    assert _rows(incremental.incremental_store_hourly_trend(spark, small, out)) == want


def test_merging_a_source_again_changes_nothing(spark, data_root):
    small, out = str(data_root / "sf0.001"), _fresh("merge")
    first = _rows(incremental.merge_lines_by_line_id(spark, small, out))
    assert _rows(incremental.merge_lines_by_line_id(spark, small, out)) == first


def test_ingest_keeps_finished_files_and_writes_nothing_when_done(spark, data_root):
    small, out = str(data_root / "sf0.001"), _fresh("ingest")
    files = tables.read_receipt_files(spark, small)
    one = files.agg(F.min("file_id")).first()[0]
    assert incremental.ingest_pending(spark, files.filter(F.col("file_id") == one), out) == 0
    got = incremental.resumable_file_ingest(spark, small, out, files_at_once=2)
    want = lines.ingest_receipt_files(spark, small).select(got.columns)
    assert _rows(got) == _rows(want)
    assert incremental.ingest_pending(spark, files, out) is None


def test_perfect_fit_has_no_t_values(spark):
    row = regression.least_squares(spark.createDataFrame([(float(i), 2.0 * i) for i in range(5)], "x double, y double")).first()
    assert (row.slope, row.intercept, row.slope_t, row.f_statistic) == (2.0, 0.0, None, None)


def test_profile_without_deductions_still_lists_them(spark):
    raw = spark.createDataFrame([("a", "1", "5.00", "3")], "line_id string, order_id string, amount string, department string")
    rows = profiling.profile_columns(cleaning.clean_lines(raw)).collect()
    assert len(rows) == 2 * len(cleaning.TYPED_COLUMNS)
    assert {r.n for r in rows if r.subset == "deduction"} == {0}


def test_one_carriage_return_is_removed(spark):
    # Made up: the header ends with one, the first row with two.
    rows = [(1, 1, "upc\tname\r"), (1, 2, '"a ""b"""\tx\r\r'), (1, 3, "NA"), (1, 4, "")]
    got = receipt_files.scan_tsv(spark.createDataFrame(rows, "file_id long, line_no int, line string"), ["upc", "name", "amount"])
    assert sorted(map(tuple, got.collect())) == [(1, 2, 'a "b"', "x\r", None), (1, 3, None, "", None)]


def test_estimated_bills_count_an_empty_id(spark):
    sales = spark.createDataFrame([(b, 1.0, "u") for b in ("", "1", "2", "2", None)], "order_id string, amount double, upc string")
    assert approximate.approx_hourly_unique_bills(sales.withColumn("k", F.lit(1)), ["k"]).first().est_unique_bills == 3


def test_estimated_pairs_are_within_their_error(spark, sf001):
    exact = {(r.lhs, r.rhs): r.support for r in baskets.association_rules(spark, sf001, 0.0008, 0.0).collect() if r.lhs < r.rhs}
    found = {(r.item_a, r.item_b): r.est_support for r in baskets.approx_frequent_pairs(spark, sf001).collect()}
    assert all(abs(exact[p] - s) <= 1e-4 for p, s in found.items())
    assert all(p in found for p, s in exact.items() if s >= 0.0012)


def test_graph_ends_are_its_vertices(spark, data_root):
    small = str(data_root / "sf0.001")
    edges, vertices = baskets.top_lift_rule_graph(spark, small), baskets.rule_graph_vertices(spark, small)
    ends = {(e.src_kind, e.src) for e in edges.collect()} | {(e.dst_kind, e.dst) for e in edges.collect()}
    assert sorted(ends) == sorted((v.kind, v.label) for v in vertices.collect())


def test_rules_table_is_written_in_rank_order(spark, data_root):
    path = _fresh("rules")
    table = baskets.rules_table(spark, str(data_root / "sf0.001"), path)
    written = [int(r["rank"]) for r in spark.read.option("header", True).option("escape", '"').csv(path).collect()]
    assert sorted(written) == list(range(1, table.count() + 1))


def test_cashier_rates_are_ratios_of_sums(spark):
    # Made up: two tills and two cashiers, money in whole dollars.
    rows = [(1, 1, 7, "sale", 10), (1, 1, 7, "deduction", -5), (1, 1, 8, "sale", 30), (1, 2, 7, "deduction", -1), (None, 2, 8, "sale", 2)]
    lines_ = spark.createDataFrame(rows, "store_number int, register int, cashier_id long, line_class string, amount long")
    got = {tuple(r)[:3]: tuple(r)[5:] for r in registers.cashier_error_rates(lines_).collect()}
    assert got == {
        (1, 1, 7): (0.5, 5 / 40, 6 / 10), (1, 1, 8): (0.0, 5 / 40, 0.0), (1, 2, 7): (None, None, 6 / 10), (None, 2, 8): (0.0, 0.0, 0.0),
    }


def test_sale_lines_of_history_keep_their_total(spark, sf001):
    from tillsight.plans.trends import weekly_store_trend

    total = cleaning.sale_lines(tables.read_receipt_history(spark, sf001)).agg(F.sum("amount")).first()[0]
    assert weekly_store_trend(spark, sf001).agg(F.sum("sales")).first()[0] == total
    assert sale_lines(spark, sf001).count() > 0
