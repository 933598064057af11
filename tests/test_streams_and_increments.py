"""Jobs without reference SQL, checked against the batch job computing the same result:
streams against their batch reports, incremental tables against one pass over all input,
and the estimates against exact counts within their error bounds."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import normalized
from tillsight.operators import cleaning
from tillsight.operators.trends import hourly_trend
from tillsight.plans import approximate, baskets, incremental, lines, registers, trends
from tillsight.plans.common import raw_lines, sale_lines
from tillsight.sources import tables, versioned
from tillsight.streaming import clean_stream, hourly_stream, pair_stream, register_stream


def _fresh(tag: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"tillsight-test-{tag}-"), "out")


def _same(actual, expected, columns=None):
    columns = list(columns or expected.columns)
    got = normalized([tuple(r) for r in actual.select(*columns).collect()])
    want = normalized([tuple(r) for r in expected.select(*columns).collect()])
    assert got == want


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_stream_clean_lines_equal_batch_cleaning(spark, tables_dir):
    streamed = clean_stream.stream_clean_lines(spark, tables_dir, _fresh("clean"))
    _same(streamed, lines.clean_receipt_lines(spark, tables_dir), cleaning.CLASSED_COLUMNS)


def test_stream_hourly_trend_equals_batch_trend(spark, tables_dir):
    streamed = hourly_stream.stream_hourly_trend(spark, tables_dir, _fresh("hourly"))
    timed = sale_lines(spark, tables_dir).filter(F.col("order_time").isNotNull())
    hours = timed.withColumn("hour_start", F.date_trunc("hour", F.col("order_time")))
    batch = hourly_trend(hours, ("store_number", "hour_start"))
    _same(streamed, batch, ["store_number", "hour_start", "unique_bills", "sales", "products"])


def test_hourly_stream_leaves_out_sales_without_a_time(spark):
    # Made up for the test: sales with a time, with none, and with text that is no time.
    top = tempfile.mkdtemp(prefix="tillsight-test-hourly-")
    raw = [("b1", "1500739200000", "1.00"), ("b1", None, "2.00"), ("b2", "noon", "4.00"), (None, "1500739200000", "8.00")]
    known = ("order_id", "order_time", "amount")
    columns = [*known, "department", *[c for c in tables.RAW_LINE_COLUMNS if c not in (*known, "department")]]
    rows = [(*r, "5", *[None] * (len(columns) - 4)) for r in raw]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{top}/receipt_lines")
    hours = hourly_stream.stream_hourly_trend(spark, top, f"{top}/out").collect()
    assert [(r.store_number, r.unique_bills, str(r.sales), r.products) for r in hours] == [(None, 1, "9.00", 0)]
    for part in ("sums", "bills"):
        assert spark.read.parquet(f"{top}/out/{part}").filter("hour_start is null").isEmpty()


def test_hourly_stream_runs_as_compiled_code(spark, sf001):
    sales = hourly_stream._hourly_sales(raw_lines(spark, sf001))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenStringSeq(sales._jdf.queryExecution().executedPlan())
    largest = max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size()))
    assert largest < 8000  # the JVM only interprets methods of more bytes


def test_stream_register_performance_equals_batch(spark, tables_dir):
    streamed = register_stream.stream_register_performance(spark, tables_dir, _fresh("registers"))
    batch = registers.register_performance(spark, tables_dir)
    _same(streamed, batch, ["register", "amount", "deduction", "error_rate", "rank"])


def test_stream_pair_counts_equal_batch_rules(spark, tables_dir):
    streamed = pair_stream.stream_pair_counts(spark, tables_dir, _fresh("pairs"))
    _same(streamed, baskets.association_rules(spark, tables_dir))


def test_stream_restart_adds_nothing_twice(spark, sf001):
    out = _fresh("restart")
    first = hourly_stream.stream_hourly_trend(spark, sf001, out)
    before = normalized([tuple(r) for r in first.collect()])
    again = hourly_stream.stream_hourly_trend(spark, sf001, out)
    assert normalized([tuple(r) for r in again.collect()]) == before


def test_incremental_trend_equals_one_pass_over_both_sources(spark, tables_dir):
    got = incremental.incremental_store_hourly_trend(spark, tables_dir, _fresh("trend"))
    from_lines = cleaning.sale_lines(raw_lines(spark, tables_dir))
    from_files = lines.ingest_files(tables.read_receipt_files(spark, tables_dir)).filter(
        F.col("line_class") == cleaning.SALE
    )
    both = from_lines.select(*cleaning.TYPED_COLUMNS).unionByName(from_files.select(*cleaning.TYPED_COLUMNS))
    _same(got, hourly_trend(both))


def test_resumable_ingest_equals_ingest_and_resumes_without_repeats(spark, tables_dir):
    out = _fresh("ingest")
    first = incremental.resumable_file_ingest(spark, tables_dir, out)
    batch = lines.ingest_receipt_files(spark, tables_dir)
    common = [c for c in batch.columns if c in first.columns]
    _same(first, batch, common)
    second = incremental.resumable_file_ingest(spark, tables_dir, out)
    assert second.count() == first.count()


def test_merge_keeps_one_row_per_line_id_with_the_later_source_winning(spark, tables_dir):
    merged = incremental.merge_lines_by_line_id(spark, tables_dir, _fresh("merge"))
    ids_lines = cleaning.clean_lines(raw_lines(spark, tables_dir)).select("line_id")
    ids_files = lines.ingest_files(tables.read_receipt_files(spark, tables_dir)).select("line_id")
    all_ids = ids_lines.unionByName(ids_files).filter(F.col("line_id").isNotNull()).distinct()
    assert merged.count() == all_ids.count()
    assert merged.select("line_id").distinct().count() == merged.count()
    in_files = ids_files.filter(F.col("line_id").isNotNull()).distinct()
    from_files = merged.join(in_files, "line_id", "left_semi")
    assert from_files.filter(F.col("source") != "files").count() == 0


def test_merge_takes_both_sources_in_at_once(spark):
    # Made up for the test: a line sent twice, one that a file corrects twice, lines without an id and an empty file.
    top = tempfile.mkdtemp(prefix="tillsight-test-merge-")
    raw = [("a", "1.00"), ("a", "1.00"), ("b", "2.00"), ("NA", "3.00")]
    columns = ["line_id", "amount", *[c for c in tables.RAW_LINE_COLUMNS if c not in ("line_id", "amount")]]
    rows = [(*r, *[None] * (len(columns) - 2)) for r in raw]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{top}/receipt_lines")
    texts = [(1, 1, "line_id\tamount"), (1, 2, "b\t5.00"), (1, 3, "b\t6.00"), (1, 4, "c\t7.00"), (1, 5, "NA\t8.00"), (2, 1, "line_id")]
    spark.createDataFrame(texts, "file_id long, line_no int, line string").write.parquet(f"{top}/receipt_files")
    for version in (0, 1):
        merged = incremental.merge_lines_by_line_id(spark, top, f"{top}/merged")
        assert sorted((r.line_id, str(r.amount), r.source) for r in merged.collect()) == [
            ("a", "1.00", "lines"), ("b", "6.00", "files"), ("c", "7.00", "files")]
        missing = spark.read.parquet(f"{top}/merged/quarantine")
        assert sorted((str(r.amount), r.source) for r in missing.collect()) == [("3.00", "lines"), ("8.00", "files")]
        assert versioned.latest_version(spark, f"{top}/merged/table") == version


def test_estimated_unique_bills_are_close_to_exact(spark, sf001):
    est = approximate.approx_hourly_unique_bills(spark, sf001)
    exact = trends.store_hourly_trend(spark, sf001)
    keys = ["store_number", "day_name", "hour_of_day"]
    # A missing store, day or hour is its own group, so keys match null-safely.
    cond = None
    for k in keys:
        c = est[k].eqNullSafe(exact[k])
        cond = c if cond is None else cond & c
    rows = est.join(exact, cond, "full").select("est_unique_bills", "unique_bills").collect()
    assert rows
    for e, x in rows:
        assert e is not None and x is not None
        assert abs(e - x) <= max(1.0, 0.03 * x)


def test_estimated_amount_quantiles_are_within_rank_error(spark, sf001):
    est = approximate.approx_amount_quantiles(spark, sf001).collect()
    amounts = sale_lines(spark, sf001).select("store_number", F.col("amount").cast("double").alias("a")).toPandas()
    assert est
    for row in est:
        vals = np.sort(amounts.loc[amounts.store_number == row.store_number, "a"].dropna().to_numpy())
        n = len(vals)
        v = float(row.value)
        lo = np.searchsorted(vals, v, side="left")
        hi = np.searchsorted(vals, v, side="right")
        target = row.p * n
        slack = n / 10_000 + 1
        assert lo - slack <= target <= hi + slack


def test_estimated_top_products_find_every_product_over_the_threshold(spark, sf001):
    threshold = 0.01
    est = approximate.approx_top_products(spark, sf001, threshold)
    found = {(r.store_number, r.description) for r in est.collect()}
    described = sale_lines(spark, sf001).filter(F.col("description").isNotNull())
    counts = described.groupBy("store_number", "description").count()
    totals = described.groupBy("store_number").agg(F.count(F.lit(1)).alias("n"))
    heavy = counts.join(totals, "store_number").filter(F.col("count") >= F.lit(threshold) * F.col("n")).collect()
    assert heavy
    for r in heavy:
        assert (r.store_number, r.description) in found
    assert len(found) <= sum(math.ceil(1 / (0.95 * threshold)) for _ in range(len({s for s, _ in found})))


def test_large_backlog_of_files_is_taken_in_with_few_commits(spark):
    files = spark.range(1000).selectExpr("id AS file_id", "1 AS line_no", "'line_id' AS line")
    groups = [sorted(r["file_id"] for r in g.collect()) for g in incremental._file_groups(files, None)]
    assert groups == [list(range(k, k + 125)) for k in range(0, 1000, 125)]
    few = [g.count() for g in incremental._file_groups(files.where("file_id < 100"), None)]
    assert few == [64, 36]
