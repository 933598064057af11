"""Tables that jobs write beside their result, read back as other programs would. Rows are made up."""

from __future__ import annotations

import csv
import glob
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tillsight.functions import parsing
from tillsight.operators import cleaning
from tillsight.plans import baskets, breakdowns
from tillsight.sources.tables import RAW_LINE_COLUMNS
from tillsight.streaming import clean_stream

SATURDAY_5PM = "1500742800000"
NAMES = ['PIPE 5" LONG, STEEL', 'say "hi"', " padded ", "back\\slash", "plain"]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Twelve Saturday bills of store 2222 that hold the same five products, and one of another day."""
    rows = [
        (f"{bill}+{n}", f"b{bill}", SATURDAY_5PM, "2222", str(10 + n % 2), "1", f"{n}", name, name, "2.50")
        for bill in range(12)
        for n, name in enumerate(NAMES)
    ]
    rows.append(("x", "other", "1500667200000", "2222", "10", "1", "9", "late", "late", "30.00"))
    path = tmp_path_factory.mktemp("shop")
    spark.createDataFrame(rows, ",".join(f"{c} string" for c in RAW_LINE_COLUMNS)).write.parquet(str(path / "receipt_lines.parquet"))
    return str(path)


def test_rules_export_reads_back_in_other_programs(spark, shop, tmp_path):
    rows = baskets.rules_table(spark, shop, str(tmp_path / "rules")).orderBy("rank").collect()
    found = []
    for part in sorted(glob.glob(str(tmp_path / "rules" / "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as f:
            found += list(csv.DictReader(f))
    assert len(found) == len(rows) == 20
    for got, row in zip(found, rows):
        assert list(got) == ["rank", "rules", "support", "confidence", "lift", "count"]
        assert (int(got["rank"]), got["rules"], float(got["lift"]), int(got["count"])) == (row["rank"], row["rules"], row["lift"], row["count"])
    assert {r["rules"] for r in rows} == {f"{{{a}}} => {{{b}}}" for a in NAMES for b in NAMES if a != b}


def test_rule_graph_vertices_are_written(spark, shop, tmp_path):
    edges = baskets.top_lift_rule_graph(spark, shop, out_dir=str(tmp_path)).collect()
    vertices = {(r["kind"], r["label"]): r for r in spark.read.parquet(str(tmp_path / "rule_graph_vertices")).collect()}
    assert vertices.keys() == {(e[f"{end}_kind"], e[end]) for e in edges for end in ("src", "dst")}
    assert all(vertices["rule", e["dst"]]["support"] == e["support"] for e in edges if e["dst_kind"] == "rule")


def test_what_sold_in_the_peak_is_written(spark, shop, tmp_path):
    breakdowns.saturday_peak_drilldown(spark, shop, out_dir=str(tmp_path))
    products = spark.read.parquet(str(tmp_path / "peak_product_summary")).collect()
    assert {(r["department"], r["description"], r["sales"]) for r in products} == {
        (10 + n % 2, name, Decimal("30.00")) for n, name in enumerate(NAMES)
    }
    leading = spark.read.parquet(str(tmp_path / "peak_leading_departments")).orderBy("rank").collect()
    assert [r["department"] for r in leading] == [10, 11]


def test_only_plain_numbers_parse(spark):
    good = {" 95 ": 95, "95.0": 95, "+95": 95, "9.5e1": 95, "-3": -3}
    bad = ["95\t", "\n95", "95\x00", "٩٥", "9 5", "95,0", "95f", "NaN", "0x5", "", " ", "-", "e5", "1 "]
    texts = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
    got = {r["t"]: r[1:] for r in texts.select("t", parsing.whole_int(texts.t), parsing.money(texts.t), parsing.epoch_ms(texts.t)).collect()}
    for text, value in good.items():
        assert got[text] == (value, Decimal(value), value)
    assert all(got[text] == (None, None, None) for text in [*bad, None])


def test_line_classes_are_written_without_sorting(spark, tmp_path, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(name), []
    write, run = DataFrameWriter.parquet, clean_stream.run_available
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(name)), write(self, *a, **k))[1])
    monkeypatch.setattr(clean_stream, "run_available", lambda *a: (seen.append(spark.conf.get(name)), run(*a))[1])
    columns = ",".join(f"{c} string" for c in RAW_LINE_COLUMNS)
    raw = spark.createDataFrame([("a", "b", "1500000000000", "1", "5", "1", "u", "n", "d", amount) for amount in ("1", "-1", "x")], columns)
    paths = cleaning.write_line_classes(cleaning.clean_lines(raw), raw, str(tmp_path / "classes"))
    assert seen[0] == "4" and spark.read.parquet(paths["all"]).count() == 3
    raw.write.parquet(str(tmp_path / "receipt_lines"))
    seen.clear()
    assert clean_stream.stream_clean_lines(spark, str(tmp_path), str(tmp_path / "out")).count() == 3
    assert seen[0] == "4" and spark.conf.get(name) == before


def test_more_lines_are_compared_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_AT_ONCE", 10)
    lines = spark.range(200).selectExpr("CAST(id % 100 AS string) AS line_id", "CAST(id % 100 AS string) AS name")
    distinct = cleaning.dedupe_by_line_id(lines)
    assert distinct.rdd.getNumPartitions() == 21 and distinct.count() == 100
