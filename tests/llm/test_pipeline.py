"""The corpus pipeline and its stages on documents made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import prose

pipeline = pytest.importorskip("corpus_pipeline")

LEAK = "which of these seven rivers crosses the old border twice before it finally reaches the northern sea"


def text(seed, lines=6):
    return "\n".join(prose(1000 * seed + n, 40) for n in range(lines))


def near_copy(seed, changed):
    r, lines = random.Random(seed), [line.split() for line in text(seed).split("\n")]
    for k in range(changed):
        line = r.choice(lines)
        line[r.randrange(len(line))] = f"changed{k}"
    return "\n".join(map(" ".join, lines))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Sixty sound documents (ids to 59), copies of some (100 and 200 on), leaks (300 on) and junk (400 on)."""
    texts = {k: text(k) for k in range(60)}
    texts |= {100 + k: text(k) for k in range(10)}
    texts |= {200 + k: near_copy(k, 6) for k in range(20, 40)}
    texts |= {300 + k: f"{text(70 + k)}\n{LEAK}" for k in range(5)}
    texts |= {400: "too short", 401: "", 402: None, 403: "again and again " * 200}
    rows = [(i, t, "en", "web", None if t is None else len(t), "x", "x") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, __gone string"
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, schema).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 400), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_each_stage_alone(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(pipeline.STAGES)
    left = {name: stage(spark, docs, tables) for name, stage in stages.items()}
    assert all(df.columns == docs.columns for df in list(left.values())[:-1])
    assert ids(left["quality rules"]) == ids(docs.where("doc_id < 400"))
    assert not ids(left["line dedup"]) & set(range(100, 110)) and set(range(60)) <= ids(left["line dedup"])
    assert not ids(left["near duplicates"]) & set(range(100, 110)) and set(range(60)) <= ids(left["near duplicates"])
    assert ids(docs) - ids(left["benchmark decontamination"]) == set(range(300, 305))
    assert left["piece encoding"].count() == docs.count()


def test_whole_pipeline_leaves_no_copies(spark, tables):
    out = pipeline.run(spark, tables)
    found = ids(out)
    assert set(range(60)) <= found and not found & {*range(100, 110), *range(400, 404)}
    # The first leak goes with its document; the others were repeated lines before.
    assert 300 not in found and not out.where(F.col("text").contains(LEAK)).count()
    # Near copies have six words of 240 changed; nothing of at least nine in ten of them is left.
    assert len(found & set(range(220, 240))) <= 2


def test_line_stage_drops_lines_changed_at_both_ends(spark):
    line = prose(9, 40).split()
    changed = ["new", *line[1:20], "new", *line[21:39], "new"]
    docs = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(changed) + "\nanother line")], "doc_id long, text string")
    rows = pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [" ".join(line), "another line"]


def test_stages_that_drop_few_documents_leave_the_texts_in_place(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name in ("quality rules", "near duplicates", "benchmark decontamination"):
        plan = dict(pipeline.STAGES)[name](spark, docs, tables)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan, name


def test_stages_take_repeated_and_missing_ids(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 3")
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    for name in ("quality rules", "near duplicates"):
        left = dict(pipeline.STAGES)[name](spark, docs, tables).select("doc_id").collect()
        assert sorted(r["doc_id"] for r in left) == [0, 0, 1, 1, 2, 2], name


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
