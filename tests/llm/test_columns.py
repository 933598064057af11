"""How documents reach the tasks."""

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tillsight.llm.columns import TEXTS_AT_ONCE, map_texts, parted_by_ids


def test_documents_come_some_at_a_time(spark):
    docs = documents(spark, [str(k) for k in range(3 * TEXTS_AT_ONCE)]).coalesce(1)
    rows = map_texts(docs, "id long, together int", lambda ids, texts: [(i, len(texts)) for i in ids]).collect()
    assert sorted(r.id for r in rows) == list(range(3 * TEXTS_AT_ONCE))
    assert max(r.together for r in rows) <= TEXTS_AT_ONCE


def test_parts_by_ids_lose_no_row_and_no_listed_id(spark):
    docs = spark.range(-20_000, 20_000).select(F.when(F.col("id") != 7, F.col("id")).alias("doc_id"))
    for ids in (docs.where("doc_id % 10 = 0"), docs.where("false")):
        perhaps, others = parted_by_ids(docs, ids)
        rest = {r.doc_id for r in others.collect()}
        listed = {r.doc_id for r in ids.collect()}
        assert not rest & listed and perhaps.count() + others.count() == 40_000
        assert perhaps.count() <= len(listed) + 40_000 / 8
