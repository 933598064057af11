"""Shards of equal bytes: whole, balanced and gapless."""

from collections import defaultdict
from zlib import crc32

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillsight.llm.sharding import shard_documents


def shards_of(rows):
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    for rows in by.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return by


def test_bytes_are_near_equal_and_copies_stay_together(spark):
    texts = [*ODD_TEXTS[:9], *(prose(k % 500, 20 + k % 500 % 60) for k in range(1500))]
    rows = shard_documents(documents(spark, texts)).collect()
    by = shards_of(rows)
    assert sorted(by) == list(range(8))
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in enumerate(texts)
    }
    sizes = [sum(r.size for r in by[s]) for s in by]
    assert max(sizes) - min(sizes) <= 2 * max(3 * max(r.size for r in rows), 0.01 * sum(sizes) / 8)
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r.doc_id]].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_a_hot_text_is_split_evenly(spark):
    texts = ["the same words again"] * 3000 + [prose(k, 5) for k in range(600)]
    sizes = [sum(r.size for r in rows) for rows in shards_of(shard_documents(documents(spark, texts)).collect()).values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 8


def test_small_empty_and_repeated_tables(spark):
    docs = documents(spark, ["one", "two"])
    assert shard_documents(docs.where("doc_id < 0")).count() == 0
    assert len(shard_documents(docs.union(docs), shards=3).collect()) == 4
    one = shard_documents(docs, shards=1).collect()
    assert {r.shard for r in one} == {0} and sorted(r.slot for r in one) == [0, 1]
