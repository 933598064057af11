"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillsight.llm import simhash
from tillsight.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    at = list(range(len(prints)))
    for _ in prints:
        new = [min(at[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= bits) for p in prints]
        if new == at:
            return at
        at = new


def test_groups_equal_brute_force(spark):
    r = random.Random(5)
    texts = list(ODD_TEXTS)
    for k in range(12):
        words = prose(k, 300).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    r.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    assert [x.fingerprint for x in rows] == [f"{p:016x}" for p in prints]
    assert [x.component_id for x in rows] == plain_components(prints, 4)


def test_links_span_a_large_block_of_close_fingerprints():
    r = random.Random(1)
    base = r.getrandbits(64)
    prints = {base}
    while len(prints) < 400:
        flipped = r.choice(sorted(prints)) if r.random() < 0.2 else base
        for _ in range(r.randrange(1, 6)):
            flipped ^= 1 << r.randrange(64)
        prints.add(flipped)
    prints = sorted(prints)
    a, b = simhash._spanning_links(np.array(prints, np.uint64), 4)
    assert len(a) < len(prints)
    group = list(range(len(prints)))
    for _ in prints:
        for x, y in zip(a.tolist(), b.tolist()):
            group[x] = group[y] = min(group[x], group[y])
    assert group == plain_components(prints, 4)


def test_large_blocks_are_split_and_lose_no_link(spark):
    r = random.Random(3)
    base, loose = r.getrandbits(64), r.sample(range(64), 24)
    prints = set()
    while len(prints) < 500:  # variants of one text, most of them further apart than four bits
        prints.add(base ^ sum(1 << b for b in loose if r.random() < 0.2))
    prints = sorted(prints)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    classes = spark.createDataFrame(rows, "print long, first_id long")
    blocks = classes.select(F.lit(1).cast("long").alias("block"), "print", F.col("first_id").alias("id"))
    sizes = simhash._without_large_blocks(blocks, 4, 60).groupBy("block").count()
    assert sizes.agg(F.max("count")).first()[0] <= 60
    got = dict(map(tuple, connected_components(simhash.close_links(classes, 4, large=60)).collect()))
    want = plain_components(prints, 4)
    assert len(set(want)) > 1 and [got.get(i, i) for i in range(len(prints))] == want


def test_empty_table_and_repeated_ids(spark):
    docs = documents(spark, ["one two three four five", "six"])
    assert simhash.near_duplicates(docs.where("doc_id < 0")).count() == 0
    assert simhash.near_duplicates(docs.union(docs)).count() == 4


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(10, 40)] + [(5, 5), (7, 10)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(10, 40)]}
