"""Repeated lines against a comparison of every pair of lines."""

import random

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillsight.llm.line_dedup import few_words_apart, line_ends, line_marks, repeated_lines, without_repeated_lines


def edits(a, b):
    """Edit distance of two word lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def edited(r, line, most=2):
    words = line.split()
    for _ in range(r.choice([0, 1, 1, 1, most])):
        at = r.randrange(max(1, len(words)))
        words[at : at + r.choice([0, 1])] = r.choice([[], ["new"], ["other"]])
    return " ".join(words)


def test_repeated_lines_equal_all_pairs(spark):
    r = random.Random(3)
    base = [prose(k, n) for k, n in enumerate([3, 7, 8, 9, 12, 16, 32, 31, 56, 90])]
    texts = ["\n".join(edited(r, r.choice(base), 5) for _ in range(r.randrange(1, 5))) for _ in range(90)]
    texts += [*ODD_TEXTS, "  " + base[4].replace(" ", "\t"), "a a a a a a a a a", "a a a a a a a a"]
    lines = [(i, n, x.encode().split()) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    one_apart, alike = set(), set()
    for k, (i, n, words) in enumerate(lines):
        for _, _, earlier in lines[:k]:
            shorter = min(len(words), len(earlier))
            apart = edits(words, earlier) if shorter >= 8 else 0 if words == earlier else 2
            if apart <= 1:
                one_apart.add((i, n))
            if apart <= max(1, shorter // 8):
                alike.add((i, n))
    docs = documents(spark, texts)
    want = set(map(tuple, repeated_lines(docs).collect()))
    assert want == alike and len(alike - one_apart) > 5
    for row in without_repeated_lines(docs).collect():
        text = texts[row.doc_id]
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (row.doc_id, n) not in want)
        assert row.text == kept and row.dropped_lines == sum(i == row.doc_id for i, _ in want)


def test_a_text_of_very_many_lines(spark):
    lines = [f"{k // 2} line of a long table" for k in range(100_000)]
    rows = without_repeated_lines(documents(spark, ["\n".join(lines)])).collect()
    assert rows[0].text.split("\n") == lines[::2] and rows[0].dropped_lines == 50_000


def test_places_of_negative_and_large_ids(spark):
    ids = [-5, -(1 << 62), (1 << 62) + 1, 0]
    docs = spark.createDataFrame([(i, "a word\na word\nb word") for i in ids], "doc_id long, text string")
    got = sorted(map(tuple, repeated_lines(docs).collect()))
    assert got == sorted([(min(ids), 1)] + [(i, n) for i in ids if i != min(ids) for n in range(3)])


def test_few_words_apart():
    r = random.Random(1)
    for k in range(600):
        a = prose(k, r.choice([1, 6, 16, 40]))
        b = edited(r, a, 7)
        most = max(1, min(len(a.split()), len(b.split())) // 8)
        assert few_words_apart(a.encode(), b.encode()) == (edits(a.split(), b.split()) <= most), (a, b)
    assert few_words_apart(b"", b"a") and not few_words_apart(b"", b"a b")


def test_lines_one_word_apart_share_an_end():
    r = random.Random(8)
    for n in range(8, 140):
        a = prose(n, n).encode().split()
        for _ in range(10):
            b, at = list(a), r.randrange(n)
            b[at : at + r.choice([0, 1])] = r.choice([[], [b"new"]])
            assert len(b) < 8 or set(line_ends(a)) & set(line_ends(b)), (n, at, len(b))


def test_like_lines_share_a_mark_and_their_sketches_are_close():
    r = random.Random(4)
    commonness = np.random.default_rng(4).integers(0, 256, 1 << 20).astype(np.uint8)
    for n in [*range(8, 70), 127, 255, 256, 260, 287, 288, 400]:
        for _ in range(8):
            a = prose(r.random(), n).encode().split()
            b = list(a)
            for _ in range(n // 8):
                at = r.randrange(len(b))
                b[at : at + r.choice([0, 1, 1])] = r.choice([[b"new"], [b"other"], []])
            if len(b) < 8 or not few_words_apart(b" ".join(a), b" ".join(b)):
                continue
            (marks, *sketch), (others, *other) = line_marks([a, b], commonness)
            assert set(marks) & set(others), (a, b)
            assert sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(sketch, other)) <= 2 * (min(len(a), len(b)) // 8)


def test_marks_are_few_and_their_order_is_by_the_rarest_word():
    lines = [prose(n, 56).encode().split() for n in range(50)]
    commonness = np.random.default_rng(4).integers(0, 256, 1 << 20).astype(np.uint8)
    # Seven edits alter at most fourteen pairs of words. Runs that begin with rare words seldom overlap, so fewer do.
    counts = [len(set(marks) - set(line_ends(x))) for x, (marks, *_) in zip(lines, line_marks(lines, commonness))]
    assert min(counts) >= 8 and sum(counts) / len(counts) < 13


def test_a_like_that_is_not_the_earliest_with_the_same_ends(spark):
    words = prose(5, 48).split()
    ends = lambda middle: " ".join([*words[:16], *prose(middle, 16).split(), *words[32:]])
    changed = ends(7).split()
    for at in (2, 20, 45):
        changed[at] = "changed"
    rows = repeated_lines(documents(spark, [ends(6), ends(7), " ".join(changed)])).collect()
    assert [tuple(r) for r in rows] == [(2, 0)]


def test_empty_and_repeated_tables(spark):
    docs = documents(spark, ["one two\none two", "three"])
    assert without_repeated_lines(docs.where("doc_id < 0")).count() == 0
    assert without_repeated_lines(docs.union(docs)).count() == 4
