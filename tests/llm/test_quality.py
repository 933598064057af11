"""Quality statistics against a plain count, and the trees on held-out rows."""

import re
from collections import Counter

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillsight.llm import boosted_trees
from tillsight.llm.quality import judge_quality

LONG = prose(3, 60)
TEXTS = [*ODD_TEXTS, LONG, LONG + " " + prose(4, 15) + "\n" + LONG, f"{LONG}\n{LONG}\n \n \nb\nb ", "a # | <é> " * 9]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_counts_and_base_rule(spark):
    rows = judge_quality(documents(spark, TEXTS), labels_of(spark, [(0, None, 0)])).collect()
    for r in rows:
        want = plain_counts(TEXTS[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed)  # no label: the base rule alone decides
    assert len(rows) == len(TEXTS)


def test_learns_junk_and_handles_empty_and_repeated_rows(spark):
    good = [prose(k, 50 + k) for k in range(80)]
    junk = [re.sub(" ", "### ", t) for t in good]
    docs = documents(spark, good + junk)
    labels = labels_of(spark, [(i, int(i < 80), 0) for i in range(160) if i % 2] * 2)
    rows = judge_quality(docs, labels).collect()
    assert len(rows) == 160 and all(r.kept == (r.doc_id < 80) for r in rows)
    assert judge_quality(docs.where("doc_id < 0"), labels).count() == 0
    assert judge_quality(docs.union(docs), labels.where("doc_id < 0")).count() == 320


def test_trees_keep_monotonic_constraints():
    r = np.random.default_rng(0)
    x = r.random((3000, 3))
    y = (np.sin(7 * x[:, 0]) / 2 + x[:, 1] + r.normal(0, 0.2, 3000) > 0.6).astype(float)
    trees = boosted_trees.fit(x[:2000], y[:2000], np.array([-1, 1, 0]))
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.7
    grid = np.linspace(0, 1, 200)
    for feature, sign in ((0, -1), (1, 1)):
        for row in x[:50]:
            line = np.repeat(row[None], 200, 0)
            line[:, feature] = grid
            assert (sign * np.diff(trees.probability(line)) >= -1e-12).all()
