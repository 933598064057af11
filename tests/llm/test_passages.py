"""License notices and benchmark passages in made-up documents."""

import random
from itertools import product

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from tillsight.llm.decontamination import leaked_passages, tiles
from tillsight.llm.known_licenses import TEXTS
from tillsight.llm.licenses import NOTICES, align_long, license_notices, windows_left, winnowed


def plain_tiles(text, item, least):
    """Longest common runs by comparing every pair of places."""
    text, item, total = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and text[a + n] >= 0:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return total
        total += n
        text[a : a + n], item[b : b + n] = [-1] * n, [-2] * n


def test_tiles_equal_all_pairs():
    r = random.Random(2)
    for _ in range(150):
        item = [r.randrange(4) for _ in range(r.randrange(1, 14))]
        text = [r.randrange(-1, 4) for _ in range(25)] + item[6:] + item[:6]
        found = tiles(text, item, 3)
        assert all(text[a : a + n] == item[b : b + n] for a, b, n in found)
        for k, span in ((0, 25 + len(item)), (1, len(item))):
            used = [p for f in found for p in range(f[k], f[k] + f[2])]
            assert len(used) == len(set(used)) and all(p < span for p in used)
        longest = lambda: plain_tiles(text, item, 3)
        assert (longest() > 0) == bool(found)


def test_leaks_whole_reordered_and_in_blocks(spark):
    items = [prose(k, 30) for k in range(6)]
    words = items[1].split()
    texts = [
        *ODD_TEXTS,
        prose(50, 80) + " " + items[0].upper().replace(" ", ", ") + " " + prose(51, 80),
        " ".join(words[15:] + prose(52, 9).split() + words[:15]),
        prose(53, 40) + " " + " ".join(items[2].split()[:12]),
        items[3] + " " + items[4],
        prose(54, 400),
    ]
    n = len(ODD_TEXTS)
    rows = [(k, t) for k, t in enumerate(items)] + [(7, None), (8, ""), (9, "a word")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    for block in (32 << 20, 100):
        got = leaked_passages(documents(spark, texts), benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id - n, r.item_id) for r in got) == [(0, 0), (1, 1), (3, 3), (3, 4)]
    assert leaked_passages(documents(spark, texts), benchmark.where("item_id < 0")).count() == 0
    assert leaked_passages(documents(spark, texts).where("doc_id < 0"), benchmark).count() == 0


def test_notices_are_found_with_their_spans(spark):
    changed = NOTICES[4][1].replace("work is", "fine work is")
    texts = [*ODD_TEXTS, *(f"é {prose(k, 20)}\n{text} {prose(k, 5)}" for k, (_, text) in enumerate(NOTICES)), changed + " x " + changed]
    rows = license_notices(documents(spark, texts)).collect()
    n = len(ODD_TEXTS)
    assert sorted((r.doc_id - n, r.license) for r in rows) == sorted(
        [*((k, name) for k, (name, _) in enumerate(NOTICES)), (len(NOTICES), "GPL-3.0-only"), (len(NOTICES), "GPL-3.0-only")]
    )
    for r in rows:
        if r.doc_id - n < len(NOTICES):
            assert r.coverage == 1 and NOTICES[r.doc_id - n][1].startswith(texts[r.doc_id][r.start : r.end])
    many = "é ".join([NOTICES[4][1] + " "] * 5_000)
    rows = license_notices(documents(spark, [many])).collect()
    assert len(rows) == 5_000 and {many[r.start : r.end] for r in rows} == {NOTICES[4][1].rstrip(".")}
    assert license_notices(documents(spark, ["all rights"]).where("doc_id < 0")).count() == 0


def test_a_changed_word_anywhere_in_a_short_notice(spark):
    texts = ["Released under our MIT License.", "Published under the MIT License.", "Released under the Elm License.", "under the"]
    rows = license_notices(documents(spark, texts), NOTICES[:7]).collect()
    assert [(r.doc_id, r.license, r.coverage) for r in rows] == [(0, "MIT", 0.8), (1, "MIT", 0.8)]


def test_headers_tags_and_full_texts_of_common_licenses(spark):
    gpl = (TEXTS / "GPL-2.0-only.txt").read_text()
    mit = (TEXTS / "MIT.txt").read_text()
    sa = (TEXTS / "CC-BY-SA-4.0.txt").read_text().split()
    del sa[100::50]
    header = (
        "This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2\n# of the License, or (at your option) any later version."
    )
    want = {
        "It is under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Available under the Mozilla Public License 2.0": ["MPL-2.0"],
        "Text under a Creative Commons Attribution-ShareAlike 4.0 licence": ["CC-BY-SA-4.0"],
        header: ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause\nint a;": ["GPL-2.0-only", "BSD-2-Clause"],
        "é " + gpl + " x " + mit: ["GPL-2.0-only", "MIT"],
        " ".join(sa): ["CC-BY-SA-4.0"],
        "under the weather, under the license of the poet": [],
    }
    rows = license_notices(documents(spark, list(want))).collect()
    assert [[r.license for r in rows if r.doc_id == i] for i in range(len(want))] == list(want.values())


def test_names_and_versions_of_licenses(spark):
    want = {
        "Dual licensed under the GPL 2.0 or the MIT License.": ["GPL-2.0-only", "MIT"],
        "Available under the GPL-3.0 or a commercial license.": ["GPL-3.0-only"],
        "Under the GNU General Public License, version 2, not any later version.": ["GPL-2.0-only"],
        "Under the GNU General Public License, version 2 or any later version.": ["GPL-2.0-or-later"],
        "Licensed under GPLv3.": ["GPL-3.0-only"],
        "Licensed under GPLv3 or later.": ["GPL-3.0-or-later"],
        "A tool.\n# License: MIT\nimport os": ["MIT"],
        "Licensed under MIT": ["MIT"],
        "License: see below. He worked under MIT professors.": [],
    }
    rows = license_notices(documents(spark, list(want))).collect()
    assert [[r.license for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i] for i in range(len(want))] == list(want.values())


def plain_common(notice, text, at, band):
    """Most words in common and in order, within the band, by the full table."""
    table = [[0] * (len(text) + 1) for _ in range(len(notice) + 1)]
    for i, word in enumerate(notice, 1):
        for j, other in enumerate(text, 1):
            same = word == other and abs(j - at - i) <= band
            table[i][j] = max(table[i - 1][j], table[i][j - 1], table[i - 1][j - 1] + same)
    return table[-1][-1]


def test_long_notices_are_aligned_within_the_band():
    r = random.Random(4)
    for _ in range(300):
        notice = [r.randrange(12) for _ in range(40)]
        passage = [w for w in notice if r.random() > 0.1]
        passage[10:10] = [r.randrange(12) for _ in range(r.randrange(4))]
        before = [r.randrange(12) for _ in range(r.randrange(9))]
        text, at = before + passage + [r.randrange(12) for _ in range(20)], len(before) - r.randrange(4)
        matched, first, end = align_long(notice, text, at, 6)
        seen = text[: max(0, at) + 46]
        assert matched == plain_common(notice, [-1] * max(0, at) + seen[max(0, at) : at + 46], at, 6)
        assert matched == plain_common(notice, [-1] * first + text[first:end], at, 6)


def test_windows_that_changed_words_leave():
    r = random.Random(6)
    for _ in range(40):
        hashes = np.array([r.randrange(50) for _ in range(10)], np.uint64)
        places = winnowed(hashes)
        assert all(i in places or i + 1 in places for i in range(9))
        for edits in range(3):
            left = (sum(not any(p <= e < p + 3 for e in at) for p in places) for at in product(range(12), repeat=edits))
            assert windows_left(places, 3, edits) == min(left)
