"""License notices in documents.

Runs of words of known notices form an inverted index: of long notices the winnowed ones, the
smaller hash of every two neighbours, and of short notices all. Where a document shares as many of
them in about the right places as a notice within the limit must keep, the notice is aligned with
the words there within a band, so changed, missing and added words are allowed for.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tillsight.llm.columns import for_tasks, map_texts
from tillsight.llm.known_licenses import known_notices
from tillsight.llm.passages import FOLD, WindowIndex, words_of

LONG = 40  # words from which a notice may drift by an eighth of its length
NAMED = 60

TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*([(]*[A-Za-z0-9][A-Za-z0-9.+:-]*(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[A-Za-z0-9][A-Za-z0-9.+:-]*)*)")

LABEL = re.compile(rb"(?m)^[^\w\n]*Licen[sc]e:[ \t]*([A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9])[.,;]?[ \t\r]*$")

# Common license notices by SPDX identifier; a license may have several.
NOTICES = (
    ("All-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *known_notices(),
)


IDENTIFIERS = {name for name, _ in NOTICES}


def tagged(text: bytes) -> Iterator[tuple[str, int, int]]:
    """``license, start, end`` in bytes of each license that an SPDX tag or a line ``License: name`` names."""
    for label in LABEL.finditer(text):
        if label[1].decode() in IDENTIFIERS:
            yield label[1].decode(), label.start(1), label.end(1)
    for tag in TAG.finditer(text):
        for name in re.finditer(rb"(WITH[ \t(]+)?([A-Za-z0-9][A-Za-z0-9.+:-]*)", tag[1]):
            if not name[1] and name[2] not in (b"AND", b"OR"):
                yield name[2].decode().rstrip(".:-"), tag.start(), tag.end()


def align(notice: list[int], text: list[int], at: int, band: int) -> tuple[int, int, int]:
    """Best alignment of ``notice`` with the words of ``text`` from about ``at``: matched words,
    and the first matched place and the one after the last. Places may drift by ``band``."""
    # A cell is (matched words less changed, added and missing ones, matched, first, end).
    nothing = (0, 0, -1, -1)
    row = [nothing] * (2 * band + 1)
    best = nothing
    for i, word in enumerate(notice):
        new = []
        for j in range(2 * band + 1):
            place = at + i + j - band
            score, matched, first, end = row[j]
            if 0 <= place < len(text) and text[place] == word:
                cell = (score + 1, matched + 1, place if first < 0 else first, place + 1)
            else:
                cell = (score - 1, matched, first, end)
            if j + 1 < len(row):  # the notice's word is missing
                cell = max(cell, (row[j + 1][0] - 1, *row[j + 1][1:]))
            if j:  # the text has a word more
                cell = max(cell, (new[j - 1][0] - 1, *new[j - 1][1:]))
            new.append(cell)
        row = new
        best = max(best, *row)
    return best[1:]


def align_long(notice: list[int], text: list[int], at: int, band: int) -> tuple[int, int, int]:
    """As ``align``, for a long notice: the most words in common and in order, each at most ``band``
    places from where a notice that starts at ``at`` has it. A row of the table is the bits of one number."""

    def common(notice: list[int], part: list[int], ahead: int) -> tuple[int, int]:
        """Their number, and how much of ``part`` they need. Its first word is the notice's word ``ahead``."""
        of, full, near = defaultdict(int), (1 << len(notice)) - 1, (1 << 2 * band + 1) - 1
        for i, word in enumerate(notice):
            of[word] |= 1 << i
        row, needed, zeros = full, 0, 0
        for place, word in enumerate(part):
            if word in of:
                low = ahead + place - band
                both = row & of[word] & (near << low if low >= 0 else near >> -low)
                new = ((row + both) | (row - both)) & full
                if new != row and (now := len(notice) - new.bit_count()) > zeros:
                    needed, zeros = place + 1, now
                row = new
        return zeros, needed

    n, start = len(notice), max(0, at)
    matched, needed = common(notice, text[start : at + n + band], start - at)
    end = start + needed
    return matched, end - common(notice[::-1], text[start:end][::-1], n - end + at)[1], end


def winnowed(hashes: np.ndarray) -> list[int]:
    """Places of the smaller of every two neighbouring hashes."""
    if len(hashes) < 2:
        return list(range(len(hashes)))
    return np.unique(np.arange(len(hashes) - 1) + (hashes[1:] < hashes[:-1])).tolist()


def windows_left(places: list[int], k: int, edits: int) -> int:
    """How many of the windows of ``k`` words at ``places`` any ``edits`` changed words leave alone, at least."""
    taken = [np.zeros(edits + 1, np.int64)]  # by number of edits, up to each place
    for i, place in enumerate(places):
        hit = i + 1 - bisect_left(places, place - k + 1)
        taken = [*taken, np.maximum(taken[-1], np.r_[0, hit + taken[-hit][:-1]])][-k:]
    return len(places) - int(taken[-1][-1])


class Notices:
    """Known notices, ready to be looked for in texts."""

    def __init__(self, notices: tuple[tuple[str, str], ...], coverage: float, band: int):
        self.coverage, self.band = coverage, band
        self.groups = []
        for k, chosen in ((3, lambda n: n >= LONG), (2, lambda n: n < LONG)):
            group = [(name, text) for name, text in notices if chosen(len(words_of(text.encode())))]
            index = WindowIndex([words_of(text.encode()) for _, text in group], k, winnowed if k == 3 else None)
            naming = [self._naming(text, index) for _, text in group]
            self.groups.append((k, [name for name, _ in group], index, naming, self._least(index)))

    def _naming(self, text: str, index: WindowIndex) -> set[int]:
        """Words that name the license and its version: those with a capital or a digit, but for the first,
        and the words of "or later"."""
        if len(words_of(text.encode())) >= NAMED:
            return set()
        words = re.findall(r"\b(?:[A-Z]|[0-9])\w*", text[1:]) + ["or", "later"] * ("later" in text)
        return {index.vocabulary[w] for word in words for w in words_of(word.encode())}

    def _least(self, index: WindowIndex) -> list[int]:
        """Indexed windows that a passage within the limit keeps of each notice, with some words added."""
        places = defaultdict(list)
        for windows in index.places.values():
            for t, there in windows:
                places[t].append(there)
        least = []
        for t, notice in enumerate(index.numbers):
            n, k = len(notice), index.k
            changed = int((1 - self.coverage) * n + 1e-9)
            if n >= LONG:
                left = windows_left(sorted(places[t]), k, changed + 1 + n // 16)
            else:  # an added word takes one window less than a changed one
                left = n - k + 1 - k * changed - (k - 1) * (1 + n // 16)
            least.append(max(1, left))
        return least

    def found(self, texts: list[bytes]) -> dict[int, list[tuple[int, int, int, float, str]]]:
        """For each text with notices ``first, end, matched, coverage, license`` in words, in order."""
        spans = defaultdict(list)
        whole: dict[int, list[tuple[int, int]]] = defaultdict(list)  # passages where no shorter notice counts, in order
        for k, names, index, naming, least in self.groups:
            for i, words, hits in index.shared(texts):
                drifts, windows = defaultdict(list), defaultdict(set)
                for place, t, there in hits:
                    drifts[t].append(place - there)
                    windows[t].add(there)
                for t in sorted(drifts, key=lambda t: -len(index.numbers[t])):
                    if len(windows[t]) < least[t]:
                        continue
                    notice, equal = index.numbers[t], []
                    for matched, first, end in self._passages(notice, words, sorted(drifts[t]), least[t], naming[t], whole[i]):
                        if matched >= self.coverage * len(notice) and naming[t] <= set(words[first:end]):
                            spans[i].append((-matched, -matched / len(notice), first, end, names[t]))
                            if matched == len(notice) == end - first:
                                equal.append((first, end))
                    if equal:
                        whole[i] = _joined(whole[i] + equal)
            if k == 3:
                for i, found in spans.items():
                    whole[i] = _joined(whole[i] + [(first, end) for less, _, first, end, _ in found if -less >= LONG])
        return {i: _apart(s) for i, s in spans.items()}

    def _passages(self, notice: list[int], words: list[int], drifts: list[int], least: int, naming: set[int], whole: list[tuple[int, int]]):
        """``matched, first, end`` of the notice where enough of its windows are."""
        n = len(notice)
        slack = self.band if n < LONG else max(self.band, n // 8)
        last = None
        for at in drifts if n >= LONG else _peaks(drifts, min(slack, (n - 1) // 2)):
            if n >= LONG and last is not None and at <= last + slack // 2:
                continue
            if bisect_right(drifts, at + slack) - bisect_left(drifts, at if n >= LONG else at - slack) < least:
                continue
            last = at
            inside = bisect_right(whole, (at, len(words))) - 1
            if inside >= 0 and at + n <= whole[inside][1]:
                continue
            if not naming <= set(words[max(0, at - slack) : at + n + 2 * slack]):
                continue
            if at >= 0 and words[at : at + n] == notice:
                yield n, at, at + n
            elif n < LONG:
                yield align(notice, words, at, self.band)
            else:
                yield align_long(notice, words, at, slack)


def _peaks(drifts: list[int], apart: int) -> Iterator[int]:
    """The most frequent numbers, each more than ``apart`` from those before."""
    near: set[int] = set()
    for at, _ in Counter(drifts).most_common():
        if at not in near:
            near.update(range(at - apart, at + apart + 1))
            yield at


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, without those inside others."""
    kept: list[tuple[int, int]] = []
    for first, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not kept or end > kept[-1][1]:
            kept.append((first, end))
    return kept


def _apart(spans: list[tuple]) -> list[tuple[int, int, int, float, str]]:
    """Of spans that overlap the one with the most matched words, or else the best covered."""
    taken: list[tuple] = []
    for less, share, first, end, name in sorted(spans):
        k = bisect(taken, (first,))
        if (not k or taken[k - 1][1] <= first) and (k == len(taken) or end <= taken[k][0]):
            taken.insert(k, (first, end, -less, -share, name))
    return taken


def license_notices(
    df: DataFrame,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    band: int = 4,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, license, coverage, start, end`` for each notice found.

    ``coverage`` is the share of the notice's words that match in order. ``start`` and ``end``
    count code points; the end is exclusive. Case and ASCII punctuation are ignored. In notices
    of under ``NAMED`` words, those that name the license and its version must be there. Of notices
    that overlap in a text the one with the most matched words counts. Null and empty texts have
    none, and an empty table gives an empty result. Notices of one word match nothing. SPDX tags give a
    row for each license they name, and so do lines like ``License: MIT``. Repeated rows each give their
    own rows; other columns are ignored. Of notices that match equally well the first by place and name counts. ``notices`` go to every task, so keep them to a few thousand.
    """
    shared = for_tasks(df, Notices(notices, coverage, band))

    def found(ids: list, texts: list[bytes]):
        for i, taken in shared().found(texts).items():
            places = [m.span() for m in re.finditer(rb"\S+", texts[i].translate(FOLD))]
            done = chars = 0  # bytes and code points before the place reached
            for first, end, _, share, name in taken:
                a, b = places[first][0], places[end - 1][1]
                start = chars + len(texts[i][done:a].decode())
                done, chars = b, start + len(texts[i][a:b].decode())
                yield ids[i], name, share, start, chars
        for i, text in enumerate(texts):
            for name, a, b in tagged(text):
                start = len(text[:a].decode())
                yield ids[i], name, 1.0, start, start + len(text[a:b].decode())

    id_type = df.select(id_col).schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, license string, coverage double, start bigint, end bigint"
    return map_texts(df, schema, found, id_col, text_col)
