"""Benchmark passages in documents, by greedy string tiling.

Documents and benchmark items that share a window of words are compared. The longest common
run is marked first, then the longest among what is left, until runs get shorter than a
window. The marked share of an item tells a leak even when its sentences were reordered.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import for_tasks, map_texts
from tillsight.llm.passages import WindowIndex, words_of

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def _running_hashes(words: list[int], free: list[bool], length: int):
    """Karp-Rabin hashes of the windows of free words, updated from one place to the next."""
    top, value, run = pow(_BASE, length, _PRIME), 0, 0
    for end, w in enumerate(words):
        if not free[end]:
            value = run = 0
            continue
        value, run = (value * _BASE + w + 1) % _PRIME, run + 1
        if run > length:
            value = (value - top * (words[end - length] + 1)) % _PRIME
        if run >= length:
            yield end - length + 1, value


def tiles(text: list[int], item: list[int], least: int) -> list[tuple[int, int, int]]:
    """Common runs ``place in text, place in item, length``, longest first, none overlapping.
    Words below 0 match nothing."""
    text_free, item_free = [w >= 0 for w in text], [w >= 0 for w in item]
    found, most = [], min(len(text), len(item))
    while length := _longest_common(text, item, text_free, item_free, least, most):
        places = defaultdict(list)
        for at, h in _running_hashes(item, item_free, length):
            places[h].append(at)
        marked = []
        for at, h in _running_hashes(text, text_free, length):
            for there in places.get(h, ()):
                free = all(text_free[at : at + length]) and all(item_free[there : there + length])
                if free and text[at : at + length] == item[there : there + length]:
                    marked.append((at, there, length))
                    # Words marked here end this round's windows over them at the check above.
                    text_free[at : at + length] = [False] * length
                    item_free[there : there + length] = [False] * length
                    break
        found += marked
        most = length - 1
    return found


def _longest_common(text: list[int], item: list[int], text_free: list[bool], item_free: list[bool], least: int, most: int) -> int:
    """Length of the longest run of free words that both have, from ``least`` to ``most``; 0 if there
    is none. A common run holds common runs of every smaller length, so halving finds it."""
    low, high = least - 1, min(most, _longest_run(item_free), _longest_run(text_free))
    while low < high:
        length = (low + high + 1) // 2
        known = {h for _, h in _running_hashes(item, item_free, length)}
        if any(h in known for _, h in _running_hashes(text, text_free, length)):
            low = length
        else:
            high = length - 1
    return low if low >= least else 0


def _longest_run(free: list[bool]) -> int:
    best = run = 0
    for f in free:
        run = run + 1 if f else 0
        best = max(best, run)
    return best


def _inside(starts: set[int], length: int) -> set[int]:
    return {place for start in starts for place in range(start, start + length)}


def leaked_passages(
    df: DataFrame,
    benchmark: DataFrame,
    least: int = 5,
    coverage: float = 0.6,
    block_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, coverage, runs`` for each document that holds a benchmark item.

    ``coverage`` is the share of the item's words in common runs of ``least`` words or more.
    Case and ASCII punctuation are ignored. ``benchmark`` has ``item_id, text``; it is sent to
    the tasks in blocks of about ``block_bytes``, each met by all documents, so it may be of
    any size. Items with fewer than ``least`` words, and null or empty texts on either side, match
    nothing. Repeated rows each give their own rows; other columns are ignored.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = [_leaks_of(df, items.where(part == b), least, coverage, id_col, text_col) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _leaks_of(df: DataFrame, items: DataFrame, least: int, coverage: float, id_col: str, text_col: str) -> DataFrame:
    rows = items.collect()
    index = WindowIndex([words_of(r["text"].encode()) for r in rows], least)
    shared = for_tasks(df, ([r["item_id"] for r in rows], index))

    def leaks(ids: list, texts: list[bytes]):
        item_ids, index = shared()
        for i, words, hits in index.shared(texts):
            places, places_there = defaultdict(set), defaultdict(set)
            for place, item, there in hits:
                places[item].add(place)
                places_there[item].add(there)
            for item, starts in places_there.items():
                wanted = index.numbers[item]
                # Only words inside shared windows can be in a run; a gap between them ends it.
                if len(_inside(starts, least)) < coverage * len(wanted):
                    continue
                kept, text = sorted(_inside(places[item], least)), []
                for a, b in zip([kept[0], *kept], kept):
                    text += [-1] * (b - a > 1) + [words[b]]
                found = tiles(text, wanted, least)
                share = sum(n for *_, n in found) / len(wanted)
                if share >= coverage:
                    yield ids[i], item_ids[item], share, len(found)

    types = [d.select(c).schema[0].dataType.simpleString() for d, c in ((df, id_col), (items, "item_id"))]
    schema = f"doc_id {types[0]}, item_id {types[1]}, coverage double, runs int"
    return map_texts(df, schema, leaks, id_col, text_col)
