"""Lines that repeat earlier ones, exactly or but for one word in eight.

A changed word alters only the runs of three words that it stands in. With a line's runs in one order for all
lines, those with the rarest first word first, two like lines have one of their first few runs in common: so many
that their edits cannot alter them all. So lines meet by these marks, and no like pair is missed. The first and the
last words, up to half of a line, are marks too, as lines that share them are mostly alike. Very long lines have so
many runs that unlike ones would meet; they go by runs of four words instead.

Each line is first compared with the earliest line of each of its marks. Only lines that resemble none of
those are compared with every earlier line that they share a mark with, so large groups of like lines stay cheap.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillsight.llm.columns import for_tasks, map_texts, parted_by_ids, quoted, text_or_empty
from tillsight.session import write_and_read

LEAST_END = 4
WORDS_PER_EDIT = 8
LONG = 256
BYTES_AT_ONCE = 1 << 20
SKETCH = [f"sketch{k}" for k in range(4)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def line_keys(text: bytes) -> Iterator[tuple]:
    """``line, words, key, key2`` of each line that has a word, ``words`` being a list; only ``line`` if the
    text has the same words in an earlier line."""
    seen = set()
    for n, line in enumerate(text.split(b"\n")):
        if words := line.split():
            whole = xxhash.xxh3_128_intdigest(b" ".join(words))
            if whole in seen:
                yield n, None, None, None
                continue
            seen.add(whole)
            yield n, words, _signed(whole >> 64), _signed(whole & _MASK)


def marked_lines(ids: Iterable, texts: Iterable[bytes], least_words: int, commonness: np.ndarray) -> Iterator[tuple]:
    """``id, line, words, key, key2, marks`` and the sketch of each line, these two only from ``least_words`` on."""

    def finished() -> Iterator[tuple]:
        marks = iter(line_marks([x for x in lines if x], commonness))
        return ((*row, *(next(marks) if line else nothing)) for row, line in zip(rows, lines))

    nothing = (None,) * (1 + len(SKETCH))
    rows, lines, held = [], [], 0
    for i, text in zip(ids, texts):
        for n, words, *keys in line_keys(text):
            rows.append((i, n, words and len(words), *keys))
            lines.append(words if words and len(words) >= least_words else None)
            held += sum(map(len, words)) if lines[-1] else 1
            if held > BYTES_AT_ONCE:
                yield from finished()
                rows, lines, held = [], [], 0
    yield from finished()


def word_hashes(words: bytes) -> np.ndarray:
    """A hash of each word, every one of which ends with a space."""
    letters = np.frombuffer(words, np.uint8)
    after = np.flatnonzero(letters == 32) + 1
    starts = np.r_[0, after[:-1]]
    lengths = after - starts
    powers = np.r_[np.uint64(1), np.full(lengths.max() - 1, _BASE)].cumprod(dtype=np.uint64)
    sums = np.add.reduceat(letters * powers[np.arange(len(letters)) - starts.repeat(lengths)], starts)
    return _mixed(sums)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _BASE
    return hashes ^ hashes >> np.uint64(29)


def line_marks(lines: list[list[bytes]], commonness: np.ndarray) -> Iterable[tuple]:
    """The marks of each line of 8 words or more, and a sketch of 256 bits in four numbers.

    Lines that k edits make equal have a mark in common, and sketches that differ in 2 k bits at most.
    ``commonness`` decides which marks are taken, and must be the same for all lines.
    """
    if not lines:
        return ()
    lengths = np.array([len(x) for x in lines])
    words = word_hashes(b"".join(b" ".join(x) + b" " for x in lines))
    # Each bit tells whether an odd number of words fell on it.
    bits, part = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(3)
    sketch = [np.bitwise_xor.reduceat(bits * (part == k), lengths.cumsum() - lengths).view(np.int64).tolist() for k in range(len(SKETCH))]

    of, marks = np.arange(len(lines)).repeat(lengths), [line_ends(x) for x in lines]
    # A line of fewer words than LONG may be like one that has an eighth more.
    for size, members in ((3, lengths < LONG + LONG // WORDS_PER_EDIT), (4, lengths >= LONG)):
        if members.any():
            for line, found in zip(np.flatnonzero(members).tolist(), _rarest_runs(words[members[of]], lengths[members], size, commonness)):
                marks[line] = [*{*marks[line], *found}]
    return zip(marks, *sketch)


def _rarest_runs(words: np.ndarray, lengths: np.ndarray, size: int, commonness: np.ndarray) -> Iterator[list[int]]:
    """Hashes of each line's first runs of ``size`` words by commonness of the first word, more than its edits may alter."""
    runs = len(words) - size + 1
    hashes = words[:runs]
    for k in range(1, size):
        hashes = hashes * _BASE + words[k : k + runs]
    # In order of line, commonness and hash, without the runs that go on into the next line.
    of = np.arange(len(lengths), dtype=np.uint64).repeat(lengths)
    inside = np.flatnonzero(of[:runs] == of[size - 1 :])
    level = commonness[words[inside] >> np.uint64(44)].astype(np.uint64)
    ranked = of[inside] << np.uint64(47) | level << np.uint64(39) | _mixed(hashes[inside]) >> np.uint64(25)
    order = np.argsort(ranked)
    first = (lengths - size + 1).cumsum() - (lengths - size + 1)
    taken = _runs_needed(inside[order], first, lengths // WORDS_PER_EDIT, size)
    marks = (ranked[order] & np.uint64((1 << 47) - 1)).view(np.int64)
    return (marks[a:b].tolist() for a, b in zip(first.tolist(), (first + taken).tolist()))


def _runs_needed(starts: np.ndarray, first: np.ndarray, edits: np.ndarray, size: int) -> np.ndarray:
    """How many of each line's runs, from ``first`` on, ``edits`` cannot all alter: more than ``size`` for each edit,
    or fewer if there is one more run than edits without a word in common. Long lines are not searched for these."""
    long = edits >= LONG // WORDS_PER_EDIT
    taken, apart = np.where(long, size * edits + 1, 0), np.zeros_like(edits)
    covered = np.zeros(starts.max() + size, bool)
    open_lines = np.flatnonzero(~long)
    while len(open_lines):
        start = starts[first[open_lines] + taken[open_lines]]
        free = ~(covered[start] | covered[start + size - 1])
        for k in range(size):
            covered[start[free] + k] = True
        taken[open_lines] += 1
        apart[open_lines] += free
        most = edits[open_lines]
        open_lines = open_lines[(apart[open_lines] <= most) & (taken[open_lines] <= size * most)]
    return taken


def word_commonness(df: DataFrame, text_col: str, rows: int = 2000, length: int = 2000) -> np.ndarray:
    """How common words are, by the first 20 bits of their hash: 8 for each doubling of their number, from the
    beginnings of some texts. A rough guide is enough, as it decides only how many lines meet by a mark,
    not which of them are found alike."""
    some = df.select(F.substring(text_or_empty(text_col), 1, length).alias("text")).limit(rows).collect()
    words = word_hashes(b"".join(w + b" " for r in some for w in r["text"].encode().split()) or b" ")
    counts = np.bincount((words >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
    return np.minimum(255, 8 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def line_ends(words: list[bytes]) -> list[int]:
    """Hashes of the first and the last words of a line, a power of two of them that fits in
    twice. Lines whose lengths differ by one word have at least one such number in common."""
    n, ends = len(words), []
    size = 1 << max(0, n.bit_length() - 2)
    for k in (size, size // 2) if n == 2 * size else (size,):
        if k >= LEAST_END:
            ends += [xxhash.xxh32_intdigest(b" ".join(w), 2 * k + side) for side, w in enumerate((words[:k], words[-k:]))]
    return ends


def few_words_apart(a: bytes, b: bytes) -> bool:
    """Whether changing, adding or leaving out a word for each ``WORDS_PER_EDIT`` of the shorter line makes
    the lines equal. Goes along the diagonals of the table of edits, as far as each number of edits
    reaches, so equal stretches are passed at once and the table is never filled."""
    a, b = a.split(), b.split()
    n, m = len(a), len(b)
    most = max(1, min(n, m) // WORDS_PER_EDIT)
    # Each edit takes at most one word from the longer line, so most unlike lines are told by their words alone.
    if abs(n - m) > most or (Counter(a) - Counter(b) if n > m else Counter(b) - Counter(a)).total() > most:
        return False
    reached: dict[int, int] = {}
    for edits in range(most + 1):
        ahead = {}
        for k in range(-edits, edits + 1):  # place in b less place in a
            i = max(reached.get(k, -2) + 1, reached.get(k + 1, -2) + 1, reached.get(k - 1, -1)) if edits else 0
            i = min(i, n, m - k)
            if i < 0 or i + k < 0:
                continue
            while i < n and i + k < m and a[i] == b[i + k]:
                i += 1
            if i == n and i + k == m:
                return True
            ahead[k] = i
        reached = ahead
    return False


@F.pandas_udf(ArrayType(StringType()))
def lines_at(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The lines of each text at the given places (from 0). Takes one pass, however many lines a text has."""
    picked = lambda lines, at: [lines[n] for n in at]
    return pd.Series([None if t is None or at is None else picked(t.split("\n"), at) for t, at in zip(texts, places)], dtype=object)


def repeated_lines(df: DataFrame, least_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line`` (from 0) of every line that has an earlier like, in order of id and line.

    Alike are lines with the same words, and lines of ``least_words`` (8 or more) that differ in at most
    one word for each eight of the shorter line. Words end at ASCII white space; lines without a word never
    repeat. Ids should be unique: rows with the same id and text repeat each other's lines nowhere, for
    they have equal places.
    """
    least = max(least_words, 2 * LEAST_END)
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, line int, words int, key bigint, key2 bigint, marks array<bigint>, {' bigint, '.join(SKETCH)} bigint"
    commonness = for_tasks(df, word_commonness(df, text_col))
    rows = lambda ids, texts: marked_lines(ids, texts, least, commonness())
    index = write_and_read(map_texts(df, schema, rows, id_col, text_col), "lines")
    again = index.where("key is null")
    # The earliest of each group of equal lines, found without bringing a very common line's copies together.
    earliest = F.min(F.struct("doc_id", "line", "words", *SKETCH, "marks")).alias("first")
    firsts = write_and_read(
        index.where("key is not null").groupBy("key", "key2").agg(earliest).select("key", "key2", "first.*"), "first-lines"
    )
    copies = index.where("key is not null").join(firsts, ["doc_id", "key", "key2"], "left_anti")
    alike = _near_lines(df, firsts.where("marks is not null"), id_col, text_col)
    return reduce(DataFrame.union, [p.select("doc_id", "line") for p in (again, copies, alike)]).distinct()


def _near_lines(df: DataFrame, lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Those of the different ``lines`` that have an earlier like."""
    place = F.struct("doc_id", "line").alias("place")
    met = lines.select(place, F.explode("marks").alias("mark")).withColumn("met", F.count("*").over(Window.partitionBy("mark")))
    sketches = lines.select(place, "words", *SKETCH)
    shared = write_and_read(met.where("met > 1").select("mark", "place").join(sketches, "place"), "shared-marks")
    first = shared.groupBy("mark").agg(F.min(F.struct("place", "words", *SKETCH)).alias("first")).select("mark", "first.*")
    settled = _verified(df, _candidates(shared, first), id_col, text_col)
    rest = shared.join(settled, "place", "left_anti")
    return settled.union(_verified(df, _candidates(rest, shared), id_col, text_col)).select("place.*")


def _candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """``place, like``: lines of ``later`` with earlier lines of the same mark, as far as lengths and sketches allow."""
    a, b = later.alias("a"), earlier.alias("b")
    most = F.expr(f"least(a.words, b.words) div {WORDS_PER_EDIT}")
    may_be_alike = (
        (F.col("b.place") < F.col("a.place"))
        & (F.abs(F.col("a.words") - F.col("b.words")) <= most)
        & (sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH) <= 2 * most)
    )
    return a.join(b, (F.col("a.mark") == F.col("b.mark")) & may_be_alike).select("a.place", F.col("b.place").alias("like")).distinct()


def _verified(df: DataFrame, candidates: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``place`` of the lines that really are like one of their candidates."""
    pairs = write_and_read(candidates, "line-pairs")
    places = pairs.select("place").union(pairs.select("like"))
    # Written before the join: Spark then knows their size, and moves texts only if they are many.
    wanted = write_and_read(
        places.groupBy(F.col("place.doc_id").alias("of")).agg(F.collect_set("place.line").alias("wanted")), "wanted-lines"
    )
    texts = F.arrays_zip(F.col("wanted").alias("line"), lines_at(text_or_empty(text_col), F.col("wanted")).alias("text"))
    looked_up, _ = parted_by_ids(df.select(F.col(id_col).alias("doc_id"), F.col(text_col)), wanted.select("of"))
    near = write_and_read(
        looked_up.join(wanted, F.col("doc_id") == F.col("of"))
        .select("doc_id", F.inline(texts))
        .select(F.struct("doc_id", "line").alias("place"), F.col("text").cast("binary").alias("text"))
        .dropDuplicates(["place"]),
        "near-lines",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("text", "like_text"))
            yield batch.select(["place"]).filter(pa.array([few_words_apart(x, y) for x, y in zip(a, b)], pa.bool_()))

    likes = near.select(F.col("place").alias("like"), F.col("text").alias("like_text"))
    both = pairs.join(likes, "like").join(near, "place").select("place", "text", "like_text")
    return write_and_read(both.mapInArrow(run, both.select("place").schema).distinct(), "like-lines")


def without_repeated_lines(df: DataFrame, least_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with its repeated lines taken out of the text, and ``dropped_lines``, their number.

    The earliest of alike lines stays. Null texts stay null. A text whose lines all go is empty.
    A column ``dropped_lines`` that ``df`` brings is replaced.
    """
    gone = repeated_lines(df, least_words, id_col, text_col)
    by_text = write_and_read(gone.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("gone")), "gone-lines")
    changing, whole = parted_by_ids(df, by_text.select("of"), id_col)
    lost, of = by_text["gone"], {c: df[quoted(c)] for c in df.columns if c != "dropped_lines"}
    changed = F.when(lost.isNotNull(), of[text_col])
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split(changed, "\n")) - 1), lost)
    cleaned = changing.join(by_text, of[id_col] == by_text["of"], "left").select(
        *[
            F.when(lost.isNull(), column).otherwise(F.array_join(lines_at(changed, kept), "\n")).alias(c) if c == text_col else column
            for c, column in of.items()
        ],
        F.coalesce(F.size(lost), F.lit(0)).alias("dropped_lines"),
    )
    return cleaned.union(whole.select(*of.values(), F.lit(0).alias("dropped_lines")))
