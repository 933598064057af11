"""SentencePiece ids of texts, and texts from ids, with giant documents in parallel parts.

A text's byte-pair encoding is the one row of pieces in which every two neighbours are what
encoding those two alone gives. So encoding is a search for a path through the text that may be
cut anywhere. Each part of a giant document yields a transfer matrix in max-plus algebra: from
each piece that may run into the part to each that may run out of it, 0 where a path exists and
minus infinity (left out) where none does. Matrices combine associatively along the document.
Then every part traces its own path back between the pieces found for its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import text_or_empty
from tillsight.session import write_and_read

BLANK = "▁"
# A piece that runs to or over an end: characters beyond the end, and the piece. None: the text's start.
State = tuple[int, str | None]
Matrix = dict[State, frozenset[State]]


class _Words(dict):
    """Packed ids of the words met by this worker, each encoded once while there is room."""

    def __init__(self, library, room: int = 400_000):
        self.library, self.room = library, room

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.library.encode(word), np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= self.room:
                self.clear()
            self[word] = ids
        return ids


class Pieces:
    """A byte-pair model with its own merge of short texts and the path search for long ones."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if not special(i)}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        if self.library.normalize("  ﬁ Å x  ") != f"{BLANK * 3}ﬁ{BLANK}Å{BLANK}x{BLANK * 2}":
            raise ValueError("the model must keep characters as they are and begin texts with a blank")
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("the model must not have pieces that run over a word's end")
        self.follows = lru_cache(1 << 18)(lambda a, b: self.merged(a + b) == [a, b])
        self.stands = lru_cache(1 << 17)(lambda a: self.merged(a) == [a])
        self.words = _Words(self.library)
        self.word = lru_cache(1 << 17)(self.merged)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours join first, the leftmost of equals."""
        parts = list(text)
        while True:
            joined = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                return parts
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def packed(self, text: str) -> bytes:
        """The library's ids as 32-bit numbers in a row. Every word begins with a blank, so with
        single blanks between them words encode one by one."""
        if not text or text[0] == " " or text[-1] == " " or "  " in text or BLANK in text:
            return np.array(self.library.encode(text), np.int32).tobytes()
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def number(self, piece: str) -> list[int]:
        """A piece's id, or the ids of its bytes if the model lacks it."""
        return [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]

    def _from(self, text: str, at: int) -> Iterator[str]:
        for end in range(at + 1, min(len(text), at + self.longest) + 1):
            piece = text[at:end]
            if end == at + 1 or piece in self.ids and self.stands(piece):
                yield piece

    def _paths(self, text: str, a: int, z: int, entries: dict[State, int]) -> list[dict[str | None, tuple]]:
        """For each place, the pieces that end there on a path from the entries: a bit for
        each entry that leads there, and the piece before."""
        ends: list[dict] = [{} for _ in range(len(text) + 1)]
        for (over, piece), bit in entries.items():
            if a + over <= len(text):
                known = ends[a + over].get(piece, (0, None))[0]
                ends[a + over][piece] = (known | bit, None)
        at = a
        while at < z:
            before = ends[at]
            stop = at + 1
            if before and text[at] == BLANK and text[at - 1 : at] != BLANK:
                # No piece runs over a word's end, so a whole word has one path whatever came before.
                while stop < len(text) and text[stop] == BLANK:
                    stop += 1
                stop = text.find(BLANK, stop)
                if 0 < stop <= z and stop - at <= 64:
                    bits, last = 0, next(iter(before))
                    for bit, _ in before.values():
                        bits |= bit
                    place = at
                    for piece in self.word(text[at:stop]):
                        place += len(piece)
                        ends[place] = {piece: (bits, last)}
                        last = piece
                    at = stop
                    continue
            if before:
                for piece in self._from(text, at):
                    for last, (bits, _) in before.items():
                        if last is None or self.follows(last, piece):
                            known, back = ends[at + len(piece)].get(piece, (0, last))
                            ends[at + len(piece)][piece] = (known | bits, back)
            at += 1
        return ends

    def transfer(self, before: str, own: str, after: str) -> Matrix:
        """The matrix of a part. ``before`` and ``after`` are its neighbours' nearest
        characters; empty at the ends of the document."""
        text, a, z = before + own + after, len(before), len(before) + len(own)
        entries: dict[State, int] = {(0, None): 1} if not before else {}
        for start in range(max(0, a - self.longest), a):
            for piece in self._from(text, start):
                if start + len(piece) >= a:
                    entries.setdefault((start + len(piece) - a, piece), 1 << len(entries))
        ends = self._paths(text, a, z, entries)
        exits = [((end - z, p), bits) for end in range(z, len(text) + 1 if after else z + 1) for p, (bits, _) in ends[end].items()]
        return {entry: found for entry, bit in entries.items() if (found := frozenset(x for x, bits in exits if bits & bit))}

    def trace(self, before: str, own: str, after: str, entry: State, exit_: State) -> list[int]:
        """Ids of the pieces that begin in the part, on the path between the two states."""
        text, a, z = before + own + after, len(before), len(before) + len(own)
        ends, (over, piece), found = self._paths(text, a, z, {entry: 1}), exit_, []
        at = z + over
        while at > a + entry[0]:
            found.append(piece)
            at, piece = at - len(piece), ends[at][piece][1]
        return [i for p in reversed(found) for i in self.number(p)]


def combine(first: Matrix, second: Matrix) -> Matrix:
    """The max-plus product: what both parts together lead to. It is associative."""
    return {a: frozenset().union(*(second.get(b, ()) for b in middle)) for a, middle in first.items()}


def ends_of_parts(matrices: list[Matrix]) -> list[tuple[State, State]]:
    """The states between which each part's path runs."""
    reached = list(accumulate(matrices, combine))
    begin: State = (0, None)
    state = next(iter(reached[-1][begin]))
    found = []
    for k in range(len(matrices) - 1, -1, -1):
        entry = next(e for e in (reached[k - 1][begin] if k else [begin]) if state in matrices[k].get(e, ()))
        found.append((entry, state))
        state = entry
    return found[::-1]


def _to_arrow(packed: list[bytes]) -> pa.ListArray:
    """Packed ids of several texts as one array."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _to_lists(ids: pa.ListArray) -> list[list[int]]:
    """The ids of each row; a null gives an empty list."""
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return [part.tolist() for part in np.split(ids.flatten().to_numpy(zero_copy_only=False), ends[:-1])]


_MODEL: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    if model not in _MODEL:
        _MODEL.clear()
        _MODEL[model] = Pieces(model)
    return _MODEL[model]


def encode_pieces(df: DataFrame, model_file: str, part_chars: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, part, ids``: the model's ids for each text, without begin or end.

    Texts of up to ``part_chars`` characters are one row with part 0. Longer ones are cut into
    parts of that length, each with the ids of the pieces that begin in it; together, in order,
    they are the ids of the whole text. Null and empty texts have part 0 and no ids. Ids equal
    those of the sentencepiece library. Byte-pair models that keep characters as they are can be
    used; others raise ValueError. Repeated rows each give their own; other columns are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    reach = Pieces(model).longest
    shared = df.sparkSession.sparkContext.broadcast(model)
    text = text_or_empty(text_col)
    docs = df.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, ids array<int>"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = batch.slice(k, 256)
                ids = _to_arrow([model.packed(t) for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([0] * len(ids), pa.int32()), ids], names=["doc_id", "part", "ids"])

    short = docs.where(F.length("text") <= part_chars).mapInArrow(whole, schema)

    # Parts of one text share ``row``; ids may repeat.
    line = F.concat(F.lit(BLANK), F.translate("text", " ", BLANK))
    count = F.ceil(F.length("line") / F.lit(part_chars)).cast("int")
    slice_at = lambda start, length: F.col("line").substr(start, length)
    start = F.col("part") * part_chars + 1
    lead = F.least(F.lit(2 * reach), start - 1)
    parts = write_and_read(
        docs.where(F.length("text") > part_chars)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", line.alias("line"))
        .select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
        .select(
            "row",
            "doc_id",
            "part",
            slice_at(start - lead, lead).alias("before"),
            slice_at(start, F.lit(part_chars)).alias("own"),
            slice_at(start + part_chars, F.lit(2 * reach)).alias("after"),
        ),
        "text-parts",
    )
    spread = parts.repartition("row", "part")
    state = "struct<over:int,piece:string>"

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                cells = [
                    {"entry": {"over": a[0], "piece": a[1]}, "exit": {"over": b[0], "piece": b[1]}}
                    for a, found in model.transfer(r["before"], r["own"], r["after"]).items()
                    for b in found
                ]
                yield pa.RecordBatch.from_pylist([{"row": r["row"], "part": r["part"], "cells": cells}], schema=matrix_schema)

    a_state = pa.struct([("over", pa.int32()), ("piece", pa.string())])
    matrix_schema = pa.schema(
        [("row", pa.int64()), ("part", pa.int32()), ("cells", pa.list_(pa.struct([("entry", a_state), ("exit", a_state)])))]
    )
    cells = f"array<struct<entry:{state},exit:{state}>>"
    found = spread.select("row", "part", "before", "own", "after").mapInArrow(matrices, f"row bigint, part int, cells {cells}")
    # One small matrix per part; a text has one part for each ``part_chars`` characters.
    by_text = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "cells"))).alias("parts"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_state = lambda s: (s["over"], s["piece"])
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                matrices = []
                for part in r["parts"]:
                    matrix: dict[State, set[State]] = {}
                    for c in part["cells"]:
                        matrix.setdefault(as_state(c["entry"]), set()).add(as_state(c["exit"]))
                    matrices.append({a: frozenset(b) for a, b in matrix.items()})
                for k, (a, b) in enumerate(ends_of_parts(matrices)):
                    rows.append({"row": r["row"], "part": k, "entry": dict(over=a[0], piece=a[1]), "exit": dict(over=b[0], piece=b[1])})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([*list(matrix_schema)[:2], ("entry", a_state), ("exit", a_state)]))

    ends = by_text.mapInArrow(joined, f"row bigint, part int, entry {state}, exit {state}")

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(shared.value)
        for batch in batches:
            for k, r in enumerate(batch.to_pylist()):
                a, b = ((s["over"], s["piece"]) for s in (r["entry"], r["exit"]))
                ids = model.trace(r["before"], r["own"], r["after"], a, b)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(k, 1), pa.array([r["part"]], pa.int32()), pa.array([ids], pa.list_(pa.int32()))],
                    names=["doc_id", "part", "ids"],
                )

    return short.union(parts.join(ends, ["row", "part"]).mapInArrow(traced, schema))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id, part, ids`` and any other columns) with ``text``, the text of each
    row's ids. Joining a document's parts in order restores the whole text. Null ids give null."""
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(shared.value).library
        marker = library.encode("x")  # keeps the blank that a later part begins with
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = batch.slice(k, 256)
                parts, ids = rows.column("part").to_pylist(), rows.column("ids")
                texts = library.decode([marker + i if part else i for part, i in zip(parts, _to_lists(ids))], num_threads=1)
                given = ids.is_valid().to_pylist()
                texts = [(t[1:] if part else t) if known else None for part, known, t in zip(parts, given, texts)]
                yield rows.append_column("text", pa.array(texts, pa.string()))

    from pyspark.sql.types import StringType, StructType

    return kept.mapInArrow(run, StructType([*kept.schema, *StructType().add("text", StringType())]))
