"""Repairing the turns of conversations with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's
turn. The turns of a damaged one are aligned to each length that such a conversation can have,
by edit distance. A cheap alignment found early narrows the band in which longer and shorter
targets are looked at. Of equally cheap repairs the one whose letters come first is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, KEEP_CUT, INSERT, REROLE = 2, 5, 5, 1  # costs; keeping a sound turn costs nothing
STRETCH = 16  # turns aligned at once; longer conversations are a chain of such stretches
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow what a repair ends with
ENDS = ("", "a")

_WORD = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

REPAIRED = (
    "turns array<struct<role:string,text:string>>, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
    "illegal bigint, cost bigint, audit string"
)


def fault(role: str, text: str, seen: set) -> str:
    """``b`` for a turn without a word, ``d`` for one seen before, ``t`` for one that ends without a
    full stop, question or exclamation mark, ``-`` for a sound one."""
    last = _LAST.search(text)
    if not last:
        return "b"
    again = (role, text) in seen
    seen.add((role, text))
    return "d" if again else "-" if last[0] in ".!?" else "t"


def _targets(begin: str, length: int) -> Iterator[str]:
    """The runs of ``length`` initials that may follow ``begin``."""
    for first in FOLLOWS[begin] if length else ("",):
        run = first
        while len(run) < length:
            run += FOLLOWS[run[-1]]
        yield run


def align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that turn ``turns`` (initial and fault of each) into the
    initials ``target``, if they cost at most ``most``; the first by letters among equally cheap ones.

    Letters: D delete, I insert, K keep, R give another role. Costs are counted from the end, so
    that the letters can be read from the start. Only cells within reach of ``most`` are filled.
    """
    n, m = len(turns) // 2, len(target)
    lowest, highest = (m - n) - most // INSERT, (m - n) + most // DELETE  # of place in target less place in turns
    far = most + 1
    cost = [[far] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0

    def steps(i: int, j: int) -> Iterator[tuple[str, int]]:
        if i < n:
            yield "D", DELETE + cost[i + 1][j]
        if j < m and target[j] in ROLES:
            yield "I", INSERT + cost[i][j + 1]
        if i < n and j < m and turns[2 * i + 1] in "-t":
            kept = KEEP_CUT * (turns[2 * i + 1] == "t") + cost[i + 1][j + 1]
            if turns[2 * i] == target[j]:
                yield "K", kept
            elif target[j] in ROLES:
                yield "R", REROLE + kept

    for i in range(n, -1, -1):
        for j in range(min(m, i + highest, i + most // INSERT), max(0, i + lowest, i - most // DELETE) - 1, -1):
            if i < n or j < m:
                cost[i][j] = min((c for _, c in steps(i, j)), default=far)
    if cost[0][0] > most:
        return None
    i = j = 0
    letters = []
    while i < n or j < m:
        letter = next(a for a, c in steps(i, j) if c == cost[i][j])
        letters.append(letter)
        i, j = i + (letter != "I"), j + (letter != "D")
    return cost[0][0], "".join(letters)


@lru_cache(1 << 16)
def repairs(turns: str, begin: str) -> dict[str, tuple[int, str]]:
    """Cheapest cost and letters for each initial that the repaired turns can end with, after ``begin``."""
    n = len(turns) // 2
    best: dict[str, tuple[int, str]] = {}
    # Deleting all turns and adding two is within reach of every end that can be reached at all.
    limit = DELETE * n + 2 * INSERT
    for length in sorted(range(n + limit // INSERT + 1), key=lambda k: abs(k - n)):
        for target in _targets(begin, length):
            end = target[-1:] or begin
            most = best[end][0] if end in best else limit
            if length - n > most // INSERT or n - length > most // DELETE:
                continue
            if found := align(turns, target, most):
                best[end] = min(found, best.get(end, found))
    return best


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    reached = {"": (0, "")}
    for k in range(0, len(turns), 2 * STRETCH):
        ahead: dict[str, tuple[int, str]] = {}
        for begin, (cost, letters) in reached.items():
            for end, (more, added) in repairs(turns[k : k + 2 * STRETCH], begin).items():
                way = (cost + more, letters + added)
                ahead[end] = min(way, ahead.get(end, way))
        reached = ahead
    return min(reached[end] for end in ENDS if end in reached)


def edited(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    given, out = iter(turns), []
    for letter in letters:
        role, text = next(given) if letter != "I" else ("", "")
        if letter != "D":
            wanted = FOLLOWS[out[-1][0][:1] if out else ""][-1]
            out.append((role if letter == "K" else ROLES[wanted], text))
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """The values of ``REPAIRED`` for a conversation's turns in order."""
    known = [n for n in numbers if n is not None]
    seen: set = set()
    faults = "".join(fault(*t, seen) for t in turns)
    initials = [role[:1] for role, _ in turns]
    cost, letters = cheapest_repair("".join((i or " ") + f for i, f in zip(initials, faults)))
    return (
        [{"role": r, "text": t} for r, t in edited(turns, letters)],
        max(known) - min(known) + 1 - len(set(known)) if known else 0,
        *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        letters,
    )


def repair_conversations(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id`` and the columns of ``REPAIRED`` for each conversation: its repaired turns, faults and edits.

    Turns are taken by number, nulls first; equal numbers by role and text. ``gaps`` counts the
    numbers missing between the first and the last. A null role or text counts as a space, so a
    null text is blank and a null role must change or go. ``illegal`` counts neighbours that may
    not follow each other. Rows that repeat are duplicates and go. An empty table gives an empty
    result. A conversation is one row of the result, so its turns meet in one task.
    """
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    schema = f"conv_id {id_type}, {REPAIRED}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    turn = F.struct(F.col(turn_col).alias("n"), space(role_col).alias("role"), space(text_col).alias("text"))
    whole = df.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (i, *repair([t["n"] for t in turns], [(t["role"], t["text"]) for t in turns]))
                for i, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            ]
            columns = zip(*rows) if rows else [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return whole.mapInArrow(run, schema)
