"""Shards of near equal bytes by a histogram sort, in DataFrame operations only.

Documents are ordered by a hash of their text and then of their id, so equal texts stand
together. Exact byte counts per range of that order locate the boundary of each shard. Only
the ranges that hold a boundary are counted again, in finer steps, until every boundary
is within the tolerance. Then the small index rows are exchanged once, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import text_or_empty
from tillsight.session import write_and_read

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# Steps of refinement: the order's column, and how many of its low bits a step leaves open.
STEPS = (("text_hash", 52), ("text_hash", 40), ("text_hash", 0), ("id_hash", 52), ("id_hash", 40), ("id_hash", 0))


def shard_documents(
    df: DataFrame, shards: int = 8, tolerance: float = 0.01, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for each row of ``df``.

    Sizes are UTF-8 bytes plus 1. Boundaries lie within ``tolerance`` of a shard's mean size
    from an equal split, or at the nearest row where rows are larger than that. Copies of a
    text share a shard unless a boundary within the tolerance has to pass between them.
    ``slot`` counts from 0 in each shard. ``grown_shard`` is null: this law moves rows when a
    shard is added. Null texts count as empty. Rows with equal id and text have the same
    place in the order and stay in one shard; other columns are ignored; an empty table gives
    an empty result.
    """
    text = text_or_empty(text_col)
    index = write_and_read(
        df.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.xxhash64(F.col(id_col)).alias("id_hash"),
        ),
        "shard-index",
    )
    above = [_at_or_above(*b) for b in boundaries(index, shards, tolerance)]
    shard = sum((c.cast("int") for c in above), F.lit(0)).alias("shard")
    order = ["shard", "text_hash", "id_hash", "doc_id"]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A row's number holds its partition and its place there; written once, so both stay as they are.
    ranged = write_and_read(
        index.select("*", shard)
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id()),
        "shard-rows",
    )
    part = F.shiftright("row", 33).alias("part")
    # At most one row for each partition and shard.
    parts = ranged.groupBy("shard", part).agg(F.min("row").alias("first_row"), F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "shard", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first_row")).alias("offset")
    )
    return (
        ranged.withColumn("part", part)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("row") + F.col("offset")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def boundaries(index: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The ``(text_hash, id_hash)`` at which each shard but the first begins."""
    total = index.agg(F.sum("size")).first()[0] or 0
    found: dict[int, tuple[int, int]] = {}
    # Open targets by the range that holds them: its values so far, and the bytes before it.
    open_at = {k: ((), 0) for k in range(1, shards)}
    for step in range(len(STEPS)):
        if not open_at or not total:
            break
        counts = _bytes_by_range(index, step, {path for path, _ in open_at.values()})
        for k, (path, below) in list(open_at.items()):
            target = total * k / shards
            for value, size in counts[path]:
                if below + size >= target:
                    break
                below += size
            short, over = target - below, below + size - target
            if min(short, over) <= tolerance * total / shards or step == len(STEPS) - 1:
                found[k] = _boundary((*path, value), step, after=over < short)
                del open_at[k]
            else:
                open_at[k] = ((*path, value), below)
    return [found[k] for k in sorted(found)]


def _range_value(step: int) -> Column:
    column, low_bits = STEPS[step]
    return F.shiftright(column, low_bits) if low_bits else F.col(column)


def _bytes_by_range(index: DataFrame, step: int, paths: set[tuple]) -> dict[tuple, list[tuple[int, int]]]:
    """Exact bytes per value of this step inside each open range, in order. The first steps
    give at most 4,096 values a range; a full hash is asked for only inside one of 2**24 ranges."""
    rows = index
    for s in range(step):
        rows = rows.where(_range_value(s).isin(sorted({p[s] for p in paths})))
    names = [f"v{s}" for s in range(step + 1)]
    grouped = rows.groupBy(*[_range_value(s).alias(n) for s, n in enumerate(names)]).agg(F.sum("size").alias("size"))
    out: dict[tuple, list[tuple[int, int]]] = {p: [] for p in paths}
    for row in sorted(map(tuple, grouped.collect())):
        if row[:step] in out:
            out[row[:step]].append((row[step], row[step + 1]))
    return out


def _boundary(path: tuple[int, ...], step: int, after: bool) -> tuple[int, int]:
    """The first place of the range at ``path``, or the first place after it."""
    column, low_bits = STEPS[step]
    value = (path[-1] + after) << low_bits
    if column == "text_hash":
        return value, LOWEST
    return path[2], value


def _at_or_above(text_hash: int, id_hash: int) -> Column:
    if text_hash > HIGHEST:
        return F.lit(False)
    same = F.lit(False) if id_hash > HIGHEST else F.col("id_hash") >= F.lit(id_hash)
    return (F.col("text_hash") > F.lit(text_hash)) | ((F.col("text_hash") == F.lit(text_hash)) & same)
