"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles. To find fingerprints that
differ in at most ``d`` bits without comparing all, the bits are cut into ``d + 2`` blocks:
``d`` changed bits touch at most ``d`` of them, so a close pair agrees on two whole blocks.
Fingerprints meet on every pair of blocks and only there is their distance counted. Where too
many agree on a pair of blocks, they must agree on further bits as well to meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count
from random import Random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import map_texts
from tillsight.llm.components import connected_components
from tillsight.session import write_and_read

BITS = 64
SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_AT = np.arange(8) * 256
_STEP = 1 << 18  # shingles of a very long text are counted in steps of this many
SMALL_BLOCK = 16
LARGE_BLOCK = 1 << 14  # fingerprints that one task compares with each other in under a second


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()  # on bytes both touch ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()] if len(words) > shingle else [0]
    ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
    digest, total, ones = xxhash.xxh64_intdigest, len(starts), np.zeros((8, 8), np.int64)
    for k in range(0, total, _STEP):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k : k + _STEP], ends[k : k + _STEP])], "<u8")
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _AT).ravel(), minlength=2048)
        ones += counts.reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones > total, axis=1, bitorder="little").ravel().view("<i8")[0])


def fingerprints(df: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print`` with the fingerprint as a signed number."""
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    rows = lambda ids, texts: ((i, fingerprint(t, shingle)) for i, t in zip(ids, texts))
    return map_texts(df, f"doc_id {id_type}, print bigint", rows, id_col, text_col)


def near_duplicates(
    df: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``df``.

    Words are split at ASCII white space and A-Z are lower-cased. A text of fewer words than
    a shingle is one shingle; null, empty and blank texts have fingerprint zero and link like
    any other. ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Rows with the same id each give a row; other columns are
    ignored; an empty table gives an empty result.
    """
    prints = write_and_read(fingerprints(df, shingle, id_col, text_col), "fingerprints")
    classes = write_and_read(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    components = connected_components(close_links(classes, max_bits))
    named = classes.join(components, classes["first_id"] == components["node"], "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _shared_bits(masks: list[int], *given: str) -> Column:
    """For each mask a number that is equal for fingerprints with the same bits there (and the same ``given``)."""
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    return F.array(*[F.xxhash64(*given, F.lit(k), F.col("print").bitwiseAND(F.lit(signed(m)))) for k, m in enumerate(masks)])


def close_links(classes: DataFrame, max_bits: int, large: int = LARGE_BLOCK) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints that connect every pair within
    ``max_bits`` bits, directly or through others."""
    edges = np.linspace(0, BITS, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = _shared_bits([a | b for a, b in combinations(blocks, 2)])
    dealt = _without_large_blocks(classes.select(F.explode(keys).alias("block"), "print", F.col("first_id").alias("id")), max_bits, large)
    id_type = classes.schema["first_id"].dataType.simpleString()
    return (
        dealt.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda batches: _links(batches, max_bits), f"a {id_type}, b {id_type}")
    )


def _without_large_blocks(dealt: DataFrame, max_bits: int, large: int) -> DataFrame:
    """``block, print, id`` with blocks of more than ``large`` fingerprints split.

    All bits are dealt into one set more than may differ, so a close pair agrees on a whole set and
    still meets in the part named by its bits there. Each step deals the bits anew. The steps come to
    an end, since a block's fingerprints are distinct and agree on more bits each time.
    """
    sets = max_bits + 1
    for step in count():
        counts = dealt.groupBy("block").count().where(F.col("count") > large)
        hot = write_and_read(counts.select(F.col("block").alias("hot")), "large-blocks")
        if hot.isEmpty():
            return dealt
        bits = Random(step).sample(range(BITS), BITS)
        masks = [sum(1 << b for b in bits[k::sets]) for k in range(sets)]
        parts = F.when(F.col("hot").isNull(), F.array("block")).otherwise(_shared_bits(masks, "block"))
        split = dealt.join(hot, dealt["block"] == hot["hot"], "left").select(F.explode(parts).alias("block"), "print", "id")
        dealt = write_and_read(split, "blocks")


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block; a block's rows may span batches, so the last waits for the next."""
    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)]
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if cut:
            yield _block_links(*(h[:cut] for h in held), max_bits)
            held = [h[cut:] for h in held]
    yield _block_links(*held, max_bits)


def _block_links(block: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pa.RecordBatch:
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(block)])
    left, right = [], []
    # Small blocks, all at once: each row against the one k places on.
    large = np.repeat(sizes > SMALL_BLOCK, sizes)
    for k in range(1, min(SMALL_BLOCK, int(sizes.max(initial=1)))):
        at = np.flatnonzero((block[k:] == block[:-k]) & ~large[k:])
        at = at[np.bitwise_count(prints[at] ^ prints[at + k]) <= max_bits]
        left.append(ids[at])
        right.append(ids[at + k])
    for s, n in zip(starts[sizes > SMALL_BLOCK], sizes[sizes > SMALL_BLOCK]):
        a, b = _spanning_links(prints[s : s + n], max_bits)
        left.append(ids[s + a])
        right.append(ids[s + b])
    join = lambda parts: pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64))
    return pa.RecordBatch.from_arrays([join(left), join(right)], names=["a", "b"])


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each group of close fingerprints: fewer than fingerprints, however
    many pairs are close. Each is compared only with those not reached yet."""
    left, right, waiting = [], [], np.arange(len(prints))
    reached: list[int] = []
    while len(waiting):
        if reached:
            at = reached.pop()
        else:
            at, waiting = int(waiting[0]), waiting[1:]
        close = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
        if close.any():
            found = waiting[close]
            waiting = waiting[~close]
            left.append(np.full(len(found), at))
            right.append(found)
            reached.extend(found.tolist())
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, np.int64), np.empty(0, np.int64))
