"""Short codes for embedding vectors by product quantisation, learnt exactly with cover trees.

A vector is cut into parts, and each part is replaced by the number of its nearest codebook
entry. The vectors' parts are put into cover trees, one for each part of some thousand vectors.
A tree node knows how far its members are from its centre, so one comparison with the entries
often settles all of them: an entry that is nearer than every other by twice that radius is the
nearest of each member. Only where this leaves a choice are the node's children looked at, and
single vectors last. Running sums over a tree's order give the new mean without visiting members.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import write_and_read

SCALE = 256
TREE_ROWS = 2048  # vectors that are put into trees together
LEAF = 6  # nodes of so few members have no children


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(start - (sizes.cumsum() - sizes), sizes)


def build_trees(points: np.ndarray) -> dict[str, np.ndarray]:
    """Cover trees of ``points`` (vector, part, component), one for each part.

    ``order`` lists all parts so that a node's members lie together, from ``start`` to ``end``.
    Each level halves the radius: the first member not yet covered becomes the next centre.
    """
    n, parts, _ = points.shape
    flat = points.transpose(1, 0, 2).reshape(n * parts, -1)
    order = np.arange(n * parts)
    start, end = np.arange(parts) * n, np.arange(1, parts + 1) * n
    levels = []
    while len(start):
        sizes = end - start
        rows = np.repeat(np.arange(len(start)), sizes)
        at = _ranges(start, sizes)
        centre = flat[order[start]]
        away = _squared(flat[order[at]], centre[rows])
        radius = np.sqrt(np.maximum.reduceat(away, sizes.cumsum() - sizes).astype(float))
        split = (radius > 0) & (sizes > LEAF)
        levels.append([start, end, radius, split])
        # Children of the nodes to split: each takes the uncovered members within half the radius.
        left = np.flatnonzero(split[rows])
        child = np.zeros(len(at), np.int64)
        turn = 0
        waiting = left
        while len(waiting):
            node = rows[waiting]
            first = np.r_[True, node[1:] != node[:-1]]
            chosen = flat[order[at[waiting[first]]]][first.cumsum() - 1]
            near = _squared(flat[order[at[waiting]]], chosen) <= (radius[node] / 2) ** 2
            child[waiting[near]] = turn
            waiting, turn = waiting[~near], turn + 1
        key = rows[left] * turn + child[left]
        by_child = np.argsort(key, kind="stable")
        order[at[left]] = order[at[left[by_child]]]
        key = key[by_child]
        edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        levels[-1].append(rows[left][edge])
        start, end = at[left][edge], at[left][np.r_[edge[1:], len(key)] - 1] + 1 if len(key) else edge
    names = ("start", "end", "radius", "split", "parent_of_next")
    return {"order": order, "levels": [dict(zip(names, level)) for level in levels]}


def nearest_entries(points: np.ndarray, tree: dict, codebooks: np.ndarray) -> np.ndarray:
    """Number of the nearest entry of ``codebooks`` (part, entry, component), the least of equally near
    ones, for each part in the tree's order."""
    n, parts, _ = points.shape
    flat, order = points.transpose(1, 0, 2).reshape(n * parts, -1), tree["order"]
    chosen = np.empty(n * parts, np.int64)
    entries = codebooks.shape[1]
    node, entry = np.repeat(np.arange(parts), entries), np.tile(np.arange(entries), parts)
    for level in tree["levels"]:
        start, end, radius = level["start"], level["end"], level["radius"]
        distance = np.sqrt(_squared(flat[order[start[node]]], codebooks[start[node] // n, entry]).astype(float))
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(node)]))
        # The margin outweighs rounding, so that no equally near entry is lost.
        reach = np.minimum.reduceat(distance, first) + 2 * radius[node[first]]
        open_ = distance <= (reach * (1 + 1e-9) + 1e-9)[group]
        node, entry = node[open_], entry[open_]
        rivals = np.bincount(node, minlength=len(start))
        sure = rivals[node] == 1
        sizes = (end - start)[node]
        chosen[_ranges(start[node[sure]], sizes[sure])] = np.repeat(entry[sure], sizes[sure])
        # Members of a node without children are compared with each of its open entries.
        leaf = ~sure & ~level["split"][node]
        at, rival = _ranges(start[node[leaf]], sizes[leaf]), np.repeat(entry[leaf], sizes[leaf])
        best = np.lexsort((rival, _squared(flat[order[at]], codebooks[at // n, rival]), at))
        best = best[np.diff(at[best], prepend=-1) > 0]
        chosen[at[best]] = rival[best]
        # The rest goes down to the children, each with its parent's open entries.
        node, entry = node[~sure & ~leaf], entry[~sure & ~leaf]
        if not len(node):
            break
        parent = level["parent_of_next"]
        rivals = np.bincount(node, minlength=len(start))
        entry = entry[_ranges((rivals.cumsum() - rivals)[parent], rivals[parent])]
        node = np.repeat(np.arange(len(parent)), rivals[parent])
    return chosen


def _unpack(packed: bytes) -> tuple[np.ndarray, dict]:
    held = pickle.loads(packed)
    return held["points"].astype(np.int64), held["tree"]


def _plant(vectors: DataFrame, parts: int) -> DataFrame:
    """``ids, labels, packed``: a row for each tree with its vectors' whole-number components."""
    ids, labels = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(k, TREE_ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                scaled = np.floor(values.astype(float) * SCALE).reshape(part.num_rows, parts, -1)
                if np.abs(scaled).max(initial=0) >= 1 << 28:
                    raise ValueError(f"vector components must lie within {(1 << 28) // SCALE} of zero")
                points = scaled.astype(np.int32)
                packed = pickle.dumps({"points": points, "tree": build_trees(points.astype(np.int64))})
                row = [pa.array([part.column(c).to_pylist()], pa.list_(part.schema.field(c).type)) for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*row, pa.array([packed], pa.binary())], names=["ids", "labels", "packed"])

    return vectors.mapInArrow(run, f"ids array<{ids}>, labels array<{labels}>, packed binary")


def _member_sums(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``part, entry, n, sums`` of the parts that each tree gives to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                points, tree = _unpack(packed)
                n, parts, width = points.shape
                flat = points.transpose(1, 0, 2).reshape(n * parts, width)[tree["order"]]
                running = np.r_[np.zeros((1, width), np.int64), flat.cumsum(0)]
                given = np.arange(n * parts) // n * codebooks.shape[1] + nearest_entries(points, tree, codebooks)
                # Whole runs of equal entries are taken from the running sums.
                edge = np.flatnonzero(np.r_[True, given[1:] != given[:-1], True])
                keys, place = np.unique(given[edge[:-1]], return_inverse=True)
                sums, counts = np.zeros((len(keys), width), np.int64), np.zeros(len(keys), np.int64)
                np.add.at(sums, place, running[edge[1:]] - running[edge[:-1]])
                np.add.at(counts, place, np.diff(edge))
                columns = [keys // codebooks.shape[1], keys % codebooks.shape[1], counts]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(sums))], names=["part", "entry", "n", "sums"])

    return trees.select("packed").mapInArrow(run, "part bigint, entry bigint, n bigint, sums array<bigint>")


def _encoded(trees: DataFrame, codebooks: np.ndarray, ids: str, labels: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                points, tree = _unpack(batch.column("packed")[row].as_py())
                n, parts, _ = points.shape
                codes = np.empty(n * parts, np.int64)
                codes[tree["order"]] = nearest_entries(points, tree, codebooks)
                codes = codes.reshape(parts, n).T
                error = _squared(points, codebooks[np.arange(parts), codes]).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, batch.column("labels")[row].values, pa.array(list(codes)), pa.array(error)],
                    names=["id", "label", "codes", "error"],
                )

    return trees.mapInArrow(run, f"id {ids}, label {labels}, codes array<bigint>, error bigint")


def compress_vectors(
    df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """``id, label, codes, error`` of every usable vector, and the codebooks (part, entry, component).

    Components are taken as whole numbers of 1/256, rounded down. The codebooks start as the parts
    of the ``entries`` vectors with the smallest ids; each round gives every part to its nearest
    entry (the first of equally near ones) and replaces entries by their parts' mean, rounded down.
    Entries that nothing is given to stay. ``error`` is the squared distance left, over all parts.

    Rows whose vector is null, or holds a null or a component that is no finite number, are left
    out. Repeated rows count each time. All vectors must have one length, a multiple of ``parts``.
    Fewer usable vectors than ``entries`` give as many entries; none give an empty result.
    """
    usable = "vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(usable)
    first = vectors.orderBy("id", "vector").limit(entries).collect()
    width = len(first[0]["vector"]) // parts if first else 1
    begin = np.floor(np.array([r["vector"] for r in first], float) * SCALE).astype(np.int64)
    codebooks = begin.reshape(len(first), parts, width).transpose(1, 0, 2)
    trees = write_and_read(_plant(vectors, parts), "vector-trees")
    total = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)]
    for _ in range(rounds if len(first) else 0):
        # At most one row for each entry of each codebook comes back.
        means = _member_sums(trees, codebooks).groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).collect()
        codebooks = codebooks.copy()
        for row in means:
            codebooks[row["part"], row["entry"]] = [row[f"s{k}"] // row["n"] for k in range(width)]
    ids, labels = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    return _encoded(trees, codebooks, ids, labels), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, in decimal with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def code_report(df: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector: its code in
    hexadecimal, its error, and the error of all vectors with the same label (nulls are one label)."""
    encoded, codebooks = compress_vectors(df)
    # Written once: read for the labels' totals, which Spark then joins by their known size.
    encoded = write_and_read(encoded, "vector-codes")
    totals = write_and_read(encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
