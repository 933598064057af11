"""Quality rules: two fixed limits, then boosted trees over document statistics.

One pass over the texts writes a few numbers per document. The trees learn from the
labelled ones and score every document from those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm import boosted_trees
from tillsight.llm.columns import map_texts
from tillsight.session import write_and_read

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_marks")
# The trees' features, and how the chance of good quality may move as each grows.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "distinct_share": 0,
    "capital_share": 0,
    "mark_share": 0,
}


def repeated_words(joined: bytes, n_words: int) -> int:
    """Words inside windows of eight words that occur twice or more. ``joined`` has the words
    with one space between. Windows are compared by 64-bit hash."""
    if n_words <= WINDOW:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: n_words - WINDOW] + 1).tolist()]
    ends = [*gaps[WINDOW - 1 :].tolist(), len(joined)]
    windows = np.fromiter((hash(joined[a:b]) for a, b in zip(starts, ends)), np.int64, len(starts))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(n_words + 1, np.int64)
    change[at] += 1
    change[at + WINDOW] -= 1
    return int((change.cumsum() > 0).sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    words = text.split()  # on bytes: at ASCII white space only
    joined = b" ".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(words),
        len(joined.decode("utf-8", "replace")) - max(0, len(words) - 1),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(joined, len(words)),
        len(lines),
        len(set(words)),
        without(CAPITALS),
        without(b"!?;:|"),
    )


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log(words),
            c["word_chars"] / words,
            c["n_symbols"] / chars,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            c["n_distinct"] / words,
            c["n_capitals"] / chars,
            c["n_marks"] / chars,
        ],
        1,
    )


def judge_quality(
    df: DataFrame,
    labels: DataFrame,
    labelled: int = 20_000,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the trees' ``quality`` (0 to 1).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown). The trees learn
    from about ``labelled`` of them, or all if there are fewer, chosen by a hash of the id. With no label, or one kind
    only, the base rule alone decides. Null and empty texts have no words and fail. Rows with the
    same id each give a row; other columns are ignored; an empty table gives an empty result.
    """
    id_type = df.select(id_col).schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    rows = lambda ids, texts: ((i, *statistics(t)) for i, t in zip(ids, texts))
    counted = write_and_read(map_texts(df, schema, rows, id_col, text_col), "document-statistics")

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, labelled / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = counted.join(known.where(chosen), "doc_id").toPandas().sort_values(["doc_id", *COUNTS], ignore_index=True)
    x = features({c: sample[c].to_numpy(float) for c in COUNTS})
    trees = boosted_trees.fit(x, sample["quality"].to_numpy(float), np.array(list(FEATURES.values())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({c: batch.column(c).to_numpy().astype(float) for c in COUNTS})
            yield batch.append_column("quality", pa.array(trees.probability(x)))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.mapInArrow(score, f"{schema}, quality double").select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= threshold)).alias("kept"),
        "quality",
    )
