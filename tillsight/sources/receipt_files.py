"""Raw tab-separated receipt files stored one text line per row.

Each file's first line is its header, and its fields bind to those names by position,
so files with different column orders or extra columns read alike. The header of each
file is looked up with a join on ``file_id``: the header side holds one row per file,
and a very large file is split by adaptive skew handling rather than read by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import missing_text, unquote_field
from tillsight.sources.tables import RAW_LINE_COLUMNS

FILE_COLUMNS = RAW_LINE_COLUMNS + ("till_version",)


def _position(name: str) -> str:
    return f"__pos_{name}"


def _strip_cr(c):
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def scan_tsv(files: DataFrame, columns: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Text rows ``file_id, line_no, <columns>`` of every non-empty data line.

    A field wholly in double quotes is unquoted, ``NA`` is null, empty text stays empty
    and missing trailing fields are empty text. A column absent from a file's header is
    null for its rows. Nothing is trimmed or cast.
    """
    columns = list(columns)
    lines = files.select("file_id", "line_no", _strip_cr(F.col("line")).alias("text"))
    # Each column's 1-based position in its file's header (0 when absent), found once per
    # file on the header side, so data rows only index their split fields.
    header = F.split(F.col("text"), "\t", -1)
    positions = lines.filter(F.col("line_no") == 1).select(
        "file_id", *[F.array_position(header, F.lit(c)).cast("int").alias(_position(c)) for c in columns]
    )
    data = lines.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = data.join(positions, "file_id").select(
        "file_id", "line_no", *[_position(c) for c in columns], F.split(F.col("text"), "\t", -1).alias("fields")
    )

    def field(name: str):
        idx = F.col(_position(name))
        value = F.coalesce(F.try_element_at(F.col("fields"), idx), F.lit(""))
        return F.when(idx > 0, missing_text(unquote_field(value))).alias(name)

    return joined.select(
        F.col("file_id").cast("long").alias("file_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *[field(c) for c in columns],
    )
