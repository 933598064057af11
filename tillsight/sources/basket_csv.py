"""Bill-item lists as CSV: the export written for other tools and its import.

The export is a folder of CSV parts. Each part starts with the header line
``trans_id,prod_id``; every non-null field is quoted with inner quotes doubled, and a
null is a bare ``NA``. Lines are formatted by Spark expressions and written as text, so
padding, commas, quotes and Unicode survive exactly (the CSV writer would trim and
quote the header).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import MISSING_MARKER

BASKET_COLUMNS = ("trans_id", "prod_id")
HEADER = ",".join(BASKET_COLUMNS)


def _quoted(c):
    return F.when(c.isNull(), F.lit(MISSING_MARKER)).otherwise(
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def write_basket_csv(pairs: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write (trans_id, prod_id) rows as a headed, fully quoted CSV folder."""
    lines = pairs.select(F.concat_ws(",", *[_quoted(F.col(c)) for c in BASKET_COLUMNS]).alias("value"))
    # The low 33 bits number the rows of a part; its first row brings the header line.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines.select(F.when(first, F.concat(F.lit(f"{HEADER}\n"), "value")).otherwise(F.col("value")).alias("value")).write.mode(
        mode
    ).text(path)
    return path


def read_basket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported bill-item folder by header, ``NA`` as null, spaces kept."""
    return spark.read.csv(
        path,
        header=True,
        schema="trans_id string, prod_id string",
        quote='"',
        escape='"',
        nullValue=MISSING_MARKER,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=True,
    )


def baskets(pairs: DataFrame) -> DataFrame:
    """One row per bill with its distinct items sorted by code point.

    Rows with a null or ``NA`` bill or item are dropped. The items are de-duplicated
    before they are gathered, so a bill's array is bounded by its distinct items.
    """
    clean = pairs.select(
        F.when(F.col("trans_id") != MISSING_MARKER, F.col("trans_id")).alias("trans_id"),
        F.when(F.col("prod_id") != MISSING_MARKER, F.col("prod_id")).alias("prod_id"),
    ).filter(F.col("trans_id").isNotNull() & F.col("prod_id").isNotNull())
    distinct = clean.distinct()
    return distinct.groupBy("trans_id").agg(F.sort_array(F.collect_list("prod_id")).alias("items")).select(
        "trans_id", "items", F.size("items").cast("int").alias("n_items")
    )
