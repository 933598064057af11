"""Shared ways to read the id and text of documents inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.session import write_and_read


TEXTS_AT_ONCE = 500


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def quoted(name: str) -> str:
    """A column's name as Spark reads it back, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def for_tasks(df: DataFrame, value: object) -> Callable[[], object]:
    """A function that gives ``value`` in every task of ``df``'s session. The definitions of its classes
    travel along, so workers need not have this package."""
    packed = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    held = []

    def get() -> object:
        if not held:
            held.append(cloudpickle.loads(packed.value))
        return held[0]

    return get


def parted_by_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose id may be among ``ids``, a table of one column, and rows whose id is not.

    Only a bitmap of hashes goes to all tasks, one or two bytes for each of ``ids``. So a join with a long list
    of ids need not move the rows of the second part, nor more than one in eight of those without a partner.
    """
    size = 1 << max(15, (8 * ids.count()).bit_length())
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(size))
    listed = slot(ids[ids.columns[0]])
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(listed)).alias("bits")
    bits = write_and_read(ids.groupBy(F.bitmap_bucket_number(listed).alias("bucket")).agg(bitmap), "id-bits")
    own = slot(df[quoted(id_col)])
    place = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(bits["bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    among = (F.bitmap_bucket_number(own) == bits["bucket"]) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return df.join(F.broadcast(bits), among, "left_semi"), df.join(F.broadcast(bits), among, "left_anti")


def map_texts(
    df: DataFrame,
    schema: str,
    rows_of: Callable[[list, list], Iterable[tuple]],
    id_col: str = "doc_id",
    text_col: str = "text",
    as_bytes: bool = True,
) -> DataFrame:
    """Apply ``rows_of(ids, texts)`` to some documents at a time; it gives rows of ``schema``.

    Only the two named columns are read, so other columns may have any name. Null texts
    come as empty texts. With ``as_bytes`` texts are UTF-8 bytes, which saves decoding.
    """
    text = text_or_empty(text_col)
    given = df.select(F.col(id_col).alias("id"), (text.cast("binary") if as_bytes else text).alias("text"))
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch of Spark's may hold so many documents that their rows take hundreds of megabytes.
        for batch in (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = list(rows_of(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            columns = zip(*rows) if rows else [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow
            )

    return given.mapInArrow(run, schema)
