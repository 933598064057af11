"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("receipt_lines", "receipt_files", "basket_export", "receipt_history", "return_slips")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    cols, ref = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()] if set(cols) <= set(spark_df.columns) else None
    assert got is not None, f"columns differ: spark {spark_df.columns} reference {cols}"
    a, b = normalized(got), normalized(ref)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark     {x}\n reference {y}"
