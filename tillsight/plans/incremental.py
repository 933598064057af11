"""Jobs that keep tables current as new receipt data lands, without starting over.

* ``merge_lines_by_line_id``: upsert typed lines into one table keyed by line identity;
* ``incremental_store_hourly_trend``: fold new sale lines into the hourly trend;
* ``resumable_file_ingest``: ingest raw receipt files exactly once across restarts.

Each keeps its state as Parquet in a folder the caller names (a fresh folder under the
shared work root by default) and records what it has taken in, so rerunning any step
is a no-op.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cleaning, ranking, trends
from tillsight.plans.common import raw_lines
from tillsight.plans.lines import INGEST_COLUMNS, ingest_files
from tillsight.session import fresh_work_dir
from tillsight.sources import tables, versioned

MERGED_COLUMNS = cleaning.CLASSED_COLUMNS + ("source",)
_ORDER = "__merge_order"


# ---------------------------------------------------------------- upsert by line_id


def merge_by_line_id(spark: SparkSession, target: str, updates: DataFrame, order: list) -> int:
    """Merge ``updates`` (classed lines plus ``source``) into the versioned ``target``.

    A new line_id is inserted. Of an existing row and the updates, the one that comes last in
    ``order`` (columns of ``updates``) stays, whatever run brought it, so merging a source
    again changes nothing. Rows without a line_id go to the
    target's quarantine, kept per source so that a rerun replaces them. Returns the new
    version number. The latest row per key is picked by ``max_by`` in a hash
    aggregate with map-side partial aggregation, so a repeated key never meets whole.
    """
    current = versioned.latest_version(spark, f"{target}/table")
    next_version = 0 if current is None else current + 1
    stamped = updates.withColumn(
        _ORDER, F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)])
    )
    keyed = stamped.filter(F.col("line_id").isNotNull())
    missing = stamped.filter(F.col("line_id").isNull()).drop(_ORDER)
    missing.write.mode("overwrite").partitionBy("source").option("partitionOverwriteMode", "dynamic").parquet(
        f"{target}/quarantine"
    )
    incoming = keyed.select(*MERGED_COLUMNS, _ORDER)
    if current is not None:
        existing = spark.read.parquet(versioned.version_path(f"{target}/table", current))
        incoming = existing.unionByName(incoming)
    latest = incoming.groupBy("line_id").agg(
        F.max_by(F.struct(*[c for c in MERGED_COLUMNS if c != "line_id"], _ORDER), F.col(_ORDER)).alias("row")
    )
    merged = latest.select("line_id", "row.*")
    versioned.write_version(merged.select(*MERGED_COLUMNS, _ORDER), f"{target}/table", next_version)
    return next_version


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    v = versioned.latest_version(spark, f"{target}/table")
    return spark.read.parquet(versioned.version_path(f"{target}/table", v)).select(*MERGED_COLUMNS)


def merge_lines_by_line_id(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the line table's rows and the raw files' rows (by file and line number) into one
    table keyed by line_id; the later row wins, and files come after the line table.

    The order is in the rows, so both sources go into one merge and the table is written once."""
    target = target or fresh_work_dir(spark, "merged_lines")
    from_lines = cleaning.clean_lines(raw_lines(spark, tables_dir), keep_extra=False).select(
        *cleaning.CLASSED_COLUMNS, F.lit("lines").alias("source"), F.lit(0).alias("o0"), F.lit(0).cast("long").alias("o1"), F.lit(0).alias("o2")
    )
    from_files = ingest_files(tables.read_receipt_files(spark, tables_dir)).select(
        *cleaning.CLASSED_COLUMNS, F.lit("files").alias("source"), F.lit(1).alias("o0"), F.col("file_id").alias("o1"), F.col("line_no").alias("o2")
    )
    merge_by_line_id(spark, target, from_lines.unionByName(from_files), ["o0", "o1", "o2"])
    return read_merged(spark, target)


# ---------------------------------------------------------- incremental hourly trend

BILL_HOURS_SCHEMA = (
    "store_number int, day_name string, hour_of_day int, order_id string, sales decimal(28,2), "
    "products bigint, batch string"
)
TREND_SCHEMA = (
    "store_number int, day_name string, hour_of_day int, unique_bills bigint, sales decimal(28,2), "
    "products bigint, bill_value double"
)
_HOUR = list(trends.TREND_KEYS)


def _null_safe(a: DataFrame, b: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = a[c].eqNullSafe(b[c])
        cond = part if cond is None else cond & part
    return cond


def take_in_sales(spark: SparkSession, state_dir: str, sales: DataFrame) -> int:
    """Fold sale lines tagged with a ``batch`` name into the trend kept under
    ``state_dir``. Batches taken in before are skipped. Returns the trend version.

    The state holds one row per (store, weekday, hour, bill) with the bill's sums, kept
    per batch. A new batch's bills are compared with the state by a null-safe anti-join
    on that key, so only bills new to an hour add to its bill count, while sales and
    products add up; the small trend table is then updated by a join on its key.

    A version's bills are written before its trend, and count only once that trend is
    complete. So both are committed in one step, and a stop between them is as if the
    batch had never come.
    """
    trend_root = f"{state_dir}/trend"
    committed = versioned.complete_versions(spark, trend_root)
    current = committed[-1] if committed else None
    next_version = 0 if current is None else current + 1
    known = (
        spark.read.schema(BILL_HOURS_SCHEMA).parquet(
            *[versioned.version_path(f"{state_dir}/bill_hours", v) for v in committed]
        )
        if committed
        else spark.createDataFrame([], BILL_HOURS_SCHEMA)
    )
    taken = known.select("batch").distinct()
    fresh = sales.join(taken, "batch", "left_anti")
    bills = fresh.groupBy(*_HOUR, "order_id", "batch").agg(
        F.sum("amount").cast("decimal(28,2)").alias("sales"), F.count("upc").alias("products")
    )
    new_bill_hours = spark.read.schema(BILL_HOURS_SCHEMA).parquet(
        versioned.write_version(bills, f"{state_dir}/bill_hours", next_version)
    )
    old_keys = known.filter(F.col("order_id").isNotNull()).select(*_HOUR, "order_id").distinct()
    keys = new_bill_hours.filter(F.col("order_id").isNotNull()).select(*_HOUR, "order_id").distinct()
    unseen = keys.join(old_keys, _null_safe(keys, old_keys, _HOUR + ["order_id"]), "left_anti")
    bill_delta = unseen.groupBy(*_HOUR).agg(F.count(F.lit(1)).alias("d_bills"))
    sum_delta = new_bill_hours.groupBy(*_HOUR).agg(F.sum("sales").alias("d_sales"), F.sum("products").alias("d_products"))
    delta = sum_delta.join(bill_delta, _null_safe(sum_delta, bill_delta, _HOUR), "left").select(
        *[sum_delta[c] for c in _HOUR], "d_sales", "d_products", F.coalesce("d_bills", F.lit(0)).alias("d_bills")
    )
    old_trend = versioned.read_latest(spark, trend_root, TREND_SCHEMA)
    joined = old_trend.join(delta, _null_safe(old_trend, delta, _HOUR), "full")
    updated = joined.select(
        *[F.coalesce(old_trend[c], delta[c]).alias(c) for c in _HOUR],
        (F.coalesce(old_trend["unique_bills"], F.lit(0)) + F.coalesce(delta["d_bills"], F.lit(0))).alias("unique_bills"),
        (F.coalesce(old_trend["sales"], F.lit(0)) + F.coalesce(delta["d_sales"], F.lit(0))).cast("decimal(28,2)").alias("sales"),
        (F.coalesce(old_trend["products"], F.lit(0)) + F.coalesce(delta["d_products"], F.lit(0))).alias("products"),
    ).withColumn("bill_value", trends.bill_value(F.col("sales"), F.col("unique_bills")))
    versioned.write_version(updated, trend_root, next_version)
    return next_version


def read_trend(spark: SparkSession, state_dir: str) -> DataFrame:
    return versioned.read_latest(spark, f"{state_dir}/trend", TREND_SCHEMA)


FILES_AT_ONCE = 64  # taken in together, or more of a large backlog
MOST_GROUPS = 8


def _file_groups(files: DataFrame, files_at_once: int | None) -> Iterator[DataFrame]:
    """The files in ascending order, in groups that are taken in together: ``files_at_once`` of them, or
    without it at least ``FILES_AT_ONCE`` and an eighth of all files, as each commit costs some seconds and
    compares with all earlier ones.

    The lines are written once into a folder for each group, so a group reads its own files only."""
    spark = files.sparkSession
    places = ranking.with_position(files.select("file_id").distinct(), [F.asc("file_id")], "place")
    files_at_once = files_at_once or max(FILES_AT_ONCE, -(-places.count() // MOST_GROUPS))
    group = F.floor((F.col("place") - 1) / files_at_once).cast("int").alias("group")
    path = fresh_work_dir(spark, "file_groups")
    files.join(places.select("file_id", group), "file_id").write.partitionBy("group").parquet(path)
    last = places.agg(F.max(group)).first()[0]
    for k in range(0 if last is None else last + 1):
        yield spark.read.schema(files.schema).parquet(f"{path}/group={k}")


def incremental_store_hourly_trend(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_at_once: int | None = None
) -> DataFrame:
    """Start the trend from the line table's sale lines, then take in the raw files'
    sale lines in order of file id, each file as its own batch and ``files_at_once`` of them
    per commit (see ``_file_groups``); the result equals the trend of both sources together."""
    state_dir = state_dir or fresh_work_dir(spark, "incremental_trend")
    lines = cleaning.sale_lines(raw_lines(spark, tables_dir)).withColumn("batch", F.lit("lines"))
    take_in_sales(spark, state_dir, lines)
    files = tables.read_receipt_files(spark, tables_dir)
    for group in _file_groups(files, files_at_once):
        lines = ingest_files(group)
        file_sales = lines.filter(F.col("line_class") == cleaning.SALE).withColumn(
            "batch", F.concat(F.lit("file-"), F.col("file_id").cast("string"))
        )
        take_in_sales(spark, state_dir, file_sales)
    return read_trend(spark, state_dir)


# ------------------------------------------------------------ resumable file ingest

LEDGER_SCHEMA = "file_id bigint"


def _committed(spark: SparkSession, out_dir: str) -> tuple[list[int], DataFrame]:
    commits = versioned.complete_versions(spark, f"{out_dir}/ledger", prefix="commit=")
    if not commits:
        return [], spark.createDataFrame([], "file_id bigint, commit int")
    ledger = spark.read.option("basePath", f"{out_dir}/ledger").parquet(
        *[f"{out_dir}/ledger/commit={c}" for c in commits]
    )
    return commits, ledger


def ingest_pending(spark: SparkSession, files: DataFrame, out_dir: str) -> int | None:
    """Ingest the files of ``files`` not yet committed under ``out_dir``, as one commit.

    The parsed lines of all pending files are written as one commit folder; only then is
    the ledger of that commit (its file ids) written. Readers see a file's lines only
    through the ledger, so a stop before the ledger hides the whole commit and the rerun
    rewrites the same commit number. Returns the commit number, or None if nothing was
    pending.
    """
    commits, ledger = _committed(spark, out_dir)
    commit = (commits[-1] + 1) if commits else 0
    pending = files.join(ledger.select("file_id"), "file_id", "left_anti")
    if pending.isEmpty():
        return None
    parsed = ingest_files(pending)
    parsed.write.mode("overwrite").parquet(f"{out_dir}/lines/commit={commit}")
    written = spark.read.parquet(f"{out_dir}/lines/commit={commit}")
    ids = written.select("file_id").distinct()
    header_only = pending.select("file_id").distinct()
    ids.unionByName(header_only).distinct().write.mode("overwrite").parquet(f"{out_dir}/ledger/commit={commit}")
    return commit


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    commits, ledger = _committed(spark, out_dir)
    if not commits:
        return spark.createDataFrame([], ",".join(f"{c} string" for c in INGEST_COLUMNS)).select(*INGEST_COLUMNS)
    lines = spark.read.option("basePath", f"{out_dir}/lines").parquet(*[f"{out_dir}/lines/commit={c}" for c in commits])
    return lines.join(ledger, ["commit", "file_id"], "left_semi").select(*INGEST_COLUMNS)


def resumable_file_ingest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_at_once: int | None = None
) -> DataFrame:
    """Ingest every raw file exactly once. ``files_at_once`` files (see ``_file_groups``) are committed together, so
    a stop loses the work on those at most; a run with nothing pending writes nothing."""
    out_dir = out_dir or fresh_work_dir(spark, "file_ingest")
    files = tables.read_receipt_files(spark, tables_dir)
    for group in _file_groups(files, files_at_once):
        ingest_pending(spark, group, out_dir)
    return read_ingested(spark, out_dir)
