"""Typing and classing of raw receipt lines.

Raw lines arrive as text. ``clean_lines`` types them, derives the calendar parts and
puts each line in exactly one class:

* ``rejected``  - the amount is missing or does not parse, or a positive line has no
  department; such lines are quarantined with their raw text;
* ``deduction`` - amount <= 0: returns, discounts and free items (money transfers included);
* ``excluded``  - positive money transfers (department 86), kept out of sales;
* ``sale``      - everything else; a missing description is filled from ``name``.

All of it is narrow column expressions, so it fuses into the scan's codegen stage and
adds no shuffle. Columns the job does not know are passed through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import calendar, parsing
from tillsight.session import open_partitions

SALE = "sale"
DEDUCTION = "deduction"
EXCLUDED = "excluded"
REJECTED = "rejected"
LINE_CLASSES = (SALE, DEDUCTION, EXCLUDED, REJECTED)

# Department code of money transfers.
MONEY_TRANSFER_DEPARTMENT = 86

# Description text that marks a product label as missing.
NULL_DESCRIPTION = "NULL"

TEXT_COLUMNS = ("line_id", "order_id", "upc", "name", "description")
INT_COLUMNS = ("store_number", "department", "register")

# Output columns of a typed line, in order.
TYPED_COLUMNS = (
    "line_id",
    "order_id",
    "order_time",
    "store_number",
    "department",
    "register",
    "upc",
    "name",
    "description",
    "amount",
    "day_name",
    "hour_of_day",
    "date_label",
)
CLASSED_COLUMNS = TYPED_COLUMNS + ("line_class",)

LINES_AT_ONCE = 500_000  # compared in one task

REASON_BAD_AMOUNT = "bad_amount"
REASON_BAD_DEPARTMENT = "bad_department"


def _raw(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def description_missing(raw_description: Column) -> Column:
    """True when a raw description is null, ``NA`` or exactly ``NULL`` (case and spaces
    count, so `` NULL`` is a real label)."""
    d = parsing.missing_text(raw_description)
    return d.isNull() | (d == F.lit(NULL_DESCRIPTION))


def line_class(amount: Column, department: Column) -> Column:
    return (
        F.when(amount.isNull(), F.lit(REJECTED))
        .when(amount <= 0, F.lit(DEDUCTION))
        .when(department.isNull(), F.lit(REJECTED))
        .when(department == F.lit(MONEY_TRANSFER_DEPARTMENT), F.lit(EXCLUDED))
        .otherwise(F.lit(SALE))
    )


def clean_lines(raw: DataFrame, keep_extra: bool = True, tz: str | None = None) -> DataFrame:
    """Type, derive and class raw text lines, binding columns by name.

    Missing known columns are null. With ``keep_extra`` the columns the job does not
    know are appended unchanged, after ``line_class``. ``day_name``, ``hour_of_day`` and
    ``date_label`` are taken in UTC, or on the wall clock of zone ``tz`` when given;
    ``order_time`` stays the instant.

    Each field is parsed once, in a first projection; the derived columns read the
    parsed values, so the optimizer keeps the two projections apart rather than
    repeating the parses.
    """
    known = set(TYPED_COLUMNS) | {"line_class"}
    extra = [c for c in raw.columns if c not in known] if keep_extra else []
    parsed = raw.select(
        *[parsing.missing_text(_raw(raw, c)).alias(c) for c in TEXT_COLUMNS],
        parsing.epoch_ms(_raw(raw, "order_time")).alias("__ms"),
        *[parsing.whole_int(_raw(raw, c)).alias(c) for c in INT_COLUMNS],
        parsing.money(_raw(raw, "amount")).alias("amount"),
        *[F.col(c) for c in extra],
    )
    ms = F.col("__ms")
    local = calendar.local_ms(ms, tz)
    cls = line_class(F.col("amount"), F.col("department"))
    description = F.col("description")
    filled = F.when(
        (cls == F.lit(SALE)) & (description.isNull() | (description == F.lit(NULL_DESCRIPTION))), F.col("name")
    ).otherwise(description)
    return parsed.select(
        "line_id",
        "order_id",
        F.timestamp_millis(ms).alias("order_time"),
        "store_number",
        "department",
        "register",
        "upc",
        "name",
        filled.alias("description"),
        "amount",
        calendar.weekday_name(local).alias("day_name"),
        calendar.hour_of_day(local).alias("hour_of_day"),
        calendar.date_label(local).alias("date_label"),
        cls.alias("line_class"),
        *[F.col(c) for c in extra],
    )


def lines_of_class(classed: DataFrame, *classes: str) -> DataFrame:
    return classed.filter(F.col("line_class").isin(*classes))


def sale_lines(raw: DataFrame, tz: str | None = None) -> DataFrame:
    """Typed sale lines (without ``line_class``): the input of every sales report."""
    return lines_of_class(clean_lines(raw, keep_extra=False, tz=tz), SALE).drop("line_class")


def deduction_lines(raw: DataFrame) -> DataFrame:
    return lines_of_class(clean_lines(raw, keep_extra=False), DEDUCTION).drop("line_class")


def excluded_lines(raw: DataFrame) -> DataFrame:
    return lines_of_class(clean_lines(raw, keep_extra=False), EXCLUDED).drop("line_class")


def rejection_reason(raw: DataFrame) -> Column:
    amount = parsing.money(_raw(raw, "amount"))
    department = parsing.whole_int(_raw(raw, "department"))
    return (
        F.when(amount.isNull(), F.lit(REASON_BAD_AMOUNT))
        .when((amount > 0) & department.isNull(), F.lit(REASON_BAD_DEPARTMENT))
    )


def quarantine(raw: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Raw lines that cannot be classed, with their text unchanged and a ``reason``.

    Unparsable time, store or register values do not reject a line; those go on as null.
    """
    cols = list(columns) if columns is not None else list(raw.columns)
    reason = rejection_reason(raw)
    return raw.select(*[F.col(c) for c in cols], reason.alias("reason")).filter(F.col("reason").isNotNull())


def dedupe_by_line_id(raw: DataFrame) -> DataFrame:
    """One row per ``line_id``. Rows equal in ``line_id`` are equal in every column.

    Lines are shuffled before they are compared, into more partitions the more there are, so a task
    holds a bounded number of different lines. Copies pass one by one and are held once.
    """
    wanted = raw.count() // LINES_AT_ONCE + 1
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = raw.repartition(wanted, "line_id") if wanted > usual else raw.repartition("line_id")
    return spread.distinct()


def write_line_classes(classed: DataFrame, raw: DataFrame, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the sale, deduction and excluded lines as three tables and the rejected raw
    lines as a quarantine table. Returns the path of each table.

    The classed lines are written once, partitioned by ``line_class``; each class's
    table is a partition folder, so one scan gives three outputs; the quarantine
    keeps the raw text and takes a second.
    """
    classes_path = f"{out_dir}/lines_by_class"
    with open_partitions(classed.sparkSession, len(LINE_CLASSES)):
        classed.write.mode(mode).partitionBy("line_class").parquet(classes_path)
    quarantine_path = f"{out_dir}/quarantine"
    quarantine(raw).write.mode(mode).parquet(quarantine_path)
    paths = {c: f"{classes_path}/line_class={c}" for c in (SALE, DEDUCTION, EXCLUDED)}
    paths[REJECTED] = quarantine_path
    paths["all"] = classes_path
    return paths
