"""Calendar parts of a bill's time, derived in UTC whatever the session time zone is.

The parts are computed from epoch milliseconds with integer arithmetic and the date
type (which has no zone), so a cluster whose session zone is not UTC gets the same
weekday, hour and date as a UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Full English weekday names, Monday first (the order of ISO weekday numbers 1 to 7).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def weekday_name(ms: Column) -> Column:
    """Full English weekday name (``Friday``), not the short form ``dayname`` gives.

    Taken from the epoch day by arithmetic: 1970-01-01 was a Thursday, index 3 of the
    Monday-first list."""
    day = F.floor(ms / F.lit(MS_PER_DAY))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return F.when(ms.isNotNull(), F.element_at(names, (F.pmod(day + 3, F.lit(7)) + 1).cast("int")))


def hour_of_day(ms: Column) -> Column:
    """Hour 0 to 23 in UTC."""
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def date_label(ms: Column) -> Column:
    """Day-first date text, ``dd/MM/yyyy``."""
    return F.date_format(utc_date(ms), "dd/MM/yyyy")


def local_ms(ms: Column, tz: str | None) -> Column:
    """Epoch milliseconds shifted to the wall clock of zone ``tz`` (an IANA name such as
    ``America/Chicago``), so the calendar parts above give local weekday, hour and date.
    Without ``tz`` the milliseconds are returned unchanged (UTC)."""
    if not tz:
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms.cast("long")), F.lit(tz)))


def hour_start(ms: Column) -> Column:
    """The timestamp truncated to its UTC clock hour."""
    return F.timestamp_millis((F.floor(ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR)).cast("long"))
