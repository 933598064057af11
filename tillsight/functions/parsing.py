"""Column expressions that turn scanned receipt text into typed values.

Every function here returns a Spark ``Column`` built from built-in functions, so the
whole cleaning step compiles into one whole-stage-codegen span and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker that the scanners write for a missing value.
MISSING_MARKER = "NA"

# Exact intermediate type for numbers: 20 integer digits and 18 decimal places, enough
# for epoch milliseconds in exponent notation and for checking that a value is whole.
EXACT_NUMBER = "decimal(38,18)"

# Money is kept as decimal so that sums do not depend on partitioning.
MONEY = "decimal(18,2)"

INT_MIN = -2147483648
INT_MAX = 2147483647

# Epoch milliseconds that a Spark timestamp can hold (years 1 to 9999).
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def missing_text(c: Column) -> Column:
    """Null stays null and the exact text ``NA`` becomes null; all other text, even empty,
    is kept as it is."""
    return F.when(c == F.lit(MISSING_MARKER), F.lit(None).cast("string")).otherwise(c)


def number_text(c: Column) -> Column:
    """The text of a number without its surrounding spaces; null if it holds anything but ASCII
    digits, signs, a point and an exponent. Spark's own casts also take tabs, control characters
    and the digits of other scripts."""
    return F.when(~c.rlike("[^0-9.eE+ -]"), F.trim(c))


def exact_number(c: Column) -> Column:
    """Plain decimal or exponent notation with optional surrounding spaces, as an exact
    decimal. Commas, letters, ``NaN``, empty text and ``NA`` give null."""
    return number_text(c).try_cast(EXACT_NUMBER)


def whole_int(c: Column) -> Column:
    """A number that is whole and fits an int; anything else is null (``95.0`` is 95,
    ``95.5`` is null). Plain integer text takes a fast path; only other text is parsed
    as an exact decimal."""
    t = number_text(c)
    d = t.try_cast(EXACT_NUMBER)
    exact = F.when((d == F.floor(d)) & d.between(F.lit(INT_MIN), F.lit(INT_MAX)), d.cast("int"))
    return F.coalesce(t.try_cast("int"), exact)


def whole_long(c: Column) -> Column:
    t = number_text(c)
    d = t.try_cast(EXACT_NUMBER)
    return F.coalesce(t.try_cast("long"), F.when(d == F.floor(d), d.try_cast("long")))


def money(c: Column) -> Column:
    """Amount in cents, rounded half away from zero (``4.845`` is 4.85, ``-4.845`` is -4.85)."""
    return number_text(c).try_cast(MONEY)


def epoch_ms(c: Column) -> Column:
    """Whole epoch milliseconds inside the timestamp range, else null."""
    ms = whole_long(c)
    return F.when(ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS)), ms)


def unquote_field(c: Column) -> Column:
    """A field wholly enclosed in double quotes loses them, and each doubled quote inside
    becomes one; other fields are returned unchanged."""
    enclosed = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    body = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(enclosed, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(c)
