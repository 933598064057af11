"""Slices of typed sale lines by store, weekday, hour range and department.

A slice is a lazy filter on each line's own columns, so Catalyst pushes the parts it
can down into the scan. A condition that is given never lets a null through; an
omitted condition keeps nulls.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SliceSpec:
    """Which lines a report covers. ``None`` means no condition on that column."""

    stores: tuple[int, ...] | None = None
    weekdays: tuple[str, ...] | None = None
    first_hour: int | None = None
    end_hour: int | None = None
    departments: tuple[int, ...] | None = None

    @staticmethod
    def of(
        stores: Iterable[int] | None = None,
        weekdays: Iterable[str] | None = None,
        first_hour: int | None = None,
        end_hour: int | None = None,
        departments: Iterable[int] | None = None,
    ) -> "SliceSpec":
        return SliceSpec(
            tuple(stores) if stores is not None else None,
            tuple(weekdays) if weekdays is not None else None,
            first_hour,
            end_hour,
            tuple(departments) if departments is not None else None,
        )

    def condition(self) -> Column:
        cond = F.lit(True)
        if self.stores is not None:
            cond = cond & F.col("store_number").isin(*self.stores)
        if self.weekdays is not None:
            cond = cond & F.col("day_name").isin(*self.weekdays)
        if self.first_hour is not None:
            cond = cond & (F.col("hour_of_day") >= F.lit(self.first_hour))
        if self.end_hour is not None:
            cond = cond & (F.col("hour_of_day") < F.lit(self.end_hour))
        if self.departments is not None:
            cond = cond & F.col("department").isin(*self.departments)
        # A null in any tested column makes the comparison null; coalesce treats it as false.
        return F.coalesce(cond, F.lit(False))


# The Saturday evening peak of the larger store.
PEAK = SliceSpec.of(stores=[2222], weekdays=["Saturday"], first_hour=16, end_hour=19)


def slice_lines(lines: DataFrame, spec: SliceSpec) -> DataFrame:
    return lines.filter(spec.condition())


def description_matches(pattern: str) -> Column:
    """Case-insensitive regular-expression match anywhere in the description; a null
    description never matches."""
    return F.coalesce(F.col("description").rlike("(?iu)" + pattern), F.lit(False))
