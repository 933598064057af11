"""Column-level functions: parsing scanned text and deriving calendar parts."""

from tillsight.functions.calendar import (
    WEEKDAYS,
    date_label,
    hour_of_day,
    hour_start,
    utc_date,
    weekday_name,
)
from tillsight.functions.parsing import (
    epoch_ms,
    exact_number,
    missing_text,
    money,
    unquote_field,
    whole_int,
    whole_long,
)

__all__ = [
    "WEEKDAYS",
    "date_label",
    "epoch_ms",
    "exact_number",
    "hour_of_day",
    "hour_start",
    "missing_text",
    "money",
    "unquote_field",
    "utc_date",
    "weekday_name",
    "whole_int",
    "whole_long",
]
