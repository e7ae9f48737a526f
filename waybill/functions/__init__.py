"""Column expressions: every rule of the trip logbook as a Spark built-in."""

from waybill.functions.casts import checked_cast
from waybill.functions.cleaning import (
    is_bad_distance,
    is_bad_start,
    pad_hour,
    parse_day,
    parse_distance,
    trim_spaces,
)
from waybill.functions.measures import count_label, count_other, daily_measures, mean_one_decimal

__all__ = [
    "checked_cast",
    "count_label",
    "count_other",
    "daily_measures",
    "is_bad_distance",
    "is_bad_start",
    "mean_one_decimal",
    "pad_hour",
    "parse_day",
    "parse_distance",
    "trim_spaces",
]
