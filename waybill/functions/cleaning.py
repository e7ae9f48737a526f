"""Cleaning rules for raw trip text, as JVM-side column expressions.

All of them are null-safe (NULL in, NULL out) and never fail: a value that
can't be read becomes NULL. Callers that must reject bad values compare the
raw and parsed columns (see ``is_bad_start`` and ``is_bad_distance``).

Regular expressions use ``\\z`` (end of input) instead of ``$``, which in Java
also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.schemas import DISTANCE_TYPE

# A space, one ASCII digit and a colon: a start whose hour lacks its zero.
_ONE_DIGIT_HOUR = r" ([0-9]):"

# A whole start text MM-dd-yyyy H:mm or MM-dd-yyyy HH:mm, with the month, hour
# and minute in range. Padding the hour only ever touches the one space of such
# a text, so this is exactly "the padded text is MM-dd-yyyy HH:mm". The day of
# the month is checked against the calendar separately.
_START_TEXT = r"^(0[1-9]|1[0-2])-[0-9]{2}-[0-9]{4} ([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]\z"

# A readable number: optional sign, ASCII digits with an optional point (at
# least one digit), optional exponent, with any characters up to U+0020
# (spaces, tabs, line breaks, other controls) around it. Spark's cast ignores
# exactly those outer characters.
_NUMBER_TEXT = (
    r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_hour(start: Column | str) -> Column:
    """Give every one-digit hour a leading zero: ``05-27-2025 8:30`` -> ``05-27-2025 08:30``.

    Every non-overlapping occurrence of space, digit, colon is padded; nothing
    else changes (one-digit months, days or minutes are left alone).
    """
    return F.regexp_replace(_col(start), _ONE_DIGIT_HOUR, " 0$1:")


def parse_day(start: Column | str) -> Column:
    """Day of a start text, or NULL when the text is not a valid start.

    Once its hour is padded, the whole text must be exactly
    ``MM-dd-yyyy HH:mm`` with a real calendar day (leap years included, years
    0001 to 9999). The
    date is built from its digits with integer arithmetic, so no time zone and
    no pattern parser is involved.
    """
    text = _col(start)
    year = F.substring(text, 7, 4).try_cast("int")
    month = F.substring(text, 1, 2).try_cast("int")
    day = F.substring(text, 4, 2).try_cast("int")
    first_of_month = F.make_date(year, month, F.lit(1))
    # Year 0000 is not a calendar year (1 BC is followed by AD 1).
    in_month = (year >= 1) & (day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month)))
    return F.when(
        text.rlike(_START_TEXT), F.when(in_month, F.date_add(first_of_month, day - 1))
    )


def parse_minute(time: Column | str) -> Column:
    """Minutes from 1970-01-01 00:00 to a start or end text, or NULL when ``parse_day`` is NULL."""
    padded = pad_hour(time)
    hour = F.substring(padded, 12, 2).try_cast("int")
    minute = F.substring(padded, 15, 2).try_cast("int")
    return F.unix_date(parse_day(time)).cast("bigint") * 1440 + hour * 60 + minute


def parse_distance(distance: Column | str) -> Column:
    """Distance text as ``decimal(10,1)``, rounded half away from zero, or NULL.

    Outer control characters and spaces are ignored. Anything that is not a
    plain number (comma decimals, ``NaN``, letters, a Unicode minus, non-ASCII
    digits) is NULL, and so is a value that needs more than nine integer
    digits once rounded. Exponents of any size are read: the magnitude is looked
    at as a double first, and only numbers of ordinary size are read as decimals.
    """
    text = _col(distance)
    size = F.abs(text.try_cast("double"))
    number = (
        F.when(size < 0.04, F.lit(0).cast(DISTANCE_TYPE))
        .when(size < 1e10, text.try_cast(DISTANCE_TYPE))
    )
    return F.when(text.rlike(_NUMBER_TEXT), number)


def trim_spaces(label: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(label))


def is_bad_start(start: Column | str) -> Column:
    """True when a start text is present but is not a valid start."""
    return _col(start).isNotNull() & parse_day(start).isNull()


def is_bad_distance(distance: Column | str) -> Column:
    """True when a distance text is present but is not a readable number."""
    return _col(distance).isNotNull() & parse_distance(distance).isNull()
