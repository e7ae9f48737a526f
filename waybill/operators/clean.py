"""Reading and cleaning raw trips.

Cleaning keeps every row (repeats and unreadable values included) and never
fails: unreadable starts and distances become NULL. Columns are always bound
by name, so the order of the source's columns never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.cleaning import (
    is_bad_distance,
    is_bad_start,
    pad_hour,
    parse_day,
    parse_distance,
    trim_spaces,
)
from waybill.schemas import (
    CATEGORY,
    DAY,
    DISTANCE,
    LANDED_AT,
    LANDING_FILE,
    PURPOSE,
    START,
    TRIP_COLUMNS,
)


def scan_trips(trips: DataFrame) -> DataFrame:
    """The six trip columns the daily job uses, by name; every other column is dropped."""
    return trips.select(*TRIP_COLUMNS)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Pad the hour, trim the labels, read the distance and append the day.

    Output columns: the six trip columns (start padded, labels trimmed,
    distance as ``decimal(10,1)``, places unchanged) and ``DT_REFE`` last.
    Extra input columns are carried along after the six. One projection, so
    the whole step stays inside one whole-stage-codegen span.
    """
    raw_start = F.col(START)
    cleaned = {
        START: pad_hour(raw_start),
        CATEGORY: trim_spaces(CATEGORY),
        PURPOSE: trim_spaces(PURPOSE),
        DISTANCE: parse_distance(DISTANCE),
        DAY: parse_day(raw_start),
    }
    extras = [c for c in trips.columns if c not in TRIP_COLUMNS and c != DAY]
    return trips.select(
        *[cleaned.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS],
        *[F.col(c) for c in extras],
        cleaned[DAY].alias(DAY),
    )


def padded_starts(trips: DataFrame) -> DataFrame:
    """Each start text before and after hour padding."""
    return trips.select(
        F.col(START).alias("start_raw"), pad_hour(START).alias("start_padded")
    )


def parsed_distances(trips: DataFrame) -> DataFrame:
    """Each distance text and its one-decimal value."""
    return trips.select(
        F.col(DISTANCE).alias("distance_raw"), parse_distance(DISTANCE).alias("distance")
    )


def trimmed_labels(trips: DataFrame) -> DataFrame:
    """Category and purpose before and after trimming spaces."""
    return trips.select(
        F.col(CATEGORY).alias("category_raw"),
        trim_spaces(CATEGORY).alias("category"),
        F.col(PURPOSE).alias("purpose_raw"),
        trim_spaces(PURPOSE).alias("purpose"),
    )


def reference_days(trips: DataFrame) -> DataFrame:
    """Each start text and the day derived from it."""
    return trips.select(F.col(START).alias("start_raw"), parse_day(START).alias(DAY))


def bad_values(trips: DataFrame) -> DataFrame:
    """Landed trips whose start or distance is present but unreadable, with the reason.

    NULL values are missing, not bad, and are not listed.
    """
    flagged = trips.select(
        START,
        DISTANCE,
        LANDING_FILE,
        LANDED_AT,
        is_bad_start(START).alias("bad_start"),
        is_bad_distance(DISTANCE).alias("bad_distance"),
    )
    return flagged.where(F.col("bad_start") | F.col("bad_distance"))
