"""The per-day measures of the trip summary, as aggregate expressions.

They are all algebraic (counts, sums, max, min), so Spark computes them with a
partial aggregate before the shuffle: each task sends one row per day,
whatever the number or skew of the trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.schemas import BUSINESS, DISTANCE_TYPE, MEASURE_COLUMNS, MEETING, PERSONAL


def count_label(label_col: Column, label: str) -> Column:
    """Rows whose label equals ``label`` exactly; 0, never NULL, when none does."""
    return F.count_if(label_col == F.lit(label))


def count_other(label_col: Column, label: str) -> Column:
    """Rows with a non-NULL label different from ``label`` (empty text included)."""
    return F.count_if(label_col != F.lit(label))


def mean_one_decimal(distance: Column) -> Column:
    """Mean of the non-NULL distances, rounded half up to five decimals, then to one.

    Computed from an exact decimal sum and a count, so the result does not
    depend on floating point: 5,000 values of 0.1 and 5,001 zeros give
    0.049995 -> 0.05000 -> 0.1. NULL when there is no distance.
    """
    return mean_of_total(F.sum(distance), F.count(distance))


def mean_of_total(total: Column, number: Column) -> Column:
    """The mean as ``mean_one_decimal`` rounds it, from a sum and a count."""
    five = (total / number.cast("decimal(20,0)")).cast("decimal(15,5)")
    return F.round(five, 1).cast(DISTANCE_TYPE)


def daily_measures(category: Column, purpose: Column, distance: Column) -> list[Column]:
    """The eight measures of a day, in the curated table's order, with wide counts."""
    return [
        F.count(F.lit(1)).alias("QT_CORR"),
        count_label(category, BUSINESS).alias("QT_CORR_NEG"),
        count_label(category, PERSONAL).alias("QT_CORR_PES"),
        F.max(distance).alias("VL_MAX_DIST"),
        F.min(distance).alias("VL_MIN_DIST"),
        mean_one_decimal(distance).alias("VL_AVG_DIST"),
        count_label(purpose, MEETING).alias("QT_CORR_REUNI"),
        count_other(purpose, MEETING).alias("QT_CORR_NAO_REUNI"),
    ]


#: How the parts of a day's measures add up when the day's trips come in several groups.
PARTS = {
    "QT_CORR": F.sum,
    "QT_CORR_NEG": F.sum,
    "QT_CORR_PES": F.sum,
    "VL_MAX_DIST": F.max,
    "VL_MIN_DIST": F.min,
    "total_distance": F.sum,
    "distances": F.sum,
    "QT_CORR_REUNI": F.sum,
    "QT_CORR_NAO_REUNI": F.sum,
}


def daily_parts(category: Column, purpose: Column, distance: Column) -> list[Column]:
    """Aggregates from which the day's measures follow, alone or added up with other groups' ones."""
    measures = daily_measures(category, purpose, distance)
    return [
        *measures[:5],
        F.sum(distance).cast("decimal(20,1)").alias("total_distance"),
        F.count(distance).alias("distances"),
        *measures[6:],
    ]


def measures_of_parts(part: Callable[[str], Column]) -> list[Column]:
    """The eight measures, where ``part`` gives the added-up part of that name."""
    mean = mean_of_total(part("total_distance").cast("decimal(20,1)"), part("distances"))
    return [(mean if name == "VL_AVG_DIST" else part(name)).alias(name) for name in MEASURE_COLUMNS]
