"""The daily trip summary: one row per start day, eight measures.

The plan is one scan of four columns, a partial hash aggregate, one shuffle on
the day and a final hash aggregate. A busy day causes no skew because the
partial aggregate sends at most one row per day and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.functions.measures import (
    PARTS,
    count_label,
    count_other,
    daily_measures,
    daily_parts,
    mean_one_decimal,
    measures_of_parts,
)
from waybill.operators.clean import clean_trips
from waybill.operators.conform import conform_types
from waybill.schemas import (
    BUSINESS,
    CATEGORY,
    DAILY_COLUMNS,
    DAILY_SCHEMA,
    DAY,
    DISTANCE,
    LANDED_AT,
    MEASURE_COLUMNS,
    MEETING,
    PERSONAL,
    PURPOSE,
    TRIP_COLUMNS,
)


def summarize_days(cleaned: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Aggregate cleaned trips per ``DT_REFE`` with wide (bigint) counts.

    Accepts any input with ``DT_REFE``, ``CATEGORIA``, ``PROPOSITO`` and a
    numeric ``DISTANCIA``; the distance is read at one decimal first, so double
    inputs are treated like the cleaned decimal. All NULL days form one row.
    ``extra`` aggregate columns (such as a count of flagged rows) are computed
    in the same pass and follow the eight measures.
    """
    distance = F.col(DISTANCE)
    if dict(cleaned.dtypes)[DISTANCE] != "decimal(10,1)":
        distance = distance.cast("decimal(10,1)")
    return cleaned.groupBy(DAY).agg(
        *daily_measures(F.col(CATEGORY), F.col(PURPOSE), distance), *extra
    )


def daily_summary(trips: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Clean raw trips, summarize each day and give the curated table's types.

    Columns of ``trips`` beyond the six trip columns are carried through the
    cleaning, so ``extra`` aggregates may use them.
    """
    summary = conform_types(summarize_days(clean_trips(trips), extra))
    return summary.select(*DAILY_COLUMNS, *summary.columns[len(DAILY_COLUMNS) :])


def daily_parts_by(trips: DataFrame, *keys: Column) -> DataFrame:
    """Mergeable parts of each day's summary, for each value of ``keys``: see ``merge_parts``.

    ``keys`` may use any column of the raw trips but the six trip columns.
    """
    parts = daily_parts(F.col(CATEGORY), F.col(PURPOSE), F.col(DISTANCE))
    return clean_trips(trips).groupBy(DAY, *keys).agg(*parts)


def merge_parts(parts: DataFrame) -> DataFrame:
    """The daily summary of all trips that the ``parts`` were made of, without reading these again."""
    merged = parts.groupBy(DAY).agg(*measures_of_parts(lambda name: PARTS[name](name)))
    return conform_types(merged).select(*DAILY_COLUMNS)


def summary_history(trips: DataFrame) -> DataFrame:
    """Every version of each day's summary, as more of the day's trips landed.

    A version holds from the UTC date on which a trip of the day landed (``valid_from``) up to the day's
    next such date (``valid_to``, NULL for the latest), and covers all trips landed by the end of
    the first. Trips are reduced to one row for each day and landing date before anything is ordered.
    """
    landed = F.date_from_unix_date(F.floor(F.unix_seconds(LANDED_AT) / 86400).cast("int"))
    parts = daily_parts_by(trips.select(*TRIP_COLUMNS, LANDED_AT), landed.alias("valid_from"))
    by_date = Window.partitionBy(DAY).orderBy("valid_from")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    versions = parts.select(
        DAY,
        "valid_from",
        F.lead("valid_from").over(by_date).alias("valid_to"),
        *measures_of_parts(lambda name: PARTS[name](name).over(so_far)),
    )
    return conform_types(versions).select(DAY, "valid_from", "valid_to", *MEASURE_COLUMNS)


def _typed(frame: DataFrame, columns: list[str]) -> DataFrame:
    schema_fields = [f for f in DAILY_SCHEMA.fields if f.name in columns]
    return conform_types(frame, T.StructType(schema_fields)).select(*columns)


def daily_trip_count(trips: DataFrame) -> DataFrame:
    """Number of trips per start day (reads only the start column)."""
    cleaned = clean_trips(trips)
    return _typed(cleaned.groupBy(DAY).agg(F.count(F.lit(1)).alias("QT_CORR")), [DAY, "QT_CORR"])


def daily_category_counts(trips: DataFrame) -> DataFrame:
    """Business and personal trips per start day."""
    cleaned = clean_trips(trips)
    category = F.col(CATEGORY)
    counts = cleaned.groupBy(DAY).agg(
        count_label(category, BUSINESS).alias("QT_CORR_NEG"),
        count_label(category, PERSONAL).alias("QT_CORR_PES"),
    )
    return _typed(counts, [DAY, "QT_CORR_NEG", "QT_CORR_PES"])


def daily_distance_stats(trips: DataFrame) -> DataFrame:
    """Longest, shortest and mean distance per start day, at one decimal."""
    cleaned = clean_trips(trips)
    distance = F.col(DISTANCE)
    stats = cleaned.groupBy(DAY).agg(
        F.max(distance).alias("VL_MAX_DIST"),
        F.min(distance).alias("VL_MIN_DIST"),
        mean_one_decimal(distance).alias("VL_AVG_DIST"),
    )
    return _typed(stats, [DAY, "VL_MAX_DIST", "VL_MIN_DIST", "VL_AVG_DIST"])


def daily_purpose_counts(trips: DataFrame) -> DataFrame:
    """Meeting trips and trips with another declared purpose, per start day."""
    cleaned = clean_trips(trips)
    purpose = F.col(PURPOSE)
    counts = cleaned.groupBy(DAY).agg(
        count_label(purpose, MEETING).alias("QT_CORR_REUNI"),
        count_other(purpose, MEETING).alias("QT_CORR_NAO_REUNI"),
    )
    return _typed(counts, [DAY, "QT_CORR_REUNI", "QT_CORR_NAO_REUNI"])


def daily_totals(summary: DataFrame) -> DataFrame:
    """Reconcile a daily summary with its input: one row of day count and count totals.

    ``days`` counts non-NULL days, ``null_day_trips`` is the trip count of the
    NULL day (0 without one), and each ``qt_*`` is the total over all rows.
    """
    day = F.col(DAY)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.col(name).cast("bigint")), F.lit(0).cast("bigint"))

    return summary.agg(
        F.count(day).alias("days"),
        F.coalesce(
            F.sum(F.when(day.isNull(), F.col("QT_CORR")).cast("bigint")), F.lit(0).cast("bigint")
        ).alias("null_day_trips"),
        total("QT_CORR").alias("qt_corr"),
        total("QT_CORR_NEG").alias("qt_corr_neg"),
        total("QT_CORR_PES").alias("qt_corr_pes"),
        total("QT_CORR_REUNI").alias("qt_corr_reuni"),
        total("QT_CORR_NAO_REUNI").alias("qt_corr_nao_reuni"),
    )
