"""Validation and monitoring reports over landed trips and the curated table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.cleaning import is_bad_distance, is_bad_start, parse_day, trim_spaces
from waybill.operators.clean import clean_trips, scan_trips
from waybill.schemas import (
    BUSINESS,
    CATEGORY,
    DAY,
    DESTINATION,
    DISTANCE,
    LANDED_AT,
    LANDING_FILE,
    MEASURE_COLUMNS,
    MEETING,
    ORIGIN,
    PERSONAL,
    PURPOSE,
    START,
)


def quality_by_file(trips: DataFrame) -> DataFrame:
    """Per landing file: trips, missing and unreadable starts and distances, exact repeats.

    Exact repeats compare every column (NULL equal to NULL), by 128 bits of two hashes of the whole row:
    a group needs little memory however long the texts are. Identical rows are first collapsed with a
    count, which Spark pre-aggregates before the shuffle; the per-file totals are then summed from
    those groups, so the input is read once.
    """
    # Hashing skips a NULL, so each value comes with whether it is one.
    values = [value for c in trips.columns for value in (F.col(c), F.col(c).isNull())]
    groups = trips.groupBy(
        LANDING_FILE,
        F.when(F.col(START).isNull(), "missing").when(is_bad_start(START), "bad").alias("start"),
        F.when(F.col(DISTANCE).isNull(), "missing").when(is_bad_distance(DISTANCE), "bad").alias("distance"),
        F.xxhash64(*values).alias("hash"),
        F.xxhash64(*reversed(values)).alias("other_hash"),
    ).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return groups.groupBy(LANDING_FILE).agg(
        F.sum(n).cast("bigint").alias("trips"),
        rows_where(F.col("start") == "missing").alias("missing_start"),
        rows_where(F.col("start") == "bad").alias("bad_start"),
        rows_where(F.col("distance") == "missing").alias("missing_distance"),
        rows_where(F.col("distance") == "bad").alias("bad_distance"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeat_rows"),
    )


def category_variants(trips: DataFrame) -> DataFrame:
    """Every raw category spelling, its trip count and the summary count it feeds, if any."""
    cleaned = trim_spaces(CATEGORY)
    counted = (
        F.when(cleaned == F.lit(BUSINESS), F.lit(BUSINESS))
        .when(cleaned == F.lit(PERSONAL), F.lit(PERSONAL))
    )
    return (
        trips.groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(CATEGORY, cleaned.alias("cleaned"), "trips", counted.alias("counted_as"))
    )


def purpose_variants(trips: DataFrame) -> DataFrame:
    """Every raw purpose text, its trip count and whether it counts as a meeting or other."""
    cleaned = trim_spaces(PURPOSE)
    counted = F.when(cleaned == F.lit(MEETING), F.lit("meeting")).when(
        cleaned.isNotNull(), F.lit("other")
    )
    return (
        trips.groupBy(PURPOSE)
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(PURPOSE, cleaned.alias("cleaned"), "trips", counted.alias("counted_as"))
    )


def landing_lateness(trips: DataFrame) -> DataFrame:
    """Per start day, how many calendar days after the day its trips were landed.

    Lateness is the UTC date of the landing time minus the start day, computed
    from epoch seconds so it does not depend on the session's time zone.
    """
    day = parse_day(START)
    landed_day = F.floor(F.unix_seconds(F.col(LANDED_AT)) / F.lit(86400))
    lateness = (landed_day - F.unix_date(day)).cast("int")
    rows = trips.select(day.alias(DAY), lateness.alias("lateness")).where(F.col(DAY).isNotNull())
    late = F.col("lateness")
    return rows.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("trips"),
        F.max(late).alias("max_lateness_days"),
        F.count_if(late > 7).alias("late_7d"),
        F.count_if(late > 30).alias("late_30d"),
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Per start day and route (origin, destination as landed): trips and distances.

    Places are not cleaned (they are carried unchanged by the daily job), so
    spellings are separate routes. A very frequent origin or destination is
    pre-aggregated per task before the shuffle on (day, origin, destination).
    Distances follow the cleaning rules; NULL when a route-day has none.
    """
    cleaned = clean_trips(scan_trips(trips))
    distance = F.col(DISTANCE)
    return cleaned.groupBy(DAY, ORIGIN, DESTINATION).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(distance).alias("trips_with_distance"),
        F.sum(distance).cast("decimal(20,1)").alias("total_distance"),
        F.max(distance).alias("max_distance"),
    )


def publish_diff(prior: DataFrame, fresh: DataFrame) -> DataFrame:
    """Which days a refresh would add, remove or change in the curated table.

    Both sides hold one row per day, so the full outer join on the day (NULL
    matching only NULL) is between two small, day-sized inputs.
    """
    p = prior.select(
        DAY, F.lit(True).alias("p_present"), *[F.col(c).alias(f"p_{c}") for c in MEASURE_COLUMNS]
    ).alias("p")
    f = fresh.select(
        DAY, F.lit(True).alias("f_present"), *[F.col(c).alias(f"f_{c}") for c in MEASURE_COLUMNS]
    ).alias("f")
    joined = p.join(f, F.col(f"p.{DAY}").eqNullSafe(F.col(f"f.{DAY}")), "full_outer")
    in_prior = F.col("p_present").isNotNull()
    in_fresh = F.col("f_present").isNotNull()
    same = reduce(
        lambda a, b: a & b,
        [F.col(f"p_{c}").eqNullSafe(F.col(f"f_{c}")) for c in MEASURE_COLUMNS],
    )
    status = (
        F.when(~in_prior, F.lit("added"))
        .when(~in_fresh, F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col(f"p.{DAY}"), F.col(f"f.{DAY}")).alias(DAY),
        status.alias("status"),
        F.col("p_QT_CORR").alias("prior_qt_corr"),
        F.col("f_QT_CORR").alias("fresh_qt_corr"),
    )
