"""Statements that a fleet or a driver's logbook needs beyond the daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.cleaning import parse_minute
from waybill.operators.clean import clean_trips, scan_trips
from waybill.schemas import (
    BUSINESS,
    CATEGORY,
    DAY,
    DESTINATION,
    DISTANCE,
    DISTANCE_TYPE,
    END,
    ORIGIN,
    PERSONAL,
    PURPOSE,
    START,
    TRIP_COLUMNS,
)

DAY_MINUTES = 1440
TOTAL_TYPE = "decimal(20,1)"


def peak_trips(trips: DataFrame) -> DataFrame:
    """Per day, the most trips under way in one minute, and the first minute with that many.

    A trip is under way from its start up to, but not including, its end. Trips without a readable
    start and end, or with an end that is not later, are ignored. Days on which no trip starts are
    left out, but trips that started earlier count on every day they last.

    Trips are reduced to their net change per minute before anything is ordered. Only one row a
    calendar day is ever ordered in a single task, to carry trips over midnight.
    """
    times = trips.select(parse_minute(START).alias("start"), parse_minute(END).alias("end")).where("end > start")

    def change(minute: Column, by: int, started: int) -> Column:
        return F.struct(
            minute.alias("minute"), F.lit(by).cast("long").alias("change"), F.lit(started).cast("long").alias("started")
        )

    start = F.col("start")
    midnight = start - F.pmod(start, F.lit(DAY_MINUTES))
    changes = times.select(
        F.inline(F.array(change(start, 1, 1), change(F.col("end"), -1, 0), change(midnight, 0, 0)))
    )
    day = F.floor(F.col("minute") / DAY_MINUTES).cast("int").alias("day")
    minutes = changes.groupBy("minute").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    minutes = minutes.select(day, "minute", "change", "started")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.groupBy("day").agg(F.sum("change").alias("net")).select(
        "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")
    )
    so_far = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    running = minutes.join(carried, "day").withColumn("under_way", F.col("carried") + F.sum("change").over(so_far))
    peaks = running.groupBy("day").agg(
        F.sum("started").alias("trips"),
        F.max(F.struct("under_way", (-F.col("minute")).alias("before"))).alias("peak"),
    )
    of_day = F.pmod(-F.col("peak.before"), F.lit(DAY_MINUTES))
    return peaks.where("trips > 0").select(
        F.date_from_unix_date("day").alias(DAY),
        "trips",
        F.col("peak.under_way").alias("peak_trips"),
        F.format_string("%02d:%02d", F.floor(of_day / 60), of_day % 60).alias("peak_at"),
    )


def monthly_distances(trips: DataFrame) -> DataFrame:
    """Per month, trips and distance in total, for business and privately, with the business share.

    All months from the first to the last trip are listed. Trips without a readable day form one
    more row without a month. The business distance also runs up over each calendar year.
    """
    distance, category = F.col(DISTANCE), F.col(CATEGORY)
    cleaned = clean_trips(scan_trips(trips))
    sums = cleaned.groupBy(F.trunc(DAY, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(distance).alias("distance"),
        F.sum(F.when(category == BUSINESS, distance)).alias("business_distance"),
        F.sum(F.when(category == PERSONAL, distance)).alias("personal_distance"),
    )
    span = sums.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    totals = ("distance", "business_distance", "personal_distance")
    listed = months.join(sums, "month", "full_outer").select(
        "month",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in totals],
    )
    business = F.col("business_distance")
    year = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    share = business.cast("double") / F.col("distance").cast("double")
    return listed.select(
        "*",
        F.when(F.col("distance") != 0, share).alias("business_share"),
        F.when(F.col("month").isNotNull(), F.sum(business).over(year)).cast(TOTAL_TYPE).alias("business_distance_ytd"),
    )


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Trips, distance and different routes by month, category and purpose, with every subtotal.

    ``by_month``, ``by_category`` and ``by_purpose`` tell which of the three a row is split by; the others are
    NULL in it. A NULL month, category or purpose is a value like any other. Trips are totalled for each route first, so
    that different routes need no further pass, and a frequent one is spread over many tasks.
    """
    distance = F.coalesce(DISTANCE, F.lit(0).cast(DISTANCE_TYPE))
    month = F.trunc(DAY, "month").alias("month")
    split = ["month", CATEGORY, PURPOSE]
    cleaned = clean_trips(scan_trips(trips)).select(month, CATEGORY, PURPOSE, ORIGIN, DESTINATION, distance.alias("distance"))
    totals = cleaned.groupBy(*split, ORIGIN, DESTINATION).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("distance").cast(TOTAL_TYPE).alias("distance")
    )
    # One array entry for each of the eight ways to split; a flag keeps "not split by" from a NULL value.
    ways = [[bool(n & 1 << k) for k in range(3)] for n in range(8)]
    flags = ["by_month", "by_category", "by_purpose"]
    options = F.array(
        *[
            F.struct(*[F.lit(used).alias(f) for used, f in zip(way, flags)], *[F.when(F.lit(used), F.col(c)).alias(c) for used, c in zip(way, split)])
            for way in ways
        ]
    )
    spread = totals.select(F.explode(options).alias("way"), ORIGIN, DESTINATION, "trips", "distance").select("way.*", ORIGIN, DESTINATION, "trips", "distance")
    routes = spread.groupBy(*flags, *split, ORIGIN, DESTINATION).agg(F.sum("trips").alias("trips"), F.sum("distance").alias("distance"))
    named = F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull()
    return routes.groupBy(*flags, *split).agg(
        F.sum("trips").alias("trips"), F.sum("distance").cast(TOTAL_TYPE).alias("distance"), F.count_if(named).alias("routes")
    )


def fill_distances(trips: DataFrame) -> DataFrame:
    """Cleaned trips, with a missing or unreadable distance replaced by its route's median.

    A route is an origin and a destination as landed. ``distance_source`` tells a ``typed`` distance
    from one of the ``route``; it is NULL where the distance stays unknown. Only trips without a
    distance are joined with the routes, so the others are never shuffled. Medians are taken of
    tenths, as whole numbers, and combined per task: one entry for each different distance.
    """
    cleaned = clean_trips(scan_trips(trips))
    known = cleaned.where(F.col(DISTANCE).isNotNull())
    tenths = (F.col(DISTANCE) * 10).cast("bigint")
    routes = known.where(F.col(ORIGIN).isNotNull() & F.col(DESTINATION).isNotNull())
    typical = routes.groupBy(ORIGIN, DESTINATION).agg(F.round(F.median(tenths)).cast("decimal(11,0)").alias("tenths"))
    filled = (F.col("tenths") / 10).cast(DISTANCE_TYPE)
    missing = cleaned.where(F.col(DISTANCE).isNull()).join(typical, [ORIGIN, DESTINATION], "left")
    missing = missing.withColumn(DISTANCE, filled).withColumn(
        "distance_source", F.when(F.col("tenths").isNotNull(), F.lit("route"))
    )
    columns = [*TRIP_COLUMNS, DAY, "distance_source"]
    return known.withColumn("distance_source", F.lit("typed")).select(*columns).union(missing.select(*columns))
