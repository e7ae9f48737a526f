"""Turn single trips into outings: a trip there and the same day's trip back."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.cleaning import parse_day, parse_distance, parse_minute
from waybill.schemas import DAY, DESTINATION, DISTANCE, END, ORIGIN, START

_MATCHED = (
    "day int, near string, far string, outward boolean, started bigint, ended bigint, tenths double, "
    "back bigint, back_tenths double, trips bigint"
)


def _matcher():
    """The matching of sorted trips, built in a closure so that workers need only pandas for it."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Outings of trips that come sorted by day, pair of places, start, end and distance.

        Only the open outings of one day and pair are held. Each is (end, start, distance, trips), where a
        missing distance is infinite, so that the first to end comes first.
        """
        columns = ["day", "near", "far", "outward", "started", "ended", "tenths", "back", "back_tenths", "trips"]
        pair, open_outings = None, {True: [], False: []}

        def left_over() -> list[tuple]:
            return [
                (*pair, outward, start, end, tenths, None, None, n)
                for outward, outings in open_outings.items()
                for end, start, tenths, n in outings
            ]

        for batch in batches:
            found = []
            for day, near, far, outward, start, end, tenths, n in batch.itertuples(index=False):
                if (day, near, far) != pair:
                    found += left_over()
                    pair, open_outings = (day, near, far), {True: [], False: []}
                waiting = open_outings[not outward]
                while n and waiting and waiting[0][0] <= start:
                    first_end, first_start, first_tenths, left = heapq.heappop(waiting)
                    both = min(n, left)
                    found.append((*pair, not outward, first_start, first_end, first_tenths, start, tenths, both))
                    n -= both
                    if left > both:
                        heapq.heappush(waiting, (first_end, first_start, first_tenths, left - both))
                if n:
                    heapq.heappush(open_outings[outward], (end, start, tenths, n))
            yield pd.DataFrame(found, columns=columns).astype({"back": "Int64"})
        yield pd.DataFrame(left_over(), columns=columns).astype({"back": "Int64"})

    return match


def round_trips(trips: DataFrame) -> DataFrame:
    """One row per outing: a trip, and the first later trip of the day back from there, if there is one.

    Trips with a readable start, a later end and two different places take part, in the order of start, end
    and distance. A trip closes the outing of the opposite route that ended first, no later than it
    starts; without one it opens an outing itself. ``stay_minutes`` lie between the two trips, and ``distance`` is
    that of both together; both are NULL without a trip back, and the distance also if one is unknown.

    Equal trips are counted before they are dealt out, so that the busiest route sends only its different ones
    to a task. The task goes through them in order and holds no more than the open outings.
    """
    origin, destination = F.col(ORIGIN), F.col(DESTINATION)
    timed = trips.where(origin != destination).select(
        F.unix_date(parse_day(START)).alias("day"),
        F.least(origin, destination).alias("near"),
        F.greatest(origin, destination).alias("far"),
        (origin < destination).alias("outward"),
        parse_minute(START).alias("started"),
        parse_minute(END).alias("ended"),
        F.coalesce((parse_distance(DISTANCE) * 10).cast("double"), F.lit(math.inf)).alias("tenths"),
    )
    taken = timed.where("ended > started")
    different = taken.groupBy(*taken.columns).agg(F.count(F.lit(1)).alias("trips"))
    pair = ["day", "near", "far"]
    ordered = different.repartition(*pair).sortWithinPartitions(*pair, "started", "ended", "tenths")
    matched = ordered.mapInPandas(_matcher(), _MATCHED)

    def clock(minute: Column) -> Column:
        of_day = F.pmod(minute, F.lit(1440))
        return F.format_string("%02d:%02d", F.floor(of_day / 60), of_day % 60)

    back, total = F.col("back"), F.col("tenths") + F.col("back_tenths")
    known = back.isNotNull() & (total < math.inf)
    rows = matched.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("trips"))))
    return rows.select(
        F.date_from_unix_date("day").alias(DAY),
        F.when(F.col("outward"), F.col("near")).otherwise(F.col("far")).alias("home"),
        F.when(F.col("outward"), F.col("far")).otherwise(F.col("near")).alias("away"),
        clock(F.col("started")).alias("left_at"),
        F.when(back.isNotNull(), clock(back)).alias("back_at"),
        (back - F.col("ended")).cast("int").alias("stay_minutes"),
        F.when(known, (total.cast("decimal(12,0)") / 10).cast("decimal(11,1)")).alias("distance"),
    )
