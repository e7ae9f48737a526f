"""Check typed distances: a route can't be longer than a known way round through other places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.clean import clean_trips, scan_trips
from waybill.schemas import DESTINATION, DISTANCE, DISTANCE_TYPE, ORIGIN
from waybill.sources.intermediate import stored

ROUTE = [ORIGIN, DESTINATION]


def shortest_ways(roads: DataFrame) -> DataFrame:
    """For each of the ``roads`` (a, b, length) the least total length of any chain of roads from a to b.

    Lengths are whole and above zero. Ways start with single roads; in each round those found last are
    prolonged by one more road, and only the ones that are shorter than before stay. A road with a shorter
    way round is part of no shortest way, so it prolongs none from then on. A way that can't go on without getting as
    long as the longest road from its start can't shorten any other and is dropped. Ends when no way gets shorter.
    """
    reach = roads.groupBy("a").agg(F.max("length").alias("reach"))
    onward = roads.groupBy(F.col("a").alias("b")).agg(F.min("length").alias("onward"))
    goes_on = F.coalesce(F.col("length") + F.col("onward") < F.col("reach"), F.lit(False))

    def kept(ways: DataFrame) -> DataFrame:
        ways = ways.join(onward, "b", "left").withColumn("latest", F.col("latest") & goes_on)
        return stored(ways.where(F.col("road").isNotNull() | goes_on).select("a", "b", "reach", "road", "length", "latest"))

    ways = kept(roads.join(reach, "a").select("a", "b", "reach", F.col("length").alias("road"), "length", F.lit(True).alias("latest")))
    while not ways.where("latest").isEmpty():
        steps = ways.where("length = road").select(F.col("a").alias("b"), F.col("b").alias("next"), F.col("length").alias("step"))
        # All ways from one place are prolonged together, so that the shortest are found before anything is shuffled.
        latest = ways.where("latest").select("a", "b", F.col("reach").alias("limit"), "length").repartition("a")
        longer = latest.join(steps, "b").select("a", F.col("next").alias("b"), "limit", (F.col("length") + F.col("step")).alias("tried"))
        longer = longer.where((F.col("tried") < F.col("limit")) & (F.col("a") != F.col("b")))
        tried = longer.groupBy("a", "b").agg(F.max("limit").alias("limit"), F.min("tried").alias("tried"))
        shorter = F.col("tried").isNotNull() & (F.col("length").isNull() | (F.col("tried") < F.col("length")))
        ways = kept(
            ways.drop("latest")
            .join(tried, ["a", "b"], "full_outer")
            .select(
                "a", "b", F.coalesce("reach", "limit").alias("reach"), "road", F.least("length", "tried").alias("length"), shorter.alias("latest")
            )
        )
    return ways.where("road IS NOT NULL").select("a", "b", "length")


def longer_than_way_round(trips: DataFrame) -> DataFrame:
    """Routes whose typical distance is more than that of some chain of other routes.

    A route is an origin and a different destination, as landed; its typical distance is the median of
    its positive distances. ``way_round`` is the shortest chain, and ``longer_trips`` are those typed with more
    than that. Trips are first reduced to the different distances of each route.
    """
    tenths = (F.col(DISTANCE) * 10).cast("bigint")
    driven = clean_trips(scan_trips(trips)).where((F.col(DISTANCE) > 0) & (F.col(ORIGIN) != F.col(DESTINATION)))
    counts = stored(driven.groupBy(*ROUTE, tenths.alias("tenths")).agg(F.count(F.lit(1)).alias("n")))
    typical = F.round(F.percentile("tenths", 0.5, F.col("n"))).cast("bigint")
    routes = stored(counts.groupBy(*ROUTE).agg(F.sum("n").alias("trips"), typical.alias("length")))
    # Numbers stand for the places, whose names can be long.
    places = routes.select(F.explode(F.array(*ROUTE)).alias("place")).distinct()
    places = stored(places.withColumn("number", F.monotonically_increasing_id()))
    for place, number in zip(ROUTE, "ab"):
        routes = routes.join(places.select(F.col("place").alias(place), F.col("number").alias(number)), place)
    routes = stored(routes)
    ways = shortest_ways(routes.select("a", "b", "length")).withColumnRenamed("length", "way")
    wrong = routes.join(ways, ["a", "b"]).where(F.col("way") < F.col("length"))
    longer = F.sum(F.when(F.col("tenths") > F.col("way"), F.col("n")).otherwise(0)).alias("longer_trips")

    def kilometres(value: Column) -> Column:
        return (value.cast("decimal(11,0)") / 10).cast(DISTANCE_TYPE)

    return (
        counts.join(wrong, ROUTE)
        .groupBy(*ROUTE, "trips", "length", "way")
        .agg(longer)
        .select(
            *ROUTE, "trips", kilometres(F.col("length")).alias("typical_distance"), kilometres(F.col("way")).alias("way_round"), "longer_trips"
        )
    )
