"""Routes longer than a way round, against a plain search of all ways."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

from waybill.operators.routes import longer_than_way_round, shortest_ways

RAW = "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, PROPOSITO string, DISTANCIA string"


def _plain(rows):
    driven = defaultdict(list)
    for _, _, origin, destination, _, distance in rows:
        if origin and destination and origin != destination and distance and float(distance) > 0:
            driven[origin, destination].append(round(float(distance) * 10))
    typical = {route: math.floor(statistics.median(x) + 0.5) for route, x in driven.items()}
    places = {place for route in typical for place in route}
    way = defaultdict(lambda: math.inf, typical)
    for k in places:
        for a in places:
            for b in places:
                way[a, b] = min(way[a, b], way[a, k] + way[k, b])
    return {
        (*route, len(driven[route]), Decimal(n) / 10, Decimal(way[route]) / 10, sum(x > way[route] for x in driven[route]))
        for route, n in typical.items()
        if way[route] < n
    }


def test_way_round_equals_a_plain_search(spark):
    # Made-up places on a line, with distances that are sometimes far too long.
    dice = random.Random(14)
    rows = []
    for _ in range(700):
        a, b = dice.randint(0, 14), dice.randint(0, 14)
        distance = abs(a - b) * dice.choice([1, 1, 1.1, 1.3, 6]) + dice.choice([0, 0.1])
        rows.append((None, None, f"p{a}", dice.choice([f"p{b}"] * 9 + [None]), None, dice.choice([f"{distance:.1f}"] * 9 + ["-3", None])))
    found = longer_than_way_round(spark.createDataFrame(rows, RAW)).collect()
    want = _plain(rows)
    assert len(want) > 20 and {tuple(r) for r in found} == want and len(found) == len(want)


def test_long_chains_and_empty_tables(spark):
    rows = [(None, None, f"p{i}", f"p{i + 1}", None, "1") for i in range(12)] + [(None, None, "p0", "p12", None, "12.1")]
    trips = spark.createDataFrame(rows, RAW)
    assert [tuple(r) for r in longer_than_way_round(trips).collect()] == [("p0", "p12", 1, Decimal("12.1"), Decimal("12.0"), 1)]
    assert longer_than_way_round(trips.limit(0)).count() == 0


def test_only_ways_that_serve_a_road_are_kept(spark):
    # From each place one road to the next; only the long one from the first to the last has a way round.
    roads = [(i, i + 1, 10) for i in range(6)] + [(0, 6, 61), (0, 9, 100)]
    found = shortest_ways(spark.createDataFrame(roads, "a long, b long, length long")).collect()
    assert sorted(map(tuple, found)) == sorted([(i, i + 1, 10) for i in range(6)] + [(0, 6, 60), (0, 9, 100)])
