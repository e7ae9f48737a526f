"""Outings against the matching rule, trip by trip."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

from waybill.operators.outings import round_trips

RAW = "DATA_INICIO string, DATA_FIM string, LOCAL_INICIO string, LOCAL_FIM string, DISTANCIA string"


def _plain(rows):
    trips = []
    for start, end, origin, destination, distance in rows:
        start, end = (dt.datetime.strptime(x, "%m-%d-%Y %H:%M") if x else None for x in (start, end))
        if start and end and end > start and origin and destination and origin != destination:
            trips.append((start, end, math.inf if distance is None else float(distance), origin, destination))
    outings = []
    for trip in sorted(trips, key=lambda t: t[:3]):
        start, _, _, origin, destination = trip
        fitting = [
            o for o in outings
            if len(o) == 1 and o[0][0].date() == start.date() and o[0][3:] == (destination, origin) and o[0][1] <= start
        ]
        if fitting:
            min(fitting, key=lambda o: (o[0][1], o[0][0], o[0][2])).append(trip)
        else:
            outings.append([trip])
    found = Counter()
    for first, *back in outings:
        row = (first[0].date(), *first[3:], f"{first[0]:%H:%M}")
        if back:
            total = first[2] + back[0][2]
            stay = int((back[0][0] - first[1]).total_seconds() // 60)
            found[(*row, f"{back[0][0]:%H:%M}", stay, None if total == math.inf else Decimal(f"{total:.1f}"))] += 1
        else:
            found[(*row, None, None, None)] += 1
    return found


def test_outings_equal_a_plain_scan(spark):
    # Made-up trips between few places at few times, so that many are equal and many fit.
    dice = random.Random(13)
    rows = []
    for _ in range(900):
        day, hour = dice.randint(1, 3), dice.randint(6, 20)
        start = f"05-0{day}-2025 {hour}:{dice.choice(['00', '30'])}"
        end = f"05-0{day + dice.choice([0, 0, 0, 1])}-2025 {min(23, hour + dice.randint(0, 2))}:{dice.choice(['00', '15', '45'])}"
        distance = dice.choice(["1.5", "2.5", "2.5", None])
        rows.append((start, dice.choice([end, end, end, None]), dice.choice("AAB"), dice.choice("ABBC"), distance))
    trips = spark.createDataFrame(rows, RAW)
    assert Counter(map(tuple, round_trips(trips).collect())) == _plain(rows)
    assert round_trips(trips.limit(0)).count() == 0


def test_places_without_a_name_or_equal_ones_take_no_part(spark):
    rows = [("05-01-2025 8:00", "05-01-2025 9:00", a, b, "1") for a, b in (("A", None), (None, "A"), ("A", "A"), ("A", "B"))]
    (row,) = round_trips(spark.createDataFrame(rows, RAW)).collect()
    assert tuple(row) == (dt.date(2025, 5, 1), "A", "B", "08:00", None, None, None)
