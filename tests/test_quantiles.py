"""Daily distance quantiles from stored sketches, against the exact distances."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import defaultdict

from waybill.plans.quantiles import QUANTILES, update_distance_quantiles

RAW = "DATA_INICIO string, DISTANCIA string, CARGA_EM timestamp"


def _until(day):
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def test_quantiles_stay_within_their_error_over_many_runs(spark):
    # Made-up trips of a busy day, a quiet one, one without distances and one without a readable day.
    dice = random.Random(15)
    rows = [("01-01-2025 8:00", f"{dice.expovariate(0.1):.1f}", dice.randint(1, 9)) for _ in range(30_000)]
    rows += [("01-02-2025 8:00", str(n), n) for n in range(1, 8)] + [("01-03-2025 8:00", "far", 2), (None, "5", 3), (None, "7.5", 8)]
    trips = spark.createDataFrame([(a, b, dt.datetime(2025, 1, day, 12)) for a, b, day in rows], RAW)
    table = f"quant_{uuid.uuid4().hex[:8]}.sketches"
    # The run up to the 5th is done twice and must count its trips once.
    for day in (2, 5, 5, 20):
        found = update_distance_quantiles(spark, trips, _until(day), table).collect()
        exact = defaultdict(list)
        for start, distance, landed in rows:
            if landed < day:
                exact[start and dt.date(2025, 1, int(start[3:5]))] += [float(distance)] if distance != "far" else []
        assert {r.DT_REFE: r.distances for r in found} == {d: len(x) for d, x in exact.items()}
        for row in found:
            known = exact[row.DT_REFE]
            for name, q in QUANTILES.items():
                if not known:
                    assert row[name] is None
                    continue
                value = float(row[name])
                assert value in known
                assert sum(x < value for x in known) <= (q + 0.005) * len(known)
                assert sum(x <= value for x in known) >= (q - 0.005) * len(known)
