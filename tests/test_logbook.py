"""Logbook statements on hand-written trips, made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from waybill.operators.logbook import fill_distances, monthly_distances, peak_trips

RAW = "DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, DISTANCIA string, PROPOSITO string"


def _trips(spark, *rows):
    return spark.createDataFrame([(*row, None) for row in rows], RAW)


def _timed(spark, *times):
    return _trips(spark, *[(start, end, None, None, None, None) for start, end in times])


def test_peak_counts_trips_over_midnight_and_not_at_their_end(spark):
    trips = _timed(
        spark,
        ("12-31-2024 23:00", "01-02-2025 9:00"),
        ("01-02-2025 8:30", "01-02-2025 09:00"),
        ("01-02-2025 9:00", "01-02-2025 10:00"),
        ("01-02-2025 9:00", "01-02-2025 10:00"),
        ("01-03-2025 10:00", "01-03-2025 10:00"),  # no time under way
        ("01-04-2025 10:00", None),
        ("2025-01-05 10:00", "01-05-2025 11:00"),
    )
    assert sorted(map(tuple, peak_trips(trips).collect())) == [
        (dt.date(2024, 12, 31), 1, 1, "23:00"),
        (dt.date(2025, 1, 2), 3, 2, "08:30"),
    ]


def test_peak_can_be_at_midnight(spark):
    trips = _timed(
        spark,
        ("01-01-2025 20:00", "01-02-2025 1:00"),
        ("01-01-2025 21:00", "01-02-2025 1:00"),
        ("01-02-2025 5:00", "01-02-2025 6:00"),
    )
    peaks = {r.DT_REFE.day: (r.trips, r.peak_trips, r.peak_at) for r in peak_trips(trips).collect()}
    assert peaks == {1: (2, 2, "21:00"), 2: (1, 2, "00:00")}
    assert peak_trips(trips.limit(0)).count() == 0


def test_months_without_trips_and_trips_without_a_month(spark):
    trips = _trips(
        spark,
        ("11-05-2024 8:00", None, " Negocio", "A", "B", "10"),
        ("11-06-2024 8:00", None, "Pessoal", "A", "B", "30.04"),
        ("01-01-2025 8:00", None, "Negocio", "A", "B", "-2"),
        ("01-01-2025 8:00", None, "negocio", "A", "B", "2"),
        ("soon", None, "Negocio", "A", "B", "7"),
    )
    found = {r.month and (r.month.year, r.month.month): tuple(r)[1:] for r in monthly_distances(trips).collect()}
    assert found == {
        (2024, 11): (2, D("40.0"), D("10.0"), D("30.0"), 0.25, D("10.0")),
        (2024, 12): (0, D("0.0"), D("0.0"), D("0.0"), None, D("10.0")),
        (2025, 1): (2, D("0.0"), D("-2.0"), D("0.0"), None, D("-2.0")),
        None: (1, D("7.0"), D("7.0"), D("0.0"), 1.0, None),
    }
    assert monthly_distances(trips.limit(0)).count() == 0


def test_missing_distances_take_the_median_of_their_route(spark):
    trips = _trips(
        spark,
        *[(None, None, None, "A", "B", d) for d in ("1.0", "1.1", "9", "-5", "x")],
        *[(None, None, None, "B", "A", d) for d in ("-0.1", "-0.2", None)],
        (None, None, None, "a", "B", None),
        (None, None, None, None, "B", "3"),
        (None, None, None, None, "B", None),
    )
    found = fill_distances(trips).where("distance_source IS NULL OR distance_source = 'route'").collect()
    assert sorted(((r.LOCAL_INICIO or "", r.DISTANCIA, r.distance_source) for r in found), key=str) == [
        ("", None, None),
        ("A", D("1.1"), "route"),
        ("B", D("-0.2"), "route"),
        ("a", None, None),
    ]
    assert fill_distances(trips).count() == trips.count()
