"""Reports on hand-written trips, with the expected rows written out. All values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from waybill.operators.reports import (
    category_variants,
    landing_lateness,
    publish_diff,
    purpose_variants,
    quality_by_file,
    route_counts,
)
from waybill.operators.uploads import reject_reasons
from waybill.schemas import DAILY_SCHEMA

RAW = (
    "DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
    "DISTANCIA string, PROPOSITO string, CARGA_EM timestamp, ARQUIVO string"
)
MONDAY = dt.datetime(2025, 3, 3, 12)


def _trip(start="03-03-2025 8:00", category="Negocio", origin="A", destination="B", distance="1.5", purpose=None, landed=MONDAY, file="f1"):
    return (start, None, category, origin, destination, distance, purpose, landed, file)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_quality_counts_missing_bad_and_repeated_rows_by_file(spark):
    trips = [
        _trip(), _trip(), _trip(), _trip(start=None), _trip(start="2025-03-03 8:00"), _trip(distance="1,5"),
        _trip(distance=None), _trip(start="24:00", distance="far"), _trip(file="f2"), _trip(distance="0", file=None),
    ]
    # trips, missing and bad starts, missing and bad distances, repeats
    assert _rows(quality_by_file(spark.createDataFrame(trips, RAW))) == [
        ("f1", 8, 1, 2, 1, 2, 2), ("f2", 1, 0, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0, 0),
    ]


def test_a_value_in_another_column_is_no_repeat(spark):
    trips = [_trip(origin="A", destination=None), _trip(origin=None, destination="A"), _trip(origin=None, destination="A")]
    assert _rows(quality_by_file(spark.createDataFrame(trips, RAW))) == [("f1", 3, 0, 0, 0, 0, 1)]


def test_label_variants_and_what_they_count_as(spark):
    categories = ["Negocio", " Negocio ", "negocio", "Negocio\t", "Pessoal", "Pessoal", None]
    purposes = ["Reunião", "Reunião ", "reunião", "", "  ", None, None]
    trips = spark.createDataFrame([_trip(category=c, purpose=p) for c, p in zip(categories, purposes)], RAW)
    assert _rows(category_variants(trips)) == sorted(
        [
            ("Negocio", "Negocio", 1, "Negocio"), (" Negocio ", "Negocio", 1, "Negocio"), ("negocio", "negocio", 1, None),
            ("Negocio\t", "Negocio\t", 1, None), ("Pessoal", "Pessoal", 2, "Pessoal"), (None, None, 1, None),
        ],
        key=repr,
    )
    assert _rows(purpose_variants(trips)) == sorted(
        [
            ("Reunião", "Reunião", 1, "meeting"), ("Reunião ", "Reunião", 1, "meeting"), ("reunião", "reunião", 1, "other"),
            ("", "", 1, "other"), ("  ", "", 1, "other"), (None, None, 2, None),
        ],
        key=repr,
    )


def test_lateness_counts_days_from_start_to_landing(spark):
    landings = [(0, 23), (7, 0), (8, 0), (31, 23), (-1, 12)]
    trips = [_trip(landed=dt.datetime(2025, 3, 3) + dt.timedelta(days=d, hours=h)) for d, h in landings]
    trips += [_trip(start="bad"), _trip(start="03-04-2025 23:59")]
    # trips, greatest lateness, over 7 days, over 30 days
    assert _rows(landing_lateness(spark.createDataFrame(trips, RAW))) == [
        (dt.date(2025, 3, 3), 5, 31, 2, 1), (dt.date(2025, 3, 4), 1, -1, 0, 0),
    ]


def test_routes_are_counted_by_day_and_as_written(spark):
    trips = [_trip(), _trip(distance="2.25"), _trip(distance="x"), _trip(origin="a"), _trip(origin=None, distance=None), _trip(start=None)]
    monday = dt.date(2025, 3, 3)
    # trips, those with a distance, total and longest distance
    assert _rows(route_counts(spark.createDataFrame(trips, RAW))) == sorted(
        [
            (monday, "A", "B", 3, 2, D("3.8"), D("2.3")), (monday, "a", "B", 1, 1, D("1.5"), D("1.5")),
            (monday, None, "B", 1, 0, None, None), (None, "A", "B", 1, 1, D("1.5"), D("1.5")),
        ],
        key=repr,
    )


def test_publish_diff_names_added_removed_and_changed_days(spark):
    def days(rows):
        return spark.createDataFrame([(day, trips, 0, 0, None, None, mean, 0, 0) for day, trips, mean in rows], DAILY_SCHEMA)

    first, second, third, fourth = (dt.date(2025, 3, n) for n in range(1, 5))
    prior = days([(first, 1, None), (second, 2, D("1.0")), (third, 3, None), (None, 4, None)])
    fresh = days([(second, 2, D("1.1")), (third, 3, None), (fourth, 5, None), (None, 6, None)])
    assert _rows(publish_diff(prior, fresh)) == sorted(
        [(first, "removed", 1, None), (second, "changed", 2, 2), (third, "same", 3, 3), (fourth, "added", None, 5), (None, "changed", 4, 6)],
        key=repr,
    )


def test_rejects_are_counted_by_file_and_reason(spark):
    header = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"
    uploads = {
        (1, "a.csv"): [header, "x,,,,,,", "x,,", '"x,,,,,,', '"x"y,,,,,,', ""],
        (2, "a.csv"): [header, "x,,,,,,,,"],
        (3, "b.csv"): [header, "x,,,,,,"],
    }
    lines = [(u, k, file, MONDAY, line) for (u, file), text in uploads.items() for k, line in enumerate(text, 1)]
    lines.append((4, 2, "c.csv", MONDAY, "x,,,,,,"))  # its header is missing
    table = spark.createDataFrame(lines, "upload_id long, line_no int, file_name string, uploaded_at timestamp, line string")
    # rejected lines and uploads
    assert _rows(reject_reasons(table)) == [("a.csv", "bad_quote", 2, 1), ("a.csv", "field_count", 2, 2), ("c.csv", "no_header", 1, 1)]
