"""Publishing to the curated table: replace, comments, atomicity, strict mode, merges."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waybill.operators.summary import daily_summary
from waybill.plans.refresh import (
    BadTripsError,
    merge_daily,
    publish_daily,
    refresh_daily,
    refresh_touched_days,
)
from waybill.schemas import DAILY_SCHEMA
from waybill.sources.tables import (
    describe_columns,
    describe_table,
    list_layer_tables,
    read_table,
)

RAW = (
    "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
    "PROPOSITO string, DISTANCIA string, CARGA_EM timestamp"
)
D = Decimal
LANDED = dt.datetime(2024, 3, 20, 12, 0)


def _trips(spark, rows):
    """Raw trips from (start, category, purpose, distance[, landed_at]) tuples."""
    data = [(r[0], r[1], "A", "B", r[2], r[3], r[4] if len(r) > 4 else LANDED) for r in rows]
    return spark.createDataFrame(data, RAW)


def _table():
    return f"pub_{uuid.uuid4().hex[:8]}.daily"


def _bag(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


GOOD = [
    ("03-09-2024 7:05", "Negocio", "Reunião", "12.25"),
    ("03-09-2024 9:00", "Pessoal", "Lazer", "7.2"),
    ("03-10-2024 9:00", "Pessoal", None, "1.0"),
]


def test_refresh_replaces_every_row_and_keeps_comments(spark):
    table = _table()
    first = refresh_daily(spark, _trips(spark, GOOD), table)
    assert first.count() == 2
    again = refresh_daily(spark, _trips(spark, GOOD), table)
    assert _bag(again) == _bag(first)
    later = refresh_daily(spark, _trips(spark, GOOD[2:]), table)
    assert [r.DT_REFE for r in later.collect()] == [dt.date(2024, 3, 10)]
    empty = refresh_daily(spark, _trips(spark, []), table)
    assert empty.count() == 0
    comments = {r.col_name: r.comment for r in describe_columns(spark, table).collect()}
    assert comments == {f.name: f.metadata["comment"] for f in DAILY_SCHEMA.fields}


def test_failed_refresh_leaves_the_old_rows(spark):
    table = _table()
    before = _bag(refresh_daily(spark, _trips(spark, GOOD), table))
    failing = _trips(spark, GOOD).withColumn(
        "DISTANCIA", F.when(F.lit(True), F.raise_error(F.lit("stop")))
    )
    with pytest.raises(Exception):
        refresh_daily(spark, failing, table)
    assert _bag(read_table(spark, table)) == before


@pytest.mark.parametrize(
    "bad",
    [
        ("2024-03-12 08:00", "Negocio", "Reunião", "5.0"),
        ("02-30-2024 08:00", "Negocio", None, "1.0"),
        ("03-12-2024 08:00", "Pessoal", "Lazer", "1,5"),
        ("03-12-2024 10:00", "Pessoal", "Lazer", "999999999.95"),
    ],
)
def test_strict_refresh_refuses_bad_values(spark, bad):
    table = _table()
    before = _bag(refresh_daily(spark, _trips(spark, GOOD), table))
    with pytest.raises(BadTripsError) as err:
        refresh_daily(spark, _trips(spark, GOOD + [bad, bad]), table, strict=True)
    assert err.value.bad_rows == 2
    assert _bag(read_table(spark, table)) == before


def test_strict_refresh_accepts_nulls(spark):
    table = _table()
    rows = GOOD + [(None, "Pessoal", "Lazer", "3"), ("03-11-2024 8:00", "Negocio", None, None)]
    result = refresh_daily(spark, _trips(spark, rows), table, strict=True)
    assert _bag(result) == _bag(refresh_daily(spark, _trips(spark, rows), _table()))


def test_merge_keeps_other_days_and_is_idempotent(spark):
    table = _table()
    refresh_daily(spark, _trips(spark, GOOD + [(None, "Pessoal", "Lazer", "3")]), table)
    fresh_trips = _trips(spark, [("03-10-2024 9:00", "Negocio", "Reunião", "2.0"),
                                 ("03-11-2024 9:00", "Negocio", "Reunião", "4.0"),
                                 (None, "Negocio", "Lazer", "5")])
    fresh = daily_summary(fresh_trips)
    merged = _bag(merge_daily(spark, fresh, table))
    assert merged == _bag(merge_daily(spark, fresh, table))
    by_day = {r[0]: r for r in merged}
    assert set(by_day) == {dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 11), None}
    assert by_day[dt.date(2024, 3, 9)][1] == 2
    assert by_day[dt.date(2024, 3, 10)][1:4] == (1, 1, 0)
    assert by_day[None][1:3] == (1, 1)


def test_incremental_refresh_recomputes_touched_days_from_all_trips(spark):
    table = _table()
    old = dt.datetime(2024, 3, 12)
    new = dt.datetime(2024, 4, 2)
    rows = [
        ("03-09-2024 7:05", "Negocio", "Reunião", "1.0", old),
        ("03-09-2024 9:00", "Pessoal", "Lazer", "3.0", new),
        ("03-10-2024 9:00", "Pessoal", None, "1.0", old),
    ]
    publish_daily(spark, spark.createDataFrame([], DAILY_SCHEMA), table)
    result = refresh_touched_days(spark, _trips(spark, rows), dt.datetime(2024, 4, 1), table)
    assert _bag(result) == [(dt.date(2024, 3, 9), 2, 1, 1, D("3.0"), D("1.0"), D("2.0"), 1, 1)]


def test_listing_shows_only_the_curated_table(spark):
    layer = f"cur_{uuid.uuid4().hex[:8]}"
    refresh_daily(spark, _trips(spark, GOOD), f"{layer}.info")
    refresh_daily(spark, _trips(spark, GOOD), f"{layer}.info")
    assert [tuple(r) for r in list_layer_tables(spark, layer).collect()] == [(layer, "info", False)]


def test_extended_description_shows_comments_and_snapshot_location(spark):
    table = _table()
    refresh_daily(spark, _trips(spark, GOOD), table)
    rows = {r.col_name: (r.data_type, r.comment) for r in describe_table(spark, table).collect()}
    assert rows["QT_CORR"] == ("int", DAILY_SCHEMA["QT_CORR"].metadata["comment"])
    assert "/snapshot=" in rows["Location"][0]
    assert rows["Provider"][0] == "parquet"


def test_strict_refresh_of_no_trips_leaves_no_rows(spark):
    table = _table()
    refresh_daily(spark, _trips(spark, GOOD), table)
    assert refresh_daily(spark, _trips(spark, GOOD).limit(0), table, strict=True).count() == 0


def test_refresh_reads_distances_with_extreme_exponents(spark):
    rows = [("01-15-2024 8:30", "Negocio", "P", "Q", None, d) for d in ("0e39", "1e-999999999", "1e999999999", "2.5e1")]
    frame = spark.createDataFrame(
        rows, "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, PROPOSITO string, DISTANCIA string"
    )
    row = refresh_daily(spark, frame, _table()).first()
    assert (row.QT_CORR, str(row.VL_MAX_DIST), str(row.VL_MIN_DIST), str(row.VL_AVG_DIST)) == (4, "25.0", "0.0", "8.3")
