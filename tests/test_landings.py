"""Landing run by run and taking files back: same tables whenever and wherever a run stops."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from waybill.operators.summary import daily_summary
from waybill.operators.uploads import classify_lines, landed_rows, rejected_rows
from waybill.plans import landings
from waybill.plans.landings import LandingTables, land_new_uploads, land_trips, withdraw_files
from waybill.schemas import LANDED_UPLOAD_SCHEMA, TRIP_COLUMNS

HEADER = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"


def _tables():
    name = f"land_{uuid.uuid4().hex[:8]}"
    return LandingTables(*(f"{name}.{t}" for t in ("trips", "days", "rejects", "uploads", "daily")))


def _bag(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def _lines(spark, uploads):
    """Made-up uploads: three trips, one of them without a readable day, and a line with an open quote."""
    rows = []
    for n in uploads:
        at = dt.datetime(2025, 1, n, 12)
        lines = [HEADER, f"01-0{n}-2025 8:00,,Negocio,A,B,{n}.5,Reunião", f"01-0{n + 1}-2025 9:30,,Pessoal,B,A,2,", "x,,,,,1,"]
        rows += [(n, k, f"file{n}.csv", at + dt.timedelta(minutes=k), line) for k, line in enumerate([*lines, '"open'], 1)]
    return spark.createDataFrame(rows, "upload_id long, line_no int, file_name string, uploaded_at timestamp, line string")


def _stop_at(monkeypatch, name, calls):
    """Make a step of the landing fail when it is called for the ``calls``-th time."""
    step, count = getattr(landings, name), iter(range(1, 100))

    def stopped(*args, **kwargs):
        if next(count) == calls:
            raise RuntimeError("stopped")
        return step(*args, **kwargs)

    monkeypatch.setattr(landings, name, stopped)


def _check_landed(spark, tables, lines):
    classified = classify_lines(lines)
    landed = spark.table(tables.trips)
    assert _bag(landed.select(*LANDED_UPLOAD_SCHEMA.names)) == _bag(landed_rows(classified))
    assert _bag(spark.table(tables.rejects).drop("landing")) == _bag(rejected_rows(classified))
    assert _bag(spark.table(tables.curated)) == _bag(daily_summary(landed.select(*TRIP_COLUMNS)))
    files = landed.select("ARQUIVO", F.minute("CARGA_EM"), F.dayofmonth("CARGA_EM"), "upload_id").distinct()
    assert all(r == (f"file{r[3]}.csv", 1, r[3], r[3]) for r in map(tuple, files.collect()))


def test_only_new_uploads_land_and_days_follow(spark):
    tables, lines = _tables(), _lines(spark, range(1, 6))
    for last in (2, 5, 5):
        land_new_uploads(spark, lines.where(F.col("upload_id") <= last), tables)
        _check_landed(spark, tables, lines.where(F.col("upload_id") <= last))
    assert spark.table(tables.uploads).count() == 5
    assert spark.table(tables.trips).select("landing").distinct().count() == 2


@pytest.mark.parametrize("name, calls", [("_commit", 1), ("set_partition", 1), ("set_partition", 3), ("publish_days", 1)])
def test_a_stopped_landing_is_finished_by_the_next_run(spark, monkeypatch, name, calls):
    tables, lines = _tables(), _lines(spark, range(1, 5))
    land_new_uploads(spark, lines.where("upload_id < 3"), tables)
    with monkeypatch.context() as patch:
        _stop_at(patch, name, calls)
        with pytest.raises(RuntimeError):
            land_new_uploads(spark, lines.where("upload_id < 4"), tables)
    land_new_uploads(spark, lines, tables)
    _check_landed(spark, tables, lines)


def _records(spark):
    rows = []
    for n in range(40):  # made-up trips of eight files; files 2 and 3 also land some in another month
        file, month = n % 8, 1 + n % 3
        rows.append((f"0{1 + n % 4}-1{n % 5}-2025 7:00", "Negocio", "A", "B", None, str(n), f"f{file}", dt.datetime(2025, month, 3)))
    rows.append(("07-07-2025 7:00", "Pessoal", "A", "B", None, "1", "f9", dt.datetime(2025, 2, 3)))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIP_COLUMNS) + ", ARQUIVO string, CARGA_EM timestamp")


@pytest.mark.parametrize("name, calls", [(None, 0), ("set_partition", 2), ("publish_days", 1)])
def test_withdrawn_files_leave_no_trace(spark, monkeypatch, name, calls):
    tables = _tables()
    trips = _records(spark).where("ARQUIVO IN ('f0', 'f1', 'f9') OR month(CARGA_EM) < 3")
    land_trips(spark, trips, F.date_format("CARGA_EM", "yyyy-MM-dd"), tables)
    assert _bag(spark.table(tables.curated)) == _bag(daily_summary(trips.select(*TRIP_COLUMNS)))
    period = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    with monkeypatch.context() as patch:
        if name:
            _stop_at(patch, name, calls)
            with pytest.raises(RuntimeError):
                withdraw_files(spark, *period, tables)
    withdraw_files(spark, *period, tables)
    faulty = [r.ARQUIVO for r in trips.where("month(CARGA_EM) = 2").select("ARQUIVO").distinct().collect()]
    left = trips.where(~F.col("ARQUIVO").isin(faulty))
    assert "f9" in faulty
    assert _bag(spark.table(tables.trips).select(*trips.columns)) == _bag(left)
    assert _bag(spark.table(tables.curated)) == _bag(daily_summary(left.select(*TRIP_COLUMNS)))


def test_trips_are_dealt_into_parts_before_they_are_sorted_by_landing(spark):
    tables = _tables()
    land_trips(spark, _records(spark).repartition(8), F.date_format("CARGA_EM", "yyyy-MM-dd"), tables)
    landed = spark.table(tables.trips).select("landing", F.input_file_name().alias("file")).distinct()
    assert {r["count"] for r in landed.groupBy("landing").count().collect()} == {1}
