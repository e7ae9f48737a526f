"""The command-line runner, driven in-process on the shared session."""

from __future__ import annotations

import uuid

from waybill.__main__ import main
from waybill.operators.summary import daily_summary
from waybill.schemas import LANDED_TRIPS_TABLE


def test_refresh_and_strict_refresh(spark, data_root, capsys):
    table = f"cli_{uuid.uuid4().hex[:8]}.daily"
    trips = f"{data_root}/sf0.001/trip_log.parquet"
    assert main(["refresh", "--trips", trips, "--table", table]) == 0
    days = spark.table(table).count()
    assert f"{table}: {days} days" in capsys.readouterr().out
    # The sample holds unreadable values, so the strict run refuses and leaves the table.
    assert main(["refresh", "--trips", trips, "--table", table, "--strict"]) == 2
    assert "unreadable" in capsys.readouterr().err
    assert spark.table(table).count() == days


def test_land_and_publish(spark, data_root, capsys):
    layer = f"cli_{uuid.uuid4().hex[:8]}"
    lines = f"{data_root}/sf0.001/trip_upload_lines.parquet"
    args = ["land", "--lines", lines, "--raw-table", f"{layer}.raw", "--rejects-table", f"{layer}.rejects"]
    assert main(args + ["--publish", "--table", f"{layer}.daily"]) == 0
    assert spark.table(f"{layer}.raw").count() > 0
    assert spark.table(f"{layer}.daily").count() > 0


def test_stream_summary_catches_up_and_stops(spark, data_root, tmp_path, capsys):
    table = f"cli_{uuid.uuid4().hex[:8]}.daily"
    landing = str(tmp_path / "landing")
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_log.parquet")
    trips.write.parquet(landing)
    args = ["stream-summary", "--trips", landing, "--checkpoint", str(tmp_path / "cp"), "--table", table]
    assert main(args) == 0
    got = sorted((tuple(r) for r in spark.table(table).collect()), key=repr)
    assert got == sorted((tuple(r) for r in daily_summary(trips).collect()), key=repr)


def test_land_new_uploads_once_and_withdraw_them(spark, data_root, capsys):
    lines = f"{data_root}/sf0.001/trip_upload_lines.parquet"
    outputs = []
    for _ in range(2):
        assert main(["land-new", "--lines", lines]) == 0
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]
    landed = spark.table(LANDED_TRIPS_TABLE)
    assert landed.count() == landed.select("upload_id", "line_no").distinct().count() > 0
    assert main(["withdraw", "--since", "2000-01-01T00:00:00+00:00", "--until", "2100-01-01T00:00:00+00:00"]) == 0
    assert spark.table(LANDED_TRIPS_TABLE).count() == 0
