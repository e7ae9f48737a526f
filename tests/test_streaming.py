"""The streaming jobs end where the batch jobs do, across restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from waybill.operators.summary import daily_summary
from waybill.operators.uploads import classify_lines, landed_rows, rejected_rows
from waybill.schemas import LANDED_UPLOAD_SCHEMA, REJECTS_TABLE
from waybill.sources.tables import read_table
from waybill.streaming.uploads import carrying_batches, land_batch_sink, start_upload_stream

RAW = (
    "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
    "PROPOSITO string, DISTANCIA string, CARGA_EM timestamp"
)
LINES = "upload_id long, line_no int, file_name string, uploaded_at timestamp, line string"


def _bag(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def _trips(spark, n_days=5):
    rows = []
    for day in range(1, n_days + 1):
        for k in range(6):
            rows.append(
                (
                    f"03-{day:02d}-2024 {k + 7}:15",
                    ["Negocio", " Pessoal ", "Outros"][k % 3],
                    "A",
                    "B",
                    ["Reunião", None, "  "][k % 3],
                    ["1.25", None, "x", "-2"][k % 4],
                    dt.datetime(2024, 3, day + (k % 2) * 20, 12),
                )
            )
    rows.append((None, "Negocio", "A", "B", None, "3", dt.datetime(2024, 3, 1)))
    rows.append(rows[0])
    return spark.createDataFrame(rows, RAW)


def test_upload_stream_equals_the_batch_landing(spark, tmp_path):
    header = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"
    rows = []
    for upload in range(1, 7):
        at = dt.datetime(2025, 1, upload, 10)
        lines = [header, f"0{upload}-02-2025 8:00,x,Negocio,A,B,1.5,Reunião", '"bad,1', "", "a,b"]
        rows += [(upload, i + 1, f"f{upload}.csv", at, text) for i, text in enumerate(lines)]
    lines = spark.createDataFrame(rows, LINES)
    # Deliveries: uploads 1-3 with the header of 3 held back, then the rest.
    first = (F.col("upload_id") <= 3) & ~((F.col("upload_id") == 3) & (F.col("line_no") == 1))
    landing, checkpoint, out = (str(tmp_path / p) for p in ("landing", "ck", "landed"))
    raw_table = f"ups_{uuid.uuid4().hex[:8]}.raw"
    rejects_table = f"{raw_table}_rejects"
    for part in (lines.where(first), lines.where(~first)):
        part.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        start_upload_stream(spark, stream, checkpoint, out, raw_table, rejects_table).awaitTermination()
    classified = classify_lines(lines)
    columns = [f.name for f in LANDED_UPLOAD_SCHEMA.fields]
    assert _bag(read_table(spark, raw_table, columns)) == _bag(landed_rows(classified))
    assert _bag(read_table(spark, rejects_table)) == _bag(rejected_rows(classified))
    assert REJECTS_TABLE != rejects_table


def test_headers_may_come_many_batches_later(spark, tmp_path):
    """Each upload's header comes later than that of the one before; lines of the first come after it too."""
    header = "DISTANCIA,DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,PROPOSITO"
    at, batches = dt.datetime(2025, 3, 1, 9), []
    for batch in range(6):
        rows = [(batch, 1, header)] + [(upload, 10 * batch + 2, f"{batch}.5,a,b,c,d,e,f") for upload in range(7)]
        rows += [(upload, 10 * batch + 3, text) for upload, text in ((0, "a,b"), (5, '"open,1'), (6, ""))]
        batches.append(spark.createDataFrame([(u, n, "f.csv", at, text) for u, n, text in rows], LINES))
    root, raw_table = str(tmp_path / "landed"), f"late_{uuid.uuid4().hex[:8]}.raw"
    (tmp_path / "none").mkdir()
    stream = spark.readStream.schema(LINES).parquet(str(tmp_path / "none"))
    start_upload_stream(spark, stream, str(tmp_path / "ck"), root, raw_table, f"{raw_table}_rejects").awaitTermination()
    sink = land_batch_sink(root, raw_table, f"{raw_table}_rejects")
    for batch_id, batch in enumerate(batches):
        sink(batch, batch_id)
        if batch_id == 3:
            sink(batch, batch_id)  # again, as after a crash
    lines = batches[0]
    for batch in batches[1:]:
        lines = lines.union(batch)
    classified = classify_lines(lines)
    columns = [f.name for f in LANDED_UPLOAD_SCHEMA.fields]
    assert _bag(read_table(spark, raw_table, columns)) == _bag(landed_rows(classified))
    # Upload 6 has no header yet, so its lines wait.
    rejects = rejected_rows(classified).where("upload_id <> 6")
    assert _bag(read_table(spark, f"{raw_table}_rejects")) == _bag(rejects)


def test_few_folders_hold_what_earlier_batches_carried_over():
    assert [carrying_batches(n) for n in (0, 1, 2, 3, 8, 11)] == [[], [0], [1], [2, 1], [7], [10, 9, 7]]
    assert max(len(carrying_batches(n)) for n in range(5000)) == 12


def test_upload_stream_needs_no_python_step_for_each_upload(spark, tmp_path):
    landing, raw_table = str(tmp_path / "landing"), f"plan_{uuid.uuid4().hex[:8]}.raw"
    at = dt.datetime(2025, 3, 1, 9)
    spark.createDataFrame([(1, 2, "f.csv", at, "a")], LINES).write.parquet(landing)
    plans = []

    def note(batch, batch_id):
        plans.append(batch._jdf.queryExecution().toString())

    stream = spark.readStream.schema(LINES).parquet(landing)
    places = str(tmp_path / "ck"), str(tmp_path / "landed")
    start_upload_stream(spark, stream, *places, raw_table, f"{raw_table}_rejects", sink=note).awaitTermination()
    assert len(plans) == 1 and "Pandas" not in plans[0] and "Python" not in plans[0]


def _crash_after(sink):
    """A sink that does its work, then fails as a process would between write and commit."""
    calls = []

    def crashing(batch, batch_id):
        sink(batch, batch_id)
        if not calls:
            calls.append(batch_id)
            raise RuntimeError("crash after the write, before the commit")

    return crashing


def test_upload_stream_replays_a_crashed_batch_once(spark, tmp_path):
    header = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"
    rows = []
    for upload in range(1, 4):
        at = dt.datetime(2025, 2, upload, 9)
        lines = [header, f"02-0{upload}-2025 8:00,x,Pessoal,A,B,2.5,Lazer", "a,b"]
        rows += [(upload, i + 1, f"g{upload}.csv", at, text) for i, text in enumerate(lines)]
    lines = spark.createDataFrame(rows, LINES)
    landing, checkpoint, out = (str(tmp_path / p) for p in ("landing", "ck", "landed"))
    raw_table = f"crash_{uuid.uuid4().hex[:8]}.raw"
    rejects_table = f"{raw_table}_rejects"
    lines.write.parquet(landing)
    stream = spark.readStream.schema(lines.schema).parquet(landing)
    sink = _crash_after(land_batch_sink(out, raw_table, rejects_table))
    query = start_upload_stream(spark, stream, checkpoint, out, raw_table, rejects_table, sink=sink)
    with pytest.raises(Exception):
        query.awaitTermination()
    stream = spark.readStream.schema(lines.schema).parquet(landing)
    start_upload_stream(spark, stream, checkpoint, out, raw_table, rejects_table).awaitTermination()
    columns = [f.name for f in LANDED_UPLOAD_SCHEMA.fields]
    classified = classify_lines(lines)
    assert _bag(read_table(spark, raw_table, columns)) == _bag(landed_rows(classified))
    assert _bag(read_table(spark, rejects_table)) == _bag(rejected_rows(classified))
