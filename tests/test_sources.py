"""Reading uploaded files as lines, and dropping a table without touching its data."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import Row

from waybill.operators.uploads import classify_lines, landed_rows, rejected_rows
from waybill.plans.refresh import refresh_daily
from waybill.sources.files import read_trips, upload_lines_from_files
from waybill.sources.tables import drop_table

HEADER = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"


def test_files_become_numbered_lines_and_land(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # Made-up upload files for the test: CRLF endings, an empty line, a quoted
    # comma, an unclosed quote and a file without a final line feed.
    (folder / "a.csv").write_bytes(
        (HEADER + "\r\n05-27-2025 8:30,,Negocio,A,B,12.5,\"Reunião, longa\"\r\n\r\n\"open,1\r\n").encode()
    )
    (folder / "b.csv").write_bytes(
        ("proposito,distancia,data_inicio,data_fim,categoria,local_inicio,local_fim\nLazer,3,x,y,Pessoal,C,D").encode()
    )
    (folder / "empty.csv").write_bytes(b"")
    lines = upload_lines_from_files(spark, str(folder))
    by_file = {}
    for row in lines.collect():
        by_file.setdefault(row.file_name.rsplit("/", 1)[-1], []).append((row.line_no, row.line))
    assert sorted(by_file["a.csv"]) == [
        (1, HEADER + "\r"),
        (2, "05-27-2025 8:30,,Negocio,A,B,12.5,\"Reunião, longa\"\r"),
        (3, "\r"),
        (4, "\"open,1\r"),
    ]
    assert len(by_file["b.csv"]) == 2
    assert "empty.csv" not in by_file
    assert lines.select("upload_id").distinct().count() == 2

    classified = classify_lines(lines)
    records = {(r.DATA_INICIO, r.PROPOSITO, r.DISTANCIA, r.DATA_FIM) for r in landed_rows(classified).collect()}
    assert records == {("05-27-2025 8:30", "Reunião, longa", "12.5", None), ("x", "Lazer", "3", "y")}
    assert [(r.line_no, r.reason) for r in rejected_rows(classified).collect()] == [(4, "bad_quote")]


@pytest.mark.parametrize("block_bytes", ["17", "64", "1000"])
def test_large_files_are_numbered_across_blocks(spark, tmp_path, block_bytes):
    # Made-up files with lines of any length, empty ones, and with and without a final line feed.
    draw = random.Random(3)
    files = {}
    for name, end in (("a", "\n"), ("b", ""), ("c", "\n\n")):
        rows = ["x" * draw.choice([0, 1, 5, 40]) + f"{i}\r" * draw.randint(0, 1) for i in range(60)] + ["last"]
        (tmp_path / f"{name}.csv").write_bytes(("\n".join(rows) + end).encode())
        files[f"{name}.csv"] = list(enumerate(rows + [""] * (len(end) - 1), 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        lines = upload_lines_from_files(spark, str(tmp_path))
        found = {name: [] for name in files}
        for row in lines.collect():
            found[row.file_name.rsplit("/", 1)[-1]].append((row.line_no, row.line))
        tasks = spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {name: sorted(rows) for name, rows in found.items()} == files
    assert tasks > 1 or block_bytes == "1000"


def test_drop_table_keeps_the_data(spark):
    table = f"drp_{uuid.uuid4().hex[:8]}.daily"
    trips = spark.createDataFrame(
        [Row(DATA_INICIO="03-09-2024 7:05", CATEGORIA="Negocio", LOCAL_INICIO="A", LOCAL_FIM="B",
             PROPOSITO="Reunião", DISTANCIA="1.0")]
    )
    refresh_daily(spark, trips, table)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    drop_table(spark, table)
    drop_table(spark, table)
    assert not spark.catalog.tableExists(table)
    assert spark.read.parquet(location).count() == 1


def test_csv_trips_keep_their_text(spark, tmp_path):
    path = tmp_path / "trips.csv"
    # Made-up trips for the test, with stray spaces and an empty field.
    path.write_text(
        "DATA_INICIO,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,PROPOSITO,DISTANCIA\n"
        "05-27-2025 8:30, Negocio ,A,B, Reunião ,12.5\n"
        "05-27-2025 9:45,Pessoal,C,D,,7.2\n",
        encoding="utf-8",
    )
    rows = read_trips(spark, str(path), "csv").collect()
    assert [tuple(r) for r in rows] == [
        ("05-27-2025 8:30", " Negocio ", "A", "B", " Reunião ", "12.5"),
        ("05-27-2025 9:45", "Pessoal", "C", "D", None, "7.2"),
    ]
    assert all(t == "string" for _, t in read_trips(spark, str(path), "csv").dtypes)
