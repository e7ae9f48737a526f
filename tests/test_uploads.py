"""Parsing uploaded CSV lines: JVM regexes against a character-by-character parser."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waybill.operators.uploads import (
    classify_lines,
    field_value,
    landed_rows,
    raw_fields,
    rejected_rows,
    upload_report,
    well_quoted,
)
from waybill.schemas import UPLOAD_COLUMNS

LINES = "upload_id long, line_no int, file_name string, uploaded_at timestamp, line string"
AT = dt.datetime(2025, 1, 2, 3, 4, 5)


def parse_by_hand(line: str):
    """Hand-written parser: fields of a CSV line, or None when its quoting is broken.

    A field that starts with a quote runs to the next undoubled quote, which
    must be followed by a comma or the end; other fields run to the next comma.
    """
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(line[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            if j < 0:
                fields.append(line[i:] or None)
                return fields
            fields.append(line[i:j] or None)
            i = j + 1


def _split(spark, lines):
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = frame.select(
        well_quoted(F.col("line")).alias("ok"),
        F.transform(raw_fields(F.col("line")), field_value).alias("fields"),
    )
    return [(r.ok, r.fields) for r in parsed.collect()]


ODD_LINES = [
    "a,b,c",
    ",a",
    "a,",
    ",",
    "",
    '"a,b",c',
    '"a""b",c',
    '"",x',
    '""""',
    'ab"c,d',
    '"abc',
    '"abc"d,e',
    '"a,b',
    'x,"y""',
    '"Reunião, longa",12.5',
    "tab\tin,field",
    '"multi "" quotes "" here",',
]


def test_odd_lines_match_the_hand_parser(spark):
    for line, (ok, fields) in zip(ODD_LINES, _split(spark, ODD_LINES)):
        expected = parse_by_hand(line)
        assert ok == (expected is not None), line
        if ok:
            assert fields == expected, line


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"\t', max_size=12), min_size=1, max_size=25))
def test_random_lines_match_the_hand_parser(spark, lines):
    for line, (ok, fields) in zip(lines, _split(spark, lines)):
        expected = parse_by_hand(line)
        assert ok == (expected is not None), line
        if ok:
            assert fields == expected, line


def _upload(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_landing_binds_by_header_and_sets_bad_lines_aside(spark):
    # Made-up upload lines for the test.
    header = "﻿proposito,DISTANCIA,data_inicio,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM\r"
    rows = [
        (1, 1, "f.csv", AT, header),
        (1, 2, "f.csv", AT, '"Reunião, cliente",12.5,05-27-2025 8:30,05-27-2025 9:00, Negocio ,A,B\r'),
        (1, 3, "f.csv", AT, ""),
        (1, 4, "f.csv", AT, "\r"),
        (1, 5, "f.csv", AT, ",,,,,,"),
        (1, 6, "f.csv", AT, '"open,1,2,3,4,5,6'),
        (1, 7, "f.csv", AT, "a,b,c"),
        (1, 8, "f.csv", AT, '"x"y,1,2,3,4,5,6'),
        (1, 9, "f.csv", AT, 'Totais,99.9,,,,,'),
    ]
    classified = classify_lines(_upload(spark, rows))
    landed = {r.line_no: r for r in landed_rows(classified).collect()}
    assert sorted(landed) == [2, 5, 9]
    two = landed[2]
    assert (two.PROPOSITO, two.DISTANCIA, two.DATA_INICIO, two.CATEGORIA) == (
        "Reunião, cliente", "12.5", "05-27-2025 8:30", " Negocio ",
    )
    assert all(getattr(landed[5], c) is None for c in UPLOAD_COLUMNS)
    assert landed[9].PROPOSITO == "Totais" and landed[9].DATA_INICIO is None
    rejects = {r.line_no: (r.reason, r.line) for r in rejected_rows(classified).collect()}
    assert rejects == {
        6: ("bad_quote", '"open,1,2,3,4,5,6'),
        7: ("field_count", "a,b,c"),
        8: ("bad_quote", '"x"y,1,2,3,4,5,6'),
    }
    report = upload_report(_upload(spark, rows)).collect()
    assert [(r.lines, r.records, r.rejects, r.empty_lines, r.repeat_of) for r in report] == [
        (9, 3, 3, 2, None)
    ]


def test_repeat_of_points_at_the_first_identical_upload(spark):
    body = ["DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO", "a,b,c,d,e,1,p"]
    rows = []
    for upload, name, at, lines in [
        (10, "f.csv", AT, body),
        (11, "f.csv", AT + dt.timedelta(days=1), body),
        (12, "f.csv", AT + dt.timedelta(days=2), body),
        (13, "g.csv", AT + dt.timedelta(days=3), body),
        (14, "f.csv", AT + dt.timedelta(days=4), body + ["x,y"]),
        (9, "f.csv", AT + dt.timedelta(days=1), body),
    ]:
        rows += [(upload, i + 1, name, at, text) for i, text in enumerate(lines)]
    report = {r.upload_id: r.repeat_of for r in upload_report(_upload(spark, rows)).collect()}
    assert report == {10: None, 11: 10, 12: 10, 13: None, 14: None, 9: 10}


def test_a_copied_header_line_does_not_double_records(spark):
    header = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"
    rows = [
        (5, 1, "c.csv", AT, header),
        (5, 1, "c.csv", AT, header),
        (5, 2, "c.csv", AT, "05-27-2025 8:30,,Negocio,A,B,1.5,Lazer"),
    ]
    classified = classify_lines(_upload(spark, rows))
    assert [(r.upload_id, r.line_no) for r in landed_rows(classified).collect()] == [(5, 2)]
    assert rejected_rows(classified).count() == 0


def test_a_line_with_very_many_fields_is_set_aside(spark):
    header = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"
    lines = [(7, 1, "w.csv", AT, header), (7, 2, "w.csv", AT, "," * 100_000), (7, 3, "w.csv", AT, 'a,' * 50_000 + '"')]
    frame = spark.createDataFrame(lines, "upload_id long, line_no int, file_name string, uploaded_at timestamp, line string")
    reasons = {r.line_no: r.reason for r in classify_lines(frame).where("kind = 'reject'").collect()}
    assert reasons == {2: "field_count", 3: "bad_quote"}
