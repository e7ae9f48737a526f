"""The cleaning rules, one by one, on rows built here (odd values included)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waybill.functions.cleaning import (
    is_bad_distance,
    is_bad_start,
    pad_hour,
    parse_day,
    parse_distance,
    trim_spaces,
)
from waybill.operators.clean import clean_trips, scan_trips


def _one(spark, expr, value):
    frame = spark.createDataFrame([(value,)], "v string")
    return frame.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, padded",
    [
        ("05-27-2025 8:30", "05-27-2025 08:30"),
        ("05-27-2025 08:30", "05-27-2025 08:30"),
        ("5-7-2025 8:3", "5-7-2025 08:3"),
        ("a 1:b 2:c", "a 01:b 02:c"),
        ("05-27-2025 123:30", "05-27-2025 123:30"),
        ("05-27-2025  8:30", "05-27-2025  08:30"),
        ("", ""),
        (None, None),
    ],
)
def test_pad_hour(spark, raw, padded):
    assert _one(spark, pad_hour, raw) == padded


@pytest.mark.parametrize(
    "raw, day",
    [
        ("05-27-2025 8:30", dt.date(2025, 5, 27)),
        ("03-09-2024 23:59", dt.date(2024, 3, 9)),
        ("03-09-2024 0:00", dt.date(2024, 3, 9)),
        ("02-29-2024 12:00", dt.date(2024, 2, 29)),
        ("02-29-2023 12:00", None),
        ("02-30-2024 08:00", None),
        ("01-01-0000 08:00", None),
        ("01-01-0001 08:00", dt.date(1, 1, 1)),
        ("12-31-9999 23:59", dt.date(9999, 12, 31)),
        ("02-29-1900 08:00", None),
        ("02-29-2000 08:00", dt.date(2000, 2, 29)),
        ("2024-03-12 08:00", None),
        ("03/12/2024 08:00", None),
        ("03-12-2024 08:00:00", None),
        ("03-12-24 08:00", None),
        ("03-12-2024", None),
        ("03-12-2024 24:00", None),
        ("03-12-2024 007:05", None),
        (" 03-12-2024 08:00", None),
        ("03-12-2024 08:00 ", None),
        ("03-12-2024  08:00", None),
        ("3-12-2024 08:00", None),
        ("13-01-2024 08:00", None),
        ("03-12-2024 08:60", None),
        ("03-12-2024 08:00\n", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_day(spark, raw, day):
    assert _one(spark, parse_day, raw) == day


@pytest.mark.parametrize(
    "raw, value",
    [
        ("12.5", Decimal("12.5")),
        ("12.25", Decimal("12.3")),
        ("-12.25", Decimal("-12.3")),
        ("-0.05", Decimal("-0.1")),
        ("0.04", Decimal("0.0")),
        ("3", Decimal("3.0")),
        (" 7.2\t", Decimal("7.2")),
        ("+5", Decimal("5.0")),
        (".5", Decimal("0.5")),
        ("5.", Decimal("5.0")),
        ("1e3", Decimal("1000.0")),
        ("1.5E-1", Decimal("0.2")),
        ("999999999.94", Decimal("999999999.9")),
        ("999999999.95", None),
        ("1e10", None),
        ("1,5", None),
        ("NaN", None),
        ("", None),
        ("abc", None),
        ("−1", None),
        ("١٢", None),
        ("1.2.3", None),
        ("Infinity", None),
        (None, None),
    ],
)
def test_parse_distance(spark, raw, value):
    assert _one(spark, parse_distance, raw) == value


@pytest.mark.parametrize(
    "raw, trimmed",
    [
        (" Negocio ", "Negocio"),
        ("Negocio\t", "Negocio\t"),
        (" Pessoal", " Pessoal"),
        ("  ", ""),
        ("a  b", "a  b"),
        (None, None),
    ],
)
def test_trim_spaces(spark, raw, trimmed):
    assert _one(spark, trim_spaces, raw) == trimmed
    assert _one(spark, lambda c: trim_spaces(trim_spaces(c)), raw) == trimmed


def test_bad_flags_treat_null_as_missing(spark):
    frame = spark.createDataFrame(
        [(None, None), ("x", "y"), ("05-27-2025 8:30", "1.5")], "s string, d string"
    )
    rows = frame.select(is_bad_start("s").alias("bs"), is_bad_distance("d").alias("bd")).collect()
    assert [(r.bs, r.bd) for r in rows] == [(False, False), (True, True), (False, False)]


def test_clean_trips_matches_the_worked_example(spark):
    rows = [
        ("02-29-2024 0:05", "Pessoal  ", "Porto", None, "\tFeira", "48.25"),
        ("12-31-2023 23:59", None, " Faro", "Évora", "  Reunião", "1,5"),
    ]
    schema = "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, PROPOSITO string, DISTANCIA string"
    cleaned = clean_trips(spark.createDataFrame(rows, schema))
    assert cleaned.columns == [
        "DATA_INICIO", "CATEGORIA", "LOCAL_INICIO", "LOCAL_FIM", "PROPOSITO", "DISTANCIA", "DT_REFE",
    ]
    assert dict(cleaned.dtypes)["DISTANCIA"] == "decimal(10,1)"
    assert dict(cleaned.dtypes)["DT_REFE"] == "date"
    got = [tuple(r) for r in cleaned.collect()]
    assert got == [
        ("02-29-2024 00:05", "Pessoal", "Porto", None, "\tFeira", Decimal("48.3"), dt.date(2024, 2, 29)),
        ("12-31-2023 23:59", None, " Faro", "Évora", "Reunião", None, dt.date(2023, 12, 31)),
    ]


def test_columns_bind_by_name_not_position(spark):
    forward = spark.createDataFrame(
        [("05-27-2025 8:30", "Negocio", "A", "B", "12.5", "Reunião", "x")],
        "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
        "DISTANCIA string, PROPOSITO string, ARQUIVO string",
    )
    reversed_frame = forward.select(*reversed(forward.columns))
    a = scan_trips(forward).collect()
    b = scan_trips(reversed_frame).collect()
    assert a == b
    assert scan_trips(forward).columns == [
        "DATA_INICIO", "CATEGORIA", "LOCAL_INICIO", "LOCAL_FIM", "PROPOSITO", "DISTANCIA",
    ]
