"""The daily summary: worked examples, every edge rule, rounding and laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waybill.operators.conform import conform_types
from waybill.operators.summary import (
    daily_category_counts,
    daily_distance_stats,
    daily_purpose_counts,
    daily_summary,
    daily_totals,
    daily_trip_count,
    summarize_days,
)
from waybill.schemas import DAILY_COLUMNS

RAW = (
    "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
    "PROPOSITO string, DISTANCIA string"
)
D = Decimal


def _raw(spark, rows):
    return spark.createDataFrame([(s, c, "A", "B", p, d) for s, c, p, d in rows], RAW)


# Edge rows: (start, category, purpose, distance). Rows 9-12 hold unreadable values.
EDGE_ROWS = [
    ("03-09-2024 7:05", " Negocio ", " Reunião ", "12.25"),
    ("03-09-2024 23:59", "Pessoal", "Lazer", "7.2"),
    ("03-09-2024 0:00", "Negócio", None, None),
    ("03-09-2024 12:00", "negocio", "  ", "0.04"),
    ("03-10-2024 09:00", None, "reunião", None),
    ("03-11-2024 8:00", "Negocio\t", "Reunião", "-0.1"),
    ("03-11-2024 9:00", "Pessoal", None, "-0.2"),
    (None, "Pessoal", "Lazer", "3"),
    ("2024-03-12 08:00", "Negocio", "Reunião", "5.0"),
    ("02-30-2024 08:00", "Negocio", None, "1.0"),
    ("03-12-2024 08:00", "Pessoal", "Lazer", "1,5"),
    ("03-12-2024 10:00", "Pessoal", "Lazer", "999999999.95"),
]

EDGE_SUMMARY = [
    (dt.date(2024, 3, 9), 4, 1, 1, D("12.3"), D("0.0"), D("6.5"), 1, 2),
    (dt.date(2024, 3, 10), 1, 0, 0, None, None, None, 0, 1),
    (dt.date(2024, 3, 11), 2, 0, 1, D("-0.1"), D("-0.2"), D("-0.2"), 1, 0),
    (dt.date(2024, 3, 12), 2, 0, 2, None, None, None, 0, 2),
    (None, 3, 2, 1, D("5.0"), D("1.0"), D("3.0"), 1, 1),
]


def _bag(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_worked_example_from_cleaned_rows(spark):
    rows = [
        ("02-29-2024 00:05", "Pessoal", "Porto", "Faro", "Feira", 48.3, "2024-02-29"),
        ("02-29-2024 17:40", "Pessoal", "Faro", "Porto", None, 52.0, "2024-02-29"),
        ("02-29-2024 18:10", "Outros", "Porto", "Porto", "Reunião", None, "2024-02-29"),
        ("03-01-2024 07:00", "Negocio", "Porto", "Braga", "Reunião", 0.4, "2024-03-01"),
    ]
    schema = (
        "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
        "PROPOSITO string, DISTANCIA double, DT_REFE string"
    )
    wide = summarize_days(spark.createDataFrame(rows, schema))
    assert _bag(conform_types(wide).select(*DAILY_COLUMNS)) == [
        (dt.date(2024, 2, 29), 3, 0, 2, D("52.0"), D("48.3"), D("50.2"), 1, 1),
        (dt.date(2024, 3, 1), 1, 1, 0, D("0.4"), D("0.4"), D("0.4"), 1, 0),
    ]


def test_edge_rows(spark):
    result = daily_summary(_raw(spark, EDGE_ROWS))
    assert result.columns == DAILY_COLUMNS
    assert [t for _, t in result.dtypes] == [
        "date", "int", "int", "int", "decimal(10,1)", "decimal(10,1)", "decimal(10,1)", "int", "int",
    ]
    assert _bag(result) == sorted(EDGE_SUMMARY, key=repr)


def test_parts_equal_the_summary_columns(spark):
    trips = _raw(spark, EDGE_ROWS)
    full = {r[0]: r for r in EDGE_SUMMARY}
    assert _bag(daily_trip_count(trips)) == sorted(((k, v[1]) for k, v in full.items()), key=repr)
    assert _bag(daily_category_counts(trips)) == sorted(
        ((k, v[2], v[3]) for k, v in full.items()), key=repr
    )
    assert _bag(daily_distance_stats(trips)) == sorted(
        ((k, v[4], v[5], v[6]) for k, v in full.items()), key=repr
    )
    assert _bag(daily_purpose_counts(trips)) == sorted(
        ((k, v[7], v[8]) for k, v in full.items()), key=repr
    )


def test_totals(spark):
    totals = daily_totals(daily_summary(_raw(spark, EDGE_ROWS))).collect()
    assert [tuple(r) for r in totals] == [(4, 3, 12, 3, 5, 3, 6)]
    empty = daily_totals(daily_summary(_raw(spark, []))).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("n, tenths, expected", [(10_001, 5_000, D("0.1")), (9_999, 4_999, D("0.0"))])
def test_mean_is_rounded_twice(spark, n, tenths, expected):
    trips = spark.range(n).select(
        F.lit("01-02-2024 10:00").alias("DATA_INICIO"),
        F.lit("Negocio").alias("CATEGORIA"),
        F.lit("A").alias("LOCAL_INICIO"),
        F.lit("B").alias("LOCAL_FIM"),
        F.lit("Lazer").alias("PROPOSITO"),
        F.when(F.col("id") < tenths, F.lit("0.1")).otherwise(F.lit("0")).alias("DISTANCIA"),
    )
    row = daily_summary(trips).first()
    assert row["VL_AVG_DIST"] == expected
    assert row["QT_CORR"] == n


def test_empty_input_gives_no_rows(spark):
    assert daily_summary(_raw(spark, [])).count() == 0


def test_repeats_count_twice_and_keep_distances(spark):
    once = {r[0]: r for r in _bag(daily_summary(_raw(spark, EDGE_ROWS)))}
    twice = {r[0]: r for r in _bag(daily_summary(_raw(spark, EDGE_ROWS + EDGE_ROWS)))}
    for day, row in once.items():
        doubled = twice[day]
        assert doubled[1:4] == tuple(2 * v for v in row[1:4])
        assert doubled[4:7] == row[4:7]
        assert doubled[7:] == tuple(2 * v for v in row[7:])


def test_split_and_order_do_not_change_the_result(spark):
    trips = _raw(spark, EDGE_ROWS * 3)
    base = _bag(daily_summary(trips))
    assert _bag(daily_summary(trips.repartition(7))) == base
    assert _bag(daily_summary(trips.orderBy(F.rand(5)))) == base


def test_count_above_32_bits_fails(spark):
    wide = spark.createDataFrame(
        [("2025-05-27", 2147483648, 1, 1, 12.5, 7.2, 9.9, 1, 1)],
        "DT_REFE string, QT_CORR long, QT_CORR_NEG long, QT_CORR_PES long, VL_MAX_DIST double, "
        "VL_MIN_DIST double, VL_AVG_DIST double, QT_CORR_REUNI long, QT_CORR_NAO_REUNI long",
    )
    with pytest.raises(Exception, match="QT_CORR"):
        conform_types(wide).collect()


def test_conform_casts_by_name(spark):
    wide = spark.createDataFrame(
        [(1, 1, 0, 15.0, 15.0, 15.0, 1, 0, "2025-05-28", "extra")],
        "QT_CORR long, QT_CORR_NEG long, QT_CORR_PES long, VL_MAX_DIST double, VL_MIN_DIST double, "
        "VL_AVG_DIST double, QT_CORR_REUNI long, QT_CORR_NAO_REUNI long, DT_REFE string, note string",
    )
    typed = conform_types(wide)
    assert typed.columns == DAILY_COLUMNS + ["note"]
    assert tuple(typed.first()) == (
        dt.date(2025, 5, 28), 1, 1, 0, D("15.0"), D("15.0"), D("15.0"), 1, 0, "extra",
    )


def test_laws_on_sample_data(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/odd/trip_log.parquet")
    summary = daily_summary(trips)
    total = summary.agg(F.sum("QT_CORR")).first()[0]
    assert total == trips.count()
    broken = summary.where(
        (F.col("QT_CORR_NEG") + F.col("QT_CORR_PES") > F.col("QT_CORR"))
        | (F.col("QT_CORR_REUNI") + F.col("QT_CORR_NAO_REUNI") > F.col("QT_CORR"))
        | (F.col("VL_MIN_DIST") > F.col("VL_AVG_DIST"))
        | (F.col("VL_AVG_DIST") > F.col("VL_MAX_DIST"))
    )
    assert broken.count() == 0
