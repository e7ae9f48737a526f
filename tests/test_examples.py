"""The small worked examples of the trip job, end to end, with the session's ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from waybill.operators.summary import daily_summary
from waybill.plans.ingest import land_trip_records
from tests.test_summary import EDGE_ROWS, EDGE_SUMMARY, _raw
from waybill.plans.refresh import publish_daily

D = Decimal


def test_landing_keeps_names_and_rows(spark):
    # None of these values can be read; landing keeps them, and the repeated row, as they are.
    trips = spark.createDataFrame(
        [
            Row(DATA_INICIO="2023/11/02 at noon", CATEGORIA=" negocio", LOCAL_INICIO="Porto", LOCAL_FIM=None,
                DISTANCIA="3,75", PROPOSITO=""),
            Row(DATA_INICIO=None, CATEGORIA="Outros", LOCAL_INICIO="", LOCAL_FIM="Braga ",
                DISTANCIA="-1e2", PROPOSITO="Visita ao cliente"),
            Row(DATA_INICIO=None, CATEGORIA="Outros", LOCAL_INICIO="", LOCAL_FIM="Braga ",
                DISTANCIA="-1e2", PROPOSITO="Visita ao cliente"),
        ]
    )
    table = f"raw_{uuid.uuid4().hex[:8]}.trips"
    landed = land_trip_records(spark, trips, table)
    assert landed.columns == trips.columns
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, trips.collect()))
    again = land_trip_records(spark, trips, table)
    assert again.count() == 3


def test_publishing_one_row_gives_exactly_that_row(spark):
    row = spark.createDataFrame(
        [("2023-11-02", 9, 4, 3, 310.4, 0.6, 48.3, 2, 5)],
        "DT_REFE string, QT_CORR long, QT_CORR_NEG long, QT_CORR_PES long, VL_MAX_DIST double, "
        "VL_MIN_DIST double, VL_AVG_DIST double, QT_CORR_REUNI long, QT_CORR_NAO_REUNI long",
    ).withColumn("DT_REFE", F.to_date("DT_REFE"))
    table = f"pub_{uuid.uuid4().hex[:8]}.daily"
    published = publish_daily(spark, row, table)
    assert [tuple(r) for r in published.collect()] == [
        (dt.date(2023, 11, 2), 9, 4, 3, D("310.4"), D("0.6"), D("48.3"), 2, 5)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = sorted((tuple(r) for r in daily_summary(_raw(spark, EDGE_ROWS)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == sorted(EDGE_SUMMARY, key=repr)
