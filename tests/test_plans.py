"""Plan shape of the hot queries: what the scan reads, how many shuffles, no Python."""

from __future__ import annotations

import re

from waybill.operators.uploads import classify_lines, landed_rows
from waybill.plans import from_files


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _formatted(frame) -> str:
    return frame._sc._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")


def test_daily_summary_reads_four_columns_and_shuffles_once(spark, data_root):
    frame = from_files.daily_summary(spark, f"{data_root}/sf0.001")
    text = _formatted(frame)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert len(schemas) == 1
    assert sorted(c.split(":")[0] for c in schemas[0].split(",")) == [
        "CATEGORIA", "DATA_INICIO", "DISTANCIA", "PROPOSITO",
    ]
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1
    assert "hashpartitioning(DT_REFE" in text
    # Every measure is combined map-side, so a hot day sends one row per task.
    assert "partial_count" in text and "partial_sum" in text and "partial_max" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_trip_count_reads_only_the_start(spark, data_root):
    text = _formatted(from_files.daily_trip_count(spark, f"{data_root}/sf0.001"))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", text) == ["DATA_INICIO:string"]


def test_cleaning_is_one_codegen_stage_without_shuffle(spark, data_root):
    text = _formatted(from_files.trips_clean(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in text
    assert "EvalPython" not in text
    assert "* Project" in text


def test_upload_landing_has_no_python_and_no_sort_aggregate(spark, data_root):
    text = _formatted(from_files.trips_ingest_rejects(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text
    # Header layouts are reduced with integer aggregates, which hash-aggregate.
    assert "SortAggregate" not in text


def test_upload_report_reads_the_lines_once(spark, data_root):
    frame = from_files.uploads_load_report(spark, f"{data_root}/sf0.001")
    frame.collect()
    final = _formatted(frame).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_a_hot_upload_is_split_in_the_header_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    header = "DATA_INICIO,DATA_FIM,CATEGORIA,LOCAL_INICIO,LOCAL_FIM,DISTANCIA,PROPOSITO"
    lines = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id < 50000, 0, id div 100) AS upload_id",
        "cast(if(id < 50000, id, id % 100) + 1 AS int) AS line_no",
        "'f.csv' AS file_name",
        "timestamp'2024-01-01' AS uploaded_at",
        f"if(if(id < 50000, id, id % 100) = 0, '{header}', concat(sha2(string(id), 256), ',,,,,,')) AS line",
    )
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        landed = landed_rows(classify_lines(lines))
        landed.collect()
        assert "skew=true" in _plan(landed)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_exact_repeats_are_counted_without_moving_whole_trips(spark, data_root):
    text = _formatted(from_files.trips_quality_by_file(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(ARQUIVO" in text
    assert not re.search(r"hashpartitioning\([^)]*LOCAL_INICIO", text)
