"""Landing uploaded trip files as the raw trip table, and the job from uploads to the curated table.

The landing parses every upload once and writes records and rejects in one
partitioned write (``kind=record`` / ``kind=reject``) into a new snapshot
folder; the raw table and its quarantine are then pointed at their parts.
Re-running replaces both with the new snapshot, never doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.uploads import KIND_RECORD, KIND_REJECT, classify_lines, landing_parts
from waybill.plans.refresh import refresh_daily
from waybill.schemas import (
    DAILY_TABLE,
    LANDED_UPLOAD_SCHEMA,
    RAW_LAYER,
    RAW_TABLE,
    REJECTS_SCHEMA,
    REJECTS_TABLE,
)
from waybill.sources.tables import (
    ensure_layers,
    ensure_table,
    new_snapshot_path,
    point_table_at,
    read_table,
    replace_table,
)


def land_uploads(
    spark: SparkSession,
    lines: DataFrame,
    raw_table: str = RAW_TABLE,
    rejects_table: str = REJECTS_TABLE,
) -> DataFrame:
    """Parse uploaded lines, replace the raw trip table and its quarantine; read the raw table.

    Every non-header, non-empty line lands in exactly one of the two tables.
    """
    ensure_layers(spark, RAW_LAYER)
    ensure_table(spark, raw_table, LANDED_UPLOAD_SCHEMA)
    ensure_table(spark, rejects_table, REJECTS_SCHEMA)
    snapshot = new_snapshot_path(spark, raw_table)
    landing_parts(classify_lines(lines)).write.partitionBy("kind").parquet(snapshot)
    point_table_at(spark, raw_table, f"{snapshot}/kind={KIND_RECORD}")
    point_table_at(spark, rejects_table, f"{snapshot}/kind={KIND_REJECT}")
    return read_table(spark, raw_table, [f.name for f in LANDED_UPLOAD_SCHEMA.fields])


def land_trip_records(spark: SparkSession, trips: DataFrame, table: str = RAW_TABLE) -> DataFrame:
    """Land raw trip records unchanged as a table (every column, as given) and read it back.

    For trips that arrive already split into columns (for example from
    another system's export); uploaded CSV files go through ``land_uploads``.
    An existing table must have the same columns; its rows are replaced.
    """
    layer = table.rpartition(".")[0]
    ensure_layers(spark, layer)
    replace_table(spark, trips, table, schema=trips.schema)
    return read_table(spark, table)


def refresh_from_uploads(
    spark: SparkSession,
    lines: DataFrame,
    raw_table: str = RAW_TABLE,
    rejects_table: str = REJECTS_TABLE,
    daily_table: str = DAILY_TABLE,
) -> DataFrame:
    """Land the uploads, then publish their daily summary as the curated table; read it back."""
    landed = land_uploads(spark, lines, raw_table, rejects_table)
    return refresh_daily(spark, landed, daily_table)
