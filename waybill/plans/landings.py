"""Landing trips run by run, taking faulty files back, and keeping the curated days in step.

Every run that lands trips is one ``landing``: a partition of the trips table, with a partition
of what it adds to each day's summary. A day is then recomputed by adding up a row for each landing,
and no trip is read again.

A run changes several tables. It first writes everything it will change into a folder of its own, then
stores that folder's name with the trips table: from then on the change counts as made. The steps that
follow only point partitions at the new files and publish the touched days, and can be done any
number of times. A run that finds a folder's name there finishes that change before its own. So a job
stopped at any point and started again ends with the same tables. Only one such job may run
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.cleaning import parse_day
from waybill.operators.summary import daily_parts_by, merge_parts
from waybill.operators.uploads import KIND_RECORD, KIND_REJECT, classify_lines, landing_parts
from waybill.plans.refresh import prepare_curated_table, replace_days
from waybill.schemas import (
    DAILY_TABLE,
    DAY,
    DAY_PARTS_SCHEMA,
    LANDED_AT,
    LANDED_DAYS_TABLE,
    LANDED_REJECTS_TABLE,
    LANDED_TRIPS_SCHEMA,
    LANDED_TRIPS_TABLE,
    LANDED_UPLOADS_TABLE,
    LANDING,
    LANDING_FILE,
    REJECTS_SCHEMA,
    START,
    TRIP_COLUMNS,
    UPLOADS_SCHEMA,
)
from waybill.sources.tables import (
    ensure_partitioned_table,
    new_snapshot_path,
    read_table,
    set_partition,
)

_PENDING = "waybill.pending_change"


@dataclass(frozen=True)
class LandingTables:
    """The tables that landings and withdrawals change together."""

    trips: str = LANDED_TRIPS_TABLE
    days: str = LANDED_DAYS_TABLE
    rejects: str = LANDED_REJECTS_TABLE
    uploads: str = LANDED_UPLOADS_TABLE
    curated: str = DAILY_TABLE


def _prepare(spark: SparkSession, tables: LandingTables) -> None:
    """Create what is missing, and finish the change of a run that was stopped."""
    prepare_curated_table(spark, tables.curated)
    for table, schema in (
        (tables.trips, LANDED_TRIPS_SCHEMA),
        (tables.days, DAY_PARTS_SCHEMA),
        (tables.rejects, REJECTS_SCHEMA),
        (tables.uploads, UPLOADS_SCHEMA),
    ):
        ensure_partitioned_table(spark, table, schema, LANDING)
    finish_pending_change(spark, tables)


def _commit(
    spark: SparkSession,
    tables: LandingTables,
    folder: str,
    partitions: Iterable[tuple[str, str, str | None]],
    touched: DataFrame,
) -> None:
    """Make a change whose files lie in ``folder``: (table, landing, path or None) and days to publish."""
    plan = spark.createDataFrame(list(partitions), "name string, landing string, path string")
    plan.coalesce(1).write.parquet(f"{folder}/plan")
    touched.select(DAY).distinct().write.parquet(f"{folder}/touched")
    spark.sql(f"ALTER TABLE {tables.trips} SET TBLPROPERTIES ('{_PENDING}' = '{folder}')")
    finish_pending_change(spark, tables)


def finish_pending_change(spark: SparkSession, tables: LandingTables = LandingTables()) -> bool:
    """Carry out the change that a run stored but did not finish. Returns whether there was one."""
    stored = spark.sql(f"SHOW TBLPROPERTIES {tables.trips}").where(F.col("key") == _PENDING).first()
    if stored is None:
        return False
    folder = stored["value"]
    for row in spark.read.parquet(f"{folder}/plan").collect():
        set_partition(spark, row["name"], LANDING, row[LANDING], row["path"])
    publish_days(spark, spark.read.parquet(f"{folder}/touched"), tables)
    spark.sql(f"ALTER TABLE {tables.trips} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING}')")
    return True


def publish_days(spark: SparkSession, days: DataFrame, tables: LandingTables = LandingTables()) -> DataFrame:
    """Recompute the curated rows of ``days`` from all landings; a day without trips left goes."""
    wanted = days.select(F.col(DAY).alias("_day"))
    parts = read_table(spark, tables.days).join(wanted, F.col(DAY).eqNullSafe(F.col("_day")), "left_semi")
    return replace_days(spark, days, merge_parts(parts), tables.curated)


def _new_landing() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _landings_in(frame: DataFrame) -> list[str]:
    return sorted(row[0] for row in frame.select(LANDING).distinct().collect())


def land_new_uploads(spark: SparkSession, lines: DataFrame, tables: LandingTables = LandingTables()) -> DataFrame:
    """Land the uploads among ``lines`` that aren't landed yet, and refresh the days they touch.

    Their records are added to the trips table, with the upload's file and landing time (that of its
    first line), and their bad lines to the rejects. Uploads landed before are skipped, so a second run changes
    nothing. Returns the curated table.
    """
    _prepare(spark, tables)
    new = lines.join(read_table(spark, tables.uploads, ["upload_id"]), "upload_id", "left_anti")
    first = F.struct("line_no", "file_name", "uploaded_at")
    uploads = new.groupBy("upload_id").agg(F.min(first).alias("first")).select(
        "upload_id", F.col("first.file_name").alias(LANDING_FILE), F.col("first.uploaded_at").alias(LANDED_AT)
    )
    landing, folder = _new_landing(), new_snapshot_path(spark, tables.trips)
    uploads.write.parquet(f"{folder}/uploads")
    uploads = spark.read.parquet(f"{folder}/uploads")
    if uploads.isEmpty():
        return read_table(spark, tables.curated)

    landed = landing_parts(classify_lines(new)).join(uploads, "upload_id")
    landed.write.partitionBy("kind").parquet(f"{folder}/lines")
    kinds = {row["kind"] for row in spark.read.parquet(f"{folder}/lines").select("kind").distinct().collect()}
    changes = [(tables.uploads, landing, f"{folder}/uploads")]
    if KIND_REJECT in kinds:
        changes.append((tables.rejects, landing, f"{folder}/lines/kind={KIND_REJECT}"))
    trips = spark.createDataFrame([], LANDED_TRIPS_SCHEMA)
    if KIND_RECORD in kinds:
        changes.append((tables.trips, landing, f"{folder}/lines/kind={KIND_RECORD}"))
        trips = spark.read.parquet(f"{folder}/lines/kind={KIND_RECORD}")
    daily_parts_by(trips.select(*TRIP_COLUMNS)).write.parquet(f"{folder}/days")
    changes.append((tables.days, landing, f"{folder}/days"))
    _commit(spark, tables, folder, changes, spark.read.parquet(f"{folder}/days"))
    return read_table(spark, tables.curated)


def _write_trips(trips: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write trips and their day parts by landing, and read both back.

    Writing sorts each task's trips by landing, so they are first dealt into parts of bounded size.
    """
    spark = trips.sparkSession
    trips.hint("rebalance", LANDING).write.partitionBy(LANDING).parquet(f"{folder}/trips")
    # A written folder without rows has no schema to read.
    schema = trips.select(*[c for c in trips.columns if c != LANDING], LANDING).schema
    written = spark.read.schema(schema).parquet(f"{folder}/trips")
    parts = daily_parts_by(written.select(*TRIP_COLUMNS, LANDING), F.col(LANDING))
    parts.write.partitionBy(LANDING).parquet(f"{folder}/days")
    return written, spark.read.schema(parts.schema).parquet(f"{folder}/days")


def land_trips(
    spark: SparkSession, trips: DataFrame, landing: Column, tables: LandingTables = LandingTables()
) -> DataFrame:
    """Land trips that are records already, and refresh the days they touch; the curated table.

    ``landing`` gives the partition of each trip, such as its landing day as text: letters, digits and
    hyphens only. A landing that exists is replaced.
    """
    _prepare(spark, tables)
    folder = new_snapshot_path(spark, tables.trips)
    known = [F.col(f.name) if f.name in trips.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_TRIPS_SCHEMA]
    written, parts = _write_trips(trips.select(*known, landing.alias(LANDING)), folder)
    names = _landings_in(written)
    changes = [(t, name, f"{folder}/{kind}/{LANDING}={name}") for name in names for t, kind in ((tables.trips, "trips"), (tables.days, "days"))]
    replaced = read_table(spark, tables.days).where(F.col(LANDING).isin(names))
    _commit(spark, tables, folder, changes, parts.select(DAY).union(replaced.select(DAY)))
    return read_table(spark, tables.curated)


def withdraw_files(
    spark: SparkSession, since: datetime, until: datetime, tables: LandingTables = LandingTables()
) -> DataFrame:
    """Take back every file with a trip landed from ``since`` up to, not including, ``until``.

    All trips of such a file go, whenever they were landed, and the curated days they touched are
    recomputed from the trips that are left. Only landings that hold such trips are read again and
    replaced. The files' uploads stay known, so they are not landed anew. Returns the curated table.
    """
    _prepare(spark, tables)
    trips = read_table(spark, tables.trips)
    in_period = (F.col(LANDED_AT) >= F.lit(since)) & (F.col(LANDED_AT) < F.lit(until))
    folder = new_snapshot_path(spark, tables.trips)
    trips.where(in_period).select(LANDING_FILE).distinct().write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    gone = trips.join(files, LANDING_FILE, "left_semi").select(LANDING, parse_day(START).alias(DAY)).distinct()
    gone.write.parquet(f"{folder}/gone")
    gone = spark.read.parquet(f"{folder}/gone")
    names = _landings_in(gone)
    if not names:
        return read_table(spark, tables.curated)

    left, _ = _write_trips(trips.where(F.col(LANDING).isin(names)).join(files, LANDING_FILE, "left_anti"), folder)
    filled = set(_landings_in(left))
    changes = [
        (table, name, f"{folder}/{kind}/{LANDING}={name}" if name in filled else None)
        for name in names
        for table, kind in ((tables.trips, "trips"), (tables.days, "days"))
    ]
    _commit(spark, tables, folder, changes, gone)
    return read_table(spark, tables.curated)
