"""The daily job: landed trips -> cleaned -> summarized per day -> curated table.

Every variant computes the summary with one scan of the landed trips (four
columns) and one shuffle on the day, writes the few hundred result rows as a
new snapshot of the curated table and swaps the table onto it, so the
curated table always holds either every old row or every new row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.cleaning import is_bad_distance, is_bad_start
from waybill.operators.clean import scan_trips
from waybill.operators.summary import daily_summary
from waybill.schemas import (
    CURATED_LAYER,
    DAILY_COLUMNS,
    DAILY_SCHEMA,
    DAILY_TABLE,
    DAY,
    DISTANCE,
    LANDED_AT,
    RAW_LAYER,
    START,
)
from waybill.sources.tables import (
    ensure_layers,
    ensure_table,
    point_table_at,
    read_table,
    replace_table,
    stage_snapshot,
)


class BadTripsError(ValueError):
    """Raised by a strict refresh when landed trips hold unreadable values."""

    def __init__(self, bad_rows: int):
        super().__init__(
            f"{bad_rows} landed trips have an unreadable start or distance; "
            "the curated table was not changed"
        )
        self.bad_rows = bad_rows


def prepare_curated_table(
    spark: SparkSession, table: str = DAILY_TABLE, provider: str = "parquet"
) -> None:
    """Create both layers and the typed, commented curated table if missing."""
    ensure_layers(spark, RAW_LAYER, CURATED_LAYER)
    ensure_table(spark, table, DAILY_SCHEMA, provider)


def publish_daily(
    spark: SparkSession, summary: DataFrame, table: str = DAILY_TABLE, provider: str = "parquet"
) -> DataFrame:
    """Replace every row of the curated table with ``summary`` and read it back."""
    prepare_curated_table(spark, table, provider)
    replace_table(spark, summary.select(*DAILY_COLUMNS), table, provider=provider)
    return read_table(spark, table)


def refresh_daily(
    spark: SparkSession,
    trips: DataFrame,
    table: str = DAILY_TABLE,
    *,
    strict: bool = False,
    provider: str = "parquet",
) -> DataFrame:
    """Recompute the whole curated daily table from landed trips.

    With ``strict=False`` unreadable starts and distances become NULL (the
    trip still counts, in the NULL day or without a distance). With
    ``strict=True`` any such value fails the run with ``BadTripsError``
    carrying the number of bad rows, before the table is touched; they are
    counted per day in the same aggregate as the summary.
    """
    prepare_curated_table(spark, table, provider)
    scanned = scan_trips(trips)
    if not strict:
        return publish_daily(spark, daily_summary(scanned), table, provider)

    # The count of bad rows is one more column of the staged snapshot, which is
    # only made visible when the counts add up to zero. The table's readers see
    # its own columns only.
    flagged = scanned.withColumn("_bad", is_bad_start(START) | is_bad_distance(DISTANCE))
    summary = daily_summary(flagged, extra=[F.count_if("_bad").alias("_bad_rows")])
    path = stage_snapshot(spark, summary, table, provider, extra=["_bad_rows"])
    staged = spark.read.format(provider).load(path)
    bad_rows = staged.agg(F.coalesce(F.sum("_bad_rows"), F.lit(0))).first()[0]
    if bad_rows:
        raise BadTripsError(bad_rows)
    point_table_at(spark, table, path)
    return read_table(spark, table)


def merge_daily(
    spark: SparkSession,
    fresh: DataFrame,
    table: str = DAILY_TABLE,
    provider: str = "parquet",
) -> DataFrame:
    """Upsert a daily summary into the curated table by day and read it back.

    Each fresh row replaces the table's row of the same day or is added; other
    days stay. A NULL day matches only a NULL day. Both inputs hold one row per
    day, so the union and the per-day pick are small; the result is written as
    a new snapshot, so merging the same input twice gives the same table.
    """
    prepare_curated_table(spark, table, provider)
    current = read_table(spark, table, DAILY_COLUMNS).withColumn("_fresh", F.lit(0))
    incoming = fresh.select(*DAILY_COLUMNS).withColumn("_fresh", F.lit(1))
    # Per day (NULL days form one partition), keep the fresh row when there is
    # one. The fresh rows are read once, so their source is scanned once.
    newest_first = Window.partitionBy(DAY).orderBy(F.col("_fresh").desc())
    merged = (
        current.unionByName(incoming)
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_fresh")
    )
    replace_table(spark, merged, table, provider=provider)
    return read_table(spark, table)


def replace_days(
    spark: SparkSession, days: DataFrame, fresh: DataFrame, table: str = DAILY_TABLE
) -> DataFrame:
    """Replace the curated rows of ``days`` by those of ``fresh``, its days among them; read back.

    A day without a fresh row goes. Other days stay. A NULL day matches only a NULL day.
    """
    prepare_curated_table(spark, table)
    touched = days.select(F.col(DAY).alias("_day")).distinct()
    current = read_table(spark, table, DAILY_COLUMNS)
    kept = current.join(touched, F.col(DAY).eqNullSafe(F.col("_day")), "left_anti")
    replace_table(spark, kept.unionByName(fresh.select(*DAILY_COLUMNS)), table)
    return read_table(spark, table)


def refresh_touched_days(
    spark: SparkSession,
    trips: DataFrame,
    since: datetime,
    table: str = DAILY_TABLE,
    provider: str = "parquet",
) -> DataFrame:
    """Recompute only the days touched by trips landed at or after ``since``.

    A day is touched when any of its trips has ``CARGA_EM >= since``; it is
    recomputed from all of its trips, whatever their landing time, and merged
    into the curated table. Other days keep their rows. The touched flag is
    one more measure of the same aggregate, so the trips are scanned once.
    """
    landed = trips.select(*scan_trips(trips).columns, LANDED_AT)
    recent = F.col(LANDED_AT) >= F.lit(since)
    summary = daily_summary(landed, extra=[F.count_if(recent).alias("_recent")])
    fresh = summary.where(F.col("_recent") > 0).drop("_recent")
    return merge_daily(spark, fresh, table, provider)
