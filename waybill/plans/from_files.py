"""Jobs and reports over a folder of landed tables stored as Parquet files.

Each function takes a session and the folder holding ``trip_log.parquet``,
``trip_upload_lines.parquet`` and ``trip_daily_prior.parquet``, and returns a
DataFrame. Reports are lazy; jobs that publish to the catalog run when called
and return the published table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import categories, clean, demand, logbook, outings, places, reports, routes, summary, uploads
from waybill.operators.conform import conform_types
from waybill.plans import ingest, refresh
from waybill.schemas import CURATED_LAYER, DAILY_COLUMNS, DAILY_SCHEMA, DAILY_TABLE
from waybill.sources.files import read_parquet
from waybill.sources.tables import describe_columns, list_layer_tables

TRIP_LOG = "trip_log"
UPLOAD_LINES = "trip_upload_lines"
PRIOR_DAILY = "trip_daily_prior"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, TRIP_LOG))


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, UPLOAD_LINES))


def prior_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, PRIOR_DAILY))


# Cleaning steps, one view each.


def trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.scan_trips(trip_log(spark, data_dir))


def trips_pad_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.padded_starts(trip_log(spark, data_dir))


def trips_distance_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parsed_distances(trip_log(spark, data_dir))


def trips_trim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.trimmed_labels(trip_log(spark, data_dir))


def trips_reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.reference_days(trip_log(spark, data_dir))


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_trips(clean.scan_trips(trip_log(spark, data_dir)))


def trips_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.bad_values(trip_log(spark, data_dir))


# The daily summary and its parts.


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_summary(clean.scan_trips(trip_log(spark, data_dir)))


def daily_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_history(trip_log(spark, data_dir))


def daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_trip_count(trip_log(spark, data_dir))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_category_counts(trip_log(spark, data_dir))


def daily_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_distance_stats(trip_log(spark, data_dir))


def daily_purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_purpose_counts(trip_log(spark, data_dir))


def daily_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = summary.summarize_days(clean.clean_trips(clean.scan_trips(trip_log(spark, data_dir))))
    return conform_types(wide, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_totals(daily_summary(spark, data_dir))


# Reports.


def trips_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_by_file(trip_log(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_variants(trip_log(spark, data_dir))


def purpose_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purpose_variants(trip_log(spark, data_dir))


def daily_landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.landing_lateness(trip_log(spark, data_dir))


def daily_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_counts(trip_log(spark, data_dir))


def daily_publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publish_diff(prior_daily(spark, data_dir), daily_summary(spark, data_dir))


# The logbook.


def daily_peak_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return logbook.peak_trips(trip_log(spark, data_dir))


def monthly_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logbook.monthly_distances(trip_log(spark, data_dir))


def monthly_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return logbook.monthly_totals(trip_log(spark, data_dir))


def trips_distance_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return logbook.fill_distances(trip_log(spark, data_dir))


def trips_category_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.suggest_categories(trip_log(spark, data_dir))


def trips_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outings.round_trips(trip_log(spark, data_dir))


def origin_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.volume_shifts(trip_log(spark, data_dir))


def routes_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.longer_than_way_round(trip_log(spark, data_dir))


def places_unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.unified_places(trip_log(spark, data_dir))


# The curated table after the daily job.


def daily_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then describe the curated table's columns."""
    refresh.refresh_daily(spark, trip_log(spark, data_dir))
    return describe_columns(spark, DAILY_TABLE)


def daily_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then list the tables of the curated layer."""
    refresh.refresh_daily(spark, trip_log(spark, data_dir))
    return list_layer_tables(spark, CURATED_LAYER)


# Landing of uploaded files.


def trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads as the raw trip table and its quarantine; the raw table read back."""
    return ingest.land_uploads(spark, upload_lines(spark, data_dir))


def trips_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded lines that can't be trip records, with the reason."""
    return uploads.rejected_rows(uploads.classify_lines(upload_lines(spark, data_dir)))


def uploads_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_report(upload_lines(spark, data_dir))


def uploads_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.reject_reasons(upload_lines(spark, data_dir))


def uploads_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """From uploaded files to the curated table: land, summarize, publish, read back."""
    return ingest.refresh_from_uploads(spark, upload_lines(spark, data_dir))
