"""Every report and job over the sample tables, compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from tests.conftest import as_bag, duck_rows
from waybill.plans import from_files
from waybill.plans import duckdb_sql as sql

CASES = {
    "trips_scan": (from_files.trips_scan, sql.TRIPS_SCAN_SQL),
    "trips_pad_hour": (from_files.trips_pad_hour, sql.PADDED_STARTS_SQL),
    "trips_distance_decimal": (from_files.trips_distance_decimal, sql.PARSED_DISTANCES_SQL),
    "trips_trim_labels": (from_files.trips_trim_labels, sql.TRIMMED_LABELS_SQL),
    "trips_reference_date": (from_files.trips_reference_date, sql.REFERENCE_DAYS_SQL),
    "trips_clean": (from_files.trips_clean, sql.CLEANED_TRIPS_SQL),
    "trips_bad_values": (from_files.trips_bad_values, sql.BAD_VALUES_SQL),
    "daily_summary": (from_files.daily_summary, sql.DAILY_SUMMARY_SQL),
    "daily_summary_history": (from_files.daily_summary_history, sql.SUMMARY_HISTORY_SQL),
    "daily_trip_count": (from_files.daily_trip_count, sql.DAILY_TRIP_COUNT_SQL),
    "daily_category_counts": (from_files.daily_category_counts, sql.DAILY_CATEGORY_COUNTS_SQL),
    "daily_distance_stats": (from_files.daily_distance_stats, sql.DAILY_DISTANCE_STATS_SQL),
    "daily_purpose_counts": (from_files.daily_purpose_counts, sql.DAILY_PURPOSE_COUNTS_SQL),
    "daily_conform_types": (from_files.daily_conform_types, sql.DAILY_SUMMARY_SQL),
    "daily_totals": (from_files.daily_totals, sql.DAILY_TOTALS_SQL),
    "trips_quality_by_file": (from_files.trips_quality_by_file, sql.QUALITY_BY_FILE_SQL),
    "category_variants": (from_files.category_variants, sql.CATEGORY_VARIANTS_SQL),
    "purpose_variants": (from_files.purpose_variants, sql.PURPOSE_VARIANTS_SQL),
    "daily_landing_lateness": (from_files.daily_landing_lateness, sql.LANDING_LATENESS_SQL),
    "daily_publish_diff": (from_files.daily_publish_diff, sql.PUBLISH_DIFF_SQL),
    "daily_route_counts": (from_files.daily_route_counts, sql.ROUTE_COUNTS_SQL),
    "daily_peak_trips": (from_files.daily_peak_trips, sql.PEAK_TRIPS_SQL),
    "monthly_distance_report": (from_files.monthly_distance_report, sql.MONTHLY_DISTANCES_SQL),
    "monthly_totals_cube": (from_files.monthly_totals_cube, sql.MONTHLY_TOTALS_SQL),
    "places_unify_spellings": (from_files.places_unify_spellings, sql.PLACE_SPELLINGS_SQL),
    "trips_distance_fill": (from_files.trips_distance_fill, sql.FILLED_DISTANCES_SQL),
    "uploads_reject_reasons": (from_files.uploads_reject_reasons, sql.UPLOAD_REJECT_REASONS_SQL),
    "daily_table_listing": (from_files.daily_table_listing, sql.CURATED_LISTING_SQL),
    "daily_table_schema": (from_files.daily_table_schema, sql.CURATED_SCHEMA_SQL),
    "trips_ingest": (from_files.trips_ingest, sql.LANDED_UPLOADS_SQL),
    "trips_ingest_rejects": (from_files.trips_ingest_rejects, sql.UPLOAD_REJECTS_SQL),
    "uploads_load_report": (from_files.uploads_load_report, sql.UPLOAD_REPORT_SQL),
    "uploads_daily_refresh": (from_files.uploads_daily_refresh, sql.UPLOADS_DAILY_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, sample, name):
    query, statement = CASES[name]
    data_dir = f"{data_root}/{sample}"
    frame = query(spark, data_dir)
    columns, expected = duck_rows(data_dir, statement)
    assert [c.lower() for c in frame.columns] == [c.lower() for c in columns]
    assert as_bag(frame.collect()) == as_bag(expected)


def test_table_schema_after_refresh(spark, data_root):
    described = from_files.daily_table_schema(spark, f"{data_root}/sf0.001").collect()
    assert [(r.position, r.col_name, r.data_type) for r in described] == [
        (1, "DT_REFE", "date"),
        (2, "QT_CORR", "int"),
        (3, "QT_CORR_NEG", "int"),
        (4, "QT_CORR_PES", "int"),
        (5, "VL_MAX_DIST", "decimal(10,1)"),
        (6, "VL_MIN_DIST", "decimal(10,1)"),
        (7, "VL_AVG_DIST", "decimal(10,1)"),
        (8, "QT_CORR_REUNI", "int"),
        (9, "QT_CORR_NAO_REUNI", "int"),
    ]
    assert all(r.comment for r in described)
