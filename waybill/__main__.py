"""Command-line entry point for the trip jobs, for spark-submit or ``python -m waybill``.

Examples::

    spark-submit --py-files waybill.zip waybill/__main__.py refresh --trips /data/landing/trip_log/
    python -m waybill refresh --trips /data/trip_log --strict
    python -m waybill incremental --trips /data/trip_log --since 2025-07-01T00:00:00+00:00
    python -m waybill land --lines /data/trip_upload_lines
    python -m waybill land --files /data/uploads/2025/12/
    python -m waybill land-new --files /data/uploads/
    python -m waybill withdraw --since 2024-12-01T00:00:00+00:00 --until 2025-01-01T00:00:00+00:00
    python -m waybill stream-summary --trips /data/landing/ --checkpoint /data/checkpoints/daily
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from waybill.operators.summary import daily_summary
from waybill.operators.clean import scan_trips
from waybill.plans.ingest import land_uploads, refresh_from_uploads
from waybill.plans.landings import land_new_uploads, withdraw_files
from waybill.plans.refresh import BadTripsError, merge_daily, refresh_daily, refresh_touched_days
from waybill.schemas import DAILY_TABLE, RAW_TABLE, REJECTS_TABLE
from waybill.sources.files import read_trips, upload_lines_from_files
from waybill.streaming.summary import start_daily_summary_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def trips_args(p: argparse.ArgumentParser) -> None:
        p.add_argument(
            "--trips", required=True, help="landed trips: a path, or a table name with --format table"
        )
        p.add_argument(
            "--format", default="parquet", help="parquet (default), csv, table, or any Spark source"
        )
        p.add_argument("--table", default=DAILY_TABLE, help="curated table (layer.name)")

    def lines_args(p: argparse.ArgumentParser) -> None:
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--lines",
            help="Parquet of uploaded lines (upload_id, line_no, file_name, uploaded_at, line)",
        )
        source.add_argument("--files", help="folder of uploaded CSV files")

    refresh = sub.add_parser("refresh", help="recompute and replace the whole curated table")
    trips_args(refresh)
    refresh.add_argument(
        "--strict", action="store_true", help="fail on unreadable starts or distances"
    )

    merge = sub.add_parser("merge", help="upsert the fresh daily summary by day")
    trips_args(merge)

    incremental = sub.add_parser("incremental", help="recompute days touched since a landing time")
    trips_args(incremental)
    incremental.add_argument(
        "--since", required=True, help="ISO time with offset, e.g. 2025-07-01T00:00:00+00:00"
    )

    land = sub.add_parser(
        "land", help="land uploaded files as the raw trip table and its quarantine"
    )
    lines_args(land)
    land.add_argument("--raw-table", default=RAW_TABLE)
    land.add_argument("--rejects-table", default=REJECTS_TABLE)
    land.add_argument(
        "--publish", action="store_true", help="then publish the daily summary of the landed trips"
    )
    land.add_argument("--table", default=DAILY_TABLE)

    land_new = sub.add_parser(
        "land-new", help="land only uploads that aren't landed yet and refresh the days they touch"
    )
    lines_args(land_new)

    withdraw = sub.add_parser(
        "withdraw", help="take back files that landed trips in a period and repair the curated days"
    )
    for name in ("--since", "--until"):
        withdraw.add_argument(name, required=True, help="ISO time with offset")

    stream = sub.add_parser(
        "stream-summary", help="keep the curated table current from a folder of landed trips"
    )
    stream.add_argument(
        "--trips", required=True, help="folder that receives landed trip files (Parquet)"
    )
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    stream.add_argument("--table", default=DAILY_TABLE)
    stream.add_argument(
        "--every", default=None, help="run continuously with this trigger, e.g. '5 minutes'"
    )
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"waybill-{args.job}").getOrCreate()

    if args.job in ("refresh", "merge", "incremental"):
        trips = read_trips(spark, args.trips, args.format)
        if args.job == "refresh":
            try:
                result = refresh_daily(spark, trips, args.table, strict=args.strict)
            except BadTripsError as err:
                print(err, file=sys.stderr)
                return 2
        elif args.job == "merge":
            result = merge_daily(spark, daily_summary(scan_trips(trips)), args.table)
        else:
            since = datetime.fromisoformat(args.since)
            result = refresh_touched_days(spark, trips, since, args.table)
        print(f"{args.table}: {result.count()} days")
        return 0

    if args.job == "withdraw":
        result = withdraw_files(
            spark, datetime.fromisoformat(args.since), datetime.fromisoformat(args.until)
        )
        print(f"{DAILY_TABLE}: {result.count()} days")
        return 0

    if args.job in ("land", "land-new"):
        lines = (
            upload_lines_from_files(spark, args.files)
            if args.files
            else spark.read.parquet(args.lines)
        )
        if args.job == "land-new":
            print(f"{DAILY_TABLE}: {land_new_uploads(spark, lines).count()} days")
            return 0
        if args.publish:
            result = refresh_from_uploads(
                spark, lines, args.raw_table, args.rejects_table, args.table
            )
            print(f"{args.table}: {result.count()} days")
        else:
            landed = land_uploads(spark, lines, args.raw_table, args.rejects_table)
            print(f"{args.raw_table}: {landed.count()} trips")
        return 0

    trips_schema = spark.read.parquet(args.trips).schema
    stream = spark.readStream.schema(trips_schema).parquet(args.trips)
    query = start_daily_summary_stream(
        spark, stream, args.checkpoint, args.table,
        available_now=args.every is None, processing_time=args.every,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
