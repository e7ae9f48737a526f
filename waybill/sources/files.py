"""Readers for landed trip data and uploaded files.

Raw values are always read as text (no schema inference), so that the
cleaning rules, not the reader, decide what a value means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file with every column as text, spaces and empty fields kept as written.

    An empty field is read as NULL ("not given"); a quoted empty field stays empty
    text.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_trips(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Landed trips from a catalog table name (``fmt="table"``) or a file path."""
    if fmt == "table":
        return spark.table(source)
    if fmt == "csv":
        return read_csv_text(spark, source)
    return spark.read.format(fmt).load(source)


def upload_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded CSV files as lines: ``upload_id, line_no, file_name, uploaded_at, line``.

    Each file is one upload: ``uploaded_at`` is its modification time and
    ``upload_id`` a 64-bit hash of its path and that time, so sending the same
    file again gives a new upload. Lines are split at line feeds (a carriage
    return before it stays on the line, as the landing expects) and numbered
    from 1; a final line feed ends the last line rather than starting an empty
    one.

    Large files are read in blocks by several tasks. Lines are first counted
    per block; a line's number is its place in the block plus the lines of the
    blocks before. ``spark.sql.files.maxPartitionBytes`` sets the block size.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    blocks = lines.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # What to add to a row's number in its task to get its line number.
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    numbered = lines.join(blocks.select("file_name", "_block", shift.alias("_shift")), ["file_name", "_block"])
    return numbered.select(
        F.xxhash64("file_name", "uploaded_at").alias("upload_id"),
        (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"),
        "file_name",
        "uploaded_at",
        "line",
    )
