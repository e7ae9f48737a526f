"""Landing uploaded trip lines continuously, with the same parsing as the batch landing.

Lines arrive in any batches, so a record may come before or after its
upload's header. Each micro-batch keeps the headers it brings, and the lines
whose header has not come yet, for the batches after it. A line is landed by
the first batch that has both the line and its header. The parsing is the
batch landing's ``classify_lines``.

Each micro-batch writes into folders named after the batch id and only reads
what earlier batches wrote. Running it again replaces what a failed attempt
left, so a restart from the checkpoint neither loses nor repeats a record. The
raw table and the quarantine read every batch folder under their roots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.uploads import NO_HEADER, classify_lines, landed_rows, rejected_rows
from waybill.schemas import (
    LANDED_UPLOAD_SCHEMA,
    RAW_LAYER,
    RAW_TABLE,
    REJECTS_SCHEMA,
    REJECTS_TABLE,
)
from waybill.sources.tables import ensure_layers, ensure_table, point_table_at

_LINE_COLUMNS = ["upload_id", "line_no", "file_name", "uploaded_at", "line"]
LINES_SCHEMA = "upload_id long, line_no int, file_name string, uploaded_at timestamp, line string"
HEADERS_SCHEMA = "upload_id long, header_line string, header_batch long"


def carrying_batches(batches: int) -> list[int]:
    """Ids of the batches whose folders hold all that the first ``batches`` batches carried over.

    Every second batch takes over the folder before its own, every fourth the last two of
    those, and so on. So a long-lived stream reads few folders, and writes a row again only
    when the number of batches since has doubled.
    """
    found = []
    while batches:
        found.append(batches - 1)
        batches &= batches - 1
    return found


def _read_batches(spark: SparkSession, root: str, batches: Iterable[int], schema: str) -> DataFrame:
    paths = [f"{root}/batch-{b}" for b in batches]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def carry_headers(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Keep the header lines of a batch under ``root``; return those of all uploads so far.

    ``header_batch`` is the batch that first brought the header.
    """
    spark = batch.sparkSession
    earlier, now = carrying_batches(batch_id), carrying_batches(batch_id + 1)
    known = _read_batches(spark, root, earlier, HEADERS_SCHEMA)
    found = batch.where("line_no = 1").groupBy("upload_id").agg(F.min("line").alias("header_line"))
    new = found.where("header_line IS NOT NULL").join(known, "upload_id", "left_anti")
    taken_over = _read_batches(spark, root, sorted(set(earlier) - set(now)), HEADERS_SCHEMA)
    rows = new.withColumn("header_batch", F.lit(batch_id).cast("long")).unionByName(taken_over)
    rows.write.mode("overwrite").parquet(f"{root}/batch-{batch_id}")
    return _read_batches(spark, root, now, HEADERS_SCHEMA)


def tag_lines_with_header(batch: DataFrame, batch_id: int, headers: DataFrame, waiting_root: str) -> DataFrame:
    """The lines that a batch has to deal with, each with its upload's header line in ``header_line``.

    These are its own lines but the headers, the waiting lines whose header it brought, and
    the lines still waiting in folders that it takes over. Without a header yet, it is NULL.
    """
    spark = batch.sparkSession
    earlier, now = carrying_batches(batch_id), carrying_batches(batch_id + 1)
    own = batch.select(*_LINE_COLUMNS).where("NOT line_no <=> 1")
    tagged = own.join(headers, "upload_id", "left").drop("header_batch")
    if not earlier:
        return tagged
    brought = headers.where(F.col("header_batch") == batch_id).drop("header_batch")
    released = _read_batches(spark, waiting_root, earlier, LINES_SCHEMA).join(brought, "upload_id")
    tagged = tagged.unionByName(released)
    if taken_over := sorted(set(earlier) - set(now)):
        still = _read_batches(spark, waiting_root, taken_over, LINES_SCHEMA).join(headers, "upload_id", "left_anti")
        tagged = tagged.unionByName(still.withColumn("header_line", F.lit(None).cast("string")))
    return tagged


def land_batch_sink(
    output_root: str, raw_table: str = RAW_TABLE, rejects_table: str = REJECTS_TABLE
) -> Callable[[DataFrame, int], None]:
    """The per-batch sink: parse a batch of uploaded lines into records and rejects.

    Each batch replaces its own ``batch-<id>`` folders, so running a batch
    again (after a crash between the write and the checkpoint commit) lands
    nothing twice. Lines without a header so far wait under ``waiting``,
    unless they are bad or empty whatever the header is.
    """
    root = output_root.rstrip("/")

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        headers = carry_headers(batch, batch_id, f"{root}/headers")
        tagged = tag_lines_with_header(batch, batch_id, headers, f"{root}/waiting")
        classified = classify_lines(tagged).persist()
        waits = F.col("reason").eqNullSafe(NO_HEADER)
        try:
            for name, rows in (
                ("records", landed_rows(classified)),
                ("rejects", rejected_rows(classified.where(~waits))),
                ("waiting", classified.where(waits).select(*_LINE_COLUMNS)),
            ):
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch-{batch_id}")
        finally:
            classified.unpersist()
        batch.sparkSession.catalog.refreshTable(raw_table)
        batch.sparkSession.catalog.refreshTable(rejects_table)

    return land_batch


def start_upload_stream(
    spark: SparkSession,
    lines: DataFrame,
    checkpoint_location: str,
    output_root: str,
    raw_table: str = RAW_TABLE,
    rejects_table: str = REJECTS_TABLE,
    available_now: bool = True,
    sink: Callable[[DataFrame, int], None] | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land a stream of uploaded lines into the raw table and its quarantine.

    The tables are pointed at ``<output_root>/records`` and
    ``<output_root>/rejects``; each micro-batch adds a ``batch-<id>`` folder
    under both, and under ``headers`` and ``waiting`` for the batches after it.
    A checkpoint belongs to its ``output_root``. By default the stream processes
    what is available and stops; ``processing_time`` keeps it running with that
    trigger interval.
    """
    ensure_layers(spark, RAW_LAYER)
    ensure_table(spark, raw_table, LANDED_UPLOAD_SCHEMA)
    ensure_table(spark, rejects_table, REJECTS_SCHEMA)
    point_table_at(spark, raw_table, f"{output_root.rstrip('/')}/records")
    point_table_at(spark, rejects_table, f"{output_root.rstrip('/')}/rejects")
    writer = (
        lines.writeStream.outputMode("append")
        .foreachBatch(sink or land_batch_sink(output_root, raw_table, rejects_table))
        .option("checkpointLocation", checkpoint_location)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
