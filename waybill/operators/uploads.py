"""Parsing uploaded trip files, line by line, with Spark built-ins.

An upload is one CSV file stored as lines ``(upload_id, line_no, line)``.
Line 1 is the header, naming the seven trip columns in any order and case.
Every later, non-empty line is one record:

* fields are split at commas; a field that starts with a double quote runs to
  the next undoubled quote, and ``""`` inside it is one quote;
* a record is bad (``bad_quote``) when a quote never closes or a closing quote
  is followed by anything but a comma or the end of the line, and bad
  (``field_count``) when its number of fields differs from the header's;
* an empty unquoted field means "not given" (NULL); values are otherwise kept
  exactly as written.

The grammar is a regular language, so validation and splitting are one
anchored ``rlike`` and one ``regexp_extract_all`` per line, evaluated in the
JVM. Records find their header through a join on ``upload_id``; Spark's
adaptive execution broadcasts the header side when it is small and splits a
hot upload's partition when it is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.schemas import UPLOAD_COLUMNS

# One field: quoted (possessive, so long texts never backtrack), unquoted
# (must not start with a quote), or empty.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
# A whole record, tested on the line with a comma put in front of it. The
# repeat is possessive, so a line of any number of fields needs no more stack.
_RECORD = r"^(?:,(?:" + _FIELD + r"))++\z"
# Each field, found after its leading comma.
_FIELD_AFTER_COMMA = r",(" + _FIELD + r")"

KIND_HEADER = "header"
KIND_EMPTY = "empty"
KIND_RECORD = "record"
KIND_REJECT = "reject"
BAD_QUOTE = "bad_quote"
FIELD_COUNT = "field_count"
NO_HEADER = "no_header"


def line_text(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def well_quoted(text: Column) -> Column:
    """True when every quoted field of the line is closed and followed by a comma or the end."""
    return F.concat(F.lit(","), text).rlike(_RECORD)


def raw_fields(text: Column) -> Column:
    """The fields of a well-quoted line as written (quotes kept), in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_AFTER_COMMA), F.lit(1))


def field_value(field: Column) -> Column:
    """A field's value: quotes removed and ``""`` undoubled; empty unquoted means NULL."""
    unquoted = F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    return (
        F.when(field.startswith('"'), unquoted)
        .when(field == F.lit(""), F.lit(None).cast("string"))
        .otherwise(field)
    )


def with_header_layout(frame: DataFrame, header_line: str) -> DataFrame:
    """Add the width of a header line and the 1-based position of each trip column (0 if absent).

    The names are compared case-insensitively; a leading byte-order mark and a
    final carriage return are ignored. The header is split once, then looked up.
    """
    text = F.regexp_replace(line_text(F.col(header_line)), "^\ufeff", "")
    names = F.transform(raw_fields(text), lambda f: F.upper(field_value(f)))
    named = frame.select("*", names.alias("_names"))
    return named.select(
        *frame.columns,
        F.when(F.col("_names").isNotNull(), F.size("_names")).alias("_width"),
        *[
            F.array_position("_names", F.lit(c)).cast("int").alias(f"_pos_{c}")
            for c in UPLOAD_COLUMNS
        ],
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Per upload: the layout of its header (line 1), one row per upload.

    The layout is computed on each header line, then reduced per upload with
    integer aggregates (copies of a line agree), which Spark hash-aggregates.
    """
    layout_columns = ["_width"] + [f"_pos_{c}" for c in UPLOAD_COLUMNS]
    firsts = lines.where(F.col("line_no") == 1).select("upload_id", "line")
    layouts = with_header_layout(firsts, "line")
    reduced = layouts.groupBy("upload_id").agg(*[F.min(c).alias(c) for c in layout_columns])
    # Spark splits a hot upload's records in the join only if both sides come from
    # an exchange, not from an aggregate. Dealing out these few rows by another key
    # first makes the join exchange them again.
    return reduced.repartition(F.hash("upload_id"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every uploaded line with its kind: header, empty, record or reject.

    Output: ``upload_id, line_no, file_name, uploaded_at, line, text, kind,
    reason`` and the seven trip columns (set for records only). ``text`` is
    the line without a final carriage return; ``reason`` is set for rejects.

    Each record finds its header by a join on ``upload_id``, unless the input
    already carries its upload's header line in a ``header_line`` column (as
    the streaming landing does).
    """
    base = lines.select(
        "upload_id",
        "line_no",
        "file_name",
        "uploaded_at",
        "line",
        line_text(F.col("line")).alias("text"),
        *(["header_line"] if "header_line" in lines.columns else []),
    )
    if "header_line" in lines.columns:
        joined = with_header_layout(base, "header_line")
    else:
        joined = base.join(_headers(lines), on="upload_id", how="left")
    # Each expensive expression (quote check, field split) is computed once per
    # line in its own projection and then referred to by name.
    text = F.col("text")
    parsed = joined.select(
        "*",
        well_quoted(text).alias("_quoted_ok"),
        raw_fields(text).alias("_fields"),
    )
    header = F.col("line_no") == 1
    empty = text == F.lit("")
    reason = (
        F.when(header | empty, F.lit(None).cast("string"))
        .when(~F.col("_quoted_ok"), F.lit(BAD_QUOTE))
        .when(F.col("_width").isNull(), F.lit(NO_HEADER))
        .when(F.size("_fields") != F.col("_width"), F.lit(FIELD_COUNT))
    )
    with_reason = parsed.select("*", reason.alias("reason"))
    kind = (
        F.when(header, F.lit(KIND_HEADER))
        .when(empty, F.lit(KIND_EMPTY))
        .when(F.col("reason").isNotNull(), F.lit(KIND_REJECT))
        .otherwise(F.lit(KIND_RECORD))
    )
    classified = with_reason.select("*", kind.alias("kind"))
    is_record = F.col("kind") == F.lit(KIND_RECORD)
    values = [
        F.when(is_record, field_value(F.try_element_at("_fields", F.col(f"_pos_{c}")))).alias(c)
        for c in UPLOAD_COLUMNS
    ]
    return classified.select(
        "upload_id",
        "line_no",
        "file_name",
        "uploaded_at",
        "line",
        "text",
        "kind",
        "reason",
        *values,
    )


def landed_rows(classified: DataFrame) -> DataFrame:
    """The good records as raw trip rows: ``upload_id, line_no`` and the seven text columns."""
    return classified.where(F.col("kind") == F.lit(KIND_RECORD)).select(
        "upload_id", "line_no", *UPLOAD_COLUMNS
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The bad records with their reason and their text (final carriage return removed)."""
    return classified.where(F.col("kind") == F.lit(KIND_REJECT)).select(
        "upload_id", "line_no", "reason", F.col("text").alias("line")
    )


def landing_parts(classified: DataFrame) -> DataFrame:
    """Records and rejects in one frame, tagged by ``kind``, for a single partitioned write."""
    return classified.where(F.col("kind").isin(KIND_RECORD, KIND_REJECT)).select(
        "upload_id",
        "line_no",
        *UPLOAD_COLUMNS,
        "reason",
        F.when(F.col("kind") == F.lit(KIND_REJECT), F.col("text")).alias("line"),
        "kind",
    )


def upload_report(lines: DataFrame) -> DataFrame:
    """Per upload: its lines, records, rejects and empty lines, and which upload it repeats.

    ``repeat_of`` is the first earlier upload (by ``uploaded_at``, then
    ``upload_id``) of the same file name with identical lines. Uploads are
    compared by their line count and two independent 64-bit content hashes,
    each an XOR over ``(line_no, line)`` pairs, so no upload's lines are ever
    gathered in one place.
    """
    classified = classify_lines(lines)
    kind = F.col("kind")
    # An upload is one file at one time, so its name and time are part of the
    # key; every measure is then fixed-width and Spark hash-aggregates the lines.
    per_upload = classified.groupBy("upload_id", "file_name", "uploaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == F.lit(KIND_RECORD)).alias("records"),
        F.count_if(kind == F.lit(KIND_REJECT)).alias("rejects"),
        F.count_if(kind == F.lit(KIND_EMPTY)).alias("empty_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("content"))).alias("_h2"),
    )
    same_content = ["file_name", "lines", "_h1", "_h2"]
    # The first upload is the least (uploaded_at, upload_id); the other
    # measures ride along only so that both uses of ``per_upload`` need the
    # same columns, which lets Spark reuse its shuffle and read the lines once.
    earliest = F.struct("uploaded_at", "upload_id", "records", "rejects", "empty_lines")
    first = per_upload.groupBy(*same_content).agg(
        F.min(earliest).getField("upload_id").alias("_first")
    )
    joined = per_upload.join(first, on=same_content, how="inner")
    return joined.select(
        "upload_id",
        "file_name",
        "uploaded_at",
        "lines",
        "records",
        "rejects",
        "empty_lines",
        F.when(F.col("_first") != F.col("upload_id"), F.col("_first")).alias("repeat_of"),
    )


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Per uploaded file name and reason: rejected lines and the uploads they came from.

    Points at senders whose exports break the CSV layout (open quotes, wrong
    field counts).
    """
    rejects = classify_lines(lines).where(F.col("kind") == F.lit(KIND_REJECT))
    return rejects.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("upload_id").alias("uploads"),
    )
