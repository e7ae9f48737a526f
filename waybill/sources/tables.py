"""Catalog tables of the two layers, and an atomic replace for plain Parquet.

Without a transactional table format, overwriting a Parquet table deletes its
files before writing the new ones, so a stop in between leaves it empty or
half written. ``replace_table`` instead writes the new rows as a complete
snapshot folder under the table's root and then points the catalog at it with
``ALTER TABLE ... SET LOCATION``, a single metadata update. Until that update
readers see every old row, after it every new row. The typed schema and
column comments live in the catalog and are untouched by the swap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.operators.conform import conform_types


def ensure_layers(spark: SparkSession, *layers: str) -> None:
    """Create each layer (catalog namespace) if it does not exist."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def _split(table: str) -> tuple[str, str]:
    layer, _, name = table.rpartition(".")
    if not layer:
        raise ValueError(f"table name must be qualified with its layer: {table!r}")
    return layer, name


def table_root(spark: SparkSession, table: str) -> str:
    """Folder under which the table's snapshots are written: ``<layer location>/<table>``."""
    layer, name = _split(table)
    location = spark.catalog.getDatabase(layer).locationUri
    return f"{location.rstrip('/')}/{name}"


def new_snapshot_path(spark: SparkSession, table: str) -> str:
    """A fresh, never reused folder for a new version of the table."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_root(spark, table)}/snapshot={stamp}-{uuid.uuid4().hex[:12]}"


def _ddl_column(field: T.StructField) -> str:
    comment = field.metadata.get("comment")
    text = f"`{field.name}` {field.dataType.simpleString()}"
    if comment:
        text += " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return text


def ensure_table(
    spark: SparkSession, table: str, schema: T.StructType, provider: str = "parquet"
) -> bool:
    """Create ``table`` with ``schema`` and its column comments if it does not exist.

    An existing table is left as it is. Returns True when the table was created.
    """
    layer, _ = _split(table)
    ensure_layers(spark, layer)
    if spark.catalog.tableExists(table):
        return False
    columns = ", ".join(_ddl_column(f) for f in schema.fields)
    location = new_snapshot_path(spark, table)
    # The first snapshot is an empty one, so the table's location always exists.
    write_snapshot(spark.createDataFrame([], schema), location, provider)
    # Data files may sit in nested folders (one per streaming batch); read them
    # all, and never infer partition columns from folder names.
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {provider} "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
    )
    return True


def ensure_partitioned_table(spark: SparkSession, table: str, schema: T.StructType, by: str) -> None:
    """Create a Parquet table with a text partition column ``by`` if it does not exist.

    Each partition is a folder of its own anywhere, which ``set_partition`` names.
    """
    layer, _ = _split(table)
    ensure_layers(spark, layer)
    columns = ", ".join(_ddl_column(f) for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `{by}` string) USING parquet "
        f"PARTITIONED BY (`{by}`) LOCATION '{new_snapshot_path(spark, table)}'"
    )


def set_partition(spark: SparkSession, table: str, by: str, value: str, path: str | None) -> None:
    """Make a partition read from ``path``, or leave it out (None). Doing so again changes nothing."""
    partition = f"PARTITION (`{by}` = '{value}')"
    if path is None:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
    else:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{path}'")


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove ``table`` from the catalog if it exists.

    The tables made here are external (their data lives in snapshot folders),
    so only the catalog entry goes; no data file is deleted.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def table_schema(spark: SparkSession, table: str) -> T.StructType:
    """The catalog schema of a table, comments included."""
    return spark.table(table).schema


def write_snapshot(frame: DataFrame, path: str, provider: str = "parquet") -> None:
    """Write ``frame`` as one complete snapshot folder (fails if the folder exists)."""
    frame.write.format(provider).mode("errorifexists").save(path)


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    """Make ``table`` read from ``path``: the commit of a replace."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def stage_snapshot(
    spark: SparkSession,
    frame: DataFrame,
    table: str,
    provider: str = "parquet",
    extra: Sequence[str] = (),
) -> str:
    """Write ``frame`` as a new, not yet visible snapshot of ``table``; return its folder.

    ``extra`` names columns of ``frame`` to write beside the table's own, for checks
    before the snapshot is used.

    ``frame`` is bound by column name and conformed to the table's types
    (checked casts), so bad data fails here, before the table is touched.
    """
    target = table_schema(spark, table)
    rows = conform_types(frame, target).select(*[f.name for f in target.fields], *extra)
    path = new_snapshot_path(spark, table)
    write_snapshot(rows, path, provider)
    return path


def replace_table(
    spark: SparkSession,
    frame: DataFrame,
    table: str,
    schema: T.StructType | None = None,
    provider: str = "parquet",
) -> str:
    """Replace every row of ``table`` with ``frame``, atomically for readers.

    Stages a complete snapshot, then points the table at it. Returns the
    snapshot folder now in use.
    """
    if schema is not None:
        ensure_table(spark, table, schema, provider)
    path = stage_snapshot(spark, frame, table, provider)
    point_table_at(spark, table, path)
    return path


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """A catalog table, optionally projected to ``columns`` by name."""
    frame = spark.table(table)
    return frame.select(*columns) if columns else frame


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Position, name, type and comment of each column of ``table``, in table order."""
    rows = [
        (i + 1, c.name, c.dataType, c.description)
        for i, c in enumerate(spark.catalog.listColumns(table))
    ]
    schema = "position int, col_name string, data_type string, comment string"
    return spark.createDataFrame(rows, schema)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Spark's extended description of ``table``: columns with comments, then storage details
    (location, provider, table type) as ``col_name, data_type, comment`` rows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def list_layer_tables(spark: SparkSession, layer: str) -> DataFrame:
    """Tables of one layer: namespace, table name and whether it is temporary."""
    return (
        spark.sql(f"SHOW TABLES IN {layer}")
        .where(~F.col("isTemporary"))
        .select(
            F.col("namespace"),
            F.col("tableName").alias("table_name"),
            F.col("isTemporary").alias("is_temporary"),
        )
    )
