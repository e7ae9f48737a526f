"""Running totals over all rows of a table or of each of its groups, without one long sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are ordered together in one task.
ROWS_PER_BUCKET = 20_000


def running_total(
    rows: DataFrame, value: Column, order: list[str], name: str, groups: tuple[str, ...] = (), count: int | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before a row in its group.

    Rows come in the order of a hash of the ``order`` columns, then of these columns: a fixed
    order, the same in every run, in which rows that agree in all of them are interchangeable.
    Hash buckets are totalled first and then numbered each on its own, so a group with most
    of the rows is still spread over many tasks. ``count`` is the number of rows, if known.
    """
    buckets = max(1, -(-(rows.count() if count is None else count) // ROWS_PER_BUCKET))
    columns, keys = rows.columns, [f"_{g}" for g in groups]
    rows = rows.withColumns(
        {"_value": value, "_hash": F.xxhash64(*order), **{k: F.to_json(F.struct(g)) for k, g in zip(keys, groups)}}
    ).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    inside = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_hash", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = rows.join(totals, [*keys, "_bucket"])
    return joined.select(*columns, (F.col("_before") + F.col("_inside")).cast("long").alias(name))
