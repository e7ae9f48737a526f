"""Give a daily summary the curated table's exact column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.functions.casts import checked_cast
from waybill.schemas import DAILY_SCHEMA


def conform_types(frame: DataFrame, schema: T.StructType = DAILY_SCHEMA) -> DataFrame:
    """Cast each column of ``schema``, by name, to its type; other columns follow unchanged.

    Casts are checked: a value that does not fit (a count above the 32-bit
    range, a distance with more than nine integer digits, text that is not a
    date) fails the query instead of wrapping or turning NULL. The schema's
    column comments are attached to the result.
    """
    missing = [f.name for f in schema.fields if f.name not in frame.columns]
    if missing:
        raise ValueError(f"columns missing for the target schema: {missing}")
    wanted = {f.name for f in schema.fields}
    typed = [
        checked_cast(F.col(f.name), f.dataType, f.name).alias(f.name, metadata=f.metadata)
        for f in schema.fields
    ]
    rest = [F.col(c) for c in frame.columns if c not in wanted]
    return frame.select(*typed, *rest)
