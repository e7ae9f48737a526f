"""What vectors with odd values count as."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` and all its components are given and finite."""
    given = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(given, F.lit(False)))


def longest_vector(vectors: DataFrame) -> int:
    """The greatest number of components; 0 for an empty table."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def filled_vector(width: int) -> Column:
    """The ``embedding`` as doubles, with zeros after it, or cut, to have ``width`` components."""
    vector = F.col("embedding").cast("array<double>")
    return F.slice(F.concat(vector, F.array_repeat(F.lit(0.0), width)), 1, width).alias("embedding")
