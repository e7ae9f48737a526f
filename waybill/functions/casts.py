"""Casts that fail instead of losing data, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checked_cast(value: Column, dtype: T.DataType, name: str) -> Column:
    """Cast ``value`` to ``dtype``; a non-NULL value that can't be represented fails the query.

    With ANSI off a plain cast wraps integers and turns bad text into NULL;
    here both raise an error naming the column, so a count above 2,147,483,647
    never becomes a wrong 32-bit number.
    """
    converted = value.try_cast(dtype)
    message = F.concat(
        F.lit(f"value of {name} does not fit {dtype.simpleString()}: "), value.cast("string")
    )
    return F.when(value.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(message)
    )
