"""Clean up place names: which spellings mean the same place, typing errors included."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.schemas import DESTINATION, ORIGIN
from waybill.sources.intermediate import stored

#: Characters that a name needs for its typing errors to be told from other names.
LEAST_LENGTH = 5
#: How many times as often as an error the right name is used, at least.
LEAST_RATIO = 10


@F.pandas_udf(T.StringType())
def plain_name(spelling: pd.Series) -> pd.Series:
    """The spelling composed (NFC), in lower case, with single spaces between words and none around."""
    return spelling.map(lambda text: " ".join(unicodedata.normalize("NFC", text).lower().split()))


def _traces(name: Column, digits: Column) -> Column:
    """Keys that two names share exactly if one edit turns one into the other, each with a role.

    A name of role ``long`` becomes that of role ``short`` with the same key by losing a character; names of
    role ``other`` with the same key differ in one character. Names with different ``digits`` share none.
    """

    def trace(role: str, *parts: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.xxhash64(digits, *parts).alias("key"))

    def left(place: Column) -> Column:
        return F.substring(name, F.lit(1), place - 1)

    def right(place: Column) -> Column:
        return F.substring(name, place + 1, F.length(name))

    places = F.sequence(F.lit(1), F.length(name))
    return F.concat(
        F.array(trace("short", name)),
        F.transform(places, lambda i: trace("long", F.concat(left(i), right(i)))),
        F.transform(places, lambda i: trace("other", i, left(i), right(i))),
    )


def corrections(names: DataFrame) -> DataFrame:
    """For each misspelled name the much more frequent one (``right``) that it is one edit away from, by ``number``.

    ``names`` has the ``number``, ``uses`` and ``digits`` of each name; the most used one has the smallest number. Names
    are never compared in pairs: each key of a name only needs the first name with that key, and only names
    used often enough can be that.
    """
    # Few names make many keys, so they are spread over all cores first.
    spread = names.repartition(names.sparkSession.sparkContext.defaultParallelism)
    traced = spread.where(F.length("name") >= LEAST_LENGTH).select(
        "number", "uses", F.explode(_traces(F.col("name"), F.col("digits"))).alias("trace")
    )
    traced = traced.select("number", "uses", "trace.*")
    best = traced.where(F.col("uses") >= LEAST_RATIO).groupBy("key", "role").agg(F.min("number").alias("right"))
    opposite = F.when(F.col("role") == "short", "long").when(F.col("role") == "long", "short").otherwise("other")
    found = traced.join(best.select("key", opposite.alias("role"), "right"), ["key", "role"])
    found = found.where(F.col("right") < F.col("number")).select("number", "right").distinct()
    rights = names.select(F.col("number").alias("right"), F.col("name").alias("right_name"), F.col("uses").alias("right_uses"))
    found = found.join(names, "number").join(rights, "right").where(F.col("right_uses") >= LEAST_RATIO * F.col("uses"))
    return found.where(F.levenshtein("name", "right_name", 1) == 1).groupBy("number").agg(F.min("right").alias("right"))


def unified_places(trips: DataFrame) -> DataFrame:
    """Every spelling of a place in ``trips`` with its ``uses`` and the ``place`` it means.

    Spellings that differ in case, white space or composed accents share a name. A name one typing error
    away from another of at least ten times its uses is corrected to the most used such name, and that one
    in turn. ``place`` is the most used spelling of the final name; ties go to the first by code points.
    Trips are first reduced to their different spellings; only these go through Python.
    """
    spelled = trips.select(F.explode(F.array(ORIGIN, DESTINATION)).alias("spelling")).where("spelling IS NOT NULL")
    spellings = stored(spelled.groupBy("spelling").agg(F.count(F.lit(1)).alias("uses")).withColumn("name", plain_name("spelling")))
    most_used = F.min(F.struct((-F.col("uses")).alias("rank"), "spelling"))
    names = spellings.groupBy("name").agg(F.sum("uses").alias("uses"), most_used.getField("spelling").alias("place"))
    names = names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")).orderBy(F.desc("uses"), "name")
    names = stored(names.withColumn("number", F.monotonically_increasing_id()))

    step = stored(corrections(names))
    final = step.select("number", F.col("right").alias("final"))
    # Uses grow at least tenfold with every correction, so there are only a few in a row.
    most = names.agg(F.max("uses")).first()[0] or 1
    for _ in range(len(str(most)) - 2):
        final = final.join(step.select(F.col("number").alias("final"), "right"), "final", "left").select(
            "number", F.coalesce("right", "final").alias("final")
        )
    final = names.join(final, "number", "left").select("name", F.coalesce("final", "number").alias("number"))
    places = final.join(names.select("number", "place"), "number").select("name", "place")
    return spellings.join(places, "name").select("spelling", "uses", "place")
