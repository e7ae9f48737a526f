"""A reproducible shuffle of all rows into shards.

Rows are numbered, the numbers are permuted by a keyed Feistel network, and a row's shard and
slot follow from its permuted number alone. Given the row number, anyone can compute where
the row went, and the other way round, without a stored index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.numbering import running_total
from waybill.llm.tables import settle

ROUNDS = 6


def permuted(number: Column, count: int, seed: int = 0) -> Column:
    """A permutation of the numbers 0 to ``count`` - 1, fixed by ``count`` and ``seed``.

    The network works on pairs (a, b) with a * b just above ``count``. A result outside the
    range is permuted again until it falls inside. At most ``a`` numbers are outside, so this
    ends within ``a`` repeats; over 64 of them would be a one in ``a``**64 chance and is an error.
    """
    low = max(1, math.isqrt(max(0, count - 1)) + 1)
    high = max(1, -(-count // low))

    def network(value: Column) -> Column:
        start = F.struct((value % low).alias("l"), F.floor(value / low).cast("long").alias("r"))

        def turn(pair: Column, turn_number: Column) -> Column:
            size = F.when(turn_number % 2 == 0, F.lit(low)).otherwise(F.lit(high))
            noise = F.pmod(F.xxhash64(F.lit(seed), turn_number, pair["r"]), size)
            return F.struct(pair["r"].alias("l"), ((pair["l"] + noise) % size).alias("r"))

        turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(turns, start, turn, lambda pair: pair["r"] * low + pair["l"])

    repeats = F.sequence(F.lit(1), F.lit(max(1, min(low, 64))))
    walked = F.aggregate(repeats, network(number), lambda x, _: F.when(x < count, x).otherwise(network(x)))
    return F.when(walked < count, walked).otherwise(F.raise_error(F.lit("no number in range found")).cast("long"))


def shuffle_into_shards(docs: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, from 0 without gaps in each shard).

    Shards differ by one row at most. ``order`` names columns that tell rows apart; rows equal in
    all of them are interchangeable. The rows' own order and partitions don't matter.
    """
    count = docs.count()
    numbered = running_total(docs, F.lit(1), order, "_number", count=count)
    place = numbered.withColumn("_place", permuted(F.col("_number"), count, seed))
    return place.select(
        *docs.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Where each document goes: ``doc_id``, ``size`` in bytes plus one, CRC-32 of the text, shard, slot.

    A NULL text counts as empty. Only these few bytes per document are moved; a table has as
    many rows here as it has documents, repeated ones included.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(settle(narrow), shards, ["doc_id", "size", "text_crc32"], seed)
