"""Mix sources to target weights by fair scheduling.

Each source's documents are cut into blocks of about equal size. The k-th block of a source
with share w of all weights may start at time k/w and is due at (k+1)/w, rounded outwards to whole
slots; of the blocks that may start, the one due first gets the slot. So after any number of slots
each source is within one block of its share. Sorting all blocks by their deadline would not do:
sources could then run ahead by many blocks. The slots are given out one after the other, which
takes a few numbers for each source and a step for each block, but never the documents.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.numbering import running_total
from waybill.llm.tables import passing_others, settle

#: Slots that are held in memory before they are written.
PART_SLOTS = 1_000_000


def block_order(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """For each slot the number of its source, and how many slots this one had before.

    Ends when every source has had as many slots as it has blocks. Weights count exactly.
    """
    if any(not 0 < w < math.inf for w in weights):
        raise ValueError("weights must be above zero and finite")
    exact = [Fraction(w) for w in weights]
    unit = math.lcm(*[w.denominator for w in exact])
    shares = [int(w * unit) for w in exact]
    total, given, unread = sum(shares), [0] * len(shares), len(shares)
    waiting = [(0, i) for i in range(len(shares))]  # time from which the next block may start
    ready: list[tuple[int, int]] = []  # its deadline
    for now in itertools.count():
        if not unread:
            return
        while waiting and waiting[0][0] <= now:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(given[i] + 1) * total // shares[i]), i))
        _, i = heapq.heappop(ready)
        yield i, given[i]
        given[i] += 1
        unread -= given[i] == blocks[i]
        heapq.heappush(waiting, (given[i] * total // shares[i], i))


def _slots(spark: SparkSession, weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> DataFrame:
    """The mix as a table: ``_source``, ``_block``, ``epoch`` and ``slot``."""
    names = sorted(blocks, key=lambda s: (s is None, s or ""))
    sizes = np.array([blocks[s] for s in names])
    order = block_order([weights.get(s, 0) for s in names], [blocks[s] for s in names])
    parts, start = [], 0
    while len(part := np.array(list(itertools.islice(order, PART_SLOTS)), dtype=np.int64)):
        source, turn = part.T
        table = pa.table(
            {
                "_source": pa.array(names, pa.string()).take(pa.array(source)),
                "_block": turn % sizes[source],
                "epoch": (turn // sizes[source]).astype(np.int32),
                "slot": np.arange(start, start + len(part)),
            }
        )
        parts.append(settle(spark.createDataFrame(table)))
        start += len(part)
    return functools.reduce(DataFrame.union, parts)


@passing_others("doc_id", "source", "size")
def mix_sources(
    docs: DataFrame,
    order: list[str],
    weights: Mapping[str | None, float] | None = None,
    evenness: float = 0.2,
    block_bytes: int = 65_536,
) -> DataFrame:
    """Give each document the slots of a mix in which sources have their target weights.

    ``docs`` has ``source`` and ``size`` (bytes). The result adds ``slot`` (long, the place of the
    document's block in the mix) and ``epoch`` (int). The mix ends when every source has been read
    in full; a source that its weight asks more of starts over, so its documents come again
    with the next ``epoch``. No document is left out. Without ``weights``, a source's weight is
    its size, at least that of a block, to the power 1 - ``evenness``. A source without a given weight is an error. NULL is
    a source of its own. A document belongs to the block in which it begins. ``order`` names
    columns that tell documents apart.
    """
    spark, columns = docs.sparkSession, docs.columns
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    if not sizes:
        return docs.withColumns({"slot": F.lit(0).cast("long"), "epoch": F.lit(0)})
    if weights is None:
        weights = {s: max(n, block_bytes) ** (1 - evenness) for s, n in sizes.items()}
    slots = _slots(spark, weights, {s: max(1, -(-n // block_bytes)) for s, n in sizes.items()})
    begun = running_total(docs, F.col("size"), order, "_begun", ("source",))
    placed = begun.withColumn("_own_block", F.floor(F.col("_begun") / block_bytes).cast("long"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_own_block") == F.col("_block"))
    return placed.join(slots, same).select(*columns, "slot", "epoch")


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The mix of a documents table: ``doc_id``, ``source``, ``size``, ``slot``, ``epoch``, without texts."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    narrow = settle(docs.select("doc_id", "source", size.alias("size")))
    return mix_sources(narrow, ["doc_id", "size"], weights)
