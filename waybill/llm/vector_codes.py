"""Compress vectors to a few bytes each, by the nearest entries of small codebooks.

A vector's components become integers, and the vector is cut into equal parts. Every part
position has its own codebook, and the numbers of the nearest entries are the vector's code. All sums
and distances are whole numbers, so any partitioning gives the same codebooks and codes.

The nearest entry is found by slicing: for each coordinate the codebook lies in ascending order, and
every place in that order has a bit mask of the entries before it. The entries within a radius of a
point along one coordinate are then the difference of two masks, and the masks of all
coordinates joined by AND leave the entries in the box around the point. A box whose radius is no
less than the best distance in it holds the nearest entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.llm.tables import passing_others
from waybill.llm.vectors import filled_vector, longest_vector, usable_vectors

#: Components are cut off here, so that all distances fit 64 bits.
GREATEST = 1 << 24
#: Points looked up together.
POINTS_AT_ONCE = 4_096


@dataclass(frozen=True)
class Slices:
    """One codebook, ready for searches by coordinate."""

    entries: np.ndarray  # (number, width), whole numbers
    values: np.ndarray  # (width, number): each coordinate in ascending order
    masks: np.ndarray  # (width, number + 1, words): bits of the entries before each place
    radius: int  # within which most entries have another one along every coordinate

    @classmethod
    def of(cls, entries: np.ndarray) -> Slices:
        number, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        bits = np.zeros((width, number + 1, -(-number // 64)), dtype=np.uint64)
        places = np.arange(width)[:, None], np.arange(1, number + 1)[None, :], order // 64
        bits[places] = np.uint64(1) << (order % 64).astype(np.uint64)
        apart = np.stack([np.sort(np.abs(entries - e).max(axis=1))[min(1, number - 1)] for e in entries])
        values = np.take_along_axis(entries.T, order, axis=1)
        return cls(entries, values, np.bitwise_or.accumulate(bits, axis=1), int(np.median(apart)) + 1)

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries are at most ``radius`` from each point along every coordinate."""
        found = np.full((len(points), self.masks.shape[2]), ~np.uint64(0))
        for values, masks, x in zip(self.values, self.masks, points.T):
            low, high = np.searchsorted(values, x - radius), np.searchsorted(values, x + radius, side="right")
            found &= masks[high] ^ masks[low]
        flags = np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return flags[:, : len(self.entries)].astype(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, of equal ones the first, and the squared distance."""
        index, distance = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
        for start in range(0, len(points), POINTS_AT_ONCE):
            left = np.arange(start, min(start + POINTS_AT_ONCE, len(points)))
            radius = np.full(len(left), self.radius)
            while len(left):
                box = self.within(points[left], radius)
                found, best = self._closest(points[left], box)
                index[left], distance[left] = found, best
                some = box.any(axis=1)
                open_ = ~some | (best > radius * radius)
                # The next box reaches as far as the best entry so far, or twice as far as the empty one.
                reach = np.where(some, np.sqrt(best).astype(np.int64) + 1, 2 * radius)
                left, radius = left[open_], reach[open_]
        return index, distance

    def _closest(self, points: np.ndarray, box: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        used = np.flatnonzero(box.any(axis=0))
        if not len(used):
            return np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
        entries = self.entries[used]
        top = max(np.abs(points).max(), np.abs(entries).max())
        # Up to 2**53 floating point is exact, and much faster.
        kind = np.float64 if 4 * points.shape[1] * int(top) ** 2 < 1 << 53 else np.int64
        points, entries = points.astype(kind), entries.astype(kind)
        squares = (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)
        squares = np.where(box[:, used], squares, np.iinfo(np.int64).max)
        place = squares.argmin(axis=1)
        best = squares[np.arange(len(points)), place]
        return used[place], np.where(box.any(axis=1), best, 0).astype(np.int64)


def _points(column: pa.Array, parts: int, size: int, scale: int) -> np.ndarray:
    """Whole numbers by part, row and place in the part."""
    whole = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    whole = np.clip(whole, -GREATEST, GREATEST).astype(np.int64)
    return whole.reshape(len(column), parts, size).transpose(1, 0, 2)


def train_codebooks(
    vectors: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4
) -> np.ndarray:
    """Codebooks for the ``embedding`` of ``vectors``: an array by part, entry and place in the part.

    A component x counts as floor(scale * x). The entries start as the parts of the first
    usable vectors by ``vec_id`` (fewer, if there are fewer). In each round all parts go to their
    nearest entry, which then becomes the mean of its parts, rounded down; one without any stays.
    Vectors that are NULL or hold NULL or non-finite components are left out. Shorter vectors are filled up
    with zeros. Only sums for each entry leave the tasks.
    """
    usable = usable_vectors(vectors)
    size = max(1, -(-longest_vector(usable) // parts))
    usable = usable.select("vec_id", filled_vector(parts * size))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    rows = [r.embedding for r in first.collect()]
    books = _points(pa.array(rows, pa.list_(pa.float64())), parts, size, scale).copy()
    for _ in range(rounds if rows else 0):
        searched = [Slices.of(book) for book in books]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
            for batch in batches:
                for k, points in enumerate(_points(batch.column(0), parts, size, scale)):
                    index, _ = searched[k].nearest(points)
                    np.add.at(sums[k], index, points)
                    counts[k] += np.bincount(index, minlength=counts.shape[1])
            part, entry = np.nonzero(counts)
            columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

        partial = usable.select("embedding").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
        totals = [F.sum(F.col("sums")[i]) for i in range(size)]
        for row in partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect():
            books[row.part, row.entry] = np.array(row.sums) // row.n
    return books


@passing_others("vec_id", "embedding")
def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """Replace ``embedding`` by ``codes``, an entry number for each part, and ``error``.

    The error is the squared distance to the entries, summed over the parts. Rows whose vector is
    NULL or holds NULL or non-finite components are left out. Vectors shorter than the codebooks' are filled
    up with zeros, and longer ones cut. Repeated rows each get their code.
    """
    parts, number, size = codebooks.shape
    if not number:
        codes = F.array().cast("array<int>").alias("codes")
        return vectors.where("false").select("*", codes, F.lit(0).cast("long").alias("error")).drop("embedding")
    usable = usable_vectors(vectors)
    kept = [c for c in usable.columns if c not in ("embedding", "codes", "error")]
    schema = T.StructType(
        [usable.schema[c] for c in kept]
        + [T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]
    )
    searched = [Slices.of(book) for book in codebooks]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch.column("embedding"), parts, size, scale)
            found = [s.nearest(p) for s, p in zip(searched, points)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
            offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
            columns = [batch.column(c) for c in kept] + [
                pa.ListArray.from_arrays(offsets, codes.ravel()),
                pa.array(sum(distance for _, distance in found)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return usable.select(*kept, filled_vector(parts * size)).mapInArrow(encode, schema)
