"""Hard negatives: rows of another label that score nearly as well as a positive does.

Scores are inner products of whole-number vectors. Rows are packed into boxes by sort-tile-recursive
order: by label, then in slabs along one coordinate after the other. From a box's least
and greatest coordinates follows the interval that the scores of all its rows lie in. The
packing is done twice: over the whole table, which gives blocks of bounded size, and within a block, which
gives a tree of boxes. An anchor goes only to blocks whose interval can matter to it. There a queue takes the box with the highest possible score first, and leaves out boxes outside the
wanted window of scores, and those strictly below the last one of the best so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.tables import settle
from waybill.llm.vectors import filled_vector, longest_vector, usable_vectors

#: Rows of a block, and anchors that meet a block in one task.
BLOCK_ROWS = 20_000
#: Anchors and boxes that are compared with each other in one task.
ANCHORS_AT_ONCE = 2_000
BOXES_AT_ONCE = 2_000
#: Rows in a box of the lowest level, and boxes in a box above.
LEAF_ROWS = 64
FAN_OUT = 16
#: Components are cut off here, so that scores are exact.
GREATEST = 1 << 20


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _intervals(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point of each box."""
    plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


def _possible(label, same: bool, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which boxes, with labels from ``first`` to ``last``, can hold rows of the label, or of another one."""
    return (first <= label) & (label <= last) if same else (first != label) | (last != label)


class BoxTree:
    """An R-tree over rows: nested boxes, whose first coordinate is the label's number."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        spread = np.argsort(-vectors.var(axis=0), kind="stable")[:3] if len(ids) else []
        order = self._packed(np.arange(len(ids)), [labels, *(vectors[:, axis] for axis in spread)])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        low = high = np.column_stack([self.labels, self.vectors])
        #: From the lowest level up: least and greatest coordinates of each box.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        size = LEAF_ROWS
        while len(low) > 1 or not self.levels:
            starts = np.arange(0, len(low), size)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            size = FAN_OUT

    def _packed(self, rows: np.ndarray, axes: list[np.ndarray]) -> np.ndarray:
        """The rows in an order in which neighbours are close along every axis."""
        if len(rows) <= LEAF_ROWS or not axes:
            return rows
        rows = rows[np.argsort(axes[0][rows], kind="stable")]
        if axes[0].dtype.kind == "i":  # one slab for each label
            cuts = np.flatnonzero(np.diff(axes[0][rows])) + 1
        else:
            slabs = int(np.ceil((len(rows) / LEAF_ROWS) ** (1 / len(axes))))
            step = -(-len(rows) // slabs // LEAF_ROWS) * LEAF_ROWS
            cuts = np.arange(step, len(rows), step)
        return np.concatenate([self._packed(part, axes[1:]) for part in np.split(rows, cuts)])

    def best(
        self, own: int, label: int, vector: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, count: int
    ) -> list[list[tuple[float, int]]]:
        """For each window of scores from ``low`` to ``high``, the ``count`` best rows as (-score, id).

        Rows have the ``label`` or not, as ``same`` says, and another id than ``own``. Ties go by id.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in low]
        floor = np.where(low <= high, low, np.inf)
        top = len(self.levels) - 1
        queue = [(-np.inf, top, 0)]
        while queue and -queue[0][0] >= floor.min():
            _, level, box = heapq.heappop(queue)
            if level == 0:
                rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
                wanted = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
                scores = self.vectors[rows] @ vector
                for k, best in enumerate(found):
                    fits = np.flatnonzero(wanted & (scores >= floor[k]) & (scores <= high[k]))
                    if len(fits):
                        best += zip((-scores[fits]).tolist(), self.ids[rows][fits].tolist())
                        best.sort()
                        del best[count:]
                        if len(best) == count:
                            floor[k] = -best[-1][0]
                continue
            below = slice(box * FAN_OUT, (box + 1) * FAN_OUT)
            least, greatest = (side[below] for side in self.levels[level - 1])
            worst, upper = _intervals(vector[None], least[:, 1:], greatest[:, 1:])
            possible = _possible(label, same, least[:, 0], greatest[:, 0])
            possible &= ((upper[0][:, None] >= floor) & (worst[0][:, None] <= high)).any(axis=1)
            for k in np.flatnonzero(possible).tolist():
                heapq.heappush(queue, (-upper[0, k], level - 1, box * FAN_OUT + k))
        return found


def _packed(rows: DataFrame, part: str, size: int) -> DataFrame:
    """Write the rows with ``part``, a number that about ``size`` neighbouring rows share.

    They are ordered by label, by slabs along the first coordinate and by the second one. The id comes last, so
    rows with the same vector are split like any others.
    """
    parts = max(1, -(-rows.count() // size))
    slabs = int(np.ceil(np.sqrt(parts)))
    cuts = F.percentile_approx(F.get("embedding", F.lit(0)), [k / slabs for k in range(1, slabs)]) if slabs > 1 else F.lit(None)
    borders = rows.agg(cuts).first()[0] or []
    slab = sum(((F.get("embedding", F.lit(0)) > x).cast("int") for x in sorted(set(borders))), F.lit(0))
    order = [F.col("label"), F.col("slab"), F.get("embedding", F.lit(1)), F.col("vec_id")]
    dealt = rows.withColumn("slab", slab).repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("slab")
    return settle(dealt.withColumn(part, F.spark_partition_id().cast("long")))


def _boxes(rows: DataFrame, width: int) -> DataFrame:
    """Boxes around neighbouring rows of each ``block``: least and greatest coordinates and labels, and rows."""

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, labels = batch.column("block").to_numpy(), np.array(batch.column("label").to_pylist(), dtype=str)
            if not len(blocks):
                continue
            vectors = _matrix(batch.column("embedding"), width)
            new = (blocks[1:] != blocks[:-1]) | (labels[1:] != labels[:-1]) | (np.arange(1, len(blocks)) % LEAF_ROWS**2 == 0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            columns = [
                pa.array(blocks[starts]),
                pa.array(labels[starts].tolist(), pa.string()),
                pa.array(np.diff(starts, append=len(blocks))),
                pa.array(list(np.minimum.reduceat(vectors, starts)), pa.list_(pa.float64())),
                pa.array(list(np.maximum.reduceat(vectors, starts)), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "label", "n", "low", "high"])

    return settle(
        rows.select("block", "label", "embedding").mapInArrow(
            surround, "block long, label string, n long, low array<double>, high array<double>"
        )
    )


def _meetings(anchors: DataFrame, boxes: DataFrame, width: int, same: bool, count: int) -> DataFrame:
    """For each anchor (``vec_id``) every ``block`` that can hold one of its best ``count`` rows."""

    def choose(near: pa.Table, around: pa.Table) -> pa.Table:
        blocks, sizes = around.column("block").to_numpy(), around.column("n").to_numpy()
        box_labels = np.array(around.column("label").to_pylist(), dtype=str)
        low, high = _matrix(around.column("low"), width), _matrix(around.column("high"), width)
        vectors, labels = _matrix(near.column("embedding"), width), np.array(near.column("label").to_pylist(), dtype=str)
        ids, found, step = near.column("vec_id").to_numpy(), [], max(1, 2_000_000 // max(1, len(blocks)))
        lows, highs = near.column("low").to_pylist(), near.column("high").to_pylist()
        for start in range(0, len(vectors) if len(blocks) else 0, step):
            part = slice(start, start + step)
            least, greatest = _intervals(vectors[part], low, high)
            fits = (labels[part, None] == box_labels) == same
            used = np.zeros_like(fits)
            for k in range(max(map(len, lows[part]))):
                floor, ceiling = (
                    np.array([side[k] if k < len(side) else none for side in sides[part]])[:, None]
                    for sides, none in ((lows, np.inf), (highs, -np.inf))
                )
                # A box that lies in the window as a whole, with rows enough, sets a limit for all others.
                whole = fits & (sizes > count) & (least >= floor) & (greatest <= ceiling)
                floor = np.maximum(floor, np.where(whole, least, -np.inf).max(axis=1, keepdims=True))
                used |= fits & (greatest >= floor) & (least <= ceiling)
            anchor, box = np.nonzero(used)
            found.append(np.unique(np.stack([ids[part][anchor], blocks[box]]), axis=1))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        return pa.table({"vec_id": pairs[0], "block": pairs[1]})

    chunks = (anchors.agg(F.max("chunk")).first()[0] or 0) + 1
    sets = -(-boxes.count() // BOXES_AT_ONCE) or 1

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    asked = anchors.select("chunk", "vec_id", "label", "embedding", "low", "high", every(sets).alias("set"))
    dealt = boxes.withColumns({"set": F.pmod(F.xxhash64("block"), F.lit(sets)).cast("long"), "chunk": every(chunks)})
    met = asked.groupBy("chunk", "set").cogroup(dealt.groupBy("chunk", "set"))
    return settle(met.applyInArrow(choose, "vec_id long, block long"))


def _best_rows(rows: DataFrame, boxes: DataFrame, anchors: DataFrame, width: int, same: bool, count: int) -> DataFrame:
    """For each anchor (``anchor_id``) and ``window``, from 1, the best rows: ``rank, vec_id, score``.

    The windows of an anchor go from each of its ``low`` scores to the ``high`` one at the same place.
    """

    def look(near: pa.Table, block: pa.Table) -> pa.Table:
        names, labels = np.unique(np.array(block.column("label").to_pylist(), dtype=str), return_inverse=True)
        numbers = {name: k for k, name in enumerate(names.tolist())}
        tree = BoxTree(block.column("vec_id").to_numpy(), labels.astype(np.int64), _matrix(block.column("embedding"), width))
        found = []
        for anchor, vector in zip(near.drop(["embedding"]).to_pylist(), _matrix(near.column("embedding"), width)):
            low, high = np.array(anchor["low"]), np.array(anchor["high"])
            windows = tree.best(anchor["vec_id"], numbers.get(anchor["label"], -1), vector, same, low, high, count)
            found += [(anchor["vec_id"], k, other, -score) for k, best in enumerate(windows, 1) for score, other in best]
        names = ["anchor_id", "window", "vec_id", "score"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, kinds)], names)

    meetings = _meetings(anchors, boxes, width, same, count)
    # A block that very many anchors need is read by several tasks, each for a part of them.
    parts = meetings.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    asked = anchors.join(meetings, "vec_id").join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    offered = rows.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    found = asked.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInArrow(look, "anchor_id long, window long, vec_id long, score double")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, embedding) that ``anchors`` selects.

    A component x counts as floor(scale * x), and a score is the inner product with the anchor. An anchor's
    positives are its best ``positives`` other rows of the same label. For each, the result has the best
    ``negatives`` rows of other labels that score at least ``least_percent`` of the positive's score and no more than it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Ties go to the smaller id.

    Rows without an id, a label or a whole finite vector take no part. Shorter vectors are filled up with zeros.
    Repeated rows each count; an anchor id that is given more than once stands for its least row. Every other
    column is ignored.
    """
    usable = usable_vectors(vectors.withColumn("_anchor", anchors)).where("vec_id IS NOT NULL AND label IS NOT NULL")
    width = max(1, longest_vector(usable))
    whole = F.transform(
        filled_vector(width), lambda x: F.greatest(F.least(F.floor(x * scale).cast("double"), F.lit(float(GREATEST))), F.lit(-float(GREATEST)))
    )
    usable = usable.select("vec_id", F.col("label").cast("string").alias("label"), whole.alias("embedding"), "_anchor")
    rows = _packed(usable.drop("_anchor"), "block", BLOCK_ROWS)
    boxes = _boxes(rows, width)
    own = usable.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    asked = _packed(own.select("vec_id", "row.*"), "chunk", ANCHORS_AT_ONCE)

    anything = asked.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    found = settle(_best_rows(rows, boxes, anything, width, True, positives))
    score = F.col("score").cast("long")
    # The least whole score of the window; a negative positive score leaves none.
    least = F.when(score >= 0, F.floor((score * least_percent + 99) / 100)).otherwise(score + 1)
    window = F.struct("rank", least.cast("double").alias("low"), F.col("score").alias("high"))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(window)).alias("windows"))
    narrowed = asked.join(windows, "vec_id").select(*asked.columns, "windows.low", "windows.high")
    hard = _best_rows(rows, boxes, narrowed, width, False, negatives)
    positive = found.select(
        "anchor_id", F.col("rank").cast("long").alias("window"), F.col("vec_id").alias("positive_id"), score.alias("positive_score")
    )
    return hard.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", score.alias("negative_score")
    )
