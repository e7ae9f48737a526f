"""All pairs of vectors above a cosine similarity, found through cover trees.

On the unit sphere a cosine of c is a distance of sqrt(2 - 2c), for which the triangle
inequality holds. A few vectors serve as pivots, and each vector lies in the cell of its nearest one; cells are split
into blocks of bounded size. A vector goes to the blocks of another cell only if one there can be close enough. Each block gets a cover tree:
nested levels of centres with halving radii, where each centre stands for all vectors
below it. Two trees are then walked down together. A pair of nodes too far apart for any link is
dropped with all below it, and a pair so close that everything below is linked is counted as a
whole; only what is left goes down a level. Every pair of blocks is one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.components import connected_components
from waybill.llm.tables import settle

#: Different vectors in a block.
BLOCK_ROWS = 6_000
#: Most pivots; beyond that only blocks become more.
PIVOTS = 256
#: Radii of the levels, from the top.
RADII = (0.5, 0.25, 0.125, 0.0625)
#: Node or vector pairs looked at together.
PAIRS_AT_ONCE = 2_000_000
#: Slack that keeps rounding from dropping or accepting a pair too early.
SLACK = 1e-6


@dataclass
class Level:
    """Nodes of one level; the children of node i are ``order[starts[i]:starts[i + 1]]`` below."""

    centres: np.ndarray  # number of each node's central vector
    reach: np.ndarray  # greatest distance from there to a vector below
    order: np.ndarray
    starts: np.ndarray


def _cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the number of a centre within ``radius``; centres stand for themselves."""
    owner = np.full(len(vectors), -1)
    centres = np.zeros(0, dtype=np.int64)
    least = 1 - radius * radius / 2
    for start in range(0, len(vectors), 512):
        part = np.arange(start, min(start + 512, len(vectors)))
        if len(centres):
            cosines = vectors[part] @ vectors[centres].T
            best = cosines.argmax(axis=1)
            near = cosines[np.arange(len(part)), best] >= least
            owner[part[near]] = centres[best[near]]
            part = part[~near]
        among = vectors[part] @ vectors[part].T >= least
        open_, new = np.ones(len(part), dtype=bool), []
        for i in range(len(part)):
            if open_[i]:
                taken = among[i] & open_
                taken[i] = True
                owner[part[taken]] = part[i]
                open_ &= ~taken
                new.append(part[i])
        centres = np.concatenate([centres, np.array(new, dtype=np.int64)])
    return owner


def cover_tree(vectors: np.ndarray) -> list[Level]:
    """The levels from the top down; the last one has a node for every vector."""
    count = len(vectors)
    levels = [Level(np.arange(count), np.zeros(count), np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    root = np.arange(count)  # of each vector, its node on the level built last
    for radius in reversed(RADII):
        below = levels[0].centres
        owner = _cover(vectors[below], radius)
        centres, parent = np.unique(owner, return_inverse=True)
        order = np.argsort(parent, kind="stable")
        starts = np.searchsorted(parent[order], np.arange(len(centres) + 1))
        root = parent[root]
        gaps = np.linalg.norm(vectors - vectors[below[centres]][root], axis=1)
        reach = np.zeros(len(centres))
        np.maximum.at(reach, root, gaps)
        levels.insert(0, Level(below[centres], reach, order, starts))
    return levels


def _below(level: Level, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child of each node and the number of its children."""
    return level.starts[nodes], level.starts[nodes + 1] - level.starts[nodes]


def _members(levels: list[Level], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All vectors ordered by their node on a level, and where each node's begin."""
    node = np.arange(len(levels[-1].centres))
    for level in reversed(levels[depth:-1]):
        parent = np.empty(len(level.order), dtype=np.int64)
        parent[level.order] = np.repeat(np.arange(len(level.centres)), np.diff(level.starts))
        node = parent[node]
    order = np.argsort(node, kind="stable")
    return order, np.searchsorted(node[order], np.arange(len(levels[depth].centres) + 1))


class Links:
    """Link counts of two blocks' vectors, and groups of those linked so far."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self.copies = (left, right)
        self.counts = (np.zeros(len(left), dtype=np.int64), np.zeros(len(right), dtype=np.int64))
        self.group = np.arange(len(left) + len(right))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put vectors a and b (numbered over both blocks) into one group, pair by pair."""
        while True:
            low = np.minimum(self.group[a], self.group[b])
            if np.array_equal(low, self.group[a]) and np.array_equal(low, self.group[b]):
                return
            for side in (a, b):
                np.minimum.at(self.group, self.group[side], low)
                np.minimum.at(self.group, side, low)
            while not np.array_equal(up := self.group[self.group], self.group):
                self.group = up


def _accept(links: Links, i: np.ndarray, j: np.ndarray, sides: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Link everything below nodes i with everything below nodes j."""
    offset = len(links.counts[0])
    for side, own, other in ((0, i, j), (1, j, i)):
        order, starts = sides[side]
        _, opposite = sides[1 - side]
        weights = np.concatenate([[0], np.cumsum(links.copies[1 - side][sides[1 - side][0]])])
        gained = np.zeros(len(starts) - 1, dtype=np.int64)
        np.add.at(gained, own, weights[opposite[other + 1]] - weights[opposite[other]])
        links.counts[side][order] += np.repeat(gained, np.diff(starts))
    (left, a), (right, b) = sides
    links.join(left[a[i]], right[b[j]] + offset)
    for (order, starts), nodes, base in ((sides[0], i, 0), (sides[1], j, offset)):
        nodes = np.unique(nodes)
        sizes = np.diff(starts)[nodes]
        first = np.repeat(starts[nodes], sizes)
        each = first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        links.join(order[first] + base, order[each] + base)


def walk(left: np.ndarray, right: np.ndarray, copies: tuple[np.ndarray, np.ndarray], least: float) -> Links:
    """Find all links between two blocks of unit vectors; a vector's copies count each."""
    trees = (cover_tree(left), cover_tree(left if right is left else right))
    links, limit = Links(*copies), math.sqrt(2 - 2 * least)
    tops = [t[0] for t in trees]
    members = [[_members(t, depth) for t in trees] for depth in range(len(RADII) + 1)]
    step = max(1, PAIRS_AT_ONCE // max(1, len(tops[1].centres)))
    for start in range(0, len(tops[0].centres), step):
        own = np.arange(start, min(start + step, len(tops[0].centres)))
        cosines = left[tops[0].centres[own]] @ right[tops[1].centres].T
        # 2 - 2 cos is the squared distance, so this drops what no reach can bring together.
        bound = limit + tops[0].reach[own].max() + tops[1].reach + SLACK
        a, b = np.nonzero(cosines >= 1 - bound * bound / 2)
        _descend(links, own[a], b, 0, trees, (left, right), members, least)
    return links


def _descend(links, i, j, depth, trees, vectors, members, least) -> None:
    """Decide the node pairs (i, j) of one level, and go down with those left open."""
    limit, levels = math.sqrt(2 - 2 * least), (trees[0][depth], trees[1][depth])
    for start in range(0, len(i), PAIRS_AT_ONCE // 16):
        a, b = i[start : start + PAIRS_AT_ONCE // 16], j[start : start + PAIRS_AT_ONCE // 16]
        x, y = vectors[0][levels[0].centres[a]], vectors[1][levels[1].centres[b]]
        cosines = np.einsum("ij,ij->i", x, y)
        if depth == len(RADII):
            linked = cosines >= least
            if linked.any():
                _accept(links, a[linked], b[linked], members[depth])
            continue
        gaps, reach = np.linalg.norm(x - y, axis=1), levels[0].reach[a] + levels[1].reach[b]
        whole = gaps + reach <= limit - SLACK
        if whole.any():
            _accept(links, a[whole], b[whole], members[depth])
        open_ = ~whole & (gaps <= limit + reach + SLACK)
        a, b = a[open_], b[open_]
        (first_a, size_a), (first_b, size_b) = _below(levels[0], a), _below(levels[1], b)
        sizes = size_a * size_b
        bounds = np.cumsum(sizes)
        # Parts of bounded size; one pair of nodes has at most a block's rows squared below it.
        begin = 0
        while begin < len(a):
            done = bounds[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(bounds, done + PAIRS_AT_ONCE, side="right")))
            part = slice(begin, end)
            which = np.repeat(np.arange(begin, end), sizes[part])
            place = np.arange(len(which)) - np.repeat(bounds[part] - sizes[part] - done, sizes[part])
            child_a = levels[0].order[first_a[which] + place // size_b[which]]
            child_b = levels[1].order[first_b[which] + place % size_b[which]]
            _descend(links, child_a, child_b, depth + 1, trees, vectors, members, least)
            begin = end


def _unit(values) -> np.ndarray | None:
    """The vector at length one, or None if it has no direction."""
    if values is None or not len(values):
        return None
    vector = np.array([np.nan if x is None else x for x in values], dtype=np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest
    return vector / np.linalg.norm(vector)


def _cells(vectors: DataFrame, least: float) -> DataFrame:
    """Add ``cell``, the number of each vector's nearest pivot, and ``near``, the cells that can hold links of it.

    Vectors of cells i and j lie on different sides of the plane halfway between the pivots, so a vector further from
    that plane than a link is long has none on the other side. Pivots are a fixed choice by hash. Vectors
    of another length than theirs only link among themselves and share the first cell.
    """
    count = min(PIVOTS, -(-vectors.count() // BLOCK_ROWS))
    chosen = [np.frombuffer(r.unit, dtype=np.float64) for r in vectors.orderBy(F.xxhash64("key"), "key").limit(count).collect()]
    pivots = np.array([p for p in chosen if len(p) == len(chosen[0])]).reshape(-1, len(chosen[0]) if chosen else 1)
    between = np.linalg.norm(pivots[:, None, :] - pivots[None], axis=2) if len(pivots) else np.zeros((0, 0))
    reach = math.sqrt(2 - 2 * least) * between + SLACK

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells, near = np.zeros(len(batch), dtype=np.int64), [[0]] * len(batch)
            fits = np.flatnonzero(batch["unit"].str.len() == 8 * pivots.shape[1])
            if len(fits):
                units = np.frombuffer(b"".join(batch["unit"].iloc[fits]), dtype=np.float64).reshape(len(fits), -1)
                cosines = units @ pivots.T
                own = cosines.argmax(axis=1)
                cells[fits] = own
                possible = cosines.max(axis=1)[:, None] - cosines <= reach[own]
                for row, flags in zip(fits, possible):
                    near[row] = np.flatnonzero(flags).tolist()
            yield batch.assign(cell=cells, near=near)

    schema = "key binary, copies long, unit binary, cell long, near array<long>"
    return settle(vectors.select("key", "copies", "unit").mapInPandas(place, schema))


def _dealt(vectors: DataFrame, least: float) -> DataFrame:
    """The vectors with their ``block``, once for each pair (``low``, ``high``) of blocks to be compared."""
    placed = _cells(vectors, least)
    sizes = dict(placed.groupBy("cell").count().collect())
    parts = [-(-sizes.get(cell, 0) // BLOCK_ROWS) for cell in range(max(sizes, default=0) + 1)]
    first = np.cumsum([0, *parts]).tolist()
    firsts, counts = F.array(*map(F.lit, first)), F.array(*map(F.lit, parts))
    cell = F.col("cell").cast("int")
    block = F.get(firsts, cell) + F.pmod(F.xxhash64("key"), F.get(counts, cell)).cast("int")
    # An empty cell has no blocks, and a sequence can't be empty.
    blocks = F.transform(
        F.filter("near", lambda c: F.get(counts, c.cast("int")) > 0),
        lambda c: F.sequence(F.get(firsts, c.cast("int")), F.get(firsts, c.cast("int") + 1) - 1),
    )
    spread = placed.withColumn("block", block).select("key", "copies", "unit", "block", F.explode(F.flatten(blocks)).alias("other"))
    return spread.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def close_vectors(table: DataFrame, least: float = 0.95) -> DataFrame:
    """For each row of ``table`` (vec_id, embedding) its links to vectors of cosine >= ``least``.

    Returns ``vec_id``, ``n_links`` (long), ``component_id`` (smallest vec_id reachable by links) and
    ``kept`` (whether that is the row's own). Cosines are in double precision. Vectors that are
    NULL, empty, zero or have a NULL or non-finite component link with nothing, and so do vectors
    of different lengths. Rows with the same components are one vector with copies, all linked.
    """
    id_type = table.schema["vec_id"].dataType.simpleString()

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [_unit(x) for x in batch["embedding"]]
            keys = [None if u is None else hashlib.md5(u.tobytes()).digest() for u in units]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "key": keys, "unit": [None if u is None else u.tobytes() for u in units]})

    rows = settle(table.select("vec_id", "embedding").mapInPandas(prepare, f"vec_id {id_type}, key binary, unit binary"))
    vectors = rows.where("key IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    vectors = settle(vectors)
    dealt = _dealt(vectors, least)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in group.groupby(group["unit"].str.len()):
            low, high = same["block"] == same["low"], same["block"] == same["high"]
            sides = [same[low], same[high]]
            if not len(sides[0]) or not len(sides[1]):
                continue
            units = [np.frombuffer(b"".join(s["unit"]), dtype=np.float64).reshape(len(s), -1) for s in sides]
            itself = bool((same["low"] == same["high"]).iloc[0])
            if itself:
                units[1] = units[0]
            links = walk(units[0], units[1], tuple(s["copies"].to_numpy() for s in sides), least)
            keys = np.array([*sides[0]["key"], *sides[1]["key"]], dtype=object)
            counts = np.concatenate([links.counts[0], links.counts[1] * (not itself)])
            some = (counts > 0) | (links.group != np.arange(len(keys)))
            found.append(pd.DataFrame({"key": keys[some], "links": counts[some], "first": keys[links.group][some]}))
        return pd.concat(found) if found else pd.DataFrame({"key": [], "links": [], "first": []})

    found = settle(dealt.groupBy("low", "high").applyInPandas(compare, "key binary, links long, first binary"))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("first").alias("b")))
    joined = rows.drop("unit").join(counts, "key", "left").join(groups, rows["key"] == groups["node"], "left")
    # A vector also finds itself.
    joined = settle(
        joined.select("vec_id", (F.coalesce("links", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "key").alias("group"))
    )
    first = joined.where("group IS NOT NULL").groupBy("group").agg(F.min("vec_id").alias("first"))
    named = joined.join(settle(first), "group", "left")
    return named.select("vec_id", "n_links", F.coalesce("first", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
