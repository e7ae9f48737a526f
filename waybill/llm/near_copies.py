"""Groups of near copies among texts.

Texts are compared by their runs of five words, weighted by how often a text has a run and by how
few texts share it. Consistent weighted sampling draws a few runs from each text such that two
texts draw the same one with a probability equal to their weighted Jaccard similarity. Texts
that agree in a whole band of draws are candidates; their similarity is then computed exactly,
unless all draws together show that it is far too low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.components import connected_components
from waybill.llm.tables import settle
from waybill.llm.words import mix, text_parts, words_of

RUN = 5
#: Texts of similarity 0.8 agree in all draws of a band with probability 0.8**5, so they miss each other in
#: all bands once in 2,800 times. Texts that only share a passage hardly ever agree in one.
BANDS = 20
DRAWS_PER_BAND = 5
#: Share of all texts from which on a run counts as common. Runs of fewer texts all weigh the same.
COMMON = 0.01

#: Texts compared with each other at once, and their bytes; larger groups are compared in blocks.
BLOCK_TEXTS = 500
BLOCK_BYTES = 16_000_000

#: Draws from a gamma distribution of shape 2, to be picked by chance.
_STEPS = np.random.default_rng(0).gamma(2, size=1 << 16).astype(np.float32)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different word runs of each text: row, hash and number of times, by row."""
    hashes, rows = words_of(texts).windows(RUN)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    return rows[starts], hashes[starts], np.diff(starts, append=len(hashes))


def _weights(hashes: np.ndarray, times: np.ndarray, common: dict[str, np.ndarray]) -> np.ndarray:
    weights = np.full(len(hashes), -math.log(COMMON))
    known = common["runs"]
    if len(known) and len(hashes):
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        weights = np.where(known[place] == hashes, common["weights"][place], weights)
    return weights * times


def common_runs(texts: DataFrame) -> dict[str, np.ndarray]:
    """Word runs that a share of at least COMMON of the texts have, with their weights.

    The weight is log(texts / texts with the run). Each task first names the runs that half that share of a
    chunk of its texts has, with their number. What is missed is under half the share of all texts, so every common
    run is among those named for the other half. The texts with these runs are then counted over the whole
    table, so the weights do not depend on how texts lie in partitions. At most 2 / COMMON times
    the mean number of runs of a text are named, which bounds what is held.

    Texts that agree in their smallest hash count as one. These are mostly near copies, and a large
    group of copies would else make its own words common, and its few changed words weigh the more.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_held, held = 0, []
        for batch in batches:
            if batch.num_rows >= 1000 and held:  # a small last batch joins the one before
                yield _common(texts_held, held)
                texts_held, held = 0, []
            texts_held += batch.num_rows
            held += [_runs(part.column("text"))[1] for part in text_parts(batch, "text")]
        if held:
            yield _common(texts_held, held)

    total = texts.count()
    named = texts.select("text").mapInArrow(name, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    named = named.where(F.col("n") >= COMMON / 2 * total)
    known = np.sort(np.array([row["run"] for row in named.collect()], dtype=np.int64).view(np.uint64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text"):
                rows, hashes, _ = _runs(part.column("text"))
                if not len(rows):
                    continue
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = np.flatnonzero(known[place] == hashes)
                pairs = np.unique(np.stack([hashes[found], _smallest(rows, hashes)[found]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(pairs)], ["run", "text"])

    rows = []
    if len(known):
        pairs = texts.select("text").mapInArrow(find, "run long, text long").distinct()
        counts = pairs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= max(2, COMMON * total))
        rows = sorted((r["run"] % (1 << 64), r["n"]) for r in counts.collect())
    return {
        "runs": np.array([run for run, _ in rows], dtype=np.uint64),
        "weights": np.array([math.log((total + 1) / n) for _, n in rows], dtype=np.float64),
    }


def _smallest(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each run the smallest scrambled hash in its text."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return np.repeat(np.minimum.reduceat(mix(hashes), starts), np.diff(starts, append=len(rows)))


def _common(texts: int, held: list[np.ndarray]) -> pa.RecordBatch:
    runs, times = np.unique(np.concatenate(held), return_counts=True)
    often = times >= COMMON / 2 * texts
    return pa.RecordBatch.from_arrays([pa.array(runs[often].view(np.int64)), pa.array(times[often])], ["run", "n"])


def _draws(hashes: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Consistent weighted samples: for each draw, what each text (from ``starts``) drew.

    A run of weight w gets a point t on a grid in log w of random step and offset, and a random
    arrival time that falls with the weight at that point. The earliest run is drawn, with t.
    """
    unit, half = np.float32(2**-16), np.float32(0.5)
    log_weights = log_weights.astype(np.float32)
    rows = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(hashes)))
    for k in range(BANDS * DRAWS_PER_BAND):
        bits = (hashes ^ np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xC2B2AE3D27D4EB4F)
        bits ^= bits >> np.uint64(29)
        parts = bits.view(np.uint16).reshape(-1, 4)
        step, offset = _STEPS[parts[:, 0]], parts[:, 1] * unit
        point = np.floor(log_weights / step + offset)
        wait = (parts[:, 2] + half) * (parts[:, 3] + half)
        arrival = np.log(-np.log(wait * unit * unit)) - step * (point - offset + 1)
        first = np.flatnonzero(arrival == np.minimum.reduceat(arrival, starts)[rows])
        first = first[np.searchsorted(rows[first], np.arange(len(starts)))]
        yield mix(hashes[first] ^ (point[first].astype(np.int64).view(np.uint64) << np.uint64(20)))


def _sign(texts: pa.Array, common: dict[str, np.ndarray]) -> tuple[pa.ListArray, pa.Array]:
    """For each text one number a band, and one byte a draw.

    Texts are alike in a band if they drew the same there. Equal bytes tell how many draws agree.
    """
    rows, hashes, times = _runs(texts)
    present, starts = np.unique(rows, return_index=True)
    bands = np.zeros((len(present), BANDS), dtype=np.uint64)
    marks = np.zeros((len(texts), BANDS * DRAWS_PER_BAND), dtype=np.uint8)
    if len(present):
        weights = np.log(np.maximum(_weights(hashes, times, common), 1e-6))
        for k, drawn in enumerate(_draws(hashes, weights, starts)):
            band = k // DRAWS_PER_BAND
            bands[:, band] = mix(bands[:, band] * np.uint64(31) + drawn + np.uint64(band))
            marks[present, k] = drawn & np.uint64(255)
    sizes = np.zeros(len(texts) + 1, dtype=np.int32)
    sizes[present + 1] = BANDS
    listed = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(bands.ravel().view(np.int64)))
    return listed, pa.array([row.tobytes() for row in marks], pa.binary())


def _weighted_runs(texts: pa.Array, common: dict[str, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its different runs, sorted by hash, and their weights."""
    rows, hashes, times = _runs(texts)
    weights = _weights(hashes, times, common)
    bounds = np.searchsorted(rows, np.arange(1, len(texts)))
    return list(zip(np.split(hashes, bounds), np.split(weights, bounds), strict=True))


def _jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    _, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(left[1][a], right[1][b]).sum())
    total = float(left[1].sum() + right[1].sum()) - shared
    return shared / total if total > 0 else 0.0


def similarity(left: str, right: str, common: dict[str, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' word runs; 0 if neither has a word."""
    return _jaccard(*_weighted_runs(pa.array([left, right], pa.string()), common))


def near_copy_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id``, ``text_key``, ``group_id`` and ``kept``.

    Two texts with a weighted Jaccard similarity of ``least`` or more are linked; groups are the
    texts linked directly or through others. ``group_id`` is the smallest doc_id of the group, and
    the row with it is ``kept``. ``text_key`` is a digest of the text. Equal texts are always in one
    group. Texts without a word, and NULL, are copies of nothing and form groups of their own.
    Texts shorter than five words have one run.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select("doc_id", F.unhex(F.md5(text)).alias("text_key"), text)
    common = common_runs(rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text"):
                columns = [part.column("doc_id"), part.column("text_key"), *_sign(part.column("text"), common)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "bands", "marks"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = settle(rows.mapInArrow(sign, f"doc_id {id_type}, text_key binary, bands array<long>, marks binary"))
    texts = signed.where(F.size("bands") > 0).select("text_key", "bands", "marks").dropDuplicates(["text_key"])
    banded = settle(texts.select("text_key", F.explode("bands").alias("band")))
    sizes = settle(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = settle(banded.join(sizes, "band"))
    # A band is led by its text that shares most bands with others: of copies of one text, most
    # likely the text itself, to which each copy is closer than to other copies.
    central = settle(shared.groupBy("text_key").agg(F.sum("n").alias("shares")))
    leaders = shared.join(central, "text_key").groupBy("band").agg(
        F.max(F.struct("shares", "text_key")).alias("most")
    )
    members = settle(
        shared.drop("n").join(settle(leaders.select("band", F.col("most.text_key").alias("leader"))), "band")
    )
    wanted = texts.select("text_key", "marks").join(members.select("text_key").distinct(), "text_key")
    compared = settle(rows.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["text_key"]))

    # Comparing each text with its leaders settles most groups without comparing all their texts.
    led = settle(members.where("text_key <> leader").select("leader", "text_key").distinct())
    links = settle(_similar(led.select(F.col("leader").alias("a"), F.col("text_key").alias("b")), compared, common, least))
    links = links.union(_links_of_led(led, connected_components(links), compared, common, least))
    groups = connected_components(links)
    joined = signed.join(groups, signed["text_key"] == groups["node"], "left").select(
        "doc_id", "text_key", F.coalesce("component", "text_key").alias("component"), (F.size("bands") > 0).alias("worded")
    )
    joined = settle(joined)
    first = joined.where("worded").groupBy("component").agg(F.min("doc_id").alias("group_id"))
    named = joined.join(settle(first), "component", "left")
    group = F.when(F.col("worded"), F.col("group_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "text_key", group.alias("group_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("group_id"))
    )


def _links_of_led(
    led: DataFrame, groups: DataFrame, texts: DataFrame, common: dict[str, np.ndarray], least: float
) -> DataFrame:
    """Links (a, b) that join texts of the same leader which, so far, are in different groups.

    Of each leader's texts the largest group stays as it is; every other text is compared with all
    texts of other groups. Both sides are cut into blocks, and each pair of blocks is one
    piece of work of bounded size. It returns only links that join groups, so at most one a text.
    """
    placed = led.join(groups, led["text_key"] == groups["node"], "left").select(
        "leader", "text_key", F.coalesce("component", "text_key").alias("component")
    )
    placed = settle(placed.join(texts.select("text_key", F.octet_length("text").cast("long").alias("bytes")), "text_key"))
    sizes = placed.groupBy("leader", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    whole = sizes.groupBy("leader").agg(
        F.max(F.struct("n", "component", "bytes")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("bytes").alias("all_bytes"),
        F.count(F.lit(1)).alias("groups"),
    )

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_BYTES)).cast("int")

    cut = whole.where("groups > 1").select(
        "leader",
        F.col("main.component").alias("main"),
        blocks(F.col("n") - F.col("main.n"), F.col("all_bytes") - F.col("main.bytes")).alias("rest_blocks"),
        blocks(F.col("n"), F.col("all_bytes")).alias("all_blocks"),
    )
    mixed = settle(placed.drop("bytes").join(settle(cut), "leader"))

    def own(count: str) -> Column:
        return F.pmod(F.hash("text_key"), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["leader", "text_key", "component"]
    rest = mixed.where("component <> main").select(
        *columns, F.lit(True).alias("rest"), own("rest_blocks").alias("x"), each("all_blocks").alias("y")
    )
    every = mixed.select(*columns, F.lit(False).alias("rest"), each("rest_blocks").alias("x"), own("all_blocks").alias("y"))

    def link(block: pa.Table) -> pa.Table:
        return _link_block(block, common, least)

    return rest.union(every).join(texts, "text_key").groupBy("leader", "x", "y").applyInArrow(link, "a binary, b binary")


def _link_block(block: pa.Table, common: dict[str, np.ndarray], least: float) -> pa.Table:
    """Links between rows marked ``rest`` and the others that join different components.

    The pairs with most equal draws come first, so that most others are joined by then.
    """
    batch = block.combine_chunks().to_batches()[0]
    keys = batch.column("text_key")
    rest = np.flatnonzero(batch.column("rest").to_numpy(zero_copy_only=False))
    others = np.flatnonzero(~batch.column("rest").to_numpy(zero_copy_only=False))
    group = np.array(batch.column("component").dictionary_encode().indices)
    draws = BANDS * DRAWS_PER_BAND
    marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), dtype=np.uint8).reshape(-1, draws)
    # Four standard deviations below what texts of the least similarity agree in.
    enough = draws * least - 4 * math.sqrt(draws * least * (1 - least))
    found = []
    for i in rest:
        agreed = np.count_nonzero(marks[others] == marks[i], axis=1)
        near = (agreed >= enough) & (group[others] != group[i])
        found.append(np.stack([agreed[near], np.full(near.sum(), i), others[near]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    links = []
    if pairs.shape[1]:
        runs = [r for part in text_parts(batch, "text") for r in _weighted_runs(part.column("text"), common)]
        for i, j in pairs[1:, np.argsort(-pairs[0], kind="stable")].T:
            if group[i] != group[j] and _jaccard(runs[i], runs[j]) >= least:
                group[group == group[j]] = group[i]
                links.append((keys[i].as_py(), keys[j].as_py()))
    return pa.table([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], names=["a", "b"])


def _similar(pairs: DataFrame, texts: DataFrame, common: dict[str, np.ndarray], least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least so similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            near = [
                similarity(left[i].as_py(), right[i].as_py(), common) >= least for i in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    of_a = texts.select(F.col("text_key").alias("a"), F.col("text").alias("left"))
    of_b = texts.select(F.col("text_key").alias("b"), F.col("text").alias("right"))
    return pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary")
