"""Find toxic passages by the words that set toxic texts apart.

Training compares how many toxic and other texts have a word, or a word with that beginning.
Each count is taken as a rate within its label, so the mix of labels does not matter. The log
ratio of the rates is shrunk by a Dirichlet prior in proportion to the word's overall use, and
only words whose ratio is far above zero for its standard error count. A text is then a
series of scores: a telling word's ratio, and a small loss for any other word. Its passages
are the segments that no longer or shorter segment beats, found in one pass. A passage's
score becomes an expected number of such passages in harmless text of the same length, as
extreme-value theory has it, and the best passage decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.llm.tables import settle
from waybill.llm.words import LETTERS, Words, text_parts, words_of

#: Lengths of word beginnings, in bytes, that are tried beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Texts of each label that training reads at most.
TRAINING_TEXTS = 10_000
#: Standard errors by which a word's log ratio must lie above zero.
LEAST_Z = 1.9
#: Least log ratio of a telling word's rates; longer texts alone make common words differ by less.
LEAST_RATIO = 4.0

#: Least share of the toxic texts with a word in which its neighbours are different ones.
LEAST_SETTINGS = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Telling words by hash, and what makes scores comparable between texts."""

    hashes: np.ndarray  # sorted
    ratios: np.ndarray
    loss: float  # of a word that tells nothing
    rate: float  # expected passages per harmless word, at score zero
    decay: float  # by which this falls with the score, as an exponent
    odds: float  # of harmless against toxic texts
    silent: float  # probability that a text without any telling word is toxic


def _features(words: Words) -> list[np.ndarray]:
    return [words.hashes, *[words.beginnings(n) for n in BEGINNINGS]]


def _word_ratios(words: Words, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that tell something, and their log ratios."""
    best = np.zeros(len(words.hashes))
    if len(model.hashes) and len(best):
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[model.hashes >> np.uint64(48)] = True
        for feature in _features(words):
            found = np.flatnonzero(maybe[feature >> np.uint64(48)])
            place = np.minimum(np.searchsorted(model.hashes, feature[found]), len(model.hashes) - 1)
            exact = model.hashes[place] == feature[found]
            np.maximum.at(best, found[exact], model.ratios[place[exact]])
    telling = np.flatnonzero(best)
    return telling, best[telling]


def passages(places: list[int], gains: list[float], loss: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score), given the words with a gain.

    Every other word costs ``loss``. Segments are kept as candidates with the total before and
    after them; a new one joins back to the last candidate that began lower, if it ended lower.
    Each candidate knows the last one that began lower than itself, so those between are never
    looked at again and the time is linear in the places.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, gain in zip(places, gains, strict=True):
        total -= loss * (place - last - 1)
        first, before, total, last = place, total, total + gain, place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, before, total, k))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _text_passages(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, dict[int, list]]:
    """Number of words of each text, and the passages of those that have any."""
    words = words_of(texts, LETTERS, lower=True)
    telling, ratios = _word_ratios(words, model)
    first = words.first
    rows = words.row[telling]
    borders = np.flatnonzero(np.diff(rows, prepend=-1, append=-2))
    found = {}
    for a, b in zip(borders[:-1], borders[1:], strict=True):
        row = int(rows[a])
        found[row] = passages((telling[a:b] - first[row]).tolist(), ratios[a:b].tolist(), model.loss)
    return np.diff(first), found


def _expected(words: int, score: float, model: ToxicityModel) -> float:
    """Passages of at least this score in a harmless text of so many words."""
    return model.rate * words * math.exp(-model.decay * score)


def _text_score(words: int, found: list, model: ToxicityModel) -> float:
    if not found:
        return model.silent
    best = max(score for _, _, score in found)
    expected = _expected(words, best, model)
    return max(model.silent, 1 / (1 + expected * model.odds))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and word or beginning, how many toxic and other texts have it."""
    for batch in batches:
        for part in text_parts(batch, "text"):
            words = words_of(part.column("text"), LETTERS, lower=True)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            rows = np.concatenate([words.row] * (1 + len(BEGINNINGS)))
            hashes = np.concatenate(_features(words))
            order = np.lexsort((rows, hashes))
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            known, place = np.unique(hashes[new], return_inverse=True)
            of_toxic = toxic[rows[new]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(known.view(np.int64)),
                    pa.array(np.bincount(place[of_toxic], minlength=len(known))),
                    pa.array(np.bincount(place[~of_toxic], minlength=len(known))),
                ],
                ["word", "toxic", "other"],
            )


def train_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 0) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) on ``docs`` (doc_id, text).

    At most TRAINING_TEXTS texts of each label are read, chosen by a hash of doc_id; this bounds
    the model. How common toxic texts are is counted over all labelled ones. Other labels and
    NULL are ignored. Without toxic texts, nothing is toxic.
    """
    by_chance = F.xxhash64("doc_id", F.lit(seed))
    chosen = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(by_chance).limit(TRAINING_TEXTS)
        for label in (0, 1)
    ]
    # At most 2 * TRAINING_TEXTS ids and labels are sent to all executors.
    sample = settle(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            F.broadcast(chosen[0].union(chosen[1])), "doc_id"
        )
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    nothing = np.zeros(0)
    if not toxic or not other:
        return ToxicityModel(nothing.astype(np.uint64), nothing, 0.0, 0.0, 1.0, 1.0, float(not other and toxic > 0))

    labelled = docs.select("doc_id").join(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id")
    among_all = labelled.agg(F.count_if(F.col("toxic") == 0).alias("other"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    odds = among_all["other"] / among_all["toxic"]

    counts = sample.select("text", "toxic").mapInArrow(_count_features, "word long, toxic long, other long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    rates = [F.col("t") / toxic, F.col("o") / other]
    # The prior is a hundredth of both rates together, the same for either label.
    prior = (rates[0] + rates[1]) / 100
    ratio = F.log(rates[0] + prior) - F.log(rates[1] + prior)
    error = F.sqrt(1 / (F.col("t") + prior * toxic) + 1 / (F.col("o") + prior * other))
    telling = (
        counts.where("t >= 5")
        .where((ratio > LEAST_Z * error) & (rates[0] > math.exp(LEAST_RATIO) * rates[1]))
        .select("word", "t", ratio.alias("ratio"))
    )
    rows = telling.collect()
    settings = _settings(sample.where("toxic = 1"), [r["word"] for r in rows])
    rows = sorted(
        (r["word"] % (1 << 64), r["ratio"])
        for r in rows
        if settings.get(r["word"], 0) >= max(5, LEAST_SETTINGS * r["t"])
    )
    hashes = np.array([w for w, _ in rows], dtype=np.uint64)
    ratios = np.array([x for _, x in rows], dtype=np.float64)
    return _calibrated(sample, ToxicityModel(hashes, ratios, 0.05, 1.0, 1.0, odds, 0.0))


def _settings(toxic: DataFrame, telling: list[int]) -> dict[int, int]:
    """For each word the different pairs of neighbours it has in toxic texts.

    Copies of one toxic text share all their words; only words that tell in settings of many
    kinds are toxic themselves.
    """
    wanted = np.sort(np.array(telling, dtype=np.int64).view(np.uint64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text"):
                words = words_of(part.column("text"), LETTERS, lower=True)
                padded = np.concatenate([[0], words.hashes, [0]]).astype(np.uint64)
                around = padded[:-2] * np.uint64(3) + padded[2:]
                for feature in _features(words):
                    hit = np.isin(feature, wanted)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(feature[hit].view(np.int64)), pa.array(around[hit].view(np.int64))],
                        ["word", "around"],
                    )

    pairs = toxic.select("text").mapInArrow(find, "word long, around long").distinct()
    return {r["word"]: r["count"] for r in pairs.groupBy("word").count().collect()}


def _calibrated(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the rate of chance passages to harmless texts, and how often toxic ones are silent."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text"):
                words, found = _text_passages(part.column("text"), model)
                best = [max((s for _, _, s in found.get(i, [])), default=0.0) for i in range(len(words))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic").cast(pa.int32()), pa.array(words), pa.array(best, pa.float64())],
                    ["toxic", "words", "best"],
                )

    best = sample.select("text", "toxic").mapInArrow(measure, "toxic int, words long, best double")
    by_label = {
        r["toxic"]: r
        for r in best.groupBy("toxic")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.sum("words").alias("words"),
            F.count_if(F.col("best") > 0).alias("found"),
            F.sum("best").alias("best"),
        )
        .collect()
    }
    harmless, toxic = by_label[0], by_label[1]
    least = float(model.ratios.min()) if len(model.ratios) else 0.0
    # Chance scores fall off exponentially from the least ratio on; one text is added to the
    # fit so that few or none give a cautious one.
    excess = harmless["best"] - harmless["found"] * least
    decay = (harmless["found"] + 1) / (max(0.0, excess) + 1)
    rate = (harmless["found"] + 1) * math.exp(decay * least) / max(1, harmless["words"])
    silent_toxic = (toxic["texts"] - toxic["found"] + 1) / (toxic["texts"] + 2)
    silent_other = (harmless["texts"] - harmless["found"] + 1) / (harmless["texts"] + 2)
    silent = silent_toxic / (silent_toxic + silent_other * model.odds)
    return ToxicityModel(model.hashes, model.ratios, model.loss, rate, decay, model.odds, silent)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the text by ``score`` (0 to 1, double) and ``toxic_passages``.

    The passages are an array of (first word, last word, score), words counted from 0, with those
    a harmless text of that length has less than once in a hundred. Empty and NULL texts have
    the score of texts without telling words.
    """
    kept = [c for c in docs.columns if c not in (text, "score", "toxic_passages")]
    passage = T.StructType(
        [T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("score", T.DoubleType())]
    )
    schema = T.StructType(
        [docs.schema[c] for c in kept]
        + [T.StructField("score", T.DoubleType()), T.StructField("toxic_passages", T.ArrayType(passage))]
    )
    arrow = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, text):
                words, found = _text_passages(part.column(text), model)
                scores = [_text_score(int(n), found.get(i, []), model) for i, n in enumerate(words)]
                clear = [
                    [
                        {"first": a, "last": b, "score": s}
                        for a, b, s in found.get(i, [])
                        if _expected(int(n), s, model) < 0.01
                    ]
                    for i, n in enumerate(words)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(scores, pa.float64()), pa.array(clear, arrow)],
                    schema.names,
                )

    return docs.select(*kept, text).mapInArrow(score, schema)
