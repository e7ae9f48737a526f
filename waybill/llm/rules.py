"""Quality rules: fixed limits on text statistics, and robust outliers among the rest.

The outlier test describes the bulk of each language and source by the mean and covariance
of the half or more of its texts that lie closest together (the minimum covariance
determinant), and rejects texts far from that bulk. Concentration steps find the subset:
measure every text's distance, keep the closest, and estimate again. Each step is one grouped
aggregation, so a source with a third of all texts is summed up in many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.llm.tables import passing_others, settle
from waybill.llm.words import counts_by_row, text_parts, words_of

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _repeated_words(words, length: int) -> np.ndarray:
    """Per text, the words in runs of WINDOW words that the text has twice or more."""
    hashes, rows = words.windows(WINDOW)
    enough = np.diff(words.first) >= WINDOW
    hashes = hashes ^ (rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(length, dtype=np.int64)
    place = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    again = (twice[place] == hashes) & enough[rows]
    # Runs are in text order; the k-th run of a text starts at its k-th word.
    first_run = np.searchsorted(rows, np.arange(length + 1))
    starts = (words.first[rows] + np.arange(len(rows)) - first_run[rows])[again]
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return counts_by_row(words.row[np.cumsum(change)[:-1] > 0], length)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _statistics(part: pa.RecordBatch, text: str) -> list[np.ndarray]:
    texts = part.column(text)
    words, length = words_of(texts), part.num_rows
    # Continuation bytes are no characters of their own.
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    in_text = np.searchsorted(words.text_starts, np.flatnonzero(_IS_SYMBOL[words.data]), "right") - 1
    return [
        counts_by_row(words.row, length),
        counts_by_row(words.row, length, characters[words.ends] - characters[words.starts]),
        counts_by_row(in_text, length),
        np.array([_repeated_lines(x) for x in texts.to_pylist()], dtype=np.int64),
        _repeated_words(words, length),
    ]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by the STATISTICS columns (long), counted over whole texts.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in runs of five that occur
    twice or more. NULL and empty texts have zeros. Columns named like a statistic are replaced.
    """
    kept = [c for c in docs.columns if c != text and c not in STATISTICS]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in STATISTICS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, text):
                columns = [part.column(c) for c in kept] + [pa.array(x) for x in _statistics(part, text)]
                yield pa.RecordBatch.from_arrays(columns, kept + STATISTICS)

    return docs.select(*kept, text).mapInArrow(measure, schema)


def _features() -> list[Column]:
    """Statistics as rates on scales where ordinary texts lie around one centre.

    Each rate is taken with a few words of an ordinary text added, so that a short text is
    not extreme by chance.
    """
    words = F.col("n_words")
    return [
        F.sqrt((F.col("word_chars") + 200) / (words + 40)),
        F.sqrt((F.col("n_symbols") + 1) / (words + 40)),
        F.sqrt((F.col("n_dup_lines") * 5 + 1) / (words + 40)),
        F.sqrt((F.col("n_repeat_words") + 1) / (words + 40)),
    ]


#: Rows like the mean one of the group above that are added to each group.
PRIOR_ROWS = 20
#: Spread below which a feature is not measured any finer: texts differ by this much anyway.
LEAST_SPREAD = (0.05, 0.05, 0.05, 0.05)


def _estimate(count: float, sums: list[float], products: list[float]) -> list[float]:
    """Mean, inverse covariance (row by row) and log determinant of the covariance, from a subset's sums."""
    size = len(LEAST_SPREAD)
    mean = np.array(sums) / count
    covariance = np.array(products).reshape(size, size) / count - np.outer(mean, mean)
    covariance += np.diag(np.square(LEAST_SPREAD))
    return [*mean.tolist(), *np.linalg.inv(covariance).ravel().tolist(), float(np.linalg.slogdet(covariance)[1])]


def _distance(features: Column, estimate: Column) -> Column:
    """Squared Mahalanobis distance of a feature array from a (mean, inverse) array."""
    size = len(LEAST_SPREAD)
    gaps = [features[i] - estimate[i] for i in range(size)]
    terms = [gaps[i] * gaps[j] * estimate[size + i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _key(groups: list[str]) -> Column:
    return F.to_json(F.struct(F.lit(len(groups)).alias("of"), *groups))


def robust_distances(rows: DataFrame, groups: list[str], share: float = 0.75, steps: int = 4) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the bulk of the row's group.

    ``features`` (array of doubles) is measured. Groups are the distinct values of ``groups``, NULL being one
    value. The bulk is the ``share`` of a group's rows whose covariance has the least determinant: from two starts,
    the group's medians and the bulk of the group above, each step keeps the rows closest to the last estimate, and
    the start that ends with the smaller determinant counts.

    The group above is that of all ``groups`` but the last, up to all rows together. PRIOR_ROWS rows like its mean one
    are added to each group. So a small group is judged much like the larger one, and ever less so
    as it grows.
    """
    size, columns = len(LEAST_SPREAD), rows.columns
    estimate = F.udf(_estimate, T.ArrayType(T.DoubleType()), useArrow=False)
    feature = [F.col("features")[i] for i in range(size)]
    medians = F.array(*[F.percentile_approx(x, 0.5, 1000) for x in feature])
    spread = [1.0 / s**2 if i == j else 0.0 for i, s in enumerate(LEAST_SPREAD) for j in range(size)]
    at_medians = F.concat(medians, F.array(*map(F.lit, [*spread, 0.0])))
    moments = F.array(*feature, *[x * y for x in feature for y in feature])
    distance = _distance(F.col("features"), F.col("estimate"))
    above = None
    for level in range(len(groups) + 1):
        keyed = rows.select("features", _key(groups[:level]).alias("_group"), _key(groups[: max(0, level - 1)]).alias("_above"))
        starts = keyed.groupBy("_group", "_above").agg(at_medians.alias("estimate"))
        if above is None:
            prior = F.array_repeat(F.lit(0.0), size + size * size)
            starts = starts.select("_group", F.lit(0).alias("start"), "estimate", prior.alias("prior"))
        else:
            both = F.posexplode(F.array("estimate", "upper")).alias("start", "estimate")
            starts = starts.join(above, "_above").select("_group", "prior", both)
        starts = settle(starts)
        tried = starts
        for _ in range(steps):
            near = keyed.join(tried.select("_group", "start", "estimate"), "_group").withColumn("distance", distance)
            limits = settle(near.groupBy("_group", "start").agg(F.percentile_approx("distance", share, 1000).alias("limit")))
            kept = near.join(limits, ["_group", "start"]).where("distance <= limit").select("_group", "start", moments.alias("moments"))
            sums = kept.groupBy("_group", "start").agg(
                F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("moments")[i]) for i in range(size + size * size)]).alias("sums")
            )
            added = 0 if above is None else PRIOR_ROWS
            total = F.zip_with("sums", "prior", lambda own, upper: own + added * upper)
            sums = sums.join(starts.select("_group", "start", "prior"), ["_group", "start"]).select(
                "_group", "start", (F.col("n") + added).cast("double").alias("n"), total.alias("sums"), "prior"
            )
            halves = F.slice("sums", 1, size), F.slice("sums", size + 1, size * size)
            mean = F.transform("sums", lambda x: x / F.col("n"))
            tried = settle(sums.select("_group", "start", estimate("n", *halves).alias("estimate"), mean.alias("mean")))
        best = tried.groupBy("_group").agg(F.min(F.struct(F.element_at("estimate", -1).alias("spread"), "start", "estimate", "mean")).alias("best"))
        best = settle(best.select("_group", "best.estimate", "best.mean"))
        above = best.select(F.col("_group").alias("_above"), F.col("estimate").alias("upper"), F.col("mean").alias("prior"))
    keyed = rows.withColumn("_group", _key(groups))
    return keyed.join(best, "_group").select(*columns, distance.alias("distance"))


@passing_others("lang", "source", "text")
def judge_quality(
    docs: DataFrame,
    text: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
    farthest: float = 60.0,
) -> DataFrame:
    """Replace the text by its statistics and two verdicts.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated runs.
    ``kept``: not ``base_failed``, and at most ``farthest`` from the bulk of texts of the same
    language and source (``distance``). Texts that failed the base limits do not take part in the
    estimate; their ``distance`` is NULL.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = text_statistics(docs, text).withColumns({"base_failed": failed, "features": F.array(*_features())})
    rows = settle(rows)
    passed = robust_distances(rows.where("NOT base_failed"), list(groups))
    passed = passed.withColumn("kept", F.col("distance") <= farthest)
    failed_rows = rows.where("base_failed").withColumns(
        {"distance": F.lit(None).cast("double"), "kept": F.lit(False)}
    )
    return passed.unionByName(failed_rows).drop("features")
