"""Tell well-written texts from junk by a language model of trusted texts.

The model predicts each character from the three before it, by interpolated modified Kneser-Ney
smoothing. All trusted texts are counted. Every sequence of four characters that any text has gets
its probability once, through joins of count tables that are sharded by sequence. Texts are dealt
into chunks of bounded size by their ids; each chunk's different sequences are joined with their probabilities,
and its texts are scored with these alone. So no machine ever holds the sequences of all texts, and
one that every text has is joined only once for each chunk. A text is rejected if its perplexity is
above what nearly all trusted texts of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.llm.tables import passing_others, settle
from waybill.llm.words import text_parts

ORDER = 4
#: Bytes of text that are scored together in one task.
CHUNK_BYTES = 16_000_000
#: Characters with the language's mean surprise that are added to each text, so that a short one
#: is not judged by chance.
ADDED_CHARACTERS = 60


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's sequences of four characters, 16 bits a character, with its row; row starts.

    A text is preceded by three line ends. White space of any kind and length is as it stands;
    characters above U+FFFF share one code.
    """
    parts, sizes = [], []
    for text in texts.to_pylist():
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        parts += [np.full(ORDER - 1, 10, dtype=np.uint32), codes]
        sizes.append(len(codes))
    codes = np.minimum(np.concatenate(parts), 0xFFFF).astype(np.uint64)
    grams = np.zeros(len(codes), dtype=np.uint64)
    for k in range(ORDER):
        grams[ORDER - 1 :] |= codes[ORDER - 1 - k : len(codes) - k] << np.uint64(16 * k)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum([0, *sizes])
    keep = np.arange(len(rows)) + (rows + 1) * (ORDER - 1)
    return grams[keep], rows, starts


def number_of_chunks(docs: DataFrame) -> int:
    """So many that the texts of one have about CHUNK_BYTES together."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return -(-size // CHUNK_BYTES) or 1


def chunk_of(doc_id: Column, chunks: int) -> Column:
    """A document's chunk. What is known of a document can so go there without its text."""
    return F.pmod(F.xxhash64(doc_id), F.lit(chunks))


def packed_by_chunk(docs: DataFrame, chunks: int) -> DataFrame:
    """Add ``_chunk`` and compress the ``text``, which is shuffled twice."""
    chunked = docs.withColumn("_chunk", chunk_of(F.col("doc_id"), chunks))
    schema = T.StructType([T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in chunked.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [None if x is None else press.compress(x) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array(texts, pa.binary()) if c == "text" else batch.column(c) for c in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return chunked.mapInArrow(pack, schema)


def _unpacked(texts: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows in parts of bounded size, with their text as it was."""
    press = zstandard.ZstdDecompressor()
    for batch in texts.to_batches(max_chunksize=256):
        place = batch.schema.get_field_index("text")
        plain = [None if x is None else press.decompress(x) for x in batch.column(place).to_pylist()]
        yield from text_parts(batch.set_column(place, "text", pa.array(plain, pa.binary()).cast(pa.string())), "text")


def count_sequences(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every sequence (``gram``) of each ``_chunk``, and how often texts have it there whose id is in ``trusted``."""

    def count(key: tuple[pa.Scalar, ...], texts: pa.Table, ids: pa.Table) -> pa.Table:
        known, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for part in _unpacked(texts):
            grams, rows, _ = _grams(part.column("text"))
            chosen = pc.is_in(part.column("doc_id"), ids.column("doc_id").combine_chunks())
            chosen = chosen.to_numpy(zero_copy_only=False)[rows]
            other = np.unique(grams[~chosen])
            own, times = np.unique(grams[chosen], return_counts=True)
            merged = np.concatenate([known, own, other])
            known, place = np.unique(merged, return_inverse=True)
            times = np.concatenate([counts, times, np.zeros(len(other), dtype=np.int64)])
            counts = np.bincount(place, times, len(known)).astype(np.int64)
        pa.default_memory_pool().release_unused()
        chunk = np.full(len(known), key[0].as_py(), dtype=np.int64)
        return pa.table({"_chunk": chunk, "gram": known.view(np.int64), "n": counts})

    texts = docs.select("_chunk", "doc_id", "text").groupBy("_chunk")
    return texts.cogroup(trusted.groupBy("_chunk")).applyInArrow(count, "_chunk long, gram long, n long")


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off a count of one, of two, and of more, from the counts of counts."""
    row = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, row[f"n{k}"]) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)]


def _tail(gram: Column, order: int) -> Column:
    """The last ``order`` characters of a sequence."""
    return gram.bitwiseAND(F.lit((1 << 16 * order) - 1)) if order < ORDER else gram


def sequence_surprises(sequences: DataFrame) -> DataFrame:
    """For every ``gram`` its ``surprise``: minus the log probability of its last character.

    The highest order uses counts; each lower one uses the number of different characters that
    precede a sequence. What discounts free is shared out by the next lower order, and in the
    end equally among all 65,536 character codes.
    """
    counts = sequences.where("n > 0")
    asked = sequences.select("gram")
    levels = []
    for order in range(ORDER, 0, -1):
        one, two, more = _discounts(counts)
        taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        own = counts.select(F.col("gram").alias("own"), (F.col("n") - taken).alias("left"))
        context = F.shiftrightunsigned("gram", 16)
        contexts = counts.groupBy(context.alias("context")).agg(
            F.sum("n").cast("double").alias("total"), F.sum(taken).alias("freed")
        )
        levels.append((order, own, contexts))
        if order > 1:
            shorter = _tail(F.col("gram"), order - 1)
            counts = settle(counts.groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")))

    asked = asked.withColumn("p", F.lit(1 / 65536))
    for order, own, contexts in reversed(levels):
        tail = _tail(F.col("gram"), order)
        asked = (
            asked.withColumns({"own": tail, "context": F.shiftrightunsigned(tail, 16)})
            .join(own, "own", "left")
            .join(contexts, "context", "left")
        )
        share = (F.coalesce("left", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total")
        asked = asked.select("gram", F.coalesce(share, "p").alias("p"))
    return asked.select("gram", (-F.log("p")).alias("surprise"))


def add_surprise(docs: DataFrame, surprises: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add ``surprise`` (sum over the text's characters) and ``characters``; drop the text or not.

    ``surprises`` has the ``surprise`` of every ``gram`` of each ``_chunk``.
    """
    kept = [c for c in docs.columns if c not in ("surprise", "characters", "_chunk") and (keep_text or c != "text")]
    schema = T.StructType(
        [T.StructField("text", T.StringType()) if c == "text" else docs.schema[c] for c in kept]
        + [T.StructField("surprise", T.DoubleType()), T.StructField("characters", T.LongType())]
    )

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        table = known.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(table)
        table, surprise = table[order], known.column("surprise").to_numpy()[order]
        scored = []
        for part in _unpacked(texts):
            grams, rows, starts = _grams(part.column("text"))
            own, place = np.unique(grams, return_inverse=True)
            values = surprise[np.searchsorted(table, own)]
            sums = np.bincount(rows, values[place], part.num_rows).astype(np.float64)
            columns = [part.column(c) for c in kept] + [pa.array(sums, pa.float64()), pa.array(np.diff(starts))]
            scored.append(pa.RecordBatch.from_arrays(columns, schema.names))
        return pa.Table.from_batches(scored)

    texts = docs.select(*dict.fromkeys([*kept, "text", "_chunk"])).groupBy("_chunk")
    return texts.cogroup(surprises.groupBy("_chunk")).applyInArrow(score, schema)


def chunk_surprises(docs: DataFrame, labels: DataFrame, chunks: int) -> DataFrame:
    """The surprise of every sequence of each of the ``chunks`` of ``docs``.

    The model is trained on every text that ``labels`` (doc_id, quality) gives quality 1.
    """
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    trusted = labels.where("quality = 1").select(doc_id.alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    by_chunk = settle(count_sequences(docs, trusted.withColumn("_chunk", chunk_of(F.col("doc_id"), chunks))))
    sequences = settle(by_chunk.groupBy("gram").agg(F.sum("n").alias("n")))
    return by_chunk.select("_chunk", "gram").join(sequence_surprises(sequences), "gram")


def language_limits(scored: DataFrame, labels: DataFrame, share: float, margin: float) -> DataFrame:
    """For each ``lang`` the mean surprise of a character in trusted texts, and the highest allowed.

    The limit is the ``share`` quantile of the trusted texts' means, plus ``margin`` of it. The row
    with a NULL ``lang_key`` holds for languages without trusted texts.
    """
    trusted = scored.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    trusted = trusted.where("characters > 0").select(
        F.to_json(F.struct("lang")).alias("lang_key"), "surprise", "characters"
    )
    mean = settle(trusted.rollup("lang_key").agg((F.sum("surprise") / F.sum("characters")).alias("mean")))
    each = trusted.union(trusted.withColumn("lang_key", F.lit(None).cast("string")))
    each = each.join(F.broadcast(mean), each["lang_key"].eqNullSafe(mean["lang_key"])).select(
        mean["lang_key"], "mean", _padded_mean().alias("padded")
    )
    limit = F.percentile_approx("padded", share, 10_000) * (1 + margin)
    return settle(each.groupBy("lang_key").agg(F.first("mean").alias("mean"), limit.alias("limit")))


def _padded_mean() -> Column:
    return (F.col("surprise") + ADDED_CHARACTERS * F.col("mean")) / (F.col("characters") + ADDED_CHARACTERS)


def judge(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """Replace ``surprise`` and ``characters`` by ``perplexity`` and ``kept``."""
    kept = [c for c in scored.columns if c not in ("surprise", "characters")]
    own = limits.where("lang_key IS NOT NULL")
    rest = limits.where("lang_key IS NULL").select(F.col("mean").alias("any_mean"), F.col("limit").alias("any_limit"))
    rest = scored.sparkSession.range(1).join(rest, how="left").drop("id")
    keyed = scored.withColumn("lang_key", F.to_json(F.struct("lang"))).join(own, "lang_key", "left").join(rest)
    judged = keyed.withColumns({"mean": F.coalesce("mean", "any_mean"), "limit": F.coalesce("limit", "any_limit")})
    padded = _padded_mean()
    return judged.select(*kept, F.exp(padded).alias("perplexity"), F.coalesce(padded <= F.col("limit"), F.lit(True)).alias("kept"))


@passing_others("doc_id", "lang", "text")
def classify_quality(
    docs: DataFrame, labels: DataFrame, keep_text: bool = False, share: float = 0.995, margin: float = 0.05
) -> DataFrame:
    """Judge every document by its perplexity: its columns but the text, ``perplexity`` and ``kept``.

    ``docs`` needs doc_id, text and lang. The perplexity is per character. Empty and NULL texts are as
    surprising as a mean text of the language and are kept, as is everything when there is no
    trusted text. With ``keep_text`` the texts are returned too.
    """
    chunks = number_of_chunks(docs)
    docs = packed_by_chunk(docs, chunks)
    scored = settle(add_surprise(docs, chunk_surprises(docs, labels, chunks), keep_text))
    limits = language_limits(scored, labels, share, margin)
    return judge(scored, limits)
