"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of all tables,
and returns documents with the same columns; the last one returns token ids. An empty table gives an
empty one. Columns beyond those of DOCUMENT may have any names and are passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.mixing import mix_sources
from waybill.llm.near_copies import near_copy_groups
from waybill.llm.perplexity import classify_quality
from waybill.llm.pieces import decode_ids, encode_texts
from waybill.llm.queries import piece_model_path
from waybill.llm.repeated_lines import delete_repeated_lines
from waybill.llm.tables import in_small_batches, passing_others, settle


#: The columns of a document; any others only pass through the stages.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


@in_small_batches
def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of trusted texts does not reject.

    Documents with a NULL or empty text stay. Repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")

    @passing_others(*DOCUMENT)
    def kept(known: DataFrame) -> DataFrame:
        return classify_quality(known, labels, keep_text=True).where("kept").drop("perplexity", "kept")

    return kept(docs).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines copied from earlier ones; those with nothing left go.

    Earlier means a smaller doc_id. NULL and empty texts stay as they are.
    """

    @passing_others(*DOCUMENT)
    def left(known: DataFrame) -> DataFrame:
        cleaned = delete_repeated_lines(known)
        worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
        cleaned = cleaned.where((F.col("deleted_lines") == 0) | worded)
        return cleaned.withColumn("n_chars", F.length("text").cast("long")).drop("deleted_lines")

    return left(docs).select(*docs.columns)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Documents without a word are copies of nothing and stay. Of repeated rows one stays.
    """

    @passing_others(*DOCUMENT)
    def single(known: DataFrame) -> DataFrame:
        groups = near_copy_groups(known.select("doc_id", "text"))
        kept = groups.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
        keyed = known.withColumn("_text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
        joined = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
        return joined.dropDuplicates(["doc_id", "_text_key"]).drop("_id", "_key", "_text_key")

    return single(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of a mix of sources; those of small sources come more than once.

    A NULL source is one like any other, and a NULL text has no bytes.
    """

    @passing_others(*DOCUMENT)
    def ordered(known: DataFrame) -> DataFrame:
        size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
        mixed = mix_sources(known.withColumn("size", size), ["doc_id", "size"])
        return mixed.repartitionByRange("slot").sortWithinPartitions("slot").drop("size", "slot", "epoch")

    return ordered(docs).select(*docs.columns)


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again.

    A NULL or empty text has none; a NULL one counts as not exact.
    """
    model = piece_model_path()
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text", F.md5("text").alias("digest")), model)
    # One after the other, so that each core needs only one Python worker, not two side by side.
    decoded = decode_ids(settle(encoded), model)
    exact = F.md5("decoded").eqNullSafe(F.col("digest")).alias("exact")
    return settle(decoded.select("doc_id", "lang", "source", "token_ids", exact))


STAGES = [
    ("quality classifier", keep_well_written),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
