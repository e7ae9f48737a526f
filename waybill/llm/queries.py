"""Each operator over a folder with the tables documents, labels and embeddings as Parquet."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.close_vectors import close_vectors
from waybill.llm.licences import find_licences
from waybill.llm.mixing import mix_documents
from waybill.llm.near_copies import near_copy_groups
from waybill.llm.perplexity import classify_quality
from waybill.llm.personal_data import find_personal_data
from waybill.llm.pieces import decode_ids, encode_texts
from waybill.llm.repeated_lines import delete_repeated_lines
from waybill.llm.rules import judge_quality
from waybill.llm.sharding import shard_documents
from waybill.llm.tables import settle
from waybill.llm.toxicity import score_toxicity, train_toxicity
from waybill.llm.vector_codes import encode_vectors, train_codebooks


def piece_model_path() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: links of cosine 0.95 or more, its group, and whether it represents the group."""
    return close_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.95)


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of line runs, with the number of lines deleted."""
    return delete_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and epoch, its slot in a mix of sources by tempered size."""
    return mix_documents(_documents(spark, folder))


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its perplexity under a model of trusted texts, and whether it is kept."""
    return classify_quality(_documents(spark, folder).select("doc_id", "lang", "text"), _labels(spark, folder))


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, text statistics, the verdict of the base limits, and the final one."""
    return judge_quality(_documents(spark, folder).select("doc_id", "lang", "source", "text"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, a toxicity score; a third of all ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _documents(spark, folder).select("doc_id", "text")
    model = train_toxicity(docs, _labels(spark, folder).where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "toxic_passages",
    )


def text_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of personal data by kind, and all spans as ``kind:start:end``."""
    found = find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = joined(F.filter("spans", lambda s: s["kind"].isin(*base)))
    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(fixed.cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        (F.size("spans") > 0).alias("has_personal_data"),
    )


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the decoded text."""
    encoded = encode_texts(_documents(spark, folder).select("doc_id", "text"), piece_model_path())
    digested = encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = decode_ids(digested, piece_model_path())
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def text_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near copies and whether it represents the group."""
    return near_copy_groups(_documents(spark, folder).select("doc_id", "text")).drop("text_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its shard of eight and its slot there, by the law that counts are equal."""
    placed = shard_documents(_documents(spark, folder), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its code of four bytes, the error of it and of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    codebooks = train_codebooks(vectors)
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    coded = settle(encode_vectors(vectors, codebooks))
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    # Dealt out anew, so that Spark can split the other side of the join where one label has most rows.
    errors = errors.select(F.col("label").alias("of"), "label_error").repartition(F.hash("of"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def text_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where licence phrases stand, its licence labels, and how surely it has one."""
    found = find_licences(_documents(spark, folder).select("doc_id", "text"))
    covers = F.transform("notices", lambda notice: notice["cover"])
    labels = F.concat("phrase_labels", F.transform("notices", lambda notice: notice["label"]))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(covers), F.lit(0.0))).alias("score"),
    )
