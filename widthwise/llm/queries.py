"""Each operator applied to a folder of Parquet tables, as ``(spark, folder) -> DataFrame``.

Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.llm.content_sort import find_copies
from widthwise.llm.cross_polytope import nearest_vectors
from widthwise.llm.length_histogram import length_histogram, token_count
from widthwise.llm.line_rules import judge_documents
from widthwise.llm.mixing import count_words, mix_sources
from widthwise.llm.pieces import round_trip_pieces
from widthwise.llm.repeated_lines import remove_repeated_units
from widthwise.llm.secrets import BASE_KINDS, find_secrets
from widthwise.llm.simhash import near_duplicate_groups
from widthwise.llm.toxicity import toxicity, train

SOURCE_WEIGHTS = [3, 1, 2]  # for sources in the order of their names, repeating
TOTAL_SHARE = 1.5  # words in the mix for each word there is
SHINGLE_WORDS = 3
MAX_BITS = 2
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_ranks() -> str:
    """The tiktoken vocabulary of the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and decode it again; digests stand for ids and text."""
    docs = _table(spark, folder, "documents").select("doc_id", round_trip_pieces("text", piece_model()).alias("pieces"))
    return docs.select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("pieces.text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learns from two thirds of the labels; the rest is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = train(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score",
                    (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.sentences"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has."""
    return remove_repeated_units(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps of all documents, in tokens."""
    docs = _table(spark, folder, "documents")
    return length_histogram(docs.select(token_count("text", token_ranks()).alias("tokens")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    return (mix_sources(docs, "size", SOURCE_WEIGHTS, TOTAL_SHARE)
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    docs = _table(spark, folder, "documents").select("doc_id", find_secrets("text", token_ranks()).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                       F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the line rules keep it."""
    return judge_documents(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").alias("clean_chars"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return find_copies(_table(spark, folder, "documents"), keep_largest=True)
