"""A training corpus from raw documents, in stages that each take and give a table.

Every stage is a function ``(spark, docs, folder) -> DataFrame``. Its result is
written before the next stage reads it, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.llm import queries
from widthwise.llm.line_rules import judge_documents
from widthwise.llm.mixing import count_words, mix_sources, taken_text
from widthwise.llm.pieces import encode_documents
from widthwise.llm.secrets import find_secrets, mask_spans
from widthwise.llm.simhash import first_of_each_group
from widthwise.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The columns of documents with another text, and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
                                                    ).select(*COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and the bad lines of all others."""
    judged = judge_documents(docs.select(*COLUMNS), characters_count=True)
    return _with_text(judged.where("kept"), F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return first_of_each_group(docs.select(*COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark, but leave code and public digests; all documents stay."""
    secrets = F.filter(find_secrets("text", queries.token_ranks()), lambda s: s["certain"])
    found = docs.select(*COLUMNS, secrets.alias("found"))
    return _with_text(found, mask_spans("text", "found"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share: a document is repeated, cut or left out as the mix has it."""
    sized = docs.select(*COLUMNS, count_words("text").alias("size"))
    mixed = mix_sources(sized, "size", queries.SOURCE_WEIGHTS, queries.TOTAL_SHARE)
    runs = mixed.select(*COLUMNS, "size", F.explode("runs").alias("run"))
    return _with_text(runs, taken_text(F.col("text"), F.col("size"), F.col("run")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text into pieces, ready for training."""
    encoded = encode_documents(docs.select("doc_id", "source", "text"), queries.piece_model())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
