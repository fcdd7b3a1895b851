"""Token totals for every context limit from one exact length histogram.

Documents are counted by their encoded length. The histogram has one row per
length that occurs, however many documents there are, and sums from its long
end answer how much of the corpus a context limit keeps or cuts off.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How byte-level BPE vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a tiktoken vocabulary file, built once in each Python worker."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def token_count(text: Column | str, ranks_path: str) -> Column:
    """How many tokens of a tiktoken vocabulary a text column has; 0 for a missing or empty text."""
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encoding = rank_encoding(ranks)
        return pa.array([len(encoding.encode_to_numpy(t.as_py() or "", disallowed_special=())) for t in texts],
                        pa.int64())

    return tokens(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What each context limit does to a corpus; ``lengths`` has one column, a length per document.

    One row per length that occurs, taken as the limit ``max_tokens``: documents
    of just this length; documents and tokens at most this long, which fit
    whole; tokens_truncated, all tokens left if longer documents are cut at the
    limit; tokens_cut, those lost; and quantile, the share of documents that
    fit. Between two rows, tokens_truncated grows by the number of longer
    documents per token. A missing length counts as 0. No documents, no rows.
    """
    length = F.coalesce(lengths.columns[0], F.lit(0)).cast("long")
    counts = lengths.groupBy(length.alias("max_tokens")).agg(F.count("*").alias("documents"))
    # One row per length that occurs, so the windows stay small while the corpus grows.
    longer = Window.orderBy(F.desc("max_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("max_tokens") * F.col("documents")
    return (counts
            .withColumn("longer_documents", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
            .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
            .withColumn("all_documents", F.sum("documents").over(everything))
            .withColumn("all_tokens", F.sum(tokens).over(everything))
            .select("max_tokens", "documents",
                    (F.col("all_documents") - F.col("longer_documents")).alias("documents_fitting"),
                    (F.col("all_tokens") - F.col("longer_tokens")).alias("tokens_fitting"),
                    (F.col("all_tokens") - F.col("longer_tokens")
                     + F.col("longer_documents") * F.col("max_tokens")).alias("tokens_truncated"),
                    (F.col("longer_tokens") - F.col("longer_documents") * F.col("max_tokens")).alias("tokens_cut"),
                    ((F.col("all_documents") - F.col("longer_documents")) / F.col("all_documents")).alias("quantile")))
