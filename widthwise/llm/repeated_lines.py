"""Removing lines, or sentences of them, that other documents already hold.

Each text is cut into units at line ends and after sentences. Units are
compared by digests of a normal form. Of each digest the occurrence that ranks
first stays and the others are removed; what is removed is reported with its
place in the original text.

A short sentence says little by itself and is common in unrelated texts. Within
a longer line it is compared together with the sentences beside it, so it goes
only as a part of a repeated passage. A line of its own is compared as it is.
"""

from __future__ import annotations

import re
from hashlib import md5
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widthwise.llm.secrets import mask_spans

COMMON = 1000
MANY_PLACES = 10_000
LINE = re.compile(r"[^\n]+")
SENTENCE_END = re.compile(r"[.!?…。！？]+[\"'”’»)\]]*(?=\s)|[。！？]+[\"'”’»)\]」』）]*")
# Thai to Khmer, kana and Han: written without spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _digest(text: str) -> bytes:
    return md5(text.encode("utf-8", "replace"), usedforsecurity=False).digest()


def _passage(sizes: list[int], at: int, min_words: int, step: int) -> tuple[int, int]:
    """The sentences around ``at`` that have ``min_words`` together, taken from the side of ``step`` first."""
    first, until, words = at, at + 1, sizes[at]
    while words < min_words:
        if first > 0 and (step < 0 or until == len(sizes)):
            first -= 1
            words += sizes[first]
        else:
            words += sizes[until]
            until += 1
    return first, until


def _units(text: str, min_words: int) -> list[tuple[int, int, bytes]]:
    units = []
    for line in LINE.finditer(text):
        spans, norms, sizes = [], [], []
        start = line.start()
        for end in [*[m.end() for m in SENTENCE_END.finditer(text, *line.span())], line.end()]:
            words = text[start:end].lower().split()
            if words:
                norm = " ".join(words)
                spans.append((start, end))
                norms.append(norm)
                sizes.append(len(words) + (0 if norm.isascii() else len(UNSPACED.findall(norm))))
            start = end
        if spans and sum(sizes) < min_words:
            spans, norms, sizes = [(spans[0][0], spans[-1][1])], [" ".join(norms)], [min_words]
        for i, (start, end) in enumerate(spans):
            if sizes[i] >= min_words or len(spans) == 1:
                digests = {_digest(norms[i])}
            else:
                passages = {_passage(sizes, i, min_words, step) for step in (-1, 1)}
                digests = {_digest("\n".join([str(i - a), *norms[a:b]])) for a, b in passages}
            units += [(start, end, d) for d in digests]
    return units


def text_units(text: Column | str, min_words: int) -> Column:
    """The units of a text: start and end in characters, and digest.

    The digest is of the lower-case words joined by single spaces. A line with
    fewer than ``min_words`` words is one unit. A sentence with fewer in a
    longer line is listed with up to two digests, of the passages of at least
    ``min_words`` words that it begins and ends. In scripts without spaces
    every character counts as a word.
    """
    @F.arrow_udf("array<struct<start:int,end:int,digest:binary>>")
    def units(texts: pa.Array) -> pa.Array:
        lists = [_units(t.as_py() or "", min_words) for t in texts]
        starts, ends, digests = zip(*chain.from_iterable(lists)) if any(lists) else ((), (), ())
        flat = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                                           pa.array(digests, pa.binary())], ["start", "end", "digest"])
        return pa.ListArray.from_arrays(pa.array(accumulate(map(len, lists), initial=0), pa.int32()), flat)

    return units(text)


def remove_repeated_units(docs: DataFrame, min_words: int = 6, rank: Column | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the units that rank earlier elsewhere: (id, text, n_removed, removed).

    Occurrences rank by ``rank`` (the id if not given), then by id and place in
    the text. removed lists start and end in the original text, in order, and
    first_id, the document where the unit, or the passage around a sentence of
    fewer than ``min_words`` words, stands first. Rows with one id count as one
    document; rows without an id stay as they are. A missing text stays missing.
    Other columns are left out.
    """
    units = (docs.where(F.col(id_col).isNotNull())
             .select((F.col(id_col) if rank is None else rank).alias("rank"), F.col(id_col).alias("id"),
                     F.explode(text_units(text_col, min_words)).alias("unit"))
             .select(F.struct("rank", "id", F.col("unit.start").alias("start")).alias("place"),
                     F.col("unit.end").alias("end"), F.col("unit.digest").alias("digest")))
    units = units.where(F.col("digest").isNotNull())  # stated, so that Spark sees one plan in both uses of firsts
    firsts = units.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("places")).where("places > 1")
    # All places of one digest meet in one task, so the most common ones are looked up without a shuffle. Each of the
    # others has few places, or less than one in COMMON of all.
    common = F.broadcast(firsts.where(F.col("places") >= MANY_PLACES).orderBy(F.desc("places")).limit(COMMON)
                         .select(F.col("digest").alias("common_digest"), F.col("first").alias("common_first")))
    spread = F.when(F.col("common_digest").isNull(), F.col("digest")).otherwise(  # longer than any digest
        F.concat("digest", F.xxhash64("place.id", "place.start").cast("string").cast("binary")))
    found = (units.join(common, F.col("digest") == F.col("common_digest"), "left")
             .select("place", "end", "common_first", spread.alias("digest"))
             .join(firsts, "digest", "left").withColumn("first", F.coalesce("common_first", "first")))
    repeats = (found.where(F.col("place") != F.col("first"))
               .groupBy(F.col("place.id").alias("unit_id"))
               .agg(F.sort_array(F.collect_set(F.struct("place.start", "end", F.col("first.id").alias("first_id"))))
                    .alias("removed"))
               # a short sentence can be found by both of its passages
               .withColumn("removed", F.filter("removed", lambda x, i: (i == 0) | (
                   F.get("removed", i - 1)["end"] != x["end"]) | (F.get("removed", i - 1)["start"] != x["start"]))))
    none = F.array().cast(repeats.schema["removed"].dataType)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("original"))
    marked = (plain.join(repeats, F.col("id") == F.col("unit_id"), "left")
              .withColumn("removed", F.coalesce("removed", none)))
    return marked.select(F.col("id").alias(id_col), mask_spans("original", "removed", "").alias("text"),
                         F.size("removed").alias("n_removed"), "removed")
