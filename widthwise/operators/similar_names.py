"""Pairs of names that are likely misspellings of each other, without comparing all pairs.

A name of length n allows n // 6 edits. Of that many and one more pieces that
don't overlap, one must stand unchanged in every match, at most as many places
away as edits are allowed. Each name so looks for partners only by its rarest
such pieces, and common ones like " trading" bring few names together. An edit
changes at most two of the letters that a name has, so most names that meet are
told apart by their sets of letters. The rest is compared exactly, and no match
is lost.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS_PER_EDIT = 6


def compared_name(name: Column | str) -> Column:
    """A name in lower case, with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), "[ \t\n\r]+", " "))


def _piece_length(length: Column) -> Column:
    """As long as possible, so that one piece more than there are edits fits into every length."""
    return F.when(length < 8, 3).otherwise(4)


def _pieces(name: Column, size: Column) -> Column:
    starts = F.when(F.length(name) >= size, F.sequence(F.lit(0), F.length(name) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(name, at + 1, size).alias("piece")))


def _letter_set(name: Column) -> Column:
    """The characters of a name as bits of a number; some characters share a bit."""
    return F.aggregate(_pieces(name, F.lit(1)), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(letter["piece"]), F.lit(64)))))


def rarest_pieces(counts: dict[int, int], size: int, wanted: int) -> list[int]:
    """Where to cut ``wanted`` pieces that don't overlap and are rarest together; counts: how often each start's piece occurs."""
    best = [{0: (0, ())}]  # for each end, by number of pieces: the sum of their counts, and the starts
    for end in range(1, max(counts) + size + 1):
        row = dict(best[-1])
        for n, (total, starts) in best[end - size].items() if end >= size else ():
            found = (total + counts[end - size], (*starts, end - size))
            if n < wanted and found < row.get(n + 1, (float("inf"),)):
                row[n + 1] = found
        best.append(row)
    return list(best[-1][wanted][1])


def similar_pairs(names: DataFrame) -> DataFrame:
    """All pairs of different names with at most one edit for each six letters of the longer one.

    names: one column of distinct texts. Gives name_a, name_b and distance,
    name_a first in code point order. An edit inserts, deletes or replaces one
    code point.
    """
    @F.pandas_udf("array<int>")
    def chosen(places: pd.Series, size: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([rarest_pieces({p["at"]: p["n"] for p in row}, s, w) for row, s, w in zip(places, size, wanted)])

    name, length = F.col("name"), F.length("name")
    edits = F.floor(F.col("length") / LETTERS_PER_EDIT).cast("int")
    named = names.toDF("name").where(F.col("name").isNotNull()).withColumn("letters", _letter_set(name))
    # Every name offers its pieces to each length that a longer partner can have.
    partner = F.explode(F.filter(F.sequence(length, length + F.floor(length / (LETTERS_PER_EDIT - 1)).cast("int") + 1),
                                 lambda n: (n >= LETTERS_PER_EDIT) & (n - F.floor(n / LETTERS_PER_EDIT) <= length)))
    offered = (named.select("name", "letters", partner.alias("length"))
               .select("name", "letters", "length", F.inline(_pieces(name, _piece_length(F.col("length"))))))
    # Spark can't foresee how many pieces a few names have, and would send them all to every executor without the hints.
    common = offered.groupBy("length", "piece").agg(F.count("*").alias("n"))
    longer = named.where(length >= LETTERS_PER_EDIT).select("name", "letters", length.alias("length"))
    picked = (longer.select("*", F.inline(_pieces(name, _piece_length(F.col("length"))))).join(common.hint("merge"), ["length", "piece"])
              .groupBy("name", "letters", "length").agg(F.collect_list(F.struct("at", "n")).alias("places"))
              .select("name", "letters", "length", F.explode(chosen("places", _piece_length(F.col("length")), edits + 1)).alias("at"))
              .select(F.col("name").alias("longer"), F.col("letters").alias("longer_letters"), "length", F.col("at").alias("longer_at"),
                      F.substring(name, F.col("at") + 1, _piece_length(F.col("length"))).alias("piece")))
    near = (picked.join(offered.hint("merge"), ["length", "piece"])
            .where((F.abs(F.col("at") - F.col("longer_at")) <= edits) & (F.col("name") != F.col("longer"))
                   & (F.bit_count(F.col("letters").bitwiseXOR(F.col("longer_letters"))) <= 2 * edits))
            .select(F.least("name", "longer").alias("name_a"), F.greatest("name", "longer").alias("name_b"), edits.alias("edits")))
    # With a limit the comparison stops early, and gives -1 beyond it.
    return (near.withColumn("distance", F.call_function("levenshtein", "name_a", "name_b", "edits")).where("distance >= 0")
            .select("name_a", "name_b", "distance").distinct())
