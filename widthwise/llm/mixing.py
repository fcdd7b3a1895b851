"""Mixing text sources to target weights with whole-number block quotas.

All blocks to take are given out one by one to the source with the highest
quotient of its target by 1, 3, 5, ... (Sainte-Laguë), which rounds fairly for
large and small sources alike. A source's documents are dealt into shards by a
seeded hash of their ids, and its blocks are given out over its shards in the
same way. Within a shard the documents stand in seeded order on a ring, and the
quota takes that many blocks of equal length from a seeded starting block on. So
a document is taken whole, more than once or not at all, except for the two that
the ends of the range cut.

The shards of a source grow in number and not in size. A source that holds most
of the text is spread over all tasks, and a small one stays whole, so it comes
within a block of its target however large the others are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widthwise.llm.line_rules import SPACE, words_of
from widthwise.session import new_work_dir, work_root

BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000
BUNDLE_SHARDS = 1000  # shards that get their blocks together


def highest_quotients(shares: np.ndarray, seats: int) -> np.ndarray:
    """Give out ``seats`` to the highest quotients share / (2 k + 1); ties go to the earlier share."""
    total = shares.sum()
    if not total or seats <= 0:
        return np.zeros(len(shares), np.int64)
    given = np.floor(shares * (seats / total) + 0.5).astype(np.int64)
    while given.sum() > seats:  # take back the lowest quotient given
        last = np.where(given > 0, shares / np.maximum(2 * given - 1, 1), np.inf)
        given[len(last) - 1 - np.argmin(last[::-1])] -= 1
    while given.sum() < seats:
        given[np.argmax(shares / (2 * given + 1))] += 1
    return given


def source_targets(sources: DataFrame, weights: list[float], total_share: float, most_times: float) -> DataFrame:
    """The words to take from each source: ``sources`` (source, source_size) with a column target.

    Sources in code point order, a missing name last, get the weights in turn.
    They share ``total_share`` of all words by weight, but none gives more than
    ``most_times`` its own words; the rest is shared again by weight.
    """
    cap = F.col("source_size") * most_times
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Sources that fill up first come first. The level is what each unit of weight gets once all that fill up have.
    level = ((total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = weighed.withColumn("level", level)
    settled = F.min(F.when(cap >= F.col("level") * F.col("weight"), F.struct(F.col("source_size") / F.col("weight"), "level")))
    return (levels.withColumn("settled", settled.over(everything)["level"])
            .withColumn("target", F.least(cap, F.coalesce(F.col("settled") * F.col("weight"), cap)))
            .select("source", "source_size", "target", F.row_number().over(by_name).alias("source_no")))


def _give_out(parts: DataFrame, within: str) -> DataFrame:
    """Give out the ``seats`` of each group in ``within`` over its parts by their ``share``: (within, part, quota)."""
    def give(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        quota = highest_quotients(group["share"].to_numpy(float), int(group["seats"].iloc[0]))
        return group.assign(quota=quota)[[within, "part", "quota"]]

    return (parts.select(F.col(within).cast("long").alias(within), F.col("part").cast("long").alias("part"), "share", "seats")
            .groupBy(within).applyInPandas(give, f"{within} long, part long, quota long"))


def _shard_quotas(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """The blocks to take from each shard: (source_no, shard, quota).

    cells: source_no, shard, cell_size. sources: source_no, target. Blocks go
    to sources, to bundles of their shards and to single shards, so no task
    handles more than the sources, or the bundles of one source.
    """
    blocks = F.floor(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS + 0.5)
    given = _give_out(sources.select(F.lit(0).alias("all"), F.col("source_no").alias("part"), F.col("target").alias("share"),
                                     blocks.alias("seats")), "all")
    shards = cells.withColumn("bundle", F.floor(F.col("shard") / BUNDLE_SHARDS))
    bundles = shards.groupBy("source_no", "bundle").agg(F.sum("cell_size").alias("share"))
    given = _give_out(bundles.join(given.select(F.col("part").alias("source_no"), F.col("quota").alias("seats")), "source_no")
                      .withColumnRenamed("bundle", "part"), "source_no")
    # source and bundle as one number; a source has far fewer than 2^32 bundles
    group = F.shiftleft(F.col("source_no").cast("long"), 32)
    given = _give_out(shards.select((group + F.col("bundle")).alias("group"), F.col("shard").alias("part"), F.col("cell_size").alias("share"))
                      .join(given.select((group + F.col("part")).alias("group"), F.col("quota").alias("seats")), "group"), "group")
    return given.select(F.shiftright("group", 32).cast("int").alias("source_no"), F.col("part").alias("shard"), "quota")


def mix_sources(docs: DataFrame, size: str, weights: list[float], total_share: float, most_times: float = 2,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Say which words of every document the mix takes; all columns stay.

    size: the column with the document's number of words. New columns:
    source_size and target (see ``source_targets``), taken (words taken, repeats
    counted) and runs, the ranges taken: array<struct<first, until>> in words.
    No document is taken more than ``most_times``, at most 2. Equal input and
    seed give an equal mix; rows with one id are ordered by size. A document
    without words takes no part. Columns named as the new ones are replaced.
    """
    if not 0 < most_times <= 2:
        raise ValueError("most_times must be above 0 and at most 2")
    spark = docs.sparkSession
    work_root(spark)
    named = [F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")]
    # Counting words is dear, so the sizes are written once for all sums.
    sizes = docs.select(*named).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    path = new_work_dir(spark, "mix-sources")
    # Read back from a file, so that Spark knows its size and can choose how to join it.
    (source_targets(totals, weights, total_share, most_times)
     .withColumn("shards", F.floor(F.col("source_size") / SHARD_WORDS) + 1).write.parquet(path))
    sources = spark.read.parquet(path)

    def seeded(*cols: Column) -> Column:
        return F.xxhash64(F.lit(seed), *cols)

    def dealt(rows: DataFrame) -> DataFrame:
        found = sources.withColumnRenamed("source", "source_name")
        return (rows.join(found, F.col("source").eqNullSafe(F.col("source_name")))
                .withColumn("shard", F.pmod(seeded(F.col("id")), F.col("shards"))))

    cells = dealt(sizes).groupBy("source_no", "shard").agg(F.sum("size").alias("cell_size")).checkpoint()
    plan = cells.join(_shard_quotas(cells, sources), ["source_no", "shard"]).select(
        "source_no", "shard", "cell_size",
        F.least(F.col("quota") * BLOCK_WORDS, (F.col("cell_size") * most_times).cast("long")).alias("take"),
        (F.pmod(seeded(F.col("source_no"), F.col("shard")), F.greatest(F.lit(1), F.ceil(F.col("cell_size") / BLOCK_WORDS)))
         * BLOCK_WORDS).alias("begin"))
    new = ("source_size", "target", "taken", "runs")
    own = [c for c in docs.columns if c not in new]
    ring = Window.partitionBy("source_no", "shard").orderBy(seeded(F.lit("order"), F.col("id")), "id", "size")
    placed = dealt(docs.select(F.struct(*[docs[c] for c in own]).alias("row"), *named)).withColumn(
        "end", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("end") - F.col("size")

    def run(turn: int) -> Column:
        """The part of the document that is taken on one turn of the ring."""
        first = F.greatest(F.lit(0), F.col("begin") - start - turn * F.col("cell_size"))
        until = F.least(F.col("size"), F.col("begin") + F.col("take") - start - turn * F.col("cell_size"))
        return F.struct(first.cast("long").alias("first"), until.cast("long").alias("until"))

    return (placed.join(plan, ["source_no", "shard"])
            .withColumn("runs", F.filter(F.array(*[run(k) for k in range(3)]), lambda r: r["first"] < r["until"]))
            .withColumn("taken", F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["until"] - r["first"]))
            .select(*[F.col("row")[c].alias(c) for c in own], *new))


def taken_text(text: Column, size: Column, run: Column) -> Column:
    """The words of a text from ``run.first`` until ``run.until``, with the white space before each."""
    words = F.regexp_extract_all(text, F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    return F.when((run["first"] == 0) & (run["until"] == size), text).otherwise(
        F.array_join(F.slice(words, (run["first"] + 1).cast("int"), (run["until"] - run["first"]).cast("int")), ""))


def count_words(text: Column | str) -> Column:
    """The number of words in a text column; 0 where it is missing."""
    return F.size(words_of(F.col(text) if isinstance(text, str) else text)).cast("long")
