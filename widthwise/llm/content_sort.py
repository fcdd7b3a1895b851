"""Exact duplicates by sorting whole texts.

The rows are dealt over the cluster into ranges of their texts, with borders
from a sample, and each range is sorted, on disk if it is large. Equal texts
then stand side by side and are found by comparing neighbours in full. The sort
key is the opening of a text, its digest and the id. So the sampled borders stay
short, and a text with very many copies spans as many ranges as it needs; the
last text of a range is compared with the first of the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widthwise.session import work_root

OPENING = 64  # characters


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition, and pass on the first and last text.

    Takes id, digest, text and gives id, digest, run, edge.
    """
    run, last, held = -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield pa.RecordBatch.from_arrays(held, ["id", "text_sha256", "run", "edge"])
        texts = batch.column(2)
        new = np.ones(len(texts), bool)
        new[0] = last is None or texts[0].as_py() != last
        new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        edge = pa.array([texts[0].as_py() if last is None else None], texts.type)
        run, last = int(runs[-1]), texts[-1].as_py()
        held = [batch.column(0), batch.column(1), pa.array(runs, pa.int64()),
                pa.concat_arrays([edge, pa.nulls(len(texts) - 1, texts.type)])]
    if held is not None:
        held[3] = pa.concat_arrays([held[3][:-1], pa.array([last], held[3].type)])
        yield pa.RecordBatch.from_arrays(held, ["id", "text_sha256", "run", "edge"])


def _continued_runs(rows: DataFrame) -> DataFrame:
    """For each partition that begins within a run of an earlier one: part, and where that run starts.

    Only the texts at the borders are compared; there is one row per partition.
    """
    edges = rows.where(F.col("edge").isNotNull()).groupBy("part").agg(
        F.min_by("edge", "pos").alias("first"), F.max_by("edge", "pos").alias("last"), F.max("run").alias("last_run"))
    in_order = Window.orderBy("part")
    parts = edges.select("part", "last_run", F.lag("part").over(in_order).alias("previous"))
    goes_on = (parts.join(edges.select("part", "first"), "part")
               .join(edges.select(F.col("part").alias("previous"), "last"), "previous", "left")
               .select("part", "last_run", F.coalesce(F.col("first") == F.col("last"), F.lit(False)).alias("goes_on")))
    own = F.when(~F.col("goes_on") | (F.col("last_run") > 0), F.struct("part", F.col("last_run").alias("run")))
    start = F.last(own, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (goes_on.select("part", "goes_on", start.alias("start")).where("goes_on")
            .select(F.col("part").alias("later_part"), "start"))


def find_copies(docs: DataFrame, keep_largest: bool = False, id_col: str = "doc_id", text_col: str = "text",
                normalised: Column | None = None) -> DataFrame:
    """Say for every row which row of its text stays: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal if they are identical after normalising: ``normalised`` is
    an expression over the text, by default the text itself. A missing text
    counts as empty. The row with the smallest id stays, or the largest if
    asked; a row without an id only if all lack one. Of repeated ids with one
    text, one row is kept. Other columns are left out.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col) if normalised is None else normalised, F.lit(""))
    plain = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"), text.alias("text"))
    ranked = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    order = [F.left("text", F.lit(OPENING)), F.col("text_sha256"), ranked]
    kind = plain.schema["id"].dataType.simpleString()
    rows = (plain.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_runs, f"id {kind}, text_sha256 string, run long, edge string")
            .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos"))
            .checkpoint())
    runs = rows.groupBy("part", "run").agg(F.min(F.struct("pos", "id")).alias("first"), F.count("*").alias("n"))
    # at most one row per partition
    starts = F.broadcast(_continued_runs(rows))
    own = F.struct("part", "run")
    runs = runs.join(starts, (F.col("part") == F.col("later_part")) & (F.col("run") == 0), "left").select(
        own.alias("place"), F.coalesce("start", own).alias("start"), "first", "n")
    groups = runs.groupBy("start").agg(F.min("first").alias("keep"), F.sum("n").alias("group_size"))
    # A run lies within one partition, so no place has more rows than a range.
    decided = runs.select("place", "start").join(groups, "start").select("place", "keep", "group_size")
    return rows.join(decided, own == F.col("place")).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("pos") == F.col("keep.pos")).alias("kept"), "text_sha256")
