"""Consecutive 1-based positions in a sort order, computed in parallel.

A window ``row_number`` without a partition would pull every row into one
task. Instead the rows are range-sorted, each sorted partition counts its
rows, and a table of per-partition offsets (one row per partition) is
broadcast back, so every partition numbers its own rows. The sorted rows are
written once to the checkpoint folder: sorting again for the counts could cut
the ranges elsewhere, and the numbers would not fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widthwise.session import work_root


def with_ordinal(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add column ``name`` with each row's 1-based position in ``order_by`` order.

    The order should be total (unique keys) so positions are deterministic.
    """
    work_root(df.sparkSession)
    tagged = df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos")).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"),
                                         F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per sorted partition: bounded by the shuffle partition count.
    joined = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))
