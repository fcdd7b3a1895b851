"""Numbering the rows of each group in order, without gathering a group in one task.

All rows are sorted over the cluster by group and order, so a large group spans
several sorted partitions. Each partition counts its rows of each group, and
those counts say where it goes on numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widthwise.session import work_root


def number_in_groups(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add group_no, group_size and no, the place in the group from 0.

    group_no is a number that no other group has; a missing group value is a
    group too. Missing values come first in order. The result reads a written
    copy, so later steps see the same numbers. ``rows`` must not have the new
    columns, nor part_ or pos_.
    """
    work_root(rows.sparkSession)
    placed = rows.orderBy(F.col(group).asc_nulls_first(), *[c.asc_nulls_first() for c in order]).select(
        "*", F.spark_partition_id().alias("part_"), F.monotonically_increasing_id().alias("pos_")).checkpoint()
    whole = Window.partitionBy(group)
    before = whole.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("part_", group).agg(F.min("pos_").alias("first"), F.count("*").alias("n")).select(
        F.col("part_").alias("piece_part"), F.col(group).alias("piece_group"), "first",
        F.min("first").over(whole).alias("group_no"), F.sum("n").over(whole).alias("group_size"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return (placed.join(pieces, (F.col("part_") == F.col("piece_part")) & F.col(group).eqNullSafe(F.col("piece_group")))
            .select(*[placed[c] for c in rows.columns], "group_no", "group_size",
                    (F.col("pos_") - F.col("first") + F.col("earlier")).alias("no")))
