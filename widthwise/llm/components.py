"""Connected components of a large graph by alternating star joins.

Each round points every node's neighbours at the smallest node around it, first
at the larger neighbours and then at the smaller ones. Chains of links shorten
by about half a round, and a component ends as a star around its smallest node.
Every step is a join with one row per node, so a node with very many links is
spread over tasks, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widthwise.session import work_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("x")).select("x.a", "x.b")


def _large_star(links: DataFrame) -> DataFrame:
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (around.join(least, "a").where("b > a and b > m")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """links: from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).distinct())


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every linked node: the smallest node that it is connected with.

    links: two long columns. Links of a node with itself, repeated links and
    links with a missing end add nothing; nodes without others are not listed.
    """
    work_root(links.sparkSession)
    first, second = links.columns
    links = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where(F.col(first) != F.col(second)).distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "label").union(links.select("b", "b").distinct())
        before = state
        links = _small_star(_large_star(links)).checkpoint()
