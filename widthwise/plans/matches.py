"""Account holders whose names are likely misspellings of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.operators.similar_names import compared_name, similar_pairs
from widthwise.plans.loads import checkpointer
from widthwise.sources.tables import read_table


def account_matches(spark: SparkSession, root: str) -> DataFrame:
    """Similar names among all accounts, with how many accounts have each, for review."""
    spelt = read_table(spark, root, "accounts").groupBy("name").agg(F.count("*").alias("accounts"))
    # Written down, as the search reads the names several times.
    counted = checkpointer(spark)(spelt.groupBy(compared_name("name").alias("name")).agg(F.sum("accounts").alias("accounts")))
    pairs = similar_pairs(counted.select("name"))
    for side in ("a", "b"):
        pairs = pairs.join(counted.toDF(f"name_{side}", f"accounts_{side}"), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "accounts_a", "accounts_b")
