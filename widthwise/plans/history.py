"""What a load did to single accounts: their versions, and changes applied out of order.

Each function takes a session and the folder holding the input tables
(``accounts``, ``load_batches``, ``batch_rows`` as Parquet) and runs the load
first, so its results follow from the batches that were accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widthwise.functions.parse import parse_key
from widthwise.operators import conform
from widthwise.operators.upsert import ACCEPTED
from widthwise.plans.loads import loaded_store
from widthwise.sources.store import VersionedTable
from widthwise.sources.tables import read_table

VALUES = ("name", "state", "balance")


def accepted_batches(store: VersionedTable) -> DataFrame:
    """The accepted batches with their place in the apply order; none if nothing was loaded."""
    reports = store.reports()
    if reports is None:
        return store.spark.createDataFrame([], "batch_id long, apply_order long, received_at timestamp")
    return reports.where(F.col("status") == ACCEPTED).select(
        "batch_id", "apply_order", F.col("received_at").cast("timestamp").alias("received_at"))


def versions_of_accounts(start: DataFrame, lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every version an account had: (id, version, batch_id, valid_from, valid_to, name, state, balance).

    start: the accounts before the load. lines: conformed lines. accepted: the
    accepted batches with apply_order and received_at. A batch makes at most one
    version of an account, from its last line, and none if it changes no value.
    Lines are reduced to that before accounts are ordered, so an account has at
    most one row for each batch in its window.
    """
    last = (lines.select("batch_id", "id", "seq", *VALUES).join(accepted, "batch_id")
            .groupBy("id", "apply_order", "batch_id", "received_at")
            .agg(F.max(F.struct("seq", *VALUES)).alias("last"))
            .select("id", "apply_order", "batch_id", F.col("received_at").alias("valid_from"),
                    *[f"last.{c}" for c in VALUES]))
    before = start.select("id", F.lit(0).cast("long").alias("apply_order"), F.lit(None).cast("long").alias("batch_id"),
                          F.lit(None).cast("timestamp").alias("valid_from"), *VALUES)
    in_order = Window.partitionBy("id").orderBy("apply_order")
    now = F.struct(*VALUES)
    changes = (before.unionByName(last).withColumn("earlier", F.lag(now).over(in_order))
               .where(F.col("earlier").isNull() | ~now.eqNullSafe(F.col("earlier"))))
    return changes.select("id", F.row_number().over(in_order).cast("long").alias("version"), "batch_id", "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"), *VALUES)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every account with the time it held, written next to the loaded table.

    The versions without an end are the table as loaded.
    """
    store = loaded_store(spark, root)
    lines = conform.conformed_lines(read_table(spark, root, "batch_rows"), read_table(spark, root, "load_batches"))
    start = spark.read.parquet(store.versions()[0].table)
    path = f"{store.root}/history"
    versions_of_accounts(start, lines, accepted_batches(store)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose row in place was changed earlier than another row the load applied before it.

    Gives the row in place and the account's latest changed row. Both come from
    one aggregation by account, which copies of a line don't affect.
    """
    accepted = accepted_batches(loaded_store(spark, root)).select("batch_id", "apply_order")
    rows = read_table(spark, root, "batch_rows").select(
        "batch_id", "seq", parse_key("id_text").alias("id"), F.col("changed_at").cast("timestamp").alias("changed_at"))
    found = rows.join(accepted, "batch_id").groupBy("id").agg(
        F.max(F.struct("apply_order", "seq", "batch_id", "changed_at")).alias("placed"),
        F.max(F.struct("changed_at", "apply_order", "seq", "batch_id")).alias("newest"))
    return found.where("newest.changed_at > placed.changed_at").select(
        "id", "placed.batch_id", "placed.seq", "placed.changed_at", F.col("newest.batch_id").alias("newest_batch_id"),
        F.col("newest.seq").alias("newest_seq"), F.col("newest.changed_at").alias("newest_changed_at"))
