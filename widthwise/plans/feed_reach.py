"""How many different accounts each feeding system reached in any span of months.

The number of different accounts of two months can't be had from the numbers of
each, as accounts recur. So every batch leaves a small sketch of its accounts.
Sketches can be merged in any combination, which answers every span without
reading batch rows again, and a new batch only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.functions.parse import parse_key
from widthwise.session import new_work_dir
from widthwise.sources import files
from widthwise.sources.tables import read_table

# 2^14 registers: estimates lie within 0.8% of the exact number on average, and small numbers are almost exact.
SKETCH_SIZE = 14


def add_to_summary(spark: SparkSession, path: str, load_batches: DataFrame, batch_rows: DataFrame) -> None:
    """Add the batches that the summary at ``path`` lacks, reading only their rows.

    The summary has one row per batch: batch_id, source, month and accounts, a sketch.
    """
    new = load_batches
    if files.exists(spark, path):
        new = new.join(spark.read.parquet(path).select("batch_id"), "batch_id", "left_anti")
    reached = (batch_rows.join(new.select("batch_id"), "batch_id", "left_semi")
               .select("batch_id", parse_key("id_text").alias("id")).where(F.col("id").isNotNull())
               .groupBy("batch_id").agg(F.hll_sketch_agg("id", F.lit(SKETCH_SIZE)).alias("accounts")))
    (new.select("batch_id", "source", F.trunc("received_at", "month").alias("month")).join(reached, "batch_id", "left")
     .write.mode("append").parquet(path))


def reach_of_spans(summary: DataFrame) -> DataFrame:
    """The estimated number of different accounts for every source and span of months: source, from_month, to_month, accounts.

    Months run from the first to the last of all sources, also where a source was silent.
    """
    first, last = summary.agg(F.min("month"), F.max("month")).first()
    monthly = summary.where(F.col("accounts").isNotNull()).groupBy("source", "month").agg(
        F.hll_union_agg("accounts").alias("accounts"))

    def months(start, end):
        return F.explode(F.sequence(start, end, F.expr("interval 1 month")))

    end = F.lit(last).cast("date")
    spans = (summary.select("source").distinct()
             .select("source", months(F.lit(first).cast("date"), end).alias("from_month"))
             .select("source", "from_month", months(F.col("from_month"), end).alias("to_month"))
             .select("*", months(F.col("from_month"), F.col("to_month")).alias("month")))
    merged = spans.join(monthly, ["source", "month"], "left").groupBy("source", "from_month", "to_month").agg(
        F.hll_union_agg("accounts").alias("accounts"), F.count("accounts").alias("n"))
    return merged.select("source", "from_month", "to_month",
                         F.when(F.col("n") > 0, F.hll_sketch_estimate("accounts")).otherwise(0).cast("long").alias("accounts"))


def feed_reach(spark: SparkSession, root: str) -> DataFrame:
    """The reach of every source in every span of months, from a stored summary of all batches."""
    path = new_work_dir(spark, "feed-reach")
    add_to_summary(spark, path, read_table(spark, root, "load_batches"), read_table(spark, root, "batch_rows"))
    return reach_of_spans(spark.read.parquet(path))
