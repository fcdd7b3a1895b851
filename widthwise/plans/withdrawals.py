"""Withdraw a wrongly delivered batch from the loaded account table.

Only what the batch influenced is worked out again. These are the accounts that
its lines name and, as plain inserts are rejected for keys that are already
there, the insert batches after it that share such a key, with all accounts they
name in turn. For these accounts the lines of all other batches are applied anew
to the table as it was created; every other account keeps its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.operators.upsert import ACCEPTED, INSERT, apply_batches
from widthwise.plans.loads import REPORT_COLUMNS, checkpointer, lines_of_batches, loaded_store, write_report
from widthwise.sources.store import VersionedTable
from widthwise.sources.tables import read_table

WITHDRAWN = "withdrawn"


def _influenced(keys: DataFrame, insert_keys: DataFrame, checkpoint) -> tuple[DataFrame, DataFrame]:
    """The keys, with those of every insert batch that shares one with them, and these batches.

    insert_keys: the distinct (batch_id, id) of the insert batches that could be influenced.
    """
    count = keys.count()
    while True:
        batches = checkpoint(insert_keys.join(keys, "id", "left_semi").select("batch_id").distinct())
        more = insert_keys.join(batches, "batch_id", "left_semi").select("id")
        keys = checkpoint(keys.union(more).distinct())
        before, count = count, keys.count()
        if count == before:
            return keys, batches


def withdraw_batch(spark: SparkSession, store: VersionedTable, load_batches: DataFrame, batch_rows: DataFrame,
                   batch_id: int) -> int | None:
    """Commit the table as if the batch had never arrived, and record that it is withdrawn.

    Values that the batch overwrote come back, and accounts that only it wrote
    vanish. Insert batches that were rejected for its keys are decided again, and
    so are those that depend on them. No later load applies the batch, also if it
    was still pending. The counts of batches whose outcome stays are left as they
    were reported. Returns the new version's number, or None if the batch was
    withdrawn before.
    """
    latest, checkpoint = store.latest(), checkpointer(spark)
    if latest is None:
        raise FileNotFoundError("there is no table to withdraw a batch from")
    reports = store.reports()
    own = None if reports is None else reports.where(F.col("batch_id") == batch_id).first()
    if own is None:
        own_report = load_batches.where(F.col("batch_id") == batch_id).select("batch_id", "received_at", "load_mode")
        if own_report.isEmpty():
            raise ValueError(f"there is no batch {batch_id}")
    elif own["status"] == WITHDRAWN:
        return None
    else:
        own_report = reports.where(F.col("batch_id") == batch_id).drop("status", "inserted", "updated")
    unknown = [F.lit(None).cast("long").alias(c) for c in REPORT_COLUMNS
               if c not in (*own_report.columns, "status", "inserted", "updated")]
    zero = F.lit(0).cast("long")
    report = own_report.select("*", *unknown, F.lit(WITHDRAWN).alias("status"), zero.alias("inserted"), zero.alias("updated"))
    number = latest.number + 1
    table, report_path = store.staging(number)
    if own is None or own["status"] != ACCEPTED:
        write_report(report, number, report_path)
        store.commit(number, latest.table, report_path, 0, corrects=True)
        return number

    others = reports.where((F.col("batch_id") != batch_id) & (F.col("status") != WITHDRAWN))
    later = others.where((F.col("load_mode") == INSERT) & (F.col("bad_rows") == 0) & (F.col("apply_order") > own["apply_order"]))
    insert_keys = checkpoint(lines_of_batches(later, load_batches, batch_rows).select("batch_id", "id").distinct())
    keys = checkpoint(lines_of_batches(own_report, load_batches, batch_rows).select("id").distinct())
    keys, inserts = _influenced(keys, insert_keys, checkpoint)
    inserts = inserts.withColumn("again", F.lit(True))
    applied = checkpoint(others.join(inserts, "batch_id", "left").where((F.col("status") == ACCEPTED) | F.col("again"))
                         .select("batch_id", "received_at", "load_mode", "apply_order"))
    lines = lines_of_batches(applied, load_batches, batch_rows).join(keys, "id", "left_semi")
    start = spark.read.parquet(store.versions()[0].table)
    result = apply_batches(start.join(keys, "id", "left_semi"), lines, applied, checkpoint)
    decided = result.report.join(inserts.select("batch_id"), "batch_id", "left_semi")
    write_report(report.select(*REPORT_COLUMNS).union(decided.select(*REPORT_COLUMNS)), number, report_path)
    store.read().join(keys, "id", "left_anti").unionByName(result.table).write.mode("errorifexists").parquet(table)
    store.commit(number, table, report_path, 0, corrects=True)
    return number


def load_undo(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The loaded account table without one batch.

    Without ``batch_id`` it is the accepted batch with the most lines, the one
    with the lowest id if several have as many. If no batch was accepted, the
    table stays as it is.
    """
    store = loaded_store(spark, root)
    if batch_id is None:
        reports = store.reports()
        largest = reports and reports.where(F.col("status") == ACCEPTED).orderBy(F.desc("rows"), "batch_id").first()
        batch_id = largest and largest["batch_id"]
    if batch_id is not None:
        withdraw_batch(spark, store, read_table(spark, root, "load_batches"), read_table(spark, root, "batch_rows"), batch_id)
    return store.read()
