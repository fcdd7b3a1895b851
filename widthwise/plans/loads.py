"""Load jobs: keep the account table current from received batch files.

The table lives as committed versions (``widthwise.sources.store``). A load
run reads the latest version and the batches not yet processed, decides and
applies them all together (``widthwise.operators.upsert``), writes the new
table and a report of the processed batches to a fresh place, and commits.
A run that stops before its commit leaves no trace a reader or a later run
would see, so rerunning applies the same batches in full; a rerun with no new
batches commits nothing.

Each job function takes a session and the folder holding the input tables
(``accounts``, ``load_batches``, ``batch_rows`` as Parquet) and returns a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.operators import conform
from widthwise.operators.upsert import (ACCEPTED, INSERT, UPSERT, apply_batches,
                                        apply_order, latest_per_key)
from widthwise.session import new_work_dir
from widthwise.sources.store import VersionedTable
from widthwise.sources.tables import ACCOUNTS, read_table

REPORT_COLUMNS = ("batch_id", "received_at", "apply_order", "load_mode", "status", "rows",
                  "bad_rows", "key_conflicts", "inserted", "updated")


def checkpointer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Writes a table down and reads it back. Parquet takes a fraction of the space of Spark's own checkpoints."""
    def written(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "load-step")
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return written


def create_if_absent(store: VersionedTable, initial: DataFrame) -> bool:
    """Commit ``initial`` as version 0 unless the table exists; True if created."""
    if store.exists():
        return False
    table, _ = store.staging(0)
    ACCOUNTS.conform_types(initial).write.mode("errorifexists").parquet(table)
    store.commit(0, table, None, 0)
    return True


def pending_batches(store: VersionedTable, load_batches: DataFrame) -> DataFrame:
    """Batches no committed version has processed yet."""
    done = store.reports()
    if done is None:
        return load_batches
    return load_batches.join(done.select("batch_id"), "batch_id", "left_anti")


def lines_of_batches(chosen: DataFrame, load_batches: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """The conformed lines of the batches in ``chosen``.

    Their raw lines are picked before copies are removed, so no line of any
    other batch is shuffled.
    """
    ids = chosen.select("batch_id")
    return conform.conformed_lines(batch_rows.join(ids, "batch_id", "left_semi"),
                                   load_batches.join(ids, "batch_id", "left_semi"))


def write_report(report: DataFrame, number: int, path: str) -> None:
    """Write what version ``number`` did with each of its batches."""
    report.select(*REPORT_COLUMNS, F.lit(number).alias("version")).write.mode("errorifexists").parquet(path)


def run_load(spark: SparkSession, store: VersionedTable, load_batches: DataFrame,
             batch_rows: DataFrame, *, max_batches: int | None = None,
             before_commit: Callable[[str, str], None] | None = None) -> int | None:
    """Apply the pending batches to the latest version and commit the result.

    ``max_batches`` bounds one run to the first that many pending batches in
    apply order; the rest wait for the next run. ``before_commit`` is called
    with the staged table and report paths just before the commit. Returns
    the committed version number, or None when nothing was pending.
    """
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError("create the table before loading")
    checkpoint = checkpointer(spark)
    processed = latest.total
    pending = pending_batches(store, load_batches).select(
        "batch_id", "received_at", "load_mode")
    ordered = checkpoint(apply_order(pending, offset=processed))
    if max_batches is not None:
        ordered = ordered.filter(F.col("apply_order") <= processed + max_batches)
    count = ordered.count()
    if count == 0:
        return None
    lines = lines_of_batches(ordered, load_batches, batch_rows)
    current = store.read()
    result = apply_batches(current, lines, ordered, checkpoint)
    number = latest.number + 1
    table, report = store.staging(number)
    write_report(result.report, number, report)
    result.table.write.mode("errorifexists").parquet(table)
    if before_commit is not None:
        before_commit(table, report)
    store.commit(number, table, report, count)
    return number


def load(spark: SparkSession, store_root: str, accounts: DataFrame, load_batches: DataFrame,
         batch_rows: DataFrame, *, max_batches: int | None = None) -> VersionedTable:
    """Create the table from ``accounts`` if absent, then apply pending batches.

    With ``max_batches`` the batches are applied in runs of at most that
    many, each committed on its own.
    """
    store = VersionedTable(spark, store_root)
    create_if_absent(store, accounts)
    while run_load(spark, store, load_batches, batch_rows,
                   max_batches=max_batches) is not None:
        if max_batches is None:
            break
    return store


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "accounts"), read_table(spark, root, "load_batches"),
            read_table(spark, root, "batch_rows"))


def loaded_store(spark: SparkSession, root: str) -> VersionedTable:
    """A fresh table store holding the result of loading every batch."""
    accounts, batches, rows = _inputs(spark, root)
    return load(spark, new_work_dir(spark, "accounts-table"), accounts, batches, rows)


# --- whole jobs -------------------------------------------------------------

def load_job(spark: SparkSession, root: str) -> DataFrame:
    """The account table after every batch, as committed."""
    return loaded_store(spark, root).read()


def load_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: apply position, accepted or rejected, lines, inserted and updated keys."""
    report = loaded_store(spark, root).reports()
    return report.select("batch_id", "apply_order", "status", "rows", "inserted", "updated")


def load_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected batches with their failing lines and key conflicts.

    The list is also written next to the loaded table.
    """
    store = loaded_store(spark, root)
    rejected = store.reports().filter(F.col("status") != ACCEPTED).select(
        "batch_id", F.col("received_at").cast("timestamp").alias("received_at"),
        "bad_rows", "key_conflicts")
    path = f"{store.root}/rejections"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_one_batch(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The account table after applying one batch alone.

    Without ``batch_id`` the first batch in apply order is taken.
    """
    accounts, batches, rows = _inputs(spark, root)
    if batch_id is None:
        first = batches.orderBy("received_at", "batch_id").select("batch_id").first()
        if first is None:
            return ACCOUNTS.conform_types(accounts)
        batch_id = first["batch_id"]
    one = batches.filter(F.col("batch_id") == F.lit(batch_id))
    store = load(spark, new_work_dir(spark, "one-batch"), accounts, one, rows)
    return store.read()


def append_with_key_check(spark: SparkSession, root: str) -> DataFrame:
    """The account table after the plain-insert batches alone, each whole or not at all."""
    accounts, batches, rows = _inputs(spark, root)
    inserts = batches.filter(F.col("load_mode") == INSERT)
    return load(spark, new_work_dir(spark, "inserts"), accounts, inserts, rows).read()


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Every valid upsert line merged by key, the last in arrival order winning.

    Unlike ``load_job`` a batch is not rejected for its failing lines; only
    the failing lines themselves are left out.
    """
    accounts, batches, rows = _inputs(spark, root)
    ordered = apply_order(batches.filter(F.col("load_mode") == UPSERT)
                          .select("batch_id", "received_at", "load_mode"))
    lines = conform.conformed_lines(rows, batches).filter(F.size("bad") == 0)
    incoming = lines.join(ordered.select("batch_id", "apply_order"), "batch_id").select(
        "id", "apply_order", "seq", "name", "state", "balance")
    return latest_per_key(ACCOUNTS.conform_types(accounts), incoming)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts plus every valid line of plain-insert batches, without a key check."""
    accounts, batches, rows = _inputs(spark, root)
    lines = conform.conformed_lines(rows, batches).filter(
        (F.col("load_mode") == INSERT) & (F.size("bad") == 0))
    return ACCOUNTS.conform_types(accounts).unionByName(
        ACCOUNTS.conform_types(lines.select("id", "name", "state", "balance")))


def batch_last_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Within each upsert batch, the last valid line of each key."""
    _, batches, rows = _inputs(spark, root)
    lines = conform.conformed_lines(rows, batches).filter(
        (F.col("load_mode") == UPSERT) & (F.size("bad") == 0))
    last = lines.groupBy("batch_id", "id").agg(
        F.max(F.struct("seq", "name", "state", "balance")).alias("w"))
    return last.select("batch_id", "id", "w.seq", "w.name", "w.state", "w.balance")


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: raw lines, distinct lines, valid lines and distinct keys."""
    _, batches, rows = _inputs(spark, root)
    raw = rows.groupBy("batch_id").agg(F.count("*").alias("raw_rows"))
    lines = conform.conformed_lines(rows, batches)
    per = lines.groupBy("batch_id").agg(
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.size("bad") == 0, 1).otherwise(0)).alias("valid_rows"),
        F.count_distinct("id").alias("keys"))
    out = batches.select("batch_id", "source", "load_mode").join(raw, "batch_id", "left") \
        .join(per, "batch_id", "left")
    return out.select("batch_id", "source", "load_mode",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("raw_rows", "distinct_rows", "valid_rows", "keys")])


def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch lines delivered more than once, with the number of copies."""
    rows = read_table(spark, root, "batch_rows")
    return (rows.groupBy("batch_id", "seq").agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


def target_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the key, required-column and length rules in the loaded table."""
    return constraint_violations(load_job(spark, root))


def constraint_violations(table: DataFrame) -> DataFrame:
    """One row per broken rule of the account table contract: ``rule``, ``id``."""
    t = table.select("id", "name", "state")
    repeats = (t.filter(F.col("id").isNotNull()).groupBy("id").count()
               .filter(F.col("count") > 1).select(F.lit("key_repeat").alias("rule"), "id"))
    rules = F.array(
        F.when(F.col("id").isNull(), F.lit("key_null")),
        F.when(F.col("name").isNull(), F.lit("name_null")),
        F.when(F.length("name") > ACCOUNTS.max_length["name"], F.lit("name_length")),
        F.when(F.col("state").isNull(), F.lit("state_null")),
        F.when(F.length("state") > ACCOUNTS.max_length["state"], F.lit("state_length")))
    per_row = t.select(F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"),
                       F.when(F.col("id").isNotNull(), F.col("id")).alias("id"))
    return per_row.unionByName(repeats)


def create_table_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Create the typed account table, fill it, create it again, read it back."""
    from widthwise.sources.tables import create_table_if_absent as create, insert_into
    accounts = read_table(spark, root, "accounts")
    location = new_work_dir(spark, "accounts-sql")
    name = "accounts_" + location.rsplit("-", 1)[-1]
    create(spark, ACCOUNTS, name, location)
    insert_into(accounts, ACCOUNTS, name)
    create(spark, ACCOUNTS, name, location)
    return spark.table(name)
