"""Apply load batches to a keyed table, as set operations over all batches at once.

Batches apply in arrival order. Whether a batch is accepted depends on its own
rows (a failing value, or a repeated key in a plain insert) and, for a plain
insert only, on whether one of its keys is already in the table. Keys are
never removed, so "in the table just before batch b" means "in the starting
table, or in some accepted batch ordered before b". That lets every batch be
decided with joins and per-key aggregates instead of one Spark job per batch:

1. Upsert batches are decided by their own rows.
2. Insert batches whose rows pass are rejected at once when a key is in the
   starting table or in an earlier accepted upsert.
3. The remaining inserts can only conflict with each other. Each round marks
   a batch accepted when no earlier undecided insert shares one of its keys,
   and rejected when an earlier accepted one does. The earliest undecided
   batch is always decided, and in practice one round decides them all.

The new table keeps, per key, the last row in (batch order, line order) of the
accepted batches, or else the starting table's. The last row is a per-key
``max`` over a struct, which Spark aggregates partially before the shuffle, so
a key that carries a large share of all rows is combined map-side rather than
in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widthwise.operators.ordinal import with_ordinal

UPSERT = "upsert"
INSERT = "insert"
ACCEPTED = "accepted"
REJECTED = "rejected"
TABLE_COLUMNS = ("id", "name", "state", "balance")


@dataclass(frozen=True)
class LoadResult:
    """The table after the batches, and one report row per batch."""

    table: DataFrame
    report: DataFrame


def apply_order(batches: DataFrame, offset: int = 0) -> DataFrame:
    """Batches with ``apply_order``: position in (received_at, batch_id) order.

    Positions start at ``offset + 1``; numbering runs in parallel over the
    sorted batches.
    """
    numbered = with_ordinal(batches, ["received_at", "batch_id"], "apply_order")
    return numbered.withColumn("apply_order", F.col("apply_order") + F.lit(offset))


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def _decide_inserts(pairs: DataFrame, candidates: DataFrame, checkpoint) -> DataFrame:
    """Accept or reject insert batches that conflict only with each other.

    ``pairs`` is ``(batch_id, apply_order, id)`` for the candidate batches,
    ``candidates`` is ``(batch_id, apply_order)``. Returns
    ``(batch_id, status)`` for every candidate. A batch without keys conflicts
    with none and is accepted.
    """
    undecided = None
    status = candidates.select("batch_id", F.lit(None).cast("string").alias("status"))
    while True:
        status = checkpoint(status)
        before, undecided = undecided, status.filter(F.col("status").isNull()).count()
        if undecided == 0:
            return status
        if undecided == before:
            raise RuntimeError(f"{undecided} insert batches can't be decided")
        tagged = pairs.join(status, "batch_id")
        per_key = tagged.groupBy("id").agg(
            F.min(F.when(F.col("status") == ACCEPTED, F.col("apply_order"))).alias("first_acc"),
            F.min(F.when(F.col("status").isNull(), F.col("apply_order"))).alias("first_open"))
        open_pairs = tagged.filter(F.col("status").isNull()).join(per_key, "id")
        decided = open_pairs.groupBy("batch_id").agg(
            F.max(F.col("first_acc") < F.col("apply_order")).alias("blocked"),
            F.max(F.col("first_open") < F.col("apply_order")).alias("waiting"))
        new = F.when(F.col("blocked"), F.lit(REJECTED)).when(
            ~F.coalesce("waiting", F.lit(False)), F.lit(ACCEPTED))
        status = status.join(decided, "batch_id", "left").select(
            "batch_id", F.coalesce(F.col("status"), new).alias("status"))


def apply_batches(current: DataFrame, lines: DataFrame, batches: DataFrame,
                  checkpoint=lambda df: df) -> LoadResult:
    """Apply ``batches`` in ``apply_order`` to the table ``current``.

    ``current`` has ``id, name, state, balance`` with unique keys. ``lines``
    are the conformed, distinct lines of these batches (``batch_id, seq, id,
    name, state, balance, bad``). ``batches`` has ``batch_id, received_at,
    load_mode, apply_order``. ``checkpoint`` cuts lineage: after the
    lines and key pairs, which every later step reads, and between rounds of
    the small per-batch decision tables.

    The report has one row per batch: ``batch_id``, ``received_at``,
    ``apply_order``, ``load_mode``, ``status``, ``rows`` (distinct lines),
    ``bad_rows``, ``key_conflicts`` (insert batches: lines whose key is in the
    table before the batch or on another line of it), ``inserted`` and
    ``updated`` (distinct keys of an accepted batch new to, or already in, the
    table before it).
    """
    # The conformed lines and the (batch, key) pairs feed every later step;
    # cutting lineage after each keeps the scan, conforming and de-duplication
    # of the raw rows to a single pass.
    lines = checkpoint(lines.select("batch_id", "seq", *TABLE_COLUMNS, "bad"))
    order = batches.select("batch_id", "received_at", "load_mode", "apply_order")

    stats = lines.groupBy("batch_id").agg(
        F.count("*").alias("rows"), _count_if(F.size("bad") > 0).alias("bad_rows"))
    # Distinct (batch, key) with the number of lines holding that key.
    keyed = (lines.filter(F.col("id").isNotNull())
             .groupBy("batch_id", "id").agg(F.count("*").alias("n")))
    repeats = keyed.groupBy("batch_id").agg(
        _count_if(F.col("n") > 1).alias("repeated_keys"))
    known = current.select("id").withColumn("in_start", F.lit(True))
    pairs = checkpoint(
        keyed.join(order.select("batch_id", "apply_order", "load_mode"), "batch_id")
        .join(known, "id", "left")
        .withColumn("in_start", F.coalesce("in_start", F.lit(False))))

    summary = checkpoint(
        order.join(stats, "batch_id", "left").join(repeats, "batch_id", "left").select(
            "batch_id", "received_at", "load_mode", "apply_order",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
            F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys")))
    passes = (F.col("bad_rows") == 0) & (
        (F.col("load_mode") == UPSERT) | (F.col("repeated_keys") == 0))
    upserts = summary.filter(passes & (F.col("load_mode") == UPSERT)).select("batch_id")
    inserts = summary.filter(passes & (F.col("load_mode") == INSERT)).select(
        "batch_id", "apply_order")

    first_upsert = (pairs.join(upserts, "batch_id", "left_semi")
                    .groupBy("id").agg(F.min("apply_order").alias("first_upsert")))
    insert_pairs = pairs.join(inserts, "batch_id", "left_semi").join(first_upsert, "id", "left")
    clashes = insert_pairs.groupBy("batch_id").agg(
        F.max(F.col("in_start") | F.coalesce(F.col("first_upsert") < F.col("apply_order"),
                                             F.lit(False))).alias("clash"))
    open_inserts = inserts.join(clashes.filter("clash"), "batch_id", "left_anti")
    open_pairs = insert_pairs.join(open_inserts.select("batch_id"), "batch_id", "left_semi") \
        .select("batch_id", "apply_order", "id")
    decided = _decide_inserts(open_pairs, open_inserts, checkpoint)

    accepted = checkpoint(
        upserts.union(decided.filter(F.col("status") == ACCEPTED).select("batch_id"))
        .withColumn("accepted", F.lit(True)))

    # Per key, the first accepted batch that holds it: the one that inserted it
    # unless the starting table already had it.
    acc_pairs = pairs.join(accepted, "batch_id", "left_semi")
    first_acc = acc_pairs.groupBy("id").agg(F.min("apply_order").alias("first_acc"))
    placed = pairs.join(first_acc, "id", "left").withColumn(
        "was_there", F.col("in_start") | F.coalesce(F.col("first_acc") < F.col("apply_order"),
                                                    F.lit(False)))
    counts = placed.join(accepted, "batch_id", "left").groupBy("batch_id").agg(
        _count_if(F.col("accepted") & ~F.col("was_there")).alias("inserted"),
        _count_if(F.col("accepted") & F.col("was_there")).alias("updated"),
        F.coalesce(F.sum(F.when(F.col("was_there") | (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("conflict_lines"))

    report = summary.join(accepted, "batch_id", "left").join(counts, "batch_id", "left").select(
        "batch_id", "received_at", "apply_order", "load_mode",
        F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        "rows", "bad_rows",
        F.when(F.col("load_mode") == INSERT, F.coalesce("conflict_lines", F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("key_conflicts"),
        F.when(F.col("accepted"), F.coalesce("inserted", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("inserted"),
        F.when(F.col("accepted"), F.coalesce("updated", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("updated"))

    incoming = (lines.join(accepted, "batch_id", "left_semi")
                .join(order.select("batch_id", "apply_order"), "batch_id")
                .select("id", "apply_order", "seq", "name", "state", "balance"))
    table = latest_per_key(current, incoming)
    return LoadResult(table, report)


def latest_per_key(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per key, the last incoming row by (``apply_order``, ``seq``), else the current one.

    Incoming rows are reduced to one per key first, so the table itself is
    joined once and never aggregated. Its keys are unique.
    """
    last = incoming.groupBy("id").agg(F.max(F.struct("apply_order", "seq", "name", "state",
                                                     "balance")).alias("w"))
    merged = current.select("id", F.struct("name", "state", "balance").alias("old")).join(
        last, "id", "full_outer")

    def value(column: str) -> Column:
        return F.when(F.col("w").isNotNull(), F.col(f"w.{column}")).otherwise(
            F.col(f"old.{column}")).alias(column)

    return merged.select("id", value("name"), value("state"), value("balance"))
