"""Keep the account table, and its extract, current from batch lines arriving as a stream.

A batch is applied once all its lines and all earlier batches are in. Every
micro-batch writes down the lines of all batches that are still open: those
left over from the micro-batch before and those that just arrived. Then it
applies the batches that are now complete through the ordinary load run, which
commits a new table version. So a micro-batch reads no line of a batch that was
applied before it, however long the stream has run. The load run skips batches
that an earlier commit already processed, so a replayed micro-batch or a
redelivered line changes nothing. Progress lives in the stream's checkpoint and
in the table's commit log.

A stream can also keep a text extract of the table. Each export leaves a mark
with the number of the table version it shows. A stop between a commit and its
export leaves the commit without a mark, and the next start exports it before
it waits for new lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widthwise.operators import conform
from widthwise.operators.encode import encode
from widthwise.operators.layout import DEFAULT_LAYOUT
from widthwise.plans.loads import create_if_absent, pending_batches, run_load
from widthwise.sources import files
from widthwise.sources.extract import write_extract
from widthwise.sources.store import VersionedTable


def _open_lines(spark: SparkSession, store: VersionedTable, pending: DataFrame, lines: DataFrame, epoch: int) -> DataFrame:
    """Write down the lines of all batches still open as of micro-batch ``epoch``, and read them back.

    A replayed micro-batch takes what it wrote the first time. Each attempt has
    a folder of its own, so one that was stopped midway is left as it is.
    """
    def written(number: int) -> str | None:
        folder = f"{store.root}/open-lines/{number:012d}"
        done = [f"{folder}/{name}" for name in files.folders(spark, folder) if files.exists(spark, f"{folder}/{name}/_SUCCESS")]
        return done[0] if done else None

    if written(epoch) is None:
        earlier = written(epoch - 1)
        if earlier is not None:
            lines = spark.read.schema(lines.schema).parquet(earlier).unionByName(lines)
        (lines.join(pending.select("batch_id"), "batch_id", "left_semi").select(*lines.columns)
         .write.option("compression", "zstd").parquet(f"{store.root}/open-lines/{epoch:012d}/{uuid.uuid4().hex}"))
    return spark.read.schema(lines.schema).parquet(written(epoch))


def ready_batches(pending: DataFrame, received: DataFrame) -> DataFrame:
    """The pending batches that can be applied now, in arrival order without a gap.

    ``pending`` carries ``line_count``, how many distinct lines each batch has.
    A batch is ready when all of them are in and every earlier one is ready too.
    """
    counts = received.select("batch_id", "seq").distinct().groupBy("batch_id").agg(F.count("*").alias("_in"))
    open_ = pending.join(counts, "batch_id", "left").filter(F.coalesce("_in", F.lit(0)) < F.col("line_count"))
    first = open_.agg(F.min(F.struct("received_at", "batch_id")).alias("_first"))  # one row
    place = F.struct("received_at", "batch_id")
    return (pending.join(F.broadcast(first), F.col("_first").isNull() | (place < F.col("_first")))
            .drop("_first"))


def apply_micro_batch(spark: SparkSession, store: VersionedTable, load_batches: DataFrame,
                      lines: DataFrame, epoch: int) -> None:
    """Keep one micro-batch of lines and apply the batches that are ready."""
    pending = pending_batches(store, load_batches)
    open_lines = _open_lines(spark, store, pending, lines.select(*conform.RAW_COLUMNS), epoch)
    run_load(spark, store, ready_batches(pending, open_lines), open_lines)


def refresh_extract(spark: SparkSession, store: VersionedTable, path: str) -> int | None:
    """Export the latest committed table to ``path`` by the default layout, unless that was done before.

    Returns the exported version's number, or None if the extract was up to date.
    """
    latest, marks = store.latest(), f"{store.root}/_exports"
    if latest is None or files.exists(spark, f"{marks}/{latest.number:010d}"):
        return None
    write_extract(encode(spark.read.parquet(latest.table), DEFAULT_LAYOUT), path, single_file=True)
    files.write_marker(spark, f"{marks}/{latest.number:010d}", path)
    return latest.number


def start_load_stream(spark: SparkSession, source: str, schema, store_root: str,
                      accounts: DataFrame, load_batches: DataFrame, checkpoint: str, *,
                      extract: str | None = None, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start a stream that applies batch files from ``source`` to the table at ``store_root``.

    ``checkpoint`` keeps the stream's progress; a restarted stream with the
    same checkpoint continues after the last committed micro-batch. By
    default a micro-batch takes every file that has arrived; with
    ``files_per_trigger`` it takes at most that many. ``load_batches`` says in
    ``line_count`` how many distinct lines each batch has: a batch waits until
    all of them and all earlier batches are in, however its files are split.
    With ``extract``, a text extract of the table is kept at that path: it is
    replaced after every commit, and at the start if the last one was missed.
    """
    store = VersionedTable(spark, store_root)
    create_if_absent(store, accounts)

    def process(lines: DataFrame, epoch: int) -> None:
        apply_micro_batch(spark, store, load_batches, lines, epoch)
        if extract is not None:
            refresh_extract(spark, store, extract)

    if extract is not None:
        refresh_extract(spark, store, extract)
    stream = _file_stream(spark, source, schema, files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_quarantine_stream(spark: SparkSession, source: str, schema, load_batches: DataFrame,
                            table: str, checkpoint: str, *,
                            files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start a stream that appends failing batch lines to the quarantine table at ``table``.

    Lines are deduplicated on ``(batch_id, seq)`` with state kept in the
    checkpoint, so a copy arriving in a later micro-batch adds nothing. The
    file sink commits each micro-batch exactly once.
    """
    stream = _file_stream(spark, source, schema, files_per_trigger)
    joined = stream.join(conform.column_lists(load_batches).select("batch_id", "has_balance"),
                         "batch_id")
    # Only failing lines are remembered to tell copies, so the state stays small.
    failing = conform.conform_columns(joined).filter(F.size("bad") > 0).select(
        "batch_id", "seq",
        F.col("raw_id_text").alias("id_text"), F.col("raw_name").alias("name"),
        F.col("raw_state").alias("state"), F.col("raw_balance_text").alias("balance_text"),
        "bad").dropDuplicates(["batch_id", "seq"])
    writer = (failing.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _file_stream(spark: SparkSession, source: str, schema,
                 files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)
