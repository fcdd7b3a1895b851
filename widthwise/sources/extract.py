"""Text extracts: writing, publishing, reading back, previewing and listing.

An extract is a directory of text part files, one line per record and no
header or trailer. Writes go to a staging sibling first and are renamed into
place only once complete, so a failed write leaves the previous extract
readable. A replaced extract is set aside next to the new one as
``<path>.replaced-<stamp>`` for the operator's retention policy; the library
never deletes it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widthwise.sources import files

LINE_SEP = "\n"


def sibling(path: str, tag: str) -> str:
    """A fresh path beside ``path``, where a rename to it is cheap."""
    return f"{path}.{tag}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, staging: str, path: str) -> str | None:
    """Move a finished staging directory to ``path``.

    An existing ``path`` is first renamed aside; its new name is returned. If
    moving the staging copy fails, the old directory is moved back.
    """
    replaced = None
    if files.exists(spark, path):
        replaced = sibling(path, "replaced")
        files.rename(spark, path, replaced)
    try:
        files.rename(spark, staging, path)
    except Exception:
        if replaced is not None:
            files.rename(spark, replaced, path)
        raise
    return replaced


def write_extract(records: DataFrame, path: str, *, single_file: bool = False,
                  order_by: Sequence[str] = (), mode: str = "overwrite",
                  partitions: int | None = None,
                  check: Callable[[str], None] | None = None) -> str | None:
    """Write a DataFrame of ``record`` strings as a text extract at ``path``.

    ``single_file`` gathers all records into one part file. They are written as
    many parts in parallel, which are then joined, so no task handles the whole
    extract; only on storage that can't join files, such as object stores, one
    task writes it. With ``order_by`` the records are sorted by those columns,
    within the one file or over all part files, and the columns are dropped
    before writing.
    ``partitions`` sets the number of part files of a parallel extract.
    ``check`` is called with the path of the complete extract before it is
    published; if it raises, the previous extract stays.
    ``mode`` is ``overwrite`` (publish over an existing extract) or
    ``errorifexists``. Returns the path the replaced extract was moved to, if any.
    """
    spark = records.sparkSession
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode == "errorifexists" and files.exists(spark, path):
        raise FileExistsError(path)
    joined = single_file and files.can_join(spark, path)
    out = records
    if single_file and not joined:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    elif partitions is not None:
        out = out.repartition(partitions)
    staging = sibling(path, "staging")
    written = sibling(path, "parts") if joined else staging
    out.select("record").write.mode("errorifexists").option("lineSep", LINE_SEP).text(written)
    if joined:
        files.join_files(spark, written, f"{staging}/part-00000.txt")
        files.remove_folder(spark, written)
    if check is not None:
        check(staging)
    return publish(spark, staging, path)


def write_table(table: DataFrame, path: str) -> str | None:
    """Write a Parquet table at ``path`` in the way extracts are written."""
    staging = sibling(path, "staging")
    table.write.parquet(staging)
    return publish(table.sparkSession, staging, path)


def _lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", LINE_SEP).text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract as lines split at line feed only, without line numbers."""
    return spark.read.option("lineSep", LINE_SEP).text(path).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract as ``(line_no, line)`` with line numbers in file order.

    Lines split at line feed only, so a carriage return stays in its line.
    Each file split is numbered in parallel: a small table of per-split line
    counts gives every split its offset, without sorting or shuffling the lines.
    """
    lines = _lines_with_position(spark, path)
    splits = lines.groupBy("_file", "_block").agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lines.join(F.broadcast(offsets), ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line")


def preview(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines of an extract in file order, as ``(line_no, line)``.

    Planned as a top-k over file position, so only ``n`` lines per split
    travel to the final task.
    """
    head = _lines_with_position(spark, path).orderBy("_file", "_block", "_pos").limit(n)
    w = Window.orderBy("_file", "_block", "_pos")
    return head.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def listing(spark: SparkSession, path: str) -> DataFrame:
    """One row describing an extract: ``files``, ``bytes`` and ``lines``.

    Counts non-empty data files; marker files and empty parts are left out.
    ``lines`` is the number of line feeds, counted by a distributed scan.
    """
    per_file = spark.read.option("lineSep", LINE_SEP).text(path).groupBy(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
    ).agg(F.count("*").alias("lines"))
    return per_file.agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
