"""Export jobs: account and table extracts by fixed-width layouts.

Each function takes a session and the folder holding the input tables
(``accounts``, ``layouts``, ``orders``, ``lineitem``, ``events`` as Parquet)
and returns a DataFrame. Jobs that write an extract write it under the
session's shared work folder (``spark.checkpoint.dir``) and publish it with a
rename, so the previous extract survives a failed write.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widthwise.functions.text import space_pad, to_text, zero_pad
from widthwise.operators.encode import encode, encode_many, field_columns, project
from widthwise.operators.layout import (DEFAULT_LAYOUT, Layout, collect_layouts,
                                        parse_layouts)
from widthwise.operators.ordinal import with_ordinal
from widthwise.session import extract_path
from widthwise.sources import extract, jdbc
from widthwise.sources.tables import ACCOUNTS, read_table

# Tables a stored layout may target, in the order they are tried.
TARGET_TABLES = ("accounts", "orders", "lineitem", "events")


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in TARGET_TABLES}


def validated_layouts(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    return parse_layouts(read_table(spark, root, "layouts"),
                         {t: df.columns for t, df in tables.items()})


def stored_layout(spark: SparkSession, root: str, name: str) -> Layout:
    """A valid stored layout by name."""
    found = collect_layouts(validated_layouts(spark, root), names=[name])
    if not found:
        raise ValueError(f"no valid layout named {name!r}")
    return found[0]


def export_accounts(accounts: DataFrame, path: str, *, layout: Layout = DEFAULT_LAYOUT,
                    single_file: bool = True, ordered: bool = False,
                    partitions: int | None = None) -> DataFrame:
    """Encode accounts by ``layout``, publish the extract at ``path``.

    Returns ``(id, record)``; ``id`` is not part of the extract.
    """
    records = encode(accounts, layout, keep=["id"])
    extract.write_extract(records, path, single_file=single_file,
                          order_by=["id"] if ordered else (), partitions=partitions)
    return records


@dataclass(frozen=True)
class ExportSettings:
    """What to export, by which layout and to where.

    source: a Parquet path, or the name of a catalog table if it has no slash.
    layout_file: a layout as JSON, on the machine that starts the job.
    output: the folder of the extract, which replaces the one there.
    """

    source: str
    layout_file: str
    output: str

    @staticmethod
    def from_env(env: Mapping[str, str] = os.environ) -> ExportSettings:
        """Settings from EXPORT_SOURCE, EXPORT_LAYOUT and EXPORT_OUTPUT."""
        return ExportSettings(env["EXPORT_SOURCE"], env["EXPORT_LAYOUT"], env["EXPORT_OUTPUT"])


def export_by_settings(spark: SparkSession, settings: ExportSettings) -> DataFrame:
    """Export any table as one part file; the earlier extract stays if this fails.

    A layout name that the table lacks fails the job before anything is written.
    """
    source = spark.read.parquet(settings.source) if "/" in settings.source else spark.table(settings.source)
    records = encode(source, Layout.from_file(settings.layout_file))
    extract.write_extract(records, settings.output, single_file=True)
    return records


# --- whole jobs -------------------------------------------------------------

def export_account_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The account profiles, with contact and address fields from inside their structs."""
    layout = Path(__file__).parent / "layouts" / "account_profiles.json"
    return export_by_settings(spark, ExportSettings(f"{root}/account_profiles.parquet", str(layout),
                                                    extract_path(spark, "account-profiles")))


def export_job(spark: SparkSession, root: str) -> DataFrame:
    """Every account as one default-layout record, published as one part file."""
    accounts = read_table(spark, root, "accounts")
    return export_accounts(accounts, extract_path(spark, "export"))


def export_ordered_extract(spark: SparkSession, root: str) -> DataFrame:
    """The account extract as one file in ascending id, with each record's position."""
    accounts = read_table(spark, root, "accounts")
    records = export_accounts(accounts, extract_path(spark, "ordered"), ordered=True)
    return with_ordinal(records, ["id"], "record_no").select("record_no", "id", "record")


def export_parallel_extract(spark: SparkSession, root: str) -> DataFrame:
    """The account extract as many part files written in parallel, and checked.

    The accounts are spread over as many parts as the session runs tasks at a
    time, two at least. The files are read back, and the job fails unless they
    hold the lines of exactly the records that were encoded. Returns
    ``(id, record)``.
    """
    accounts = read_table(spark, root, "accounts")
    path = extract_path(spark, "parallel")
    records = encode(accounts, DEFAULT_LAYOUT, keep=["id"])
    parts = max(2, spark.sparkContext.defaultParallelism)
    extract.write_extract(records, path, partitions=parts)
    # A record with line breaks is read back as several lines.
    sent = records.select(F.explode(F.split("record", "\n", -1)).alias("line"))
    if fingerprint(sent) != fingerprint(extract.read_lines(spark, path)):
        raise RuntimeError(f"the extract at {path} does not hold the records sent")
    return records


def fingerprint(lines: DataFrame) -> tuple:
    """The number of lines and the sum of their hashes, the same in any order."""
    return tuple(lines.agg(F.count("*"), F.sum(F.xxhash64("line").cast("decimal(38,0)"))).first())


def _folder_name(value: str) -> str:
    """A text as part of a folder's name, in the way Spark writes and reads the values of partition columns."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__"


def export_all_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid stored layout applied to its target table, one extract each.

    Each extract is a directory of its own, written straight from the scan: one
    write for all layouts would have to sort their records by layout first, and
    large tables would spill them to disk. In the result, layouts sharing a
    target are encoded in one scan of that table. Invalid layouts are skipped, and their names are written beside the
    extracts as ``layouts-rejected``; ``layout_validation`` says why.
    """
    tables = _tables(spark, root)
    validated = validated_layouts(spark, root)
    extract.write_table(validated.filter(~F.coalesce("valid", F.lit(False))).select("layout_name"),
                        extract_path(spark, "layouts-rejected"))
    layouts = collect_layouts(validated)
    parts = []
    for target in TARGET_TABLES:
        mine = [lay for lay in layouts if lay.target == target]
        if mine:
            parts.append(encode_many(tables[target], mine))
    if not parts:
        return spark.createDataFrame([], "layout_name string, record string")
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p)
    path = extract_path(spark, "layouts")
    staging = extract.sibling(path, "staging")  # a new one, as a failed run leaves its own behind
    for layout in layouts:
        folder = f"{staging}/layout_name={_folder_name(layout.name)}"
        encode(tables[layout.target], layout).write.mode("append").option("lineSep", "\n").text(folder)
    extract.publish(spark, staging, path)
    return records


def export_lineitem_extract(spark: SparkSession, root: str) -> DataFrame:
    """The order-line table encoded by its stored layout, written as one extract."""
    layout = stored_layout(spark, root, "lineitem_ext")
    records = encode(read_table(spark, root, "lineitem"), layout)
    extract.write_extract(records, extract_path(spark, "lineitem"))
    return records


def export_events_extract(spark: SparkSession, root: str) -> DataFrame:
    """The event table encoded by its stored layout, written as one extract."""
    layout = stored_layout(spark, root, "events_ext")
    records = encode(read_table(spark, root, "events"), layout)
    extract.write_extract(records, extract_path(spark, "events"))
    return records


# --- reading extracts back --------------------------------------------------

def _ordered_extract_path(spark: SparkSession, root: str) -> str:
    accounts = read_table(spark, root, "accounts")
    path = extract_path(spark, "ordered")
    export_accounts(accounts, path, ordered=True)
    return path


def extract_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 lines of the id-ordered extract, read from storage."""
    return extract.preview(spark, _ordered_extract_path(spark, root), 20)


def extract_readback(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the id-ordered extract in file order, read from storage."""
    return extract.read_numbered_lines(spark, _ordered_extract_path(spark, root))


def extract_listing(spark: SparkSession, root: str) -> DataFrame:
    """Part files, bytes and lines of the extract ``export_job`` writes."""
    accounts = read_table(spark, root, "accounts")
    path = extract_path(spark, "export")
    export_accounts(accounts, path)
    return extract.listing(spark, path)


def single_file_output(spark: SparkSession, root: str) -> DataFrame:
    """Records encoded in parallel and gathered into one part file, then measured."""
    accounts = read_table(spark, root, "accounts")
    path = extract_path(spark, "single")
    export_accounts(accounts.repartition(max(2, spark.sparkContext.defaultParallelism)), path)
    listed = extract.listing(spark, path)
    return listed.select("files", F.lit(accounts.count()).cast("bigint").alias("records"),
                         "bytes")


def text_sink_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write all account records, overwrite with even ids only, read back the lines."""
    accounts = read_table(spark, root, "accounts")
    path = extract_path(spark, "overwrite")
    export_accounts(accounts, path)
    export_accounts(accounts.filter(F.col("id") % 2 == 0), path)
    return extract.read_lines(spark, path)


# --- layouts ----------------------------------------------------------------

def layout_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored layout checked against the layout rules and target tables."""
    return validated_layouts(spark, root).select("layout_name", "valid", "target",
                                                 "fields", "width")


def layout_fields(spark: SparkSession, root: str) -> DataFrame:
    """The record map of every valid layout: each field's position and span.

    Start positions are a running sum of the earlier widths within a layout;
    layouts are small configuration, so one window over them is cheap.
    """
    valid = validated_layouts(spark, root).filter("valid")
    fields = valid.select("layout_name", F.inline("entries"))
    width = F.greatest(F.col("width"), F.lit(0))
    earlier = Window.partitionBy("layout_name").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(width).over(earlier), F.lit(0)) + 1
    return fields.select(
        "layout_name",
        F.col("position").cast("int").alias("position"),
        F.col("name").alias("column"),
        width.cast("int").alias("width"),
        "zero_pad",
        start.cast("int").alias("start_pos"),
        (start + width - 1).cast("int").alias("end_pos"),
    )


def layout_projection(spark: SparkSession, root: str) -> DataFrame:
    """Accounts narrowed to the columns of the stored layout ``acct_upper_type``."""
    layout = stored_layout(spark, root, "acct_upper_type")
    return project(read_table(spark, root, "accounts"), layout)


def fixed_width_encode(spark: SparkSession, root: str) -> DataFrame:
    """Accounts encoded by every valid layout that targets them, in one scan."""
    layouts = collect_layouts(validated_layouts(spark, root), target="accounts")
    out = encode_many(read_table(spark, root, "accounts"), layouts, keep=["id"])
    return out.select("layout_name", "id", "record")


# --- field functions --------------------------------------------------------

def cast_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Event values of several types rendered as extract text."""
    events = read_table(spark, root, "events")
    return events.select(*[to_text(c).alias(c)
                           for c in ("event_id", "ts", "user_id", "event_type", "value")])


def num_zero_pad(spark: SparkSession, root: str) -> DataFrame:
    """Account id and balance as zero-padded numeric fields."""
    accounts = read_table(spark, root, "accounts")
    return accounts.select("id", zero_pad(to_text("id"), 10).alias("id_num"),
                           zero_pad(to_text("balance"), 12).alias("balance_num"))


def char_space_pad(spark: SparkSession, root: str) -> DataFrame:
    """Account name and state as space-padded text fields."""
    accounts = read_table(spark, root, "accounts")
    return accounts.select("id", space_pad(to_text("name"), 30).alias("name_char"),
                           space_pad(to_text("state"), 2).alias("state_char"))


def record_concat(spark: SparkSession, root: str) -> DataFrame:
    """Default-layout records with their length in code points."""
    accounts = read_table(spark, root, "accounts")
    record = F.concat_ws("", *field_columns(accounts, DEFAULT_LAYOUT))
    return accounts.select("id", record.alias("record"),
                           F.length(record).cast("int").alias("chars"))


def export_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose record breaks the fixed-width promise."""
    accounts = read_table(spark, root, "accounts")
    width = DEFAULT_LAYOUT.width
    rec = encode(accounts, DEFAULT_LAYOUT, keep=["id"])
    measured = rec.select(
        "id",
        F.length("record").cast("int").alias("chars"),
        F.octet_length("record").cast("int").alias("bytes"),
        F.col("record").rlike("[\\n\\r]").alias("line_break"),
    )
    return measured.filter((F.col("chars") != width) | (F.col("bytes") != width)
                           | F.col("line_break"))


# --- load, then export --------------------------------------------------------

def load_then_export(spark: SparkSession, root: str) -> DataFrame:
    """The nightly refresh: load every batch, publish the table, export it as one file."""
    from widthwise.plans.loads import loaded_store
    table = loaded_store(spark, root).read()
    return export_accounts(table, extract_path(spark, "refresh"))


def extract_delta(spark: SparkSession, root: str) -> DataFrame:
    """Records of the refreshed extract that are new or changed against the previous one.

    Both extracts are joined on the account key, one shuffle per side; ids
    with equal records drop out.
    """
    old = export_job(spark, root).select("id", F.col("record").alias("old_record"))
    new = load_then_export(spark, root)
    joined = new.join(old, "id", "left")
    change = F.when(F.col("old_record").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    return joined.filter(F.col("old_record").isNull() | (F.col("old_record") != F.col("record"))) \
        .select("id", change.alias("change"), "record")


# --- relational sources -----------------------------------------------------

# Ranges a database read is split into.
JDBC_SPLITS = 4


def _connection() -> jdbc.Connection:
    """The source database named by the ``JDBC_*`` settings of the process."""
    return jdbc.Connection.from_env()


def store_accounts(spark: SparkSession, accounts: DataFrame, conn: jdbc.Connection,
                   table: str = "ACCOUNTS") -> None:
    """Write accounts to a database table with the declared column types."""
    jdbc.write_jdbc(ACCOUNTS.conform_types(accounts), conn, table,
                    column_types=ACCOUNTS.jdbc_column_types())


def _stored_accounts(spark: SparkSession, root: str) -> tuple[jdbc.Connection, DataFrame]:
    accounts = read_table(spark, root, "accounts")
    conn = _connection()
    store_accounts(spark, accounts, conn)
    return conn, accounts


def jdbc_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table read back from the database in parallel key ranges."""
    conn, accounts = _stored_accounts(spark, root)
    split = jdbc.key_split(accounts, "id", JDBC_SPLITS)
    return jdbc.read_jdbc(spark, conn, table="ACCOUNTS", split=split)


# The database-side query: accounts with a negative balance.
NEGATIVE_BALANCES = 'SELECT * FROM ACCOUNTS WHERE "balance" < 0'


def jdbc_subquery_scan(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a negative balance, selected by the database."""
    conn, _ = _stored_accounts(spark, root)
    return jdbc.read_jdbc(spark, conn, query=NEGATIVE_BALANCES)


def export_subquery_extract(spark: SparkSession, root: str) -> DataFrame:
    """Accounts the database selects (negative balances), exported as one file."""
    source = jdbc_subquery_scan(spark, root)
    return export_accounts(source, extract_path(spark, "negative"))


def jdbc_load_write(spark: SparkSession, root: str) -> DataFrame:
    """The loaded account table, validated, written to the database and read back."""
    from widthwise.plans.loads import constraint_violations, loaded_store
    table = loaded_store(spark, root).read()
    if not constraint_violations(table).isEmpty():
        raise ValueError("the loaded table breaks its contract; nothing written")
    conn = _connection()
    store_accounts(spark, table, conn, "ACCOUNTS_LOADED")
    split = jdbc.key_split(table, "id", JDBC_SPLITS)
    return jdbc.read_jdbc(spark, conn, table="ACCOUNTS_LOADED", split=split)
