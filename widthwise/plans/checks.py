"""Batch checks: conform raw batch lines and report what breaks the table contract.

Each function takes a session and the folder holding ``batch_rows`` and
``load_batches`` as Parquet and returns a DataFrame. Nothing here changes the
account table; these are the views an operator uses to see why a batch would
be rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widthwise.operators import conform
from widthwise.session import new_work_dir
from widthwise.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "batch_rows"), read_table(spark, root, "load_batches")


def type_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct batch line as typed values with its failing columns."""
    return conform.type_conform(*_inputs(spark, root))


def batch_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Failing batch lines with their text as received, written to their own table."""
    quarantined = conform.quarantine(*_inputs(spark, root))
    path = new_work_dir(spark, "quarantine")
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct batch lines with NULL in a required column."""
    return conform.null_violations(read_table(spark, root, "batch_rows"))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated within a batch, and each batch's lines without a usable key."""
    return conform.key_violations(*_inputs(spark, root))


def batch_column_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's column list, parsed and checked against the table."""
    return conform.column_lists(read_table(spark, root, "load_batches")).select(
        "batch_id", "columns", "has_balance", "valid")


def parse_account_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw key text and the key it denotes."""
    return conform.parse_keys(read_table(spark, root, "batch_rows"))


def parse_balance_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw balance text and the balance it denotes."""
    return conform.parse_balances(read_table(spark, root, "batch_rows"))


def column_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct line, whether its batch lists BALANCE and the balance it loads."""
    return conform.column_defaults(*_inputs(spark, root))
