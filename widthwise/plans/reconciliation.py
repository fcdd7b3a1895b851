"""Checking a new extract against the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widthwise.operators.reconcile import differing_records
from widthwise.plans.exports import export_accounts
from widthwise.plans.loads import load_job
from widthwise.session import extract_path
from widthwise.sources import extract
from widthwise.sources.tables import read_table


def extract_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The lines by which the account extract after all loads differs from the one before them.

    A changed account gives two rows, its old line and its new one.
    """
    before, after = extract_path(spark, "before-loads"), extract_path(spark, "after-loads")
    export_accounts(read_table(spark, root, "accounts"), before)
    export_accounts(load_job(spark, root), after)
    return differing_records(extract.read_lines(spark, before), extract.read_lines(spark, after))
