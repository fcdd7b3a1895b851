"""Reading received account extracts back into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widthwise.functions.parse import BALANCE_TYPE
from widthwise.plans.exports import export_accounts
from widthwise.session import extract_path
from widthwise.sources import extract
from widthwise.sources.tables import read_table

# A record of the default layout: id 10, name 30 and state 2 characters, then a balance of 12 or none.
WITHOUT_BALANCE, WITH_BALANCE = 42, 54
ID_TEXT = r"^[0-9]{10}\z"
BALANCE_TEXT = r"^0*-?[0-9]+[.][0-9]{2}\z"


def _fits(line: Column) -> Column:
    balance_fits = F.substring(line, 43, 12).rlike(BALANCE_TEXT)
    return F.substring(line, 1, 10).rlike(ID_TEXT) & (
        (F.length(line) == WITHOUT_BALANCE) | ((F.length(line) == WITH_BALANCE) & balance_fits))


def read_account_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines of an account extract into typed rows and lines that don't fit.

    A missing balance shortens a record, so a line without one has a missing
    balance. Zeros before a minus sign are padding. Name and state lose their
    trailing spaces only.
    """
    line = F.col("line")
    amount = F.regexp_replace(F.substring(line, 43, 12), "^0+(?=-)", "")
    rows = lines.where(_fits(line)).select(
        F.substring(line, 1, 10).cast("long").alias("id"), F.rtrim(F.substring(line, 11, 30)).alias("name"),
        F.rtrim(F.substring(line, 41, 2)).alias("state"),
        F.when(F.length(line) == WITH_BALANCE, amount.try_cast(BALANCE_TYPE)).alias("balance"))
    return rows, lines.where(~_fits(line))


def import_extract(spark: SparkSession, root: str) -> DataFrame:
    """Export the accounts and load the written file back; lines that don't fit go to a table of rejects."""
    path = extract_path(spark, "received")
    export_accounts(read_table(spark, root, "accounts"), path)
    rows, rejects = read_account_lines(extract.read_lines(spark, path))
    extract.write_table(rejects, extract_path(spark, "received-rejects"))
    return rows
