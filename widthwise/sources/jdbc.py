"""Relational sources and sinks over JDBC.

A table or a database-side query is read with Spark's JDBC source. Given a
numeric split column and its bounds, the read runs as several parallel range
queries; the bounds only set the stride, rows outside them land in the first
or last range. Writes declare the target's column types so text lengths and
decimal precision are those of the table contract.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Connection:
    """Where and how to reach a database; credentials have no default."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    extra: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        out = dict(self.extra)
        out["url"] = self.url
        if self.driver:
            out["driver"] = self.driver
        if self.user is not None:
            out["user"] = self.user
        if self.password is not None:
            out["password"] = self.password
        return out

    @staticmethod
    def from_env(env: Mapping[str, str] | None = None) -> Connection:
        """Read ``JDBC_URL``, ``JDBC_DRIVER``, ``JDBC_USER`` and ``JDBC_PASSWORD``."""
        env = os.environ if env is None else env
        if "JDBC_URL" not in env:
            raise KeyError("JDBC_URL is not set")
        return Connection(env["JDBC_URL"], env.get("JDBC_DRIVER"),
                          env.get("JDBC_USER"), env.get("JDBC_PASSWORD"))


@dataclass(frozen=True)
class Split:
    """Range partitioning of a JDBC read on a numeric column."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_jdbc(spark: SparkSession, conn: Connection, *, table: str | None = None,
              query: str | None = None, split: Split | None = None,
              fetch_size: int | None = None) -> DataFrame:
    """Read a table, or the result of a query the database runs, over JDBC.

    The schema comes from the database. With ``split``, the read runs as
    ``split.partitions`` range queries on ``split.column``.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").options(**conn.options())
    if table is not None:
        reader = reader.option("dbtable", table)
    else:
        # A parenthesised, aliased query is accepted wherever a table is, and
        # unlike the query option it can also be split into ranges.
        reader = reader.option("dbtable", f"({query}) q")
    if split is not None:
        reader = (reader.option("partitionColumn", split.column)
                  .option("lowerBound", str(split.lower))
                  .option("upperBound", str(split.upper))
                  .option("numPartitions", str(split.partitions)))
    if fetch_size is not None:
        reader = reader.option("fetchsize", str(fetch_size))
    return reader.load()


def key_split(df: DataFrame, column: str, partitions: int) -> Split:
    """Range bounds for splitting a later JDBC read of ``df`` on ``column``.

    Computed with one aggregate, so only two numbers reach the driver.
    """
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo = int(row["lo"]) if row["lo"] is not None else 0
    hi = int(row["hi"]) if row["hi"] is not None else 0
    return Split(column, lo, hi + 1, partitions)


def write_jdbc(df: DataFrame, conn: Connection, table: str, *,
               column_types: str | None = None, mode: str = "overwrite",
               batch_size: int | None = None, partitions: int | None = None) -> None:
    """Write a DataFrame to a database table.

    ``column_types`` declares the created table's column types (for example
    ``"name VARCHAR(30), state VARCHAR(2)"``). ``partitions`` bounds the
    number of concurrent connections. Each partition commits on its own, so
    validate the data before calling.
    """
    out = df if partitions is None else df.coalesce(partitions)
    writer = out.write.format("jdbc").options(**conn.options()).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if batch_size is not None:
        writer = writer.option("batchsize", str(batch_size))
    writer.mode(mode).save()
