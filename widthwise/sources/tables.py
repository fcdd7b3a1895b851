"""Input tables and declared table contracts.

``TableSpec`` declares a keyed table: column types, the key, required columns,
text length limits and defaults. Spark accepts ``NOT NULL`` on Parquet tables
without enforcing it and has no primary keys, so ``widthwise.operators.conform``
and ``widthwise.operators.upsert`` enforce the contract as DataFrame code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


@dataclass(frozen=True)
class TableSpec:
    """Declared shape and constraints of a keyed table."""

    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    def ddl(self) -> str:
        """Column definitions for ``CREATE TABLE``, with lengths and defaults."""
        parts = []
        for name, typ in self.columns:
            sql_type = f"VARCHAR({self.max_length[name]})" if name in self.max_length else typ
            part = f"{name} {sql_type}"
            if name in self.key or name in self.required:
                part += " NOT NULL"
            if name in self.defaults:
                part += f" DEFAULT {self.defaults[name]}"
            parts.append(part)
        return ", ".join(parts)

    def jdbc_column_types(self) -> str:
        """Declared text lengths in the form the JDBC writer takes."""
        return ", ".join(f"{n} VARCHAR({m})" for n, m in self.max_length.items())

    def conform_types(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, cast to the declared types."""
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in self.columns])

    def empty(self, spark: SparkSession) -> DataFrame:
        schema = ", ".join(f"{n} {t}" for n, t in self.columns)
        return spark.createDataFrame([], schema)


# The account table: a 32-bit key kept as bigint, a required name of at most 30
# characters, a required region code of at most 2, and a balance defaulting to 0.00.
ACCOUNTS = TableSpec(
    columns=(("id", "bigint"), ("name", "string"), ("state", "string"),
             ("balance", "decimal(12,2)")),
    key=("id",),
    required=("name", "state"),
    max_length={"name": 30, "state": 2},
    defaults={"balance": "0.00"},
)


def create_table_if_absent(spark: SparkSession, spec: TableSpec, name: str,
                           location: str) -> DataFrame:
    """Create a typed Parquet table at ``location`` unless ``name`` exists.

    An existing table is left untouched. Text limits are declared as
    ``VARCHAR(n)``, so inserts through the table reject longer values.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl()}) "
              f"USING parquet LOCATION '{location}'")
    return spark.table(name)


def insert_into(df: DataFrame, spec: TableSpec, name: str) -> None:
    """Append rows to a created table, columns matched by name.

    The rows are first put in the declared column order and types, so the
    positional insert lines up; the table's ``VARCHAR`` limits reject
    longer text during the write.
    """
    spec.conform_types(df).write.insertInto(name)


def table_columns(tables: Mapping[str, DataFrame]) -> dict[str, Sequence[str]]:
    """Column names of each table, for matching layout field names."""
    return {t: df.columns for t, df in tables.items()}
