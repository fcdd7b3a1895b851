"""Project and encode DataFrames by fixed-width layouts.

Encoding is one ``select`` of built-in expressions, so Spark prunes the scan
to the layout's columns and runs the whole encoding in one code-generated
stage with no exchange. Several layouts over the same table are encoded in a
single pass: each row yields one record per layout through ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from widthwise.functions.text import join_fields, pad_field
from widthwise.operators.layout import Layout


def resolve_column(df: DataFrame, name: str) -> str:
    """The DataFrame column a layout name refers to, matched ignoring case.

    A name with points that is no column itself names a field of a struct
    column. The result is quoted for use in expressions.
    """
    fields, path = df.schema.fields, []
    for part in [name] if name.lower() in map(str.lower, df.columns) else name.split("."):
        found = next((f for f in fields if f.name.lower() == part.lower()), None)
        if found is None:
            raise ValueError(f"layout column {name!r} is not among {df.columns}")
        path.append(f"`{found.name.replace('`', '``')}`")
        fields = found.dataType.fields if isinstance(found.dataType, StructType) else []
    return ".".join(path)


def field_columns(df: DataFrame, layout: Layout) -> list[Column]:
    """One padded text column per layout field, in layout order."""
    return [pad_field(F.col(resolve_column(df, f.name)), f.width, f.field_type)
            for f in layout.fields]


def record_column(df: DataFrame, layout: Layout) -> Column:
    """The fixed-width record of each row as one string column."""
    return join_fields(*field_columns(df, layout))


def project(df: DataFrame, layout: Layout) -> DataFrame:
    """Keep the columns a layout names, in layout order; a column may repeat."""
    return df.select(*[F.col(resolve_column(df, f.name)) for f in layout.fields])


def encode(df: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each row as a ``record`` string, keeping the ``keep`` columns."""
    return df.select(*keep, record_column(df, layout).alias("record"))


def encode_many(df: DataFrame, layouts: Sequence[Layout],
                keep: Sequence[str] = ()) -> DataFrame:
    """Encode every row by every layout in one scan.

    Gives one row per (layout, input row): the ``keep`` columns,
    ``layout_name`` and ``record``.
    """
    if not layouts:
        fields = [df.schema[k] for k in keep]
        schema = StructType(fields + [StructField("layout_name", StringType()),
                                      StructField("record", StringType())])
        return df.sparkSession.createDataFrame([], schema)
    per_layout = [F.struct(F.lit(layout.name).alias("layout_name"),
                           record_column(df, layout).alias("record"))
                  for layout in layouts]
    return df.select(*keep, F.inline(F.array(*per_layout)))
