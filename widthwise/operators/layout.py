"""Fixed-width record layouts.

A layout is an ordered JSON array of fields ``{"name", "length", "type"}``;
a field's offset is implied by the widths before it. Layouts arrive either as
a JSON file (one layout) or as a table of stored layouts, one JSON text per
row. Stored layouts are validated with Spark expressions over the table; only
the small validated result is brought to the driver, where it becomes column
expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widthwise.functions.text import ZERO_PAD_TYPE

# Text of a length given as a JSON string: an optional sign and digits.
LENGTH_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Field:
    """One field of a record: a column rendered as text of a fixed width."""

    name: str
    width: int
    field_type: str | None

    @property
    def zero_pad(self) -> bool:
        return self.field_type == ZERO_PAD_TYPE


@dataclass(frozen=True)
class Layout:
    """An ordered tuple of fields, with an optional name and target table."""

    fields: tuple[Field, ...]
    name: str | None = None
    target: str | None = None

    @property
    def width(self) -> int:
        """Record width when no value is NULL; negative widths count as 0."""
        return sum(max(f.width, 0) for f in self.fields)

    @staticmethod
    def from_entries(entries: Sequence[Mapping], name: str | None = None,
                     target: str | None = None) -> Layout:
        """Build a layout from parsed JSON entries.

        Each entry needs ``name``, ``length`` and ``type``; other keys are
        ignored. ``length`` may be an integer, a number (cut toward zero) or a
        string of an optional sign and digits.
        """
        fields = []
        for i, entry in enumerate(entries):
            if not isinstance(entry, Mapping):
                raise ValueError(f"layout entry {i + 1} is not an object")
            missing = [k for k in ("name", "length", "type") if k not in entry]
            if missing:
                raise ValueError(f"layout entry {i + 1} lacks {', '.join(missing)}")
            fields.append(Field(str(entry["name"]), _length(entry["length"], i),
                                entry["type"]))
        return Layout(tuple(fields), name, target)

    @staticmethod
    def from_json(text: str, name: str | None = None) -> Layout:
        """Parse a layout from its JSON text."""
        entries = json.loads(text)
        if not isinstance(entries, list):
            raise ValueError("a layout must be a JSON array")
        return Layout.from_entries(entries, name)

    @staticmethod
    def from_file(path: str, name: str | None = None) -> Layout:
        """Read a layout file that is local to the driver."""
        with open(path, encoding="utf-8") as f:
            return Layout.from_json(f.read(), name)


def _length(value, i: int) -> int:
    if isinstance(value, bool):
        raise ValueError(f"layout entry {i + 1} has a boolean length")
    if isinstance(value, int):
        return value
    if isinstance(value, float) and math.isfinite(value):
        return int(value)
    if isinstance(value, str):
        text = value
        if text[:1] in "+-":
            text = text[1:]
        if text.isascii() and text.isdigit():
            return int(value)
    raise ValueError(f"layout entry {i + 1} has an unusable length {value!r}")


# The default export layout: account id, holder name, region code and balance.
DEFAULT_LAYOUT = Layout((
    Field("ID", 10, "num"),
    Field("NAME", 30, "char"),
    Field("STATE", 2, "char"),
    Field("BALANCE", 12, "num"),
), name="default", target="accounts")


def _entry_width(length_number: Column, length_text: Column) -> Column:
    """Width of one parsed entry, or NULL when the length is unusable."""
    from_number = F.when(~F.isnan(length_number) & (F.abs(length_number) < 2.0e9),
                         length_number.try_cast("int"))
    from_text = F.when(length_text.rlike(LENGTH_TEXT_PATTERN), length_text.try_cast("int"))
    return F.when(length_number.isNotNull(), from_number).otherwise(from_text)


def parse_layouts(layouts: DataFrame, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """Validate every stored layout against the layout rules and target tables.

    ``layouts`` has ``layout_name`` and ``spec`` (JSON text). ``tables`` maps
    each candidate target table to its columns, in the order targets are
    tried. The result has one row per layout: ``layout_name``, ``valid``,
    ``target``, ``fields`` (entry count), ``width`` (sum of lengths with
    negative ones as 0) and ``entries``, an array of
    ``struct<position, name, width, type, zero_pad>`` in layout order; all but
    the name and ``valid`` are NULL for an invalid layout.

    Each layout is exploded into one row per entry (one row with no entry for
    an empty or unparsable spec), every entry is parsed once with flat
    expressions that also test its name against each table's column list,
    and one aggregation per layout folds the entries back. The plan is a
    single shuffle whatever the number of layouts or tables, and stays small
    to compile.
    """
    no_quotes = {"allowSingleQuotes": "false"}
    specs = layouts.select(
        "layout_name", F.from_json("spec", "array<string>", no_quotes).alias("arr"))
    raw = specs.select("layout_name", "arr",
                       F.posexplode_outer("arr").alias("pos", "entry"))
    parsed = raw.select(
        "layout_name", F.col("arr").isNull().alias("unparsed"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.from_json("entry", "struct<name:string,length:string,type:string>",
                    no_quotes).alias("f"),
        F.from_json("entry", "struct<length:double>").getField("length").alias("num"),
        F.json_object_keys("entry").alias("keys"))
    complete = F.coalesce(F.array_contains("keys", "name") & F.array_contains("keys", "length")
                          & F.array_contains("keys", "type"), F.lit(False))
    name = F.col("f.name")
    width = _entry_width(F.col("num"), F.col("f.length"))
    table_names = list(tables)
    # Per table, whether this entry's name is one of its columns (case ignored).
    in_table = [
        F.coalesce(F.lower(name).isin(sorted({c.lower() for c in tables[t]})), F.lit(False))
        for t in table_names
    ]
    entries = parsed.select(
        "layout_name", "unparsed", "position", name.alias("name"), width.alias("width"),
        F.col("f.type").alias("type"),
        (F.col("position").isNull() | (complete & name.isNotNull() & width.isNotNull()))
        .alias("ok"),
        *[F.col("position").isNull() | c for c in in_table])
    fits = [f"fits_{i}" for i in range(len(table_names))]
    entries = entries.toDF("layout_name", "unparsed", "position", "name", "width", "type",
                           "ok", *fits)

    entry = F.struct(
        "position", "name", "width", "type",
        F.coalesce(F.col("type") == F.lit(ZERO_PAD_TYPE), F.lit(False)).alias("zero_pad"))
    folded = entries.groupBy("layout_name").agg(
        F.bool_or("unparsed").alias("unparsed"),
        F.count("position").cast("int").alias("n"),
        F.bool_and("ok").alias("ok"),
        F.coalesce(F.sum(F.greatest("width", F.lit(0))), F.lit(0)).cast("int").alias("sum_width"),
        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), entry)))
        .alias("entries"),
        *[F.bool_and(f).alias(f) for f in fits])

    target = F.lit(None).cast("string")
    for i in reversed(range(len(table_names))):
        target = F.when(F.col(fits[i]), F.lit(table_names[i])).otherwise(target)
    target = F.when(~F.col("unparsed") & F.col("ok"), target)
    checked = folded.select("layout_name", "n", "sum_width", "entries", target.alias("target"))
    valid = F.col("target").isNotNull()
    return checked.select(
        "layout_name",
        valid.alias("valid"),
        "target",
        F.when(valid, F.col("n")).alias("fields"),
        F.when(valid, F.col("sum_width")).alias("width"),
        F.when(valid, F.col("entries")).alias("entries"),
    )


def collect_layouts(validated: DataFrame, target: str | None = None,
                    names: Sequence[str] | None = None) -> list[Layout]:
    """Bring valid layouts to the driver as ``Layout`` values, ordered by name.

    Layouts are configuration written by people, a few short rows that don't
    grow with the tables they export.
    """
    rows = validated.filter(F.col("valid"))
    if target is not None:
        rows = rows.filter(F.col("target") == target)
    if names is not None:
        rows = rows.filter(F.col("layout_name").isin(list(names)))
    picked = (rows.select("layout_name", "target", "entries")
              .orderBy("layout_name").collect())
    return [
        Layout(tuple(Field(e["name"], e["width"], e["type"]) for e in r["entries"]),
               name=r["layout_name"], target=r["target"])
        for r in picked
    ]
