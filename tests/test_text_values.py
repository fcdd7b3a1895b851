"""Values as extract text, and the extracts built from them, against plain-Python readings of the rules."""

from __future__ import annotations

import datetime
import json
import math
from collections import Counter
from decimal import Decimal

import pytest

from tests.test_encode import _field
from widthwise.functions.text import to_text
from widthwise.operators.encode import encode
from widthwise.operators.layout import DEFAULT_LAYOUT
from widthwise.plans import exports
from widthwise.session import extract_path, new_work_dir
from widthwise.sources import extract


def as_text(v) -> str | None:
    """The text of a value: times with a trimmed fraction, doubles in the shortest form that reads back equal."""
    if isinstance(v, datetime.datetime):
        fraction = f".{v.microsecond:06d}".rstrip("0") if v.microsecond else ""
        return f"{v:%Y-%m-%d %H:%M:%S}{fraction}"
    if not isinstance(v, float):
        return None if v is None else str(v)
    if math.isnan(v) or math.isinf(v):
        return "NaN" if math.isnan(v) else "Infinity" if v > 0 else "-Infinity"
    if v == 0 or 0.001 <= abs(v) < 10 ** 7:
        plain = f"{Decimal(repr(v)):f}"
        return plain if "." in plain else f"{plain}.0"
    sign, digits, power = Decimal(repr(v)).normalize().as_tuple()
    first, *rest = map(str, digits)
    return f"{'-' * sign}{first}.{''.join(rest) or '0'}E{power + len(rest)}"


def test_single_values(spark):
    numbers = [0.0, -0.0, 0.5, 250.0, 12345678.9, -1e-4, 0.001, 1e7, 9999999.0, 1.5e300, 5e-7, float("nan"), float("-inf"), None]
    times = [datetime.datetime(2026, 1, 2, 3, 4, 5, us) for us in (0, 500_000, 120, 999_999)]
    rows = spark.createDataFrame([(x,) for x in numbers], "v double").select("v", to_text("v"))
    assert [r[1] for r in rows.collect()] == [as_text(x) for x in numbers]
    rows = spark.createDataFrame([(x,) for x in times], "v timestamp_ntz").select("v", to_text("v"))
    assert [r[1] for r in rows.collect()] == [as_text(x) for x in times]


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_events_as_text(spark, root):
    columns = ["event_id", "ts", "user_id", "event_type", "value"]
    got = exports.cast_to_text(spark, root)
    assert got.columns == columns
    events = spark.read.parquet(f"{root}/events.parquet").select(columns).collect()
    assert Counter(map(tuple, got.collect())) == Counter(tuple(map(as_text, r)) for r in events)


def test_layout_projection(spark, root):
    got = exports.layout_projection(spark, root)
    accounts = spark.read.parquet(f"{root}/accounts.parquet").select("id", "name", "balance")
    assert got.schema == accounts.schema
    assert sorted(map(repr, got.collect())) == sorted(map(repr, accounts.collect()))


@pytest.mark.parametrize("table,layout,export", [("lineitem", "lineitem_ext", exports.export_lineitem_extract),
                                                 ("events", "events_ext", exports.export_events_extract)])
def test_table_extracts(spark, root, table, layout, export):
    specs = {r.layout_name: r.spec for r in spark.read.parquet(f"{root}/layouts.parquet").collect()}
    fields = json.loads(specs[layout])
    rows = spark.read.parquet(f"{root}/{table}.parquet").select([f["name"] for f in fields]).collect()
    want = Counter("".join(filter(None, (_field(as_text(v), int(f["length"]), f.get("type")) for v, f in zip(r, fields)))) for r in rows)
    assert Counter(r.record for r in export(spark, root).collect()) == want
    lines = Counter(line for record in want.elements() for line in record.split("\n"))
    assert Counter(r.line for r in extract.read_lines(spark, extract_path(spark, table)).collect()) == lines


def test_write_that_fails_midway_keeps_the_previous_extract(spark):
    path = new_work_dir(spark, "extract")
    accounts = spark.createDataFrame([(i, f"name {i}", "aa", None) for i in range(100)],
                                     "id long, name string, state string, balance decimal(12,2)")
    records = encode(accounts, DEFAULT_LAYOUT)
    extract.write_extract(records, path)
    broken = records.selectExpr("if(record like '%name 50 %', raise_error('a lost disk'), record) as record")
    with pytest.raises(Exception, match="a lost disk"):
        extract.write_extract(broken, path, partitions=4)
    assert extract.read_lines(spark, path).count() == 100
