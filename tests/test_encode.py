"""Fixed-width encoding by stored layouts, checked against records rebuilt in plain Python."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pandas as pd
import pytest

from widthwise.functions.text import join_fields, pad_field
from widthwise.plans import exports

TARGETS = ("accounts", "orders", "lineitem", "events")


def _width(length) -> int:
    if isinstance(length, str):
        return int(length)
    return int(length) if not isinstance(length, float) else math.trunc(length)


def _text(v) -> str | None:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, Decimal):
        return f"{v:f}"
    return str(v)


def _field(text: str | None, width: int, field_type) -> str | None:
    if text is None:
        return None
    if width <= 0:
        return ""
    if len(text) >= width:
        return text[:width]
    return text.rjust(width, "0") if field_type == "num" else text.ljust(width, " ")


def expected_records(accounts: pd.DataFrame, spec: str) -> dict[int, str]:
    columns = {c.lower(): c for c in accounts.columns}
    entries = json.loads(spec)
    out = {}
    for row in accounts.to_dict("records"):
        fields = [_field(_text(row[columns[e["name"].lower()]]), _width(e["length"]), e["type"])
                  for e in entries]
        out[int(row["id"])] = "".join(f for f in fields if f is not None)
    return out


def _valid_account_layouts(root: str) -> dict[str, str]:
    specs = pd.read_parquet(f"{root}/layouts.parquet")
    account_columns = {c.lower() for c in pd.read_parquet(f"{root}/accounts.parquet").columns}
    out = {}
    for r in specs.itertuples():
        try:
            arr = json.loads(r.spec)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        ok = all(isinstance(e, dict) and {"name", "length", "type"} <= set(e)
                 and isinstance(e["name"], str) and e["name"].lower() in account_columns
                 and (isinstance(e["length"], (int, float)) and not isinstance(e["length"], bool)
                      or isinstance(e["length"], str)
                      and re.fullmatch(r"[+-]?[0-9]+", e["length"]))
                 for e in arr)
        if ok:
            out[r.layout_name] = r.spec
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fixed_width_encode(spark, request, which):
    root = request.getfixturevalue(which)
    accounts = pd.read_parquet(f"{root}/accounts.parquet")
    # The Arrow-backed reader keeps decimals as Decimal and ints without NaN.
    accounts = accounts.astype(object).where(accounts.notna(), None)
    layouts = _valid_account_layouts(root)
    got = exports.fixed_width_encode(spark, root)
    assert got.columns == ["layout_name", "id", "record"]
    rows = {}
    for r in got.collect():
        rows.setdefault(r.layout_name, {})[r.id] = r.record
    assert set(rows) == set(layouts)
    for name, spec in layouts.items():
        assert rows[name] == expected_records(accounts, spec), name


def test_padding_rules(spark):
    # Made-up values covering NULLs, signs, overlong text, zero and negative widths.
    df = spark.createDataFrame(
        [(1, "ab", Decimal("-12.50")), (2, None, Decimal("1234567890.12")),
         (3, "line\nbreak", None), (4, None, None), (5, "ü", Decimal("0.00"))],
        "id int, name string, balance decimal(12,2)")
    record = join_fields(pad_field("id", 3, "num"), pad_field("name", 4, "char"),
                         pad_field("balance", 12, "num"), pad_field("name", 0, "char"),
                         pad_field("name", -2, "num"))
    got = {r.id: r.record for r in df.select("id", record.alias("record")).collect()}
    assert got == {
        1: "001ab  000000-12.50",
        2: "0021234567890.1",
        3: "003line",
        4: "004",
        5: "005ü   000000000.00",
    }
