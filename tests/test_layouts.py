"""Stored layout validation and record maps, checked against a plain reading of the rules."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pytest

from widthwise.operators.layout import collect_layouts, parse_layouts
from widthwise.plans import exports

TARGETS = ("accounts", "orders", "lineitem", "events")


def expected_layout(spec: str | None, tables: dict[str, list[str]]):
    """(target, fields, width, widths) of a valid layout, or None."""
    if spec is None:
        return None
    try:
        arr = json.loads(spec, parse_constant=lambda c: float("nan"))
    except ValueError:
        return None
    if not isinstance(arr, list):
        return None
    if not arr:
        return (next(iter(tables)), 0, 0, [])
    widths = []
    for e in arr:
        if not isinstance(e, dict) or not all(k in e for k in ("name", "length", "type")):
            return None
        length = e["length"]
        if not isinstance(e["name"], str) or isinstance(length, bool):
            return None
        if isinstance(length, (int, float)):
            if isinstance(length, float) and not math.isfinite(length):
                return None
            w = int(length)
        elif isinstance(length, str) and re.fullmatch(r"[+-]?[0-9]+", length):
            w = int(length)
        else:
            return None
        if not -2**31 <= w < 2**31:
            return None
        widths.append(w)
    for t, cols in tables.items():
        lowered = {c.lower() for c in cols}
        if all(e["name"].lower() in lowered for e in arr):
            return (t, len(arr), sum(max(w, 0) for w in widths), widths)
    return None


# Layout texts made up for the test, covering each rule and its edge cases.
ODD_SPECS = {
    "plain": '[{"name":"ID","length":10,"type":"num"},{"name":"name","length":"30","type":"char"}]',
    "empty": "[]",
    "float_len": '[{"name":"id","length":11.9,"type":"num"}]',
    "neg_len": '[{"name":"id","length":-3,"type":"num"},{"name":"state","length":"+2","type":null}]',
    "extra_key": '[{"name":"id","length":4,"type":"x","note":"ignored"}]',
    "missing_type": '[{"name":"id","length":4}]',
    "bool_len": '[{"name":"id","length":true,"type":"num"}]',
    "text_len_bad": '[{"name":"id","length":"1.5","type":"num"}]',
    "huge_len": '[{"name":"id","length":1e12,"type":"num"}]',
    "not_array": '{"name":"id","length":4,"type":"num"}',
    "broken": '[{"name":"id","length":4,"type":"num"}',
    "scalar_entry": '[1, {"name":"id","length":4,"type":"num"}]',
    "other_table": '[{"name":"O_ORDERKEY","length":8,"type":"num"}]',
    "mixed_tables": '[{"name":"id","length":4,"type":"num"},{"name":"o_orderkey","length":8,"type":"num"}]',
    "unknown_column": '[{"name":"nope","length":4,"type":"char"}]',
    "null_name": '[{"name":null,"length":4,"type":"char"}]',
    "null_spec": None,
}

ODD_TABLES = {
    "accounts": ["ID", "NAME", "STATE", "BALANCE"],
    "orders": ["o_orderkey", "o_custkey", "id"],
    "lineitem": ["l_orderkey"],
}


def test_parse_layouts_rules(spark):
    layouts = spark.createDataFrame(list(ODD_SPECS.items()), "layout_name string, spec string")
    got = {r.layout_name: r for r in parse_layouts(layouts, ODD_TABLES).collect()}
    assert set(got) == set(ODD_SPECS)
    for name, spec in ODD_SPECS.items():
        want = expected_layout(spec, ODD_TABLES)
        r = got[name]
        if want is None:
            assert (r.valid, r.target, r.fields, r.width, r.entries) == (False, None, None, None, None), name
        else:
            assert r.valid, name
            assert (r.target, r.fields, r.width) == want[:3], name
            assert [e.width for e in r.entries] == want[3], name
            assert [e.position for e in r.entries] == list(range(1, len(want[3]) + 1)), name


def test_zero_pad_only_for_exact_num(spark):
    spec = json.dumps([{"name": "id", "length": 3, "type": t}
                       for t in ["num", "NUM", " num", "char", None]])
    layouts = spark.createDataFrame([("types", spec)], "layout_name string, spec string")
    (r,) = parse_layouts(layouts, ODD_TABLES).collect()
    assert [e.zero_pad for e in r.entries] == [True, False, False, False, False]


@pytest.fixture(scope="module", params=["small", "odd"])
def stored(request):
    root = request.getfixturevalue(request.param)
    tables = {t: list(pd.read_parquet(f"{root}/{t}.parquet").columns) for t in TARGETS}
    specs = pd.read_parquet(f"{root}/layouts.parquet")
    want = {r.layout_name: expected_layout(r.spec, tables) for r in specs.itertuples()}
    return root, specs, want


def test_layout_validation(spark, stored):
    root, _, want = stored
    got = exports.layout_validation(spark, root)
    assert got.columns == ["layout_name", "valid", "target", "fields", "width"]
    rows = {r.layout_name: (r.target, r.fields, r.width) if r.valid else None
            for r in got.collect()}
    assert rows == {k: v[:3] if v else None for k, v in want.items()}


def test_layout_fields(spark, stored):
    root, specs, want = stored
    expected = set()
    for r in specs.itertuples():
        if want[r.layout_name] is None:
            continue
        start = 1
        for i, e in enumerate(json.loads(r.spec)):
            w = max(want[r.layout_name][3][i], 0)
            expected.add((r.layout_name, i + 1, e["name"], w, e["type"] == "num",
                          start, start + w - 1))
            start += w
    got = exports.layout_fields(spark, root)
    assert got.columns == ["layout_name", "position", "column", "width", "zero_pad",
                           "start_pos", "end_pos"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected)
    assert set(rows) == expected


def test_collect_layouts_round_trip(spark, stored):
    root, specs, want = stored
    layouts = collect_layouts(exports.validated_layouts(spark, root))
    assert [lay.name for lay in layouts] == sorted(k for k, v in want.items() if v)
    for lay in layouts:
        spec = specs.loc[specs.layout_name == lay.name, "spec"].iloc[0]
        assert [f.name for f in lay.fields] == [e["name"] for e in json.loads(spec)]
        assert lay.target == want[lay.name][0]
