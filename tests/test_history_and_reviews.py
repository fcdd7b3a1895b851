"""Account histories, layout reviews and extract imports, compared with plain-Python readings of their rules."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
import pytest

from tests.replay import conform, parse_key, replay
from tests.test_encode import _field, _text
from tests.test_layouts import expected_layout
from widthwise.operators.encode import encode
from widthwise.operators.layout import DEFAULT_LAYOUT
from widthwise.plans import exports, history, imports, loads
from widthwise.session import extract_path

TARGETS = ("accounts", "orders", "lineitem", "events")


def _objects(path: str) -> pd.DataFrame:
    frame = pd.read_parquet(path).astype(object)
    return frame.where(frame.notna(), None)


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def load_case(root):
    accounts, batches, rows = (_objects(f"{root}/{t}.parquet") for t in ("accounts", "load_batches", "batch_rows"))
    _, report = replay(accounts, batches, rows)
    order = [b for b in sorted(report, key=lambda b: report[b]["apply_order"]) if report[b]["status"] == "accepted"]
    return accounts, batches, rows, order


def test_account_history(spark, root, load_case):
    accounts, batches, rows, order = load_case
    lines = conform(rows, batches)
    received = dict(zip(batches.batch_id, batches.received_at))
    versions = {a.id: [(None, None, (a.name, a.state, a.balance))] for a in accounts.itertuples()}
    of_batch: dict[int, dict] = {}
    for (batch, _), v in sorted(lines.items()):
        of_batch.setdefault(batch, {})[v[0]] = v[1:4]
    for b in order:
        for key, values in of_batch.get(b, {}).items():
            held = versions.setdefault(key, [])
            if not held or held[-1][2] != values:
                held.append((b, pd.Timestamp(received[b]).to_pydatetime(), values))
    want = {(key, n): (b, at, held[n][1] if n < len(held) else None, *values)
            for key, held in versions.items() for n, (b, at, values) in enumerate(held, 1)}
    got = history.account_history(spark, root)
    found = {(r.id, r.version): tuple(r)[2:] for r in got.collect()}
    assert len(found) == got.count()
    assert found == want


def test_stale_overwrites(spark, root, load_case):
    _, _, rows, order = load_case
    place = {b: i for i, b in enumerate(order)}
    mine: dict[int, set] = {}
    for r in rows.itertuples():
        if r.batch_id in place:
            mine.setdefault(parse_key(r.id_text), set()).add((place[r.batch_id], r.seq, r.batch_id, r.changed_at))
    want = set()
    for key, applied in mine.items():
        last, newest = max(applied), max(applied, key=lambda x: (x[3], x[0], x[1]))
        if newest[3] > last[3]:
            want.add((key, last[2], last[1], last[3].to_pydatetime(), newest[2], newest[1], newest[3].to_pydatetime()))
    assert {tuple(r) for r in history.stale_overwrites(spark, root).collect()} == want
    assert bool(want) == bool(order)


def test_import_extract(spark, root):
    want, rejected = [], []
    lines = "\n".join(r.record for r in encode(spark.read.parquet(f"{root}/accounts.parquet"), DEFAULT_LAYOUT).collect())
    for line in lines.split("\n"):
        m = re.fullmatch(r"([0-9]{10})([^\n]{30})([^\n]{2})(?:(?=[^\n]{12}\Z)0*(-?[0-9]+\.[0-9]{2}))?", line, re.ASCII)
        if m:
            want.append((int(m[1]), m[2].rstrip(" "), m[3].rstrip(" "), m[4] and Decimal(m[4])))
        else:
            rejected.append(line)
    assert sorted(map(repr, map(tuple, imports.import_extract(spark, root).collect()))) == sorted(map(repr, want))
    written = spark.read.parquet(extract_path(spark, "received-rejects")).collect()
    assert sorted(r.line for r in written) == sorted(rejected)


def test_imported_lines_keep_signs_and_drop_cut_amounts(spark):
    # Made-up records: a sign after its zeros, an amount cut by the export, a missing balance, a short line.
    start = f"{7:010d}{' Ann':30}NY"
    df = spark.createDataFrame([(start + t,) for t in ("000000-12.50", "1234567890.1", "", "1.00")], "line string")
    rows, rejects = imports.read_account_lines(df)
    assert [tuple(r) for r in rows.collect()] == [(7, " Ann", "NY", Decimal("-12.50")), (7, " Ann", "NY", None)]
    assert rejects.count() == 2


def test_export_of_nested_fields_by_settings(spark, root, tmp_path):
    got = sorted(r.record for r in exports.export_account_profiles(spark, root).collect())
    layout = [("account_id", 10, "num"), ("email", 30, ""), ("city", 20, ""), ("code", 9, ""), ("opened_on", 10, ""),
              ("active", 5, ""), ("credit_limit", 12, "num")]
    want = []
    for r in _objects(f"{root}/account_profiles.parquet").itertuples():
        address = r.address or {}
        values = dict(r._asdict(), email=(r.contact or {}).get("email"), city=address.get("city"),
                      code=(address.get("postal") or {}).get("code"),
                      active=None if r.active is None else str(r.active).lower())
        want.append("".join(_field(_text(values[n]), w, t) or "" for n, w, t in layout))
    assert got == sorted(want)

    bad = tmp_path / "layout.json"
    bad.write_text('[{"name": "contact.nothing", "length": 3, "type": "char"}]')
    settings = exports.ExportSettings(f"{root}/account_profiles.parquet", str(bad), f"{tmp_path}/out")
    with pytest.raises(ValueError):
        exports.export_by_settings(spark, settings)
    assert not (tmp_path / "out").exists()


def test_every_layout_is_exported_or_reported(spark, root):
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in TARGETS}
    specs = _objects(f"{root}/layouts.parquet")
    valid = {s.layout_name: expected_layout(s.spec, {t: df.columns for t, df in tables.items()})
             for s in specs.itertuples()}
    want = {name: tables[v[0]].count() for name, v in valid.items() if v}
    for _ in range(2):  # the second run replaces the first
        records = exports.export_all_layouts(spark, root)
    assert {r.layout_name: r["count"] for r in records.groupBy("layout_name").count().collect()} == want
    rejected = spark.read.parquet(extract_path(spark, "layouts-rejected")).collect()
    assert sorted(r.layout_name for r in rejected) == sorted(name for name, v in valid.items() if not v)


def test_changes_between_extracts(spark, small):
    """The delta holds the records of accounts that the load added or changed, and no others."""
    accounts, batches, rows = (_objects(f"{small}/{t}.parquet") for t in ("accounts", "load_batches", "batch_rows"))
    before = {a.id: (a.name, a.state, a.balance) for a in accounts.itertuples()}
    after, _ = replay(accounts, batches, rows)

    def record(key, values):
        fields = zip((key, *values), (10, 30, 2, 12), ("num", "", "", "num"))
        return "".join(_field(_text(v), w, t) or "" for v, w, t in fields)

    want = {k: ("changed" if k in before else "new", record(k, v)) for k, v in after.items()
            if k not in before or record(k, before[k]) != record(k, v)}
    assert {r.id: (r.change, r.record) for r in exports.extract_delta(spark, small).collect()} == want


def test_merges_of_single_lines(spark, root, load_case):
    """Upserts without whole batches, plain appends, and the last line of each key."""
    accounts, batches, rows, _ = load_case
    lines = conform(rows, batches)
    ordered = batches.sort_values(["received_at", "batch_id"])
    table = {a.id: (a.name, a.state, a.balance) for a in accounts.itertuples()}
    appended = [(k, *v) for k, v in table.items()]
    last = {}
    for b in ordered.itertuples():
        for (batch, seq), v in sorted(x for x in lines.items() if x[0][0] == b.batch_id and not x[1][4]):
            if b.load_mode == "upsert":
                table[v[0]] = v[1:4]
                last[batch, v[0]] = (seq, *v[1:4])
            else:
                appended.append(v[:4])
    assert {r.id: tuple(r)[1:] for r in loads.upsert_by_key(spark, root).collect()} == table
    assert sorted(map(repr, map(tuple, loads.append_rows(spark, root).collect()))) == sorted(map(repr, appended))
    assert {(r.batch_id, r.id): tuple(r)[2:] for r in loads.batch_last_row_per_key(spark, root).collect()} == last


def test_loads_of_some_batches(spark, root, load_case):
    accounts, batches, rows, _ = load_case
    first = batches.sort_values(["received_at", "batch_id"]).head(1)
    inserts = batches[batches.load_mode == "insert"]
    for job, some in ((loads.load_one_batch, first), (loads.append_with_key_check, inserts)):
        assert {r.id: tuple(r)[1:] for r in job(spark, root).collect()} == replay(accounts, some, rows)[0]
