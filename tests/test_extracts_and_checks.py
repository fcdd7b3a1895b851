"""Written extracts and batch checks, compared with values computed in plain Python."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tests.replay import conform
from tests.test_encode import _field, _text
from widthwise.plans import checks, exports, loads


def _objects(path: str) -> pd.DataFrame:
    frame = pd.read_parquet(path).astype(object)
    return frame.where(frame.notna(), None)


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(root) -> dict[int, str]:
    """The default record of every account, by ascending id."""
    layout = [("id", 10, "num"), ("name", 30, ""), ("state", 2, ""), ("balance", 12, "num")]
    return {a.id: "".join(_field(_text(getattr(a, n)), w, t) or "" for n, w, t in layout)
            for a in _objects(f"{root}/accounts.parquet").sort_values("id").itertuples()}


@pytest.fixture(scope="module")
def batch_case(root):
    batches, rows = (_objects(f"{root}/{t}.parquet") for t in ("load_batches", "batch_rows"))
    return batches, rows, conform(rows, batches)


def test_ordered_extract_is_read_in_file_order(spark, root, records):
    lines = list(enumerate("\n".join(records.values()).split("\n"), 1))
    assert sorted(map(tuple, exports.extract_readback(spark, root).collect())) == lines
    assert sorted(map(tuple, exports.extract_preview(spark, root).collect())) == lines[:20]
    numbered = sorted(map(tuple, exports.export_ordered_extract(spark, root).collect()))
    assert numbered == [(n, *r) for n, r in enumerate(records.items(), 1)]


def test_extract_sizes(spark, root, records):
    text = "".join(r + "\n" for r in records.values())
    size = len(text.encode())
    assert [tuple(r) for r in exports.extract_listing(spark, root).collect()] == [(1, size, text.count("\n"))]
    assert [tuple(r) for r in exports.single_file_output(spark, root).collect()] == [(1, len(records), size)]


def test_second_extract_replaces_the_first(spark, root, records):
    want = "\n".join(r for k, r in records.items() if k % 2 == 0).split("\n")
    assert sorted(r.line for r in exports.text_sink_overwrite(spark, root).collect()) == sorted(want)


def test_record_audit(spark, root, records):
    want = {(k, len(r), len(r.encode()), "\n" in r or "\r" in r) for k, r in records.items()}
    got = {tuple(r) for r in exports.export_record_audit(spark, root).collect()}
    assert got == {x for x in want if x[1:] != (54, 54, False)}


def test_column_lists(spark, root, batch_case):
    want = {}
    for b in batch_case[0].itertuples():
        names = [c.strip(" ").upper() for c in b.column_list.split(",")]
        valid = (len(set(names)) == len(names) and {"ID", "NAME", "STATE"} <= set(names)
                 and set(names) <= {"ID", "NAME", "STATE", "BALANCE"})
        want[b.batch_id] = (names, "BALANCE" in names, valid)
    got = checks.batch_column_lists(spark, root)
    assert got.columns == ["batch_id", "columns", "has_balance", "valid"]
    assert {r.batch_id: tuple(r)[1:] for r in got.collect()} == want


def test_key_and_default_checks(spark, root, batch_case):
    batches, _, lines = batch_case
    keys = Counter((batch, v[0]) for (batch, _), v in lines.items())
    want = {(*k, n) for k, n in keys.items() if n > 1 or k[1] is None}
    assert {tuple(r) for r in checks.primary_key_check(spark, root).collect()} == want
    listed = {b.batch_id: "BALANCE" in b.column_list.upper() for b in batches.itertuples()}
    assert {(r.batch_id, r.seq): (r.balance_listed, r.balance) for r in checks.column_defaults(spark, root).collect()} == {
        k: (listed[k[0]], v[3]) for k, v in lines.items()}


def test_quarantine_keeps_the_text_received(spark, root, batch_case):
    _, rows, lines = batch_case
    want = {(r.batch_id, r.seq, r.id_text, r.name, r.state, r.balance_text, *lines[r.batch_id, r.seq][4])
            for r in rows.itertuples() if lines.get((r.batch_id, r.seq), [[]])[-1]}
    got = checks.batch_quarantine(spark, root).collect()
    assert len(got) == len(want)
    assert {(*tuple(r)[:6], *r.bad) for r in got} == want


def test_batch_profile(spark, root, batch_case):
    batches, rows, lines = batch_case
    raw = Counter(rows.batch_id)
    want = {}
    for b in batches.itertuples():
        mine = [v for (batch, _), v in lines.items() if batch == b.batch_id]
        want[b.batch_id] = (b.source, b.load_mode, raw[b.batch_id], len(mine), sum(not v[4] for v in mine),
                            len({v[0] for v in mine} - {None}))
    assert {r.batch_id: tuple(r)[1:] for r in loads.batch_profile(spark, root).collect()} == want


def test_loaded_table_keeps_its_rules(spark, root):
    assert loads.target_constraint_check(spark, root).count() == 0
    # Made-up rows that break each rule once.
    broken = spark.createDataFrame([(1, "a", "NY"), (1, "b", "NY"), (None, None, "NYC"), (2, "x" * 31, None)],
                                   "id long, name string, state string")
    got = sorted(map(repr, map(tuple, loads.constraint_violations(broken).collect())))
    assert got == sorted(map(repr, [("key_repeat", 1), ("key_null", None), ("name_null", None), ("state_length", None),
                                    ("name_length", 2), ("state_null", 2)]))
