"""Load jobs compared with a sequential replay of the load rules."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.helpers import rows_of
from tests.replay import conform, replay
from widthwise.plans import checks, loads


def _frames(root):
    return (pd.read_parquet(f"{root}/accounts.parquet"),
            pd.read_parquet(f"{root}/load_batches.parquet"),
            pd.read_parquet(f"{root}/batch_rows.parquet"))


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    accounts, batches, rows = _frames(root)
    table, report = replay(accounts, batches, rows)
    return root, table, report, conform(rows, batches)


def test_type_conform(spark, case):
    root, _, _, lines = case
    got = {(r.batch_id, r.seq): (r.id, r.name, r.state, r.balance, list(r.bad))
           for r in checks.type_conform(spark, root).collect()}
    assert got == {k: (i, n, s, b, bad) for k, (i, n, s, b, bad) in lines.items()}


def test_load_job(spark, case):
    root, table, _, _ = case
    got = loads.load_job(spark, root)
    assert got.columns == ["id", "name", "state", "balance"]
    rows = {r.id: (r.name, r.state, r.balance) for r in got.collect()}
    assert len(rows) == got.count()
    assert rows == table


def test_batch_report(spark, case):
    root, _, report, _ = case
    got = {r.batch_id: dict(apply_order=r.apply_order, status=r.status, rows=r.rows,
                            inserted=r.inserted, updated=r.updated)
           for r in loads.load_batch_report(spark, root).collect()}
    want = {b: {k: v[k] for k in ("apply_order", "status", "rows", "inserted", "updated")}
            for b, v in report.items()}
    assert got == want


def test_rejections(spark, case):
    root, _, report, _ = case
    got = {r.batch_id: (r.bad_rows, r.key_conflicts)
           for r in loads.load_rejections(spark, root).collect()}
    want = {b: (v["bad_rows"], v["key_conflicts"]) for b, v in report.items()
            if v["status"] == "rejected"}
    assert got == want
    assert all(b > 0 or k > 0 for b, k in got.values())


def test_rerun_changes_nothing(spark, small):
    accounts, batches, rows = (spark.read.parquet(f"{small}/{t}.parquet")
                               for t in ("accounts", "load_batches", "batch_rows"))
    from widthwise.session import new_work_dir
    path = new_work_dir(spark, "rerun")
    store = loads.load(spark, path, accounts, batches, rows)
    first = store.latest().number
    before = rows_of(store.read())
    store = loads.load(spark, path, accounts, batches, rows)
    assert store.latest().number == first
    assert rows_of(store.read()) == before


def test_load_steps_are_kept_as_parquet(spark):
    rows = spark.createDataFrame([(1, None, ["id"]), (2, "b", [])], "id long, name string, bad array<string>")
    kept = loads.checkpointer(spark)(rows)
    assert kept.inputFiles() and all(name.endswith(".parquet") for name in kept.inputFiles())
    assert sorted(kept.collect()) == sorted(rows.collect())
