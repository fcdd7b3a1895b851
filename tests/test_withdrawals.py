"""Withdrawn batches against a full replay of the load without them."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest

from tests.replay import replay
from widthwise.plans import loads
from widthwise.plans.withdrawals import load_undo, withdraw_batch
from widthwise.session import new_work_dir


def _table(df) -> dict:
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.name, r.state, r.balance) for r in rows}


@pytest.fixture(scope="module")
def chain(spark):
    """An upsert brings key 10, which blocks insert 2, which would block insert 3, which has key 12 alone otherwise."""
    start = spark.createDataFrame([(1, "start", "aa", None)], "id long, name string, state string, balance decimal(12,2)")
    keys = {1: ("upsert", [10, 1]), 2: ("insert", [10, 11]), 3: ("insert", [11, 12]), 4: ("upsert", [12, 1, 10]),
            5: ("insert", [20]), 6: ("insert", [12]), 7: ("upsert", ["bad"])}
    batches = [(b, datetime.datetime(2026, 1, b), "s", mode, "ID,NAME,STATE,BALANCE", "f") for b, (mode, _) in keys.items()]
    rows = [(b, i, str(k), f"by {b}", "bb", "1", None) for b, (_, ids) in keys.items() for i, k in enumerate(ids)]
    return (start, spark.createDataFrame(batches, "batch_id long, received_at timestamp, source string, load_mode string, "
                                         "column_list string, file_name string"),
            spark.createDataFrame(rows, "batch_id long, seq int, id_text string, name string, state string, "
                                  "balance_text string, changed_at timestamp"))


def test_one_withdrawal_after_another(spark, chain):
    start, batches, rows = chain
    store = loads.load(spark, new_work_dir(spark, "undo"), start, batches, rows)
    frames = [df.toPandas() for df in chain]
    gone = []
    for batch in (1, 7, 2, 4, 5):
        assert withdraw_batch(spark, store, batches, rows, batch) is not None
        gone.append(batch)
        left = [f[~f.batch_id.isin(gone)] if "batch_id" in f else f for f in frames]
        table, report = replay(*left)
        assert _table(store.read()) == table, gone
        status = {r.batch_id: r.status for r in store.reports().collect()}
        assert status == {b: report[b]["status"] if b in report else "withdrawn" for b in range(1, 8)}
    assert withdraw_batch(spark, store, batches, rows, 1) is None
    assert loads.run_load(spark, store, batches, rows) is None


def test_pending_batch_is_never_loaded(spark, chain):
    start, batches, rows = chain
    store = loads.load(spark, new_work_dir(spark, "undo"), start, batches.where("batch_id < 4"), rows)
    withdraw_batch(spark, store, batches, rows, 4)
    loads.run_load(spark, store, batches, rows)
    frames = [df.toPandas() for df in chain]
    table, _ = replay(*[f[f.batch_id != 4] if "batch_id" in f else f for f in frames])
    assert _table(store.read()) == table
    with pytest.raises(ValueError):
        withdraw_batch(spark, store, batches, rows, 99)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_largest_batch_of_the_tables(spark, request, tables):
    root = request.getfixturevalue(tables)
    frames = [pd.read_parquet(f"{root}/{t}.parquet") for t in ("accounts", "load_batches", "batch_rows")]
    _, report = replay(*frames)
    # the odd tables have no accepted batch, so nothing is withdrawn there
    largest = min(((-r["rows"], b) for b, r in report.items() if r["status"] == "accepted"), default=(0, None))[1]
    table, _ = replay(*[f[f.batch_id != largest] if "batch_id" in f else f for f in frames])
    assert _table(load_undo(spark, root)) == table
