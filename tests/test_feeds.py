"""Reach of feeds, monthly balances and overdue batches against plain-Python readings of their rules."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from tests.replay import parse_key, replay
from widthwise.plans import feed_reach, rollforward
from widthwise.session import new_work_dir
from widthwise.streaming.deliveries import start_overdue_stream


def _frames(root):
    return [pd.read_parquet(f"{root}/{t}.parquet") for t in ("accounts", "load_batches", "batch_rows")]


def _months(batches) -> list[datetime.date]:
    return [p.to_timestamp().date() for p in pd.period_range(batches.received_at.min(), batches.received_at.max(), freq="M")]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_feed_reach(spark, request, tables):
    root = request.getfixturevalue(tables)
    _, batches, rows = _frames(root)
    of_batch = {b.batch_id: (b.source, b.received_at.date().replace(day=1)) for b in batches.itertuples()}
    reached = defaultdict(set)
    for batch, text in zip(rows.batch_id, rows.id_text):
        if (key := parse_key(text)) is not None:
            reached[of_batch[batch]].add(key)
    months = _months(batches)
    want = {(s, a, b): len(set().union(*[reached[s, m] for m in months if a <= m <= b]))
            for s in set(batches.source) for i, a in enumerate(months) for b in months[i:]}
    got = feed_reach.feed_reach(spark, root).collect()
    assert len(got) == len(want) and {tuple(r)[:3] for r in got} == set(want)
    assert all(abs(r.accounts - want[tuple(r)[:3]]) <= 0.05 * want[tuple(r)[:3]] for r in got)


def test_summary_reads_only_new_batches(spark):
    path = new_work_dir(spark, "reach")
    batches = spark.createDataFrame([(1, "s", datetime.date(2026, 1, 5)), (2, "s", datetime.date(2026, 3, 1))],
                                    "batch_id long, source string, received_at date")
    rows = spark.createDataFrame([(1, "007"), (1, "7"), (2, "7"), (2, "x"), (2, "8")], "batch_id long, id_text string")
    feed_reach.add_to_summary(spark, path, batches.where("batch_id = 1"), rows)
    feed_reach.add_to_summary(spark, path, batches, rows.where("batch_id = 2"))  # rows of the first batch are gone
    feed_reach.add_to_summary(spark, path, batches, rows.limit(0))
    got = {(r.from_month.month, r.to_month.month): r.accounts for r in feed_reach.reach_of_spans(spark.read.parquet(path)).collect()}
    assert got == {(1, 1): 1, (1, 2): 1, (1, 3): 2, (2, 2): 0, (2, 3): 2, (3, 3): 2}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_balance_rollforward(spark, request, tables):
    root = request.getfixturevalue(tables)
    accounts, batches, rows = _frames(root)
    table = {a.id: (a.name, a.state, a.balance) for a in accounts.itertuples()}
    want = {}
    for month in _months(batches):
        opening = table
        table, _ = replay(accounts, batches[batches.received_at.dt.date.map(lambda d: d.replace(day=1)) <= month], rows)
        sums = defaultdict(lambda: [0, *[Decimal(0)] * 6])
        for key in {*opening, *table}:
            (_, old, before), (_, new, now) = (t.get(key, (None, None, None)) for t in (opening, table))
            before, now = (Decimal(0) if x is None or x != x else x for x in (before, now))
            if key in opening:
                sums[old][1] += before
            sums[new][0] += 1
            sums[new][6] += now
            if key not in opening:
                sums[new][2] += now
            elif old == new:
                sums[new][3] += now - before
            else:
                sums[new][4] += now
                sums[old][5] += before
        want.update({(month, state): tuple(values) for state, values in sums.items()})
    got = rollforward.balance_rollforward(spark, root).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def _overdue(deliveries: pd.DataFrame) -> dict:
    """Each batch's first wait of over 24 hours for a new piece: the arrival before it and the pieces missing."""
    end, day, found = deliveries.arrived_at.max(), pd.Timedelta(hours=24), {}
    for batch, rows in deliveries.sort_values(["arrived_at", "delivery_id"]).groupby("batch_id"):
        new = rows.drop_duplicates("piece")
        waits = zip(new.arrived_at, [*new.arrived_at[1:], end])
        for had, (at, following) in enumerate(waits, 1):
            if had < rows.pieces.iloc[0] and following - at > day:
                found[batch] = (at.to_pydatetime(), int(rows.pieces.iloc[0]) - had)
                break
    return found


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_overdue_batches(spark, request, tables):
    root = request.getfixturevalue(tables)
    source, table, progress = (new_work_dir(spark, n) for n in ("deliveries", "overdue", "progress"))
    rows = spark.read.parquet(f"{root}/deliveries.parquet")
    frame = rows.toPandas().sort_values(["arrived_at", "delivery_id"])
    seen = []
    for part in (frame[:len(frame) // 3], frame[len(frame) // 3:len(frame) // 2], frame[len(frame) // 2:]):
        spark.createDataFrame(part, rows.schema).coalesce(1).write.mode("append").parquet(source)
        start_overdue_stream(spark.readStream.schema(rows.schema).parquet(source), table, progress).awaitTermination()
        seen.append(spark.read.parquet(table).count())
    got = spark.read.parquet(table).collect()
    want = _overdue(frame)
    assert len(got) == len(want) and {r.batch_id: (r.last_arrival, r.missing) for r in got} == want
    assert 0 < seen[0] < seen[-1]
