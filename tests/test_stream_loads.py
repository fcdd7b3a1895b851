"""The streaming load with its extract: stops, late lines, and what each micro-batch reads."""

from __future__ import annotations

import datetime

import pytest

from widthwise.operators.encode import encode
from widthwise.operators.layout import DEFAULT_LAYOUT
from widthwise.plans import loads
from widthwise.session import new_work_dir
from widthwise.sources import extract
from widthwise.sources.store import VersionedTable
from widthwise.streaming import loads as stream

ROWS = "batch_id long, seq int, id_text string, name string, state string, balance_text string, changed_at timestamp"


@pytest.fixture(scope="module")
def tables(spark):
    start = spark.createDataFrame([(1, "start", "aa", None)], "id long, name string, state string, balance decimal(12,2)")
    batches = [(b, datetime.datetime(2026, 1, b), "s", "upsert", "ID,NAME,STATE,BALANCE", "f", 2) for b in (1, 2, 3)]
    lines = {(b, i): (b, i, str(10 * b + i), f"by {b}", "bb", "1", None) for b in (1, 2, 3) for i in (0, 1)}
    return start, spark.createDataFrame(batches, "batch_id long, received_at timestamp, source string, load_mode string, "
                                        "column_list string, file_name string, line_count int"), lines


def _written(spark, path) -> list[str]:
    return sorted(r.line for r in extract.read_lines(spark, path).collect())


def _records(store) -> list[str]:
    return sorted(r.record for r in encode(store.read(), DEFAULT_LAYOUT).collect())


def test_missed_export_is_made_up_without_new_lines(spark, tables, monkeypatch):
    start, batches, lines = tables
    source, root, checkpoint, out = (new_work_dir(spark, n) for n in ("in", "table", "progress", "extract"))
    store = VersionedTable(spark, root)

    def run():
        stream.start_load_stream(spark, source, ROWS, root, start, batches, checkpoint, extract=out).awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped before the export")

    spark.createDataFrame([lines[1, 0], lines[1, 1], lines[2, 0]], ROWS).write.parquet(source)
    run()
    assert store.latest().number == 1 and _written(spark, out) == _records(store)
    spark.createDataFrame([lines[2, 1], lines[1, 0]], ROWS).write.mode("append").parquet(source)
    with monkeypatch.context() as patch:
        refresh, calls = stream.refresh_extract, []

        def only_at_start(*args):
            calls.append(args)
            return refresh(*args) if len(calls) == 1 else stop()

        patch.setattr(stream, "refresh_extract", only_at_start)
        with pytest.raises(Exception, match="stopped before the export"):
            run()
    assert store.latest().number == 2 and _written(spark, out) != _records(store)
    assert stream.refresh_extract(spark, store, out) == 2  # as the next start does before it reads anything
    assert _written(spark, out) == _records(store)
    run()
    assert store.latest().number == 2 and stream.refresh_extract(spark, store, out) is None


def test_micro_batches_keep_only_lines_of_open_batches(spark, tables):
    start, batches, lines = tables
    store = VersionedTable(spark, new_work_dir(spark, "table"))
    loads.create_if_absent(store, start)
    arrivals = [[(1, 0), (1, 1), (3, 0)], [(1, 0), (2, 0)], [(2, 1), (2, 1)], [(3, 1)]]
    kept = []
    for epoch, arrived in enumerate(arrivals):
        new = spark.createDataFrame([lines[k] for k in arrived], ROWS)
        for _ in range(2):  # a replay changes nothing
            stream.apply_micro_batch(spark, store, batches, new, epoch)
        folder = f"{store.root}/open-lines/{epoch:012d}"
        kept.append(sorted((r.batch_id, r.seq) for r in spark.read.parquet(f"{folder}/*").collect()))
    assert kept == [[(1, 0), (1, 1), (3, 0)], [(2, 0), (3, 0)], [(2, 0), (2, 1), (2, 1), (3, 0)], [(3, 0), (3, 1)]]
    assert [v.batches for v in store.versions()] == [0, 1, 1, 1]
    assert sorted(r.id for r in store.read().collect()) == [1, 10, 11, 20, 21, 30, 31]


def test_load_picks_pending_batches_before_removing_copies(spark, tables):
    _, batches, lines = tables
    plan = loads.lines_of_batches(batches.where("batch_id = 3"), batches, spark.createDataFrame(list(lines.values()), ROWS))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Aggregate") < text.index("LeftSemi")  # printed from the top down
