"""Results that must not depend on how Spark cuts the data or the deliveries."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from widthwise.functions.parse import parse_balance, parse_key
from widthwise.operators.encode import encode
from widthwise.operators.layout import Layout
from widthwise.operators.ordinal import with_ordinal
from widthwise.plans import exports, loads
from widthwise.session import new_work_dir
from widthwise.sources.store import VersionedTable
from widthwise.streaming.loads import apply_micro_batch

ACCOUNTS = "id long, name string, state string, balance decimal(12,2)"
BATCHES = "batch_id long, received_at timestamp, source string, load_mode string, column_list string, line_count long"
ROWS = ("batch_id long, seq int, id_text string, name string, state string, balance_text string, "
        "changed_at timestamp")


@pytest.fixture()
def many_partitions(spark):
    changed = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_positions_have_no_gaps_over_many_partitions(spark, many_partitions):
    rows = spark.range(0, 40_000, 1, 7).select(
        (F.col("id") * 7919 % 40_000).alias("key"), F.repeat(F.lit("x"), F.pmod("id", F.lit(90)).cast("int")).alias("pad"))
    got = with_ordinal(rows, ["key"], "n").agg(
        F.count("*"), F.count_distinct("n"), F.max(F.abs(F.col("n") - F.col("key") - 1))).first()
    assert tuple(got) == (40_000, 40_000, 0)


def _batches(spark, rows):
    day = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(b, day + datetime.timedelta(hours=h), "s", mode, "ID,NAME,STATE,BALANCE", n)
                                  for b, h, mode, n in rows], BATCHES)


def _lines(spark, rows):
    return spark.createDataFrame([(b, seq, key, name, "NY", "1.00", datetime.datetime(2026, 1, 1))
                                  for b, seq, key, name in rows], ROWS)


def test_insert_batches_that_are_empty_or_conflict_in_turn(spark):
    # 2 clashes with 1, so 3 may have the key that 2 shares with it; 4 has no lines.
    batches = _batches(spark, [(1, 1, "insert", 1), (2, 2, "insert", 2), (3, 3, "insert", 1), (4, 4, "insert", 0)])
    lines = _lines(spark, [(1, 1, "10", "a"), (2, 1, "10", "b"), (2, 2, "11", "b"), (3, 1, "11", "c")])
    store = loads.load(spark, new_work_dir(spark, "t"), spark.createDataFrame([], ACCOUNTS), batches, lines)
    assert {r.batch_id: (r.status, r.rows, r.inserted) for r in store.reports().collect()} == {
        1: ("accepted", 1, 1), 2: ("rejected", 2, 0), 3: ("accepted", 1, 1), 4: ("accepted", 0, 0)}
    assert {(r.id, r.name) for r in store.read().collect()} == {(10, "a"), (11, "c")}


def test_streamed_batches_wait_for_all_lines_and_earlier_batches(spark):
    batches = _batches(spark, [(1, 1, "upsert", 2), (2, 2, "upsert", 1)])
    store = VersionedTable(spark, new_work_dir(spark, "t"))
    loads.create_if_absent(store, spark.createDataFrame([], ACCOUNTS))
    seen = []
    for epoch, rows in enumerate([[(1, 1, "10", "first")], [(2, 1, "11", "later")], [(1, 2, "11", "early")]]):
        apply_micro_batch(spark, store, batches, _lines(spark, rows), epoch)
        seen.append({(r.id, r.name) for r in store.read().collect()})
    assert seen == [set(), set(), {(10, "first"), (11, "later")}]


def test_trailing_line_feed_is_no_number(spark):
    df = spark.createDataFrame([("42\n",), (" 42 ",)], "t string")
    assert [tuple(r) for r in df.select(parse_key("t"), parse_balance("t").cast("int")).collect()] == [
        (None, None), (42, 42)]


def test_layout_names_reach_into_structs(spark):
    df = spark.sql("select named_struct('City', 'Rome') as address, 7 as `a.b`")
    layout = Layout.from_json('[{"name":"ADDRESS.CITY","length":6,"type":"char"},{"name":"A.B","length":2,"type":"num"}]')
    assert encode(df, layout).first().record == "Rome  07"


def test_parallel_extract_has_several_parts(spark, odd):
    rows = exports.export_parallel_extract(spark, odd)
    files = spark.read.text(exports.extract_path(spark, "parallel")).select("_metadata.file_path").distinct()
    assert files.count() >= 2
    assert rows.count() == spark.read.parquet(f"{odd}/accounts.parquet").count()
