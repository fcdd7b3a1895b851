"""Extracts of one file are written by several tasks, and hold every record in its place."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from widthwise.plans import exports, imports, reconciliation
from widthwise.session import extract_path, new_work_dir
from widthwise.sources import extract, files

PARTS = 5
LAYOUTS = [("orders_ext", '[{"name":"o_orderkey","length":6,"type":"num"}]'),
           ("lineitem_ext", '[{"name":"l_orderkey","length":6,"type":"num"},{"name":"l_linenumber","length":2,"type":"num"}]'),
           ("50%/a=b", '[{"name":"id","length":6,"type":"num"}]')]


@pytest.fixture()
def uncut(spark):
    """Small test tables stay in as many parts as large ones would have."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def tables(spark):
    """Tables made up for these tests, each of several files."""
    root = new_work_dir(spark, "tables")
    ids = spark.range(0, 1000, 1, PARTS)
    made = {
        "accounts": ids.selectExpr("id", "concat('name ', id) as name", "'NY' as state", "cast(id as decimal(12,2)) as balance"),
        "orders": ids.selectExpr("id as o_orderkey"),
        "lineitem": ids.selectExpr("id as l_orderkey", "explode(array(2, 1)) as l_linenumber"),
        "events": ids.selectExpr("id as event_id"),
        "layouts": spark.createDataFrame(LAYOUTS, "layout_name string, spec string"),
        "account_profiles": ids.selectExpr(
            "id as account_id", "named_struct('email', 'a@b.example') as contact",
            "named_struct('city', 'Rome', 'postal', named_struct('code', '00100')) as address",
            "date'2026-01-01' as opened_on", "true as active", "cast(1 as decimal(12,2)) as credit_limit"),
        "load_batches": spark.sql("""select 1L as batch_id, timestamp'2026-01-01' as received_at, 's' as source,
            'upsert' as load_mode, 'ID,NAME,STATE,BALANCE' as column_list, 'f' as file_name"""),
        "batch_rows": spark.sql("""select 1L as batch_id, 1 as seq, '7' as id_text, 'new name' as name, 'NY' as state,
            '1.00' as balance_text, timestamp'2026-01-01' as changed_at"""),
    }
    for name, rows in made.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture()
def parts_written(monkeypatch) -> list[int]:
    """How many parts, each by a task of its own, every extract of one file was written in."""
    counts, join = [], files.join_files

    def counted(spark, folder, target):
        counts.append(len(files.data_files(spark, folder)))
        join(spark, folder, target)

    monkeypatch.setattr(files, "join_files", counted)
    return counts


@pytest.mark.parametrize("job", [
    exports.export_ordered_extract,
    exports.extract_preview,
    exports.extract_readback,
    exports.export_account_profiles,
    exports.extract_delta,
    reconciliation.extract_reconcile,
    exports.load_then_export,
    exports.single_file_output,
    exports.export_job,
    exports.extract_listing,
    imports.import_extract,
    exports.text_sink_overwrite,
])
def test_extract_is_written_by_several_tasks(spark, tables, uncut, parts_written, job):
    job(spark, tables)
    assert parts_written and min(parts_written) > 1


def test_more_parts_than_five_digits_count_stay_in_order(spark):
    folder = new_work_dir(spark, "parts")
    for number in (99_999, 100_000, 2):
        files.write_marker(spark, f"{folder}/part-{number:05}-x.txt", f"{number}\n")
    files.join_files(spark, folder, f"{folder}-joined/part-00000.txt")
    assert [r.line for r in extract.read_numbered_lines(spark, f"{folder}-joined").orderBy("line_no").collect()] == [
        "2", "99999", "100000"]


def test_empty_extract_is_one_empty_file(spark):
    path = new_work_dir(spark, "empty")
    extract.write_extract(spark.createDataFrame([], "record string"), path, single_file=True)
    assert [size for _, size in files.data_files(spark, path)] == [0]


def test_storage_that_joins_files_does_it_without_tasks(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = new_work_dir(spark, "joined")
    for name in ("a", "b"):
        files.write_marker(spark, f"{folder}/{name}", name)
    conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    conf.set("fs.file.impl.disable.cache", "true")
    try:
        files.concat(spark, [f"{folder}/a", f"{folder}/b"], f"{folder}/whole")
    finally:
        conf.unset("fs.file.impl")
        conf.unset("fs.file.impl.disable.cache")
    assert spark.read.text(f"{folder}/whole").select(F.col("value")).first()[0] == "ab"


def test_layout_extracts_are_written_without_sorting_all_records(spark, tables, monkeypatch):
    def sorts(*_):
        raise AssertionError("a partitioned write sorts all records")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    records = exports.export_all_layouts(spark, tables)
    written = spark.read.text(extract_path(spark, "layouts")).select("layout_name", "value")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, records.select("layout_name", "record").collect()))
    assert written.where("layout_name = '50%/a=b'").count() == 1000


def test_numbering_lines_does_not_shuffle_them(spark):
    path = new_work_dir(spark, "numbered")
    extract.write_extract(spark.range(9).selectExpr("cast(id as string) as record"), path, single_file=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for extracts of many splits
    try:
        lines = extract.read_numbered_lines(spark, path)
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
