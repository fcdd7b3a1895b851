"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from widthwise.llm.content_sort import find_copies


def _expected(rows, pick, norm=lambda t: t or ""):
    groups = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append(i)
    out = []
    for t, ids in groups.items():
        known = [i for i in ids if i is not None]
        out += [(i, pick(known) if known else None, len(ids), hashlib.sha256(t.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def test_copies_across_many_ranges(spark):
    random.seed(1)
    texts = ["hot " * 50, "hot " * 50 + "x", "", None, "a\n", "a", "Ä", "é" * 70 + "1", "é" * 70 + "2", "long " * 40_000]
    rows = [(i, random.choice(texts[:1] * 10 + texts)) for i in range(700)] + [(None, "a"), (None, "only"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("run", F.lit(1))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all eight ranges, so that copies span several
    try:
        for largest, pick in ((True, max), (False, min)):
            got = find_copies(docs, keep_largest=largest).collect()
            assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == _expected(rows, pick)
            kept = [r for r in got if r.kept]
            assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
            assert all(r.doc_id == r.keep_id for r in kept)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_copies_after_normalising(spark):
    docs = spark.createDataFrame([("b", "One  Two"), ("a", "one two"), ("c", "one")], "id string, body string")
    got = find_copies(docs, id_col="id", text_col="body", normalised=F.lower(F.regexp_replace("body", " +", " "))).collect()
    assert sorted((r.id, r.keep_id, r.kept) for r in got) == [("a", "a", True), ("b", "a", False), ("c", "c", True)]


def test_no_documents(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
