"""Operators that compare rows with each other, against brute force over small tables."""

from __future__ import annotations

import datetime
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from widthwise.llm.components import component_labels
from widthwise.llm.cross_polytope import VectorBlock, along_axes, nearest_vectors
from widthwise.llm.mixing import count_words, highest_quotients, mix_sources, taken_text
from widthwise.llm.revisits import canonical_url, resolve_not_modified
from widthwise.llm.simhash import close_fingerprints, fingerprint, first_of_each_group, near_duplicate_groups


def _components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_trie_joins_all_close_fingerprints(spark):
    rng, values = random.Random(5), {0, -1, 1 << 62}
    for _ in range(6):
        center = rng.getrandbits(64)
        for _ in range(60):
            near = center
            for bit in rng.sample(range(64), rng.randrange(6)):
                near ^= 1 << bit
            values.add(near - (1 << 64) if near >> 63 else near)
    links = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    want = _components(links, values)
    got = close_fingerprints(spark.createDataFrame([(v,) for v in values], "f long"), 2)
    labels = {r.node: r.label for r in component_labels(got).collect()}
    assert {v: labels.get(v, v) for v in values} == want


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, 1), (2, text.upper(), 1), (9, "another text entirely", 2), (9, "another text entirely", 3),
            (None, "no id", 4), (None, "no id", 4), (1, None, 5), (3, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 3, 2).collect()}
    assert groups == {5: 2, 2: 2, 9: 9, None: None, 1: 1, 3: 1}
    kept = first_of_each_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 9]
    assert near_duplicate_groups(docs.limit(0), 3, 2).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    first, second, third = (" ".join(f"{x}{i}" for i in range(300)) for x in "abc")
    rows = [(1, first), (7, first), (7, second), (7, second), (None, third), (None, third + " end"), (None, second)]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"), 3, 4).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "c"), (1, "a"), (7, "b")]


def test_fingerprints_equal_a_count_of_bits(spark):
    texts = ["Ab c\u00a0d E\tf g", "one two", "x", " \n", None, "É é x y É é x", " ".join("the cat sat".split() * 50)]
    for text, value in spark.createDataFrame([(t,) for t in texts], "text string").select(
            "text", fingerprint("text", 3)).collect():
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert value % 2**64 == want


def test_highest_quotients_are_fair():
    shares = np.array([53.0, 24.0, 23.0, 0.0])
    for seats in (0, 1, 7, 100):
        given = [0] * 4
        for _ in range(seats):
            given[max(range(4), key=lambda i: shares[i] / (2 * given[i] + 1))] += 1
        assert highest_quotients(shares, seats).tolist() == given


def test_mix_meets_targets_and_reruns_agree(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "text",
                                                                 count_words("text").alias("size"))
    mixed = mix_sources(docs, "size", [3, 1, 2], 1.5)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, target = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 32 for s in taken)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, "size", [3, 1, 2], 1.5).collect()))
    parts = mixed.select("taken", "size", F.explode("runs").alias("run"), "text").select(
        (F.col("run.until") - F.col("run.first")).alias("n"), count_words(taken_text(F.col("text"), F.col("size"), F.col("run"))))
    assert all(a == b for a, b in parts.collect())
    assert mix_sources(docs.limit(0), "size", [3, 1, 2], 1.5).count() == 0


def test_small_source_meets_its_target_beside_a_large_one(spark):
    rows = [(i, "large", 1_000_000) for i in range(200)] + [(1000 + i, "small", 6) for i in range(150)] + [(5000, None, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("mine"))
    found = (mix_sources(docs, "size", [3, 1, 2], 1.5).groupBy("source")
             .agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect())
    assert {r.source: r.target for r in found} == {"large": 300_001_380 - 1840, "small": 1800, None: 40}
    assert all(abs(r.taken - r.target) <= 32 for r in found if r.source != "large")
    assert all(abs(r.taken - r.target) <= 1e-4 * r.target for r in found if r.source == "large")


def test_mix_takes_nothing_from_sources_without_words(spark):
    docs = spark.createDataFrame([(1, "a", 640), (2, "b", 0), (3, "b", 0), (4, None, 0)], "doc_id long, source string, size long")
    assert {r.doc_id: r.taken for r in mix_sources(docs, "size", [1], 1).collect()} == {1: 640, 2: 0, 3: 0, 4: 0}
    assert [r.taken for r in mix_sources(docs.where("size = 0"), "size", [1], 1).collect()] == [0, 0, 0]


def test_nearest_vectors_by_inner_product(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 12)) * rng.uniform(0.2, 3, (300, 1))
    data[7] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12),
                                                            (903, [None] * 12), (None, data[0].tolist()), (920, [9.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0, 5).collect()
    for q in range(0, 300, 20):
        scores = data @ data[q]
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_vector_search_finds_most_while_comparing_few(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(17_000, 64))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[5000:5030] = data[4000]  # copies tie, and the smallest ids win
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(df, F.col("vec_id") % 200 == 0, 20).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert [found[4000][i] for i in range(1, 21)] == list(range(5000, 5020))
    hits = [np.isin(list(found[q].values()), np.argsort(-(data @ data[q]))[:21]).mean() for q in found if q != 4000
            and q != 5000]
    assert len(found) == 85 and np.mean(hits) > 0.9

    block = VectorBlock(np.arange(len(data)), data, 32, 0)
    reaches = [along_axes(data[::200], t, 0) for t in range(32)]
    compared = [len(block.candidates([r[i] for r in reaches], 21, 800)) for i in range(85)]
    assert np.mean(compared) < 0.05 * len(data)


def test_revisits_find_the_latest_earlier_response(spark):
    day = datetime.datetime(2026, 1, 1)

    def record(i, url, hours, status, **headers):
        when = None if hours is None else day + datetime.timedelta(hours=hours)
        return i, url, when, status, {k.replace("_", "-"): v for k, v in headers.items()} or None

    page = "http://www.example.org:80/a/?b=2&a=1&utm_source=x#top"
    rows = [record(1, page, 0, 200, ETag="v1", Content_Length="10", Date="old"),
            record(2, "https://EXAMPLE.org/a?a=1&b=2", 90, 304, etag='W/v1', content_length="0", date="new"),
            record(3, page, 100, 200, ETag="v2"), record(4, page, 101, 304, ETag="v1"),
            record(5, page, 102, 304), record(6, "http://example.org/b", 5, 304),
            record(7, None, 5, 304), record(8, page, None, 304)]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>"
    got = {r.record_id: (r.response_id, r.outcome, r.headers)
           for r in resolve_not_modified(spark.createDataFrame(rows, schema)).collect()}
    none = (None, "missing", None)
    assert got == {2: (1, "resolved", {"etag": "W/v1", "content-length": "10", "date": "new"}),
                   4: (3, "changed", None), 5: (3, "resolved", {"etag": "v2"}), 6: none, 7: none, 8: none}


def test_revisits_order_within_a_second(spark):
    at = [datetime.datetime(2026, 1, 1, 0, 0, 0, micros) for micros in (0, 200_000, 700_000, 700_000)]
    rows = [(i, "http://example.org", when, 304 if i == 2 else 200, None) for i, when in enumerate(at)]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>"
    assert [r.response_id for r in resolve_not_modified(spark.createDataFrame(rows, schema)).collect()] == [1]


def test_canonical_url_keeps_missing(spark):
    assert spark.range(1).select(canonical_url(F.lit(None).cast("string"))).first()[0] is None


def test_pipeline_runs_over_odd_and_empty_documents(spark, odd, tmp_path):
    result = corpus_pipeline.run(spark, odd)
    assert result.count() > 0 and result.where("n_tokens = 0").count() == 0
    spark.read.parquet(f"{odd}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
