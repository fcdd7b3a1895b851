"""Manifests and proofs against a hash tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from widthwise.llm.manifest import fold, place_in_block, prove_rows, row_digest
from widthwise.session import new_work_dir


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the nodes, and for each node what stands left and right on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at):
            path.append(("".join(runs[i // 3][:i % 3]), "".join(runs[i // 3][i % 3 + 1:])))
        nodes, at = [digest(*run) for run in runs], [i // 3 for i in at]
    return nodes[0], paths


def test_places_fill_a_block_once():
    for levels in range(1, 8):
        places = np.concatenate([place_in_block(levels, d, np.arange(3 ** d)) for d in range(levels)])
        assert sorted(places) == list(range((3 ** levels - 1) // 2)) and places[0] == 0
    # four levels: a top of two, then nine subtrees of two, each with its nodes together
    assert place_in_block(4, 2, np.arange(3)).tolist() == [4, 8, 12]
    assert place_in_block(4, 3, np.arange(4)).tolist() == [5, 6, 7, 9]


def test_proofs_of_many_groups(spark):
    sizes = {None: 2, "": 1, "b": 2300, "B": 729, "é": 730, **{f"g{i}": i for i in range(1, 12)}}
    rows = [(g, i, digest(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    rows += [("g2", None, digest("none")), ("g2", 1, digest("again"))]
    leaves = spark.createDataFrame(rows, "group string, id long, digest string").withColumn("tree", F.lit("mine"))
    got = {(r.group, r.id, r.digest): r for r in prove_rows(leaves, new_work_dir(spark, "test")).withColumn(
        "folded", fold(F.col("digest"), F.col("siblings"))).collect()}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in order}
    below = {g: tree([r[2] for r in members]) for g, members in trees.items()}
    root, above = tree([below[g][0] for g in order])
    assert len(got) == len(rows)
    for g, path in zip(order, above):
        for row, own in zip(trees[g], below[g][1]):
            r = got[row]
            assert (r.subroot, r.root, r.folded, r.tree) == (below[g][0], root, root, "mine")
            assert [(s.left, s.right) for s in r.siblings] == own + path


def test_row_digest_tells_missing_from_empty(spark):
    df = spark.createDataFrame([(1, "é", None), (1, "é", "")], "a long, b string, c string")
    assert [r[0] for r in df.select(row_digest("a", "b", F.col("c"))).collect()] == [digest("1:12:é-"), digest("1:12:é0:")]


def test_empty_table_and_single_row(spark):
    leaves = spark.createDataFrame([("g", 1, digest("x"))], "group string, id long, digest string")
    assert prove_rows(leaves.limit(0), new_work_dir(spark, "test")).count() == 0
    row = prove_rows(leaves, new_work_dir(spark, "test")).first()
    assert row.root == row.subroot == digest("x") and row.siblings == []
