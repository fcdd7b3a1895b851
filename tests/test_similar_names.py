"""Similar names against comparing all pairs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from widthwise.operators.similar_names import rarest_pieces, similar_pairs
from widthwise.plans import matches
from widthwise.plans.matches import account_matches
from widthwise.sources.tables import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names) -> set:
    found = set()
    for a, b in itertools.combinations(sorted(names), 2):
        if 6 * abs(len(a) - len(b)) <= max(len(a), len(b)) and (d := distance(a, b)) * 6 <= max(len(a), len(b)):
            found.add((a, b, d))
    return found


def test_misspelt_names(spark):
    random.seed(5)
    letters = "abcé日😀 "
    names = {"".join(random.choices(letters, k=random.randrange(40))) for _ in range(60)} | {"", "a"}
    for name in list(names):
        for _ in range(6):
            text = list(name)
            for _ in range(random.randrange(1, 7)):
                at = random.randrange(len(text) + 1)
                text[at:at + random.randrange(2)] = random.choices(letters, k=random.randrange(2))
            names.add("".join(text) + random.choice(["", "", " trading"]))
    got = similar_pairs(spark.createDataFrame([(n,) for n in [*names, None]], "name string")).collect()
    want = all_pairs(names)
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_rarest_pieces_do_not_overlap():
    assert rarest_pieces({0: 5, 1: 1, 2: 9, 3: 1, 4: 5}, 2, 2) == [1, 3]
    assert rarest_pieces({0: 9, 1: 1, 2: 1, 3: 1, 4: 9}, 3, 2) == [0, 3]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_account_matches(spark, request, tables):
    root = request.getfixturevalue(tables)
    counts: dict[str, int] = {}
    for (name,) in spark.read.parquet(f"{root}/accounts.parquet").select("name").collect():
        key = " ".join(x for x in name.lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if x)
        counts[key] = counts.get(key, 0) + 1
    got = {tuple(r) for r in account_matches(spark, root).collect()}
    assert got == {(a, b, d, counts[a], counts[b]) for a, b, d in all_pairs(counts)}


def test_names_are_counted_once(spark, small, monkeypatch):
    taken = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        taken.add(1)
        return name

    monkeypatch.setattr(matches, "read_table", lambda *table: read_table(*table).select(counted("name").alias("name")))
    account_matches(spark, small).collect()
    assert taken.value == read_table(spark, small, "accounts").count()
