"""Comparing two extracts, against a count of all their records."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from widthwise.operators.reconcile import differing_records
from widthwise.plans.exports import export_job, load_then_export
from widthwise.plans.reconciliation import extract_reconcile


def _differences(before, after):
    old, new = Counter(before), Counter(after)
    return {r: (old[r], new[r]) for r in old | new if old[r] != new[r]}


@pytest.mark.parametrize("part_records", [3, 1000])
def test_differences_equal_a_count_of_all_records(spark, part_records):
    rng = random.Random(2)
    before = [f"{rng.randrange(300):010}" for _ in range(500)] + ["", None, None, "same " * 9] * 3
    after = before[7:] + ["new", "", before[40]]
    rng.shuffle(after)
    old, new = (spark.createDataFrame([(r,) for r in rows], "line string") for rows in (before, after))
    got = {r.record: (r.before_count, r.after_count) for r in differing_records(old, new, part_records).collect()}
    assert got == _differences(before, after)
    assert differing_records(old, old, part_records).count() == 0
    assert differing_records(old.limit(0), new, part_records).count() == len(set(after))


def test_account_extracts_before_and_after_loads(spark, small):
    got = {r.record: (r.before_count, r.after_count) for r in extract_reconcile(spark, small).collect()}
    before, after = ([line for r in job(spark, small).collect() for line in re.split("\r\n|\r|\n", r.record)]
                     for job in (export_job, load_then_export))  # names may hold line breaks
    assert got and got == _differences(before, after)
