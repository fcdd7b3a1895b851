"""Jobs whose result plain SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.helpers import rows_of, sql_rows
from widthwise.plans import checks, exports, loads, reference_sql

CASES = [
    (exports.export_job, "account_records"),
    (exports.export_ordered_extract, "ordered_account_records"),
    (exports.export_parallel_extract, "account_records"),
    (exports.num_zero_pad, "zero_padded_numbers"),
    (exports.char_space_pad, "space_padded_text"),
    (exports.record_concat, "record_lengths"),
    (loads.redelivered_rows, "repeated_batch_lines"),
    (checks.not_null_check, "missing_required_values"),
    (loads.create_table_if_absent, "account_table_copy"),
    (checks.parse_account_keys, "account_key_texts"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] + "-" + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_sql(spark, request, tables, job, sql_name):
    root = request.getfixturevalue(tables)
    got = job(spark, root)
    names, want = sql_rows(root, reference_sql(sql_name))
    assert got.columns == names
    assert rows_of(got) == want
