"""Conform raw batch rows to the account table's declared types.

Batch files deliver every value as text, may deliver a line twice and may
omit the balance column. Conforming turns each distinct ``(batch_id, seq)``
line into typed ``id``, ``name``, ``state`` and ``balance`` values and lists
the columns that break a rule in ``bad``. Everything is a column expression
over the rows joined to their batch, so it runs in one stage per side of the
join; the batch table is small and Spark broadcasts it when its measured size
allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widthwise.functions.parse import BALANCE_TYPE, parse_balance, parse_key, split_column_list

# Columns of the account table as a batch's column list names them.
TABLE_COLUMNS = ("ID", "NAME", "STATE", "BALANCE")
# Columns every batch must list.
REQUIRED_COLUMNS = ("ID", "NAME", "STATE")
# Longest name and state, in code points.
NAME_MAX = 30
STATE_MAX = 2


RAW_COLUMNS = ("batch_id", "seq", "id_text", "name", "state", "balance_text")


def distinct_lines(batch_rows: DataFrame) -> DataFrame:
    """The text of each line once: a redelivered line counts once.

    Copies are equal in every column, so comparing whole rows is exact and
    needs no sort. Spark removes most copies before the shuffle.
    """
    return batch_rows.select(*RAW_COLUMNS).distinct()


def column_lists(load_batches: DataFrame) -> DataFrame:
    """Each batch's parsed column list and whether it fits the table.

    ``columns`` are the trimmed, upper-cased names in given order;
    ``has_balance`` tells whether BALANCE is among them; ``valid`` whether
    every name is a table column, none repeats and the required ones are all
    present.
    """
    cols = split_column_list("column_list")
    known = F.array(*[F.lit(c) for c in TABLE_COLUMNS])
    all_known = F.forall(cols, lambda x: F.array_contains(known, x))
    no_repeat = F.size(F.array_distinct(cols)) == F.size(cols)
    required = F.forall(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                        lambda x: F.array_contains(cols, x))
    return load_batches.select(
        "batch_id", "received_at", "load_mode",
        cols.alias("columns"),
        F.array_contains(cols, "BALANCE").alias("has_balance"),
        (all_known & no_repeat & required).alias("valid"),
    )


def _bad_list(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks, in the given (alphabetical) order."""
    flagged = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def conform_columns(lines: DataFrame, has_balance: Column | str = "has_balance") -> DataFrame:
    """Add typed ``id``, ``name``, ``state``, ``balance`` and the ``bad`` list.

    ``lines`` carries the raw ``id_text``, ``name``, ``state`` and
    ``balance_text`` columns plus a boolean telling whether the batch lists
    BALANCE. A failing value is NULL. Raw columns are kept under ``raw_*``.
    """
    listed = F.col(has_balance) if isinstance(has_balance, str) else has_balance
    key = parse_key("id_text")
    key_bad = key.isNull()
    name = F.col("name")
    name_bad = name.isNull() | (F.length(name) > NAME_MAX)
    state = F.rtrim(F.col("state"))
    state_bad = state.isNull() | (F.length(state) > STATE_MAX)
    parsed = parse_balance("balance_text")
    balance = F.when(~listed, F.lit(0).cast(BALANCE_TYPE)).otherwise(parsed)
    balance_bad = listed & F.col("balance_text").isNotNull() & parsed.isNull()
    bad = _bad_list([("balance", balance_bad), ("id", key_bad),
                     ("name", name_bad), ("state", state_bad)])
    raw = ("id_text", "name", "state", "balance_text")
    return lines.select(
        *[c for c in lines.columns if c not in raw],
        *[F.col(c).alias(f"raw_{c}") for c in raw],
        F.when(~key_bad, key).alias("id"),
        F.when(~name_bad, name).alias("name"),
        F.when(~state_bad, state).alias("state"),
        F.when(~balance_bad, balance).cast(BALANCE_TYPE).alias("balance"),
        bad.alias("bad"),
    )


def conformed_lines(batch_rows: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Every distinct batch line, conformed, with its batch's attributes.

    Columns: ``batch_id``, ``seq``, ``received_at``, ``load_mode``, the raw
    text under ``raw_*``, the typed ``id``, ``name``, ``state``, ``balance``
    and ``bad``.
    """
    batches = column_lists(load_batches)
    lines = distinct_lines(batch_rows)
    joined = lines.join(batches.select("batch_id", "received_at", "load_mode", "has_balance"),
                        "batch_id")
    out = conform_columns(joined)
    return out.select("batch_id", "seq", "received_at", "load_mode",
                      "raw_id_text", "raw_name", "raw_state", "raw_balance_text",
                      "id", "name", "state", "balance", "bad")


def type_conform(batch_rows: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Distinct batch lines as typed values with their failing columns."""
    return conformed_lines(batch_rows, load_batches).select(
        "batch_id", "seq", "id", "name", "state", "balance", "bad")


def quarantine(batch_rows: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Distinct batch lines that fail a rule, with their text as received."""
    lines = batch_rows.select(*RAW_COLUMNS).join(
        column_lists(load_batches).select("batch_id", "has_balance"), "batch_id")
    # Failing lines are few, so they are picked before copies are removed.
    return conform_columns(lines).filter(F.size("bad") > 0).select(
        "batch_id", "seq",
        F.col("raw_id_text").alias("id_text"),
        F.col("raw_name").alias("name"),
        F.col("raw_state").alias("state"),
        F.col("raw_balance_text").alias("balance_text"),
        "bad").distinct()


def column_defaults(batch_rows: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Whether each line's batch lists BALANCE, and the balance it loads."""
    lines = distinct_lines(batch_rows)
    joined = lines.join(column_lists(load_batches).select("batch_id", "has_balance"),
                        "batch_id")
    return conform_columns(joined).select(
        "batch_id", "seq", F.col("has_balance").alias("balance_listed"), "balance")


def null_violations(batch_rows: DataFrame) -> DataFrame:
    """Distinct lines holding NULL in a required column: key, name or state.

    Empty text is not NULL; the balance is never required.
    """
    nulls = _bad_list([("id", F.col("id_text").isNull()), ("name", F.col("name").isNull()),
                       ("state", F.col("state").isNull())])
    return (batch_rows.select("batch_id", "seq", nulls.alias("null_columns"))
            .filter(F.size("null_columns") > 0).distinct())


def key_violations(batch_rows: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Keys a batch holds on two or more lines, and each batch's unusable keys.

    One row per ``(batch_id, id)`` seen on more than one distinct line, and
    one row per batch with ``id`` NULL counting its lines whose key fails.
    Counting is a partial aggregation, so a hot key is combined map-side.
    """
    keys = conformed_lines(batch_rows, load_batches).select("batch_id", "seq", "id")
    counted = keys.groupBy("batch_id", "id").agg(F.count("*").alias("rows"))
    return counted.filter(F.col("id").isNull() | (F.col("rows") > 1))


def parse_keys(batch_rows: DataFrame) -> DataFrame:
    """Every distinct raw key text and the account key it denotes, or NULL."""
    texts = batch_rows.select("id_text").filter(F.col("id_text").isNotNull()).distinct()
    return texts.select("id_text", parse_key("id_text").alias("id"))


def parse_balances(batch_rows: DataFrame) -> DataFrame:
    """Every distinct raw balance text, whether it is valid, and its value."""
    texts = (batch_rows.select("balance_text")
             .filter(F.col("balance_text").isNotNull()).distinct())
    value = parse_balance("balance_text")
    return texts.select("balance_text", value.isNotNull().alias("valid"),
                        value.alias("balance"))
