"""Repairing the order of speakers in damaged conversations at the least cost.

A sound conversation follows the pattern: perhaps a system turn, then user and
assistant in turn. Its turns are aligned with the pattern cut to each length
that can pay off, as in the edit distance between two texts. Keeping a turn is
free; giving it another role, deleting it and inserting an empty turn have
their costs. The best cost so far bounds how far an alignment can stray from the
diagonal, and which lengths are tried. Of equally cheap repairs, the one whose
letters come first in the alphabet wins: D(elete), I(nsert), K(eep), R(erole).

Long conversations are aligned in pieces of bounded length. A piece is solved
for each role that the turns before it can end with, and neighbouring pieces are
joined, many at a time, until one is left. This gives the same repair as one
large alignment, and no task holds all turns of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widthwise.llm.numbering import number_in_groups

SPACE = r"\x20\x09-\x0D"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # costs; the last for each turn cut short that stays
PIECE = 64  # turns aligned at once, and pieces joined at once
# What can follow each role: none yet, system, user, assistant. A conversation ends empty or with an assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
WAYS = "array<struct<enter:string,leave:string,cost:long,audit:string>>"
BEST = "struct<cost:long,audit:string,turns:array<struct<no:long,role:string>>>"


def _align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """The cheapest repair of ``turns`` into ``target`` and its letters; none if it costs over ``most``.

    turns: a letter for each turn: the initial of its role (another letter if
    it has no place in the pattern), a capital if it is cut short, or "-" if it
    must go.
    """
    n, m = len(turns), len(target)
    # How far from the diagonal a path within the cost can be: each step off it and back is an insertion and a deletion.
    up = (most + DELETE * (m - n)) // (INSERT + DELETE)
    down = (most - INSERT * (m - n)) // (INSERT + DELETE)
    if up < max(m - n, 0) or down < max(n - m, 0):
        return None
    never = most + 1
    costs = [[never] * (m + 2) for _ in range(n + 2)]  # of repairing the turns from i into the target from j

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """What can be done next, by letter: cost of all that is left, letter, next i and j."""
        wanted = target[j:j + 1]
        if i < n:
            yield DELETE + costs[i + 1][j], "D", i + 1, j
        if wanted in ("u", "a"):
            yield INSERT + costs[i][j + 1], "I", i, j + 1
        if i < n and wanted and turns[i] != "-":
            after = costs[i + 1][j + 1] + (TRUNCATED if turns[i].isupper() else 0)
            if turns[i].lower() == wanted:
                yield after, "K", i + 1, j + 1
            elif wanted != "s":
                yield REROLE + after, "R", i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + up), max(0, i - down) - 1, -1):
            costs[i][j] = 0 if (i, j) == (n, m) else min((e[0] for e in edits(i, j)), default=never)
    if costs[0][0] > most:
        return None
    i, j, letters = 0, 0, []
    while (i, j) != (n, m):
        _, letter, i, j = next(e for e in edits(i, j) if e[0] == costs[i][j])
        letters.append(letter)
    return costs[0][0], "".join(letters)


@lru_cache(maxsize=100_000)
def _repairs(turns: str, enter: str) -> dict[str, tuple[int, str]]:
    """For each role that the repaired turns can end with, after a turn of role ``enter``, the cheapest repair."""
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    everything = DELETE * n + 2 * INSERT  # deleting all and inserting up to two turns leads to any end but "s"
    for length in sorted(range(n + everything // INSERT + 1), key=lambda m: (abs(m - n), m)):
        for first in NEXT[enter] if length else [""]:
            target = first
            while len(target) < length:
                target += NEXT[target[-1]]
            leave = target[-1:] or enter
            found = _align(turns, target, best[leave][0] if leave in best else everything)
            if found:
                best[leave] = min(found, best.get(leave, found))
    return best


def _join(before: dict, after: dict) -> dict:
    """Repairs of two neighbouring pieces together, by entering and leaving role."""
    joined: dict = {}
    for (enter, middle), (cost, audit) in before.items():
        for (start, leave), (more, letters) in after.items():
            if start == middle:
                found = (cost + more, audit + letters)
                joined[enter, leave] = min(found, joined.get((enter, leave), found))
    return joined


def _as_rows(ways: dict) -> list[dict]:
    return [{"enter": a, "leave": b, "cost": c, "audit": x} for (a, b), (c, x) in ways.items()]


def _edits(audit: str) -> list[dict]:
    """The turns that a repair leaves: no, the place of the old turn (none if inserted), and role where it is new."""
    start = "s" if sum(x != "D" for x in audit) % 2 else ""
    turns, no = [], 0
    for letter in audit:
        if letter != "D":
            role = "s" if start and not turns else "ua"[(len(turns) - len(start)) % 2]
            turns.append({"no": None if letter == "I" else no, "role": None if letter == "K" else ROLES[role]})
        no += letter != "I"
    return turns


def _piece_ways(turns: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series([_as_rows({(enter, leave): way for enter in ([""] if alone else NEXT)
                                for leave, way in _repairs(codes, enter).items()}) for codes, alone in zip(turns, first)])


def _joined_ways(pieces: pd.Series) -> pd.Series:
    return pd.Series([_as_rows(reduce(_join, [{(w["enter"], w["leave"]): (w["cost"], w["audit"]) for w in piece["ways"]}
                                              for piece in parts])) for parts in pieces])


def _chosen(ways: pd.Series) -> pd.DataFrame:
    best = [min((w["cost"], w["audit"]) for w in row if w["enter"] == "" and w["leave"] in ENDS) for row in ways]
    return pd.DataFrame({"cost": [c for c, _ in best], "audit": [a for _, a in best],
                         "turns": [_edits(a) for _, a in best]})


def _in_order(no: str, value: Column) -> Column:
    """The values of a group as an array in order."""
    return F.transform(F.sort_array(F.collect_list(F.struct(F.col(no), value.alias("value")))), lambda x: x["value"])


def _flagged(turns: DataFrame) -> DataFrame:
    """Add fault, the first fault of each turn: blank, duplicate, truncated or none."""
    text, place = F.col("text"), ["group_no", "no"]
    # The first turn with each role and text; its place is unique, so common texts meet in no task.
    firsts = (turns.groupBy("group_no", "role", F.sha2("text", 256)).agg(F.min("no").alias("no"))
              .select(*place, F.lit(True).alias("is_first")))
    return turns.join(firsts, place, "left").withColumn(
        "fault", F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(F.col("is_first").isNull(), "duplicate")
        .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated")).drop("is_first")


def _cheapest(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: group_no, cost, audit, turns."""
    initial = F.left("role", F.lit(1))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x"))
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    # Aligning is dear for the little that is read, so the number of tasks is fixed and not left to the size of their input.
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (turns.withColumn("piece", F.floor(F.col("no") / PIECE)).repartition(tasks, "group_no", "piece")
              .groupBy("group_no", "piece")
              .agg(F.array_join(_in_order("no", code), "").alias("codes"))
              .select("group_no", "piece", F.pandas_udf(_piece_ways, WAYS)("codes", F.col("piece") == 0).alias("ways")).checkpoint())
    last = pieces.agg(F.max("piece")).first()[0] or 0
    while last:
        pieces = (pieces.groupBy("group_no", F.floor(F.col("piece") / PIECE).alias("next"))
                  .agg(F.sort_array(F.collect_list(F.struct("piece", "ways"))).alias("pieces"))
                  .select("group_no", F.col("next").alias("piece"), F.pandas_udf(_joined_ways, WAYS)("pieces").alias("ways")))
        last //= PIECE
    return pieces.select("group_no", F.pandas_udf(_chosen, BEST)("ways").alias("best")).select("group_no", "best.*")


def _out_of_turn(turns: DataFrame) -> DataFrame:
    """The number of neighbouring turns in each conversation that can't follow each other."""
    initial = F.left("role", F.lit(1))
    pair = F.explode(F.array(F.struct("no", F.lit(1).alias("side")), F.struct((F.col("no") + 1).alias("no"), F.lit(0).alias("side"))))
    sides = turns.select("group_no", initial.alias("initial"), pair.alias("at")).groupBy("group_no", "at.no").agg(
        F.count("*").alias("n"), F.max(F.when(F.col("at.side") == 0, F.col("initial"))).alias("before"),
        F.max(F.when(F.col("at.side") == 1, F.col("initial"))).alias("after"))
    wrong = (F.col("n") == 2) & ~F.concat("before", "after").isin("su", "ua", "au")
    return sides.groupBy("group_no").agg(F.count_if(wrong).alias("illegal"))


def digest_in_order(rows: DataFrame, key: str, order: str, text: str) -> DataFrame:
    """The SHA-256 of each key's texts, in order and joined by line breaks: (key, digest).

    A key's texts pass through one task, as the digest has to take them in
    turn, but only one batch of them is in memory.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or k != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, sha256(t.encode("utf-8", "replace"))
                else:
                    state.update(b"\n" + t.encode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict({key: pa.array([k for k, _ in done], batch.schema.field(0).type),
                                              "digest": pa.array([d for _, d in done], pa.string())})
        if state is not None:
            yield pa.RecordBatch.from_pydict({key: pa.array([current], batch.schema.field(0).type), "digest": [state.hexdigest()]})

    kind = rows.schema[key].dataType.simpleString()
    return (rows.repartition(key).sortWithinPartitions(key, order).select(key, text)
            .mapInArrow(digests, f"{key} {kind}, digest string"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation: (conversations, repaired turns).

    turns: conv_id, turn, role and text; other columns are left out. Turns
    stand in order of their number, missing numbers first and equal ones by role
    and text. A missing role or text counts as empty, a missing conv_id as a
    conversation. Blank turns and later copies of a turn have to go.

    conversations: conv_id, gaps (numbers missing between the first and the
    last), the number of turns by first fault (blank, duplicate, truncated),
    illegal (neighbouring turns that can't follow each other), cost, audit (the
    letters of the edits) and group_no. Repaired turns: group_no, place, role, text.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The order of equal numbers needs no whole texts, which would be sampled for the ranges of the sort.
    ties = [F.col("turn"), F.col("role"), F.left("text", F.lit(PIECE)), F.xxhash64("text")]
    numbered = _flagged(number_in_groups(rows, "conv_id", ties)).checkpoint()
    best = _cheapest(numbered).checkpoint()
    faults = numbered.groupBy("group_no").agg(
        F.first("conv_id").alias("conv_id"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    gaps = (numbered.groupBy("group_no", "turn").count().groupBy("group_no")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    conversations = (faults.join(gaps, "group_no").join(_out_of_turn(numbered), "group_no").join(best, "group_no")
                     .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "group_no"))
    left = best.select("group_no", F.posexplode("turns").alias("place", "edit")).select(
        "group_no", "place", "edit.no", F.col("edit.role").alias("new_role"))
    repaired = left.join(numbered.select("group_no", "no", "role", "text"), ["group_no", "no"], "left").select(
        "group_no", "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return conversations, repaired
