"""Repairs of conversations against a search through all edits, turn by turn.

The conversations are made up for these tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from widthwise.llm.turn_repair import _edits, _join, _repairs, digest_in_order, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(codes: str) -> tuple[int, str]:
    """The least cost and letters, from the best way to end with each role after every turn."""
    def inserted(ways):
        for _ in range(3):
            for role, (cost, letters) in list(ways.items()):
                for new in FOLLOWS[role].replace("s", ""):
                    ways[new] = min(ways.get(new, (10 ** 9, "")), (cost + 5, letters + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for code in codes:
        after = {}
        for role, (cost, letters) in ways.items():
            moves = [(role, 2, "D")]
            if code != "-":
                late = 5 if code.isupper() else 0
                moves += [(new, late, "K") for new in FOLLOWS[role] if new == code.lower()]
                moves += [(new, late + 1, "R") for new in FOLLOWS[role] if new != "s"]
            for new, more, letter in moves:
                after[new] = min(after.get(new, (10 ** 9, "")), (cost + more, letters + letter))
        ways = inserted(after)
    return min(way for role, way in ways.items() if role in ("", "a"))


def test_alignment_finds_the_cheapest_edits():
    random.seed(2)
    for _ in range(600):
        codes = "".join(random.choices("suax-SUAX", [1, 8, 8, 1, 1, 1, 1, 1, 1], k=random.randrange(14)))
        found = _repairs(codes, "")
        assert min(found[end] for end in ("", "a") if end in found) == cheapest(codes), codes


def test_pieces_join_to_one_alignment():
    random.seed(3)
    for _ in range(40):
        codes = "".join(random.choices("suax-UA", [1, 9, 9, 1, 1, 1, 1], k=30))
        whole = {("", ""): (0, "")}
        for i in range(0, 30, 6):
            whole = _join(whole, {(a, b): w for a in (["", "s", "u", "a"]) for b, w in _repairs(codes[i:i + 6], a).items()})
        assert min(whole[k] for k in (("", ""), ("", "a")) if k in whole) == cheapest(codes)


def _plain(turns: list[tuple]) -> tuple:
    """Counts, cost, letters and repaired turns of one conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, codes, faults = set(), "", []
    for _, role, text in turns:
        role, text = role or "", text or ""
        fault = None
        if not re.search(r"[^\x20\x09-\x0D]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif re.findall(r"[^\x20\x09-\x0D]", text)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in ("blank", "duplicate") else code.upper() if fault else code
        faults.append(fault)
    numbers = [t[0] for t in turns if t[0] is not None]
    cost, letters = cheapest(codes)
    initials = [(role or "")[:1] for _, role, _ in turns]
    left = [e["role"] or turns[e["no"]][1] for e in _edits(letters)]
    kept = iter([t[2] for t, x in zip(turns, letters.replace("I", "")) if x != "D"])
    texts = ["" if x == "I" else next(kept) for x in letters if x != "D"]
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in left))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters, list(zip(left, texts)))


def test_conversations_of_all_lengths(spark):
    random.seed(4)
    talks = {}
    for conv, size in [(None, 3), (1, 0), (2, 1), (3, 9), (4, 200), (5, 4200), *[(i, i % 9) for i in range(6, 60)]]:
        talks[conv] = [(random.choice([i] * 30 + [None, i + 1]), random.choice(["user", "assistant"][i % 2:][:1] * 12 + ["system", "user", "tool", None, ""]),
                        random.choice([f"Turn {i}.", f"So {i}?", f"It is {i}. "] * 6 + ["Yes.", "", " \t", None, f"cut {i}", "Yes."])) for i in range(size)]
    rows = [(c, *t) for c, turns in talks.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(0))
    conversations, repaired = repair_conversations(df)
    turns = {}
    for r in repaired.orderBy("group_no", "place").collect():
        turns.setdefault(r.group_no, []).append((r.role, r.text))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, turns.get(r.group_no, []))
           for r in conversations.collect()}
    assert got == {c: _plain(t) for c, t in talks.items() if t}


def test_digest_takes_texts_in_order(spark):
    rows = [(k, i, f"{k} {i}") for k in range(5) for i in range(k * 300)]
    got = digest_in_order(spark.createDataFrame(rows[::-1], "k long, i int, t string"), "k", "i", "t").collect()
    assert {r.k: r.digest for r in got} == {
        k: sha256("\n".join(f"{k} {i}" for i in range(k * 300)).encode()).hexdigest() for k in range(1, 5)}


def test_no_conversations(spark):
    conversations, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversations.count() == repaired.count() == 0
