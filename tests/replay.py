"""A sequential, single-machine replay of the load rules, for checking jobs.

It walks the batches one by one on small tables, exactly as the rules read,
so that the set-based Spark jobs can be compared with it.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

KEY = re.compile(r"[+-]?[0-9]+")
BALANCE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
CENT = Decimal("0.01")


def parse_key(text):
    if text is None:
        return None
    t = text.strip(" \t")
    if not KEY.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def parse_balance(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not BALANCE.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(CENT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 10:
        return None
    return v + Decimal("0.00") if v != 0 else Decimal("0.00")


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def conform(rows: pd.DataFrame, batches: pd.DataFrame) -> dict:
    """(batch_id, seq) -> (id, name, state, balance, bad) for every distinct line."""
    listed = {}
    for b in batches.itertuples():
        cols = [c.strip().upper() for c in b.column_list.split(",")]
        listed[b.batch_id] = "BALANCE" in cols
    out = {}
    for r in rows.itertuples():
        k = (int(r.batch_id), int(r.seq))
        if k in out or r.batch_id not in listed:
            continue
        id_text, name, state, bal = (_none(r.id_text), _none(r.name), _none(r.state),
                                     _none(r.balance_text))
        bad = []
        key = parse_key(id_text)
        if key is None:
            bad.append("id")
        if name is None or len(name) > 30:
            bad.append("name")
            name = None
        state = state.rstrip(" ") if state is not None else None
        if state is None or len(state) > 2:
            bad.append("state")
            state = None
        if not listed[r.batch_id]:
            balance = Decimal("0.00")
        elif bal is None:
            balance = None
        else:
            balance = parse_balance(bal)
            if balance is None:
                bad.append("balance")
        out[k] = (key, name, state, balance, sorted(bad))
    return out


def replay(accounts: pd.DataFrame, batches: pd.DataFrame, rows: pd.DataFrame):
    """The final table and one report entry per batch, applying batches in order."""
    lines = conform(rows, batches)
    table = {int(a.id): (a.name, a.state, _none(a.balance)) for a in accounts.itertuples()}
    order = batches.sort_values(["received_at", "batch_id"])
    report = {}
    for place, b in enumerate(order.itertuples(), start=1):
        mine = sorted((seq, v) for (bid, seq), v in lines.items() if bid == b.batch_id)
        bad_rows = sum(1 for _, v in mine if v[4])
        keys = [v[0] for _, v in mine if v[0] is not None]
        conflicts = 0
        if b.load_mode == "insert":
            conflicts = sum(1 for k in keys if k in table or keys.count(k) > 1)
        accepted = bad_rows == 0 and conflicts == 0
        inserted = updated = 0
        if accepted:
            seen = set()
            for _, (key, name, state, balance, _) in mine:
                if key not in seen:
                    seen.add(key)
                    if key in table:
                        updated += 1
                    else:
                        inserted += 1
                table[key] = (name, state, balance)
        report[int(b.batch_id)] = dict(apply_order=place, status="accepted" if accepted
                                       else "rejected", rows=len(mine), bad_rows=bad_rows,
                                       key_conflicts=conflicts, inserted=inserted,
                                       updated=updated)
    return table, report
