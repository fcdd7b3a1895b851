"""Finding credentials in text by known forms and by how badly they tokenize.

A tokenizer's vocabulary holds the strings that people write often. Ordinary
words, even long or made-up ones, need few tokens for their length; a random
string needs almost one for every character or two. Long unbroken strings with
a low number of characters per token are therefore reported as random, unless
they have the form of a public digest or identifier. A readable name or path
before a random value would hide it, so the parts of a string are tested too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from widthwise.llm.length_histogram import rank_encoding

KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

# A value assigned to a name such as "password"; six or more characters count.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Strings long enough to carry a secret, and without a break. Short ones are tested only if they mix kinds of characters,
# as a rare or foreign word can need as many tokens.
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
LONG = 20
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
# Digests of the common lengths and UUIDs, which are published on purpose.
DIGEST_OR_ID = re.compile(
    r"(?:sha(?:1|256|384|512)[-_=])?(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}"
    r"|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})|sha(?:256|384|512)-[A-Za-z0-9+/]+=*"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9_=+/-]+")
# What stands between "=", "/", "_" and "-"; public digests and UUIDs are one part.
PART = re.compile(r"sha(?:256|384|512)-[A-Za-z0-9+/]+=*|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
                  r"|[A-Za-z0-9+]+")
# A chosen password: letters and digits, and no path such as "request.form1".
PASSWORD = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[^.]{8,}")
SPANS = "array<struct<kind:string,start:int,end:int,certain:boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())]))


def _random_parts(word: str, is_random: Callable[[re.Match], bool]) -> list[tuple[int, int]]:
    """Start and end of the random parts of a string; neighbours count as one, as secrets can hold the signs between."""
    runs = []
    for m in PART.finditer(word):
        if is_random(m):
            joined = runs and m.start() - runs[-1][1] == 1
            runs.append((runs.pop()[0] if joined else m.start(), m.end()))
    return [(a, b) for a, b in runs if b - a >= LONG or (b - a >= 12 and MIXED.search(word, a, b))]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places in order, with overlapping spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, certain) of every secret, in that order."""
    def is_random(word: str) -> bool:
        return (not DIGEST_OR_ID.fullmatch(word)
                and len(word) < max_chars_per_token * len(encoding.encode_ordinary(word)))

    def is_assigned(value: str) -> bool:
        """Whether a value behind a secret's name is one, and not a type or an expression; a digest there is no public one."""
        return bool(PASSWORD.fullmatch(value) or HEX.fullmatch(value)) or is_random(value)

    found = [(m.start(), 0, m.end(), is_assigned(m.group(1))) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end(), True) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), is_random(m.group())) for m in HEX.finditer(text)]
    taken = _merged((a, b) for a, _, b, _ in found)
    starts = [a for a, _ in taken]

    def is_new(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # the last one that begins before the end
        return not before or taken[before - 1][1] <= start

    for m in UNBROKEN.finditer(text):
        word, at = m.group(), m.start()
        if DIGEST_OR_ID.fullmatch(word):
            continue
        if len(word) >= LONG and is_new(*m.span()) and is_random(word):
            found.append((at, 3, m.end(), True))
        else:
            parts = _random_parts(word, lambda p: is_new(at + p.start(), at + p.end()) and is_random(p.group()))
            found += [(at + a, 3, at + b, True) for a, b in parts]
    return sorted(found)


def find_secrets(text: Column | str, ranks_path: str, max_chars_per_token: float = 1.75) -> Column:
    """The secrets of a text column: kind, start and end (exclusive) in characters, and certain, by start and kind.

    ranks_path: a tiktoken vocabulary file. A string is random below
    ``max_chars_per_token``, as a whole or in a part of 12 or more characters;
    what overlaps another find isn't reported as random.
    The known forms also fit code such as "token: string" and commit hashes.
    certain tells what is worth masking: random strings and access keys, and
    assigned values that are random, a digest or a chosen password.
    A missing text has no secrets.
    """
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        encoding = rank_encoding(ranks)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "certain": c}
                          for a, k, b, c in _spans(t.as_py() or "", encoding, max_chars_per_token)]
                         for t in texts], SPANS_ARROW)

    return spans(text)


def mask_spans(text: Column | str, spans: Column | str, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``, once where spans overlap; a missing text stays so."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([_masked(t.as_py(), s.as_py(), mask) for t, s in zip(texts, lists)], pa.string())

    return F.when(F.size(spans) > 0, masked(text, spans)).otherwise(F.col(text) if isinstance(text, str) else text)


def _masked(text: str | None, spans: list[dict] | None, mask: str) -> str | None:
    if text is None or not spans:
        return text
    out, until = [], 0
    for span in spans:
        if span["start"] >= until:
            out += [text[until:span["start"]], mask]
        until = max(until, span["end"])
    return "".join(out) + text[until:]
