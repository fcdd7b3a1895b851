"""Quality rules that clean a document line by line before judging it.

Each line is tested on its own. Lines that break a rule are removed, and a
document that loses too much of its text this way is rejected. So a page keeps
its prose without its menus and notices, and a page of menus goes as a whole.
A long line, such as an article in one paragraph, loses only the sentences that
break a rule.
All of it is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t-\r"  # inside a character class: the white space between words
SYMBOLS = "#*$%&|<>"

# Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "use of cookies", "uses cookies", "enable javascript", "click here", "read more", "sign up for",
    "subscribe to our", "follow us on", "share this", "skip to content", "back to top",
    "licensed under the", "lorem ipsum",
)

# Marks that end a sentence, besides ".!?": of Chinese and Japanese, Indic, Arabic, Armenian, Ethiopic, Burmese and Khmer.
OTHER_STOPS = "…。！？｡।॥۔؟։።፧။។៕"
STOPS = f".!?{OTHER_STOPS}"
# The line ends a sentence, perhaps inside quotes or brackets.
ENDS_SENTENCE = rf"[{STOPS}:;：；][\"'”’»)\]」』）]*[{SPACE}]*\z"
# Thai and Lao, which have no such marks.
WITHOUT_STOPS = "[\u0e01-\u0eff]"
# A character of a script without spaces between words: Thai to Burmese, Khmer, kana and Han.
UNSPACED = r"[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
# Four or more entries between separators, as in a menu or breadcrumb trail. "»" and "›" can also be quotation marks.
MENU = "[|»›•·]"
# Words that end in several symbols, and shouted words.
MARKED_WORD = "[#*$%&]{3}"
SHOUTED_WORD = rf"[^\p{{Ll}}{SPACE}]!!(?=[{SPACE}]|\z)"
# Text of up to this many characters goes for one phrase or three marks; longer text needs as many for each such length.
NOTICE_CHARS = 200
# Between sentences, before the white space.
SENTENCE_BREAK = rf"(?<=[{STOPS}][\"'”’»)\]]{{0,3}})(?=[{SPACE}])"


def _three(pattern: str) -> str:
    """A pattern for lines in which ``pattern`` is found three times."""
    return ".*?".join([pattern] * 3)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def repeated_window_words(words: Column, size: int) -> Column:
    """How many words lie in a window of ``size`` words that occurs more than once in the list.

    Windows are compared by 64-bit hashes. Only a list with repeated windows is
    sorted: its windows by hash, so that equal ones are neighbours, and the
    repeated ones again by position, so that overlaps count once.
    """
    def covered(hashes: Column) -> Column:
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(at, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        steps = _let(places, lambda p: F.transform(p, lambda x, i: F.least(
            F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))

    return F.when(F.size(words) < size, F.lit(0).cast("long")).otherwise(
        _let(_let(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
             .otherwise(covered(h))))


def good_lines(text: Column) -> Column:
    """The lines of a text that read like prose.

    A line without words stays. Other lines must end with a sentence or hold
    several, unless their script has no marks for that, and go if they are a menu, carry a boilerplate phrase, or have
    marked or shouted words. Lines longer than ``NOTICE_CHARS`` go as a whole
    only if they are full of these, and otherwise lose the sentences that are.
    """
    phrases = rf"(?i)\b(?:{'|'.join(BOILERPLATE)})"
    marks = (MENU, MARKED_WORD, SHOUTED_WORD)

    def unquoted(part: Column) -> Column:
        return F.when(part.rlike("[«‹]"), F.translate(part, "»›", "")).otherwise(part)

    def suspect(line: Column) -> Column:
        found = line.rlike(phrases)
        for pattern in marks:
            found |= line.rlike(_three(pattern))
        return found

    def furniture(part: Column) -> Column:
        lengths = F.greatest(F.lit(1.0), F.length(part) / NOTICE_CHARS)
        full = F.regexp_count(part, F.lit(phrases)) >= lengths
        for pattern in marks:
            full |= F.regexp_count(unquoted(part) if pattern == MENU else part, F.lit(pattern)) >= 3 * lengths
        return full

    def prose(line: Column) -> Column:
        left = F.array_join(F.filter(F.split(line, SENTENCE_BREAK), lambda part: ~furniture(part)), "")
        return F.when(left.rlike(f"[^{SPACE}]"), left)

    def cleaned(line: Column) -> Column:
        sentences = (line.rlike(ENDS_SENTENCE) | line.rlike(_three(f"(?:[.!?][{SPACE}]|[{OTHER_STOPS}])"))
                     | line.rlike(WITHOUT_STOPS))
        return (F.when(~line.rlike(f"[^{SPACE}]"), line).when(~sentences, None).when(~suspect(line), line)
                .when(~furniture(line), prose(line)))

    return F.array_compact(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), cleaned))


def judge_documents(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                    max_repeated: float = 0.5, min_left: float = 0.5, prefix: str = "",
                    characters_count: bool = False) -> DataFrame:
    """Clean every document's text and say whether to keep it; all columns stay.

    New columns, their names after ``prefix``: clean_text; n_words; word_chars
    (characters in words); n_symbols; n_dup_lines (lines with a word that equal
    an earlier line); n_repeat_words (words in three-word windows found more
    than once); base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them repeated); kept (false if base_failed, or if less
    than ``min_left`` of the words are left in good lines). With
    ``characters_count``, each character of a script without spaces counts as a
    word where documents are judged, though not in the columns. A missing text
    counts as empty. Columns of ``docs`` with these names are replaced, so
    choose a prefix where they matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    name = {c: prefix + c for c in ("clean_text", "words", "lines", "n_words", "word_chars", "n_symbols",
                                    "n_dup_lines", "n_repeat_words", "base_failed", "kept")}
    col = {k: F.col(f"`{v}`") for k, v in name.items()}

    def unspaced(value: Column) -> Column:
        return F.regexp_count(value, F.lit(UNSPACED)) if characters_count else F.lit(0)

    counted = (
        docs.withColumns({
            name["words"]: words_of(text),
            name["lines"]: F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")),
            name["clean_text"]: F.array_join(good_lines(text), "\n"),
            name["n_symbols"]: F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")})
        .withColumns({
            name["n_words"]: F.size(col["words"]).cast("long"),
            name["word_chars"]: F.length(F.array_join(col["words"], "")).cast("long"),
            name["n_dup_lines"]: (F.size(col["lines"]) - F.size(F.array_distinct(col["lines"]))).cast("long"),
            name["n_repeat_words"]: repeated_window_words(col["words"], 3)})
        .withColumn(name["base_failed"], (col["n_words"] + unspaced(text) < min_words)
                    | (col["n_repeat_words"] > max_repeated * col["n_words"])))
    left = F.size(words_of(col["clean_text"])) + unspaced(col["clean_text"])
    return (counted.withColumn(name["kept"], ~col["base_failed"] & (left >= min_left * (col["n_words"] + unspaced(text))))
            .drop(name["words"], name["lines"]))
