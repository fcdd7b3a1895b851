"""Operators on single texts, against plain readings of their rules and the public libraries."""

from __future__ import annotations

import collections
import os
import random
import re
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F

from widthwise.llm import queries
from widthwise.llm.length_histogram import length_histogram, rank_encoding
from widthwise.llm.line_rules import judge_documents
from widthwise.llm.pieces import decode_pieces, encode_documents, encode_pieces
from widthwise.llm.repeated_lines import remove_repeated_units
from widthwise.llm.secrets import _spans, find_secrets, mask_spans
from widthwise.llm.toxicity import toxicity, train

PROSE = "Every river here runs to the sea, and the old road follows it. "
TEXTS = [None, "", " ", "  two  spaces ", "a\n\n b\tc", "日本語 テスト 😀x́", "▁x ▁", "<s> </s> <0x0A>", "a" * 5000,
         "=" * 70, " the" * 300, "\x00 ﬁ ½ Å �", PROSE * 400]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate([*TEXTS, TEXTS[4]])), "doc_id long, text string")


def test_pieces_equal_the_library(spark, texts, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    docs = texts.union(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"))
    ids = docs.select("text", encode_pieces("text", queries.piece_model()).alias("ids"))
    for text, got, back in ids.select("*", decode_pieces("ids", queries.piece_model())).collect():
        assert got == library.encode(text or "")
        assert back == library.decode(got)
    rows = encode_documents(texts, queries.piece_model()).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t or "") for i, t in texts.collect()}


def test_secrets_keep_known_forms_and_add_random_strings(spark):
    # Credentials made up for this test.
    rows = ["password = hunter22 and token: abc", "AKIA" + "Q7" * 9, "x " + "0f" * 12 + " y", None, "",
            "key qX7vZ9kLp2RtW8sYb4NcJ6hGd1 end", "incomprehensibilities_of_international_characters",
            "de305d54-75b4-431b-adb2-eb6b9e546014"]
    found = find_secrets("text", queries.token_ranks())
    df = spark.createDataFrame([(t,) for t in rows], "text string").select("text", found.alias("s"))
    got = [[(x.kind, x.start, x.end) for x in r.s] for r in df.collect()]
    assert got == [[("assign", 0, 19)], [("access", 0, 22)], [("hex", 2, 26)], [], [], [("random", 4, 30)], [], []]
    masked = [r[0] for r in df.select(mask_spans("text", "s", "*")).collect()]
    assert masked[0] == "* and token: abc" and masked[3:5] == [None, ""] and masked[5] == "key * end"


def test_secrets_behind_names_and_in_paths(spark):
    # Credentials made up for this test.
    value = "qX7vZ9kLp2RtW8sYb4Nc"
    name, path = "session_identifier_of_this_browser_window", "/account/settings/password/reset/confirmation"
    rows = [f"{name}={value}", f"see {path}/{value}/continue", f"use {value[:14]} now", f"{path}/{'0f' * 12}/{value}",
            "/items/de305d54-75b4-431b-adb2-eb6b9e546014/description",
            "/documentation/getting-started/installation_guide=complete", "einpfauaueinchpf",
            f"{name}={value[:13]}/{value[14:]}"]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    found = df.select("text", find_secrets("text", queries.token_ranks()).alias("s"))
    got = [r[0] for r in found.select(mask_spans("text", "s", "*")).collect()]
    assert got == [f"{name}=*", f"see {path}/*/continue", "use * now", f"{path}/*/*", *rows[4:7], f"{name}=*"]


def test_only_certain_secrets_are_worth_masking(spark):
    # Credentials made up for this test.
    plain = ["def sign(token: string)", "password = request.form", "api_key=os.environ", f"commit {'3f786850' * 5}"]
    secret = ['password: "hunter22secret"', f"token = {'3f786850' * 5}", "AKIA" + "Q7" * 9, "secret=xKq2LmZvTrYwBvNcQpWz"]
    df = spark.createDataFrame([(t,) for t in plain + secret], "text string")
    rows = df.select(find_secrets("text", queries.token_ranks()).alias("s")).collect()
    assert [any(x.certain for x in r.s) for r in rows] == [False] * 4 + [True] * 4


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    """The known forms, found by trying every place in turn."""
    found, word = [], "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_.=-"

    def run(at: int, letters: str) -> int:
        while at < len(text) and text[at] in letters:
            at += 1
        return at

    def assigned(at: int) -> tuple[int, bool] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(name)].translate(str.maketrans(word[26:52], word[:26])) == name:
                end = at + len(name)
                end = run(end + (text[end:end + 1] in ('"', "'") and end < len(text)), " ")
                if text[end:end + 1] not in (":", "=") or end == len(text):
                    return None
                end = run(end + 1, " ")
                start = end + (text[end:end + 1] in ('"', "'") and end < len(text))
                end = run(start, word)
                return (end, end - start >= 6) if end > start else None
        return None

    for kind, letters, prefix, least in ((0, "", "", 0), (1, word[26:62], "AKIA", 20), (2, "0123456789abcdef", "", 24)):
        at, begins = 0, prefix[:1] or letters or "apstAPST"
        while at < len(text):
            if text[at] not in begins:
                at += 1
                continue
            if kind == 0:
                end, fits = assigned(at) or (at, False)
            else:
                end = run(at + len(prefix), letters) if text.startswith(prefix, at) else at
                fits = end - at >= least
            if fits:
                found.append((at, kind, end))
            at = max(end, at + 1)
    return sorted(found)


def test_known_forms_equal_a_search_place_by_place(spark, odd):
    # Credentials made up for this test.
    rows = [(t,) for t in ["api_key''=abcdefg token==x=abcdef", "tokenpassword: 'secret=abcdef", "AKIAAKIA" + "7" * 16 + "a" * 30,
                           "TOKEN  \t=abcdefgh passwd='short' passwd=\"long-er", "secret = \nabcdefg", "ſecret=abcdefg"]]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("text").union(spark.createDataFrame(rows, "text string"))
    for text, spans in docs.select("text", find_secrets("text", queries.token_ranks())).collect():
        got = [(s.start, queries.BASE_KINDS.index(s.kind), s.end) for s in spans if s.kind in queries.BASE_KINDS]
        assert got == _base_spans(text or "")


def test_long_lists_of_digests_take_seconds():
    line = "3f786850e387550fdab836ed7e6dc881de23001b  folder/file.txt\n"
    with open(queries.token_ranks(), "rb") as ranks:
        encoding = rank_encoding(ranks.read())
    started = time.monotonic()
    assert len(_spans(line * 80_000, encoding, 1.75)) == 80_000
    assert time.monotonic() - started < 60  # a few seconds; hours if every find were compared with every other


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in collections.Counter(windows).items() if n > 1}
    repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated, len(words) < 50 or 2 * repeated > len(words))


def test_line_rules_count_exactly(spark, texts, odd):
    docs = texts.union(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"))
    for r in judge_documents(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _counts(r.text)


def test_line_rules_keep_prose_and_drop_menus(spark):
    prose = "\n".join(" ".join(f"word{i * k}x{k}" for k in range(1, 9)) + "." for i in range(1, 10))
    menu = "\n".join(f"Home{i} | News{i} | Shop{i} | Help{i} | Contact{i}" for i in range(12))
    rows = judge_documents(spark.createDataFrame([(prose + "\nHome | News | Shop | Help",), (menu,)], "text string"))
    first, second = rows.collect()
    assert first.kept and first.clean_text == prose
    assert not second.base_failed and not second.kept


def test_line_rules_clean_long_lines_by_sentence(spark):
    article = " ".join(f"Sentence {i} tells of river{i} and of road{i * 7} in plain words." for i in range(30))
    long_sentence = " ".join(f"word{i}" for i in range(80)) + " has a privacy policy."
    notices = " ".join(f"Click here for offer{i} and read more about item{i}." for i in range(20))
    rows = [(f"{article} Read more in our archive. {article[:61]}",), (long_sentence,), (notices,),
            ("Click here. It is short.",), (f"GREAT!! {article[:900]} WOW!! {article[900:]} YES!! It ends. NO!!",)]
    got = [(r.clean_text, r.kept) for r in judge_documents(spark.createDataFrame(rows, "text string")).collect()]
    assert got == [(f"{article} {article[:61]}", True), (long_sentence, True), ("", False), ("", False),
                   (rows[4][0], True)]


def test_line_rules_tell_quotation_marks_from_menus(spark):
    quoted = ["Il dit «oui», puis «non», et enfin «peut-être» à tous.", "Er sagte »ja«, dann »nein« und am Ende »vielleicht«.",
              "Elle cite ‹un›, ‹deux› et ‹trois› dans son livre."]
    trail = "Start » Shop » Books » Travel » All that we have."
    row = judge_documents(spark.createDataFrame([("\n".join([*quoted, trail]),)], "text string")).first()
    assert row.clean_text == "\n".join(quoted)


PROSE_OF_SCRIPTS = {
    "Hindi": "यह गाँव नदी के किनारे बसा है और यहाँ के लोग खेती करते हैं।",
    "Urdu": "یہ گاؤں دریا کے کنارے آباد ہے اور یہاں کے لوگ کھیتی کرتے ہیں۔",
    "Amharic": "ይህ መንደር በወንዝ ዳር ይገኛል እና ሰዎች እርሻ ያርሳሉ።",
    "Thai": "หมู่บ้านนี้ตั้งอยู่ริมแม่น้ำและชาวบ้านทำนา",
    "Chinese": "这个村庄坐落在河边，村民以种田为生。",
    "Japanese": "この村は川のほとりにあり、人々は田んぼを耕しています。",
}


def test_line_rules_keep_prose_of_all_scripts(spark):
    # a number in each word, as repeated words are another rule's matter
    rows = [(name, "\n".join(f"{i}{line}".replace(" ", f"{i} ") for i in range(12))) for name, line in PROSE_OF_SCRIPTS.items()]
    rows.append(("short", "这个村庄。"))
    judged = judge_documents(spark.createDataFrame(rows, "name string, text string"), characters_count=True)
    assert {r.name: (r.kept, r.clean_text == r.text) for r in judged.collect()} == {
        **{name: (True, True) for name in PROSE_OF_SCRIPTS}, "short": (False, True)}


def test_toxicity_learns_from_document_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    scored = docs.join(labels.where(held_out), "doc_id").select("text", "toxic", toxicity("text", model)["score"].alias("p"))
    rows = scored.collect()
    toxic, clean = [[r.p for r in rows if r.toxic == k] for k in (1, 0)]
    assert sum(p >= 0.7 for p in toxic) > 0.8 * len(toxic)
    assert sum(p >= 0.7 for p in clean) < 0.01 * len(clean)
    # Clean documents stay clean when joined, however long the text gets.
    texts = [r.text for r in rows if r.toxic == 0 and r.p < 0.5]
    joined = spark.createDataFrame([("\n".join(texts[:n]),) for n in (400, len(texts))], "text string")
    assert all(r.p < 0.5 for r in joined.select(toxicity("text", model)["score"].alias("p")).collect())


def test_toxicity_locates_the_sentences(spark):
    # Words made up for this test: a document is toxic if a sentence has "grumblewort" or, in Chinese, "坏词".
    plain = [f"The road number{i} leads to the village. It is quiet there.\nPeople walk {i} miles." for i in range(300)]
    plain += [f"今天天气很好{i}。我们去公园散步。" for i in range(100)]
    bad = [f"{plain[i]} You are a grumblewort and nobody likes it. {plain[i + 1]}" for i in range(0, 120, 2)]
    bad += [f"今天很好{i}。你这个坏词真讨厌。我们去公园。" for i in range(40)]
    rows = [(i, t, int(i >= len(plain))) for i, t in enumerate(plain + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    for r in docs.select("text", "toxic", toxicity("text", model).alias("t")).collect():
        found = [r.text[x.start:x.end] for x in r.t.sentences]
        assert len(found) == r.toxic and all("grumblewort" in x or "坏词" in x for x in found)
        assert (r.t.score > 0.5) == bool(r.toxic)


def test_toxicity_without_labels_or_text(spark, texts):
    model = train(texts, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = texts.select("text", toxicity("text", model).alias("t")).collect()
    assert all(0 <= r.t.score < 0.9 and r.t.sentences == [] for r in rows)
    assert all(r.t.score == 0 for r in rows if not r.text)


def test_repeated_units_stay_once(spark):
    shared = "this sentence is long enough to be compared with others."
    rows = [(3, f"Third starts alone. {shared.upper()}\nThird ends."), (1, f"First.\n{shared}"),
            (2, f"{shared} {shared}"), (4, None), (None, shared)]
    got = {r.doc_id: (r.text, [(x.start, x.end, x.first_id) for x in r.removed])
           for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    n = len(shared)
    assert got == {1: (f"First.\n{shared}", []), 2: ("", [(0, n, 1), (n, 2 * n + 1, 1)]), 4: (None, []),
                   3: ("Third starts alone.\nThird ends.", [(19, 20 + n, 1)]), None: (shared, [])}


def test_short_repeats_go_as_lines_and_within_passages(spark):
    before, after = "The bridge was closed for the whole winter.", "Nobody had told the people on the other side."
    rows = [(1, f"All rights reserved.\n{before} Why? {after}\n版权所有。"),
            (2, f"Why? Something else is asked in this line.\nall rights  reserved.\n版权所有。\nOk. Go."),
            (3, f"It starts here. {before} Why? {after} It ends.\nOk. Go."),
            (4, "我们昨天去了河边的市场。这句话只在这里出现。"), (5, "开头不同的一句话在这里。我们昨天去了河边的市场。")]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_units(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Why? Something else is asked in this line.\n\n\nOk. Go.", 2),
                   3: ("It starts here. It ends.\n", 4), 4: (rows[3][1], 0), 5: ("开头不同的一句话在这里。", 1)}


@pytest.mark.parametrize("many", [2, 10_000])
def test_repeated_lines_equal_a_reading_in_order(spark, monkeypatch, many):
    """Whether or not the most common lines are looked up apart from the others."""
    monkeypatch.setattr("widthwise.llm.repeated_lines.MANY_PLACES", many)
    monkeypatch.setattr("widthwise.llm.repeated_lines.COMMON", 9)
    rng = random.Random(8)
    pool = ["the same line stands in all of these texts", "", *[f"line {rng.randrange(40)} of some" for _ in range(60)]]
    rows = [(i, "\n".join([pool[0]] * rng.randrange(1, 9) + rng.choices(pool, k=12))) for i in range(300)]
    rows[50:50] = [(400, None), (401, "")]
    seen, want = set(), {}
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        want[i] = None if text is None else "\n".join("" if line in seen or line in lines[:n] else line
                                                      for n, line in enumerate(lines))
        seen.update(lines)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text for r in remove_repeated_units(df).collect()} == want


def test_histogram_answers_every_limit(spark):
    lengths = [5, 0, 7, 7, None, 12]
    full = [n or 0 for n in lengths]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n int")).collect()
    assert sorted(r.max_tokens for r in rows) == sorted(set(full))
    for r in rows:
        assert r.tokens_truncated == sum(min(n, r.max_tokens) for n in full)
        assert r.tokens_fitting == sum(n for n in full if n <= r.max_tokens)
        assert r.tokens_cut == sum(full) - r.tokens_truncated
        assert r.quantile == sum(n <= r.max_tokens for n in full) / len(full)
    assert length_histogram(spark.createDataFrame([], "n int")).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.exists(queries.piece_model()) and os.path.exists(queries.token_ranks())
