"""Toxicity scores learned from document labels, down to the sentence.

Labels say which documents are toxic, not which sentences. Each sentence gets
its own score from its words, and a document is toxic if any sentence is: its
score is the noisy-or, 1 - (1 - p1)(1 - p2)... The weights are trained through
this formula, so sentences that explain the labels gain weight by themselves,
and the same weights then point at the offending sentences of a new document.

A sentence without any word that tells is clean. The faint suspicions of others
count only as far as they exceed what clean documents of that length have.
Otherwise long documents would look toxic for their length alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widthwise.llm.repeated_lines import UNSPACED

SENTENCE_END = re.compile(r"(?<=[.!?…。！？])\s+|\n+")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (5, 7)  # word beginnings that are features beside the whole word
SLOTS = 1 << 18
REMEMBERED_WORDS = 300_000
# A feature counts if enough toxic documents have it, and its share there lies so many deviations above the rest's.
MIN_TOXIC_DOCUMENTS = 4
MIN_SURPRISE = 5
CLEAN = -30.0  # log-odds of a sentence that nothing speaks against


def _features(word: str) -> list[int]:
    """Slots of a lower-case word and of its beginnings."""
    return [crc32(f.encode("utf-8", "replace")) % SLOTS
            for f in [word, *[f"{word[:n]}-" for n in STEMS if len(word) > n]]]


def _words(sentence: str) -> set[str]:
    """The lower-case words of a sentence; in scripts without spaces, pairs of characters."""
    words = set(WORD.findall(sentence.lower()))
    if not sentence.isascii():
        for run in [w for w in words if UNSPACED.search(w)]:
            words.remove(run)
            words.update(run[i:i + 2] for i in range(max(1, len(run) - 1)))
    return words


def _sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence that has text in it."""
    ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text)]
    return [(a, b) for a, b in zip([0, *[e for _, e in ends]], [*[s for s, _ in ends], len(text)]) if a < b]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` and one weight for each feature in it; without any weight it is clean.

    usual: how much a sentence of a clean document adds to the noisy-or, as -log(1 - p), without being toxic itself.
    """

    bias: float
    weights: np.ndarray
    usual: float = 0.0

    def scorer(self):
        """A function from a sentence to its log-odds that remembers words."""
        known: dict[str, float] = {}

        def log_odds(sentence: str) -> float:
            total = 0.0
            for word in _words(sentence):
                weight = known.get(word)
                if weight is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    weight = known[word] = float(self.weights[_features(word)].sum())
                total += weight
            return self.bias + total if total else CLEAN

        return log_odds


def _telling_features(bags: list[list[np.ndarray]], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features are clearly more common in toxic documents, and the log ratio by which."""
    counts = np.zeros((2, SLOTS))
    for document, label in zip(bags, toxic):
        if len(document):
            counts[int(label), np.unique(np.concatenate(document))] += 1
    sizes = np.maximum([(~toxic).sum(), toxic.sum()], 1)
    share = counts.sum(axis=0) / sizes.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / sizes).sum())
    surprise = (counts[1] / sizes[1] - counts[0] / sizes[0]) / spread
    ratio = np.log((counts[1] + 0.5) / (sizes[1] + 1)) - np.log((counts[0] + 0.5) / (sizes[0] + 1))
    return (surprise >= MIN_SURPRISE) & (counts[1] >= MIN_TOXIC_DOCUMENTS), ratio


def _fit(bags: list[list[np.ndarray]], toxic: np.ndarray, rounds: int, rate: float, seed: int) -> SentenceModel:
    """Fit by AdaGrad on the noisy-or likelihood. bags: for each document the features of each sentence."""
    if not toxic.any():
        return SentenceModel(CLEAN, np.zeros(SLOTS, np.float32))
    telling, ratio = _telling_features(bags, toxic)
    weights, bias = np.where(telling, 0.75 * ratio, 0.0), -5.0
    squares, bias_squares = np.full(SLOTS, 0.1), 0.1
    clean_sentences = sum(len(document) for document, label in zip(bags, toxic) if not label)
    bags = [[told for s in document if len(told := s[telling[s]])] for document in bags]
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for part in np.array_split(random.permutation(len(bags)), max(1, len(bags) // 64)):
            sentences = [s for d in part for s in bags[d]]
            doc = np.repeat(np.arange(len(part)), [len(bags[d]) for d in part])
            slot = np.concatenate([*sentences, np.zeros(0, np.int64)]).astype(np.int64)
            sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
            odds = bias + np.bincount(sentence, weights[slot], len(sentences))
            p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(part)))
            # slope of the loss by a sentence's log-odds: p if the document is clean, -p clean / (1 - clean) if toxic
            slope = p * np.where(toxic[part], -clean / np.maximum(1 - clean, 1e-9), 1.0)[doc]
            used = np.unique(slot)
            step = np.bincount(slot, slope[sentence], SLOTS)[used] + 1e-3 * weights[used]
            squares[used] += step ** 2
            weights[used] -= rate * step / np.sqrt(squares[used])
            bias_squares += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(bias_squares)
    odds = np.array([bias + weights[s].sum() for document, label in zip(bags, toxic) if not label for s in document])
    usual = np.logaddexp(0, odds[odds < 0]).sum() / max(clean_sentences, 1)
    return SentenceModel(float(bias), weights.astype(np.float32), float(usual))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_documents: int = 5000, rounds: int = 12, rate: float = 0.2,
          seed: int = 0) -> SentenceModel:
    """Learn sentence weights from documents and their 0/1 labels, joined by id.

    At most ``max_documents`` labels are used, chosen by a seeded hash of their
    ids; the documents are fitted in the driver as lists of hashed words. Rows
    without a label or text teach nothing. Without any toxic document,
    every sentence is held to be clean.
    """
    @F.arrow_udf("array<array<int>>")
    def bags(texts: pa.Array) -> pa.Array:
        return pa.array([[sorted({f for w in _words(text[a:b]) for f in _features(w)})
                          for a, b in _sentences(text)] for text in texts.to_pylist()], pa.list_(pa.list_(pa.int32())))

    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "id"), "id", "label").limit(max_documents))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("text_id") == F.col("id"))
    rows = sample.orderBy("id", "text", "label").select(bags("text").alias("bags"), "label").toArrow()
    documents = [[np.asarray(s.values) for s in doc] if len(doc) else [] for doc in
                 (row.values for row in rows.column("bags").combine_chunks())] if rows.num_rows else []
    return _fit(documents, rows.column("label").to_numpy().astype(bool), rounds, rate, seed)


def toxicity(text: Column | str, model: SentenceModel, sentence_score: float = 0.5) -> Column:
    """The toxicity of a text column: struct<score, sentences>.

    sentences lists those at ``sentence_score`` or above with start and end in
    characters and their own score. score is the noisy-or over all sentences, less
    what is usual in clean text of that length, from 0 to 1; it is never below
    the most suspicious sentence. A missing or empty text has 0.
    """
    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        log_odds, scores, found = model.scorer(), [], []
        for value in texts:
            text = value.as_py() or ""
            spans = _sentences(text)
            odds = np.array([log_odds(text[a:b]) for a, b in spans])
            clean = -np.logaddexp(0, odds)  # log of the chance that a sentence is clean
            p = -np.expm1(clean)
            faint = -clean[odds < 0].sum() - 2 * model.usual * len(spans)
            scores.append(max(0.0, *p, float(-np.expm1(clean[odds >= 0].sum() - max(faint, 0.0)))))
            found.append([{"start": spans[i][0], "end": spans[i][1], "score": float(p[i])}
                          for i in np.flatnonzero(p >= sentence_score)])
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, pa.list_(kind))],
                                          ["score", "sentences"])

    return scored(text)
