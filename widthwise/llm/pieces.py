"""Exact SentencePiece BPE encoding and decoding as Spark column functions.

A SentencePiece BPE model merges neighbouring symbols by score. The encoder
here finds the same result without replaying the merges over the whole text.
An Aho-Corasick automaton lists the pieces that match at every position. A
search then walks the text with the longest piece first and takes a shorter
one, or steps back, where two neighbours do not fit. Two pieces fit if merging
their joined text gives exactly these two pieces again. Only one sequence of
fitting pieces exists for a text, so a position from which the search had to
step back can never be part of it; a bitfield remembers those positions and
keeps the search linear.

Merges never join two characters that stand side by side in no piece, such as a
letter and the space after it. The text is cut there, and the short parts in
between are encoded once and looked up afterwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"  # how pieces write a space
# runs of letters, and of anything else, each with the spaces before it
LETTER_RUNS = rf"{SPACE}*[^\W\d_]+|{SPACE}*(?:[^{SPACE}\w]|[\d_])+|{SPACE}+"
SPACED_RUNS = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
ROWS_AT_ONCE = 256
REMEMBERED_PARTS = 300_000
REMEMBERED_PAIRS = 300_000


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model, given as its file's bytes."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        spec, kinds = proto.normalizer_spec, model_pb2.ModelProto.SentencePiece
        if proto.trainer_spec.model_type != model_pb2.TrainerSpec.BPE:
            raise ValueError("only BPE models are supported")
        if (spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("only models that keep the text as it is are supported")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.texts = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        alphabet = set("".join(self.ids))
        if any(c not in self.ids for c in alphabet):
            raise ValueError("every character of a piece must be a piece itself")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces with a space after another character are not supported")
        self.bytes = {int(p.piece[3:5], 16): i
                      for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        if len(self.bytes) != 256:
            raise ValueError("only models with byte fallback are supported")
        self.pairs = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        mixed = any(a != SPACE and a.isalpha() != b.isalpha() for a, b in self.pairs)
        self.runs = re.compile(SPACED_RUNS if mixed else LETTER_RUNS).findall
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.lengths = [len(p) for p in self.texts]
        self.shorter = [next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1)
                        for p in self.texts]  # the longest piece that a piece begins with
        surface = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        surface |= {i: bytes([b]) for b, i in self.bytes.items()}
        surface |= {i: " ⁇ ".encode() for i, p in enumerate(proto.pieces)
                    if p.type == kinds.UNKNOWN}
        self.surfaces = pa.array([surface.get(i, b"") for i in range(len(self.texts))],
                                 pa.large_binary())
        self.opens_with_space = np.array([p[:1] == SPACE for p in self.texts])
        self._part_ids: dict[str, bytes] = {}
        self._fits: dict[int, bool] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed 32-bit integers."""
        if not text:
            return b""
        known, out = self._part_ids, []
        for run in self.runs(self.prefix + text.replace(" ", SPACE)):
            ids = known.get(run)
            if ids is None:
                ids = b"".join([known.get(part) or self._learn(part) for part in self._cut(run)])
            out.append(ids)
        return b"".join(out)

    def _cut(self, run: str) -> list[str]:
        """Parts of a run that no merge can join: no piece holds the characters on both sides."""
        pairs = self.pairs
        cuts = [i for i in range(1, len(run)) if run[i - 1:i + 1] not in pairs]
        return [run[i:j] for i, j in zip([0, *cuts], [*cuts, len(run)])]

    def _learn(self, part: str) -> bytes:
        ids = array("i", self._search(part)).tobytes()
        if len(part) < 100:
            if len(self._part_ids) >= REMEMBERED_PARTS:
                self._part_ids.clear()
            self._part_ids[part] = ids
        return ids

    def _search(self, run: str) -> list[int]:
        if run[0] not in self.ids:  # a character that no piece holds stands alone
            return [self.bytes[b] for b in run.encode("utf-8", "replace")]
        longest = [0] * len(run)  # the longest piece from each position: later matches are longer
        for end, (piece, length) in self.matches.iter(run):
            longest[end - length + 1] = piece
        fits, lengths, shorter = self._fits, self.lengths, self.shorter
        failed = bytearray(len(run) // 8 + 1)
        path, pos, last, piece = [], 0, -1, longest[0]
        while True:
            end = pos + lengths[piece]
            fit = not failed[end >> 3] >> (end & 7) & 1
            if fit and (fit := fits.get(last << 20 | piece)) is None:
                fit = self._fit(last, piece)
            if fit:
                path.append(piece)
                if end == len(run):
                    return path
                pos, last, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            while piece < 0:  # nothing fits here: step back and go on with a shorter piece there
                failed[pos >> 3] |= 1 << (pos & 7)
                back = path.pop()
                pos -= lengths[back]
                last, piece = path[-1] if path else -1, shorter[back]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces gives these pieces again; left is -1 at a start."""
        want = [self.texts[i] for i in (left, right) if i >= 0]
        if len(self._fits) >= REMEMBERED_PAIRS:
            self._fits.clear()
        fits = self._fits[left << 20 | right] = self._merge("".join(want)) == want
        return fits

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by the model's own rule: best score first, then leftmost."""
        parts = list(text)
        while True:
            scored = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not scored:
                return parts
            i = -max(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """One list of ids for each text; a missing text has none."""
        packed, ends = bytearray(), [0]
        for text in texts:  # one at a time, as a batch can hold many long texts
            packed += self.encode(text.as_py() or "")
            ends.append(len(packed) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """One text for each list of ids; a missing list gives an empty text."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        # flatten() leaves out what a slice hides, so the offsets start from its first one
        offsets = pc.cast(pc.subtract(ids.offsets, ids.offsets[0]), pa.int64())
        parts = pa.LargeListArray.from_arrays(offsets, self.surfaces.take(ids.flatten()))
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that don't come from a text can hold broken characters
            texts = pa.array([_readable(b) for b in joined.to_pylist()], pa.large_string())
        if self.prefix:
            starts, ids = offsets.to_numpy(), ids.flatten().to_numpy()
            added = np.zeros(len(texts), bool)  # whether the text opens with the encoder's own space
            filled = starts[:-1] < starts[1:]
            added[filled] = self.opens_with_space[ids[starts[:-1][filled]]]
            texts = pc.if_else(pa.array(added), pc.utf8_slice_codeunits(texts, 1), texts)
        return texts.cast(pa.string())


def _readable(data: bytes) -> str:
    """The text of UTF-8 data, with a replacement character for every byte that fits nowhere."""
    return re.sub("[\udc80-\udcff]", "�", data.decode("utf-8", "surrogateescape"))


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python worker."""
    return PieceCodec(model)


def encode_pieces(text: Column | str, model_path: str) -> Column:
    """The ids (array<int>) that the SentencePiece library gives for a text column.

    No begin or end ids are added. A missing or empty text has no ids. The
    model file is read where the column is made and travels with the query.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return codec(model).encode_batch(texts)

    return encoded(text)


def encode_documents(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The rows of ``docs`` with their text replaced by its ids, as ``encode_pieces`` gives them.

    Rows go back in small groups, so a task never holds the ids of a whole
    batch of long texts. ``ids_col`` must not be another column's name.
    """
    model = Path(model_path).read_bytes()
    kept = [c for c in docs.columns if c != text_col]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = codec(model).encode_batch(rows.column(len(kept)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], ids], [*kept, ids_col])

    schema = StructType([docs.schema[c] for c in kept]).add(ids_col, ArrayType(IntegerType()))
    return docs.select(*kept, text_col).mapInArrow(encoded, schema)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """The text that a column of SentencePiece ids stands for; no ids give an empty text."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return codec(model).decode_batch(lists)

    return decoded(ids)


def round_trip_pieces(text: Column | str, model_path: str) -> Column:
    """The ids of a text column and the text decoded from them: struct<ids, text>.

    Gives what ``encode_pieces`` and ``decode_pieces`` give, but encodes only once.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = codec(model).encode_batch(texts)
        return pa.StructArray.from_arrays([ids, codec(model).decode_batch(ids)], ["ids", "text"])

    return both(text)
