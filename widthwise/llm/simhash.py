"""Near-duplicate groups by SimHash, found with a binary trie joined to itself.

Every text gets a 64-bit fingerprint: each word shingle is hashed, and a bit is
set where more than half of the hashes have it. Texts whose fingerprints differ
in few bits are linked, and linked texts form a group.

To find the links, the distinct fingerprints are read as paths of a binary
trie. Two nodes of equal depth are visited together, beginning with the root
and itself. Going down, a pair whose branches differ has one more differing
bit, and a pair above the limit is dropped with everything below it. Spark
spreads the work by pigeonholes: two fingerprints that differ in at most k bits
are equal in one of k + 1 blocks of bits, and the rest of them again in one of
k + 1 blocks. Each fingerprint is sent to the trie of each such choice of
blocks, where only fingerprints equal in these bits meet. However many copies
a text has, it is one fingerprint there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from widthwise.llm.components import component_labels
from widthwise.session import work_root

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
NODE_PAIRS_AT_ONCE = 1 << 18


def _fingerprint(text: str | None, size: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    # bytes.lower and bytes.split know ASCII only, so other letters and spaces stay as they are
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = [xxh64_intdigest(line[i:j], SEED) for i, j in
                  zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The SimHash of a text column as a long.

    Only A-Z are lower-cased, and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; a missing or empty text gives 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text)


def _block_masks(bits: int, blocks: int) -> list[int]:
    """Masks that split the set bits of ``bits`` into blocks of about equal size."""
    places = [i for i in range(BITS) if bits >> i & 1]
    return [sum(1 << i for i in part.tolist()) for part in np.array_split(places, blocks)]


def _pigeonholes(max_bits: int) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` are equal under one of them."""
    every = (1 << BITS) - 1
    return [first | second for first in _block_masks(every, max_bits + 1)
            for second in _block_masks(every & ~first, max_bits + 1)]


def _trie_links(values: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of one that it is grouped with, itself if alone.

    values: distinct unsigned fingerprints, sorted within each trie.
    starts: where each trie begins, and the end.
    """
    group = np.arange(len(values))
    # A trie node is a range of sorted fingerprints: begin and end of both nodes, bits that differ.
    pairs = np.stack([starts[:-1], starts[1:], starts[:-1], starts[1:], np.zeros_like(starts[1:])])
    work = [(BITS - 1, pairs[:, starts[1:] - starts[:-1] > 1])]
    while work:
        bit, pairs = work.pop()
        if pairs.shape[1] > NODE_PAIRS_AT_ONCE:  # depth first, so that few pairs wait at a time
            half = pairs.shape[1] // 2
            work += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if bit < 0:
            _unite(group, pairs[0], pairs[2])
            continue
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = (_first_one(values, lo, hi, bit) for lo, hi in ((a, a_end), (b, b_end)))
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
        ], axis=1)
        a, a_end, b, b_end, differ = below
        alone = (a == b) & (a_end - a == 1)
        work.append((bit - 1, below[:, (a < a_end) & (b < b_end) & (differ <= max_bits) & ~alone]))
    return group


def _first_one(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where in each range [lo, hi) of a node the fingerprints with ``bit`` set begin."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = (values[np.minimum(mid, len(values) - 1)] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the members of each pair into one group, named by its smallest index."""
    while len(a):
        a, b = group[a], group[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def _linked(batches: Iterator[pa.RecordBatch], masks: list[int], max_bits: int):
    """Links within each trie of a partition that is sorted by trie and fingerprint."""
    masks = np.array(masks, np.uint64)
    holes, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(holes, prints, keys, until):
        new = np.flatnonzero((keys[1:until] != keys[:until - 1]) | (holes[1:until] != holes[:until - 1])) + 1
        group = _trie_links(prints[:until], np.concatenate([[0], new, [until]]), max_bits)
        member = np.flatnonzero(group != np.arange(until))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[i].view(np.int64)) for i in (member, group[member])], ["a", "b"])

    for batch in batches:
        holes = np.concatenate([holes, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        keys = prints & masks[holes]
        whole = np.flatnonzero((keys != keys[-1]) | (holes != holes[-1])) if len(keys) else []
        if len(whole):  # the last trie may go on in the next batch
            until = int(whole[-1]) + 1
            yield links(holes, prints, keys, until)
            holes, prints = holes[until:], prints[until:]
    if len(prints):
        yield links(holes, prints, prints & masks[holes], len(prints))


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits into groups.

    prints: one long column of distinct fingerprints. Not every close pair is
    listed, but any two are joined through listed ones.
    """
    masks = _pigeonholes(max_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    name = prints.columns[0]
    holes = F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in signed]))
    spread = (prints.select(F.col(name).alias("print"), holes.alias("hole", "key"))
              .repartition("hole", "key")
              .sortWithinPartitions("hole", "key", F.col("print") < 0, "print")  # as unsigned numbers
              .select(F.col("hole").cast("long"), "print"))
    return spread.mapInArrow(lambda batches: _linked(batches, masks, max_bits), "a long, b long").distinct()


def _groups(docs: DataFrame, shingle_words: int, max_bits: int,
            id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and the group and its first row for every different fingerprint.

    Rows are told apart by id and a digest of the text; those without an id come last.
    """
    work_root(docs.sparkSession)
    # written once, as hashing the texts is the dear part and the result is read three times
    prints = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                         fingerprint(text_col, shingle_words).alias("fingerprint")).checkpoint()
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")
    firsts = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    labels = component_labels(close_fingerprints(firsts.select("fingerprint"), max_bits))
    return prints, (firsts.join(labels, firsts.fingerprint == labels.node, "left")
                    .select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("group")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document: (id, fingerprint, component_id).

    fingerprint is a long. component_id is the smallest id that can be reached
    over fingerprints differing in at most ``max_bits`` bits; ids that are
    missing don't count, so it is missing where a group has no other. Texts
    without words have fingerprint 0 and are linked like any other. Repeated
    rows each stay, and other columns of ``docs`` are left out.
    """
    prints, grouped = _groups(docs, shingle_words, max_bits, id_col, text_col)
    reachable = grouped.groupBy("group").agg(F.min("first").alias("first"))
    named = (grouped.select("fingerprint", "group").join(reachable, "group")
             .select("fingerprint", F.col("first.id").alias("component_id")))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int, max_bits: int,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates, all columns kept.

    One row of each group stays, the one with the smallest id. Rows are told
    apart by id and text, so different texts that share an id both stay. A row
    without an id stays only where its group has no id at all. Of rows equal in
    id and text, one stays.
    """
    grouped = _groups(docs, shingle_words, max_bits, id_col, text_col)[1]
    stays = grouped.groupBy("group").agg(F.min("first").alias("stays")).select("stays.id", "stays.digest")
    kept = docs.join(stays, docs[id_col].eqNullSafe(stays.id) & (F.xxhash64(docs[text_col]) == stays.digest),
                     "left_semi")
    order = "row_in_id"
    while order in docs.columns:
        order += "_"
    same = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(id_col)
    return kept.withColumn(order, F.row_number().over(same)).where(F.col(order) == 1).drop(order)
