"""Nearest neighbours by inner product with cross-polytope hashing.

Every table rotates the unit vectors by sign flips and fast Hadamard
transforms and assigns each to the axis, with its sign, that is nearest. Near
vectors tend to share it. A query looks into the buckets of its nearest signed
axes in each table. What it finds there gains votes, the more the nearer the
axis is, and the few vectors with the most votes over all tables are ranked
exactly. To rank by inner product and not by angle, vectors get one more
dimension that makes them equally long; a query has 0 there.

The vectors are dealt into blocks of bounded size, each with tables of its own.
Every query visits every block and brings back only its best of each, so no
bucket, however many vectors share it, is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 32_768
ROTATED_AT_ONCE = 2048
QUERIES_AT_ONCE = 256
TURNS = 3  # rounds of sign flips and transform that make a random-looking rotation
PROBED = 8  # a query looks into one in so many buckets of each table
CLOSE_VOTES = 0.75  # this share of the votes of the best is always worth a comparison


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised fast Hadamard transform of every column; the height is a power of two."""
    height, columns = x.shape
    step = 1
    while step < height:
        pairs = x.reshape(-1, 2, step, columns)
        x = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1)
        step *= 2
    return x.reshape(height, columns) / np.sqrt(height)


def along_axes(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How far each row reaches along every signed axis, 2 * axis + (1 if negative), after the table's rotation."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (TURNS, width, 1))
    x = np.zeros((width, len(vectors)))
    x[:vectors.shape[1]] = vectors.T
    for flip in signs:
        x = _hadamard(x * flip)
    return np.stack([x, -x], axis=1).reshape(2 * width, -1).T


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no part missing or infinite, and not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class VectorBlock:
    """The hash tables of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tables: int, seed: int):
        self.ids, self.vectors, self.tables, self.seed = ids, vectors, tables, seed
        lengths = np.linalg.norm(vectors, axis=1)
        longest = lengths.max()
        self.uneven = lengths.min() < longest * (1 - 1e-5)
        rest = np.sqrt(np.maximum(1 - (lengths / longest) ** 2, 0))
        unit = np.column_stack([vectors / longest, rest]) if self.uneven else vectors / longest
        self.buckets = []
        for table in range(tables):
            axis = np.concatenate([along_axes(unit[i:i + ROTATED_AT_ONCE], table, seed).argmax(axis=1)
                                   for i in range(0, len(unit), ROTATED_AT_ONCE)])
            order = np.argsort(axis, kind="stable")
            self.buckets.append((order, np.searchsorted(axis[order], np.arange(4 * unit.shape[1] + 1))))

    def _votes(self, reaches: list[np.ndarray]) -> np.ndarray:
        """The votes of every vector of the block for a query that reaches so far along each table's axes."""
        found, weights = [], []
        for (order, starts), reach in zip(self.buckets, reaches):
            probed = np.argpartition(-reach, len(reach) // PROBED)[:len(reach) // PROBED]
            found += [order[starts[a]:starts[a + 1]] for a in probed]
            weights.append(np.repeat(reach[probed], starts[probed + 1] - starts[probed]))
        return np.bincount(np.concatenate(found), np.concatenate(weights), len(self.ids))

    def candidates(self, reaches: list[np.ndarray], count: int, min_candidates: int) -> np.ndarray:
        """The vectors worth an exact comparison; those with equal votes are taken or left together."""
        if len(self.ids) <= max(count, min_candidates):
            return np.arange(len(self.ids))
        votes = self._votes(reaches)
        last, best = len(votes) - min_candidates, len(votes) - count
        ranked = np.partition(votes, (last, best))
        return np.flatnonzero(votes >= min(ranked[last], CLOSE_VOTES * ranked[best]))

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, min_candidates: int):
        """Parallel lists of query id, vector id and inner product: the best of the block for each query."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        if self.uneven:
            unit = np.column_stack([unit, np.zeros(len(unit))])
        reaches = [along_axes(unit, t, self.seed) for t in range(self.tables)]
        found = []
        for i, query in enumerate(queries):
            near = self.candidates([reach[i] for reach in reaches], count + 1, min_candidates)
            near = near[self.ids[near] != ids[i]]
            scores = (self.vectors[near] * query).sum(axis=1)  # row by row, so equal vectors tie exactly
            if len(near) > count:
                best = scores >= np.partition(scores, len(near) - count)[len(near) - count]
                near, scores = near[best], scores[best]
            order = np.lexsort((self.ids[near], -scores))[:count]
            found.append((np.full(len(order), ids[i]), self.ids[near[order]], scores[order]))
        return [np.concatenate(part) for part in zip(*found)]


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int, tables: int = 32,
                    min_candidates: int = 800, seed: int = 0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors found for each query: (query_id, rank, vec_id, score).

    score is the inner product in double precision; ties go to the smaller id.
    In each block a query is compared with the ``min_candidates`` vectors that
    have the most votes, and with all others that come near the best in votes,
    so a large group of close vectors is compared whole, as is a small
    collection. Vectors that are missing, zero, or have a missing or infinite part
    take no part, nor do rows without an id, nor vectors of another length than
    most have.
    Rows with one id count as one vector, the first in order.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .where(F.col("id").isNotNull() & _usable(F.col("v")))
            .groupBy("id").agg(F.min("v").alias("v"), F.max("query").alias("query")))
    sizes = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = sizes or (0, 0)
    rows = rows.where(F.size("v") == length)
    blocks = total // BLOCK_VECTORS + 1
    own = rows.select(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(blocks)).cast("int").alias("block"),
                      F.lit(False).alias("asks"), "id", "v")
    asked = rows.where("query").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       F.lit(True).alias("asks"), "id", "v")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come first and then its queries, perhaps over several batches."""
        current, waiting, block = None, [], None
        for batch in batches:
            number, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            values = batch.column(3)
            width = len(values[0]) if len(values) else 0
            parts = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width or 1)
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(number)]):
                if a == b:
                    continue
                if number[a] != current:
                    current, waiting, block = number[a], [], None
                if not asks[a]:
                    waiting.append((ids[a:b], parts[a:b]))
                    continue
                if block is None and waiting:
                    block = VectorBlock(*map(np.concatenate, zip(*waiting)), tables, seed)
                for i in range(a, b if block else a, QUERIES_AT_ONCE):
                    until = min(i + QUERIES_AT_ONCE, b)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in block.search(ids[i:until], parts[i:until], count, min_candidates)],
                        ["query_id", "vec_id", "score"])

    best = (own.union(asked).repartition("block").sortWithinPartitions("block", "asks")
            .mapInArrow(searched, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
