"""Exact search for the vectors with the largest inner products, a block at a time.

Vectors are cut by id into blocks.  A block stores its vectors (the forward index) and the
largest and smallest value of every component.  With these, the sum of the largest possible
terms bounds what any vector of the block can score for a query.  A query takes the blocks in
the order of their bounds and stops at the first bound below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.session import checkpoint_root

SCALE = 1024
BLOCK_ROWS = 1024
BLOCK_VALUES = 1 << 18
_LAST = np.iinfo(np.int64).max
_BLOCK = "size int, ids binary, vectors binary, highest binary, lowest binary"


def _usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _pack(batches):
    """Blocks of vectors that are near in id and equally long."""
    for batch in batches:
        ids, lists = batch.column("id").to_numpy(), batch.column("vector")
        sizes = lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        values = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64))
        blocks = []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            step = max(1, min(BLOCK_ROWS, BLOCK_VALUES // max(1, size)))
            for part in (rows[i:i + step] for i in range(0, len(rows), step)):
                exact = values[starts[part][:, None] + np.arange(size)]
                with np.errstate(over="ignore"):
                    short = exact.astype(np.float32)
                highest, lowest = exact.max(axis=0), exact.min(axis=0)
                blocks.append((int(size), ids[part].tobytes(), (short if (short == exact).all() else exact).tobytes(),
                               highest.tobytes(), lowest.tobytes()))
        columns = list(zip(*blocks)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                                         names=["size", "ids", "vectors", "highest", "lowest"])


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of the rows (id, vector), each with its components' largest and smallest values."""
    return vectors.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_pack, _BLOCK)


def _vectors(buffer: bytes, rows: int, size: int) -> np.ndarray:
    short = len(buffer) == 4 * rows * size
    return np.frombuffer(buffer, np.float32 if short else np.float64).astype(np.float64).reshape(rows, size)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where they leave the range of doubles."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1]) < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, -_LAST, _LAST).astype(np.int64)


class _Best:
    """The k best (score, id) found so far for each query of a block, ties to the smaller id."""

    def __init__(self, size: int, ids: bytes, vectors: bytes, k: int):
        self.ids, self.k = np.frombuffer(ids, np.int64), k
        self.vectors = _vectors(vectors, len(self.ids), size)
        self.scores = np.full((len(self.ids), k), -_LAST - 1)
        self.found = np.full((len(self.ids), k), _LAST)

    def search(self, blocks: list[tuple]) -> None:
        """Score blocks in each query's order of bounds, until they fall below its k-th score."""
        highest = np.stack([np.frombuffer(b[2], np.float64) for b in blocks])
        lowest = np.stack([np.frombuffer(b[3], np.float64) for b in blocks])
        bounds = np.maximum(self.vectors, 0) @ highest.T + np.minimum(self.vectors, 0) @ lowest.T
        # Beyond 2^53 sums of doubles are rounded: leave room for that.
        bounds += np.where(np.abs(bounds) < 2 ** 52, 0, np.abs(bounds) * 1e-9)
        bounds[~np.isfinite(bounds)] = np.inf
        order = np.argsort(-bounds, axis=1, kind="stable")
        every = np.arange(len(self.ids))
        for place in range(len(blocks)):
            block = order[:, place]
            open_ = bounds[every, block] >= self.scores[:, -1]
            if not open_.any():
                break
            for b in np.unique(block[open_]):
                self._score(np.flatnonzero(open_ & (block == b)), *blocks[b][:2])

    def _score(self, rows: np.ndarray, ids: bytes, vectors: bytes) -> None:
        ids = np.frombuffer(ids, np.int64)
        scores = _products(self.vectors[rows], _vectors(vectors, len(ids), self.vectors.shape[1]))
        scores[self.ids[rows][:, None] == ids] = -_LAST - 1
        limit = self.scores[rows, -1]
        if len(ids) > self.k:
            limit = np.maximum(limit, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= limit[:, None]) & (scores >= -_LAST))
        row = np.concatenate([row, np.repeat(np.arange(len(rows)), self.k)])
        score = np.concatenate([scores[row[:len(column)], column], self.scores[rows].ravel()])
        found = np.concatenate([ids[column], self.found[rows].ravel()])
        order = np.lexsort((found, ~score, row))
        first = np.searchsorted(row[order], np.arange(len(rows)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[rows], self.found[rows] = score[best], found[best]

    def rows(self) -> pa.RecordBatch:
        filled = self.scores >= -_LAST
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, self.k)[filled.ravel()]), pa.array(self.found[filled]),
             pa.array(self.scores[filled])], names=["query_id", "id", "score"])


def _search(k: int):
    def run(batches):
        key, best = None, None
        for batch in batches:
            rows = list(zip(*[batch.column(c).to_pylist() for c in (
                "size", "query_ids", "query_vectors", "ids", "vectors", "highest", "lowest")]))
            start = 0
            for i in range(1, len(rows) + 1):
                if i < len(rows) and rows[i][:2] == rows[start][:2]:
                    continue
                if rows[start][:2] != key:
                    if best is not None:
                        yield best.rows()
                    key, best = rows[start][:2], _Best(*rows[start][:3], k)
                best.search([r[3:] for r in rows[start:i]])
                start = i
        if best is not None:
            yield best.rows()

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner products for every query row, exactly.

    Components x count as floor(1024 x).  Returns query_id, rank (from 1), the partner's key
    and the score; ties go to the smaller key, and fewer rows come back where fewer exist.

    Rows without a key and vectors that are null or hold null or non-finite components take no
    part.  Only equally long vectors are compared.  A repeated key asks once, with its smallest
    vector, and never finds rows of its own key.  Scores beyond 64 bits stop at their limit.

    Blocks are dealt to lanes, about the square root of their number, and every block of
    queries meets every lane; a lane passes through its task block by block.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where(F.col(key).isNotNull() & _usable(F.col(vector)))
    blocks = pack_blocks(rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))).checkpoint()
    asked = rows.where(is_query).groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    lanes = max(1, math.isqrt(blocks.count()))
    queries = pack_blocks(asked).select(
        "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    dealt = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    met = queries.hint("merge").join(dealt, ["lane", "size"]).drop("lane")
    found = met.mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(key), "score")
