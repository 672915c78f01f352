"""Exact nearest neighbours by a block matrix join.

Vectors are packed into blocks, each component as a signed byte times a scale of its
vector.  A tile is a block of queries against a block of candidates: one matrix
product of the bytes gives all its distances, each wrong by at most what rounding
the two vectors changed.  Pairs that may still be among a query's nearest are
computed again from the original numbers, and a heap per query keeps the best.

Candidates are dealt into cells, and every query block visits every cell, so
nothing is sent to all tasks at once.  A task holds two blocks and the heaps of one
query block, however many vectors there are or how close together they lie.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.batches import map_batches, stored
from pitlane.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 2048  # most vectors on a tile's sides
BLOCK_NUMBERS = 1 << 18                   # most numbers in a block, so that long vectors come in smaller ones
CELL_BLOCKS = 32                          # candidate blocks that a query block meets in one visit
EXACT_PRODUCT = 1024                      # products of this many bytes add up exactly in 32-bit floats
BLOCK = "dims long, block long, ids binary, vectors binary, codes binary, scales binary, errors binary"


def _packed(block_size: int):
    """Blocks of at most ``block_size`` vectors of one length, with their bytes, scales and rounding errors."""
    def pack(batch):
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        ids, first = batch.column("id").to_numpy(), lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        values = lists.flatten().to_numpy()
        for dims in np.unique(sizes):
            rows = np.flatnonzero(sizes == dims)
            step = max(min(block_size, BLOCK_NUMBERS // dims), 1)
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                vectors = values[first[part][:, None] + np.arange(dims)].astype(np.float64)
                scales = np.abs(vectors).max(1) / 127
                codes = np.rint(vectors / scales[:, None])
                errors = np.sqrt(((codes * scales[:, None] - vectors) ** 2).sum(1))
                yield [[int(dims)], [int(ids[part[0]])]] + [
                    pa.array([x.tobytes()], pa.binary())
                    for x in (ids[part], vectors, codes.astype(np.int8), scales, errors)]
    return pack


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact scalar products of all rows of two byte matrices."""
    total = np.zeros((len(one), len(other)))
    for at in range(0, one.shape[1], EXACT_PRODUCT):
        total += one[:, at:at + EXACT_PRODUCT].astype(np.float32) @ other[:, at:at + EXACT_PRODUCT].astype(np.float32).T
    return total


def _side(batch, name: str, row: int) -> tuple[np.ndarray, ...]:
    dims = batch.column("dims")[row].as_py()
    ids, vectors, codes, scales, errors = (
        np.frombuffer(batch.column(f"{name}_{part}")[row].as_buffer(), kind)
        for part, kind in (("ids", np.int64), ("vectors", np.float64), ("codes", np.int8), ("scales", np.float64),
                           ("errors", np.float64)))
    return ids, vectors.reshape(-1, dims), codes.reshape(-1, dims), scales, errors


class _Best:
    """The nearest candidates of one query block so far: a heap per query, its worst entry on top."""

    def __init__(self, query: tuple[np.ndarray, ...], k: int):
        self.ids, self.vectors, self.codes, self.scales, self.errors = query
        self.k, self.heaps = k, [[] for _ in self.ids]
        self.limits = np.full(len(self.ids), np.inf)  # distance of the k-th best
        self.squares = (self.codes.astype(np.float64) ** 2).sum(1) * self.scales ** 2

    def visit(self, ids, vectors, codes, scales, errors) -> None:
        squares = (codes.astype(np.float64) ** 2).sum(1) * scales ** 2
        about = self.squares[:, None] + squares - 2 * self.scales[:, None] * scales * _products(self.codes, codes)
        about = np.sqrt(np.maximum(about, 0))
        slack = self.errors[:, None] + errors + 1e-9 * (1 + np.sqrt(self.squares)[:, None] + np.sqrt(squares))
        limits = self.limits
        if len(ids) > self.k:  # k candidates and the query itself are at most this far
            limits = np.minimum(limits, np.partition(about + slack, self.k, axis=1)[:, self.k])
        for at, near in enumerate(about - slack <= limits[:, None]):
            chosen = np.flatnonzero(near)
            chosen = chosen[ids[chosen] != self.ids[at]]
            exact = np.sqrt(((vectors[chosen] - self.vectors[at]) ** 2).sum(1))
            heap = self.heaps[at]
            if len(chosen) > self.k:
                first = np.lexsort((ids[chosen], exact))[:self.k]
                chosen, exact = chosen[first], exact[first]
            for distance, candidate in zip(exact.tolist(), ids[chosen].tolist()):
                if len(heap) < self.k:
                    heapq.heappush(heap, (-distance, -candidate))
                elif (-distance, -candidate) > heap[0]:
                    heapq.heapreplace(heap, (-distance, -candidate))
            if len(heap) == self.k:
                self.limits[at] = -heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(query, -candidate, -distance) for query, heap in zip(self.ids.tolist(), self.heaps)
                 for distance, candidate in heap]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(
            (pa.int64(), pa.int64(), pa.float64()))], ["query", "id", "distance"])


def _tiles(k: int):
    """Tiles of one query block follow one another, so its heaps live until the next one comes."""
    def run(batches):
        best, current = None, None
        for batch in batches:
            for row in range(len(batch)):
                place = (batch.column("cell")[row].as_py(), batch.column("q_ids")[row].as_buffer().to_pybytes())
                if place != current:
                    if best:
                        yield best.rows()
                    best, current = _Best(_side(batch, "q", row), k), place
                best.visit(*_side(batch, "c", row))
        if best:
            yield best.rows()
    return run


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector is neither null nor zero, with finite numbers only."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")))


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` candidates nearest to each query.

    The score is the Euclidean distance; ties go to the smaller id.  A candidate with
    the query's id is left out.  Vectors that are null, zero or hold a null or
    non-finite number take no part, and vectors are compared only with others of
    their length.  Results are exact.  Further columns are ignored; a repeated query
    id gives one list, of the nearest to any of its vectors.
    """
    asked = stored(map_batches(usable(queries, id_column, vector_column), _packed(QUERY_BLOCK), BLOCK), "query-blocks")
    held = stored(map_batches(usable(candidates, id_column, vector_column), _packed(CANDIDATE_BLOCK), BLOCK),
                  "candidate-blocks")
    spark = asked.sparkSession
    cells = max(held.count() // CELL_BLOCKS + 1, spark.sparkContext.defaultParallelism)
    parts = ["ids", "vectors", "codes", "scales", "errors"]
    one = asked.select("dims", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"),
                       *[F.col(part).alias(f"q_{part}") for part in parts])
    other = held.select("dims", F.pmod(F.xxhash64("block"), F.lit(cells)).cast("int").alias("cell"),
                        *[F.col(part).alias(f"c_{part}") for part in parts])
    found = one.join(other, ["dims", "cell"]).mapInArrow(_tiles(k), "query long, id long, distance double")
    first = Window.partitionBy("query").orderBy("distance", "id")
    return (found.groupBy("query", "id").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")))


def neighbours_of_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth stored vector among all others."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)
