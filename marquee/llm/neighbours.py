"""Nearest neighbours by cosine with a vantage-point tree per shard.

Each tree halves its vectors again and again by their distance to a vantage
vector and remembers the range of distances in each half.  By the triangle
inequality a half can't hold anything nearer than the gap between its range
and the query's own distance.  The search skips halves whose gap, times a
relaxation factor, exceeds the distance of the worst neighbour found so far:
factor one is exact, larger factors skip more.

Distances are between vectors scaled to length one, which order like cosines.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.session import new_run_dir

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF = 256


@dataclass
class Leaf:
    ids: np.ndarray
    vectors: np.ndarray


@dataclass
class Split:
    vantage: np.ndarray
    ranges: tuple[tuple[float, float], tuple[float, float]]
    halves: tuple[Leaf | Split, Leaf | Split]


def build(ids: np.ndarray, vectors: np.ndarray) -> Leaf | Split:
    """A tree over vectors as given; any number of equal ones is fine, since halves are cut by rank."""
    if len(ids) <= LEAF:
        return Leaf(ids, vectors)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    distances = np.linalg.norm(unit - unit[0], axis=1)
    order = np.argsort(distances, kind="stable")
    near, far = order[:len(ids) // 2], order[len(ids) // 2:]
    ranges = tuple((float(distances[half[0]]), float(distances[half[-1]])) for half in (near, far))
    return Split(unit[0], ranges, tuple(build(ids[half], vectors[half]) for half in (near, far)))


class Search:
    """The nearest vectors of a block of queries, found tree by tree; a query's own row doesn't count."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, neighbours: int, factor: float) -> None:
        self.ids, self.vectors, self.factor = ids, vectors, factor
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.unit = vectors / self.lengths[:, None]
        self.scores = np.full((len(ids), neighbours), -np.inf)
        self.found = np.full((len(ids), neighbours), np.iinfo(np.int64).max)

    def visit(self, tree: Leaf | Split, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if isinstance(tree, Leaf):
            self._compare(tree, queries)
            return
        distance = np.linalg.norm(self.unit[queries] - tree.vantage, axis=1)
        gaps = [np.maximum(np.maximum(low - distance, distance - high), 0) for low, high in tree.ranges]
        nearer = gaps[0] <= gaps[1]
        self.visit(tree.halves[0], queries[nearer])
        self.visit(tree.halves[1], queries[~nearer])
        for half, first in ((1, nearer), (0, ~nearer)):
            worst = np.sqrt(np.maximum(2 - 2 * self.scores[queries, -1], 0))
            self.visit(tree.halves[half], queries[first & (gaps[half] * self.factor <= worst + 1e-7)])

    def _compare(self, leaf: Leaf, queries: np.ndarray) -> None:
        # einsum adds the products of every pair in the same order, so equal vectors score equally.
        scores = (np.einsum("qd,nd->qn", self.vectors[queries], leaf.vectors)
                  / (self.lengths[queries, None] * np.linalg.norm(leaf.vectors, axis=1)))
        scores[self.ids[queries, None] == leaf.ids] = -np.inf
        better = scores.max(axis=1) >= self.scores[queries, -1]
        queries = queries[better]
        scores = np.concatenate([self.scores[queries], scores[better]], axis=1)
        ids = np.concatenate([self.found[queries], np.broadcast_to(leaf.ids, (len(queries), len(leaf.ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.found[queries] = np.take_along_axis(ids, best, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _packed(make, name: str):
    """Turns each group of vectors into one row with what ``make`` builds of it."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        made = pickle.dumps(make(table.column("id").to_numpy(), _matrix(table.column("vector"))))
        return pa.table({name: pa.array([key[0].as_py()], pa.int32()), "width": pa.array([key[1].as_py()], pa.int32()),
                         f"{name}_data": pa.array([made], pa.binary())})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, factor: float = 1.0) -> DataFrame:
    """The nearest ``vectors`` (id, vector) of each of the ``queries`` (id, vector), itself left out.

    Returns query_id, rank from 1, vec_id and score (the cosine), nearest
    first and ties by vec_id.  Every query meets every shard, both in blocks
    of bounded size.  Vectors that are null, zero, or hold null or non-finite
    components take no part, as query or candidate; vectors of different
    lengths don't meet.  Rows with equal ids stay apart as candidates, but an
    id is queried once, with one of its vectors.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "neighbours")

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
        return df.select(F.col("id").cast("long"), vector.alias("vector")).where(F.col("id").isNotNull() & sound)

    def grouped(df: DataFrame, rows: int, make, name: str) -> tuple[DataFrame, int]:
        parts = max(1, math.ceil(df.count() / rows))
        part = F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias(name)
        made = (df.withColumn("width", F.size("vector")).groupBy(part, "width")
                .applyInArrow(_packed(make, name), f"{name} int, width int, {name}_data binary"))
        return stored(made, folder, name), parts

    trees, _ = grouped(usable(vectors), SHARD_ROWS, build, "shard")
    blocks, n_blocks = grouped(usable(queries).dropDuplicates(["id"]), QUERY_ROWS, lambda ids, own: (ids, own), "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column("shard_data"), batch.column("block_data")):
                found = Search(*pickle.loads(block.as_py()), neighbours, factor)
                found.visit(pickle.loads(tree.as_py()), np.arange(len(found.ids)))
                there = found.scores > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(found.ids, there.sum(axis=1))), pa.array(found.found[there]), pa.array(found.scores[there])],
                    ["query_id", "vec_id", "score"])

    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    met = (trees.select("shard_data", "width", every_block).join(blocks, ["block", "width"]).select("shard_data", "block_data")
           .repartition(max(spark.sparkContext.defaultParallelism, n_blocks)).mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
