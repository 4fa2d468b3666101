"""Nearest vectors by angle, with vantage-point trees.

Vectors are scaled to length one, where the largest cosine is the smallest
distance. Every task builds trees over the vectors that it reads: a vector is the
vantage point of its node, and the others go inside or outside of the median
distance to it. A query takes its own side first. By the triangle inequality it
can skip the other one if that lies further away than the best ones found so far.

The inequality seldom allows that between vectors of many dimensions. A factor
above one stretches the distance to the other side: more is skipped, and now and
then a near vector with it. Factor one gives the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import sparkmine
from sparkmine.llm.common import let, save
from sparkmine.session import ship_by_value

#: Vectors in a tree.
TREE = 20_000

#: Vectors that a tree's last nodes hold, and that are compared at once.
LEAF = 256

#: Queries that are sent to all tasks at a time.
QUERIES = 20_000

FACTOR = 1.5


class Search:
    """The best vectors so far for a block of queries, of which each tree in turn offers its own."""

    def __init__(self, queries: np.ndarray, k: int, factor: float):
        self.queries, self.k, self.factor = queries, k, factor
        self.cosines = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k, k), -1)

    def take(self, points: np.ndarray, ids: np.ndarray) -> None:
        """Searches a tree of these points, each with the ids of the rows that have it, padded with -1."""
        self.points, self.radius = points, {}
        self.order = np.arange(len(points))
        self.grow(0, len(points))
        self.known = ids[self.order]
        self.visit(0, len(points), np.arange(len(self.queries)))

    def grow(self, begin: int, end: int) -> None:
        """Sorts the points of a node: the vantage point, those inside, those outside."""
        if end - begin <= LEAF:
            return
        cosines = self.points[begin + 1 : end] @ self.points[begin]
        half = len(cosines) // 2
        by = np.argpartition(-cosines, half)
        self.points[begin + 1 : end] = self.points[begin + 1 : end][by]
        self.order[begin + 1 : end] = self.order[begin + 1 : end][by]
        self.radius[begin] = distance(cosines[by[half]])
        self.grow(begin + 1, begin + 1 + half)
        self.grow(begin + 1 + half, end)

    def offer(self, active: np.ndarray, begin: int, end: int) -> np.ndarray:
        cosines = self.queries[active] @ self.points[begin:end].T
        better = cosines.max(axis=1) > self.cosines[active, -1]
        who = active[better]
        both = np.concatenate((self.cosines[who], cosines[better]), axis=1)
        best = np.argsort(-both, axis=1, kind="stable")[:, : self.k] if end - begin == 1 else self.top(both)
        old = np.take_along_axis(self.ids[who], np.minimum(best, self.k - 1)[:, :, None], axis=1)
        self.ids[who] = np.where((best < self.k)[:, :, None], old, self.known[begin + np.maximum(best - self.k, 0)])
        self.cosines[who] = np.take_along_axis(both, best, axis=1)
        return cosines

    def top(self, cosines: np.ndarray) -> np.ndarray:
        """Places of the k largest values of each row, largest first."""
        best = np.argpartition(-cosines, self.k - 1, axis=1)[:, : self.k]
        return np.take_along_axis(best, np.argsort(-np.take_along_axis(cosines, best, axis=1), axis=1), axis=1)

    def visit(self, begin: int, end: int, active: np.ndarray) -> None:
        if begin == end or not len(active):
            return
        if end - begin <= LEAF:
            self.offer(active, begin, end)
            return
        inside = self.radius[begin] - distance(self.offer(active, begin, begin + 1)[:, 0])
        half = begin + 1 + (end - begin - 1) // 2
        sides = ((begin + 1, half, inside >= 0), (half, end, inside < 0))
        for first, last, own in sides:
            self.visit(first, last, active[own])
        for first, last, own in sides:
            reach = distance(self.cosines[active, -1])
            self.visit(first, last, active[~own & (self.factor * np.abs(inside) <= reach + 1e-9)])


def distance(cosines: np.ndarray) -> np.ndarray:
    """Distance of vectors of length one; without end where no cosine is known yet."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def unit(vector: Column) -> Column:
    """The vector at length one, in double precision; null if it has no direction."""
    vector = vector.cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    divided = lambda v, by: let(by, lambda size: F.transform(v, lambda x: x / size))
    # By the largest component first, so that no square leaves the range of numbers.
    return F.when(usable, let(divided(vector, F.array_max(F.transform(vector, F.abs))), lambda v: divided(v, length(v))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = FACTOR) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, leaving out rows with the query's own id.

    Both tables have vec_id and embedding; further columns are ignored. Returns
    query_id, rank (from 1), vec_id and score (the cosine), ties by smaller
    vec_id; all others if there are fewer than ``k``. Rows take no part if their
    id is null or their vector null, empty, zero or with a component that is null
    or not finite. Vectors are compared with those of as many dimensions.
    Repeated rows count once.
    """
    scaled = lambda rows: save(rows.select("vec_id", unit(F.col("embedding")).alias("unit")), "units")
    usable = lambda rows: scaled(rows).where("vec_id IS NOT NULL AND unit IS NOT NULL")
    # Of rows with one vector only the first k, and one for the query itself, can be among the nearest.
    place = F.dense_rank().over(Window.partitionBy("unit").orderBy("vec_id"))
    points = usable(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
    points = save(points.groupBy("unit").agg(F.collect_set("vec_id").alias("ids")), "vectors")
    asked = save(usable(queries).distinct(), "queries")
    ship_by_value(sparkmine)
    found = []
    for dimensions, count in asked.groupBy(F.size("unit")).count().collect():
        alike = F.size("unit") == dimensions
        blocks = count // QUERIES + 1
        for number in range(blocks):
            block = asked.where(alike & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)).toArrow()
            found.append(save(search(points.where(alike), block, dimensions, k + 1, factor), "found"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    others = every.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(points: DataFrame, queries: pa.Table, dimensions: int, k: int, factor: float) -> DataFrame:
    """The ``k`` best of the points that each task reads: query_id, ids and score."""
    names = queries.column("vec_id").to_numpy()
    shared = points.sparkSession.sparkContext.broadcast(queries.column("unit").combine_chunks().flatten().to_numpy().reshape(-1, dimensions))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        units, ids, rows = [], [], 0
        for batch in batches:
            sizes = batch.column("ids").value_lengths().to_numpy()
            padded = np.full((len(batch), k), -1)
            padded[np.arange(k) < sizes[:, None]] = batch.column("ids").flatten().to_numpy()
            units.append(batch.column("unit").flatten().to_numpy().reshape(-1, dimensions))
            ids.append(padded)
            rows += len(batch)
            if rows >= TREE:
                yield np.concatenate(units), np.concatenate(ids)
                units, ids, rows = [], [], 0
        if rows:
            yield np.concatenate(units), np.concatenate(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(shared.value, k, factor)
        for tree in trees(batches):
            best.take(*tree)
        some = np.isfinite(best.cosines)
        ids = pa.array([i[i >= 0] for i in best.ids[some]], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict({"query_id": np.repeat(names, some.sum(axis=1)), "ids": ids, "score": best.cosines[some]})

    return points.select("unit", "ids").mapInArrow(run, "query_id bigint, ids array<bigint>, score double")
