"""Approximate nearest neighbours by stable projections.

Vectors are projected to a few dimensions with Gaussian directions. For two
vectors at distance d, the squared distance of their projections is d**2 times a
chi-square variable with as many degrees of freedom as there are directions. So
candidates are visited by growing projected distance and compared exactly, until a
chi-square test says that a nearer one is unlikely to be left.

A kd-tree over a sample of projections cuts the space into cells, which become
Spark's partitions, and each slice of a cell has a kd-tree of its own. A query first
searches the cell it falls in, and then those cells that the test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

#: Directions, an even number: the chi-square distribution then has a closed form.
DIRECTIONS = 8
SAMPLE_ROWS = 20_000
LEAF_ROWS = 256
#: Rows of a slice. A fuller cell, such as one of copies, is dealt out to several tasks.
SLICE_ROWS = 20_000


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


@dataclass(frozen=True)
class KdTree:
    """Leaves of a kd-tree: the rows of each (``order`` cut at ``bounds``) and the box around them."""

    order: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def build(points: np.ndarray, leaf_rows: int) -> "KdTree":
        """Halve the points at the median of their widest direction until ``leaf_rows`` or fewer are left."""
        waiting, leaves = [np.arange(len(points))], []
        while waiting:
            rows = waiting.pop()
            if len(rows) <= leaf_rows:
                leaves.append(rows)
                continue
            widest = int(np.ptp(points[rows], axis=0).argmax())
            rows = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
            waiting += [rows[len(rows) // 2:], rows[:len(rows) // 2]]
        return KdTree(np.concatenate(leaves), np.append(0, np.cumsum([len(r) for r in leaves])),
                      np.array([points[r].min(axis=0) for r in leaves]), np.array([points[r].max(axis=0) for r in leaves]))

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Projection:
    """Random directions, and the cells into which a sample of projections was cut."""

    directions: np.ndarray
    cuts: tuple  # nested (direction, value, below, above); a cell number at the ends
    cells: int

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        found = np.zeros(len(points), np.int64)
        waiting = [(self.cuts, np.arange(len(points)))]
        while waiting:
            cut, rows = waiting.pop()
            if isinstance(cut, int):
                found[rows] = cut
                continue
            above = points[rows, cut[0]] > cut[1]
            waiting += [(cut[2], rows[~above]), (cut[3], rows[above])]
        return found


def _cut(points: np.ndarray, depth: int, number: list[int]):
    if not depth or len(points) < 2 or not np.ptp(points, axis=0).any():
        number[0] += 1
        return number[0] - 1
    widest = int(np.ptp(points, axis=0).argmax())
    value = float(np.median(points[:, widest]))
    above = points[:, widest] > value
    if not above.any():
        value = float(points[points[:, widest] < value, widest].max())
        above = points[:, widest] > value
    return widest, value, _cut(points[~above], depth - 1, number), _cut(points[above], depth - 1, number)


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors that can be compared: finite in every component and not zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0)).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def fit(points: DataFrame, width: int, rows: int, seed: int = 7) -> Projection:
    """Draw directions for vectors of ``width`` components, and cut the projections of a
    sample of at most about ``SAMPLE_ROWS`` of the ``rows`` vectors into cells."""
    directions = np.random.default_rng(seed).standard_normal((width, DIRECTIONS))
    share = min(1 << 30, SAMPLE_ROWS * (1 << 30) // max(rows, 1))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("vector").toArrow()
    depth = max(0, (rows // SLICE_ROWS).bit_length())
    number = [0]
    cuts = _cut(_matrix(sample.column(0)) @ directions if sample.num_rows else np.empty((0, DIRECTIONS)), depth, number)
    return Projection(directions, cuts, number[0])


def _search(ask: np.ndarray, ask_ids: np.ndarray, limits: np.ndarray, own: np.ndarray, ids: np.ndarray, tree: KdTree,
            directions: np.ndarray, k: int, stop: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` nearest of ``own`` to each row of ``ask``: its number, ids and distances.

    Leaves come by growing projected distance. The search ends when the k-th distance
    found (or the limit known from another cell) fails the chi-square test.
    """
    for i, (vector, point) in enumerate(zip(ask, ask @ directions)):
        away = tree.distances(point)
        near, far = np.empty(0, np.int64), np.empty(0)
        limit = limits[i]
        for leaf in np.argsort(away, kind="stable").tolist():
            if away[leaf] > stop * limit ** 2:
                break
            rows = tree.order[tree.bounds[leaf]:tree.bounds[leaf + 1]]
            rows = rows[ids[rows] != ask_ids[i]]
            near = np.append(near, ids[rows])
            far = np.append(far, np.sqrt(((own[rows] - vector) ** 2).sum(axis=1)))
            if len(near) > k:
                best = np.lexsort((near, far))[:k]
                near, far = near[best], far[best]
            if len(near) == k:
                limit = min(limit, far.max())
        yield i, near, far


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = 0.99,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query by Euclidean distance, never the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact distance
    in double precision); equal distances rank the smaller id first. With fewer than k
    candidates, all are returned. Each true neighbour is missed with a probability of at
    most about 1 - ``confidence``. Vectors that are null, zero, or hold a null or
    non-finite component take no part on either side, nor do those of another length than
    the most common one. Repeated ids are ranked as rows of their own.
    """
    spark = vectors.sparkSession
    points = materialize(valid_vectors(vectors, id_col, vector_col), "vectors")
    widths = points.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width, rows = (widths[0]["width"], points.count()) if widths else (1, 0)
    points = points.where(F.size("vector") == width)
    plan = fit(points, width, rows)
    stop = chi_square_quantile(confidence, DIRECTIONS)
    directions = plan.directions

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = plan.cell_of(_matrix(batch.column(1)) @ directions) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["id", "vector", "cell"])

    filed = materialize(points.mapInArrow(placed, "id long, vector array<double>, cell long"), "cells")
    asks = valid_vectors(queries, id_col, vector_col).where(F.size("vector") == width)
    asks = materialize(asks.mapInArrow(placed, "id long, vector array<double>, cell long"), "queries")
    slices = filed.groupBy("cell").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
    boxes = _boxes(filed, directions)
    members = (filed.join(F.broadcast(slices), "cell").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
               .select("cell", "slice", F.lit(0).alias("asks"), "id", "vector", F.lit(float("inf")).alias("limit")))

    def searched(found: DataFrame) -> DataFrame:
        """Search for ``id``, ``vector``, ``limit`` in every slice of ``cell``."""
        each = (found.join(F.broadcast(slices), "cell")
                .select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), F.lit(1).alias("asks"), "id", "vector", "limit"))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A slice's own vectors come first and are held; its queries then pass through, a batch at a time.
            place = tree = None
            held: list[pa.RecordBatch] = []
            for batch in batches:
                keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
                cuts = np.append(np.flatnonzero((np.diff(keys, axis=1, prepend=-1) != 0).any(axis=0)), batch.num_rows)
                for at, end in zip(cuts, cuts[1:]):
                    rows = batch.slice(at, end - at)
                    if place != (*keys[:2, at],):
                        place, tree, held = (*keys[:2, at],), None, []
                    if not keys[2, at]:
                        held.append(rows)
                        continue
                    if tree is None and held:
                        ids, own = np.concatenate([r.column(3).to_numpy() for r in held]), np.concatenate([_matrix(r.column(4)) for r in held])
                        tree = KdTree.build(own @ directions, LEAF_ROWS)
                    if held:
                        asking = rows.column(3).to_numpy()
                        for i, near, far in _search(_matrix(rows.column(4)), asking, rows.column(5).to_numpy(), own, ids, tree, directions, k, stop):
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), asking[i])), pa.array(near), pa.array(far)], ["query_id", "vec_id", "score"])

        return (members.union(each).repartition("cell", "slice").sortWithinPartitions("cell", "slice", "asks")
                .mapInArrow(search, "query_id long, vec_id long, score double"))

    def ranked(found: DataFrame) -> DataFrame:
        best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k)
        return found.groupBy("query_id").agg(best.alias("best"))

    infinite = F.lit(float("inf"))
    first = materialize(searched(asks.withColumn("limit", infinite)), "home-neighbours")
    limits = ranked(first).select(F.col("query_id").alias("id"), F.when(F.size("best") == k, F.col("best")[k - 1]["score"]).alias("found"))
    others = (asks.join(limits, "id", "left").withColumn("limit", F.coalesce("found", infinite)).withColumnRenamed("cell", "home"))
    reach = spark.sparkContext.broadcast(boxes)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, low, high = reach.value
        for batch in batches:
            home, limit, vectors_ = batch.column(2).to_numpy(), batch.column(3).to_numpy(), _matrix(batch.column(1))
            for i in range(batch.num_rows):
                point = vectors_[i] @ directions
                away = (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)
                visit = cells[(away <= stop * limit[i] ** 2) & (cells != home[i])]
                if len(visit):
                    row = batch.slice(i, 1).take(pa.array(np.zeros(len(visit), np.int64)))
                    yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), pa.array(visit), row.column(3)], ["id", "vector", "cell", "limit"])

    more = searched(others.select("id", "vector", "home", "limit").mapInArrow(routed, "id long, vector array<double>, cell long, limit double"))
    return (ranked(first.union(more)).select("query_id", F.posexplode("best").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score"))


def _boxes(filed: DataFrame, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The box of projections of every cell; one row a cell and task comes to the driver."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = {}, {}
        for batch in batches:
            points, cell = _matrix(batch.column(0)) @ directions if batch.num_rows else None, batch.column(1).to_numpy()
            for c in np.unique(cell).tolist():
                low[c] = np.minimum(low.get(c, np.inf), points[cell == c].min(axis=0))
                high[c] = np.maximum(high.get(c, -np.inf), points[cell == c].max(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(list(low), pa.int64()), pa.array([x.tolist() for x in low.values()], pa.list_(pa.float64())), pa.array([x.tolist() for x in high.values()], pa.list_(pa.float64()))], ["cell", "low", "high"])

    parts = filed.select("vector", "cell").mapInArrow(bounded, "cell long, low array<double>, high array<double>")
    edge = [f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(directions.shape[1])]
    found = np.array([list(r) for r in parts.groupBy("cell").agg(*edge).collect()], float).reshape(-1, 1 + 2 * directions.shape[1])
    return found[:, 0].astype(np.int64), found[:, 1:1 + directions.shape[1]], found[:, 1 + directions.shape[1]:]
