"""Cluster vectors around centroids, exactly and repeatably.

Vectors are rounded down to integers, so that sums and distances don't depend on the
order of rows. A vector's nearest centroid is found by Orchard's search: each centroid
lists the others by their distance from it. The search walks the list of the nearest
centroid so far, changes to another list as soon as it meets a nearer one, and ends where
the list goes beyond twice the vector's distance, since nothing there can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import materialize

#: Below this, squared distances of a few hundred components fit in 64 bits.
LARGEST = 1 << 26


def orchard(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and the squared distance."""
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    near = np.argsort(apart, axis=1, kind="stable")
    rows = np.arange(len(vectors))
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    while len(rows):
        other = near[best[rows], place[rows]]
        within = apart[best[rows], other] <= 4 * distance[rows]
        rows, other = rows[within], other[within]
        new = ~visited[rows, other]
        fresh, met = rows[new], other[new]
        visited[fresh, met] = True
        found = ((vectors[fresh] - centroids[met]) ** 2).sum(axis=1)
        nearer = (found < distance[fresh]) | ((found == distance[fresh]) & (met < best[fresh]))
        place[rows] += 1
        moved = fresh[nearer]
        best[moved], distance[moved], place[moved] = met[nearer], found[nearer], 0
        rows = rows[place[rows] < len(centroids)]
    return best, distance


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def integer_vectors(vectors: DataFrame, size: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down, of all vectors that can take part."""
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_col) == size) & F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors of the ``count`` smallest hashes of seed and id, in that order."""
    drawn = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(count).select("vector").collect()
    return np.array([r[0] for r in drawn], np.int64)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of its vectors, rounded down; without vectors it stays."""
    size = centroids.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), size)
            nearest = orchard(vectors, centroids)[0]
            np.add.at(sums, nearest, vectors)
            counts += np.bincount(nearest, minlength=len(centroids))
        own = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))], ["cluster", "many", "sums"])

    parts = points.select("vector").mapInArrow(summed, "cluster long, many long, sums array<long>")
    exact = "decimal(38,0)"
    totals = (parts.select("cluster", "many", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
              .agg(F.sum(F.col("part").cast(exact)).alias("total"), F.sum("many").alias("many")))
    moved = centroids.copy()
    for row in totals.collect():  # a row for each component of each centroid
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["many"]
    return moved


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, size: int = 64, scale: float = 64, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``count`` clusters.

    Returns ``id_col``, ``cluster``, the squared ``distance`` to its centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``, all in units of 1 / ``scale``. Vectors that are null, of another length
    than ``size``, or hold null, non-finite or huge components (2**26 units or more) take no
    part. Repeated rows count each time. With fewer vectors than ``count`` each is a centroid;
    an empty table gives an empty result. Other columns are left out.
    """
    points = materialize(integer_vectors(vectors, size, scale, id_col, vector_col), "points")
    centroids = first_centroids(points, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(points, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = orchard(_matrix(batch.column(1), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = materialize(points.mapInArrow(assigned, "id long, cluster int, distance long"), "assigned")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    known = vectors.sparkSession.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(known), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
