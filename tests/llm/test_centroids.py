"""Clusters against a plain version that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm import centroids, queries


def plain_clusters(rows, count, rounds, size):
    kept = {i: [math.floor(64 * float(x)) for x in v] for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    middles = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), n) for n, m in enumerate(middles))
    for _ in range(rounds):
        own = {}
        for v in kept.values():
            own.setdefault(nearest(v)[1], []).append(v)
        middles = [[sum(c) // len(c) for c in zip(*own[n])] if n in own else m for n, m in enumerate(middles)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for n in range(len(middles))}
    return {i: (n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, middles[n])).encode()).hexdigest()) for i, (d, n) in found.items()}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clusters_match_comparing_all(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = {r[0]: tuple(r)[1:] for r in queries.clustered_vectors(spark, folder).collect()}
    assert found == plain_clusters(rows, 16, 3, 64)


def test_search_breaks_ties_towards_the_smaller_number():
    rng = np.random.default_rng(2)
    for _ in range(50):
        middles = rng.integers(-3, 4, (9, 2))  # many equal ones
        vectors = rng.integers(-4, 5, (200, 2))
        near, distance = centroids.orchard(vectors, middles)
        all_ = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
        assert (near == all_.argmin(axis=1)).all() and (distance == all_.min(axis=1)).all()


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [-0.001, 0.0]), (7, [-0.001, 0.0]), (8, [1e300, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster(table, count=5, size=2).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 7, 7] and {r["inertia"] for r in found} == {0}
    assert centroids.cluster(table.where("false"), size=2).collect() == []
