"""Vector clusters against plain whole-number k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from linkrank.llm.vector_clusters import candidates, cluster_vectors, embedding_clusters, hilbert_keys, squared_distances


def plain_clusters(rows, size=64, k=8, rounds=10, seed=3):
    """{vec_id: (cluster, distance, cluster_inertia, inertia, centroid_sha256)}"""
    ok = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if ok(v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]
    x, centroids = np.array([v for _, v in kept]), np.array([v for _, v in first])
    nearest = lambda: ((x[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        centroids = np.array([x[own == i].sum(0) // (own == i).sum() if (own == i).any() else c for i, c in enumerate(centroids)])
    own, distance = nearest().argmin(1), nearest().min(1)
    sums = [distance[own == i].sum() for i in range(len(centroids))]
    texts = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (c, d, sums[c], distance.sum(), texts[c]) for (i, _), c, d in zip(kept, own, distance, strict=True)}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_all_embeddings(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = embedding_clusters(spark, f"{data_root}/{scale}")
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_clusters(rows)


def test_odd_rows(spark):
    near = [(i, [float(i % 3), i % 3 + i / 1000]) for i in range(600)]
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None]), (1003, [1.0, math.nan]), (1004, [math.inf, 1.0]), (1005, [])]
    table = spark.createDataFrame([(*r, 1) for r in near + odd], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(table, size=2, k=3)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_clusters(near + odd, size=2, k=3)
    assert cluster_vectors(table.limit(0)).collect() == []
    twice = cluster_vectors(spark.createDataFrame([(None, [1.0]), (5, [1.0]), (5, [1.0])], table.schema[:2]), size=1)
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in twice.collect()) == [(0, 0, 0), (5, 0, 0), (5, 0, 0)]


def test_boxes_leave_out_only_farther_centroids():
    random = np.random.default_rng(5)
    left = 0
    for _ in range(300):
        x = random.integers(-40, 40, (30, 5)) + random.integers(-300, 300, 5)
        centroids = random.integers(-300, 300, (8, 5))
        distances = squared_distances(x, centroids)
        near = candidates(x.min(0), x.max(0), centroids)
        assert set(np.flatnonzero((distances == distances.min(1, keepdims=True)).any(0))) <= set(near)
        left += len(near)
    assert left < 300 * 4


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()
