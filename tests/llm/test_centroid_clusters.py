"""Clusters against plain k-means in whole numbers."""

from __future__ import annotations

import numpy as np

from ledgercast.llm import centroid_clusters as cc


def plain(vectors: np.ndarray, centroids: np.ndarray, rounds: int):
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None, :] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if left:
            centroids = np.array([vectors[nearest == j].sum(0) // max((nearest == j).sum(), 1) if (nearest == j).any() else c
                                  for j, c in enumerate(centroids)])
    return nearest, distances.min(1), centroids


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(3)
    middle = rng.integers(-200, 200, (12, 8))
    vectors = middle[rng.integers(0, 12, 3000)] + rng.integers(-40, 40, (3000, 8))
    vectors[:900] = vectors[0]  # a large group of copies
    first = [vectors[0], vectors[0], *vectors[900:912], np.full(8, 100_000)]  # a centroid twice, and one without vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000, [1, 2], "short"), (5001, None, "null"), (None, [0] * 8, "no id")]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>, cluster string").repartition(4)
    for rounds in (0, 1, 5):
        found = cc.cluster_vectors(df, [v.tolist() for v in first], rounds)
        nearest, distance, centroids = plain(vectors, np.array(first), rounds)
        got = sorted(map(tuple, found.assigned.collect()))
        assert got == list(zip(range(3000), nearest.tolist(), distance.tolist()))
        assert (found.centroids == centroids).all()
        assert found.inertia == [int(distance[nearest == j].sum()) for j in range(len(first))]
    assert cc.cluster_vectors(df, []).assigned.count() == 0
    assert cc.cluster_vectors(df.limit(0), [v.tolist() for v in first], 2).assigned.count() == 0


def test_bounds_hold_and_beat_the_full_drift():
    rng = np.random.default_rng(4)
    before = rng.normal(size=(6, 3)) * 100
    after = before + rng.normal(size=(6, 3)) * 10
    radii = np.full(6, 25.0)
    closer = cc.approach(before, after, radii)
    directions = rng.normal(size=(20_000, 3))
    directions *= (radii[0] * rng.random(20_000) ** (1 / 3) / np.linalg.norm(directions, axis=1))[:, None]
    full = np.linalg.norm(after - before, axis=1)
    for j in range(6):
        inside = before[j] + directions
        came = [np.linalg.norm(inside - before[i], axis=1) - np.linalg.norm(inside - after[i], axis=1) for i in range(6) if i != j]
        assert np.max(came) <= closer[j] + 1e-9
        assert closer[j] <= np.delete(full, j).max() + 1e-9
    assert closer.sum() < full.max() * 6 * 0.95


def test_vectors_as_whole_numbers(spark):
    nan, infinite = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([0.5, None],), ([nan, 0.0],), ([infinite, 0.0],), ([0.5],), (None,)]
    out = [r.v for r in spark.createDataFrame(rows, "e array<float>").select(cc.whole_numbers("e", 256, 2).alias("v")).collect()]
    assert out == [[128, -1], None, None, None, None, None]
