"""Centroid clustering against brute force, on made-up vectors."""

import hashlib

import numpy as np
import pytest

from incidata.llm import centroids


def brute(vectors: np.ndarray, ids: list[int], k: int, rounds: int, seed: int):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    places = vectors[order[:k]].copy()
    for again in range(rounds + 1):
        squared = ((vectors[:, None] - places[None]) ** 2).sum(axis=2)
        found = squared.argmin(axis=1)
        for c in set(found.tolist()) if again < rounds else ():
            places[c] = vectors[found == c].sum(axis=0) // (found == c).sum()
    return found, squared.min(axis=1), places


@pytest.mark.parametrize("k,spread", [(1, 5), (6, 3), (15, 1), (90, 2)])
def test_clusters_equal_brute_force(spark, k, spread):
    random = np.random.default_rng(k)
    steps = random.integers(-spread, spread + 1, (80, 4))
    steps[:30] = steps[0]
    ids = [i if i > 3 else 1 for i in range(80)]
    rows = [(i, (v / 256 + 0.001).tolist(), "x") for i, v in zip(ids, steps)]
    rows += [(100, None, "x"), (101, [], "x"), (102, [1.0] * 3, "x"), (103, [1.0, None, 1.0, 1.0], "x"), (104, [float("nan")] * 4, "x"), (105, [float("-inf")] * 4, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(5)
    got = sorted(map(tuple, centroids.clusters(table, k=k, components=4, rounds=3).collect()))
    cluster, distance, places = brute(steps, ids, k, 3, 2)
    sums = np.bincount(cluster, distance, k)
    expected = sorted((i, c, d, sums[c], distance.sum(), places[c].tolist()) for i, c, d in zip(ids, cluster.tolist(), distance.tolist()))
    assert got == expected


def test_huge_components_and_no_vectors(spark):
    rows = [(1, [3e38, -3e38]), (2, [0.0, 0.0]), (None, [0.5, 0.5])]
    got = centroids.clusters(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=2, components=2).collect()
    assert {r.vec_id for r in got} == {1, 2, None} and all(r.distance >= 0 for r in got)
    assert centroids.clusters(spark.createDataFrame([], "vec_id long, embedding array<float>"), components=2).count() == 0


def test_search_skips_far_centroids():
    places = np.arange(0, 4000, 40)[:, None] * np.ones((1, 2), np.int64)
    vectors = np.repeat(np.array([[0, 0], [19, 19], [20, 20], [3000, 3001]]), 3, axis=0)
    found, distance = centroids.nearest(vectors, centroids.neighbours(places))
    squared = ((vectors[:, None] - places[None]) ** 2).sum(axis=2)
    assert found.tolist() == squared.argmin(axis=1).tolist() and distance.tolist() == squared.min(axis=1).tolist()
