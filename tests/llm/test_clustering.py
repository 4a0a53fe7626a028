"""Clusters against plain distances to all centroids."""

from __future__ import annotations

import hashlib

import numpy as np

from brewfleet.llm.clustering import TRANSFORM, cluster_vectors, coefficients, nearest


def brute(vectors, centroids):
    distances = ((vectors[:, None].astype(object) - centroids[None].astype(object)) ** 2).sum(axis=2)
    found = np.array([min(range(len(centroids)), key=lambda k: (row[k], k)) for row in distances])
    return found, np.array([row[k] for row, k in zip(distances, found, strict=True)])


def test_transform_keeps_distances():
    assert (TRANSFORM @ TRANSFORM.T == 64 * np.eye(64, dtype=int)).all()


def test_nearest_equals_brute_force():
    rng = np.random.default_rng(5)
    for size in (1, 300, 2**24):
        vectors = rng.integers(-size, size, (500, 64), endpoint=True)
        centroids = np.concatenate([vectors[:20], vectors[:5], rng.integers(-size, size, (10, 64))])  # with ties
        found, distances = nearest(vectors, coefficients(centroids))
        expected, least = brute(vectors, centroids)
        assert (found == expected).all() and (distances == least).all()


def test_clusters_of_a_table(spark):
    rng = np.random.default_rng(6)
    good = [(n, [float(x) for x in rng.normal(n % 3, 0.1, 64)]) for n in range(60)]
    good += [good[7], (None, good[8][1]), (70, [1e9] * 64)]  # a repeated row, no id, far too large
    odd = [(80, None), (81, [1.0] * 63), (82, [float("nan")] * 64), (83, [None] * 64), (84, []), (85, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in good + odd], "vec_id long, embedding array<double>, cluster int")
    assigned, centroids = cluster_vectors(table, clusters=5, rounds=3)
    found = sorted(assigned.collect(), key=str)
    whole = np.clip(np.floor(np.array([v for _, v in good]) * 256), -2**24, 2**24).astype(np.int64)
    order = sorted(range(len(good)), key=lambda k: hashlib.sha256(
        ("2" if good[k][0] is None else f"2:{good[k][0]}").encode()).hexdigest())
    expected = whole[order[:5]].copy()
    for _ in range(3):
        near, _ = brute(whole, expected)
        for k in set(near.tolist()):
            expected[k] = whole[near == k].sum(axis=0) // (near == k).sum()
    assert (centroids == expected).all()
    near, distance = brute(whole, expected)
    assert found == sorted([(i, k, d) for (i, _), k, d in zip(good, near.tolist(), distance.tolist(), strict=True)],
                           key=lambda r: f"Row(vec_id={r[0]}, cluster={r[1]}, distance={r[2]})")
    assert cluster_vectors(table.where("vec_id > 79"))[0].count() == 0
