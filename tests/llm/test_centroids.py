"""Clusters equal a plain calculation with Python's whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from orderlake.llm.centroids import NearestCentroid, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, count, rounds, components):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if v is not None and len(v) == components
            and all(x is not None and math.isfinite(x) for x in v)]
    key = {i: hashlib.sha256(f"1:{i}".encode()).hexdigest() for i, _ in kept}
    centroids = [v for _, v in sorted(kept, key=lambda r: (key[r[0]], r[1]))[:count]]

    def nearest(v):
        return min((sum((a - b)**2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, found, strict=True) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    out = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {k: sum(d for _, c, d in out if c == k) for k in range(len(centroids))}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), centroids[c]) for i, c, d in out)


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_equal_a_plain_calculation(spark, seed):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(5, 8))
    rows = [(i, (middles[i % 5] + rng.normal(size=8) * 0.3).tolist(), "x") for i in range(200)]
    rows += [rows[3], (500, rows[4][1], None)]  # a repeated row, and a copy under another id
    odd = [(600, None, "x"), (601, [], "x"), (602, [0.5] * 7, "x"), (603, [None] + [0.1] * 7, "x"),
           (604, [float("nan")] + [0.1] * 7, "x"), (605, [float("inf")] + [0.1] * 7, "x"), (606, [0.0] * 8, "x")]
    got = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA), count=7, rounds=3, components=8)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows + odd, 7, 3, 8)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.25, -0.25], "x"), (2, [3e9, 1.0], "x")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), components=2)
    assert sorted((r.vec_id, r.distance, r.centroid) for r in got.collect()) == [(1, 0, [16, -16]), (2, 0, [2**24, 64])]
    none = cluster_vectors(spark.createDataFrame([], SCHEMA), components=2)
    assert none.columns == got.columns and none.count() == 0


def test_search_finds_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-4, 4, size=(40, 3))
    vectors = rng.integers(-6, 6, size=(500, 3))
    number, distance = NearestCentroid(centroids).find(vectors)
    every = ((vectors[:, None] - centroids[None])**2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
