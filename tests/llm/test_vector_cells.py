"""Clusters of vectors against an exhaustive comparison with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from scour.llm import vector_cells

SCHEMA = "vec_id long, embedding array<float>, cluster string, whole int"


def _expected(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    chosen = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:k]
    centroids = [v for _, v in chosen]

    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            out.append((min(distances), distances.index(min(distances))))
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            mine = [v for (_, v), (_, own) in zip(kept, found, strict=True) if own == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = assign()
    inertia = [sum(d for d, own in found if own == c) for c in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (i, _), (d, c) in zip(kept, found, strict=True))


def _rows(n: int, seed: int):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.1, (20, 64))
    vectors = [(i * 7, (centres[rng.integers(20)] + rng.normal(0, 0.06, 64)).tolist()) for i in range(n)]
    vectors[3] = (21, [300.0] * 64)  # far from all others
    vectors += [(50_000 + i, vectors[5][1]) for i in range(n // 3)]  # a third are copies
    vectors += [(9000, None), (9001, []), (9002, [0.1] * 63), (9003, [0.1] * 65), (9004, [0.1] * 63 + [None]),
                (9005, [0.1] * 63 + [math.nan]), (9006, [math.inf] * 64), vectors[7], vectors[7]]
    return [(i, v, "x", 1) for i, v in vectors]


@pytest.mark.parametrize("n", [2, 5, 400])
def test_clusters_match_exhaustive_comparison(spark, n):
    rows = _rows(max(n, 8), n) if n > 5 else [(i, [i / 64 + d for d in range(64)], "x", 1) for i in range(n)]
    found = vector_cells.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_table_without_complete_vectors(spark):
    found = vector_cells.cluster(spark.createDataFrame([(1, None, "x", 1), (2, [1.0], "y", 2)], SCHEMA))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert found.count() == 0


def test_most_vectors_are_decided_by_their_cells():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-40, 40, (16, 64))
    x = centroids[rng.integers(16, size=3000)] + rng.integers(-6, 7, (3000, 64))
    edges = np.sort(rng.integers(-40, 40, (64, 15)), axis=1)
    low, high = np.hstack([np.full((64, 1), -60), edges]), np.hstack([edges - 1, np.full((64, 1), 60)])
    found, compared = vector_cells.nearest(x, vector_cells.cells_of(x, low), centroids,
                                           vector_cells.interval_tables(centroids, low, high))
    assert (found == ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert compared < 300
