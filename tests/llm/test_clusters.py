"""Clusters equal a plain k-means over all centroids, and odd vectors are left out."""

import hashlib
import math
import random

import numpy as np
import pytest

from starlens.llm.clusters import LARGEST, Centroids, cluster_vectors, embedding_clusters


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = {
        i: [math.floor(256 * x) for x in v]
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


@pytest.mark.parametrize("spread", [0.01, 1.0, 300.0])
def test_clusters_equal_plain_search(spark, spread):
    rng = random.Random(spread)
    rows = [(i, [rng.gauss(i % 5, spread) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)]
    rows += [(900, None), (901, [1.0] * 7), (902, [None] * 8), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found, centroids = cluster_vectors(frame, dimensions=8, clusters=12, rounds=3)
    wanted, plain = plain_clusters(rows, 12, 3, 8)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == wanted
    assert centroids.tolist() == plain


def test_nearest_is_exact_for_large_and_equal_values():
    rng = np.random.default_rng(1)
    for top in (2, 1000, LARGEST):
        centroids = rng.integers(-top, top, (40, 64))
        centroids[7] = centroids[3]
        vectors = np.concatenate([rng.integers(-top, top, (200, 64)), centroids, centroids + 1])
        distances = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        cluster, distance = Centroids(centroids).nearest(vectors)
        assert (cluster == distances.argmin(axis=1)).all()
        assert (distance == distances.min(axis=1)).all()


def test_empty_tables_and_clashing_columns(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, cluster string, components int, id string"
    for name, rows in {"none": [], "few": [(1, [0.5] * 64, "x", 3, "y"), (2, [1e30] * 64, None, None, None)]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = embedding_clusters(spark, f"{tmp_path}/{name}").collect()
        assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in found] == [(r[0], 0, 0, 0) for r in rows[:1]]
