"""Clusters against k-means in plain Python."""

import hashlib
import math

import numpy as np
import pytest

from radlens.llm import centroid_clustering
from radlens.llm.centroid_clustering import cluster_vectors


def plain_kmeans(rows, count, rounds, seed, size):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    rank = sorted(whole, key=lambda r: hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in rank[:count]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in whole]
    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(whole, near) if cluster == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    return centroids, sorted((i or -1, cluster, distance) for (i, _), (distance, cluster) in zip(whole, assign()))


@pytest.mark.parametrize("size", [3, 16])
def test_equals_plain_kmeans(spark, size):
    random = np.random.default_rng(size)
    # made up for the test: a coarse grid with many ties, repeated vectors and rows that take no part
    rows = [(i, (random.integers(-3, 4, size) / (1 if i % 2 else 1000)).tolist()) for i in range(300)]
    rows += [(i, rows[i][1]) for i in range(20)] + [(None, [0.5] * size), (400, None), (401, []), (402, [1.0] * (size + 1)),
                                                   (403, [math.nan] + [0.0] * (size - 1)), (404, [None] + [0.0] * (size - 1)), (405, [math.inf] * size)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, id string, cluster int")
    found = cluster_vectors(frame, count=5, rounds=4, size=size)
    centroids, expected = plain_kmeans(rows, 5, 4, 3, size)
    assert found.centroids.tolist() == centroids
    assert sorted((r.id or -1, r.cluster, r.distance) for r in found.assignments().collect()) == expected
    assert sum(found.inertia) == sum(d for *_, d in expected) and sum(found.counts) == len(expected)


def test_the_bound_rules_out_and_loses_nothing():
    random = np.random.default_rng(1)
    vectors = random.integers(-500, 500, (2000, 8)) * np.array([100, 50, 20, 5, 1, 1, 1, 1])
    centroids = vectors[:6]
    middle = vectors.mean(0)
    rotation = centroid_clustering.Rotation(middle, np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1][:, :2])
    cluster, distance = centroid_clustering.nearest(vectors, *rotation.project(vectors), centroids, rotation)
    full = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (cluster == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert len(cluster_vectors(frame, size=2).centroids) == 2
    nothing = cluster_vectors(frame.limit(0), size=2)
    assert nothing.inertia == [] and nothing.assignments().count() == 0
