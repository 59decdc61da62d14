"""Exact k-means over integer vectors, with most distances ruled out in a rotated space.

Vectors are turned into integers, so that every distance and every mean is
exact whatever the order of the rows. Principal components of all vectors give
a rotation. A vector is stored with its first few rotated coordinates and the
length of the rest. For a vector and a centroid, the squared distance of the
first coordinates plus the squared difference of the two lengths is never more
than their true squared distance. Only centroids whose bound doesn't exceed the
best distance found so far are measured in full, in integers.

A round is one pass over the stored vectors; what comes back to the driver are
sums per centroid and component, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table, settled

CENTROIDS, ROUNDS, SEED = 8, 10, 3
SIZE, SCALE = 64, 1024
LEADING = 12
LARGEST = 1 << 26  # of a scaled component, so that distances fit in 64 bits
VECTORS = "id long, vector binary"


def _whole_vectors(size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids and integers of the vectors that have ``size`` components, all of them finite."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            right = np.flatnonzero(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == size)
            values = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            finite = np.isfinite(values).all(1)  # a null component is read as NaN
            whole = np.floor(values[finite] * scale)
            if (np.abs(whole) > LARGEST).any():
                raise ValueError(f"vector components beyond {LARGEST // scale} are not supported")
            rows = [v.tobytes() for v in whole.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(right[finite])), pa.array(rows, pa.binary())], ["id", "vector"])
    return run


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64).reshape(-1, size)


@dataclass
class Rotation:
    """The middle of all vectors and the directions in which they vary most."""

    middle: np.ndarray
    axes: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of every vector and the length of what they leave out."""
        moved = vectors - self.middle
        leading = moved @ self.axes
        return leading, np.linalg.norm(moved - leading @ self.axes.T, axis=1)


def _moments(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            vectors = np.pad(_matrix(batch.column("vector"), size).astype(float), ((0, 0), (0, 1)), constant_values=1)
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])
    return run


def learn_rotation(vectors: DataFrame, size: int, leading: int = LEADING) -> Rotation:
    """Principal components from the second moments of all vectors."""
    sums = vectors.mapInArrow(_moments(size), "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    moments = np.zeros((size + 1) ** 2)
    moments[sums["place"]] = sums["total"]
    moments = moments.reshape(size + 1, size + 1)
    count = max(moments[-1, -1], 1)
    middle = moments[-1, :-1] / count
    _, axes = np.linalg.eigh(moments[:-1, :-1] / count - np.outer(middle, middle))
    return Rotation(middle, axes[:, ::-1][:, :leading])


def _projected(rotation: Rotation) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotation.project(_matrix(batch.column("vector"), len(rotation.middle)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in leading], pa.binary()), pa.array(rest)],
                                             ["id", "vector", "leading", "rest"])
    return run


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it; the smaller number wins a tie."""
    c_leading, c_rest = rotation.project(centroids)
    bound = ((leading[:, None] - c_leading) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2
    # the bound is computed in floating point: allow for its rounding
    bound -= 1e-9 * (((leading**2).sum(1) + rest**2)[:, None] + (c_leading**2).sum(1) + c_rest**2) + 1e-6
    cluster = bound.argmin(1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, number] <= distance) & (first != number))
        own = ((vectors[left] - centroid) ** 2).sum(1)
        closer = (own < distance[left]) | ((own == distance[left]) & (number < cluster[left]))
        cluster[left[closer]], distance[left[closer]] = number, own[closer]
    return cluster, distance


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector"), centroids.shape[1])
    leading = np.frombuffer(b"".join(batch.column("leading").to_pylist())).reshape(len(vectors), -1)
    return vectors, *nearest(vectors, leading, batch.column("rest").to_numpy(), centroids, rotation)


def _sums(centroids: np.ndarray, rotation: Rotation) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per centroid: the sum of its vectors' components, their number and the sum of their distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            vectors, cluster, distance = _assigned(batch, centroids, rotation)
            np.add.at(total, cluster, np.concatenate([vectors, np.ones((len(vectors), 1), np.int64), distance[:, None]], 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])
    return run


@dataclass
class Clustering:
    """Centroids, and what a pass with them found: vectors and summed squared distances of each."""

    centroids: np.ndarray
    counts: list[int]
    inertia: list[int]
    rotation: Rotation
    vectors: DataFrame

    def assignments(self) -> DataFrame:
        """``id``, ``cluster`` and ``distance`` (squared) of every vector."""
        centroids, rotation = self.centroids, self.rotation

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, cluster, distance = _assigned(batch, centroids, rotation)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])
        return self.vectors.mapInArrow(run, "id long, cluster int, distance long")


def cluster_vectors(frame: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = CENTROIDS,
                    rounds: int = ROUNDS, seed: int = SEED, size: int = SIZE, scale: int = SCALE) -> Clustering:
    """``rounds`` rounds of k-means over all vectors of ``size`` finite components.

    Components become ``floor(scale * x)``; vectors with a null, infinite or
    missing component take no part. The first centroids are the ``count``
    vectors whose ids have the smallest SHA-256 of ``seed:id``. A round
    assigns every vector and moves each centroid that has any to the floor of
    its vectors' mean. Fewer vectors than ``count`` give as many centroids;
    repeated rows count as often as they occur. A null id is hashed as an empty one.
    """
    whole = settled(frame.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
                    .mapInArrow(_whole_vectors(size, scale), VECTORS), "vectors")
    rotation = learn_rotation(whole, size)
    vectors = settled(whole.mapInArrow(_projected(rotation), f"{VECTORS}, leading binary, rest double"), "rotated")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(count).select("vector").toArrow()
    centroids = _matrix(first.column("vector").combine_chunks(), size)
    for step in range(rounds + 1):
        sums = {r.place: r.total for r in vectors.mapInArrow(_sums(centroids, rotation), "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()} if len(centroids) else {}
        totals = [[sums.get(k * (size + 2) + i, 0) for i in range(size + 2)] for k in range(len(centroids))]
        if step < rounds:
            centroids = np.array([[x // t[size] for x in t[:size]] if t[size] else c for c, t in zip(centroids.tolist(), totals)],
                                 np.int64).reshape(-1, size)
    return Clustering(centroids, [t[size] for t in totals], [t[size + 1] for t in totals], rotation, vectors)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its centroid's digest and the summed distances."""
    found = cluster_vectors(corpus_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    clusters = spark.createDataFrame(list(zip(range(len(digests)), found.inertia, digests)),
                                     "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.assignments().join(F.broadcast(clusters), "cluster").select(  # one row per centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        "centroid_sha256")
