"""Clusters of embeddings around centroids (k-means), exact in whole numbers.

Each vector is stored with its leading coordinates along the principal axes of the
table and the length of the rest.  The distance of two vectors is at least that of their
leading coordinates together with the difference of their rests, so most centroids are
ruled out by a few numbers.  Those that are left are measured in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch
from isobar.llm.whole_vectors import matrix, whole_numbers

# Coordinates along principal axes that are stored per vector.
LEADING = 16
BATCH = 2_048

ASSIGNED = "vec_id long, cluster int, distance long"
CLUSTERS = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield batch.slice(start, BATCH)


def _lengths(values: np.ndarray) -> np.ndarray:
    return (values**2).sum(axis=1)


@dataclass
class Centroids:
    """Centroids with their own leading coordinates and rests."""

    values: np.ndarray
    axes: np.ndarray

    def __post_init__(self):
        self.leading, self.rest = self.rotate(self.values)

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates along the axes, and the length of what they leave."""
        vectors = vectors.astype(np.float64)
        leading = vectors @ self.axes
        return leading, np.sqrt((_lengths(vectors) - _lengths(leading)).clip(0))

    def nearest(self, vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        own, theirs = _lengths(leading) + rest**2, _lengths(self.leading) + self.rest**2
        least = own[:, None] + theirs - 2 * (leading @ self.leading.T + rest[:, None] * self.rest)
        # Rounding grows with the lengths of the vectors; the bound gives way by more than that.
        least -= 1e-9 * (own[:, None] + theirs) + 1e-6
        cluster = least.argmin(axis=1)
        distance = _lengths(vectors - self.values[cluster])
        for other, centroid in enumerate(self.values):
            near = np.flatnonzero(least[:, other] <= distance)
            exact = _lengths(vectors[near] - centroid)
            better = (exact < distance[near]) | ((exact == distance[near]) & (other < cluster[near]))
            cluster[near[better]], distance[near[better]] = other, exact[better]
        return cluster, distance

    def of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of a stored batch, their clusters and distances."""
        vectors = matrix(batch.column("vector"))
        leading = batch.column("leading").flatten().to_numpy().reshape(len(vectors), -1)
        return vectors, *self.nearest(vectors, leading, batch.column("rest").to_numpy())


def _total(rows: DataFrame, add_up: Callable, number: str) -> list:
    """Sums over all rows, by two keys; every task adds up its own rows first."""
    sums = rows.mapInArrow(add_up, f"a int, b int, total {number}")
    return sums.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()


def _table_of(sums: np.ndarray) -> pa.RecordBatch:
    a, b = np.indices(sums.shape, np.int32)
    return pa.record_batch([a.ravel(), b.ravel(), sums.ravel()], ["a", "b", "total"])


def _principal_axes(rows: DataFrame, width: int) -> np.ndarray:
    """The directions in which the vectors are longest, from the products of all components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in _batches(batches):
            vectors = matrix(batch.column("vector")).astype(np.float64)
            sums += vectors.T @ vectors
        yield _table_of(sums)

    sums = np.zeros((width, width))
    for a, b, total in _total(rows.select("vector"), products, "double"):
        sums[a, b] = total
    return np.linalg.eigh(sums)[1][:, ::-1][:, :LEADING].copy()


def _moved(stored: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centroids.values.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), np.int64)
        for batch in _batches(batches):
            vectors, cluster, _ = centroids.of(batch)
            np.add.at(sums[:, :width], cluster, vectors)
            sums[:, width] += np.bincount(cluster, minlength=k)
        yield _table_of(sums)

    sums = np.zeros((k, width + 1), np.int64)
    for a, b, total in _total(stored, add_up, "long"):
        sums[a, b] = total
    filled = sums[:, width] > 0
    values = centroids.values.copy()
    values[filled] = sums[filled, :width] // sums[filled, width:]
    return Centroids(values, centroids.axes)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` of k-means.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers).  Distances are
    squared Euclidean ones of the embeddings in whole numbers (:func:`whole_numbers`).  The
    centroids start as the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256; equally
    near ones go by their number.  Returns one row per vector: ``vec_id, cluster,
    distance``, the distances added up over the cluster (``cluster_inertia``) and the table
    (``inertia``), and ``centroid_sha256``, which tells whether two results have the same centroid.

    Vectors without exactly ``width`` usable components are left out.  With fewer than ``k``
    vectors each starts a centroid; without any the result is empty.  Repeated rows are
    clustered each.  Only centroids and sums, ``k`` times ``width`` numbers, reach the driver.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-clusters")
    rows = vectors.select("vec_id", whole_numbers("embedding").alias("vector")).where(F.size("vector") == width)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(chance, "vector").limit(k).select("vector").collect()
    if not first:
        return spark.createDataFrame([], f"{ASSIGNED}, {CLUSTERS.partition(', ')[2]}")
    centroids = Centroids(np.array([r.vector for r in first], np.int64), _principal_axes(rows, width))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            leading, rest = centroids.rotate(matrix(batch.column("vector")))
            ends = np.arange(len(leading) + 1, dtype=np.int32) * leading.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, leading.ravel()), rest], ["vec_id", "vector", "leading", "rest"])

    stored = scratch.write(rows.mapInArrow(rotate, "vec_id long, vector array<int>, leading array<double>, rest double"), "rotated")
    for _ in range(rounds):
        centroids = _moved(stored, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            _, cluster, distance = centroids.of(batch)
            yield pa.record_batch([batch.column("vec_id"), cluster.astype(np.int32), distance], ["vec_id", "cluster", "distance"])

    assigned = scratch.write(stored.mapInArrow(assign, ASSIGNED), "assigned")
    scratch.drop("rotated")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids.values]
    clusters = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()], CLUSTERS)
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
