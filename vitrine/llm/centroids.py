"""Clustering of vectors around centroids, in exact whole numbers.

Vectors are scaled and rounded down to integers, so a run gives the same clusters on any
number of machines.  The nearest centroid is found by a tournament: for every pair of
centroids the plane halfway between them is known beforehand as an integer normal and a
threshold, and one product with the normal tells which of the two is nearer.  With k
centroids a vector needs k - 1 such tests and a single distance, that to the winner.

A round adds up each cluster inside the tasks; only k sums leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.operators.lineage import materialized

DIMENSIONS = 64
SCALE = 256
_ROWS = 2048  # vectors compared at once, so that they stay in the processor's cache
_EXACT = 1 << 22  # up to this size, sums of 64 products are exact as doubles
_LARGEST = 1 << 28  # squared distances of larger components exceed a BIGINT


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, vectors) of the usable vectors in a list column, scaled and rounded down.

    Vectors of another length, or with a null, NaN or infinite component, are left out.
    """
    rows = np.flatnonzero(pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    vectors = np.floor(values[finite] * scale)
    if vectors.size and np.abs(vectors).max() > _LARGEST:
        raise ValueError(f"a vector has a component beyond {_LARGEST // scale}")
    return rows[finite], vectors


class Bisectors:
    """The planes between k centroids; ``nearest`` finds the nearest centroid of vectors."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        small = not centroids.size or np.abs(centroids).max() <= _EXACT
        self._tables = {kind: self._planes(centroids.astype(kind)) for kind in ([float, object] if small else [object])}

    @staticmethod
    def _planes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centroids, normals and thresholds: b is nearer than a where normal[a, b] . x > threshold[a, b]."""
        squares = (points * points).sum(axis=1)
        return points, 2 * (points[None] - points[:, None]), squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each vector's nearest centroid; ties go to the smaller number."""
        kind = float if float in self._tables and (not vectors.size or np.abs(vectors).max() <= _EXACT) else object
        points, normals, thresholds = self._tables[kind]
        if kind is object:  # Python's own integers have no limit
            vectors = vectors.astype(np.int64).astype(object)
        winner = np.zeros(len(vectors), np.int64)
        distance = np.zeros(len(vectors), np.int64)
        for at in range(0, len(vectors), _ROWS):
            block, best = vectors[at:at + _ROWS], winner[at:at + _ROWS]
            for rival in range(1, len(points)):
                side = np.einsum("ij,ij->i", normals[best, rival], block)
                best[side > thresholds[best, rival]] = rival
            apart = block - points[best]
            distance[at:at + _ROWS] = np.einsum("ij,ij->i", apart, apart)
        return winner, distance


def first_centroids(vectors: DataFrame, k: int, seed: str, dimensions: int, scale: int) -> np.ndarray:
    """The k usable vectors whose ids have the smallest hashes, in their order."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = whole_vectors(batch.column("_vector"), dimensions, scale)
            flat = pa.array(found.astype(np.int64).ravel())
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * dimensions)
            yield pa.RecordBatch.from_pydict({"hash": batch.column("_hash").take(pa.array(rows)),
                                              "vector": pa.ListArray.from_arrays(offsets, flat)})

    keyed = vectors.select(F.sha2(F.concat(F.lit(seed), F.col("_key").cast("string")), 256).alias("_hash"), "_vector")
    first = (keyed.mapInArrow(usable, "hash string, vector array<bigint>")
             .orderBy(F.col("hash").asc_nulls_last(), "vector").limit(k).collect())
    return np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)


def moved(vectors: DataFrame, planes: Bisectors, dimensions: int, scale: int) -> np.ndarray:
    """Centroids at the means of their vectors, rounded down; one without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(planes.centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            _, found = whole_vectors(batch.column("_vector"), dimensions, scale)
            number, _ = planes.nearest(found)
            order = np.argsort(number, kind="stable")
            present, start = np.unique(number[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(found[order].astype(np.int64), start, axis=0)
                counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        place = np.tile(np.arange(dimensions), len(used))
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(used, dimensions), "place": place,
                                          "count": np.repeat(counts[used], dimensions), "sum": sums[used].ravel()})

    parts = vectors.select("_vector").mapInArrow(add_up, "cluster bigint, place bigint, count bigint, sum bigint")
    totals = parts.groupBy("cluster", "place").agg(
        F.sum("count").alias("count"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect()
    centroids = planes.centroids.copy()
    for row in totals:
        centroids[row["cluster"], row["place"]] = int(row["sum"]) // row["count"]
    return centroids


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, seed: str = "2:", key: str = "vec_id",
                    vector: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Cluster of every usable vector: the key, cluster, distance, cluster_inertia, inertia, centroid.

    ``centroid`` is the final centroid's integer components, ``distance`` the squared distance
    to it; the inertias add the distances up over the cluster and over all vectors.  A vector
    is usable if it has ``dimensions`` components, none null, NaN or infinite; others aren't
    listed.  Repeated rows count each time; a null key has no hash and starts no cluster while
    there are other vectors.  With fewer vectors than ``k`` there are fewer clusters, and a
    component beyond a million is an error.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"))
    planes = Bisectors(first_centroids(vectors, k, seed, dimensions, scale))
    for _ in range(rounds if len(planes.centroids) else 0):
        planes = Bisectors(moved(vectors, planes, dimensions, scale))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = whole_vectors(batch.column("_vector"), dimensions, scale)
            number, distance = planes.nearest(found)
            yield pa.RecordBatch.from_pydict({"key": batch.column("_key").take(pa.array(rows)),
                                              "cluster": number.astype(np.int32), "distance": distance})

    kind = vectors.schema["_key"].dataType.simpleString()
    assigned = materialized(vectors.mapInArrow(assign, f"key {kind}, cluster int, distance bigint"))
    inertia = {row["cluster"]: row["inertia"] for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(number, inertia[number], sum(inertia.values()), planes.centroids[number].tolist()) for number in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return (assigned.join(F.broadcast(clusters), "cluster")  # at most k rows
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def run_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with its centroid named by a hash of its components."""
    clustered = cluster_vectors(read_corpus(spark, base_dir, "embeddings"))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
