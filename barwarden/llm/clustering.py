"""K-means clustering in exact integer arithmetic, with vectors assigned by pairwise bisector tests.

A vector x is nearer to centroid j than to centroid i if and only if ``2 (cj - ci) . x > |cj|^2 - |ci|^2``. The normal
and threshold are precomputed for every pair. Each vector starts at centroid 0 and its best match is tested against
the others in turn, so k - 1 sign tests find the nearest centroid, and only that distance is computed.

Each iteration scans the vectors once and shuffles only per-task partial sums. Results do not depend on partitioning.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.session import register_pickle_by_value
from barwarden.storage.workspace import materialise

# Every task holds the normals of all centroid pairs in memory, so cap them at 256 MB.
_MAX_NORMAL_COMPONENTS = 1 << 25
_VECTOR_BATCH_SIZE = 1024
_LONG_LIMIT = 1 << 63


@dataclass(frozen=True)
class Clustering:
    """``centroids`` by cluster index, and each vector's ``id``, ``cluster`` and squared ``distance`` in ``members``."""

    centroids: np.ndarray
    members: DataFrame

    def inertias(self) -> list[int | None]:
        """Return each cluster's sum of squared distances, or None for a cluster with a null distance."""
        inertia_expr = (
            "IF(count(distance) = count(*), sum(CAST(distance AS DECIMAL(38))), NULL)"
        )
        sums = dict(self.members.groupBy("cluster").agg(F.expr(inertia_expr)).collect())
        return [
            None if (inertia := sums.get(i, 0)) is None else int(inertia)
            for i in range(len(self.centroids))
        ]


@dataclass(frozen=True)
class Bisectors:
    """Normals and thresholds of the bisecting hyperplanes between each centroid and all lower-indexed centroids."""

    centroids: np.ndarray
    normals: list[np.ndarray]
    thresholds: list[np.ndarray]

    @classmethod
    def between(cls, centroids: np.ndarray) -> Self:
        """Compute the pairwise bisectors using the integer dtype of ``centroids``."""
        squared_norms = (centroids * centroids).sum(axis=1)
        indices = range(len(centroids))
        normals = [2 * (centroids[i] - centroids[:i]) for i in indices]
        return cls(
            centroids, normals, [squared_norms[i] - squared_norms[:i] for i in indices]
        )

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector. Ties go to the lower index."""
        nearest = np.zeros(len(vectors), np.int32)
        for candidate in range(1, len(self.centroids)):
            projections = np.einsum(
                "vc,vc->v", self.normals[candidate][nearest], vectors
            )
            nearest[projections > self.thresholds[candidate][nearest]] = candidate
        return nearest


def quantise(embedding: Column, dimensions: int, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Returns null if the length is not ``dimensions``, or if any component is null, NaN, infinite or overflows 64 bits.
    """
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    in_range = F.forall(scaled, lambda component: F.abs(component) < float(_LONG_LIMIT))
    return F.when(
        (F.size(embedding) == dimensions) & in_range,
        F.transform(scaled, lambda component: F.floor(component)),
    )


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, seed: int = 0
) -> Clustering:
    """Cluster rows of ``id`` and ``vector`` (an integer array) around ``k`` centroids.

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each iteration assigns every
    vector and updates the centroid of each non-empty cluster to its floored mean. A final pass reassigns all vectors.

    Ties go to the lower cluster index. With fewer than ``k`` vectors there is one centroid per vector, and empty input
    returns no rows. Null vectors, empty vectors and vectors with a null component are dropped; the rest must have the
    same length. Duplicate rows are counted separately, and rows with a null id are picked last as initial centroids.
    Arithmetic is exact at any magnitude, but a distance that overflows 64 bits is null. Other columns are ignored.
    """
    if k < 1 or rounds < 0:
        raise ValueError("clustering needs a centroid and cannot run backward")
    typed = vectors.selectExpr(
        "CAST(id AS BIGINT) AS id",
        "explode(array(CAST(vector AS ARRAY<BIGINT>))) AS vector",
    )
    valid_vectors = materialise(
        typed.where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"),
        "vectors",
    )
    sample_key = F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)
    initial_rows = (
        valid_vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64)
    if centroids.size * (len(centroids) - 1) // 2 > _MAX_NORMAL_COMPONENTS:
        raise ValueError(
            f"the bisectors of {len(centroids)} such centroids do not fit into a task"
        )
    register_pickle_by_value()
    for _ in range(rounds):
        new_centroids = _update_centroids(valid_vectors, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    members = valid_vectors.mapInArrow(
        lambda batches: _compute_memberships(batches, centroids),
        "id long, cluster int, distance long",
    )
    return Clustering(centroids, materialise(members, "clusters"))


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. The driver collects at most one row per centroid component."""
    schema = "cluster int, n long, totals array<decimal(38,0)>"
    partial_sums = vectors.select("vector").mapInArrow(
        lambda batches: _partial_cluster_sums(batches, centroids), schema
    )
    totals = (
        partial_sums.selectExpr("cluster", "n", "posexplode(totals)")
        .groupBy("cluster", "pos")
        .sum("col", "n")
    )
    means = centroids.copy()
    for cluster, dim, total, count in totals.collect():
        means[cluster, dim] = int(total) // count
    return means


def _assign_clusters(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of rows with their vectors and cluster assignments.

    Falls back to arbitrary-precision Python integers for blocks whose products could overflow 64 bits.
    """
    bisectors_by_dtype = {}
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
            block = batch[start : start + _VECTOR_BATCH_SIZE]
            if (block["vector"].value_lengths().to_numpy() != centroids.shape[1]).any():
                raise ValueError("the vectors are not all of one length")
            vectors = block["vector"].flatten().to_numpy().reshape(block.num_rows, -1)
            max_abs = max(
                abs(int(bound))
                for values in (vectors, centroids)
                for bound in (values.min(), values.max())
            )
            dtype = (
                np.int64
                if centroids.shape[1] * (2 * max_abs) ** 2 < _LONG_LIMIT
                else object
            )
            if dtype not in bisectors_by_dtype:
                bisectors_by_dtype[dtype] = Bisectors.between(centroids.astype(dtype))
            vectors = vectors.astype(dtype, copy=False)
            yield block, vectors, bisectors_by_dtype[dtype].winners(vectors)


def _partial_cluster_sums(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(centroids.shape, object)
    counts = np.zeros(len(centroids), np.int64)
    for _, vectors, clusters in _assign_clusters(batches, centroids):
        cluster_ids, sizes = np.unique(clusters, return_counts=True)
        totals[cluster_ids] += np.add.reduceat(
            vectors[np.argsort(clusters)], sizes.cumsum() - sizes
        ).astype(object)
        counts[cluster_ids] += sizes
    non_empty = np.flatnonzero(counts)
    decimal_totals = pa.array(totals[non_empty].tolist(), pa.list_(pa.decimal128(38)))
    yield pa.record_batch(
        {
            "cluster": non_empty.astype(np.int32),
            "n": counts[non_empty],
            "totals": decimal_totals,
        }
    )


def _compute_memberships(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block, vectors, clusters in _assign_clusters(batches, centroids):
        distances = ((vectors - centroids[clusters]) ** 2).sum(axis=1)
        is_overflow = distances >= _LONG_LIMIT
        distance = pa.array(
            np.where(is_overflow, 0, distances).astype(np.int64), mask=is_overflow
        )
        yield pa.record_batch(
            {"id": block["id"], "cluster": clusters, "distance": distance}
        )
