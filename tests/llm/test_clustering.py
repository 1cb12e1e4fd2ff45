"""Test clustering against a reference k-means that uses Python's arbitrary-precision integers."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwarden.llm.clustering import Bisectors, cluster_vectors, quantise
from tests.llm.documents import sorted_rows

EDGE_CASE_VECTORS = [
    *[(5, [1, 1, 1])] * 30,
    (None, [9, 9, 9]),
    (-1, None),
    (-2, []),
    (-3, [1, None, 1]),
]


def nearest_centroid(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(rows, k, rounds):
    rows = [
        (row_id, vector) for row_id, vector in rows if vector and None not in vector
    ]
    candidates = sorted(
        (row_id is None, sha256(f"0:{row_id}".encode()).hexdigest(), vector)
        for row_id, vector in rows
    )
    centroids = [vector for *_, vector in candidates[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[nearest_centroid(vector, centroids)[0]].append(vector)
        means = [
            [sum(values) // len(values) for values in zip(*members, strict=True)]
            for members in clusters
        ]
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    assignments = [
        (row_id, *nearest_centroid(vector, centroids)) for row_id, vector in rows
    ]
    return centroids, [
        (row_id, cluster, distance if distance < 2**63 else None)
        for row_id, cluster, distance in assignments
    ]


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "id long, vector array<long>").coalesce(3)
    return df.selectExpr(
        "*", "'extra' AS cluster", "'extra' AS distance", "'extra' AS n"
    )


def random_rows(count, max_abs, dimensions=3):
    rng = random.Random(max_abs)
    return [
        (row_id, [rng.randint(-max_abs, max_abs) for _ in range(dimensions)])
        for row_id in range(count)
    ]


def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2, 3, (30, 2))
    vectors = rng.integers(-4, 5, (500, 2))
    expected = [
        nearest_centroid(vector, centroids.tolist())[0] for vector in vectors.tolist()
    ]
    assert Bisectors.between(centroids).winners(vectors).tolist() == expected


@pytest.mark.parametrize(
    ("rows", "k", "rounds"),
    [
        (random_rows(4000, 100), 7, 3),
        ([*random_rows(40, 1), *EDGE_CASE_VECTORS], 30, 2),
        (
            [
                *random_rows(40, 2**31),
                (-1, [2**63 - 1] * 3),
                (-2, [2**63 - 2] * 3),
                (-3, [-(2**63)] * 3),
            ],
            4,
            2,
        ),
        ([(None, [1]), (1, [3]), (2, [3])], 5, 1),
        ([], 3, 1),
    ],
    ids=["many", "ties-and-odd-rows", "beyond-64-bits", "fewer-than-k", "empty"],
)
def test_clusters_match_reference_kmeans(spark, rows, k, rounds):
    centroids, assignments = reference_kmeans(rows, k, rounds)
    clustering = cluster_vectors(make_vectors_df(spark, rows), k, rounds)
    assert clustering.centroids.tolist() == centroids
    assert sorted_rows(clustering.members) == sorted_rows(assignments)
    distances_by_cluster = [
        [distance for _, cluster, distance in assignments if cluster == n]
        for n in range(len(centroids))
    ]
    assert clustering.inertias() == [
        None if None in distances else sum(distances)
        for distances in distances_by_cluster
    ]


def test_rejects_vectors_of_different_lengths(spark):
    with pytest.raises(Exception, match="one length"):
        cluster_vectors(make_vectors_df(spark, [(1, [1, 2]), (2, [1])]), k=1, rounds=1)


def test_quantise_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.5, -0.001],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
        [],
        None,
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert [
        row[0] for row in df.select(quantise(F.col("embedding"), 2, 256)).collect()
    ] == [[128, -1]] + [None] * 7
