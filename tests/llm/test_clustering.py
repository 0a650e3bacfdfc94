"""Clusters of small whole-number vectors against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaylake.llm.clustering import LIMIT, cluster_vectors


def _expected(data, clusters, rounds):
    """Centroids start as the first rows; each vector goes to the first of the nearest ones."""
    centroids = data[:clusters].copy()
    for number in range(rounds + 1):
        distances = ((data[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if number < rounds:
            for cluster in set(nearest):
                own = data[nearest == cluster]
                centroids[cluster] = own.sum(0) // len(own)
    return nearest, distances.min(1), centroids


@pytest.mark.parametrize("dimensions, size, spread", [(5, 400, 3), (4, 9000, 1000), (1, 30, 4)])
def test_clusters_equal_numpy(spark, dimensions, size, spread):
    data = np.random.default_rng(3).integers(-spread, spread, (size, dimensions))
    vectors = spark.createDataFrame([(number, row.tolist()) for number, row in enumerate(data)],
                                    "vec_id long, vector array<long>").repartition(3)
    found, centroids = cluster_vectors(vectors, dimensions, 7, F.col("vec_id"), 4)
    nearest, distance, means = _expected(data, 7, 4)
    assert {tuple(row) for row in found.collect()} == set(
        zip(range(size), nearest.tolist(), distance.tolist()))
    assert (centroids == means).all()


def test_odd_rows(spark):
    rows = [(1, [1, 1], 0), (1, [1, 1], 0), (None, [9, 9], 0), (2, None, 0), (3, [1], 0), (4, [1, None], 0),
            (5, [1, LIMIT], 0), (6, [LIMIT - 1, 1 - LIMIT], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster int")
    found, centroids = cluster_vectors(vectors, 2, 9, F.col("vec_id"), 2)
    assert sorted((row.vec_id or 0, row.cluster, row.distance) for row in found.collect()) == [
        (0, 3, 0), (1, 0, 0), (1, 0, 0), (6, 2, 0)]
    assert len(centroids) == 4
    empty, none = cluster_vectors(vectors.limit(0), 2, 9, F.col("vec_id"), 2)
    assert (empty.count(), len(none)) == (0, 0)


def test_distances_at_the_limit_are_exact(spark):
    corners = [(1, [LIMIT - 1] * 64), (2, [1 - LIMIT] * 64)]
    vectors = spark.createDataFrame(corners, "vec_id long, vector array<long>")
    found, _ = cluster_vectors(vectors, 64, 1, F.col("vec_id"), 0)
    assert {row.vec_id: row.distance for row in found.collect()} == {1: 0, 2: 64 * (2 * LIMIT - 2) ** 2}
