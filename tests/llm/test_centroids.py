"""Clusters against a plain loop over all distances; the vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from vitrine.llm.centroids import Bisectors, cluster_vectors


def by_all_distances(rows, k, rounds, size):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [kept[i] for i, (_, m) in found.items() if m == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = [sum(d for d, m in found.values() if m == n) for n in range(len(centroids))]
    return {(i, n, d, inertia[n], sum(inertia), tuple(centroids[n])) for i, (d, n) in found.items()}


def made_up(scale):
    rng = random.Random(int(scale))
    middles = [[rng.gauss(0, scale) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2 * scale) for x in middles[i % 5]]) for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(200, 260)]  # many equal vectors
    return rows + [(300, None), (301, []), (302, [1.0] * 3), (303, [1.0, None, 1.0, 1.0]),
                   (304, [1.0, float("nan"), 1.0, 1.0]), (305, [float("inf")] * 4)]


@pytest.mark.parametrize("scale", [1.0, 90_000.0])
def test_equals_all_distances(spark, scale):
    rows = made_up(scale)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr(
        "*", "1 as cluster", "'x' as distance").repartition(5)
    got = cluster_vectors(vectors, k=7, rounds=4, dimensions=4).collect()
    assert {(*r[:5], tuple(r.centroid)) for r in got} == by_all_distances(rows, 7, 4, 4)
    assert len(got) == 210


def test_ties_go_to_the_smaller_number():
    planes = Bisectors(np.array([[0, 0], [4, 0], [4, 0], [2, 2]]))
    assert planes.nearest(np.array([[2.0, 0.0], [4.0, 0.0], [2.0, 1.0]]))[0].tolist() == [0, 1, 3]


def test_few_or_no_vectors(spark):
    rows = [(None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(vectors, dimensions=2).collect()), key=str) == [
        (2, 0, 0, 0, 0, [256, 0]), (2, 0, 0, 0, 0, [256, 0]), (None, 0, 0, 0, 0, [256, 0])]
    assert cluster_vectors(vectors.limit(0), dimensions=2).count() == 0
    with pytest.raises(Exception, match="component"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], vectors.schema), dimensions=2).count()
