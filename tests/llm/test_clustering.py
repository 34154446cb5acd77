"""Clustering against a plain scan of all centroids in every round."""

import hashlib

import numpy as np
import pytest

from logweave.llm.clustering import cluster_vectors, nearer_by


def _plain(ids, x, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = x[first]

    def assign():
        squared = ((x[:, None] - centroids[None]) ** 2).sum(2)
        return squared.argmin(1), squared.min(1)

    for _ in range(rounds):
        near, _d = assign()
        centroids = np.array([x[near == i].sum(0) // (near == i).sum() if (near == i).any() else c for i, c in enumerate(centroids)])
    return (*assign(), centroids)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_a_plain_scan(spark, spread):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(7, 6))[rng.integers(0, 7, 400)] + spread * rng.normal(size=(400, 6))).astype(np.float32)
    vectors[50:90] = vectors[0]  # copies, which tie everywhere
    rows = [(i, [float(v) for v in x], "x", 0) for i, x in enumerate(vectors)]
    odd = [(900, None), (901, [1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [None] * 6)]
    df = spark.createDataFrame(rows + [(*o, None, None) for o in odd], "vec_id long, embedding array<float>, cluster string, id int")
    got = {r.vec_id: r for r in cluster_vectors(df, size=6, clusters=9, rounds=5).collect()}
    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    near, distance, centroids = _plain(list(range(400)), x, 9, 5)
    assert {i: (r.cluster, r.distance, r.centroid) for i, r in got.items()} == {
        i: (near[i], distance[i], centroids[near[i]].tolist()) for i in range(400)
    }
    assert all(r.inertia == distance.sum() and r.cluster_inertia == distance[near == r.cluster].sum() for r in got.values())


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [-1.0, 0.0]), (None, [0.5, 0.5])], "vec_id long, embedding array<double>")
    got = cluster_vectors(df, size=2, clusters=5).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0}
    assert cluster_vectors(df.limit(0), size=2).collect() == cluster_vectors(df, size=3).collect() == []


def test_no_vector_of_a_sphere_comes_nearer_than_said():
    rng = np.random.default_rng(9)
    saved = 0
    for _ in range(300):
        centre, old, new = rng.normal(size=(3, 5)) * rng.uniform(0.1, 4, (3, 1))
        radius = rng.uniform(0, 3)
        ways = rng.normal(size=(2000, 5))
        points = centre + radius * ways / np.linalg.norm(ways, axis=1, keepdims=True)
        most = (np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)).max()
        said, path = nearer_by(centre, radius, old, new), np.linalg.norm(new - old)
        assert most <= said + 1e-9 and said <= path + 1e-9
        saved += said < 0.9 * path
    assert saved > 100
