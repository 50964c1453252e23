"""Clustering, against a plain version that holds every vector against every centroid."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from flowtables.llm import jobs
from flowtables.llm.clustering import cluster_vectors, nearest
from flowtables.llm.shared import read_corpus


def plain_nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))


def plain_clusters(rows, k, rounds, size, scale):
    """``{key: [(cluster, distance, cluster's sum, sum, centroid)]}``"""
    kept = [(key, [math.floor(scale * x) for x in v]) for key, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    for _ in range(rounds):
        near = [plain_nearest(v, centroids)[1] for _, v in kept]
        for c in range(len(centroids)):
            if members := [v for (_, v), n in zip(kept, near) if n == c]:
                centroids[c] = [sum(xs) // len(members) for xs in zip(*members)]
    near = [plain_nearest(v, centroids) for _, v in kept]
    found = {}
    for (key, _), (d, c) in zip(kept, near):
        found.setdefault(key, []).append(
            (c, d, sum(e for e, o in near if o == c), sum(e for e, _ in near), centroids[c]))
    return found


def test_search_finds_the_nearest_centroid_and_breaks_ties():
    rng = np.random.default_rng(5)
    for k, spread in ((1, 3), (2, 2), (9, 2), (30, 40)):  # narrow spreads give many ties and equal centroids
        centroids, vectors = rng.integers(-spread, spread, (k, 3)), rng.integers(-spread, spread, (400, 3))
        clusters, distances = nearest(vectors, centroids)
        assert [(d, c) for c, d in zip(clusters, distances)] == [plain_nearest(v, centroids) for v in vectors]
    assert nearest(np.zeros((0, 3), np.int64), np.zeros((2, 3), np.int64))[0].size == 0


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(6)
    # Made-up vectors, some unusable, one repeated.
    rows = [(i, v) for i, v in enumerate(np.round(rng.normal(size=(60, 2)), 1).tolist())]
    rows += [(60, None), (61, []), (62, [1.0]), (63, [1.0, None]), (64, [math.nan, 0.0]), (65, [math.inf, 0.0]), rows[3],
             rows[3], (66, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "id long, x array<double>").repartition(3)
    df = df.withColumns({c: F.lit("y") for c in ("cluster", "v", "distance")})
    for k in (4, 100):
        found = {}
        for r in cluster_vectors(df, "id", "x", k=k, size=2, scale=10).collect():
            found.setdefault(r.id, []).append((r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid))
        assert found == plain_clusters(rows, k, 3, 2, 10)
    assert cluster_vectors(df.limit(0), "id", "x", size=2).count() == 0


def test_embedding_job(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in read_corpus(spark, sf0001, "embeddings").collect()]
    expected = plain_clusters(rows, 16, 3, 64, 64)
    found = jobs.embedding_clusters(spark, sf0001).collect()
    assert len(found) == sum(map(len, expected.values()))
    for r in found:
        *numbers, centroid = expected[r.vec_id][0]
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        assert [r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256] == [*numbers, digest]
