import hashlib
import math

import numpy as np
import pytest
from epitrend.llm.centroid_clusters import VantageTree, cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, vector int"


def rows(seed, n, length, spread):
    """Made-up vectors around few places, so that many distances tie."""
    rng = np.random.default_rng(seed)
    places = rng.integers(-spread, spread + 1, (5, length))
    return [(i, ((places[rng.integers(5)] + rng.integers(-1, 2, length)) / 64 + 0.001).tolist(), None, "x", 1) for i in range(n)]


ODD = [(900, None, 1, "x", 1), (901, [], 1, "x", 1), (902, [1.0], 1, "x", 1), (903, [float("nan")] * 6, 1, "x", 1), (904, [1.0] * 5 + [None], 1, "x", 1), (905, [float("inf")] * 6, 1, "x", 1)]


def plain(table, clusters, rounds, length):
    """The same clustering with Python integers."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in table if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [(nearest(v)[1], v) for _, v in kept]
        centroids = [
            [sum(x) // len(x) for x in zip(*[v for c, v in own if c == k])] if any(c == k for c, _ in own) else old
            for k, old in enumerate(centroids)
        ]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_search_finds_the_smallest_number_of_the_nearest_centroids():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 16, 60):
        for spread in (1, 3, 10**6):
            centroids, vectors = rng.integers(-spread, spread + 1, (size, 4)), rng.integers(-spread, spread + 1, (300, 4))
            away = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            chosen, distance, _ = VantageTree.build(centroids).find(vectors)
            assert (chosen == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_search_leaves_out_far_regions():
    rng = np.random.default_rng(4)
    centroids = np.repeat(rng.integers(-10**5, 10**5, (8, 6)), 8, axis=0) + rng.integers(-9, 10, (64, 6))
    vectors = centroids[rng.integers(0, 64, 500)] + rng.integers(-3, 4, (500, 6))
    assert VantageTree.build(centroids).find(vectors)[2] < 500 * 64 / 2


@pytest.mark.parametrize("seed, n, clusters, rounds, spread", [(1, 150, 7, 3, 2), (2, 120, 16, 2, 40), (3, 4, 9, 3, 5)])
def test_clusters_equal_plain_integers(spark, seed, n, clusters, rounds, spread):
    table = rows(seed, n, 6, spread) + ODD
    table.append(table[0])
    found, centroids = cluster_vectors(spark.createDataFrame(table, SCHEMA), clusters, rounds, 6)
    assert (sorted(map(tuple, found.collect())), centroids.tolist()) == plain(table, clusters, rounds, 6)


def test_report_adds_up_and_empty_tables(spark, out_dir):
    table = rows(9, 90, 64, 30)
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{out_dir}/a/embeddings.parquet")
    want, centroids = plain(table, 16, 3, 64)
    for r in embedding_clusters(spark, f"{out_dir}/a").collect():
        assert (r.vec_id, r.cluster, r.distance) in want
        assert (r.cluster_inertia, r.inertia) == (sum(d for _, c, d in want if c == r.cluster), sum(d for *_, d in want))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    spark.createDataFrame(ODD, SCHEMA).write.parquet(f"{out_dir}/b/embeddings.parquet")
    assert embedding_clusters(spark, f"{out_dir}/b").count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 6, 1, "x", 1)], SCHEMA), length=6)
