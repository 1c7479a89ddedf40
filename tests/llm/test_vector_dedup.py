import math
import random

import numpy as np
import pytest
from epitrend.llm.components import connected_components
from epitrend.llm.vector_dedup import compare_codes, encode, near_vectors


def components(nodes, edges):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_equal_repeated_merging(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    apart = [(a, b) for a, b in edges if a != b]
    want = components({n for e in apart for n in e}, apart)
    assert sorted((r.node, r.component) for r in got) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def pairs_at(cosines, size, seed):
    """Rows of two matrices whose cosines are ``cosines``, at random lengths."""
    rng, n = np.random.default_rng(seed), len(cosines)
    base = rng.normal(size=(n, size))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.normal(size=(n, size))
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosines = np.array(cosines)[:, None]
    return base, (cosines * base + np.sqrt(1 - cosines**2) * side) * rng.uniform(1e-3, 1e3, size=(n, 1))


@pytest.mark.parametrize("size", [48, 2500])
def test_codes_decide_all_but_pairs_right_at_the_threshold(size):
    off = np.random.default_rng(2).choice([-1e-9, 1e-9, -1e-3, 1e-3], size=60)
    base, other = pairs_at(0.95 + off, size, 2)
    got = {(i, j): sure for part in compare_codes(encode(base), encode(other), 0.95) for i, j, sure in zip(*part)}
    assert got == {(i, i): off[i] == 1e-3 for i in range(60) if off[i] > -1e-3}


@pytest.mark.parametrize("tile_rows", [4096, 30])
def test_pairs_right_at_the_threshold_are_decided_in_double_precision(spark, tile_rows):
    off = np.random.default_rng(4).choice([-1e-9, 1e-9], size=50)
    base, other = pairs_at(0.95 + off, 48, 4)
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(100 + i, v.tolist()) for i, v in enumerate(other)] + [(200, other[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, tile_rows=tile_rows).collect()}
    for i in range(50):
        near, copies = off[i] > 0, int(i == 0)
        assert got[i] == (near * (1 + copies), i)
        assert got[100 + i] == (near + copies, i if near else 100 + i)


@pytest.mark.parametrize("tile_rows", [4096, 60, 25])
def test_links_and_groups_equal_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12))
    rows = []
    for i in range(220):
        vector = centres[rng.integers(30)] + rng.normal(size=12) * rng.choice([0, 0.2, 0.5])
        rows.append((i, [float(np.float32(x)) for x in vector]))
    rows += [(300, None), (301, [0.0] * 12), (302, [1.0, None] * 6), (303, [math.nan] * 12), (304, [math.inf] + [0.0] * 11)]
    rows += [(305, []), (306, [1.0, 2.0]), (307, [1.0, 2.0]), (5, rows[9][1])]
    good = {n: v for n, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}

    def cosine(a, b):
        return len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95

    edges = [(m, n) for m in good for n in good if m < n and cosine(good[m], good[n])]
    group = components(range(len(rows)), edges)
    want = []
    for n, (i, _) in enumerate(rows):
        least = min(rows[m][0] for m in range(len(rows)) if group[m] == group[n])
        want.append((i, sum(n in e for e in edges), least))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_vectors(table, tile_rows=tile_rows).collect())) == sorted(want)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
