import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from epitrend.llm import lexical_search
from epitrend.llm.lexical_search import BallTree, Postings, benchmark_matches, search_documents
from tests.llm.rows import ODD, frame

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id string, text string, rank int"


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain(docs, queries, top):
    """Every document scored for every query."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    words = sum(c.total() for _, c in counts)
    out = []
    for name, text in queries:
        found = []
        for i, c in counts:
            if c:
                m = 100 - 50 + 50 * c.total() * n_docs // words
                weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in o for _, o in counts) + 1)))
                found.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c), i))
        out += [(name, k, i, -s) for k, (s, i) in enumerate(sorted(f for f in found if f[0])[:top], 1)]
    return sorted(out)


def tables(seed, n):
    rng = random.Random(seed)
    word = lambda: rng.choice(["W", "é", "x-"]) + str(min(rng.randrange(300), rng.randrange(300)))
    text = lambda size: " ".join(word() for _ in range(size))
    docs = [text(rng.randrange(1, 60)) for _ in range(n)]
    docs += docs[:40] + ODD  # copies tie
    return docs, [(f"q{i}", text(rng.randrange(1, 12))) for i in range(9)] + [("none", None), ("blank", "-- !"), ("q0", docs[0]), ("far", "neverseen")]


@pytest.mark.parametrize("seed, n, top, block, leaf, cells", [(1, 300, 50, 4096, 32, 4_000_000), (2, 250, 3, 64, 4, 60), (3, 30, 7, 5, 1, 1)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, seed, n, top, block, leaf, cells):
    for name, value in (("BLOCK_DOCUMENTS", block), ("LEAF_DOCUMENTS", leaf), ("WEIGHTS_AT_ONCE", cells)):
        monkeypatch.setattr(lexical_search, name, value)
    docs, queries = tables(seed, n)
    ids = list(range(len(docs)))
    random.Random(seed).shuffle(ids)
    items = spark.createDataFrame([(*q, 1) for q in queries], ITEMS)
    got = search_documents(frame(spark, docs, ids), items, top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(list(zip(ids, docs)), queries, top)


def test_bounds_hold_and_leave_out_balls():
    rng = np.random.default_rng(2)
    begin = np.arange(0, 8001, 10)
    # Documents on 20 topics of 10 terms each.
    term = (np.repeat(rng.integers(0, 20, 800), 10) * 10 + np.tile(np.arange(10), 800)).astype(np.int64)
    postings = Postings(begin, term, rng.integers(1, 10**6, 8000))
    queries = np.zeros((20, 200))
    for q in range(20):
        queries[q, q * 10 : q * 10 + 10] = rng.integers(1, 20_000, 10)
    tree = BallTree(postings, queries)
    for node, docs in enumerate(tree.docs):
        for q in range(20):
            assert postings.products(docs, queries[q]).max() <= tree.bounds[node][q]
    visited = sum(len(docs) for docs, _ in tree.search(3, 1))
    assert visited < 400


def test_report_on_empty_tables_and_long_texts(spark, out_dir):
    frame(spark, ["word " * 800_000 + "rare", "rare", None, "other"]).write.parquet(f"{out_dir}/a/documents.parquet")
    spark.createDataFrame([("q", "Rare!", 1)], ITEMS).write.parquet(f"{out_dir}/a/benchmark.parquet")
    assert [(r.rank, r.doc_id) for r in benchmark_matches(spark, f"{out_dir}/a").orderBy("rank").collect()] == [(1, 1), (2, 0)]
    none = spark.createDataFrame([], ITEMS)
    assert search_documents(frame(spark, ["a"]), none).count() == 0
    assert search_documents(frame(spark, []), spark.createDataFrame([("q", "a", 1)], ITEMS)).count() == 0
