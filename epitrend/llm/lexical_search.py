"""Find the documents that match each query best, exactly.

A document is a sparse vector with an entry for each of its terms, a query one
of term weights, and the score is their inner product.  Every task keeps its
documents in ball trees, a block at a time: a ball's centre and radius bound the
score of all documents in it.  A query takes the ball with the highest bound
first and stops when no bound reaches the last score it would return.  Scores
are sums of integers and are taken at the leaves.

Only terms of queries matter, so other entries are never stored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrend.llm.decontaminate import normal_words
from epitrend.llm.staging import staged

#: Documents in one tree and in one leaf.
BLOCK_DOCUMENTS = 4_096
LEAF_DOCUMENTS = 32
#: Documents that one task searches.
DOCUMENTS_PER_TASK = 20_000
#: Queries times query words in one pass over the documents; bounds what every task holds (16 bytes each).
WEIGHTS_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class Postings:
    """Entries of a block's documents in turn; document i has those from ``begin[i]`` to ``begin[i + 1]``."""

    begin: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of ``docs``, and for each the place of its document there."""
        sizes = self.begin[docs + 1] - self.begin[docs]
        owner = np.repeat(np.arange(len(docs)), sizes)
        return self.begin[docs][owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner

    def products(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products with one vector; exact for integers, as all sums stay below 2 ** 53."""
        at, owner = self.entries(docs)
        return np.bincount(owner, self.value[at] * weights[self.term[at]], len(docs))


class BallTree:
    """A block's documents in nested balls, with an upper bound of every query's score in each."""

    def __init__(self, postings: Postings, queries: np.ndarray):
        self.postings = postings
        self.children: list[tuple[int, int] | None] = []
        self.docs: list[np.ndarray] = []
        self.bounds: list[np.ndarray] = []
        self.queries, self.squares = queries, queries**2
        if len(postings.begin) > 1:
            self._ball(np.arange(len(postings.begin) - 1))

    def _ball(self, docs: np.ndarray) -> int:
        at, owner = self.postings.entries(docs)
        term, value = self.postings.term[at], self.postings.value[at].astype(float)
        centre = np.bincount(term, value, self.queries.shape[1]) / len(docs)
        # Squared distance from the centre, of its entries and then of the rest.
        apart = np.bincount(owner, (value - centre[term]) ** 2 - centre[term] ** 2, len(docs)) + (centre**2).sum()
        # Documents and centre have no terms but the centre's, so only a query's weights there count.
        reach = np.sqrt(self.squares @ (centre > 0))
        size = (centre**2).sum() + (value**2).max(initial=0)
        radius = np.sqrt(max(apart.max(), 0) + 1e-9 * size)
        bound = self.queries @ centre + reach * radius
        node = len(self.docs)
        self.docs.append(docs)
        self.children.append(None)
        self.bounds.append(bound * (1 + 1e-9) + 1e-3)  # never below the true bound, whatever the rounding
        if len(docs) > LEAF_DOCUMENTS:
            # Part them along the line from the centre to the document farthest from it.
            far = self.postings.entries(docs[[int(np.argmax(apart))]])[0]
            line = -centre
            line[self.postings.term[far]] += self.postings.value[far]
            order = np.argsort(self.postings.products(docs, line), kind="stable")
            half = len(docs) // 2
            self.children[node] = self._ball(docs[order[:half]]), self._ball(docs[order[half:]])
        return node

    def search(self, query: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and scores of one leaf after another, the most promising first.

        The caller sends back the score that still matters; balls below it are left out.
        """
        weights = self.queries[query]
        waiting = [(-self.bounds[0][query], 0)] if self.docs else []
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < least:
                return
            if self.children[node]:
                for child in self.children[node]:
                    if self.bounds[child][query] >= least:
                        heapq.heappush(waiting, (-self.bounds[child][query], child))
                continue
            docs = self.docs[node]
            found = yield docs, self.postings.products(docs, weights).astype(np.int64)
            least = max(least, found or 0)


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores above 0, smaller ids first among equal ones."""
    order = np.lexsort((ids, -scores))[:top]
    return order[scores[order] > 0]


def _query_groups(queries: DataFrame, query_col: str, text_col: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Queries with their distinct terms, a bounded number of words at a time."""
    group, words = [], 0
    for row in queries.select(query_col, text_col).toLocalIterator():
        terms = sorted(set(normal_words(row[1])))
        if group and (len(group) + 1) * (words + len(terms)) > WEIGHTS_AT_ONCE:
            yield group
            group, words = [], 0
        group.append((row[0], terms))
        words += len(terms)
    if group:
        yield group


def search_documents(
    docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """``query_col``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each query.

    Terms are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case; each of a query's terms counts once.  Rare terms weigh more, repeats in a
    document add less and less, and long documents count less.  Equal scores are
    ordered by id.  Only scores above 0 are returned, so null and empty texts match
    nothing.  Every row of ``queries`` is ranked for itself, and rows that repeat a
    ``doc_id`` are documents of their own.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    out, number = [], 0
    for group in _query_groups(queries, query_col, query_text_col):
        names = [(number + i, name) for i, (name, _) in enumerate(group)]
        found = _search_group(source, [terms for _, terms in group], number, top)
        kind = queries.schema[query_col].dataType.simpleString()
        named = F.broadcast(spark.createDataFrame(names, f"query long, name {kind}"))
        out.append(found.join(named, "query").select(F.col("name").alias(query_col), "rank", "doc_id", "score"))
        number += len(group)
    if not out:
        return queries.select(query_col).limit(0).select(query_col, *[F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    result = out[0]
    for more in out[1:]:
        result = result.union(more)
    return result


def _search_group(source: DataFrame, queries: list[list[bytes]], number: int, top: int) -> DataFrame:
    spark = source.sparkSession
    index = spark.sparkContext.broadcast({term: i for i, term in enumerate(sorted({t for terms in queries for t in terms}))})
    width = len(index.value)

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = index.value.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"]:
                words = normal_words(text)
                own = Counter(map(known, words))
                own.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(own.keys(), dtype=np.int32, count=len(own)))
                times.append(np.fromiter(own.values(), dtype=np.int64, count=len(own)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": sizes, "terms": terms, "times": times})

    counted = staged(source.mapInPandas(count_terms, "doc_id long, n long, terms array<int>, times array<long>"), "term-counts")
    documents, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(width, dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        holding[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1)))
    weights = np.zeros((len(queries), width))
    for i, terms in enumerate(queries):
        own = [index.value[t] for t in terms]
        weights[i, own] = weight[own]
    shared = spark.sparkContext.broadcast(weights)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best documents of all blocks of a task, for each query."""
        queries = shared.value
        scores = [np.zeros(0, dtype=np.int64)] * len(queries)
        ids = [np.zeros(0, dtype=np.int64)] * len(queries)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                part = batch.iloc[start : start + BLOCK_DOCUMENTS]
                doc = part["doc_id"].astype("Int64").fillna(np.iinfo(np.int64).max).to_numpy(dtype=np.int64)
                sizes = part["terms"].map(len).to_numpy(dtype=np.int64)
                times = np.concatenate(part["times"].to_list()).astype(np.int64)
                long = np.repeat(100 - 50 + 50 * part["n"].to_numpy(dtype=np.int64) * documents // words, sizes)
                value = 1_000_000_000 * times // (1000 * times + 20 * long)
                tree = BallTree(Postings(np.r_[0, np.cumsum(sizes)], np.concatenate(part["terms"].to_list()).astype(np.int64), value), queries)
                for q in range(len(queries)):
                    leaves = tree.search(q, scores[q][-1] if len(scores[q]) == top else 1)
                    leaf = next(leaves, None)
                    while leaf is not None:
                        if len(scores[q]) < top or leaf[1].max() >= scores[q][-1]:
                            both, of = np.r_[scores[q], leaf[1]], np.r_[ids[q], doc[leaf[0]]]
                            best = _best(both, of, top)
                            scores[q], ids[q] = both[best], of[best]
                        try:
                            leaf = leaves.send(scores[q][-1] if len(scores[q]) == top else 1)
                        except StopIteration:
                            leaf = None
        query = np.repeat(np.arange(len(queries)) + number, [len(s) for s in scores])
        yield pd.DataFrame({"query": query, "doc_id": np.concatenate(ids or [[]]), "score": np.concatenate(scores or [[]])}).astype("int64")

    # Counts take little room, so the files alone would leave too many documents to a task.
    dealt = counted.where(F.size("terms") > 0).repartition(-(-documents // DOCUMENTS_PER_TASK) or 1)
    found = dealt.mapInPandas(search, "query long, doc_id long, score long")
    # At most `top` rows of each task and query meet here.
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.withColumn("doc_id", F.when(F.col("doc_id") < np.iinfo(np.int64).max, F.col("doc_id")))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
