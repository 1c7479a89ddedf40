"""Cluster integer vectors around moving centroids, exactly.

Each round builds a vantage-point tree over the centroids and sends it to the
tasks.  Every vector searches it best first: the nearest region not yet looked
at is next, and the search ends when none can hold a centroid as near as the
best one found.  Distances at the leaves are exact integers, and regions whose
bound ties with the best are searched too, so the smallest number wins a tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.staging import staged

#: Largest component, so that squared distances and their sums fit 64 bits.
LARGEST = 1 << 24
#: Vectors searched together.
_TOGETHER = 8_192


@dataclass(frozen=True)
class VantageTree:
    """Centroids in a tree of spheres; node 0 is the root.

    A node holds one centroid, its vantage point.  Its two children hold the
    nearer and the farther half of the others, with the range of their distances
    from it.
    """

    points: np.ndarray
    number: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> VantageTree:
        number, children, nearest, farthest = [], [], [], []

        def node(own: np.ndarray) -> int:
            # The centroid farthest from the mean parts the others best.
            spread = ((centroids[own] - centroids[own].mean(axis=0)) ** 2).sum(axis=1)
            vantage = own[int(np.argmax(spread))]
            rest = own[own != vantage]
            at = len(number)
            number.append(vantage)
            children.append([-1, -1])
            nearest.append([0.0, 0.0])
            farthest.append([0.0, 0.0])
            away = np.sqrt(((centroids[rest] - centroids[vantage]) ** 2).sum(axis=1))
            order = np.argsort(away, kind="stable")
            for side, part in enumerate((order[: len(rest) // 2], order[len(rest) // 2 :])):
                if len(part):
                    nearest[at][side], farthest[at][side] = away[part].min(), away[part].max()
                    children[at][side] = node(rest[part])
            return at

        if len(centroids):
            node(np.arange(len(centroids)))
        shape = (-1, 2)
        return cls(centroids, np.array(number, dtype=np.int64), np.array(children, dtype=np.int64).reshape(shape),
                   np.array(nearest).reshape(shape), np.array(farthest).reshape(shape))

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of each vector's nearest centroid, and how many distances that took."""
        n, measured = len(vectors), 0
        best = np.full(n, np.iinfo(np.int64).max)
        chosen = np.full(n, np.iinfo(np.int64).max)
        # Least possible distance of what lies below each node not yet looked at.
        bound = np.full((n, len(self.number)), np.inf)
        bound[:, :1] = 0
        active = np.arange(n)
        while len(active):
            at = bound[active].argmin(axis=1)
            least = bound[active, at]
            # A region that may be just as near can hold a smaller number; the margin covers rounding.
            on = np.isfinite(least) & (least * (1 - 1e-9) - 1e-6 <= np.sqrt(best[active].astype(float)))
            active, at, least = active[on], at[on], least[on]
            bound[active, at] = np.inf
            centroid = self.number[at]
            distance = ((vectors[active] - self.points[centroid]) ** 2).sum(axis=1)
            measured += len(active)
            better = (distance < best[active]) | (distance == best[active]) & (centroid < chosen[active])
            best[active[better]], chosen[active[better]] = distance[better], centroid[better]
            away = np.sqrt(distance.astype(float))
            for side in (0, 1):
                child = self.children[at, side]
                some = child >= 0
                gap = np.maximum(self.nearest[at, side] - away, away - self.farthest[at, side])
                bound[active[some], child[some]] = np.maximum(gap, least)[some]
        return chosen, best, measured


def _whole(vector: str, scale: int, length: int):
    """The integer vector, or null if a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce((F.size(vector) == length) & finite, F.lit(False))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: str = "1",
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids.

    A vector is usable if it has ``length`` finite components; each is multiplied
    by ``scale`` and rounded down.  The first centroids are the vectors whose
    ``<seed>:<id>`` has the smallest hash, fewer if there are fewer vectors; rows
    that repeat an id count each, a null id counts as empty text.  A round
    assigns all vectors, then moves each centroid to the rounded-down mean of
    its own; one without vectors stays.  Components beyond ``LARGEST`` are an error.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).alias("vec_id"), _whole(vector_col, scale, length).alias("vector")).where("vector is not null")
    in_range = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    kept = staged(whole.withColumn("vector", F.when(in_range, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large")))), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.select("vector", name.alias("name")).orderBy("name", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, length)

    def nearest(batches: Iterator[pd.DataFrame], tree) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), _TOGETHER):
                part = batch.iloc[start : start + _TOGETHER]
                own = np.stack(part["vector"].to_list()).astype(np.int64, copy=False)
                yield part, own, *tree.value.find(own)[:2]

    for _ in range(rounds if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(VantageTree.build(centroids))

        def add_up(batches: Iterator[pd.DataFrame], tree=tree) -> Iterator[pd.DataFrame]:
            """Each cluster's vectors and their sum, one row for all of a task."""
            count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
            for _, own, cluster, _ in nearest(batches, tree):
                np.add.at(count, cluster, 1)
                np.add.at(total, cluster, own)
            found = np.flatnonzero(count)
            yield pd.DataFrame({"cluster": found, "n": count[found], "total": list(total[found])})

        sums = kept.select("vector").mapInPandas(add_up, "cluster long, n long, total array<long>")
        means = sums.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(length)])
        moved = centroids.copy()
        for row in means.collect():  # one row for each cluster
            moved[row["cluster"]] = [int(row[f"t{i}"]) // row["n"] for i in range(length)]
        centroids = moved
        tree.destroy()

    last = spark.sparkContext.broadcast(VantageTree.build(centroids))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, _, cluster, distance in nearest(batches, last):
            yield pd.DataFrame({"vec_id": part["vec_id"].array, "cluster": cluster, "distance": distance})

    kind = vectors.schema[id_col].dataType.simpleString()
    return kept.mapInPandas(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, with how far the vectors of each cluster and of all lie from their centroids."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = staged(found, "clustered-vectors")
    own = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    rows = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(rows, "cluster int, centroid string").select("cluster", F.sha2("centroid", 256).alias("centroid_sha256"))
    inertia = found.agg(F.sum("distance")).first()[0]
    return found.join(F.broadcast(own.join(F.broadcast(named), "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256"
    )
