"""Find near-duplicate vectors by quantised tile products.

Vectors are dealt into tiles and every two tiles meet once.  Only codes travel:
each component of a unit vector in 8 bits, 8 more for what that rounding left,
and the measured length of both rounding errors.  The product of two tiles'
first codes estimates all their cosines at once, and the errors bound how far off
an estimate can be.  Pairs that the bound leaves possible are estimated again
with both codes.  The few that are still open, those nearly at the threshold,
meet their full vectors and are computed in double precision.  Pairs that are
decided never leave a task: it returns link counts and, for each linked vector,
one representative of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.components import connected_components, join_labels
from epitrend.llm.staging import staged

#: Vectors in a tile on average; a task holds two tiles.
TILE_ROWS = 4_096
#: Rows of one tile multiplied at a time, and pairs estimated again at a time.
_ROWS, _PAIRS = 512, 100_000
#: Components whose products of 8-bit codes single precision adds up without rounding.
_EXACT = 1_024
#: More than the rounding of the double precision steps that compare both codes.
_DOUBLE = 1e-12


class Codes(NamedTuple):
    """Unit vectors as ``scale * (coarse + fine / 254)``, and how far off they are without and with ``fine``."""

    coarse: np.ndarray
    fine: np.ndarray
    scale: np.ndarray
    coarse_error: np.ndarray
    fine_error: np.ndarray


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision with length 1."""
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def encode(vectors: np.ndarray) -> Codes:
    """Codes of the rows of ``vectors``, none of which is zero."""
    exact = unit_vectors(vectors)
    scale = np.abs(exact).max(axis=1, keepdims=True) / 127
    coarse = np.rint(exact / scale)
    fine = np.rint((exact / scale - coarse) * 254)
    errors = [np.linalg.norm(exact - scale * near, axis=1) for near in (coarse, coarse + fine / 254)]
    return Codes(coarse.astype(np.int8), fine.astype(np.int8), scale[:, 0], *errors)


def _bound(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How far the product of two coded vectors can be off: |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|."""
    return x + (1 + x) * y


def compare_codes(x: Codes, y: Codes, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions in ``x`` and ``y`` of all pairs that can reach ``threshold``, in parts, and whether they surely do."""
    right = y.coarse.astype(np.float32).T
    rounding = (8 + right.shape[0] / _EXACT) * 2.0**-23  # of adding up exact sums and scaling them in single precision
    x_near, y_near = ((c.coarse + c.fine / 254) * c.scale[:, None] for c in (x, y))
    for at in range(0, len(x.scale), _ROWS):
        own = slice(at, at + _ROWS)
        left, error = x.coarse[own].astype(np.float32), x.coarse_error[own]
        estimate = np.zeros((len(left), right.shape[1]), dtype=np.float32)
        for c in range(0, left.shape[1], _EXACT):
            estimate += left[:, c : c + _EXACT] @ right[c : c + _EXACT]
        estimate *= x.scale[own, None].astype(np.float32)
        estimate *= y.scale.astype(np.float32)
        least = threshold - _bound(error.max(), y.coarse_error.max()) - rounding
        i, j = np.divmod(np.flatnonzero(estimate >= np.float32(least - 1e-6)), right.shape[1])
        possible = estimate[i, j] + _bound(error[i], y.coarse_error[j]) + rounding >= threshold
        i, j = i[possible] + at, j[possible]
        for part in range(0, len(i), _PAIRS):
            m, n = i[part : part + _PAIRS], j[part : part + _PAIRS]
            cosine = np.einsum("ij,ij->i", x_near[m], y_near[n])
            off = _bound(x.fine_error[m], y.fine_error[n]) + _DOUBLE
            able = cosine + off >= threshold
            yield m[able], n[able], (cosine - off >= threshold)[able]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list())


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for length, rows in batch.groupby("length"):
            codes = encode(_matrix(rows["vector"]))
            yield pd.DataFrame(
                {
                    "node": rows["node"].to_numpy(),
                    "copies": rows["copies"].to_numpy(),
                    "length": length,
                    "coarse": [c.tobytes() for c in codes.coarse],
                    "fine": [c.tobytes() for c in codes.fine],
                    "scale": codes.scale,
                    "coarse_error": codes.coarse_error,
                    "fine_error": codes.fine_error,
                }
            )


_CODED = "node long, copies long, length int, coarse binary, fine binary, scale double, coarse_error double, fine_error double"


def _decoded(rows: pd.DataFrame) -> Codes:
    coarse, fine = (np.frombuffer(b"".join(rows[c]), dtype=np.int8).reshape(len(rows), -1) for c in ("coarse", "fine"))
    return Codes(coarse, fine, *(rows[c].to_numpy() for c in ("scale", "coarse_error", "fine_error")))


def _usable(vector: Column) -> Column:
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda v: v != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest id reachable by links.  Vectors that are
    null, zero or hold a null or non-finite number link with nothing, and only
    vectors of equal length link.  Equal vectors are compared once and counted
    by their number; rows that repeat an id count each.
    """
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.when(_usable(F.col(vector_col)), F.col(vector_col)).alias("vector"),
    ).select("vec_id", "vector", F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit("vector"), "vector").alias("k2"))
    distinct = staged(
        rows.where("vector is not null")
        .groupBy("k1", "k2")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    tiles = max(1, -(-distinct.count() // tile_rows))
    half = tiles // 2
    # Tile t meets t, t+1, ... up to half way round, so each pair of tiles meets once.
    # A vector is on the left where its own tile is t, on the right where t is a step behind.
    met = (
        distinct.select("node", "copies", F.size("vector").alias("length"), "vector")
        .mapInPandas(_encoded, _CODED)
        .withColumn("place", F.explode(F.sequence(F.lit(-half), F.lit(half))))
        .withColumn("step", F.abs("place"))
        .withColumn("left", F.col("place") >= 0)
        .withColumn("tile", F.pmod(F.pmod(F.xxhash64("node"), F.lit(tiles)) + F.least("place", F.lit(0)), F.lit(tiles)).cast("int"))
        .drop("place")
    )
    if tiles % 2 == 0:  # half way round, both tiles would meet from either side
        met = met.where((F.col("step") < half) | (F.col("tile") < half))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["left", "node"], ascending=[False, True])
        node, copies = pair["node"].to_numpy(), pair["copies"].to_numpy()
        n, same = int(pair["left"].sum()), pair["step"].iat[0] == 0
        empty = pd.DataFrame({"node": [], "links": [], "root": [], "open": []})
        if n == 0 or n == len(node) and not same:
            return empty
        label, links = np.arange(len(node)), np.zeros(len(node), dtype=np.int64)
        left, undecided = _decoded(pair[:n]), [empty]
        for i, j, sure in compare_codes(left, left if same else _decoded(pair[n:]), threshold):
            if same:
                once = i < j
                i, j, sure = i[once], j[once], sure[once]
            else:
                j = j + n
            undecided.append(pd.DataFrame({"node": node[i[~sure]], "links": 0, "root": node[j[~sure]], "open": True}))
            i, j = i[sure], j[sure]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            join_labels(label, i, j)
        found = links > 0
        linked = pd.DataFrame({"node": node[found], "links": links[found], "root": node[label[found]], "open": False})
        return pd.concat([linked, *[u for u in undecided if len(u)]])

    def recompute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pairs in batch.groupby("length"):
                a, b = unit_vectors(_matrix(pairs["a_vector"])), unit_vectors(_matrix(pairs["b_vector"]))
                yield pairs.loc[np.einsum("ij,ij->i", a, b) >= threshold, ["a", "b", "a_copies", "b_copies"]]

    compared = staged(
        met.groupBy("tile", "step", "length").applyInPandas(compare, "node long, links long, root long, open boolean"),
        "vector-links",
    )
    end = lambda side: distinct.select(*[F.col(c).alias(n) for c, n in (("node", side), ("copies", f"{side}_copies"), ("vector", f"{side}_vector"))])
    close = staged(
        compared.where("open")
        .select(F.col("node").alias("a"), F.col("root").alias("b"))
        .join(end("a"), "a")
        .join(end("b"), "b")
        .withColumn("length", F.size("a_vector"))
        .mapInPandas(recompute, "a long, b long, a_copies long, b_copies long"),
        "vector-pairs",
    )
    found = (
        compared.where("not open")
        .select("node", "links", "root")
        .union(close.select("a", "b_copies", "b"))
        .union(close.select("b", "a_copies", "b"))
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.drop("vector")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = known.join(named, "component").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    usable = rows.where("vector is not null").select("vec_id", "k1", "k2").join(classes, ["k1", "k2"])
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.select("vec_id", "n_links", "component_id").union(alone)


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one its group keeps."""
    found = near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
