"""Score the quality of documents by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics: what its
characters are, and how its words and lines repeat.  Good and bad documents
each get a mean and a covariance, shrunk towards the pooled variances.  The
score is the probability of the good class, from the difference of the two
Mahalanobis log densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.llm.staging import staged

#: Labelled documents that ``keep_good`` learns from, at most.
SAMPLE = 20_000

STATISTICS = (
    "upper", "digits", "sentence_marks", "symbols", "spaces", "word_length",
    "distinct_words", "top_word", "repeated_neighbours", "distinct_lines", "marked_words",
)

_UPPER = np.arange(65, 91)
_LETTERS = np.r_[_UPPER, 97:123, 128:256]
_DIGITS = np.arange(48, 58)
_MARKS = np.array([ord(c) for c in ".,;:'\"-"])
_SPACES = np.r_[9:14, 32]
_SYMBOLS = np.setdiff1d(np.r_[33:48, 58:65, 91:97, 123:127], _MARKS)
#: Characters that end no ordinary word.
_SYMBOL_ENDS = frozenset("!?$%&*#|=+~^_<>{}[]@/\\")


#: Usual shares in running text, towards which short texts are drawn.
_USUAL = {
    "upper": 0.03, "digits": 0.003, "sentence_marks": 0.03, "symbols": 0.003, "spaces": 0.15,
    "top_word": 0.05, "repeated_neighbours": 0.003, "distinct_lines": 0.98, "marked_words": 0.003,
}


def _share(name: str, part: float, whole: float, weight: float = 20.0) -> float:
    """Log odds of a share, as if ``weight`` more cases had shown the usual one."""
    share = (part + weight * _USUAL[name]) / (whole + weight)
    return float(np.log(share / (1 - share)))


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text; null counts as empty."""
    text = text or ""
    bytes_ = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    size, letters = int(bytes_.sum()), int(bytes_[_LETTERS].sum())
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n = len(words)
    return [
        _share("upper", bytes_[_UPPER].sum(), letters),
        _share("digits", bytes_[_DIGITS].sum(), size),
        _share("sentence_marks", bytes_[_MARKS].sum(), size),
        _share("symbols", bytes_[_SYMBOLS].sum(), size),
        _share("spaces", bytes_[_SPACES].sum(), size),
        float(np.log((letters + 50) / (n + 10))),
        # Longer texts repeat more words, so the counts are compared on a log scale.
        float(np.log(len(counts) + 20) / np.log(n + 20)),
        _share("top_word", max(counts.values(), default=0), n),
        _share("repeated_neighbours", sum(map(eq, words, islice(words, 1, None))), n),
        _share("distinct_lines", len(set(lines)), len(lines)),
        _share("marked_words", sum(c for w, c in counts.items() if w[-1] in _SYMBOL_ENDS), n),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(x) for x in texts], dtype=object)


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log densities at the mean, bad class first."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        log_density = [
            o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_quality(rows: DataFrame, statistics: str, label: str, shrinkage: float = 0.1) -> QualityModel:
    """Fit both classes on every row whose ``label`` is 0 or 1.

    Only counts, sums and sums of products per class leave the executors.  A
    class without rows takes the mean and spread of the other, so its density
    is the same and the class sizes alone decide; with no rows at all every
    score is a half.
    """
    d = len(STATISTICS)
    x = [F.col(statistics)[i] for i in range(d)]
    sums = [F.sum(a).alias(f"s{i}") for i, a in enumerate(x)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
    found = {
        int(r["label"]): r
        for r in rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n"), *sums, *products).collect()
    }
    if not found:
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    n, means, scatter = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for k, r in found.items():
        n[k] = r["n"]
        means[k] = [r[f"s{i}"] / n[k] for i in range(d)]
        for i in range(d):
            for j in range(i + 1):
                scatter[k, i, j] = scatter[k, j, i] = r[f"p{i}_{j}"] - n[k] * means[k, i] * means[k, j]
    pooled = np.maximum(np.diagonal(scatter.sum(axis=0)) / n.sum(), 1e-3)
    rows = n.copy()
    for k in {0, 1} - set(found):
        means[k], scatter[k], rows[k] = means[1 - k], scatter[1 - k], n[1 - k]
    whiten, offsets = np.zeros((2, d, d)), np.zeros(2)
    for k in (0, 1):
        # A class of few rows leans more on the pooled variances.
        weight = shrinkage + (1 - shrinkage) * d / (d + rows[k])
        covariance = (1 - weight) * scatter[k] / rows[k] + weight * np.diag(pooled)
        factor = np.linalg.cholesky(covariance)
        whiten[k] = np.linalg.inv(factor)
        offsets[k] = np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diagonal(factor)).sum()
    return QualityModel(means, whiten, offsets)


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Score column, 0 to 1, from a column of statistics."""

    @F.pandas_udf(T.DoubleType())
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype="float64")

    return scored(statistics)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Rows kept from training: the checksum of the id as text picks the fold; a null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(True))


def score_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every row of ``docs``.

    The model learns from ``labels`` (``doc_id``, ``quality`` 0 or 1) outside
    the held-out fold; a document labelled in several rows counts in each.  Empty and null texts have statistics like any other;
    rows that repeat an id are scored each by its own text.
    """
    rows = staged(
        docs.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), _statistics("text").alias("statistics")),
        "quality",
    )
    training = rows.where(~F.col("held_out")).join(labels.select("doc_id", "quality"), "doc_id")
    model = fit_quality(training, "statistics", "quality")
    return rows.select("doc_id", "held_out", quality_score(model, F.col("statistics")).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """``docs`` whose score reaches ``threshold``, in the same columns.

    Learns from at most ``sample`` labelled documents, chosen by a hash of their
    id, so that no text has to be joined with a large table.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("_quality"))
    chosen = known.orderBy(F.xxhash64("_labelled", F.lit("sample")), "_labelled").limit(sample)
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    model = fit_quality(training.select("_quality", _statistics("text").alias("_statistics")), "_statistics", "_quality")
    return docs.where(quality_score(model, _statistics("text")) >= threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it passes at 0.3."""
    scored = score_documents(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
