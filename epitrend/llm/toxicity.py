"""Score documents for toxicity and locate the sentences that make them toxic.

Labels say only that a document is toxic, not where.  Each sentence gets a
logistic score from marks, which are words and beginnings of words, and a
document is toxic if any sentence is: the noisy-or of the sentence scores.
That product is what is fitted to the document labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.llm.quality import held_out
from epitrend.llm.staging import unused_name

#: Labelled documents of each class that a model learns from, at most.
DOCUMENTS_PER_CLASS = 6_000
#: Marks in a model, at most; the ones most tied to toxic documents.
MARKS = 1_000

#: Beginnings of words that may be marks, in bytes.
_BEGINNINGS = range(3, 11)
#: Sentences end at . ! ? and line ends; other signs and blanks separate words.
_SIGNS = bytes(
    10 if c in b".!?\n" else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def sentences(text: str | None) -> list[bytes]:
    """The non-empty sentences of a text as lower-case words between blanks."""
    raw = (text or "").lower().encode("utf-8", "surrogatepass").translate(_SIGNS)
    return [s for s in raw.split(b"\n") if s and not s.isspace()]


def marks_of(word: bytes) -> list[bytes]:
    """The word itself and, each followed by ``-``, its beginnings."""
    return [word, *(word[:n] + b"-" for n in _BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each mark and of every sentence's start."""

    weights: dict[bytes, float]
    bias: float
    heads: frozenset[bytes] = field(init=False)

    def __post_init__(self):
        # Words that start like no mark are passed over at once.
        object.__setattr__(self, "heads", frozenset(m.rstrip(b"-")[:3] for m in self.weights))

    def sentence_scores(self, text: str | None) -> list[float]:
        """Probability that each sentence is toxic, in order."""
        heads, weights = self.heads, self.weights
        plain = 1 / (1 + np.exp(-self.bias))
        scores = []
        for sentence in sentences(text):
            marks = {m for w in sentence.split() if w[:3] in heads for m in marks_of(w) if m in weights}
            scores.append(1 / (1 + np.exp(-self.bias - sum(weights[m] for m in sorted(marks)))) if marks else plain)
        return scores


def noisy_or(scores: list[float]) -> float:
    """Probability that at least one sentence is toxic; 0 without sentences."""
    return float(1 - np.exp(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum())) if scores else 0.0


def _fit(
    labels: np.ndarray, document_weight: np.ndarray, document: np.ndarray, sentence: np.ndarray, mark: np.ndarray,
    n_sentences: np.ndarray, n_marks: int, steps: int = 500, penalty: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias that fit the noisy-or of sentence scores to document labels.

    ``document`` names the document of each sentence with marks; ``sentence``
    and ``mark`` pair those sentences with their marks.  ``n_sentences`` also
    counts the sentences without marks, which all score alike.
    """
    n = len(labels)
    bare = n_sentences - np.bincount(document, minlength=n)
    share = document_weight / document_weight.sum()
    theta = np.zeros(n_marks + 1)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p = sigmoid(theta[-1] + np.bincount(sentence, theta[mark], minlength=len(document)))
        plain = sigmoid(theta[-1])
        clean = np.bincount(document, np.log1p(-p * (1 - 1e-9)), minlength=n) + bare * np.log1p(-plain)
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        # Each sentence pulls by its own probability, and less so once its document is explained.
        pull = share * np.where(labels == 1, -np.exp(clean) / toxic, 1.0)
        by_sentence = pull[document] * p
        slope = np.append(
            np.bincount(mark, by_sentence[sentence], minlength=n_marks) + penalty * theta[:-1],
            by_sentence.sum() + (pull * bare).sum() * plain,
        )
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS, most_marks: int = MARKS
) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of the texts in ``docs``.

    Of each class at most ``per_class`` documents are read, chosen by a hash of
    their id and weighted to stand for all.  A document labelled in several rows
    counts in each.  Without toxic examples no mark is learnt and every score is
    near zero.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").where(F.col("doc_id").isNotNull())
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id", F.lit("sample")), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    # Bounded by twice per_class ids, whatever the size of the tables.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    weight = {k: max(1.0, counts.get(k, 0) / per_class) for k in (0, 1)}

    def count_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[Counter] = [Counter(), Counter()]
            for toxic, text in zip(batch["toxic"], batch["text"]):
                words = {w for s in sentences(text) for w in s.split()}
                found[int(toxic)].update({m for w in words for m in marks_of(w)})
            both = found[0].keys() | found[1].keys()
            # Marks never seen in a toxic document cannot be chosen unless another batch has them there.
            yield pd.DataFrame([(m, found[0][m], found[1][m]) for m in both], columns=["mark", "clean", "toxic"])

    sizes = {k: max(1, min(per_class, counts.get(k, 0))) for k in (0, 1)}
    share = [F.col(c) / sizes[k] for k, c in enumerate(("clean", "toxic"))]
    overall = (F.col("clean") + F.col("toxic") + 1) / (sizes[0] + sizes[1] + 2)
    tie = (share[1] - share[0]) / F.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1]))
    top = (
        sample.select("toxic", "text")
        .mapInPandas(count_marks, "mark binary, clean long, toxic long")
        .groupBy("mark")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= 3)
        .select("mark", tie.alias("tie"))
        .where(F.col("tie") > 4)
        .orderBy(F.desc("tie"), "mark")
        .limit(most_marks)
        .collect()
    )
    marks = {bytes(r["mark"]): i for i, r in enumerate(top)}
    if not marks:
        return ToxicityModel({}, -12.0)
    shared = spark.sparkContext.broadcast(marks)

    def find_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            rows = []
            for doc, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"]):
                parts = sentences(text)
                with_marks = [sorted({index[m] for w in s.split() for m in marks_of(w) if m in index}) for s in parts]
                rows.append((int(doc), int(toxic), len(parts), [m for m in with_marks if m]))
            yield pd.DataFrame(rows, columns=["doc_id", "toxic", "n", "marks"])

    seen = (
        sample.mapInPandas(find_marks, "doc_id long, toxic int, n long, marks array<array<int>>").orderBy("doc_id").collect()
    )
    document, sentence, mark = [], [], []
    for i, r in enumerate(seen):
        for own in r["marks"]:
            sentence += [len(document)] * len(own)
            mark += own
            document.append(i)
    toxic = np.array([r["toxic"] for r in seen])
    weights, bias = _fit(
        toxic,
        np.where(toxic == 1, weight[1], weight[0]),
        np.array(document, dtype=int),
        np.array(sentence, dtype=int),
        np.array(mark, dtype=int),
        np.array([r["n"] for r in seen]),
        len(marks),
    )
    return ToxicityModel({m: float(weights[i]) for m, i in marks.items()}, bias)


_SCORED = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "sentences",
            T.ArrayType(T.StructType([T.StructField("position", T.IntegerType()), T.StructField("score", T.DoubleType())])),
        ),
    ]
)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", offending: float = 0.5) -> DataFrame:
    """``docs`` with a struct ``_toxicity`` for each row's whole text.

    ``score`` is the document's probability; ``sentences`` lists position (from
    0 among the non-empty sentences) and score of those from ``offending`` up.
    Texts that are null, empty or hold no word score 0.  Where ``docs`` has a
    column ``_toxicity``, the struct's name gets more underscores in front.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            scores = shared.value.sentence_scores(text)
            rows.append((noisy_or(scores), [(i, float(p)) for i, p in enumerate(scores) if p >= offending]))
        return pd.DataFrame(rows, columns=["score", "sentences"])

    return docs.withColumn(unused_name(docs, "_toxicity"), scored(F.col(text_col)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt outside the held-out fold, and its offending sentences."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out("doc_id", 4, 2))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        F.col("_toxicity.score").alias("score"),
        (F.col("_toxicity.score") >= 0.3).cast("int").alias("predicted"),
        F.col("_toxicity.sentences").alias("sentences"),
    )
