"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet in between,
and its decisions take effect: rejected documents, lines, copies and benchmark
passages are gone for the stages that follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.decontaminate import remove_passages
from epitrend.llm.jaccard_join import keep_one_of_each
from epitrend.llm.line_dedup import drop_shared_lines
from epitrend.llm.packing import pack_documents
from epitrend.llm.quality import keep_good
from epitrend.llm.staging import staged


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents whose text changed, with ``n_chars`` of the new text."""
    return docs.select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that three or more of them share."""
    return _recounted(drop_shared_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _recounted(remove_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 1024, by piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_quality),
    ("lines", drop_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, root)
