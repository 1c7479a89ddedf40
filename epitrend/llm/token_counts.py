"""Count tokens, encoding every distinct text once and remembering its count.

The cache is a Parquet table of text digest, tokenizer digest and count.  A run
looks its texts' digests up, encodes only those that are missing, one copy of
each, and appends their counts.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from epitrend.llm.staging import fresh_folder, staged
from epitrend.llm.tokenizers import file_bytes, piece_counter

CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if nothing was stored at ``path`` yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    Null is counted as the empty text; rows that repeat an id or a text each
    get their row.  ``tokenizer`` is a sentencepiece model file, ``cache`` a
    folder that all executors share.  A job that stops before its counts are
    stored leaves the cache as it was; two that run at once may store a count
    twice, which does no harm.
    """
    spark = docs.sparkSession
    model = file_bytes(tokenizer)
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(piece_counter(shared.value)(texts.tolist()), dtype="int64")

    def stored() -> DataFrame:
        """One count for each text, though two runs may have stored it."""
        known = read_cache(spark, cache).where(F.col("tokenizer_digest") == version)
        return known.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    # Copies of a text meet already before the shuffle, so a frequent one stays small.
    texts = docs.select(digest.alias("text_digest"), text.alias("text")).groupBy("text_digest").agg(F.first("text").alias("text"))
    (
        texts.join(stored().select("text_digest"), "text_digest", "left_anti")
        .select("text_digest", F.lit(version).alias("tokenizer_digest"), counted("text").alias("n_tokens"))
        .write.mode("append")
        .parquet(cache)
    )
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("text_digest"))
    # Written out, so that Spark can split the rows of a frequent text in the join.
    return rows.join(staged(stored(), "known-counts"), "text_digest").select(id_col, "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096.

    Texts counted before are looked up in ``cache``, if a folder is given.
    """
    counts = count_tokens(
        spark.read.parquet(f"{root}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
        cache or fresh_folder(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
