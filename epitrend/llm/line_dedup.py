"""Remove lines that many documents share.

Lines are compared by a key without outer white space and letter case.  A key
that enough documents hold keeps its lines in one of them, the one with the
largest id, and loses them everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.staging import staged, unused_name

_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def _digest(key: Column) -> list[Column]:
    """128 bits: two hashes with different seeds."""
    return [F.xxhash64(key).alias("_h1"), F.xxhash64(F.lit("line"), key).alias("_h2")]


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus two counts.

    Every column is kept; ``_n_lines`` counts a text's lines before the
    removal and ``_n_dropped`` those removed; where ``docs`` has a column of that
    name, the count's name gets more underscores in front.  Keys shorter than ``min_chars``
    code points stay.  A null text becomes the empty text, which is one empty
    line.  Rows that repeat an id count as one document; a null id is below
    all others and counts as one document too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows with equal id and text lose the same lines, so this names a row well enough.
    row = [F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text")]
    lines = (
        docs.select(*row, F.posexplode(F.split(text, "\n")).alias("_pos", "_line"))
        .select("_id", "_text", "_pos", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        .select("_id", "_text", "_pos", *_digest(F.col("_key")))
    )
    # One row for each document and key first: a key's documents are then a plain
    # count, which every task sums up before the shuffle however common the key.
    # Written out, so that the join below meets plain rows on both sides and Spark can split a frequent key.
    shared = staged(
        docs.select(F.col(id_col).alias("_id"), F.explode(F.split(text, "\n")).alias("_line"))
        .select("_id", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        .select("_id", *_digest(F.col("_key")))
        .groupBy("_h1", "_h2", "_id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("_h1", "_h2")
        .agg(F.count("*").alias("_documents"), F.max("_id").alias("_keeper"))
        .where(F.col("_documents") >= min_documents)
        .select("_h1", "_h2", "_keeper"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["_h1", "_h2"])
        .where(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy("_id", "_text")
        .agg(F.sort_array(F.collect_set("_pos")).alias("_drop"))
    )
    left = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), *row)
    joined = left.join(
        dropped.withColumnsRenamed({"_id": "_did", "_text": "_dtext"}),
        F.col("_id").eqNullSafe(F.col("_did")) & (F.col("_text") == F.col("_dtext")),
        "left",
    )
    whole = F.coalesce(F.col("_row")[text_col], F.lit(""))
    # The kept lines are the runs between dropped positions: linear in the number of lines.
    runs = """
        array_join(flatten(transform(sequence(0, size(_drop)), k ->
            slice(_lines,
                  if(k = 0, 0, _drop[k - 1] + 1) + 1,
                  if(k = size(_drop), size(_lines), _drop[k]) - if(k = 0, 0, _drop[k - 1] + 1)))), '\n')
    """
    n_lines, n_dropped = unused_name(docs, "_n_lines"), unused_name(docs, "_n_dropped")
    out = joined.select("_row", "_drop", F.split(whole, "\n").alias("_lines")).select(
        "_row",
        F.size("_lines").cast("long").alias("_n_lines"),
        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("_n_dropped"),
        F.when(F.col("_drop").isNull(), whole).otherwise(F.expr(runs)).alias("_kept"),
    )
    return out.select(
        *[F.col("_kept").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns],
        F.col("_n_lines").alias(n_lines),
        F.col("_n_dropped").alias(n_dropped),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and lines dropped of every document, and a digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id",
        F.col("_n_lines").alias("n_lines"),
        F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )
