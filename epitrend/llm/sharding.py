"""Assign rows to weighted shards by rendezvous hashing.

Every shard draws a number from the row's key and its own index; the smallest
draw, divided by the shard's weight, wins.  A further shard can therefore only
take rows to itself, and a removed one only gives its own rows away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time; sets how finely a shard is divided.
ROWS_PER_BUCKET = 200_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Index of the shard that ``key`` belongs to; equal keys share a shard.

    A shard receives rows in proportion to its weight.  A null key is a key
    like any other.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("every shard needs a weight above zero")
    draws = []
    for shard, weight in enumerate(weights):
        drawn = F.xxhash64(key, F.lit(shard))
        # 52 high bits and a half: above 0 and below 1, so the logarithm exists.
        unit = (F.shiftrightunsigned(drawn, 12).cast("double") + 0.5) / float(2**52)
        draws.append(F.struct((-F.log(unit) / float(weight)).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def number_rows(
    rows: DataFrame, shard: str, key: str, slot: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``slot``: each shard's rows numbered from 0 without a gap.

    A shard is divided into buckets by a hash of the key, each bucket is
    numbered by itself and starts where the buckets before it end, so no task
    sorts a whole shard.  Rows with equal keys get slots in any order.
    """
    # Counting needs the key and shard alone; the scan reads no other column.
    buckets = max(1, -(-rows.select(key).count() // rows_per_bucket))
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col(shard).alias("_shard"), bucket.alias("_bucket"))
        .agg(F.count("*").alias("_rows"))
        .select("_shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(shard, "_row_bucket").orderBy(key)
    numbered = rows.withColumn("_row_bucket", bucket).withColumn("_within", F.row_number().over(within) - 1)
    return numbered.join(
        starts, (F.col(shard) == F.col("_shard")) & (F.col("_row_bucket") == F.col("_bucket"))
    ).select(*[numbered[c] for c in rows.columns], (F.col("_start") + F.col("_within")).cast("long").alias(slot))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document goes, with what a reader needs to check the shard.

    Returns the id, ``size`` (UTF-8 bytes of the text, null counting none, and
    8 for the id), ``text_crc32``, ``law`` (``key``: the id and the number of
    shards alone decide), ``shard``, ``slot`` and ``grown_shard``, the shard if
    there were one more.  Repeated ids share a shard, each row with a slot of
    its own; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_rows(rows, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 24 equal shards."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
