"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set on
    the SparkContext).  Jobs that need to cut lineage or stage a table write
    below it, never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (shared storage on a cluster)"
        )
    return root.rstrip("/")


def staged_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own below the checkpoint folder and read it back.

    For a small table that several steps of one job reuse.  Each call writes
    anew, so no later job sees old rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key in one of the session's shuffle partitions.

    Given their number, Spark leaves the partitions as they are.  Else it merges
    them by their compressed size, a small part of what draws take in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
