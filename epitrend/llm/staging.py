"""Tables written between the steps of one job.

They cut the lineage and keep costly results, so a lost executor costs only
the tasks it was running.  They lie below ``spark.checkpoint.dir``, which all
executors share, in a folder of their own for each call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from epitrend.session import checkpoint_root


def fresh_folder(spark, name: str) -> str:
    """A path below the checkpoint folder that no other call uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
