"""Selecting the model runs that count for a release.

Several runs may exist for one disease, jurisdiction and production week:
reruns hours later, backfills weeks later, and tasks of one job finishing in
the same second.  The run that counts is the latest valid one inside a
run-time window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrend.functions.run_time import parse_instant_literal, run_at_instant

SERIES_RUN_KEY = ("disease", "geo_value", "production_date")
TASK_KEY = ("job_id", "task_id")

# Default run-time window of the jobs (inclusive at both ends).
DEFAULT_LO = "2024-09-01T00:00:00Z"
DEFAULT_HI = "2025-07-01T00:00:00Z"

# Upper bound on the rows of a table this package broadcasts.
BROADCAST_MAX_ROWS = 2_000_000


def window_bounds(lo, hi) -> tuple[dt.datetime, dt.datetime]:
    return parse_instant_literal(lo), parse_instant_literal(hi)


def with_instant(meta: DataFrame, name: str = "run_instant") -> DataFrame:
    """Add the UTC instant of ``run_at`` (null when invalid)."""
    return meta.withColumn(name, run_at_instant("run_at"))


def ntz_literal(value: dt.datetime) -> Column:
    """A UTC wall-clock literal, built from text so no time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(instant: Column, lo, hi) -> Column:
    lo_ts, hi_ts = window_bounds(lo, hi)
    return instant.between(ntz_literal(lo_ts), ntz_literal(hi_ts))


def valid_runs(meta: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Documents with a valid ``run_at`` instant inside ``[lo, hi]``."""
    m = with_instant(meta)
    return m.where(F.col("run_instant").isNotNull() & in_window(F.col("run_instant"), lo, hi))


def winner_order() -> list[Column]:
    """Latest instant first; ties to the greatest job id, then task id."""
    return [
        F.col("run_instant").desc(),
        F.col("job_id").desc(),
        F.col("task_id").desc(),
        F.col("path").asc(),
    ]


def latest_runs(
    meta: DataFrame,
    lo=DEFAULT_LO,
    hi=DEFAULT_HI,
    production_date=None,
    keys: tuple[str, ...] = SERIES_RUN_KEY,
) -> DataFrame:
    """The winning run per ``keys`` among valid runs in the window.

    Planned as a rank-limited window: Spark keeps only the top row per key in
    each map task before the shuffle, so a key holding a large share of the
    documents sends one row per task, not all of them.  A document repeated
    under a second path has the same content, so it cannot change the
    winner.  When ``production_date`` is given, winners are filtered to it
    after they are chosen.
    """
    w = Window.partitionBy(*keys).orderBy(*winner_order())
    out = (
        valid_runs(meta, lo, hi)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    if production_date is not None:
        out = out.where(F.col("production_date") == F.lit(production_date).cast("date"))
    return out


def artifact_paths(df: DataFrame) -> DataFrame:
    """Paths of a task's draws and summaries inside the run store."""
    return df.withColumns(
        {
            "blob_samples_path": F.concat(
                F.col("job_id"), F.lit("/samples/"), F.col("task_id"), F.lit(".parquet")
            ),
            "blob_summaries_path": F.concat(
                F.col("job_id"), F.lit("/summaries/"), F.col("task_id"), F.lit(".parquet")
            ),
        }
    )


def bounded_broadcast(df: DataFrame, upper_bound_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when a proven upper bound on its rows is small enough.

    Winning runs are at most one per metadata document, so the document
    count (read from Parquet footers, no data pass) bounds them.  Past the
    limit the join is left to a shuffle, which adaptive execution may still
    turn into a broadcast once the real size is known.
    """
    return F.broadcast(df) if upper_bound_rows <= max_rows else df


def winner_tasks(winners: DataFrame, doc_count: int, *extra: str) -> DataFrame:
    """The ``(job_id, task_id)`` keys of winners, ready for a join with draws."""
    return bounded_broadcast(winners.select(*TASK_KEY, *extra), doc_count)


def utc_run_date(instant: Column | str = "run_instant") -> Column:
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.to_date(c)
