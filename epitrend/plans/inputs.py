"""Shared input loading and winner selection for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epitrend.operators import runs
from epitrend.sources.tables import read_table

DEFAULT_PRODUCTION_DATE = "2025-01-29"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table under ``root``, with its required columns checked."""
    return read_table(spark, root, name)


@dataclass
class Winners:
    """Winning runs of a window, with a proven bound for broadcasting them."""

    frame: DataFrame
    doc_count: int

    def tasks(self, *extra: str) -> DataFrame:
        """Winners' task ids (and ``extra`` columns), broadcast within the bound."""
        return runs.winner_tasks(self.frame, self.doc_count, *extra)


def winners(
    spark: SparkSession,
    root: str,
    lo=runs.DEFAULT_LO,
    hi=runs.DEFAULT_HI,
    production_date=None,
) -> Winners:
    """Latest valid run per disease, jurisdiction and week in ``[lo, hi]``."""
    meta = table(spark, root, "run_metadata")
    return Winners(runs.latest_runs(meta, lo, hi, production_date), document_count(spark, root))


def document_count(spark: SparkSession, root: str) -> int:
    """Number of metadata documents: a proven upper bound on winning runs."""
    return table(spark, root, "run_metadata").count()
