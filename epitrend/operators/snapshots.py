"""Observation snapshots: daily counts per jurisdiction and disease.

A snapshot (one ``report_date``) counts visits per facility, finer than the
series key.  Formatting keeps one metric and the reviewed diseases, applies a
date cutoff and sums to the series key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.functions.diseases import REVIEW_DISEASES, normalize_disease

COUNT_METRIC = "count_ed_visits"
NATIONAL = "US"
LOOKBACK_DAYS = 56
PREVIOUS_WEEK_DAYS = 7
OBS_KEY = ("reference_date", "geo_value", "disease")


def reviewable(obs: DataFrame, diseases=REVIEW_DISEASES) -> DataFrame:
    """Rows of the counted metric for the reviewed diseases, spellings unified."""
    return obs.where(F.col("metric") == COUNT_METRIC).withColumn(
        "disease", normalize_disease("disease")
    ).where(F.col("disease").isin(*diseases))


def sum_counts(rows: DataFrame, keys, value_name: str) -> DataFrame:
    """Sum ``value`` per key; nulls add nothing and an all-null group gives 0."""
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias(value_name)
    )


def format_snapshot(
    obs: DataFrame, snapshot_date, cutoff, value_name: str = "raw_obs_data"
) -> DataFrame:
    """Daily counts of one snapshot from ``cutoff`` on, per series key."""
    rows = reviewable(obs.where(F.col("report_date") == F.lit(snapshot_date).cast("date")))
    rows = rows.where(F.col("reference_date") >= F.lit(cutoff).cast("date"))
    return sum_counts(rows, OBS_KEY, value_name)


def format_all_snapshots(obs: DataFrame, lookback_days: int | None = LOOKBACK_DAYS, value_name: str = "count") -> DataFrame:
    """Every snapshot formatted with its own cutoff (or none), keyed by ``report_date``."""
    rows = reviewable(obs)
    if lookback_days is not None:
        rows = rows.where(F.col("reference_date") >= F.date_sub(F.col("report_date"), lookback_days))
    return sum_counts(rows, ("report_date", *OBS_KEY), value_name)


def national_rollup(paired: DataFrame, value_columns: list[str], *keys: str) -> DataFrame:
    """National rows: each count summed over the non-national jurisdictions.

    Ready-made national rows of the input are left out of the sum (they stay
    in the table as they are), and an all-null sum gives 0.  ``keys`` name
    further columns that tell totals apart, such as the snapshot.
    """
    return (
        paired.where(F.col("geo_value") != NATIONAL)
        .groupBy(*keys, "reference_date", "disease")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in value_columns])
        .withColumn("geo_value", F.lit(NATIONAL))
    )


def compare_snapshots(current: DataFrame, previous: DataFrame, replace_national: bool = False) -> DataFrame:
    """This week's counts left-joined to last week's, plus national totals.

    By default ready-made national rows of the snapshots stay beside the
    computed totals (two national rows per day); ``replace_national`` drops
    them so only the computed total remains.
    """
    paired = current.join(previous, list(OBS_KEY), "left").select(
        *OBS_KEY, "raw_obs_data", "raw_obs_data_prev_wk"
    )
    national = national_rollup(paired, ["raw_obs_data", "raw_obs_data_prev_wk"])
    if replace_national:
        paired = paired.where(F.col("geo_value") != NATIONAL)
    return paired.unionByName(national)


def lookback_dates(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """The previous week's report date and the cutoff of the review window."""
    return (
        report_date - dt.timedelta(days=PREVIOUS_WEEK_DAYS),
        report_date - dt.timedelta(days=LOOKBACK_DAYS),
    )

