"""Observation snapshot jobs: formatting, week-over-week comparison and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrend.functions.calendar import as_date
from epitrend.functions.diseases import REVIEW_DISEASES, normalize_disease
from epitrend.operators import snapshots as snap
from epitrend.plans.inputs import DEFAULT_PRODUCTION_DATE, table

DEFAULT_REPORT_DATE = DEFAULT_PRODUCTION_DATE


def format_snapshot(
    spark: SparkSession, root: str, snapshot_date=DEFAULT_REPORT_DATE, report_date=None
) -> DataFrame:
    """Daily counts of one snapshot for the eight weeks before the report date."""
    s = as_date(snapshot_date)
    r = as_date(report_date) if report_date is not None else s
    _prev, cutoff = snap.lookback_dates(r)
    return snap.format_snapshot(table(spark, root, "observations"), s, cutoff).select(
        *snap.OBS_KEY, "raw_obs_data"
    )


def require_snapshots(obs: DataFrame, *dates) -> None:
    """Fail when a snapshot has no rows; there is no fallback date.

    One job over the ``report_date`` column, whose filter reaches the scan.
    """
    found = {
        r[0]
        for r in obs.where(F.col("report_date").isin(*dates)).select("report_date").distinct().collect()
    }
    missing = [d for d in dates if d not in found]
    if missing:
        raise FileNotFoundError(f"no observation snapshot dated {', '.join(map(str, missing))}")


def snapshot_comparison(
    spark: SparkSession, root: str, report_date=DEFAULT_REPORT_DATE, check: bool = True,
    replace_national: bool = False,
) -> DataFrame:
    """This week's counts next to last week's for the last eight weeks, plus national totals."""
    r = as_date(report_date)
    previous_date, cutoff = snap.lookback_dates(r)
    obs = table(spark, root, "observations")
    if check:
        require_snapshots(obs, r, previous_date)
    current = snap.format_snapshot(obs, r, cutoff, "raw_obs_data")
    previous = snap.format_snapshot(obs, previous_date, cutoff, "raw_obs_data_prev_wk")
    return snap.compare_snapshots(current, previous, replace_national)


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: rows the review keeps, why the others drop, nulls, future dates, repeats."""
    obs = table(spark, root, "observations")
    # Distinct full rows first (keeping how often each occurs), then one
    # aggregate per snapshot; both steps aggregate map-side.
    grouped = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_n"))
    metric_ok = F.col("metric") == snap.COUNT_METRIC
    disease_ok = normalize_disease("disease").isin(*REVIEW_DISEASES)
    in_window = F.col("reference_date") >= F.date_sub(F.col("report_date"), snap.LOOKBACK_DAYS)
    kept = metric_ok & disease_ok & in_window

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    per = grouped.groupBy("report_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        n(~metric_ok).alias("wrong_metric"),
        n(metric_ok & ~disease_ok).alias("unknown_disease"),
        n(metric_ok & disease_ok & ~in_window).alias("before_cutoff"),
        n(kept).alias("kept"),
        n(kept & F.col("value").isNull()).alias("null_values"),
        n(kept & (F.col("reference_date") > F.col("report_date"))).alias("future_dates"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
    )
    return per.select(
        "report_date",
        "rows",
        "wrong_metric",
        "unknown_disease",
        "before_cutoff",
        "kept",
        "null_values",
        "future_dates",
        (F.col("rows") - F.col("_distinct")).alias("repeated"),
    )


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: size, facilities, jurisdictions, diseases, date span and total count."""
    obs = table(spark, root, "observations")
    per = obs.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("facility_id").alias("facilities"),
        F.count_distinct("geo_value").alias("jurisdictions"),
        F.count_distinct("disease").alias("diseases"),
        F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"),
        F.coalesce(
            F.sum(F.when(F.col("metric") == snap.COUNT_METRIC, F.col("value"))), F.lit(0)
        ).cast("bigint").alias("total_value"),
    )
    # One row per snapshot date remains, so ordering them all in one
    # partition is cheap.
    w = Window.orderBy("report_date")
    return per.withColumn(
        "prev_gap_days", F.datediff(F.col("report_date"), F.lag("report_date").over(w))
    )


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each day's count is revised from one snapshot to the next."""
    counts = snap.format_all_snapshots(table(spark, root, "observations"), snap.LOOKBACK_DAYS)
    w = Window.partitionBy("geo_value", "disease", "reference_date").orderBy("report_date")
    return counts.select(
        "geo_value",
        "disease",
        "reference_date",
        "report_date",
        "count",
        F.lag("report_date").over(w).alias("prev_report_date"),
        F.lag("count").over(w).alias("prev_count"),
        (F.col("count") - F.lag("count").over(w)).alias("revision"),
    )


def reporting_completeness(spark: SparkSession, root: str, max_lag: int = 56) -> DataFrame:
    """How complete counts are at each reporting lag, against the latest snapshot."""
    obs = table(spark, root, "observations")
    counts = snap.format_all_snapshots(obs, None).where(F.col("geo_value") != snap.NATIONAL)
    # One row: the newest snapshot date.
    latest_date = obs.agg(F.max("report_date").alias("_latest"))
    final = counts.join(
        F.broadcast(latest_date), F.col("report_date") == F.col("_latest")
    ).select(*snap.OBS_KEY, F.col("count").alias("_final"))
    earlier = counts.join(
        F.broadcast(latest_date), F.col("report_date") < F.col("_latest")
    ).select(*snap.OBS_KEY, "report_date", "count")
    pairs = earlier.join(final, list(snap.OBS_KEY)).withColumn(
        "lag", F.datediff(F.col("report_date"), F.col("reference_date"))
    ).where(F.col("lag").between(1, max_lag))
    return pairs.groupBy("disease", "lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("count").cast("bigint").alias("reported"),
        F.sum("_final").cast("bigint").alias("final"),
    ).withColumn(
        "completeness",
        F.when(F.col("final") != 0, F.col("reported").cast("double") / F.col("final").cast("double")),
    )


def national_consistency(spark: SparkSession, root: str, report_date=DEFAULT_REPORT_DATE) -> DataFrame:
    """Ready-made national counts against the sum of the jurisdictions, per day and disease."""
    r = as_date(report_date)
    _prev, cutoff = snap.lookback_dates(r)
    counts = snap.format_snapshot(table(spark, root, "observations"), r, cutoff, "count")
    national = F.col("geo_value") == snap.NATIONAL
    return (
        counts.groupBy("reference_date", "disease")
        .agg(
            F.max(F.when(national, F.col("count"))).alias("national"),
            F.coalesce(F.sum(F.when(~national, F.col("count"))), F.lit(0)).cast("bigint").alias("states"),
        )
        .withColumn("difference", F.col("national") - F.col("states"))
    )


def revision_sources(spark: SparkSession, root: str) -> DataFrame:
    """Why counts changed since last week's snapshot: facilities that joined or left, and revised reports.

    A snapshot is compared with the one seven days before it, over dates that
    both cover: 56 to 8 days before the later one.  A count changes by what
    joining facilities add, what leaving ones take away, and the revisions of
    those in both snapshots.
    """
    obs = table(spark, root, "observations")
    week = snap.PREVIOUS_WEEK_DAYS
    taken, day = F.col("report_date"), F.col("reference_date")

    def covered(later):
        return day.between(F.date_sub(later, snap.LOOKBACK_DAYS), F.date_sub(later, week + 1))

    as_current, as_previous = covered(taken), covered(F.date_add(taken, week))
    facility = ("report_date", "geo_value", "disease", "facility_id")
    per_snapshot = snap.reviewable(obs).groupBy(*facility).agg(
        F.count_if(as_current).alias("_cur_rows"),
        F.count_if(as_previous).alias("_prev_rows"),
        F.coalesce(F.sum(F.when(as_current, F.col("value"))), F.lit(0)).alias("_cur"),
        F.coalesce(F.sum(F.when(as_previous, F.col("value"))), F.lit(0)).alias("_prev"),
    )
    # Each snapshot is the later one of a pair and the earlier one of the next.
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(taken.alias("report_date"), F.col("_cur_rows"), none.alias("_prev_rows"), F.col("_cur"), none.alias("_prev")),
        F.struct(F.date_add(taken, week).alias("report_date"), none.alias("_cur_rows"), F.col("_prev_rows"), none.alias("_cur"), F.col("_prev")),
    )
    measures = ("_cur_rows", "_prev_rows", "_cur", "_prev")
    both = (
        per_snapshot.select("geo_value", "disease", "facility_id", F.explode(sides).alias("_side"))
        .select("geo_value", "disease", "facility_id", "_side.*")
        .groupBy(*facility)
        .agg(*[F.sum(c).alias(c) for c in measures])
    )
    dates = obs.select("report_date").distinct()
    paired = dates.join(dates.select(F.date_add("report_date", week).alias("report_date")), "report_date", "left_semi")
    here, before = F.col("_cur_rows") > 0, F.col("_prev_rows") > 0

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

    return (
        both.where(here | before)
        .join(paired, "report_date", "left_semi")
        .groupBy("report_date", "geo_value", "disease")
        .agg(
            F.sum("_prev").cast("bigint").alias("prev_count"),
            F.sum("_cur").cast("bigint").alias("cur_count"),
            F.count_if(here & ~before).alias("joined_facilities"),
            total(here & ~before, F.col("_cur")).alias("joined_count"),
            F.count_if(before & ~here).alias("left_facilities"),
            total(before & ~here, F.col("_prev")).alias("left_count"),
            total(here & before, F.col("_cur") - F.col("_prev")).alias("revision"),
        )
    )
