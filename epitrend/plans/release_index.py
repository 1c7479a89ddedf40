"""Release index jobs: reading, updating, replaying and auditing the versioned index."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrend.functions.calendar import as_date, release_friday
from epitrend.operators import release_index as idx
from epitrend.operators import runs
from epitrend.plans.inputs import DEFAULT_PRODUCTION_DATE, table, winners

DEFAULT_TODAY = "2025-01-30"
DEFAULT_UPDATES = (
    (dt.date(2025, 1, 31), dt.date(2025, 1, 30)),
    (dt.date(2025, 4, 4), dt.date(2025, 4, 2)),
    (dt.date(2025, 3, 28), None),
)


def latest_index_version(spark: SparkSession, root: str) -> DataFrame:
    """The current release index: every row of the newest saved version."""
    return idx.latest_version(table(spark, root, "index_versions"))


def updates_frame(spark: SparkSession, updates) -> DataFrame:
    if isinstance(updates, DataFrame):
        return updates
    return spark.createDataFrame([tuple(u) for u in updates], idx.INDEX_SCHEMA)


def upsert_index(spark: SparkSession, root: str, updates=DEFAULT_UPDATES) -> DataFrame:
    """Apply a batch of release-date updates to the current index."""
    current = latest_index_version(spark, root)
    return idx.upsert(current, updates_frame(spark, updates))


def week_run_dates(winning: DataFrame) -> DataFrame:
    """Earliest UTC run date and number of distinct run dates per production week."""
    run_date = runs.utc_run_date("run_instant")
    return winning.groupBy("production_date").agg(
        F.min(run_date).alias("run_date"), F.count_distinct(run_date).alias("_run_dates")
    )


def advance_index(
    spark: SparkSession,
    root: str,
    today=DEFAULT_TODAY,
    production_date=DEFAULT_PRODUCTION_DATE,
    lo=runs.DEFAULT_LO,
    hi=runs.DEFAULT_HI,
) -> DataFrame:
    """The index after a production release: the coming Friday uses this week's run date.

    The run date is the earliest UTC date among the week's winners; a warning
    is raised when the winners span several run dates.  Without any saved
    version the index starts empty.
    """
    p = as_date(production_date)
    friday = release_friday(F.lit(as_date(today)))
    w = winners(spark, root, lo, hi, p).frame
    dates = week_run_dates(w)
    info = dates.select("_run_dates").first()
    if info is not None and info["_run_dates"] > 1:
        warnings.warn(
            f"winners of {p} span {info['_run_dates']} UTC run dates; using the earliest",
            stacklevel=2,
        )
    update = dates.select(friday.alias("release_date"), "run_date")
    if info is None:
        update = spark.range(1).select(friday.alias("release_date"), F.lit(None).cast("date").alias("run_date"))
    versions = table(spark, root, "index_versions")
    return idx.upsert(idx.latest_version(versions), update)


def index_history(spark: SparkSession, root: str) -> DataFrame:
    """How each release week's run date evolved across saved versions."""
    versions = table(spark, root, "index_versions")
    rows = versions.dropDuplicates(["release_date", "version"])
    order = Window.partitionBy("release_date").orderBy("created_at", "version")
    history = rows.withColumns(
        {
            "_prev": F.lag("run_date").over(order),
            "_pos": F.row_number().over(order),
        }
    ).groupBy("release_date").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("version"))).alias("first_version"),
        F.max(F.when(F.col("_pos") == 1, F.col("run_date"))).alias("first_run_date"),
        F.count(
            F.when((F.col("_pos") > 1) & ~F.col("run_date").eqNullSafe(F.col("_prev")), F.lit(1))
        ).cast("int").alias("changes"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    current = idx.latest_version(versions).select(
        "release_date", F.col("run_date").alias("current_run_date")
    )
    return history.join(current, "release_date", "left").select(
        "release_date", "first_version", "first_run_date", "current_run_date", "changes", "versions"
    )


ALL_TIME = ("1900-01-01T00:00:00Z", "9999-12-31T23:59:59Z")


def replay_index(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the index by replaying every production week's update, and compare with the saved one.

    Replaying upserts in week order leaves, for each Friday, the run date of
    the latest production week feeding it, which is one grouped aggregate.
    """
    w = winners(spark, root, *ALL_TIME).frame
    per_week = week_run_dates(w).withColumn("release_date", release_friday(F.col("production_date")))
    replayed = per_week.groupBy("release_date").agg(
        F.max_by("run_date", "production_date").alias("replayed_run_date")
    )
    saved = latest_index_version(spark, root).select(
        "release_date", F.col("run_date").alias("saved_run_date")
    )
    return replayed.join(saved, "release_date", "full").select(
        "release_date",
        "replayed_run_date",
        "saved_run_date",
        F.coalesce(F.col("replayed_run_date") == F.col("saved_run_date"), F.lit(False)).alias("matches"),
    )


def release_run_dates(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Per production week, the UTC run dates of its winners against the run date the index records.

    Flags weeks whose release Friday is missing from the current index or
    records a run date other than the earliest run date of the week's
    winners, and weeks whose winners ran on several dates.
    """
    w = winners(spark, root, lo, hi).frame
    run_date = runs.utc_run_date("run_instant")
    weeks = w.groupBy("production_date").agg(
        F.count(F.lit(1)).alias("winners"),
        F.min(run_date).alias("first_run_date"),
        F.max(run_date).alias("last_run_date"),
        F.count_distinct(run_date).alias("run_dates"),
    ).withColumn("release_date", release_friday(F.col("production_date")))
    recorded = latest_index_version(spark, root).select(
        "release_date", F.col("run_date").alias("recorded_run_date")
    )
    return weeks.join(recorded, "release_date", "left").select(
        "production_date",
        "release_date",
        "winners",
        "first_run_date",
        "last_run_date",
        "run_dates",
        "recorded_run_date",
        F.coalesce(F.col("recorded_run_date") == F.col("first_run_date"), F.lit(False)).alias("agrees"),
    )


def index_at_run(spark: SparkSession, root: str) -> DataFrame:
    """For every model run, the index version in force when it finished and the run date it lists.

    A version is in force from its own time to the next one's.  These spans are cut
    into days, so that runs meet them on the day: no run is compared with all
    versions, and no day's runs have to meet in one task.
    """
    run = [*runs.TASK_KEY, *runs.SERIES_RUN_KEY, "run_instant"]
    finished = runs.with_instant(table(spark, root, "run_metadata")).where("run_instant is not null").select(*run).distinct()
    versions = table(spark, root, "index_versions")
    # One row per saved version; of those saved at once only the greatest name has a span.
    following = F.lead("created_at").over(Window.orderBy("created_at", "version"))
    last_day = finished.agg(F.max(F.to_date("run_instant"))).first()[0]
    spans = (
        versions.select("created_at", "version").distinct().withColumn("_until", following)
        .withColumn("_last", F.least(F.coalesce(F.to_date("_until"), F.lit(last_day).cast("date")), F.lit(last_day).cast("date")))
        .where(F.to_date("created_at") <= F.col("_last"))
        .select("version", F.col("created_at").alias("_from"), "_until", F.explode(F.sequence(F.to_date("created_at"), "_last")).alias("_day"))
    )
    in_force = (
        (F.to_date("run_instant") == F.col("_day"))
        & (F.col("run_instant") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("run_instant") < F.col("_until")))
    )
    listed = versions.select("version", F.col("created_at").alias("_from"), "release_date", F.col("run_date").alias("listed_run_date")).distinct()
    found = finished.join(spans, in_force, "left").withColumn("release_date", release_friday("production_date"))
    return found.join(listed, ["version", "_from", "release_date"], "left").select(
        *run[:-1], F.col("run_instant").alias("run_at"), "version", "release_date", "listed_run_date"
    )
