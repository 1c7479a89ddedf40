"""Run-selection jobs: which model runs count for a release, and audits of them."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.functions.calendar import release_friday
from epitrend.functions.run_time import run_at_instant, run_at_status
from epitrend.operators import runs
from epitrend.operators.combine import one_row
from epitrend.plans.inputs import DEFAULT_PRODUCTION_DATE, document_count, table, winners

MANIFEST_COLUMNS = (
    "job_id",
    "task_id",
    "disease",
    "geo_value",
    "production_date",
    "report_date",
    "run_at",
    "model",
    "blob_samples_path",
    "blob_summaries_path",
)


def manifest_frame(winning: DataFrame) -> DataFrame:
    """Manifest rows of winning runs: ``run_at`` is replaced by its UTC instant."""
    return runs.artifact_paths(winning).withColumn("run_at", F.col("run_instant"))


def run_manifest(
    spark: SparkSession,
    root: str,
    lo=runs.DEFAULT_LO,
    hi=runs.DEFAULT_HI,
    production_date=None,
) -> DataFrame:
    """Latest valid run per disease, jurisdiction and production week, with artifact paths.

    ``run_at`` must carry an offset; runs outside ``[lo, hi]`` (inclusive)
    never compete.  With ``production_date`` only that week's winners are
    kept, after the winners are chosen.
    """
    w = winners(spark, root, lo, hi, production_date)
    return manifest_frame(w.frame).select(*MANIFEST_COLUMNS)


def discover_run_files(
    spark: SparkSession,
    root: str,
    lo="2025-01-29 00:00:00",
    hi="2025-01-31 00:00:00",
) -> DataFrame:
    """Metadata documents that landed in the store inside a creation-time window."""
    meta = table(spark, root, "run_metadata")
    return meta.where(
        F.col("path").endswith("metadata.json") & runs.in_window(F.col("created_at"), lo, hi)
    ).select("path", "job_id", "task_id", "created_at")


REQUIRED_FIELDS = ("job_id", "task_id", "disease", "geo_value", "production_date")


def run_metadata_status(meta: DataFrame) -> DataFrame:
    """Each document with a status: ``ok`` or the first failing check."""
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    return meta.withColumn(
        "status",
        F.when(missing, F.lit("missing_field")).otherwise(
            F.coalesce(run_at_status(F.col("run_at")), F.lit("ok"))
        ),
    )


def validate_run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Check each metadata document; report its status and the copy it duplicates.

    The smallest and second-smallest path of each task come from two
    grouped minima (partial aggregates), so a document copied many times is
    never gathered into one task.
    """
    meta = run_metadata_status(table(spark, root, "run_metadata"))
    task = list(runs.TASK_KEY)
    n_docs = document_count(spark, root)
    first = meta.groupBy(*task).agg(F.min("path").alias("_first"))
    second = (
        meta.join(runs.bounded_broadcast(first, n_docs), task)
        .where(F.col("path") > F.col("_first"))
        .groupBy(*task)
        .agg(F.min("path").alias("_second"))
    )
    return (
        meta.join(runs.bounded_broadcast(first, n_docs), task, "left")
        .join(runs.bounded_broadcast(second, n_docs), task, "left")
        .select(
            "path",
            "job_id",
            "task_id",
            "status",
            F.when(F.col("status") == "ok", run_at_instant("run_at")).alias("run_at_utc"),
            F.when(F.col("path") == F.col("_first"), F.col("_second"))
            .otherwise(F.col("_first"))
            .alias("duplicate_of"),
        )
    )


def check_single_date(
    spark: SparkSession,
    root: str,
    production_date=DEFAULT_PRODUCTION_DATE,
    lo=runs.DEFAULT_LO,
    hi=runs.DEFAULT_HI,
) -> DataFrame:
    """Whether a release's winners share one report date and one UTC run date."""
    w = winners(spark, root, lo, hi, production_date).frame
    run_date = runs.utc_run_date("run_instant")
    return w.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_distinct("report_date").alias("n_report_dates"),
        F.min("report_date").alias("min_report_date"),
        F.max("report_date").alias("max_report_date"),
        F.count_distinct(run_date).alias("n_run_dates"),
        F.min(run_date).alias("min_run_date"),
        F.max(run_date).alias("max_run_date"),
    ).withColumns(
        {
            "report_ok": F.col("n_report_dates") == 1,
            "run_ok": F.col("n_run_dates") == 1,
        }
    )


def enforce_single_date(check: DataFrame) -> dict:
    """Act on :func:`check_single_date`: fail on several report dates, warn on run dates."""
    row = check.first().asDict()
    if not row["report_ok"]:
        raise ValueError(
            f"winning runs span {row['n_report_dates']} report dates "
            f"({row['min_report_date']} to {row['max_report_date']}); expected one"
        )
    if not row["run_ok"]:
        warnings.warn(
            f"winning runs span {row['n_run_dates']} UTC run dates "
            f"({row['min_run_date']} to {row['max_run_date']}); using the earliest",
            stacklevel=2,
        )
    return row


def release_counts(
    spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI
) -> DataFrame:
    """What a release run found and selected, as one row of counts."""
    meta = table(spark, root, "run_metadata")
    valid = runs.valid_runs(meta, lo, hi)
    win = runs.latest_runs(meta, lo, hi)
    versions = table(spark, root, "index_versions")
    return one_row(
        {
            "documents": (meta.where(runs.in_window(F.col("created_at"), lo, hi)), F.count(F.lit(1))),
            "valid_runs": (valid, F.count_distinct("job_id", "task_id")),
            "winners": (win, F.count(F.lit(1))),
            "jobs": (win, F.count_distinct("job_id")),
            "index_versions": (versions, F.count_distinct("version")),
        },
        {k: "bigint" for k in ("documents", "valid_runs", "winners", "jobs", "index_versions")},
    )


def distinct_jobs(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Jobs owning winning runs, with their task count, diseases and week span."""
    w = winners(spark, root, lo, hi).frame
    return w.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.concat_ws(",", F.array_sort(F.collect_set("disease"))).alias("diseases"),
        F.min("production_date").alias("first_production_date"),
        F.max("production_date").alias("last_production_date"),
    )


def rerun_audit(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Per disease, jurisdiction and week: competing runs, the winner, and ties."""
    meta = table(spark, root, "run_metadata")
    key = list(runs.SERIES_RUN_KEY)
    n_docs = document_count(spark, root)
    valid = runs.valid_runs(meta, lo, hi)
    # Grouped aggregates only (each partial per map task), so a key with
    # very many reruns is never gathered into one task.
    per_key = valid.groupBy(*key).agg(
        F.count_distinct("job_id", "task_id").alias("runs"),
        F.max(F.struct("run_instant", "job_id", "task_id")).alias("_win"),
    )
    latest = per_key.select(*key, F.col("_win.run_instant").alias("_max"))
    at_max = (
        valid.join(runs.bounded_broadcast(latest, n_docs), key)
        .where(F.col("run_instant") == F.col("_max"))
        .groupBy(*key)
        .agg(F.count_distinct("job_id", "task_id").alias("_at_max"))
    )
    invalid = (
        runs.with_instant(meta)
        .where(F.col("run_instant").isNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("invalid_docs"))
    )
    return (
        per_key.join(at_max, key, "left")
        .join(invalid, key, "left")
        .select(
            *key,
            "runs",
            F.coalesce(F.col("invalid_docs"), F.lit(0)).cast("bigint").alias("invalid_docs"),
            F.col("_win.job_id").alias("win_job_id"),
            F.col("_win.task_id").alias("win_task_id"),
            (F.col("_at_max") > 1).alias("tied"),
            (F.col("runs") - 1).alias("superseded"),
        )
    )


def missing_series(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Jurisdictions without a winning run for a disease in a week it was run.

    The candidate grid is every (disease, week) that has a winner times the
    jurisdiction dimension; both are small and bounded (diseases x weeks, and
    a fixed list of jurisdictions), and the output is that grid minus the
    winners, so the product is the result itself rather than an intermediate.
    """
    w = winners(spark, root, lo, hi).frame
    all_locations = table(spark, root, "locations")
    n_locations = all_locations.count()
    pairs = w.select("disease", "production_date").distinct()
    grid = pairs.crossJoin(runs.bounded_broadcast(all_locations.select("geo_value", "name"), n_locations))
    return grid.join(
        w.select(*runs.SERIES_RUN_KEY), list(runs.SERIES_RUN_KEY), "left_anti"
    ).select("disease", "production_date", "geo_value", "name")


def orphan_tasks(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Winners without draws or summaries, and draws or summaries without a document."""
    meta = table(spark, root, "run_metadata")
    w = winners(spark, root, lo, hi)
    task = list(runs.TASK_KEY)
    win_tasks = w.frame.select(*task).distinct()
    doc_tasks = meta.select(*task).distinct()
    sample_tasks = table(spark, root, "samples").select(*task).distinct()
    summary_tasks = table(spark, root, "summaries").select(*task).distinct()
    parts = [
        win_tasks.join(sample_tasks, task, "left_anti").withColumn("issue", F.lit("no_samples")),
        win_tasks.join(summary_tasks, task, "left_anti").withColumn("issue", F.lit("no_summaries")),
        sample_tasks.join(doc_tasks, task, "left_anti").withColumn(
            "issue", F.lit("samples_without_document")
        ),
        summary_tasks.join(doc_tasks, task, "left_anti").withColumn(
            "issue", F.lit("summaries_without_document")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_runs(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Winners that ran after their Friday release or whose document landed over an hour late."""
    w = winners(spark, root, lo, hi).frame
    friday = release_friday(F.col("production_date"))
    run_date = runs.utc_run_date("run_instant")
    upload_micros = F.timestamp_diff("MICROSECOND", F.col("run_instant"), F.col("created_at"))
    reason = F.when(run_date > friday, F.lit("after_release")).when(
        upload_micros > F.lit(3600 * 1_000_000), F.lit("slow_upload")
    )
    return (
        w.select(
            "job_id",
            "task_id",
            "disease",
            "geo_value",
            "production_date",
            friday.alias("release_friday"),
            F.datediff(run_date, F.col("production_date")).alias("lag_days"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def release_friday_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every production and report date of the run metadata, with its release Friday."""
    meta = table(spark, root, "run_metadata")
    dates = meta.select(
        F.explode(
            F.array(
                F.struct(F.col("production_date").alias("date"), F.lit(1).alias("bit")),
                F.struct(F.col("report_date").alias("date"), F.lit(2).alias("bit")),
            )
        ).alias("d")
    ).select("d.date", "d.bit")
    per_date = dates.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.bit_or("bit").alias("_kinds")
    )
    friday = release_friday(F.col("date"))
    return per_date.select(
        "date",
        F.when(F.col("_kinds") == 3, F.lit("both"))
        .when(F.col("_kinds") == 1, F.lit("production"))
        .otherwise(F.lit("report"))
        .alias("kind"),
        friday.alias("release_friday"),
        F.datediff(friday, F.col("date")).alias("weekday_offset"),
    )


def series_final_points(spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Where each winner's observed data and estimates end, and the gap to its week."""
    w = winners(spark, root, lo, hi)
    summaries = table(spark, root, "summaries").join(w.tasks(), list(runs.TASK_KEY))
    observed = F.col("_variable") == "processed_obs_data"
    ends = summaries.groupBy(*runs.TASK_KEY).agg(
        F.max(F.when(observed & F.col("value").isNotNull(), F.col("reference_date"))).alias(
            "final_datapoint"
        ),
        F.max(F.when(~observed, F.col("reference_date"))).alias("last_estimate"),
    )
    return (
        w.frame.select(*runs.TASK_KEY, "disease", "geo_value", "production_date")
        .join(ends, list(runs.TASK_KEY), "left")
        .select(
            "job_id",
            "task_id",
            "disease",
            "geo_value",
            "production_date",
            "final_datapoint",
            "last_estimate",
            F.datediff(F.col("production_date"), F.col("final_datapoint")).alias("days_short"),
        )
    )
