"""The whole weekly release as one Spark application.

Steps, in order, each writing one output under
``<out_root>/<release_name>/``:

1. the manifest of winning runs (persisted, then read back by later steps),
   and the run metadata split into clean and quarantined documents;
2. the winners' draws and summaries, merged and compacted (zstd level 15);
3. review tables for COVID-19 and Influenza from the snapshots of the single
   report date of the winners;
4. the trend table (Parquet and CSV with a header), computed from the merged
   draws;
5. one row of counts (winners, merged draw and summary rows), taken from
   metrics Spark observed while writing, so counting costs no extra pass;
6. on production runs only, and only after every other output exists, a new
   version of the release index.

Existing outputs raise unless ``overwrite``; production runs require it.  A
failed write raises and leaves the index untouched, because the index is
written last.

Every release run is an attempt with an id of its own, and notes each output
it completes under ``_attempts/<id>``.  ``resume`` continues the latest
attempt: it skips what that attempt wrote, writes everything else anew, even
over complete outputs of an older attempt, and advances the index once.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epitrend.functions.calendar import as_date, release_friday
from epitrend.functions.diseases import REVIEW_DISEASES
from epitrend.operators import release_index as idx
from epitrend.operators import runs
from epitrend.operators import snapshots as snap
from epitrend.operators import summaries as summ
from epitrend.operators.trends import growth_probability, rt_draws
from epitrend.plans.draws import require_task_rows
from epitrend.plans.inputs import Winners, table
from epitrend.plans.manifest import MANIFEST_COLUMNS, manifest_frame, run_metadata_status
from epitrend.plans.release_index import DEFAULT_TODAY
from epitrend.plans.snapshots import require_snapshots
from epitrend.session import checkpoint_root
from epitrend.sources import index_store, run_store
from epitrend.sources import sinks

DEFAULT_RELEASE_NAME = "2025-01-29"


def default_out_root(spark: SparkSession, name: str) -> str:
    """A fresh output folder in the cluster's checkpoint folder when the caller names none.

    Raises when no checkpoint folder is set, since any other default could be
    a folder of one machine.
    """
    return f"{checkpoint_root(spark)}/epitrend-{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class Release:
    spark: SparkSession
    root: str
    out_root: str
    release_name: str = DEFAULT_RELEASE_NAME
    lo: str = runs.DEFAULT_LO
    hi: str = runs.DEFAULT_HI
    production_date: dt.date | None = None
    overwrite: bool = True
    production: bool = False
    today: dt.date = field(default_factory=lambda: as_date(DEFAULT_TODAY))
    index_root: str | None = None
    resume: bool = False
    written: list = field(default_factory=list)
    manifest_rows: int = 0
    store_root: str | None = None
    #: The store is the only input, and keeps the release index too.
    store_only: bool = False
    counts: dict = field(default_factory=dict)
    ran: set = field(default_factory=set)
    attempt: str = ""

    @property
    def folder(self) -> str:
        return f"{self.out_root.rstrip('/')}/{self.release_name}"

    @property
    def internal(self) -> str:
        return f"{self.folder}/internal-review"

    @property
    def public(self) -> str:
        return f"{self.folder}/release"

    def index_folder(self) -> str:
        if self.store_only:
            return f"{self.store_root.rstrip('/')}/production_index"
        return self.index_root or f"{self.out_root.rstrip('/')}/production_index"

    def version_path(self, stamp: dt.datetime) -> str:
        """Where the index version saved at ``stamp`` goes."""
        name = index_store.version_name(stamp)
        return f"{self.index_folder()}/{name}.csv" if self.store_only else f"{self.index_folder()}/version={name}"

    def begin(self) -> None:
        """Start an attempt, or take up the latest one when resuming."""
        latest = f"{self.folder}/_attempts/latest"
        self.attempt = (self.resume and _read_marker(self.spark, latest)) or uuid.uuid4().hex
        _write_marker(self.spark, latest, self.attempt)

    def note(self, name: str) -> str:
        """Where this attempt notes that it completed an output."""
        return f"{self.folder}/_attempts/{self.attempt}/{name}"

    def done(self, name: str, path: str) -> bool:
        """Whether this attempt already wrote the output, and it is still there."""
        return self.resume and _read_marker(self.spark, self.note(name)) == path and index_store.path_exists(
            self.spark, f"{path}/_SUCCESS"
        )

    def step(self, name: str, path: str, write) -> str:
        """Run one write unless resuming past it; record the output."""
        if not self.done(name, path):
            write(path)
            _write_marker(self.spark, self.note(name), path)
            self.ran.add(name)
        self.written.append((name, path))
        return path


def _check_settings(rel: Release) -> None:
    if rel.production and not rel.overwrite:
        raise ValueError("production releases must run with overwrite")


def write_manifest(rel: Release) -> tuple[DataFrame, int]:
    if rel.store_root:
        meta = run_store.read_documents(rel.spark, rel.store_root).drop("usable")
    else:
        meta = table(rel.spark, rel.root, "run_metadata")
    statuses = run_metadata_status(meta)
    ow = rel.overwrite or rel.resume
    rel.step(
        "run_metadata_clean", f"{rel.internal}/run_metadata/clean",
        lambda p: sinks.write_parquet(statuses.where(F.col("status") == "ok"), p, ow),
    )
    rel.step(
        "run_metadata_quarantine", f"{rel.internal}/run_metadata/quarantine",
        lambda p: sinks.write_parquet(statuses.where(F.col("status") != "ok"), p, ow),
    )
    winning = runs.latest_runs(meta, rel.lo, rel.hi, rel.production_date)
    frame = manifest_frame(winning).select(*MANIFEST_COLUMNS, "run_instant")
    path = rel.step("manifest", f"{rel.internal}/manifest", lambda p: sinks.write_parquet(frame, p, ow))
    manifest = rel.spark.read.parquet(path)
    n = manifest.count()
    rel.manifest_rows = n
    if n == 0:
        raise ValueError("no winning runs in the window: nothing to release")
    return manifest, n


def write_merged(rel: Release, manifest: DataFrame, n: int, name: str) -> DataFrame:
    w = Winners(manifest, n)
    path = f"{rel.internal}/{name}"
    if rel.store_root:
        # Each winner's own file; a missing file fails the read.
        merged = run_store.read_task_files(rel.spark, rel.store_root, manifest, name)
    else:
        rows = table(rel.spark, rel.root, name)
        if not rel.done(name, path):
            require_task_rows(w, rows, name)
        merged = rows.join(w.tasks(), list(runs.TASK_KEY), "left_semi")
    # Row and task counts are gathered while the rows are written, not by
    # another pass.
    seen = Observation(f"merged_{name}")
    observed = merged.observe(seen, F.count(F.lit(1)).alias("rows"))
    rel.step(name, path, lambda p: sinks.write_compacted_parquet(observed, p, rel.overwrite or rel.resume))
    rel.counts[f"{name}_rows"] = seen
    return rel.spark.read.parquet(path)


def single_report_date(manifest: DataFrame) -> dt.date:
    row = manifest.agg(
        F.count_distinct("report_date").alias("n"), F.min("report_date").alias("d"),
        F.count_distinct(runs.utc_run_date("run_instant")).alias("runs"),
    ).first()
    if row["n"] != 1:
        raise ValueError(f"winning runs span {row['n']} report dates; a release needs exactly one")
    if row["runs"] != 1:
        warnings.warn(f"winning runs span {row['runs']} UTC run dates", stacklevel=2)
    return row["d"]


def review_week(rel: Release, manifest: DataFrame) -> DataFrame:
    """Winners of the week the review covers.

    That is the release's production date; without one, the week named by a
    date-like release name, else the latest production week among winners.
    """
    if rel.production_date is not None:
        return manifest
    try:
        week = as_date(rel.release_name)
    except ValueError:
        week = manifest.agg(F.max("production_date")).first()[0]
    return manifest.where(F.col("production_date") == F.lit(week))


def write_review(rel: Release, manifest: DataFrame, merged_summaries: DataFrame) -> None:
    week = review_week(rel, manifest)
    r = single_report_date(week)
    merged_summaries = merged_summaries.join(
        runs.bounded_broadcast(week.select(*runs.TASK_KEY), rel.manifest_rows), list(runs.TASK_KEY), "left_semi"
    )
    previous, cutoff = snap.lookback_dates(r)
    obs = table(rel.spark, rel.root, "observations")
    require_snapshots(obs, r, previous)
    comparison = snap.compare_snapshots(
        snap.format_snapshot(obs, r, cutoff, "raw_obs_data"),
        snap.format_snapshot(obs, previous, cutoff, "raw_obs_data_prev_wk"),
    )
    ow = rel.overwrite or rel.resume
    reviewed = F.col("disease").isin(*REVIEW_DISEASES)

    def saved(name: str, df: DataFrame) -> DataFrame:
        """Written once; every disease's tables read it back."""
        path = rel.step(name, f"{rel.internal}/review/{name}", lambda p: sinks.write_parquet(df.where(reviewed), p, ow))
        return rel.spark.read.parquet(path)

    compared = saved("snapshot_comparison", comparison)
    pivoted = saved("wide_summaries", summ.wide_summaries(merged_summaries.where(reviewed)))
    for disease in REVIEW_DISEASES:
        wide = pivoted.where(F.col("disease") == disease)
        cmp = compared.where(F.col("disease") == disease)
        slug = disease.lower().replace("-", "").replace(" ", "_")
        observed = summ.observed_and_modeled(cmp, wide)
        intervals = summ.interval_rows(wide, cmp)
        rel.step(f"review_observations_{slug}", f"{rel.internal}/review/{slug}/observations",
                 lambda p, df=observed: sinks.write_parquet(df, p, ow))
        rel.step(f"review_intervals_{slug}", f"{rel.internal}/review/{slug}/intervals",
                 lambda p, df=intervals: sinks.write_parquet(df, p, ow))


def write_trends(rel: Release, merged_samples: DataFrame) -> DataFrame:
    trend = growth_probability(rt_draws(merged_samples)).orderBy(
        F.col("geo_value").asc_nulls_last(), F.col("disease").asc_nulls_last(),
        F.col("reference_date").asc_nulls_last(),
    )
    ow = rel.overwrite or rel.resume
    pq = rel.step("trend_parquet", f"{rel.internal}/p_growing.parquet", lambda p: sinks.write_parquet(trend, p, ow))
    rel.step("trend_csv", f"{rel.internal}/p_growing.csv", lambda p: sinks.write_csv(rel.spark.read.parquet(pq), p, ow))
    return rel.spark.read.parquet(pq)


def current_index(rel: Release) -> DataFrame:
    """The newest index before this release.

    With an index folder given, or a store as the only input, the versions saved
    there alone count, and without any the index is empty; else the
    ``index_versions`` table counts too.
    """
    if rel.store_only:
        saved = run_store.read_saved_index(rel.spark, rel.store_root)
    else:
        saved = index_store.read_versions(rel.spark, rel.index_folder())
    if rel.index_root or rel.store_only:
        return rel.spark.createDataFrame([], idx.INDEX_SCHEMA) if saved is None else idx.latest_version(saved)
    seed = table(rel.spark, rel.root, "index_versions").select("version", "created_at", "release_date", "run_date")
    return idx.latest_version(seed if saved is None else seed.unionByName(saved))


def _read_marker(spark: SparkSession, path: str) -> str | None:
    if not index_store.path_exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return row[0] if row else None


def _write_marker(spark: SparkSession, path: str, value: str) -> None:
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def advance(rel: Release, manifest: DataFrame, now: dt.datetime | None = None) -> str | None:
    """Add a new index version for this attempt, exactly once.

    The version's path is recorded as pending before it is written and as
    done after; a rerun finding a pending version that was completely
    written only records it as done instead of adding another.
    """
    if not rel.production:
        return None
    done_marker = rel.note("index_version")
    pending_marker = rel.note("index_pending")
    done = _read_marker(rel.spark, done_marker)
    if done:
        rel.written.append(("index_version", done))
        return done
    pending = _read_marker(rel.spark, pending_marker)
    if pending and index_store.path_exists(rel.spark, f"{pending}/_SUCCESS"):
        _write_marker(rel.spark, done_marker, pending)
        rel.written.append(("index_version", pending))
        return pending
    run_date = runs.utc_run_date("run_instant")
    info = review_week(rel, manifest).agg(F.min(run_date).alias("d"), F.count_distinct(run_date).alias("n")).first()
    if info["n"] > 1:
        warnings.warn(f"winning runs span {info['n']} UTC run dates; using the earliest", stacklevel=2)
    update = rel.spark.createDataFrame([(rel.today, info["d"])], idx.INDEX_SCHEMA).withColumn(
        "release_date", release_friday("release_date")
    )
    new_index = idx.upsert(current_index(rel), update)
    stamp = now or dt.datetime.now(dt.timezone.utc)
    path = rel.version_path(stamp)
    _write_marker(rel.spark, pending_marker, path)
    index_store.write_index(new_index, path)
    _write_marker(rel.spark, done_marker, path)
    rel.written.append(("index_version", path))
    return path


def write_counts(rel: Release, manifest_rows: int) -> None:
    """One row of what the release found and wrote, from metrics of the writes."""
    rel.step("release_counts", f"{rel.internal}/release_counts", lambda p: _write_counts(rel, manifest_rows, p))


def _write_counts(rel: Release, manifest_rows: int, path: str) -> None:
    values = {"winners": manifest_rows}
    for name, seen in rel.counts.items():
        kind = name.removesuffix("_rows")
        if kind in rel.ran:
            values[name] = seen.get["rows"]
        else:
            # The step was complete from an earlier run: count what it wrote.
            values[name] = rel.spark.read.parquet(f"{rel.internal}/{kind}").count()
    row = rel.spark.createDataFrame([values], ", ".join(f"{k} bigint" for k in values))
    row.coalesce(1).write.mode("overwrite").parquet(path)


def run_release(rel: Release) -> DataFrame:
    _check_settings(rel)
    rel.begin()
    manifest, n = write_manifest(rel)
    merged_samples = write_merged(rel, manifest, n, "samples")
    merged_summaries = write_merged(rel, manifest, n, "summaries")
    write_review(rel, manifest, merged_summaries)
    trend = write_trends(rel, merged_samples)
    write_counts(rel, n)
    advance(rel, manifest)
    return trend


def build_release(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    lo=runs.DEFAULT_LO,
    hi=runs.DEFAULT_HI,
    production_date=None,
    release_name: str = DEFAULT_RELEASE_NAME,
    overwrite: bool = True,
    production: bool = True,
    today=DEFAULT_TODAY,
    index_root: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Select winners, merge draws and summaries, build review tables, classify, publish, advance the index.

    Returns the trend table written by the release: growth probability and
    category per series and date over every draw of the winners (all
    production weeks pooled when ``production_date`` is None).  With
    ``store_root`` the metadata documents and the winners' draw and summary
    files are read from a run store in place of the tables under ``root``.
    """
    rel = Release(
        spark, root, out_root or default_out_root(spark, "release"), release_name, lo, hi,
        as_date(production_date) if production_date is not None else None,
        overwrite, production, as_date(today), index_root, store_root=store_root,
    )
    return run_release(rel)


def resume_release(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    lo=runs.DEFAULT_LO,
    hi=runs.DEFAULT_HI,
    production_date=None,
    release_name: str = DEFAULT_RELEASE_NAME,
    today=DEFAULT_TODAY,
    index_root: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Finish a release that stopped part way: skip complete outputs, advance the index once.

    Returns the inventory of the release's outputs with their row counts.
    """
    rel = Release(
        spark, root, out_root or default_out_root(spark, "release"), release_name, lo, hi,
        as_date(production_date) if production_date is not None else None,
        True, True, as_date(today), index_root, resume=True, store_root=store_root,
    )
    run_release(rel)
    return inventory(spark, rel.written)


def inventory(spark: SparkSession, written: list) -> DataFrame:
    """One row per written output: its name, path and row count (read back)."""
    parts = []
    for name, path in written:
        if name == "index_version" or name.endswith("_csv") or path.endswith(".csv"):
            df = spark.read.option("header", True).csv(path)
        else:
            df = spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
