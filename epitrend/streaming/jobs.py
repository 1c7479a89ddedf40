"""Incremental jobs on Structured Streaming.

Each job reads an input table as an unbounded file stream, keeps a
streaming aggregate in Spark's checkpointed state store, and writes its whole
result table after every micro-batch (complete output mode through
``foreachBatch``), each time to a folder of its own, so readers of the one
before are not disturbed.  Writing the whole result is idempotent: replaying a
batch after a failure cannot double count.  The checkpoint records which
input files were consumed, so a restart resumes without losing any.  The
aggregates are order-insensitive (maxima, sums, counts), so the final table
does not depend on arrival order or batch sizes.  Result sizes are bounded by
the key space (series x dates, or disease x jurisdiction x week), not by the
rows streamed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.functions.categories import trend_category
from epitrend.functions.diseases import REVIEW_DISEASES, normalize_disease
from epitrend.operators import runs
from epitrend.operators import snapshots as snap
from epitrend.operators.trends import SERIES_KEY, RT
from epitrend.plans.manifest import manifest_frame
from epitrend.sources.tables import table_path


@dataclass
class StreamTarget:
    """Where a streaming job keeps its result tables, one folder per batch, and its progress."""

    output: str
    checkpoint: str

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest result that was written completely."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.output}/batch-*/_SUCCESS")
        fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [(s.getModificationTime(), s.getPath().getParent().toString()) for s in fs.globStatus(done) or ()]
        if not found:
            raise FileNotFoundError(f"no complete result below {self.output}")
        return spark.read.parquet(max(found)[1])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream, with the schema read once up front.

    A folder streams every Parquet file that lands in it; a single-file table
    streams its parent folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_complete(aggregated: DataFrame, finish, target: StreamTarget) -> None:
    """Process everything available, writing the whole result after each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{target.output}/batch-{batch_id:012d}")

    query = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", target.checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _target(spark: SparkSession, name: str, target: StreamTarget | None) -> StreamTarget:
    if target is not None:
        return target
    from epitrend.plans.release import default_out_root

    base = default_out_root(spark, name)
    return StreamTarget(f"{base}/result", f"{base}/checkpoint")


MANIFEST_STREAM_COLUMNS = (
    "job_id", "task_id", "disease", "geo_value", "production_date", "report_date",
    "run_at", "blob_samples_path", "blob_summaries_path",
)


def run_manifest_stream(meta: DataFrame, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI) -> DataFrame:
    """Latest valid run per key as a streaming aggregate over metadata documents.

    The maximum of ``(instant, job_id, task_id)`` is the batch winner, and a
    repeated document cannot change a maximum.
    """
    valid = runs.valid_runs(meta, lo, hi)
    return valid.groupBy(*runs.SERIES_RUN_KEY).agg(
        F.max(F.struct("run_instant", "job_id", "task_id", "report_date")).alias("_w")
    )


def _finish_manifest(batch: DataFrame) -> DataFrame:
    flat = batch.select(*runs.SERIES_RUN_KEY, "_w.*")
    return manifest_frame(flat).select(*MANIFEST_STREAM_COLUMNS)


def stream_run_manifest(
    spark: SparkSession, root: str, lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI,
    target: StreamTarget | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the run manifest current as metadata documents arrive."""
    t = _target(spark, "stream-run-manifest", target)
    meta = source(spark, table_path(root, "run_metadata"), max_files_per_trigger)
    run_complete(run_manifest_stream(meta, lo, hi), _finish_manifest, t)
    return t.read(spark)


def snapshot_totals_stream(obs: DataFrame) -> DataFrame:
    rows = snap.reviewable(obs).where(
        F.col("reference_date") >= F.date_sub(F.col("report_date"), snap.LOOKBACK_DAYS)
    )
    return rows.groupBy("report_date", *snap.OBS_KEY).agg(
        F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("rows")
    )


def _finish_totals(batch: DataFrame) -> DataFrame:
    return batch.select(
        "report_date", *snap.OBS_KEY,
        F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("raw_obs_data"),
        "rows",
    )


def stream_snapshot_totals(
    spark: SparkSession, root: str, target: StreamTarget | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily counts per snapshot, maintained as observation rows arrive."""
    t = _target(spark, "stream-snapshot-totals", target)
    obs = source(spark, table_path(root, "observations"), max_files_per_trigger)
    run_complete(snapshot_totals_stream(obs), _finish_totals, t)
    return t.read(spark)


def trend_stream(samples: DataFrame) -> DataFrame:
    draws = samples.where(F.col("_variable") == RT)
    return draws.groupBy(*SERIES_KEY).agg(
        F.sum(F.when(F.col("value") > 1, F.lit(1)).otherwise(F.lit(0))).alias("_above"),
        F.count(F.lit(1)).alias("_n"),
    )


def _finish_trends(batch: DataFrame) -> DataFrame:
    p = F.col("_above").cast("double") / F.col("_n").cast("double")
    return batch.select(*SERIES_KEY, p.alias("p_growing")).withColumn(
        "five_cat_p_growing", trend_category(F.col("p_growing"))
    )


def stream_trend_categories(
    spark: SparkSession, root: str, target: StreamTarget | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Growth probabilities and categories, maintained as draws arrive."""
    t = _target(spark, "stream-trend-categories", target)
    samples = source(spark, table_path(root, "samples"), max_files_per_trigger)
    run_complete(trend_stream(samples), _finish_trends, t)
    return t.read(spark)


def snapshot_pairs_stream(obs: DataFrame) -> DataFrame:
    """Each day's sums in a snapshot and in the one a week before, as one streaming aggregate.

    A row counts for its own snapshot and as last week's for the next, so both
    meet under one key whichever arrives first.  A key without a day notes that a
    snapshot has rows at all.
    """
    wanted = (F.col("metric") == snap.COUNT_METRIC) & normalize_disease("disease").isin(*REVIEW_DISEASES)

    def counted(report_date, previous: bool):
        """The row's place in the pair of ``report_date``, if it lies in the pair's eight weeks."""
        place = F.struct(report_date.alias("report_date"), F.col("reference_date").alias("day"), F.lit(previous).alias("previous"))
        return F.when(wanted & (F.col("reference_date") >= F.date_sub(report_date, snap.LOOKBACK_DAYS)), place)

    seen = F.struct(F.col("report_date"), F.lit(None).cast("date").alias("day"), F.lit(False).alias("previous"))
    places = F.array_compact(F.array(seen, counted(F.col("report_date"), False), counted(F.date_add("report_date", snap.PREVIOUS_WEEK_DAYS), True)))
    rows = obs.withColumn("_at", F.explode(places))
    series = [F.when(F.col("_at.day").isNotNull(), c).alias(name) for name, c in (("geo_value", F.col("geo_value")), ("disease", normalize_disease("disease")))]
    sums = []
    for name, side in (("current", ~F.col("_at.previous")), ("previous", F.col("_at.previous"))):
        sums += [F.sum(F.when(side, F.col("value"))).alias(name), F.count(F.when(side, F.lit(1))).alias(f"{name}_rows")]
    return rows.groupBy(F.col("_at.report_date").alias("report_date"), F.col("_at.day").alias("reference_date"), *series).agg(*sums)


def _finish_pairs(batch: DataFrame) -> DataFrame:
    found = batch.where("reference_date is null").select("report_date")
    paired_days = found.join(found.select(F.date_add("report_date", snap.PREVIOUS_WEEK_DAYS).alias("report_date")), "report_date")
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    paired = batch.where("reference_date is not null and current_rows > 0").join(F.broadcast(paired_days), "report_date").select(
        "report_date", *snap.OBS_KEY, total("current").alias("raw_obs_data"),
        F.when(F.col("previous_rows") > 0, total("previous")).alias("raw_obs_data_prev_wk"),
    )
    return paired.unionByName(snap.national_rollup(paired, ["raw_obs_data", "raw_obs_data_prev_wk"], "report_date"))


def stream_snapshot_pairs(
    spark: SparkSession, root: str, target: StreamTarget | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """This week's and last week's counts side by side, kept current while rows of both snapshots arrive."""
    t = _target(spark, "stream-snapshot-pairs", target)
    obs = source(spark, table_path(root, "observations"), max_files_per_trigger)
    run_complete(snapshot_pairs_stream(obs), _finish_pairs, t)
    return t.read(spark)
