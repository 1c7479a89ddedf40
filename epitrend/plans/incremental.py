"""A stored per-week trend history, updated by merging only the weeks that changed.

The store holds the history partitioned by production week and a small
fingerprint table: per week, a hash of its winning runs and of their Rt
draws.  Each run recomputes the fingerprints (one partial aggregate over the
winners' draws, no shuffle of draws), recomputes trend rows only for weeks
whose fingerprint changed, and replaces just those week partitions.  A week
with a new winner therefore loses the superseded winner's rows.  With
unchanged inputs nothing is written.  Fingerprints are saved after the
history, so a run stopped in between simply redoes those weeks next time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.operators import runs
from epitrend.operators.trends import SERIES_KEY, growth_probability, rt_draws
from epitrend.plans.inputs import table, winners
from epitrend.sources import index_store, sinks

HISTORY_COLUMNS = ("production_date", *SERIES_KEY, "p_growing", "five_cat_p_growing")


def week_fingerprints(winning: DataFrame, draws: DataFrame) -> DataFrame:
    """Order-insensitive hash per production week of its winners and their Rt draws."""
    task_hash = F.xxhash64("job_id", "task_id").cast("decimal(38,0)")
    per_week_tasks = winning.groupBy("production_date").agg(
        F.sum(task_hash).alias("tasks_hash"), F.count(F.lit(1)).alias("tasks")
    )
    row_hash = F.xxhash64(
        "job_id", "task_id", "reference_date", "_chain", "_iteration", "_draw", "value"
    ).cast("decimal(38,0)")
    per_week_draws = draws.groupBy("production_date").agg(
        F.sum(row_hash).alias("draws_hash"), F.count(F.lit(1)).alias("draws")
    )
    return per_week_tasks.join(per_week_draws, "production_date", "left").select(
        "production_date", "tasks", "tasks_hash",
        F.coalesce("draws", F.lit(0)).alias("draws"),
        F.coalesce("draws_hash", F.lit(0).cast("decimal(38,0)")).alias("draws_hash"),
    )


def incremental_trend_history(
    spark: SparkSession, root: str, store: str | None = None,
    lo=runs.DEFAULT_LO, hi=runs.DEFAULT_HI,
) -> DataFrame:
    """Bring the stored history up to date with the current inputs and return it."""
    if store is None:
        from epitrend.plans.release import default_out_root

        store = default_out_root(spark, "trend-history")
    history_path = f"{store}/history"
    prints_path = f"{store}/fingerprints"

    w = winners(spark, root, lo, hi)
    keys = w.tasks("production_date")
    samples = table(spark, root, "samples").where(F.col("_variable") == "Rt")
    draws = samples.join(keys, list(runs.TASK_KEY))
    current = week_fingerprints(w.frame, draws)
    # One row per production week: small enough to compare on the driver.
    current_list = current.collect()
    current_rows = {r["production_date"]: tuple(r) for r in current_list}

    stored_rows = {}
    if index_store.path_exists(spark, f"{prints_path}/_SUCCESS"):
        stored_rows = {r["production_date"]: tuple(r) for r in spark.read.parquet(prints_path).collect()}

    changed = sorted(d for d, row in current_rows.items() if stored_rows.get(d) != row)
    removed = sorted(set(stored_rows) - set(current_rows))
    if not changed and not removed and index_store.path_exists(spark, f"{history_path}/_SUCCESS"):
        return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)

    changed_weeks = spark.createDataFrame([(d,) for d in changed], "production_date date")
    week_keys = runs.bounded_broadcast(
        w.frame.select(*runs.TASK_KEY, "production_date").join(
            runs.bounded_broadcast(changed_weeks, len(changed)), "production_date"
        ),
        w.doc_count,
    )
    fresh = growth_probability(
        rt_draws(table(spark, root, "samples"), "job_id", "task_id").join(week_keys, list(runs.TASK_KEY)),
        ("production_date", *SERIES_KEY),
    ).select(*HISTORY_COLUMNS)

    # A changed week may have lost all its rows: its new winners have no Rt draws.
    emptied = [d for d in changed if current_rows[d][3] == 0 and d in stored_rows]
    if removed or emptied or not index_store.path_exists(spark, f"{history_path}/_SUCCESS"):
        # Weeks vanished or lost their rows (or there is no table yet): write the whole history.
        everything = growth_probability(draws.select(*runs.TASK_KEY, "production_date", *SERIES_KEY, "value"),
                                        ("production_date", *SERIES_KEY)).select(*HISTORY_COLUMNS)
        everything.write.mode("overwrite").partitionBy("production_date").parquet(history_path)
    elif changed:
        sinks.write_partitions(fresh, history_path, "production_date")
    spark.createDataFrame(current_list, current.schema).write.mode("overwrite").parquet(prints_path)
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)
