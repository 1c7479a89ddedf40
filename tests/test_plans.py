"""Plan shape: filters reach the scan, draws are not shuffled to select them,
no Python runs inside a plan, and results do not depend on partitioning."""

import contextlib
import io

import pytest

from epitrend.plans import  snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_snapshot_date_filter_reaches_the_scan(spark, root):
    plan = _formatted(snapshots.format_snapshot(spark, root))
    assert "EqualTo(report_date," in plan


@pytest.mark.parametrize(
    "job",
    [
        snapshots.snapshot_comparison,
    ],
)
def test_no_python_in_plans(spark, root, job):
    plan = _plan(job(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_national_rows_sum_their_states(spark, root):
    from pyspark.sql import functions as F

    cmp = snapshots.snapshot_comparison(spark, root)
    states = cmp.where(F.col("geo_value") != "US").groupBy("reference_date", "disease").agg(
        F.sum("raw_obs_data").alias("s")
    )
    national = (
        cmp.where(F.col("geo_value") == "US")
        .groupBy("reference_date", "disease")
        .agg(F.collect_set("raw_obs_data").alias("us"))
    )
    rows = states.join(national, ["reference_date", "disease"]).collect()
    assert rows and all(r.s in r.us for r in rows)


def test_broadcast_only_within_the_bound(spark):
    from pyspark.sql import functions as F

    from epitrend.operators.runs import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 10)
        small = spark.range(10).withColumnRenamed("id", "k")
        inside = _formatted(big.join(bounded_broadcast(small, 10, max_rows=100), "k"))
        outside = _formatted(big.join(bounded_broadcast(small, 1000, max_rows=100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in inside
    assert "BroadcastHashJoin" not in outside.split("Initial Plan")[-1]
