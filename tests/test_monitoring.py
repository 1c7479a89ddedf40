"""Literal results of the jobs that watch counts, models, chains and the index; all rows are made up."""

import datetime as dt

import pytest

from epitrend.plans import counts, release_index
from epitrend.streaming import jobs as streaming
from tests.tables import meta_row, write_tables

D, T = dt.date, dt.datetime
R = D(2025, 1, 29)
week = dt.timedelta(7)


def observation(report, day, value, geo="AA", facility=1):
    return (report, day, geo, "Influenza", "count_ed_visits", facility, value)


def test_counts_grow_as_earlier_ones_of_their_age_did(spark, out_dir):
    # Counts doubled in their first week and grew by half in the second.
    days = {R - 2 * week: (10, 20, 30), R - week: (40, 80), R: (5,)}
    rows = [observation(day + i * week, day, value) for day, values in days.items() for i, value in enumerate(values)]
    root = write_tables(spark, out_dir, {"observations": rows})
    found = {(r.geo_value, r.lag): (r.reported, r.factor, r.estimate) for r in counts.delay_adjusted_counts(spark, root).collect()}
    local = {0: (5, 3.0, 15.0), 7: (80, 1.5, 120.0), 14: (30, 1.0, 30.0)}
    assert found == {("AA", lag): x for lag, x in local.items()} | {("US", lag): (n, None, e) for lag, (n, _, e) in local.items()}


def test_a_spike_stands_out_and_a_weekend_dip_does_not(spark, out_dir):
    rows = []
    for k in range(6):
        for back in range(1, 8):
            usual = 2 if (R - dt.timedelta(back)).weekday() > 4 else 100
            rows.append(observation(R - k * week, R - k * week - dt.timedelta(back), 400 if (k, back) == (0, 2) else usual))
    (found,) = counts.count_outliers(spark, write_tables(spark, out_dir, {"observations": rows})).collect()
    assert tuple(found) == (R, "AA", "Influenza", D(2025, 1, 27), 400, 5, 100.0, 10.0, 30.0)


def test_facilities_without_an_id_stay_apart_from_totals(spark, out_dir):
    rows = [observation(R, R, 6), observation(R, R, 2, facility=None), observation(R, R, None, facility=None), observation(R, R, 0, "BB", None)]
    found = {tuple(r)[2:] for r in counts.count_rollup(spark, write_tables(spark, out_dir, {"observations": rows})).collect()}
    assert found == {
        ("facility", "AA", 1, 6, 1, 0.75), ("facility", "AA", None, 2, 1, 0.25), ("facility", "BB", None, 0, 1, None),
        ("jurisdiction", "AA", None, 8, 2, 1.0), ("jurisdiction", "BB", None, 0, 1, 0.0), ("national", "US", None, 8, 3, None),
    }


def test_index_version_in_force_with_ties_and_before_the_first(spark, out_dir):
    friday = D(2025, 1, 31)
    versions = [("a", T(2025, 1, 29, 10), friday, D(2025, 1, 1)), ("b", T(2025, 1, 29, 12), friday, D(2025, 1, 2)), ("c", T(2025, 1, 29, 12), D(2025, 1, 24), R)]
    times = {"t1": "09:59:59", "t2": "10:00:00", "t3": "12:00:00", "t4": "23:00:00"}
    meta = [meta_row("j", t, "RSV", "AA", R, f"2025-01-29T{at}Z") for t, at in times.items()]
    meta += [meta_row("j", "t5", "RSV", "AA", R, "2025-02-09T01:00:00Z"), meta_row("j", "t5", "RSV", "AA", R, "2025-02-09T01:00:00Z", path="copy"), meta_row("j", "t6", "RSV", "AA", R, None)]
    root = write_tables(spark, out_dir, {"index_versions": versions, "run_metadata": meta})
    found = {r.task_id: (r.version, r.release_date, r.listed_run_date) for r in release_index.index_at_run(spark, root).collect()}
    late = ("c", friday, None)
    assert found == {"t1": (None, friday, None), "t2": ("a", friday, D(2025, 1, 1)), "t3": late, "t4": late, "t5": late}


def test_pairs_do_not_depend_on_arrival_or_restarts(spark, out_dir):
    rows = [observation(R, R - week, 3), observation(R - week, R - week, 1), observation(R - week, R - week, 1), observation(R, R, 9)]
    folder = f"{out_dir}/observations.parquet"
    target = streaming.StreamTarget(f"{out_dir}/result", f"{out_dir}/progress")
    schema = "report_date date, reference_date date, geo_value string, disease string, metric string, facility_id bigint, value bigint"
    for i in (3, 0, 2, 1):  # each call resumes the last one
        spark.createDataFrame([rows[i]], schema).coalesce(1).write.mode("append").parquet(folder)
        found = streaming.stream_snapshot_pairs(spark, out_dir, target)
    want = {(R, R - week, 3, 2), (R, R, 9, None)}
    assert {tuple(r) for r in found.where("geo_value = 'AA'").select("report_date", "reference_date", "raw_obs_data", "raw_obs_data_prev_wk").collect()} == want
    assert found.where("geo_value = 'US'").count() == 2 and found.count() == 4
