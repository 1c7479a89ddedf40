"""Literal cases for the rules the jobs must get exactly right."""

import datetime as dt
import math
import warnings

import pytest
from pyspark.sql import functions as F

from epitrend.functions.calendar import release_friday
from epitrend.functions.categories import growth_share, threshold_category, trend_category
from epitrend.functions.run_time import parse_instant_literal, run_at_instant, run_at_status
from epitrend.operators import summaries as summ
from epitrend.plans import manifest, release_index, snapshots
from tests.tables import D, meta_row, write_tables

FRIDAY_CASES = [(D(2025, 1, d), D(2025, 1, 31)) for d in range(25, 32)] + [
    (D(2025, 2, d), D(2025, 2, 7)) for d in range(1, 8)
] + [(D(2025, 2, 8), D(2025, 2, 14))]


def test_release_friday_column(spark):
    df = spark.createDataFrame(FRIDAY_CASES, "in_date date, want_date date")
    got = df.select("want_date", release_friday("in_date").alias("got")).collect()
    assert len(got) == 15
    assert all(r.want_date == r.got for r in got)


SEED = [(D(2025, 1, 31), D(2025, 1, 29))]


RUN_AT_CASES = [
    ("2025-01-29T23:30:00-0500", dt.datetime(2025, 1, 30, 4, 30), None),
    ("2025-01-29T23:30:00-05:00", dt.datetime(2025, 1, 30, 4, 30), None),
    ("2025-01-29T09:33:41+0000", dt.datetime(2025, 1, 29, 9, 33, 41), None),
    ("2025-01-29T09:33:41Z", dt.datetime(2025, 1, 29, 9, 33, 41), None),
    ("2025-01-29T01:00:00+05:30", dt.datetime(2025, 1, 28, 19, 30), None),
    ("2025-01-29T23:30:00", None, "no_offset"),
    (None, None, "null_run_at"),
    ("2025-02-30T10:00:00-0500", None, "bad_run_at"),
    ("yesterday", None, "bad_run_at"),
    ("2025-01-29T23:59:59+2359", dt.datetime(2025, 1, 29, 0, 0, 59), None),
    ("2025-01-29T23:30:60-0500", None, "bad_run_at"),
    ("2025-01-29T23:30:00+9999", None, "bad_run_at"),
    ("2025-01-29T23:30:00+0560", None, "bad_run_at"),
    ("2025-01-29T23:30:00-2400", None, "bad_run_at"),
    ("2025-01-29T23:30:00-0500\n", None, "bad_run_at"),
    ("2025-01-29T23:30:00\n", None, "bad_run_at"),
]


def test_run_at_instant_and_status(spark):
    df = spark.createDataFrame([(c[0],) for c in RUN_AT_CASES], "run_at string")
    got = df.select(run_at_instant("run_at").alias("i"), run_at_status("run_at").alias("s")).collect()
    for (text, instant, status), row in zip(RUN_AT_CASES, got):
        assert row.i == instant, text
        assert row.s == status, text


def test_window_bound_literals():
    assert parse_instant_literal("2025-01-29T10:00:00-05:00") == dt.datetime(2025, 1, 29, 15)
    assert parse_instant_literal("2025-01-29 10:00:00") == dt.datetime(2025, 1, 29, 10)
    assert parse_instant_literal("2025-01-29T10:00:00Z") == dt.datetime(2025, 1, 29, 10)


def test_window_is_closed_and_ties_go_to_greatest_ids(spark, tmp_path):
    lo, hi = "2025-01-29T00:00:00Z", "2025-01-30T00:00:00Z"
    p = D(2025, 1, 29)
    rows = [
        # on each bound, and one second outside each
        meta_row("job-a", "t1", "COVID-19", "AA", p, "2025-01-29T00:00:00+0000"),
        meta_row("job-a", "t2", "COVID-19", "AB", p, "2025-01-30T00:00:00Z"),
        meta_row("job-a", "t3", "COVID-19", "AC", p, "2025-01-28T23:59:59+0000"),
        meta_row("job-a", "t4", "COVID-19", "AD", p, "2025-01-30T00:00:01+0000"),
        # newest outside the window, two tied inside it
        meta_row("job-z", "t9", "Influenza", "BB", p, "2025-02-05T10:00:00+0000"),
        meta_row("job-b", "t1", "Influenza", "BB", p, "2025-01-29T10:00:00+0000"),
        meta_row("job-c", "t1", "Influenza", "BB", p, "2025-01-29T05:00:00-0500"),
        # the same local time without an offset is rejected
        meta_row("job-y", "t1", "Influenza", "CC", p, "2025-01-29T12:00:00"),
    ]
    root = write_tables(spark, str(tmp_path), {"run_metadata": rows})
    got = {
        (r.geo_value, r.job_id, r.task_id)
        for r in manifest.run_manifest(spark, root, lo, hi).collect()
    }
    assert got == {("AA", "job-a", "t1"), ("AB", "job-a", "t2"), ("BB", "job-c", "t1")}


def test_two_production_dates_both_win(spark, tmp_path):
    rows = [
        meta_row("j1", "t1", "RSV", "AA", D(2025, 1, 22), "2025-01-22T10:00:00Z"),
        meta_row("j2", "t1", "RSV", "AA", D(2025, 1, 29), "2025-01-29T10:00:00Z"),
    ]
    root = write_tables(spark, str(tmp_path), {"run_metadata": rows})
    assert manifest.run_manifest(spark, root).count() == 2
    assert manifest.run_manifest(spark, root, production_date=D(2025, 1, 29)).count() == 1


def test_growth_share_counts_nulls_and_nan(spark):
    df = spark.createDataFrame([(2.0,), (1.0,), (0.5,), (None,)], "value double")
    assert df.agg(growth_share("value")).first()[0] == 0.25
    df = spark.createDataFrame([(float("nan"),), (0.5,)], "value double")
    assert df.agg(growth_share("value")).first()[0] == 0.5


def test_categories_on_edges_and_outside(spark):
    ps = [0.0, 0.10, 0.25, 0.75, 0.90, 1.0, -0.1, 1.1, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select(trend_category("p").alias("c"), threshold_category("p").alias("t")).collect()
    assert [r.c for r in got] == [
        "Declining", "Declining", "Likely Declining", "Not Changing", "Likely Growing", "Growing",
        None, None, None,
    ]
    assert [r.t for r in got][:6] == [r.c for r in got][:6]
    assert [r.t for r in got][6:] == ["Declining", None, None]


def obs_row(report, ref, geo, disease, value, metric="count_ed_visits", facility=1):
    return (report, ref, geo, disease, metric, facility, value)


def test_snapshot_comparison_rules(spark, tmp_path):
    r, prev = D(2025, 1, 29), D(2025, 1, 22)
    rows = [
        # 56 days back stays, 57 days back goes
        obs_row(r, r - dt.timedelta(days=56), "AA", "COVID-19", 3),
        obs_row(r, r - dt.timedelta(days=57), "AA", "COVID-19", 9),
        obs_row(prev, r - dt.timedelta(days=56), "AA", "COVID-19", 2),
        # a key only in the older snapshot vanishes
        obs_row(prev, D(2025, 1, 10), "ZZ", "COVID-19", 5),
        # a date missing from the previous snapshot: null for states, 0 nationally
        obs_row(r, D(2025, 1, 28), "AA", "Influenza", 3),
        obs_row(r, D(2025, 1, 28), "AB", "Influenza", 4),
        obs_row(r, D(2025, 1, 28), "US", "Influenza", 100, facility=None),
        # spellings: the alias is recoded, other spellings stay out
        obs_row(r, D(2025, 1, 27), "AA", "COVID-19/Omicron", 6),
        obs_row(r, D(2025, 1, 27), "AA", "covid-19", 50),
        obs_row(r, D(2025, 1, 27), "AA", "COVID-19", 1, metric="count_total_ed_visits"),
        # null values add nothing; an all-null group gives 0
        obs_row(r, D(2025, 1, 26), "AA", "COVID-19", None),
    ]
    root = write_tables(spark, str(tmp_path), {"observations": rows})
    got = sorted(
        (tuple(x) for x in snapshots.snapshot_comparison(spark, root, r).collect()),
        key=lambda t: (t[0], t[1], t[2]),
    )
    want = sorted(
        [
            (r - dt.timedelta(days=56), "AA", "COVID-19", 3, 2),
            (r - dt.timedelta(days=56), "US", "COVID-19", 3, 2),
            (D(2025, 1, 28), "AA", "Influenza", 3, None),
            (D(2025, 1, 28), "AB", "Influenza", 4, None),
            (D(2025, 1, 28), "US", "Influenza", 100, None),
            (D(2025, 1, 28), "US", "Influenza", 7, 0),
            (D(2025, 1, 27), "AA", "COVID-19", 6, None),
            (D(2025, 1, 27), "US", "COVID-19", 6, 0),
            (D(2025, 1, 26), "AA", "COVID-19", 0, None),
            (D(2025, 1, 26), "US", "COVID-19", 0, 0),
        ],
        key=lambda t: (t[0], t[1], t[2]),
    )
    assert got == want


def test_snapshot_comparison_needs_both_snapshots(spark, tmp_path):
    rows = [obs_row(D(2025, 1, 29), D(2025, 1, 28), "AA", "COVID-19", 3)]
    root = write_tables(spark, str(tmp_path), {"observations": rows})
    with pytest.raises(FileNotFoundError):
        snapshots.snapshot_comparison(spark, root, D(2025, 1, 29))


def summary_row(var, time, ref, value, lower=None, upper=None, width=None, geo="AA", disease="COVID-19"):
    return ("job-1", "task-1", geo, disease, var, time, ref, value, lower, upper, width)


def _wide(spark, rows):
    df = spark.createDataFrame(
        rows,
        "job_id string, task_id string, geo_value string, disease string, _variable string, "
        "time int, reference_date date, value double, _lower double, _upper double, _width double",
    )
    return summ.wide_summaries(df)


def test_pivot_fails_on_two_rows_for_one_cell(spark):
    rows = [
        summary_row("expected_obs_cases", 1, D(2025, 1, 1), 5.0, 4.0, 6.0, 0.5),
        summary_row("expected_obs_cases", 1, D(2025, 1, 1), 5.5, 4.0, 6.0, 0.5),
    ]
    with pytest.raises(Exception, match="two rows for one cell"):
        _wide(spark, rows).collect()


def test_pivot_missing_variable_gives_null_columns_and_32_bit_widths_match(spark):
    rows = [
        summary_row("expected_obs_cases", 1, D(2025, 1, 1), 5.0, 4.0, 6.0, 0.949999988079071),
        summary_row("expected_obs_cases", 1, D(2025, 1, 1), 5.0, 4.5, 5.5, 0.5),
        summary_row("processed_obs_data", 1, D(2025, 1, 1), 7.0),
    ]
    got = _wide(spark, rows).orderBy(F.col("_width").asc_nulls_first()).collect()
    assert [r._width for r in got] == [None, 0.5, 0.95]
    assert all(r.expected_nowcast_cases is None and r._upper_expected_nowcast_cases is None for r in got)
    assert got[0].processed_obs_data == 7.0 and got[0].expected_obs_cases is None


def test_date_with_two_times_repeats_the_count_row(spark):
    comparison = spark.createDataFrame(
        [(D(2025, 1, 1), "AA", "COVID-19", 10, 9)],
        "reference_date date, geo_value string, disease string, raw_obs_data bigint, raw_obs_data_prev_wk bigint",
    )
    wide = _wide(
        spark,
        [
            summary_row("processed_obs_data", 1, D(2025, 1, 1), 7.0),
            summary_row("processed_obs_data", 2, D(2025, 1, 1), 8.0),
        ],
    )
    got = summ.observed_and_modeled(comparison, wide).collect()
    assert sorted(r.time for r in got) == [1, 2]


def test_interval_rows_use_one_bound_for_all_series(spark):
    comparison = spark.createDataFrame(
        [(D(2025, 1, 5), "AA", "COVID-19", 10, 9), (D(2025, 1, 7), "AB", "COVID-19", 10, 9)],
        "reference_date date, geo_value string, disease string, raw_obs_data bigint, raw_obs_data_prev_wk bigint",
    )
    rows = [
        summary_row("expected_nowcast_cases", d, D(2025, 1, d), 1.0, 0.5, 1.5, 0.5, geo=g)
        for g in ("AA", "AB") for d in range(1, 10)
    ]
    got = summ.interval_rows(_wide(spark, rows), comparison).collect()
    assert {r.geo_value: max(x.reference_date for x in got if x.geo_value == r.geo_value) for r in got} == {
        "AA": D(2025, 1, 7), "AB": D(2025, 1, 7),
    }


def test_latest_index_version_prefers_newest_then_name(spark, tmp_path):
    t = dt.datetime(2025, 1, 29, 10)
    rows = [
        ("2025-01-22T10:00:00", t - dt.timedelta(days=7), D(2025, 1, 24), D(2025, 1, 22)),
        ("2025-01-29T10:00:00", t, D(2025, 1, 24), D(2025, 1, 22)),
        ("2025-01-29T10:00:00", t, D(2025, 1, 31), D(2025, 1, 29)),
        ("2025-01-29T10:00:00", t, D(2025, 1, 31), D(2025, 1, 29)),
        ("2025-01-29T09:00:00", t, D(2025, 1, 31), D(2025, 1, 30)),
    ]
    root = write_tables(spark, str(tmp_path), {"index_versions": rows})
    got = sorted(tuple(r) for r in release_index.latest_index_version(spark, root).collect())
    assert got == [
        ("2025-01-29T10:00:00", D(2025, 1, 24), D(2025, 1, 22)),
        ("2025-01-29T10:00:00", D(2025, 1, 31), D(2025, 1, 29)),
    ]


def test_advance_index_warns_on_several_run_dates_and_starts_empty(spark, tmp_path):
    p = D(2025, 1, 29)
    rows = [
        meta_row("j1", "t1", "COVID-19", "AA", p, "2025-01-29T10:00:00Z"),
        meta_row("j1", "t2", "COVID-19", "AB", p, "2025-01-30T10:00:00Z"),
    ]
    root = write_tables(spark, str(tmp_path), {"run_metadata": rows})
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        got = [tuple(r) for r in release_index.advance_index(spark, root, D(2025, 1, 30), p).collect()]
    assert got == [(D(2025, 1, 31), D(2025, 1, 29))]
    assert any("run dates" in str(w.message) for w in caught)


def test_replace_national_keeps_only_the_computed_total(spark, tmp_path):
    r, prev = D(2025, 1, 29), D(2025, 1, 22)
    rows = [
        obs_row(r, D(2025, 1, 28), "AA", "Influenza", 3),
        obs_row(r, D(2025, 1, 28), "US", "Influenza", 100, facility=None),
        obs_row(prev, D(2025, 1, 28), "AA", "Influenza", 2),
    ]
    root = write_tables(spark, str(tmp_path), {"observations": rows})
    got = snapshots.snapshot_comparison(spark, root, r, replace_national=True).collect()
    assert sorted((x.geo_value, x.raw_obs_data) for x in got) == [("AA", 3), ("US", 3)]


def test_series_slice_and_national_first(spark):
    overlay = spark.createDataFrame(
        [
            ("AA", "AA", "COVID-19", D(2025, 1, 2), "AA Median"),
            ("AA", "US", "COVID-19", D(2025, 1, 2), "US Median"),
            ("AA", "AA", "COVID-19", D(2025, 1, 1), "AA Median"),
            ("AA", "US", "COVID-19", D(2025, 1, 1), "US Median"),
        ],
        "focus_geo string, geo_value string, disease string, reference_date date, label string",
    )
    got = summ.national_first(overlay).orderBy("position").collect()
    assert [(r.geo_value, r.reference_date.day) for r in got] == [("US", 1), ("US", 2), ("AA", 1), ("AA", 2)]
    sliced = summ.series_slice(overlay, geo_values=["US"]).collect()
    assert [r.reference_date.day for r in sliced] == [1, 2]


def test_run_at_expression_forms_agree(spark):
    from pyspark.sql import functions as F

    texts = [c[0] for c in RUN_AT_CASES] + [
        "2024-02-29T12:00:00+0100",
        "2023-02-29T12:00:00+0100",
        "2025-01-29T24:00:00Z",
        "2025-01-29T10:00:00+05",
        "2025-01-29 10:00:00Z",
        " 2025-01-29T10:00:00Z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "run_at string")
    rows = df.select(run_at_instant("run_at").alias("a"), run_at_instant(F.col("run_at")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert rows[len(RUN_AT_CASES)].a == dt.datetime(2024, 2, 29, 11, 0)
    assert all(r.a is None for r in rows[len(RUN_AT_CASES) + 1:])


def test_late_runs_reasons(spark, tmp_path):
    p = D(2025, 1, 29)  # its release Friday is 2025-01-31
    rows = [
        meta_row("j1", "t1", "RSV", "AA", p, "2025-02-01T10:00:00Z", created=dt.datetime(2025, 2, 1, 10, 5)),
        meta_row("j1", "t2", "RSV", "AB", p, "2025-01-29T10:00:00Z", created=dt.datetime(2025, 1, 29, 11, 0, 1)),
        meta_row("j1", "t3", "RSV", "AC", p, "2025-01-29T10:00:00Z", created=dt.datetime(2025, 1, 29, 11, 0, 0)),
        meta_row("j1", "t4", "RSV", "AD", p, "2025-02-01T10:00:00Z", created=dt.datetime(2025, 2, 1, 13, 0)),
    ]
    root = write_tables(spark, str(tmp_path), {"run_metadata": rows})
    got = {r.task_id: (r.reason, r.lag_days, r.release_friday) for r in manifest.late_runs(spark, root).collect()}
    assert got == {
        "t1": ("after_release", 3, D(2025, 1, 31)),
        "t2": ("slow_upload", 0, D(2025, 1, 31)),
        "t4": ("after_release", 3, D(2025, 1, 31)),
    }


def test_rerun_audit_counts_ties_and_invalid_documents(spark, tmp_path):
    p = D(2025, 1, 29)
    rows = [
        meta_row("job-a", "t1", "RSV", "AA", p, "2025-01-29T10:00:00Z"),
        meta_row("job-b", "t1", "RSV", "AA", p, "2025-01-29T05:00:00-0500"),
        meta_row("job-b", "t1", "RSV", "AA", p, "2025-01-29T05:00:00-0500", path="job-b/retry-1/t1/metadata.json"),
        meta_row("job-c", "t1", "RSV", "AA", p, "2025-01-28T10:00:00Z"),
        meta_row("job-d", "t1", "RSV", "AA", p, "2025-01-29T12:00:00"),
        meta_row("job-e", "t1", "RSV", "AA", p, None),
    ]
    root = write_tables(spark, str(tmp_path), {"run_metadata": rows})
    (row,) = manifest.rerun_audit(spark, root).collect()
    assert (row.runs, row.invalid_docs, row.win_job_id, row.win_task_id, row.tied, row.superseded) == (
        3, 2, "job-b", "t1", True, 2,
    )


def test_metadata_statuses_and_duplicates(spark, tmp_path):
    p = D(2025, 1, 29)
    rows = [
        meta_row("j1", "t1", "RSV", "AA", p, "2025-01-29T10:00:00Z", path="a/metadata.json"),
        meta_row("j1", "t1", "RSV", "AA", p, "2025-01-29T10:00:00Z", path="b/metadata.json"),
        meta_row("j1", "t1", "RSV", "AA", p, "2025-01-29T10:00:00Z", path="c/metadata.json"),
        meta_row("j1", "t2", None, "AA", p, "2025-01-29T10:00:00Z", path="d/metadata.json"),
        meta_row("j1", "t3", "RSV", "AA", p, None, path="e/metadata.json"),
        meta_row("j1", "t4", "RSV", "AA", p, "2025-01-29T10:00:00", path="f/metadata.json"),
        meta_row("j1", "t5", "RSV", "AA", p, "2025-13-29T10:00:00Z", path="g/metadata.json"),
    ]
    root = write_tables(spark, str(tmp_path), {"run_metadata": rows})
    got = {r.path: (r.status, r.run_at_utc, r.duplicate_of) for r in manifest.validate_run_metadata(spark, root).collect()}
    ok = dt.datetime(2025, 1, 29, 10)
    assert got == {
        "a/metadata.json": ("ok", ok, "b/metadata.json"),
        "b/metadata.json": ("ok", ok, "a/metadata.json"),
        "c/metadata.json": ("ok", ok, "a/metadata.json"),
        "d/metadata.json": ("missing_field", None, None),
        "e/metadata.json": ("null_run_at", None, None),
        "f/metadata.json": ("no_offset", None, None),
        "g/metadata.json": ("bad_run_at", None, None),
    }


def test_snapshot_history_jobs(spark, tmp_path):
    s1, s2, s3 = D(2025, 1, 15), D(2025, 1, 22), D(2025, 1, 29)
    day = D(2025, 1, 14)
    rows = [
        obs_row(s1, day, "AA", "COVID-19", 5),
        obs_row(s2, day, "AA", "COVID-19", 8),
        obs_row(s3, day, "AA", "COVID-19", 10),
        obs_row(s3, day, "US", "COVID-19", 12, facility=None),
        obs_row(s3, day, "AB", "COVID-19", 4, facility=2),
        obs_row(s3, day, "AB", "COVID-19", None, facility=3),
        obs_row(s3, day, "AB", "Influenza", 1, metric="count_total_ed_visits", facility=3),
    ]
    root = write_tables(spark, str(tmp_path), {"observations": rows})

    rev = {
        (r.geo_value, r.report_date): (r["count"], r.prev_report_date, r.revision)
        for r in snapshots.snapshot_revisions(spark, root).collect()
    }
    assert rev[("AA", s1)] == (5, None, None)
    assert rev[("AA", s2)] == (8, s1, 3)
    assert rev[("AA", s3)] == (10, s2, 2)

    comp = {r.lag: r for r in snapshots.reporting_completeness(spark, root).collect()}
    assert (comp[1].pairs, comp[1].reported, comp[1].final) == (1, 5, 10)
    assert comp[1].completeness == 0.5 and comp[8].completeness == 0.8

    (nat,) = snapshots.national_consistency(spark, root, s3).collect()
    assert (nat.national, nat.states, nat.difference) == (12, 14, -2)

    cov = {r.report_date: r for r in snapshots.snapshot_coverage(spark, root).collect()}
    assert (cov[s3].rows, cov[s3].facilities, cov[s3].jurisdictions, cov[s3].diseases, cov[s3].total_value) == (
        5, 3, 3, 2, 26,
    )
    assert (cov[s1].prev_gap_days, cov[s3].prev_gap_days) == (None, 7)


def test_index_history_and_replay(spark, tmp_path):
    t = dt.datetime(2025, 1, 1, 18)
    versions = [
        ("v1", t, D(2025, 1, 3), D(2025, 1, 1)),
        ("v2", t + dt.timedelta(days=1), D(2025, 1, 3), D(2025, 1, 2)),
        ("v3", t + dt.timedelta(days=7), D(2025, 1, 3), D(2025, 1, 2)),
        ("v3", t + dt.timedelta(days=7), D(2025, 1, 10), D(2025, 1, 8)),
        ("v3", t + dt.timedelta(days=7), D(2025, 1, 10), D(2025, 1, 8)),
    ]
    meta = [
        meta_row("j1", "t1", "RSV", "AA", D(2025, 1, 1), "2025-01-02T10:00:00Z"),
        meta_row("j2", "t1", "RSV", "AA", D(2025, 1, 8), "2025-01-08T10:00:00Z"),
        meta_row("j3", "t1", "RSV", "AA", D(2025, 1, 15), "2025-01-15T10:00:00Z"),
    ]
    root = write_tables(spark, str(tmp_path), {"index_versions": versions, "run_metadata": meta})
    hist = {r.release_date: tuple(r)[1:] for r in release_index.index_history(spark, root).collect()}
    assert hist == {
        D(2025, 1, 3): ("v1", D(2025, 1, 1), D(2025, 1, 2), 1, 3),
        D(2025, 1, 10): ("v3", D(2025, 1, 8), D(2025, 1, 8), 0, 1),
    }
    replay = {r.release_date: tuple(r)[1:] for r in release_index.replay_index(spark, root).collect()}
    assert replay == {
        D(2025, 1, 3): (D(2025, 1, 2), D(2025, 1, 2), True),
        D(2025, 1, 10): (D(2025, 1, 8), D(2025, 1, 8), True),
        D(2025, 1, 17): (D(2025, 1, 15), None, False),
    }


def test_run_audits_on_a_small_store(spark, tmp_path):
    p1, p2 = D(2025, 1, 22), D(2025, 1, 29)
    created = dt.datetime(2025, 1, 29, 12)
    meta = [
        meta_row("job-a", "t1", "COVID-19", "AA", p1, "2025-01-22T10:00:00Z", report=D(2025, 1, 21)),
        meta_row("job-b", "t1", "COVID-19", "AA", p2, "2025-01-29T10:00:00Z", created=created),
        meta_row("job-b", "t2", "Influenza", "AB", p2, "2025-01-30T01:00:00Z", created=created),
        meta_row("job-b", "t3", "Influenza", "AB", p2, "2025-01-29T01:00:00Z", report=D(2025, 1, 28)),
        meta_row("job-c", "t1", "COVID-19", "AB", p2, "2025-01-29T10:00", path="job-c/t1/notes.json"),
    ]
    summaries = [("job-b", "t1", "AA", "COVID-19", "processed_obs_data", 1, D(2025, 1, 27), 4.0, None, None, None)]
    samples = [("job-x", "t9", "AA", "COVID-19", D(2025, 1, 27), 1, "Rt", 1, 1, 1, 1.2)]
    locations = [(1, "AA", "Aland", False, 10), (2, "AB", "Abria", False, 20)]  # made-up jurisdictions
    root = write_tables(
        spark, str(tmp_path),
        {"run_metadata": meta, "summaries": summaries, "samples": samples, "locations": locations},
    )
    jobs = {r.job_id: (r.tasks, r.diseases, r.first_production_date) for r in manifest.distinct_jobs(spark, root).collect()}
    assert jobs == {"job-a": (1, "COVID-19", p1), "job-b": (2, "COVID-19,Influenza", p2)}
    (counts,) = manifest.release_counts(spark, root).collect()
    assert (counts.documents, counts.valid_runs, counts.winners, counts.jobs) == (5, 4, 3, 2)
    (single,) = manifest.check_single_date(spark, root, p2).collect()
    assert (single.n_runs, single.report_ok, single.n_run_dates, single.run_ok) == (2, True, 2, False)
    kinds = {r.date: (r.kind, r.weekday_offset) for r in manifest.release_friday_dates(spark, root).collect()}
    assert kinds[D(2025, 1, 21)] == ("report", 3) and kinds[p2] == ("both", 2)
    missing = sorted((r.disease, r.production_date, r.geo_value) for r in manifest.missing_series(spark, root).collect())
    assert missing == [("COVID-19", p1, "AB"), ("COVID-19", p2, "AB"), ("Influenza", p2, "AA")]
    orphans = sorted((r.job_id, r.task_id, r.issue) for r in manifest.orphan_tasks(spark, root).collect())
    assert ("job-x", "t9", "samples_without_document") in orphans
    assert ("job-b", "t1", "no_samples") in orphans and ("job-b", "t2", "no_summaries") in orphans
    finals = {r.task_id: (r.final_datapoint, r.days_short) for r in manifest.series_final_points(spark, root).collect()
              if r.job_id == "job-b"}
    assert finals == {"t1": (D(2025, 1, 27), 2), "t2": (None, None)}
    found = {r.path for r in manifest.discover_run_files(spark, root).collect()}
    assert found == {"job-b/tasks/t1/metadata.json", "job-b/tasks/t2/metadata.json",
                     "job-a/tasks/t1/metadata.json", "job-b/tasks/t3/metadata.json"}


def test_format_snapshot_cuts_off_from_the_report_date(spark, tmp_path):
    s, r = D(2025, 1, 22), D(2025, 1, 29)
    rows = [
        obs_row(s, r - dt.timedelta(days=56), "AA", "Influenza", 2),
        obs_row(s, r - dt.timedelta(days=57), "AA", "Influenza", 3),
        obs_row(r, r - dt.timedelta(days=10), "AA", "Influenza", 4),
    ]
    root = write_tables(spark, str(tmp_path), {"observations": rows})
    got = [tuple(x) for x in snapshots.format_snapshot(spark, root, s, r).collect()]
    assert got == [(r - dt.timedelta(days=56), "AA", "Influenza", 2)]
    assert snapshots.format_snapshot(spark, root, D(2025, 1, 15)).count() == 0


def test_default_index_updates_on_the_latest_version(spark, tmp_path):
    t = dt.datetime(2025, 1, 29, 18)
    versions = [
        ("v1", t, D(2025, 1, 31), D(2025, 1, 29)),
        ("v1", t, D(2025, 3, 28), D(2025, 3, 26)),
    ]
    root = write_tables(spark, str(tmp_path), {"index_versions": versions})
    got = [tuple(r) for r in release_index.upsert_index(spark, root).collect()]
    assert got == [
        (D(2025, 1, 31), D(2025, 1, 30)),
        (D(2025, 3, 28), D(2025, 3, 26)),
        (D(2025, 4, 4), D(2025, 4, 2)),
    ]
