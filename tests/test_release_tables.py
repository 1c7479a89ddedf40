"""Literal rows of the release, publication and review tables of one small release."""

import datetime as dt

import pytest
from epitrend.streaming.jobs import StreamTarget
from tests.tables import D, meta_row, write_tables

WEEK, BEFORE = D(2025, 1, 29), D(2025, 1, 22)
DAY, NEXT = D(2025, 1, 27), D(2025, 1, 28)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """One winning run and one that a later run replaced, made up for the tests."""
    own = ("j1", "t1", "AA", "COVID-19")
    old = ("j0", "t0", "AA", "COVID-19")
    count = "count_ed_visits"
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("tables")),
        {
            "run_metadata": [
                meta_row("j0", "t0", "COVID-19", "AA", WEEK, "2025-01-29T08:00:00Z"),
                meta_row("j1", "t1", "COVID-19", "AA", WEEK, "2025-01-29T10:00:00Z"),
            ],
            "samples": [(*own, DAY, 27, "Rt", 1, k, k, 1.5 if k < 3 else 0.5) for k in range(4)]
            + [(*old, DAY, 27, "Rt", 1, 0, 0, 0.1)],
            "summaries": [
                (*own, "Rt", 27, DAY, 1.2, 0.9, 1.5, 0.95),
                (*own, "processed_obs_data", 27, DAY, 8.0, None, None, None),
                (*own, "expected_obs_cases", 27, DAY, 9.0, 7.0, 11.0, 0.95),
                (*own, "expected_obs_cases", 28, NEXT, 9.5, 7.5, 11.5, 0.95),
                (*old, "Rt", 27, DAY, 5.0, 4.0, 6.0, 0.95),
            ],
            "observations": [
                (WEEK, DAY, "AA", "COVID-19", count, 1, 8),
                (WEEK, DAY, "AA", "COVID-19", "count_total_ed_visits", 1, 90),
                (WEEK, DAY, "AA", "Measles", count, 1, 3),
                (WEEK, WEEK - dt.timedelta(days=57), "AA", "COVID-19", count, 1, 4),
                (BEFORE, DAY, "AA", "COVID-19", count, 1, 6),
            ],
            "index_versions": [("v1", dt.datetime(2025, 1, 29, 18), D(2025, 1, 31), D(2025, 1, 29))],
        },
    )


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_readers_of_a_stream_get_its_newest_complete_result(spark, tmp_path):
    target = StreamTarget(str(tmp_path), "unused")
    with pytest.raises(FileNotFoundError):
        target.read(spark)
    spark.range(3).write.parquet(f"{tmp_path}/batch-000000000000")
    (tmp_path / "batch-000000000001").mkdir()
    assert target.read(spark).count() == 3
    spark.range(5).write.parquet(f"{tmp_path}/batch-000000000002")
    assert target.read(spark).count() == 5
