"""Literal rows of the jobs that check a release against its draws, its past and its snapshots."""

import math

import pytest

from epitrend.plans import  snapshots
from tests.tables import D, meta_row, write_tables

WEEK, LATER = D(2025, 1, 29), D(2025, 3, 5)
DAY, NEXT = D(2025, 1, 13), D(2025, 1, 14)
COVID = "COVID-19"


def _draws(job, task, geo, day, variable, chains):
    """Rows of one date from the values of each chain, numbered through all chains."""
    numbered = [(c, i, v) for c, values in enumerate(chains) for i, v in enumerate(values)]
    return [(job, task, geo, COVID, day, 1, variable, c, i, n, v) for n, (c, i, v) in enumerate(numbered)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two jurisdictions and the nation in one week and one of them again five weeks on; all made up for the tests."""
    nan, inf = float("nan"), float("inf")
    visits = "expected_obs_cases"
    rt_next = _draws("j1", "t1", "AA", NEXT, "Rt", [[1.5, 1.5], [1.5, 1.5]])
    count = "count_ed_visits"
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("tables")),
        {
            "run_metadata": [
                meta_row("j1", "t1", COVID, "AA", WEEK, "2025-01-29T10:00:00Z"),
                meta_row("j1", "t2", COVID, "BB", WEEK, "2025-01-29T10:00:00Z"),
                meta_row("j1", "t3", COVID, "US", WEEK, "2025-01-29T10:00:00Z"),
                meta_row("j2", "t1", COVID, "AA", LATER, "2025-03-05T10:00:00Z"),
            ],
            "samples": [
                # The third chain has one finite value only, and one draw is stored twice.
                *_draws("j1", "t1", "AA", DAY, "Rt", [[1.0, 3.0, None], [2.0, 4.0, inf], [9.0, nan]]),
                *_draws("j1", "t1", "AA", DAY, "Rt", [[1.0]]),
                *rt_next,
                *_draws("j2", "t1", "AA", NEXT, "Rt", [[1.5, 0.5, 0.5, 0.5, 0.5]]),
                *_draws("j1", "t1", "AA", DAY, visits, [[1.0, 2.0, 3.0, 4.0]]),
                *_draws("j1", "t2", "BB", DAY, visits, [[10.0, 20.0, None]]),
                *_draws("j1", "t2", "BB", NEXT, visits, [[nan]]),
                *_draws("j1", "t3", "US", DAY, visits, [[7.0, 8.0, 9.0]]),
            ],
            "summaries": [
                ("j1", "t1", "AA", COVID, "processed_obs_data", 1, NEXT, 8.0, None, None, None),
                ("j1", "t1", "AA", COVID, "Rt", 1, NEXT, 1.5, 1.4, 1.6, 0.95),
            ],
            "observations": [
                (D(2025, 1, 22), DAY, "AA", COVID, count, 1, 10),
                (D(2025, 1, 22), DAY, "AA", "COVID-19/Omicron", count, 2, 4),
                (WEEK, DAY, "AA", COVID, count, 1, 12),
                (WEEK, DAY, "AA", COVID, count, None, 5),
                (WEEK, DAY, "AA", COVID, count, 3, None),
                (WEEK, D(2025, 1, 22), "AA", COVID, count, 1, 100),  # too late for the earlier snapshot
                (WEEK, DAY, "AA", "covid-19", count, 1, 100),
            ],
            "locations": [(1, "AA", "A", False, 100), (2, "BB", "B", False, 300), (3, "CC", "C", False, None), (4, "US", "US", True, 900)],
        },
    )


def test_why_counts_changed_between_snapshots(spark, root):
    assert [tuple(r) for r in snapshots.revision_sources(spark, root).collect()] == [
        (WEEK, "AA", COVID, 14, 17, 2, 5, 1, 4, 2)
    ]
