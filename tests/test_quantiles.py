"""Exact nearest-rank quantiles against a brute-force computation."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitrend.operators import quantiles
from epitrend.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = {"q025": 0.025, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q975": 0.975}


def brute(values, p):
    used = sorted(v for v in values if v is not None and not math.isnan(v))
    if not used:
        return None
    return used[max(1, math.ceil(p * len(used))) - 1]


def make_groups(seed=7):
    rng = random.Random(seed)
    groups = {
        "empty": [None, float("nan")],
        "one": [2.5],
        "infinite": [float("-inf"), -0.0, 0.0, 1.0, float("inf"), float("inf")],
        "ties": [1.0] * 50 + [2.0] * 30 + [3.0] * 20,
        "mixed": [rng.gauss(1, 0.2) for _ in range(500)] + [None, float("nan"), 1.0, 1.0],
        # one group far larger than the others
        "hot": [rng.choice([rng.random(), round(rng.random(), 2)]) for _ in range(20000)],
    }
    return groups


@pytest.mark.parametrize("together", [0, 5_000, 1_000_000])
@pytest.mark.parametrize("accuracy, parts", [(10_000, 1024), (50, 7), (200, 1)])
def test_exact_quantiles_match_brute_force(spark, monkeypatch, accuracy, parts, together):
    monkeypatch.setattr(quantiles, "BRACKET_PARTS", parts)
    monkeypatch.setattr(quantiles, "TOGETHER_ROWS", together)
    groups = make_groups()
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, value double")
    out = {
        r.g: r for r in exact_quantiles(df, ["g"], PROBS, accuracy=accuracy).collect()
    }
    assert set(out) == set(groups)
    for g, vals in groups.items():
        used = [v for v in vals if v is not None and not math.isnan(v)]
        assert out[g].n == len(used)
        for name, p in PROBS.items():
            assert getattr(out[g], name) == brute(vals, p), (g, name)


def test_approx_quantiles_handle_empty_groups(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "g string, value double")
    out = {r.g: r for r in approx_quantiles(df, ["g"], {"q50": 0.5}).collect()}
    assert out["a"].n == 0 and out["a"].q50 is None
    assert out["b"].q50 == 1.0

values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32), st.sampled_from([0.5, 1.0, 1.5]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]), st.lists(values, max_size=60), min_size=1))
def test_exact_quantiles_on_generated_groups(spark, groups):
    rows = [(g, v) for g, vals in groups.items() for v in vals] or [("a", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    for together in (0, quantiles.TOGETHER_ROWS):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(quantiles, "TOGETHER_ROWS", together)
            out = {r.g: r for r in exact_quantiles(df, ["g"], PROBS, accuracy=100).collect()}
        for g, vals in groups.items():
            if not vals:
                continue
            for name, p in PROBS.items():
                assert getattr(out[g], name) == brute(vals, p), (g, name)


@pytest.mark.parametrize("together", [0, 1_000_000])
def test_values_may_differ_in_their_last_bits_each_time_they_are_computed(spark, monkeypatch, together):
    """As sums do whose terms arrive in another order."""
    monkeypatch.setattr(quantiles, "TOGETHER_ROWS", together)
    unsteady = F.udf(lambda i: i + random.SystemRandom().random() * 1e-9, "double").asNondeterministic()
    df = spark.range(300).select((F.col("id") % 3).alias("g"), unsteady("id").alias("value"))
    for r in exact_quantiles(df, ["g"], PROBS).collect():
        assert r.n == 100
        for name, p in PROBS.items():
            assert getattr(r, name) == pytest.approx(brute(range(r.g, 300, 3), p), abs=1e-6)


def test_draws_of_ordinary_groups_are_shuffled_once(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, value double")
    plan = exact_quantiles(df, ["g"], PROBS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
