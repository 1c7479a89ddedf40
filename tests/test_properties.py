"""Properties that hold for any input, checked on generated values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epitrend.functions.calendar import release_friday
from epitrend.functions.categories import threshold_category, trend_category

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=1, max_size=200))
def test_map_lookup_equals_trend_bins_on_the_unit_interval(spark, ps):
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    rows = df.select(trend_category("p").alias("a"), threshold_category("p").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


dates = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2026, 12, 31))


@SLOW
@given(st.lists(dates, min_size=1, max_size=100))
def test_release_friday_is_a_friday_within_six_days(spark, ds):
    df = spark.createDataFrame([(d,) for d in ds], "d date")
    for r in df.select("d", release_friday("d").alias("f")).collect():
        assert r.f.weekday() == 4 and 0 <= (r.f - r.d).days <= 6


index_rows = st.dictionaries(dates, st.one_of(st.none(), dates), max_size=12)


@SLOW
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-0.5, max_value=1.5)), min_size=1, max_size=100))
def test_table_lookup_equals_threshold_rule(spark, ps):
    from epitrend.functions.categories import categorize, category_dimension

    df = spark.createDataFrame([(i, p) for i, p in enumerate(ps)], "i int, p_growing double")
    looked_up = categorize(df, category_dimension(spark)).withColumn("rule", threshold_category("p_growing"))
    rows = looked_up.collect()
    assert len(rows) == len(ps)
    assert all(r.category == r.rule for r in rows)
