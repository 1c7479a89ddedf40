"""Interval summaries: long-form model output pivoted to review tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OBSERVED = "processed_obs_data"
EXPECTED = "expected_obs_cases"
NOWCAST = "expected_nowcast_cases"
WIDE_VARIABLES = (OBSERVED, EXPECTED, NOWCAST)
WIDE_INDEX = ("time", "reference_date", "geo_value", "disease", "_width")
POINT_COLUMNS = (OBSERVED, EXPECTED, NOWCAST)
BOUND_COLUMNS = (
    f"_lower_{EXPECTED}",
    f"_upper_{EXPECTED}",
    f"_lower_{NOWCAST}",
    f"_upper_{NOWCAST}",
)


def width_key(c: Column | str = "_width") -> Column:
    """Interval width rounded to 2 decimals.

    Some models store widths in single precision (0.949999988079071), which
    never equals the double 0.95; rounding makes them compare equal.  A null
    width stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2)


def wide_summaries(summaries: DataFrame, variables=WIDE_VARIABLES) -> DataFrame:
    """One row per series date, ``time`` and width, one column per variable and measure.

    A single grouped aggregate with conditional maxima, so there is one
    shuffle however many variables are pivoted.  Two input rows for one
    cell make the job fail rather than silently pick one.
    """
    rows = summaries.where(F.col("_variable").isin(*variables)).withColumn("_width", width_key())
    aggs = []
    checks = []
    for v in variables:
        is_v = F.col("_variable") == v
        checks.append(F.count(F.when(is_v, F.lit(1))))
        aggs.append(F.max(F.when(is_v, F.col("value"))).alias(v))
        if v != OBSERVED:
            aggs.append(F.max(F.when(is_v, F.col("_lower"))).alias(f"_lower_{v}"))
            aggs.append(F.max(F.when(is_v, F.col("_upper"))).alias(f"_upper_{v}"))
    cells = F.greatest(*checks) if len(checks) > 1 else checks[0]
    grouped = rows.groupBy(*WIDE_INDEX).agg(*aggs, cells.alias("_cells"))
    # The check rides on the date column every consumer keeps, so it cannot
    # be pruned away.
    guarded = F.when(
        F.col("_cells") > 1,
        F.raise_error(F.lit("summaries hold two rows for one cell of the wide table")),
    ).otherwise(F.col("reference_date"))
    return grouped.withColumn("reference_date", guarded).select(*WIDE_INDEX, *_names(variables))


def _names(variables) -> list[str]:
    """Point columns first, then bounds, in the order of ``variables``."""
    points = list(variables)
    bounds = [f"_{side}_{v}" for v in variables if v != OBSERVED for side in ("lower", "upper")]
    return points + bounds


def collapse_widths(wide: DataFrame) -> DataFrame:
    """Largest non-null point value of each variable across widths, per series date and time."""
    return wide.groupBy("time", "reference_date", "geo_value", "disease").agg(
        *[F.max(c).alias(c) for c in POINT_COLUMNS]
    )


def observed_and_modeled(comparison: DataFrame, wide: DataFrame) -> DataFrame:
    """Observed counts left-joined to the model's point values.

    The join key leaves out ``time``: a date with two ``time`` values
    repeats the count row, as the review table has always shown it.
    """
    return comparison.join(
        collapse_widths(wide), ["reference_date", "geo_value", "disease"], "left"
    ).select(
        "reference_date",
        "geo_value",
        "disease",
        "raw_obs_data",
        "raw_obs_data_prev_wk",
        "time",
        *POINT_COLUMNS,
    )


def interval_rows(wide: DataFrame, observed: DataFrame) -> DataFrame:
    """Interval rows (no observed value) up to the last observed date of any series."""
    last = observed.agg(F.max("reference_date").alias("_last_observed"))
    return (
        wide.where(F.col(OBSERVED).isNull())
        .join(F.broadcast(last), F.col("reference_date") <= F.col("_last_observed"))
        .select(*WIDE_INDEX, *BOUND_COLUMNS)
    )


def series_slice(review: DataFrame, geo_values=None, diseases=None) -> DataFrame:
    """Rows of some series of a review table, in date order.

    The review tables cover every jurisdiction at once; this selects the
    ones a reader looks at (all when not given) and orders them by series
    and date, for example to draw one jurisdiction's chart.
    """
    out = review
    if geo_values is not None:
        out = out.where(F.col("geo_value").isin(*geo_values))
    if diseases is not None:
        out = out.where(F.col("disease").isin(*diseases))
    order = [c for c in ("disease", "geo_value", "reference_date", "time", "_width") if c in out.columns]
    return out.orderBy(*order)


def national_first(overlay: DataFrame, national: str = "US") -> DataFrame:
    """Overlay rows with the national series first, then by jurisdiction and date.

    Charts draw rows in order, so the national band lies under the
    jurisdiction's own.  ``position`` numbers the rows in that order within
    each focus jurisdiction and disease.
    """
    rank = F.when(F.col("geo_value") == national, F.lit(1)).otherwise(F.lit(2))
    w = Window.partitionBy("focus_geo", "disease").orderBy(rank, "geo_value", "reference_date", "label")
    return overlay.withColumn("position", F.row_number().over(w))
