"""Growth probability per series from posterior draws of Rt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrend.functions.categories import growth_share, trend_category

SERIES_KEY = ("geo_value", "disease", "reference_date")
RT = "Rt"


def rt_draws(samples: DataFrame, *extra: str) -> DataFrame:
    """Draws of Rt only, with the series key; the filter reaches the scan."""
    return samples.where(F.col("_variable") == RT).select(*extra, *SERIES_KEY, "value")


def growth_probability(
    draws: DataFrame, keys=SERIES_KEY, p_name: str = "p_growing", cat_name: str = "five_cat_p_growing"
) -> DataFrame:
    """Share of draws above 1 per key, and its trend category.

    One hash aggregate: each map task sums its draws per key before the
    shuffle, so even a key holding a large share of all draws moves only one
    partial row per task.
    """
    return (
        draws.groupBy(*keys)
        .agg(growth_share("value").alias(p_name))
        .withColumn(cat_name, trend_category(F.col(p_name)))
    )
