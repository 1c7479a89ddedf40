"""Growth probability and the five trend categories.

A series is growing when its reproduction number Rt is above 1.  The share of
posterior draws above 1 is binned into five right-closed classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Trend classes with their bounds (lower exclusive except Declining), map
# colours, and the label for jurisdictions without an estimate.
CATEGORY_TABLE = [
    # (category,          hex,       lower, upper)
    ("Growing", "#6d085a", 0.9, 1.0),
    ("Likely Growing", "#b83d93", 0.75, 0.9),
    ("Not Changing", "#bdbdbd", 0.25, 0.75),
    ("Likely Declining", "#3bbbb0", 0.10, 0.25),
    ("Declining", "#006166", 0.0, 0.10),
    ("Not Estimated", "#ffffff", None, None),
]
CATEGORY_ORDER = [row[0] for row in CATEGORY_TABLE]
# Largest class table broadcast by :func:`categorize`.
MAX_CLASSES = 10_000
NOT_ESTIMATED = "Not Estimated"


def growth_share(value: Column | str) -> Column:
    """Aggregate: share of draws with value above 1.

    Exactly 1 is not growth.  NaN compares above every number in Spark, so a
    NaN draw counts as above; a null draw counts as not above but stays in
    the denominator.  Computed as an exact integer ratio.
    """
    v = F.col(value) if isinstance(value, str) else value
    above = F.sum(F.when(v > 1, F.lit(1)).otherwise(F.lit(0)))
    return above.cast("double") / F.count(F.lit(1)).cast("double")


def trend_category(p: Column | str) -> Column:
    """Five-way category of a probability; null outside [0, 1] or for null."""
    c = F.col(p) if isinstance(p, str) else p
    return (
        F.when((c > 0.9) & (c <= 1.0), F.lit("Growing"))
        .when((c > 0.75) & (c <= 0.9), F.lit("Likely Growing"))
        .when((c > 0.25) & (c <= 0.75), F.lit("Not Changing"))
        .when((c > 0.10) & (c <= 0.25), F.lit("Likely Declining"))
        .when((c >= 0.0) & (c <= 0.10), F.lit("Declining"))
    )


def threshold_category(p: Column | str) -> Column:
    """Category with the smallest upper threshold at or above ``p``.

    This is the map's lookup: it agrees with :func:`trend_category` on
    [0, 1], puts negative values in Declining, and gives null above 1.
    """
    c = F.col(p) if isinstance(p, str) else p
    out = F.lit(None).cast("string")
    for name, _hex, _lo, hi in sorted(
        (r for r in CATEGORY_TABLE if r[3] is not None), key=lambda r: -r[3]
    ):
        out = F.when(c <= F.lit(hi), F.lit(name)).otherwise(out)
    return out


def category_dimension(spark: SparkSession) -> DataFrame:
    """The category table as a small literal DataFrame, ordered by threshold."""
    return spark.createDataFrame(
        CATEGORY_TABLE,
        "category string, hex string, lower_threshold double, upper_threshold double",
    )


def categorize(df: DataFrame, categories: DataFrame, value: str = "p_growing", out: str = "category") -> DataFrame:
    """Forward as-of lookup of a category table: the class with the smallest upper threshold at or above the value.

    ``categories`` is data (``category``, ``upper_threshold``), so a release
    can use its own classes.  Each class covers ``(previous upper, upper]``
    with the lowest class open below; the class table (a handful of rows) is
    broadcast and matched by range.  Values above every threshold, and nulls, get null.
    """
    classes = categories.where(F.col("upper_threshold").isNotNull()).select(
        F.col("category").alias("_class"), F.col("upper_threshold").alias("_hi")
    )
    ordered = classes.withColumn("_lo", F.lag("_hi").over(Window.orderBy("_hi")))
    cond = (F.col("_lo").isNull() | (F.col(value) > F.col("_lo"))) & (F.col(value) <= F.col("_hi"))
    # The class table is counted before it is broadcast.
    small = ordered.count() <= MAX_CLASSES
    return (
        df.join(F.broadcast(ordered) if small else ordered, cond, "left")
        .withColumnRenamed("_class", out)
        .drop("_lo", "_hi")
    )
