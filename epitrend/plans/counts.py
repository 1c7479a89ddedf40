"""Jobs over all observation snapshots: estimated final counts, outliers and totals by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrend.functions.calendar import as_date
from epitrend.operators import snapshots as snap
from epitrend.plans.inputs import DEFAULT_PRODUCTION_DATE, table

#: Counts this many days old or older are taken as final.
SETTLED_LAG = 50


def _local_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of every snapshot's last eight weeks, without ready-made national ones."""
    return snap.format_all_snapshots(table(spark, root, "observations")).where(F.col("geo_value") != snap.NATIONAL)


def reporting_growth(counts: DataFrame) -> DataFrame:
    """By disease, a map from a count's age in days to its growth over the next week.

    Each count meets the one a week later in one aggregate: it is sent as the
    earlier of its own snapshot and as the later of the one before.
    """
    at = F.explode(F.array(*[F.struct(F.lit(late).alias("late"), F.date_sub("report_date", 7 * late).alias("day")) for late in (0, 1)]))
    pairs = (
        counts.select(*snap.OBS_KEY, "count", at.alias("_at"))
        .groupBy(*snap.OBS_KEY, F.col("_at.day").alias("day"))
        .agg(F.max(F.when(F.col("_at.late") == 0, F.col("count"))).alias("earlier"), F.max(F.when(F.col("_at.late") == 1, F.col("count"))).alias("later"))
        .where("earlier is not null and later is not null")
        .withColumn("lag", F.datediff("day", "reference_date"))
        .where(F.col("lag").between(0, SETTLED_LAG - 1))
    )
    by_lag = pairs.groupBy("disease", "lag").agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    grown = F.when(F.col("earlier") == 0, 1.0).otherwise(F.col("later") / F.nullif("earlier", F.lit(0)))
    return by_lag.groupBy("disease").agg(F.map_from_entries(F.collect_list(F.struct("lag", grown.alias("growth")))).alias("growth"))


def delay_adjusted_counts(spark: SparkSession, root: str, report_date=DEFAULT_PRODUCTION_DATE) -> DataFrame:
    """Estimated final counts of a snapshot's days, from how earlier days filled up.

    A count grows week by week as earlier counts of its disease and age did.
    National rows add up the jurisdictions' counts and estimates.
    """
    r = F.lit(as_date(report_date))
    counts = _local_counts(spark, root).where((F.col("report_date") <= r) & (F.col("reference_date") <= F.col("report_date")))
    # One small map per disease.
    rows = counts.where(F.col("report_date") == r).join(F.broadcast(reporting_growth(counts)), "disease", "left")
    ahead = F.when(F.col("lag") < SETTLED_LAG, F.sequence("lag", F.lit(SETTLED_LAG + 6), F.lit(7))).otherwise(F.array().cast("array<int>"))
    factor = F.aggregate(ahead, F.lit(1.0), lambda f, lag: f * F.coalesce(F.try_element_at("growth", lag), F.lit(1.0)))
    local = rows.withColumn("lag", F.datediff("report_date", "reference_date")).withColumn("factor", factor).select(
        "geo_value", "disease", "reference_date", "lag", F.col("count").alias("reported"), "factor", (F.col("count") * F.col("factor")).alias("estimate")
    )
    national = local.groupBy("disease", "reference_date", "lag").agg(F.sum("reported").alias("reported"), F.sum("estimate").alias("estimate"))
    return local.unionByName(national.withColumns({"geo_value": F.lit(snap.NATIONAL), "factor": F.lit(None).cast("double")}))


def _median(values: Column | str) -> Column:
    """Median of a short array; the mean of the middle two for an even number."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def count_outliers(spark: SparkSession, root: str, least_score: float = 4.0, least_compared: int = 4) -> DataFrame:
    """Counts far from those that their series had at the same age in the eight weeks before.

    Such counts fall on the same weekday and are equally incomplete, so neither
    weekends nor late reports stand out.
    """
    counts = _local_counts(spark, root).withColumn("lag", F.datediff("report_date", "reference_date"))
    day = F.datediff("report_date", F.lit("1970-01-01").cast("date"))
    # Snapshots whole weeks apart share a window; it holds one count per snapshot.
    before = Window.partitionBy("geo_value", "disease", "lag", F.pmod(day, F.lit(7))).orderBy(day).rangeBetween(-56, -7)
    rated = counts.withColumn("_earlier", F.collect_list("count").over(before)).where(F.size("_earlier") >= least_compared)
    rated = rated.withColumn("expected", _median("_earlier"))
    apart = _median(F.transform("_earlier", lambda x: F.abs(x - F.col("expected"))))
    rated = rated.withColumn("spread", F.greatest(F.lit(1.4826) * apart, F.sqrt(F.greatest("expected", F.lit(0.0))), F.lit(1.0)))
    return rated.withColumn("score", (F.col("count") - F.col("expected")) / F.col("spread")).where(F.abs("score") >= least_score).select(
        "report_date", "geo_value", "disease", "reference_date", "count", F.size("_earlier").alias("compared"), "expected", "spread", "score"
    )


def count_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every snapshot by facility, jurisdiction and nation, and each one's share of the level above."""
    rows = snap.reviewable(table(spark, root, "observations")).where(
        (F.col("reference_date") >= F.date_sub("report_date", snap.LOOKBACK_DAYS)) & (F.col("geo_value") != snap.NATIONAL)
    )
    snapshot = ["report_date", "disease"]
    facilities = snap.sum_counts(rows, (*snapshot, "geo_value", "facility_id"), "count")
    # A null facility is one too, so the level comes from the grouping and not from nulls.
    sets = [[*snapshot, "geo_value", "facility_id"], [*snapshot, "geo_value"], snapshot]
    totals = facilities.groupingSets(sets, *snapshot, "geo_value", "facility_id").agg(
        F.sum("count").alias("count"), F.count("*").alias("facilities"), F.grouping_id().alias("_above")
    )
    level = F.when(F.col("_above") == 0, "facility").when(F.col("_above") == 1, "jurisdiction").otherwise("national")
    totals = totals.withColumn("level", level).withColumn("geo_value", F.coalesce("geo_value", F.lit(snap.NATIONAL)))
    # Rows below one member add up to it.
    alike = Window.partitionBy(*snapshot, "level", F.when(F.col("level") == "facility", F.col("geo_value")))
    share = F.when(F.col("level") != "national", F.col("count") / F.nullif(F.sum("count").over(alike), F.lit(0)))
    return totals.select(*snapshot, "level", "geo_value", "facility_id", "count", "facilities", share.alias("share"))
