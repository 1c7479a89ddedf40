"""Quantiles of posterior draws per group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrend.operators.runs import bounded_broadcast
from epitrend.session import dealt_by, staged_table

# Rows of a bracket table broadcast against the draws (about 300 bytes each).
TARGET_BROADCAST_ROWS = 500_000
# Parts a bracket is divided into before its values are put in order.
BRACKET_PARTS = 1024
# Rows of a group up to which its values are put in order in one row.
TOGETHER_ROWS = 1_000_000
# Parts the groups are dealt to by hash to find those that may be larger.
SIZE_PARTS = 65_536


def usable(value: Column | str = "value") -> Column:
    """A draw that enters a quantile: neither null nor NaN."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v)


def nearest_rank(p: float, n: Column) -> Column:
    """Rank ``k = max(1, ceil(p * n))`` of the nearest-rank quantile."""
    return F.greatest(F.lit(1), F.ceil(F.lit(p) * n)).cast("bigint")


def exact_quantiles(
    draws: DataFrame, keys, probs: dict[str, float], value: str = "value", accuracy: int = 1000
) -> DataFrame:
    """Nearest-rank quantiles of the usable values of each group, and their count ``n``.

    A group of up to ``TOGETHER_ROWS`` rows is put in order in one row, so its
    draws are shuffled once.  Larger groups are never gathered; see
    ``_bracketed_quantiles``.  Groups without usable values give ``n = 0`` and
    null quantiles.
    """
    keys = list(keys)
    base = draws.select(*keys, F.when(usable(value), F.col(value)).alias("_v"))
    # A part with few rows holds no large group, so its groups need no count of their own.
    part = F.pmod(F.xxhash64(*keys), F.lit(SIZE_PARTS))
    crowded = [r["part"] for r in base.groupBy(part.alias("part")).count().where(F.col("count") > TOGETHER_ROWS).collect()]
    small = _sorted_quantiles(base.where(~part.isin(crowded)) if crowded else base, keys, probs)
    if not crowded:
        return small
    return small.unionByName(_bracketed_quantiles(base.where(part.isin(crowded)), keys, probs, accuracy))


def _sorted_quantiles(base: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles of ``_v`` from each group's values in order."""
    # Draws move before they are gathered, so that no task gathers many half groups.
    ordered = dealt_by(base, *keys).groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_all"))
    n = F.size("_all").cast("bigint")
    return ordered.select(
        *keys, n.alias("n"), *[F.get("_all", (nearest_rank(p, n) - 1).cast("int")).alias(name) for name, p in probs.items()]
    )


def _bracketed_quantiles(base: DataFrame, keys: list[str], probs: dict[str, float], accuracy: int) -> DataFrame:
    """Quantiles of ``_v``, without sorting or gathering any group in one task.


    1. One grouped aggregate gives each group's count, extremes and a
       Greenwald-Khanna summary; its quantiles at ``p -/+ 3 / accuracy``
       bracket the k-th value (the summary's rank error is at most
       ``n / accuracy``, doubled by merging).
    2. The draws are joined to one row per group that holds all its brackets.
       Values below a bracket are only counted; the few inside one are counted
       per distinct value.  Both are partial aggregates.
    3. Each bracket is divided into equal parts.  A running count over the
       parts finds the one that holds the k-th value, and only that part's
       values are put in order.

    The rows are read more than once and must be the same each time, so they are
    written out first, and the small tables in between as well.
    """
    base = staged_table(base, "quantile-rows")
    margin = 3.0 / accuracy
    pcts = [x for p in probs.values() for x in (max(p - margin, 0.0), min(p + margin, 1.0))]
    stats = staged_table(
        base.groupBy(*keys).agg(
            F.count("_v").alias("n"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
            F.percentile_approx("_v", pcts, accuracy).alias("_q"),
        ),
        "quantile-groups",
    )
    brackets = [
        F.struct(
            F.lit(i).alias("i"),
            (F.col("_min") if p - margin <= 0 else F.col("_q")[2 * i]).alias("lo"),
            (F.col("_max") if p + margin >= 1 else F.col("_q")[2 * i + 1]).alias("hi"),
        )
        for i, p in enumerate(probs.values())
    ]
    groups = stats.where(F.col("n") > 0).select(
        *[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], F.array(*brackets).alias("_brackets")
    )
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(keys)])
    rows = base.where(F.col("_v").isNotNull()).join(bounded_broadcast(groups, stats.count(), TARGET_BROADCAST_ROWS), same)

    below = rows.groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_v") < F.col("_brackets")[i]["lo"]) for i in range(len(probs))]).alias("_below")
    )
    inside = F.filter("_brackets", lambda b: (F.col("_v") >= b["lo"]) & (F.col("_v") <= b["hi"]))
    # Infinite or equal ends leave no width to divide; such a bracket is one part.
    share = F.try_divide(F.col("_v") - F.col("_b.lo"), F.col("_b.hi") - F.col("_b.lo"))
    part = F.when(F.isnan(share) | share.isNull(), 0).otherwise(F.floor(share * (BRACKET_PARTS - 1)))
    values = staged_table(
        rows.select(*keys, "_v", F.explode(inside).alias("_b"))
        .groupBy(*keys, F.col("_b.i").alias("_i"), part.cast("int").alias("_part"), "_v")
        .agg(F.count(F.lit(1)).alias("_c")),
        "quantile-brackets",
    )

    rank = F.element_at(F.array(*[nearest_rank(p, F.col("n")) for p in probs.values()]), F.col("_i") + 1)
    wanted = _null_safe_join(stats.select(*keys, "n"), below, keys).select(
        *keys, "n", "_below", F.explode(F.sequence(F.lit(0), F.lit(len(probs) - 1))).alias("_i")
    ).select(*keys, "_i", (rank - F.col("_below")[F.col("_i")]).alias("_rank"))

    target = [*keys, "_i"]
    parts = values.groupBy(*target, "_part").agg(F.sum("_c").alias("_c"))
    chosen = _null_safe_join(_with_rows_before(parts, "_part", target), wanted, target)
    chosen = chosen.where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_c"))).select(
        *target, "_part", (F.col("_rank") - F.col("_before")).alias("_rank")
    )
    within = _null_safe_join(values, chosen, [*target, "_part"])
    found = _with_rows_before(within, "_v", target).where(
        (F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_c"))
    )
    wide = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, F.col("_v"))).alias(name) for i, name in enumerate(probs)])
    out = _null_safe_join(stats.select(*keys, "n"), wide, keys, "left")
    # Every group with values must have found every quantile; the check
    # rides on a key column, which every consumer keeps.
    missing = reduce(lambda x, y: x | y, [F.col(name).isNull() for name in probs])
    guarded_key = F.when(
        (F.col("n") > 0) & missing,
        F.raise_error(F.lit("a quantile fell outside its bracket")),
    ).otherwise(F.col(keys[0]))
    return out.select(guarded_key.alias(keys[0]), *keys[1:], "n", *probs)


def _with_rows_before(counts: DataFrame, order: str, target: list[str]) -> DataFrame:
    """Add ``_before``: the rows of a target that come before each of its buckets."""
    earlier = Window.partitionBy(*target).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null, keeping one copy of them."""
    named = right.withColumnsRenamed({k: f"_r{j}" for j, k in enumerate(keys)})
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_r{j}")) for j, k in enumerate(keys)])
    return left.join(named, same, how).drop(*[f"_r{j}" for j in range(len(keys))])


def approx_quantiles(
    draws: DataFrame, keys, probs: dict[str, float], value: str = "value", accuracy: int = 1000
) -> DataFrame:
    """Quantiles from a mergeable bounded-rank-error summary, plus the exact count ``n``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is at most ``n / accuracy``; summaries are built per map task
    and merged, so the draws themselves are never shuffled.
    """
    v = F.when(usable(value), F.col(value))
    qs = F.percentile_approx(v, list(probs.values()), accuracy)
    out = draws.groupBy(*keys).agg(F.count(v).alias("n"), qs.alias("_q"))
    return out.select(
        *keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)]
    )
