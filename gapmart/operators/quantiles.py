"""Exact and approximate quantiles that never gather a group into one task.

``percentile`` keeps every distinct value of a group in one buffer, which
fails when one group holds a large share of the rows.  ``exact_quantiles``
finds the exact order statistics in two passes over the values:

1. per group, the count and a bounded-memory sketch (``percentile_approx``)
   that brackets every wanted rank between two values, all in one row;
2. values outside the brackets are only counted, together for each gap between
   brackets, and values inside are counted one by one.  Running totals
   over these few counts give the values at ranks floor(h) and floor(h) + 1, h = (n - 1) p.

The result is the continuous quantile ``v[floor(h)] + (h - floor(h)) *
(v[floor(h) + 1] - v[floor(h)])``.  If a bracket ever misses its ranks, all brackets
are drawn again four times as wide, so the answer is exact in every case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmart.sources.tables import stage


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str], accuracy: int = 10_000, keep_empty: bool = False) -> DataFrame:
    """Exact continuous quantiles of ``value`` per group.

    Returns one row per group: the keys, ``n_rows``, ``n``, ``min``, ``max`` and ``mean``,
    then one column per name in ``names``.  All but ``n_rows`` leave NULL values out.
    A group without any other value is left out, or with ``keep_empty`` has NULL quantiles.
    """
    # Both passes read the same narrow projection, so it is computed once.
    vals = stage(df.select(*keys, F.col(value).cast("double").alias("_v")), "quantile-values")
    margin = 4.0 / accuracy
    while True:
        found = stage(_ranked(vals, list(keys), [float(p) for p in probs], names, accuracy, margin), "quantiles")
        missed = [F.col(name).isNull() for name in names]
        if found.where((F.col("n") > 0) & F.greatest(*missed, F.lit(False))).isEmpty():
            return found if keep_empty else found.where("n > 0")
        margin *= 4


def _ranked(vals: DataFrame, keys: list[str], probs: list[float], names: Sequence[str], accuracy: int, margin: float) -> DataFrame:
    around = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    brackets = vals.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)]).agg(
        F.count("_v").alias("_n"), F.percentile_approx("_v", around, accuracy).alias("_b"))
    same_group = F.lit(True)
    for i, k in enumerate(keys):
        same_group = same_group & F.col(k).eqNullSafe(F.col(f"_g{i}"))

    v, m = F.col("_v"), len(probs)
    inside, above = F.lit(False), F.lit(0)
    for i in range(m):
        inside = inside | v.between(F.col("_b")[i], F.col("_b")[m + i])
        above = above + (v > F.col("_b")[m + i]).cast("int")
    # One row per bracketed value and per gap: equal values and hot groups stay small.
    counts = vals.join(brackets, same_group).groupBy(*keys, "_n", F.when(inside, v).alias("_at"), F.when(~inside, above).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.sum("_v").alias("_sum"))
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_min")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.sum("_c").over(order) - 1
    ranked = counts.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_c") + 1)

    def at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("_at").isNotNull() & rank.between(F.col("_first"), F.col("_last")), F.col("_at")))

    def quantile(p: float) -> Column:
        h = (F.col("_n") - 1).cast("double") * p
        low = F.floor(h)
        v0, v1 = at_rank(low), at_rank(F.least(low + 1, F.col("_n") - 1))
        return v0 + F.max(h - low) * (v1 - v0)

    return ranked.groupBy(*keys).agg(
        F.sum("_c").alias("n_rows"), F.max("_n").alias("n"), F.min("_min").alias("min"), F.max("_max").alias("max"),
        F.try_divide(F.sum("_sum"), F.max("_n")).alias("mean"), *[quantile(p).alias(name) for p, name in zip(probs, names, strict=True)])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch with rank error at most n / accuracy.

    One pass with partial aggregation and bounded memory per group; the values
    are non-decreasing in ``probs``.  Returns keys, n, min, max, mean and one
    column per name.
    """
    v = F.col(value).cast("double")
    out = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q"))
    return out.select(*keys, "n", "min", "max", "mean",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
