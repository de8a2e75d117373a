"""Sorting and per-group top-k.

Top-k per group is a ``row_number`` over the group with a ``<= k`` filter.
Catalyst turns that into a partial group limit before the shuffle and a final
one after it, so a hot group sends at most k rows per input partition instead
of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sorted_small(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort a small result (a report of a few hundred rows) in one partition.

    A global ``orderBy`` range-partitions its input and needs a sampling pass
    first; for small outputs one extra tiny exchange and an in-partition sort
    give the same order in one job.
    """
    return df.repartition(1).sortWithinPartitions(
        *[F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys])


def ordinal(c: str | Column, order: Sequence[str]) -> Column:
    """Position of a label in ``order`` (1-based); unknown labels sort last."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for i, label in enumerate(order, start=1):
        out = F.when(col == F.lit(label), F.lit(i)) if out is None else out.when(col == F.lit(label), F.lit(i))
    return out.otherwise(F.lit(len(order) + 1))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "_rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ties broken by the
    caller's later keys), with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def nearest_k_per_group(df: DataFrame, group: Sequence[str], value: str, target: str, k: int,
                        tie_breaker: str, rank_col: str = "_rank") -> DataFrame:
    """The ``k`` rows of each group closest to the group's ``target`` value
    (a column, e.g. a joined median), ties to the smaller ``tie_breaker``."""
    order = [F.abs(F.col(value) - F.col(target)).asc(), F.col(tie_breaker).asc_nulls_last()]
    return top_k_per_group(df, group, order, k, rank_col)
