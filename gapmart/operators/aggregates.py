"""Grouped aggregation and share-of-group operators.

All aggregates are algebraic (count, sum, min, max), so Spark computes them
partially before the shuffle; a hot group costs one small partial row per
input partition, never a gathered group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmart.functions.columns import round_half_away, safe_ratio


def share_of_group(df: DataFrame, value: str, partition: Sequence[str], name: str,
                   digits: int | None = 1) -> DataFrame:
    """Add ``100 * value / sum(value) over partition``.

    Meant for already aggregated rows (a handful per partition), so the
    window sorts nothing large.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    share = safe_ratio(F.col(value), F.sum(value).over(w), 100.0)
    if digits is not None:
        share = round_half_away(share, digits)
    return df.withColumn(name, share)
