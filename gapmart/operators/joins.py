"""Join operators.

Join strategy is left to Catalyst and adaptive execution: AQE measures the
shuffled sides at run time, turns a small side into a broadcast, and splits
skewed partitions.  Nothing here broadcasts a side whose size is not bounded
by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_observed(universe: DataFrame, observed: DataFrame, keys: Sequence[str],
                   marker: str = "_matched") -> DataFrame:
    """Left outer equi-join of expected rows to observed rows.

    Every match gives a row, so repeated observations fan out; an expected
    row without a match keeps one row with NULL observed fields.  ``marker``
    is true on matched rows and false otherwise.  NULL keys never match.
    """
    right = observed.withColumn(marker, F.lit(True))
    joined = universe.join(right, on=list(keys), how="left")
    return joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def flag_suppression(joined: DataFrame, marker: str, null_flag: str,
                     explicit: str = "is_explicitly_suppressed",
                     structural: str = "is_structurally_suppressed",
                     combined: str = "is_suppressed") -> DataFrame:
    """After an outer join, derive never-NULL suppression flags.

    Structural: the row found no match (``marker`` is false or NULL).
    Explicit: a matched row whose ``null_flag`` is true.  Combined: either.
    """
    missed = ~F.coalesce(F.col(marker), F.lit(False))
    expl = F.coalesce(F.col(null_flag), F.lit(False)) & ~missed
    return (joined.withColumn(explicit, expl).withColumn(structural, missed)
            .withColumn(combined, expl | missed))


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with no right row on ``keys`` (NOT EXISTS)."""
    return left.join(right.select(*keys), on=list(keys), how="left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with at least one right row on ``keys`` (EXISTS)."""
    return left.join(right.select(*keys), on=list(keys), how="left_semi")


def child_count(parent: DataFrame, child: DataFrame, keys: Sequence[str],
                name: str = "n_children") -> DataFrame:
    """Each parent row with the number of child rows sharing its key; 0 when none.

    The child side is aggregated before the join, so the join is one-to-one.
    """
    counts = child.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return (parent.join(counts, on=list(keys), how="left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long"))))


def row_counts_wide(frames: dict[str, DataFrame | None]) -> DataFrame:
    """One row holding the row count of every frame, one column per label.

    The frames are reduced to a label column and stacked, then counted in a
    single global aggregate, so scalar results are combined without any join.
    """
    present = {label: f for label, f in frames.items() if f is not None}
    stacked = None
    for label, frame in present.items():
        tagged = frame.select(F.lit(label).alias("_layer"))
        stacked = tagged if stacked is None else stacked.unionAll(tagged)
    return stacked.groupBy().agg(*[
        F.count(F.when(F.col("_layer") == F.lit(label), F.lit(1))).alias(label)
        for label in present])
