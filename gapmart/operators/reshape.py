"""Reshaping: wide to long, labelled unions and inline constants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key parts are all non-NULL."""
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def filter_scope(df: DataFrame, equals: Mapping[str, object] | None = None,
                 within: Mapping[str, Sequence] | None = None,
                 above: Mapping[str, float] | None = None) -> DataFrame:
    """A conjunction of exact equality, membership and strictly-greater tests.

    Written as plain column predicates, so Catalyst pushes them to the scan.
    """
    for c, v in (equals or {}).items():
        df = df.where(F.col(c) == F.lit(v))
    for c, vs in (within or {}).items():
        df = df.where(F.col(c).isin(*vs))
    for c, v in (above or {}).items():
        df = df.where(F.col(c) > F.lit(v))
    return df


def unpivot_positive(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str],
                     name: str, value: str, value_type: str = "long") -> DataFrame:
    """Wide to long in one scan, keeping only values greater than 0.

    ``columns`` maps each source column to the label it gets in ``name``.
    ``unpivot`` plans a single ``Expand`` over the scan, so there is no union
    of repeated reads; NULL, zero and negative values give no row.
    """
    labelled = df.select(*ids, *[F.col(src).cast(value_type).alias(label)
                                 for src, label in columns.items()])
    long = labelled.unpivot(list(ids), list(columns.values()), name, value)
    return long.where(F.col(value) > 0)


def explode_constants(column: str, values: Sequence[str]) -> Column:
    """A generator column repeating each input row once per constant value.

    Used instead of a cross join with an inline table: the expansion is a
    narrow ``Generate`` with no join and no shuffle.
    """
    return F.explode(F.array(*[F.lit(v) for v in values])).alias(column)
