"""Scalar and aggregate Column builders.

Every function returns a ``Column`` made only of built-in Spark expressions,
so it compiles into whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four coverage tiers, best first.
COMPLETE = "Complete"
PARTIAL = "Partial"
SEVERELY = "Severely Suppressed"
NO_DATA = "No Data"
TIERS = (COMPLETE, PARTIAL, SEVERELY, NO_DATA)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_code(c: str | Column) -> Column:
    """A numeric code as text without a fractional part: 105.0 gives '105'.

    Rounds half to even before the cast, so 7.5 gives '8' as a decimal-aware
    engine would, instead of truncating.
    """
    return F.bround(_col(c), 0).cast("long").cast("string")


def compound_key(prefix: str | Column, code: str | Column, width: int = 3) -> Column:
    """``prefix`` followed by ``code`` left-padded with zeros to ``width``.

    A longer code is cut to its first ``width`` characters, and a NULL part
    gives a NULL key (``concat`` propagates NULL).
    """
    return F.concat(_col(prefix), F.lpad(_col(code), width, "0"))


def key_length(c: str | Column) -> Column:
    """Length of a key in characters; NULL for a NULL key."""
    return F.length(_col(c))


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * F.lit(float(scale)),
                        _col(den).cast("double"))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the scaled value.

    ``round(x * 10**d) / 10**d`` decides ties on the binary value of the
    scaled number, which is how most SQL engines round doubles.
    """
    factor = float(10 ** digits)
    return F.round(_col(c) * F.lit(factor), 0) / F.lit(factor)


def map_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Recode labels; a value outside the mapping gives NULL."""
    out = None
    for src, dst in mapping.items():
        out = (F.when(_col(c) == F.lit(src), F.lit(dst)) if out is None
               else out.when(_col(c) == F.lit(src), F.lit(dst)))
    return out


def any_null(cols: Sequence[str | Column]) -> Column:
    """True when any of the columns is NULL."""
    out = None
    for c in cols:
        out = _col(c).isNull() if out is None else (out | _col(c).isNull())
    return out


def sum_components(cols: Sequence[str | Column]) -> Column:
    """Sum of metric components; NULL as soon as one component is NULL."""
    out = None
    for c in cols:
        out = _col(c) if out is None else out + _col(c)
    return out


def coverage_tier(observed: str | Column, expected: str | Column,
                  threshold: float = 0.5) -> Column:
    """Four-tier coverage flag, first match wins.

    None observed is 'No Data'; fewer than ``threshold`` of the expected
    count is 'Severely Suppressed'; fewer than all is 'Partial'; otherwise
    'Complete'.  Exactly the threshold is 'Partial'.
    """
    o, e = _col(observed), _col(expected)
    return (F.when(o == 0, F.lit(NO_DATA))
            .when(o.cast("double") < F.lit(float(threshold)) * e.cast("double"), F.lit(SEVERELY))
            .when(o < e, F.lit(PARTIAL))
            .otherwise(F.lit(COMPLETE)))


def bucketize(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label half-open ranges: below ``edges[0]`` is ``labels[0]`` and so on;
    the last label takes everything at or above the last edge."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    out = None
    for edge, label in zip(edges, labels):
        cond = _col(c) < F.lit(edge)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def count_if(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def weighted_mean(value: str | Column, weight: str | Column,
                  predicate: Column | None = None) -> Column:
    """Aggregate: sum(v * w) / sum(w) over rows passing ``predicate``.

    NULL when no row qualifies or the weights add up to 0.
    """
    v, w = _col(value).cast("double"), _col(weight).cast("double")
    if predicate is not None:
        num = F.sum(F.when(predicate, v * w))
        den = F.sum(F.when(predicate, w))
    else:
        num = F.sum(v * w)
        den = F.sum(F.when(v.isNotNull(), w))
    return F.try_divide(num, den)


def next_school_year(c: str | Column) -> Column:
    """The school year after a 'YYYY-YY' label: '2018-19' gives '2019-20'."""
    start = F.substring(_col(c), 1, 4).try_cast("int")
    return F.concat((start + 1).cast("string"), F.lit("-"),
                    F.lpad(((start + 2) % 100).cast("string"), 2, "0"))
