"""Properties of the mart and of the quantile operators on generated inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapmart.operators.quantiles import approx_quantiles, exact_quantiles
from gapmart.plans.models import build_layers, school_subject_proficiency_from_cells
from gapmart.plans.schema import ASSESSMENTS, ENROLLMENT
from tests import fixtures

GRADES = ["03", "04", "05", "06", "07", "08"]

roster_row = st.tuples(st.sampled_from(["01I001", "02I002"]), st.sampled_from([5.0, 105.0, None]),
                       *[st.one_of(st.none(), st.integers(-1, 40)) for _ in range(6)])
result_row = st.tuples(st.sampled_from(["01I001005", "01I001105", "02I002005", "02I002105"]),
                       st.sampled_from(["ELA", "Mathematics"]), st.sampled_from(GRADES),
                       st.one_of(st.none(), st.integers(0, 60)), st.one_of(st.none(), st.integers(0, 60)))


def make(spark, roster, results, scale=1):
    e = [(fixtures.YEAR, d, s, "D", "S", *[None if g is None else g * scale for g in gs], 0, 0, 0, 0)
         for d, s, *gs in roster]
    a = [(code, "N", "D", "School", subj, grade, "All", None if adv is None else float(adv),
          None if prof is None else float(prof), 1.0, fixtures.YEAR, "f.csv", fixtures.PUBLISHED)
         for code, subj, grade, adv, prof in results]
    return build_layers(spark.createDataFrame(a, ASSESSMENTS), spark.createDataFrame(e, ENROLLMENT))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(roster=st.lists(roster_row, min_size=1, max_size=6), results=st.lists(result_row, max_size=14))
def test_mart_properties(spark, roster, results):
    lay = make(spark, roster, results)
    mart = lay["school_subject_proficiency"]
    cells = lay["int_school_subject_grade"]
    # The one-shuffle plan equals the join-then-aggregate definition.
    ref = school_subject_proficiency_from_cells(cells)
    assert mart.exceptAll(ref).count() == 0 and ref.exceptAll(mart).count() == 0
    # The rate lies between the lowest and highest unsuppressed cell rate.
    bounds = cells.where(~F.col("is_suppressed")).groupBy("school_year", "school_code", "subject").agg(
        F.min("pct_proficient").alias("lo"), F.max("pct_proficient").alias("hi"))
    for r in mart.join(bounds, ["school_year", "school_code", "subject"], "left").collect():
        if r["pct_proficient"] is not None:
            assert r["lo"] - 1e-9 <= r["pct_proficient"] <= r["hi"] + 1e-9
    # Scaling every weight changes no rate and no tier.
    scaled = make(spark, roster, results, scale=3)["school_subject_proficiency"]
    a = {(r[1], r[2]): (r["pct_proficient"], r["suppression_flag"]) for r in mart.collect()}
    b = {(r[1], r[2]): (r["pct_proficient"], r["suppression_flag"]) for r in scaled.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert (a[k][0] is None and b[k][0] is None) or math.isclose(a[k][0], b[k][0], rel_tol=1e-12)


def test_partitioning_does_not_change_the_mart(spark):
    a, e = fixtures.tables(spark)
    one = build_layers(a.repartition(1), e.repartition(1))["school_subject_proficiency"]
    many = build_layers(a.repartition(7), e.repartition(5))["school_subject_proficiency"]
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def _continuous(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    k = math.floor(h)
    k1 = min(k + 1, len(v) - 1)
    return v[k] + (h - k) * (v[k1] - v[k])


def test_exact_quantiles(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with many ties, a few small groups, one single value.
    rows += [("hot", float(rng.choice([0, 0, 0, 12.5, 50, 100, rng.randint(0, 1000) / 10]))) for _ in range(4000)]
    rows += [("small", float(rng.randint(0, 100))) for _ in range(37)]
    rows += [("one", 42.0), ("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
    for g in ("hot", "small", "one", "nulls"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        for p, name in zip(probs, names):
            assert got[g][name] == pytest.approx(_continuous(vals, p), abs=1e-12)


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(30, 12, 20_000).round(3).tolist()
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    r = approx_quantiles(df, ["g"], "v", probs, [f"q{i}" for i in range(5)], accuracy=10_000).collect()[0]
    s = sorted(vals)
    n = len(s)
    prev = -math.inf
    for i, p in enumerate(probs):
        q = r[f"q{i}"]
        lo = s[max(0, math.floor((p - 0.01) * (n - 1)))]
        hi = s[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
        assert lo <= q <= hi and q >= prev
        prev = q
