"""Checks for queries whose output is not pinned by reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gapmart.plans import extensions, reports, runners
from gapmart.plans.models import build_layers
from tests import fixtures


@pytest.fixture(scope="module")
def layers(spark):
    a, e = fixtures.tables(spark)
    return build_layers(a, e)


def test_imputation_levels_on_the_example(layers):
    got = {(r["school_code"], r["subject"], r["grade"]): (r["imputed_pct"], r["imputation_source"])
           for r in extensions.impute_suppressed_rates(layers["int_school_subject_grade"]).collect()}
    assert got[("01I001105", "ELA", "03")] == (20.0, "observed")
    # Suppressed grade 4 of a school observed in grade 3 takes the school's rate.
    assert got[("02I002105", "ELA", "04")] == (30.0, "school")
    # No observed grade at the school: the district's rate for that grade, else the state's.
    assert got[("02I002105", "Math", "03")] == (0.0, "state")
    assert got[("02I002105", "Math", "04")] == (40.0, "state")
    assert got[("02I002005", "ELA", "07")] == (10.0, "school")
    assert got[("02I002005", "Math", "08")] == (90.0, "school")
    # State ELA grade 3: (20 * 10 + 30 * 20) / 30 students.
    assert got[("03C003110", "ELA", "03")] == (pytest.approx(800 / 30), "state")


def test_imputed_state_rate_matches_a_direct_sum(spark, data_root):
    lay = runners.layers(spark, f"{data_root}/sf0.01")
    imputed = extensions.impute_suppressed_rates(lay["int_school_subject_grade"])
    rows = imputed.collect()
    want = {}
    for r in rows:
        if r["imputed_pct"] is not None:
            k = (r["school_year"], r["subject"])
            num, den = want.get(k, (0.0, 0))
            want[k] = (num + r["imputed_pct"] * r["enrollment"], den + r["enrollment"])
    got = {(r["school_year"], r["subject"]): r["state_pct_imputed"]
           for r in extensions.imputed_state_rate(imputed).collect()}
    for k, (num, den) in want.items():
        assert math.isclose(got[k], num / den, rel_tol=1e-9)
    assert sum(1 for r in rows if r["imputation_source"] == "observed") == \
        lay["int_school_subject_grade"].where(~F.col("is_suppressed")).count()


def test_approximate_distribution_is_within_one_percent_of_rank(spark, data_root):
    mart = runners.school_subject_proficiency(spark, f"{data_root}/sf0.01")
    approx = {(r["school_year"], r["subject"]): r for r in reports.rate_distribution_approx(mart).collect()}
    values = {}
    for r in mart.where(F.col("pct_proficient").isNotNull()).select(
            "school_year", "subject", "pct_proficient").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        r = approx[k]
        assert r["n_schools"] == n and r["min_pp"] == vs[0] and r["max_pp"] == vs[-1]
        prev = -math.inf
        for p, name in zip((0.1, 0.25, 0.5, 0.75, 0.9), ("p10", "p25", "median", "p75", "p90")):
            lo = vs[max(0, math.floor((p - 0.01) * (n - 1)))]
            hi = vs[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
            assert lo <= r[name] <= hi and r[name] >= prev
            prev = r[name]
