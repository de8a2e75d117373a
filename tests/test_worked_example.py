"""The hand-checked example: every layer, report and check gives the worked-out values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapmart.plans import audit, quality, reports
from gapmart.plans.models import build_layers, school_subject_proficiency_from_cells
from tests import fixtures


@pytest.fixture(scope="module")
def layers(spark):
    a, e = fixtures.tables(spark)
    return build_layers(a, e)


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_mart_matches_worked_example(layers):
    got = sorted(rows(layers["school_subject_proficiency"]), key=lambda r: (r[1], r[2]))
    assert got == sorted(fixtures.EXPECTED_MART, key=lambda r: (r[1], r[2]))


def test_one_shuffle_mart_equals_cells_aggregate(layers):
    a = layers["school_subject_proficiency"]
    b = school_subject_proficiency_from_cells(layers["int_school_subject_grade"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_layer_counts(layers):
    got = {r["layer"]: r["n_rows"] for r in audit.layer_counts(layers).collect()}
    assert got == {"raw_assessments": 17, "stg_assessments": 17, "raw_enrollment": 6,
                   "stg_enrollment": 5, "int_enrollment_long": 9,
                   "int_school_subject_grade": 18, "school_subject_proficiency": 8}
    assert [r["layer"] for r in audit.layer_counts(layers).collect()][0] == "raw_assessments"


def test_cell_flags(layers):
    c = layers["int_school_subject_grade"]
    assert c.where(~F.col("is_suppressed")).count() == 8
    assert c.where("is_explicitly_suppressed").count() == 2
    assert c.where("is_structurally_suppressed").count() == 8
    assert c.where("is_explicitly_suppressed and is_structurally_suppressed").count() == 0


def test_tier_totals_in_tier_order(layers):
    got = rows(reports.tier_totals(layers["school_subject_proficiency"]))
    assert [(r[1], r[2]) for r in got] == [("Complete", 2), ("Partial", 2),
                                          ("Severely Suppressed", 1), ("No Data", 3)]


def test_suppression_bias(layers):
    got = {r["subject"]: tuple(r)[2:] for r in reports.suppression_bias(layers["school_subject_proficiency"]).collect()}
    assert got == {"ELA": (32.22, 50.0, 17.78), "Math": (60.0, 30.0, -30.0)}


def test_rate_distribution_quantiles(layers):
    got = {r["subject"]: (r["p10"], r["p25"], r["median"], r["p75"], r["p90"])
           for r in reports.rate_distribution(layers["school_subject_proficiency"]).collect()}
    assert got == {"ELA": (14.0, 20.0, 30.0, 40.0, 46.0), "Math": (36.0, 45.0, 60.0, 75.0, 84.0)}


def test_suppression_by_size(layers):
    got = {r["size_bucket"]: (r["n_schools"], r["pct_not_complete"])
           for r in reports.suppression_by_size(layers["school_subject_proficiency"]).collect()}
    assert got == {"1) <50 students": (3, 66.7), "2) 50–149": (1, 100.0)}


def test_example_schools(layers):
    mart = layers["school_subject_proficiency"]
    assert reports.example_schools(mart).count() == 0
    got = rows(reports.example_schools(mart, min_size=0), ["position"])
    assert sorted((r[1], r[3]) for r in got) == [("BOTTOM", "ALDER ES"), ("MEDIAN", "ALDER ES"),
                                                 ("TOP", "ALDER ES")]


def test_match_rate_and_unmatched(layers):
    m = audit.join_match_rate(layers["stg_enrollment"], layers["raw_assessments"]).collect()[0]
    assert (m["roster_schools"], m["matched"], m["match_pct"], m["passed"]) == (5, 4, 80.0, False)
    u = rows(audit.unmatched_roster_schools(layers["stg_enrollment"], layers["raw_assessments"],
                                            layers["int_enrollment_long"]))
    assert u == [(fixtures.YEAR, "03C003110", 2)]


def test_tier_shape(layers):
    r = quality.check_tier_shape(layers["school_subject_proficiency"]).collect()[0]
    assert (r["all_four"], r["complete_largest"], r["ordered"]) == (True, False, False)


def test_declared_tests_pass(layers):
    got = {r["test_name"]: r["failures"] for r in quality.run_declared_tests(
        layers["stg_enrollment"], layers["int_school_subject_grade"],
        layers["school_subject_proficiency"]).collect()}
    assert len(got) == 11 and all(v == 0 for v in got.values())


def test_unexpected_observed_rows(layers):
    got = rows(audit.unexpected_observed_rows(layers["int_relevant_assessments"],
                                              layers["int_enrollment_long"]))
    assert got == [(fixtures.YEAR, "01I001105", "ELA", "05", 90.0, "grade_not_served")]


def test_recompute_rates_agree(layers):
    diffs = [r["difference"] for r in audit.recompute_rates(
        layers["int_school_subject_grade"], layers["school_subject_proficiency"]).collect()]
    assert all(d in (None, 0.0) for d in diffs)
