"""Each check reports the fault planted for it in the hand-checked example."""

from __future__ import annotations

from pyspark.sql import functions as F

from gapmart.plans import audit, quality
from gapmart.plans.models import build_layers
from gapmart.plans.schema import ASSESSMENTS, ENROLLMENT
from tests import fixtures


def build(spark, results=None, roster=None):
    a = spark.createDataFrame(results or fixtures.result_rows(), ASSESSMENTS)
    e = spark.createDataFrame(roster or fixtures.roster_rows(), ENROLLMENT)
    return build_layers(a, e)


def grain(layers):
    return quality.check_unique_grain(layers["stg_enrollment"], layers["int_school_subject_grade"],
                                      layers["school_subject_proficiency"])


def test_repeated_result_row_shows_in_cells_grain_not_mart(spark):
    results = fixtures.result_rows()
    lay = build(spark, results=results + [results[0]])
    found = {r["layer"] for r in grain(lay).collect()}
    assert found == {"cells"}
    rec = audit.reconcile_layer_counts(lay["raw_assessments"], lay["stg_assessments"], lay["raw_enrollment"],
                                       lay["stg_enrollment"], lay["int_enrollment_long"],
                                       lay["int_school_subject_grade"]).collect()[0]
    assert rec["cells_exactly_2x"] is False and rec["assessments_1_to_1"] is True


def test_repeated_roster_row_shows_in_staged_grain(spark):
    roster = fixtures.roster_rows()
    lay = build(spark, roster=roster + [roster[0]])
    assert "stg_enrollment" in {r["layer"] for r in grain(lay).collect()}


def test_null_district_is_reported(spark):
    roster = fixtures.roster_rows()
    roster[0] = (roster[0][0], None, *roster[0][2:])
    lay = build(spark, roster=roster)
    got = {(r["layer"], r["column_name"]): r["n_null"] for r in
           quality.check_not_null_columns(lay["stg_enrollment"], lay["school_subject_proficiency"]).collect()}
    assert got[("stg_enrollment", "school_code")] == 1
    assert got[("mart", "school_code")] == 2


def test_short_district_code_is_reported(spark):
    roster = fixtures.roster_rows()
    roster[0] = (roster[0][0], "01I01", *roster[0][2:])
    lay = build(spark, roster=roster)
    got = {r["side"]: r["n_wrong_len"] for r in
           audit.key_length_profile(lay["stg_enrollment"], lay["raw_assessments"]).collect()}
    assert got["enrollment"] == 1 and got["assessments"] == 0


def test_site_code_cut_to_three_digits_collides(spark):
    roster = fixtures.roster_rows()
    roster.append((fixtures.YEAR, "01I001", 1050.0, "DISTRICT", "SITE", 5, 5, 0, 0, 0, 0, 0, 0, 0, 0))
    lay = build(spark, roster=roster)
    dup = [r for r in grain(lay).collect() if r["layer"] == "stg_enrollment"]
    assert [(r["school_code"], r["n_rows"]) for r in dup] == [("01I001105", 2)]


def test_rate_above_hundred_is_reported(spark):
    results = fixtures.result_rows()
    i = 6  # CEDAR grade 6 ELA
    results[i] = (*results[i][:7], 80.0, 80.0, *results[i][9:])
    lay = build(spark, results=results)
    bad = quality.check_rate_range(lay["school_subject_proficiency"]).collect()
    assert [(r["school_code"], r["subject"], r["pct_proficient"]) for r in bad] == [("02I002005", "ELA", 160.0)]
    assert bad[0]["max_pp"] == 160.0


def test_zero_enrollment_long_row_is_reported(spark):
    lay = build(spark)
    extra = spark.createDataFrame([(fixtures.YEAR, "01I001105", "05", 0)],
                                  "school_year string, school_code string, grade string, enrollment long")
    got = audit.universe_audit(lay["int_enrollment_long"].unionByName(extra)).collect()[0]
    assert (got["bad_rows"], got["passed"]) == (1, False)


def test_mart_faults_are_reported(spark):
    mart = build(spark)["school_subject_proficiency"]
    no_data_rated = mart.withColumn("pct_proficient", F.when(F.col("suppression_flag") == "No Data", 5.0)
                                    .otherwise(F.col("pct_proficient")))
    got = {r["direction"]: r["n_violations"] for r in quality.check_rate_null_iff_no_data(no_data_rated).collect()}
    assert got == {"no_data_with_rate": 3, "rate_missing_not_no_data": 0}

    renamed = mart.withColumn("subject", F.when(F.col("subject") == "Math", "Mathematics").otherwise(F.col("subject")))
    got = [(r["column_name"], r["value"], r["n_rows"]) for r in quality.check_mart_accepted_values(renamed).collect()]
    assert got == [("subject", "Mathematics", 4)]

    relabelled = mart.withColumn("suppression_flag", F.when(F.col("suppression_flag") == "Partial", "Complete")
                                 .otherwise(F.col("suppression_flag")))
    got = {r["rule"]: r["violations"] for r in quality.check_tier_rules(relabelled).collect()}
    assert got["complete"] == 2 and got["partial"] == 0


def test_shifted_rate_shows_in_recompute(spark):
    lay = build(spark)
    shifted = lay["school_subject_proficiency"].withColumn(
        "pct_proficient", F.when(F.col("school_code") == "01I001105", F.col("pct_proficient") + 1)
        .otherwise(F.col("pct_proficient")))
    got = {(r["school_code"], r["subject"]): r["difference"]
           for r in audit.recompute_rates(lay["int_school_subject_grade"], shifted).collect()}
    assert got[("01I001105", "ELA")] == -1.0 and got[("02I002105", "ELA")] == 0.0


def test_missing_layer_and_unknown_school(spark):
    lay = dict(build(spark))
    lay["int_enrollment_long"] = None
    got = {r["layer"]: (r["present"], r["n_rows"]) for r in audit.layer_counts(lay).collect()}
    assert got["int_enrollment_long"] == (False, None) and got["raw_assessments"] == (True, 17)
    mart = build(spark)["school_subject_proficiency"]
    r = quality.spot_check_school(mart, fixtures.YEAR, "99X999999").collect()[0]
    assert (r["n_rows"], r["all_in_tier"], r["passed"]) == (0, False, False)
    r = quality.spot_check_school(mart, fixtures.YEAR, "01I001105").collect()[0]
    assert (r["n_rows"], r["all_in_tier"], r["passed"]) == (2, True, True)
