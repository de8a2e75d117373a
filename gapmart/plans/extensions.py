"""The two analyses the mart points to next: a subgroup mart, and rates for
suppressed cells so that statewide rates can be weighted over all students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.functions.columns import any_null, map_values, sum_components, weighted_mean
from gapmart.operators.reshape import drop_null_keys, explode_constants, unpivot_positive
from gapmart.plans.models import coverage_mart, school_key
from gapmart.plans.schema import GRADES, MART_SUBJECTS, SCHOOL, SUBJECT_MAP
from gapmart.sources.tables import stage

SUBGROUP_MART_COLUMNS = ("school_year", "school_code", "subject", "subgroup", "school_name",
                         "district_name", "grades_with_data", "grades_in_universe", "pct_proficient",
                         "enrollment_with_data", "enrollment_in_universe", "suppression_flag")


def subgroup_results(stg_assessments: DataFrame) -> DataFrame:
    """School-level in-scope results for every subgroup, with rate and flag."""
    scoped = stg_assessments.where(
        (F.col("agency_type") == F.lit(SCHOOL))
        & F.col("subject_raw").isin(*SUBJECT_MAP) & F.col("grade").isin(*GRADES))
    parts = ["pct_advanced", "pct_proficient_only"]
    return scoped.select(
        "school_year", "school_code", "school_name", "district_name",
        map_values("subject_raw", SUBJECT_MAP).alias("subject"), "subgroup", "grade",
        sum_components(parts).alias("pct_proficient"), any_null(parts).alias("is_explicitly_suppressed"))


def subgroup_enrollment_long(roster: DataFrame) -> DataFrame:
    """Students per school, subgroup and tested grade, from the subgroup roster."""
    keyed = drop_null_keys(roster, ["school_code"]).select(
        "school_year", school_key().alias("school_code"), F.col("report_subgroup").alias("subgroup"),
        *[f"gr_{g}" for g in GRADES])
    return unpivot_positive(keyed, ["school_year", "school_code", "subgroup"], {f"gr_{g}": g for g in GRADES},
                            "grade", "enrollment")


def subgroup_proficiency_mart(roster: DataFrame, stg_assessments: DataFrame) -> DataFrame:
    """Weighted rate and coverage per school, subject and student subgroup.

    The subgroup roster says which results should exist: one per subject and
    tested grade in which the subgroup has students.  Their head counts weight
    the grades.  A subgroup whose results are all withheld keeps its row, with
    the tier 'No Data'.  Labels are compared exactly.  Built by the same
    one-shuffle coverage aggregate as the school mart.
    """
    keys = ["school_year", "school_code", "subject", "subgroup"]
    expected = subgroup_enrollment_long(roster).select("*", explode_constants("subject", MART_SUBJECTS))
    return coverage_mart(expected, subgroup_results(stg_assessments), keys, many_groups=True).select(*SUBGROUP_MART_COLUMNS)


def impute_suppressed_rates(cells: DataFrame, district_width: int = 6) -> DataFrame:
    """Estimate a rate for every suppressed cell, nearest level first.

    The estimate is the school's own weighted rate in that subject and year
    over its observed grades; failing that, the district's weighted rate for
    the same subject, grade and year; failing that, the state's.  Observed
    cells keep their rate.  Output columns: the cell key, enrollment, the
    observed rate, ``imputed_pct`` and ``imputation_source`` ('observed',
    'school', 'district', 'state' or NULL when nothing is observed at all).
    All levels are partial aggregates joined back on their keys.
    """
    ok = ~F.col("is_suppressed")
    base = cells.withColumn("district_code", F.substring("school_code", 1, district_width))
    school = base.groupBy("school_year", "school_code", "subject").agg(
        weighted_mean("pct_proficient", "enrollment", ok).alias("_school"))
    district = base.groupBy("school_year", "district_code", "subject", "grade").agg(
        weighted_mean("pct_proficient", "enrollment", ok).alias("_district"))
    state = base.groupBy("school_year", "subject", "grade").agg(
        weighted_mean("pct_proficient", "enrollment", ok).alias("_state"))
    state = stage(state, "per-group")
    out = (base.join(school, on=["school_year", "school_code", "subject"], how="left")
           .join(district, on=["school_year", "district_code", "subject", "grade"], how="left")
           .join(state, on=["school_year", "subject", "grade"], how="left"))
    observed = ok & F.col("pct_proficient").isNotNull()
    imputed = (F.when(observed, F.col("pct_proficient"))
               .when(F.col("_school").isNotNull(), F.col("_school"))
               .when(F.col("_district").isNotNull(), F.col("_district"))
               .otherwise(F.col("_state")))
    source = (F.when(observed, F.lit("observed"))
              .when(F.col("_school").isNotNull(), F.lit("school"))
              .when(F.col("_district").isNotNull(), F.lit("district"))
              .when(F.col("_state").isNotNull(), F.lit("state")))
    return out.select("school_year", "school_code", "subject", "grade", "enrollment",
                      F.when(ok, F.col("pct_proficient")).alias("pct_proficient"),
                      imputed.alias("imputed_pct"), source.alias("imputation_source"))


def imputed_state_rate(imputed: DataFrame) -> DataFrame:
    """Statewide rate per subject and year weighted over all expected students."""
    return imputed.groupBy("school_year", "subject").agg(
        weighted_mean("imputed_pct", "enrollment", F.col("imputed_pct").isNotNull()).alias("state_pct_imputed"),
        weighted_mean("pct_proficient", "enrollment", F.col("pct_proficient").isNotNull()).alias("state_pct_observed"))
