"""Comparisons that withheld results would otherwise distort: subgroups with all
students, rebuilt with published rates, schools with their peers and with what their
students predict, and classes with themselves a year earlier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapmart.functions.columns import (
    COMPLETE,
    NO_DATA,
    bucketize,
    count_if,
    map_values,
    next_school_year,
    safe_ratio,
    weighted_mean,
)
from gapmart.operators.quantiles import exact_quantiles
from gapmart.plans.models import school_key
from gapmart.plans.reports import SIZE_EDGES, SIZE_LABELS, state_rate_unrounded
from gapmart.plans.schema import ALL_STUDENTS, GRADES, SUBJECT_MAP
from gapmart.sources.tables import stage

DISTRICT_WIDTH = 6
#: Subgroups whose share among themselves and their opposite describes a school's students.
INTAKE = {
    "economically disadvantaged": "not economically disadvantaged",
    "english learner": "not english learner",
    "students with disabilities": "students without disabilities",
}


def subgroup_gap_report(subgroup_mart: DataFrame, mart: DataFrame) -> DataFrame:
    """Statewide rate of each subgroup, its distance from all students in
    percentage points, and the share of its students behind it."""
    rated = F.col("pct_proficient").isNotNull()
    subgroups = subgroup_mart.groupBy("school_year", "subject", "subgroup").agg(
        F.count(F.lit(1)).alias("n_schools"),
        count_if(F.col("suppression_flag") == NO_DATA).alias("n_no_data"),
        F.sum("enrollment_in_universe").alias("students"),
        F.coalesce(F.sum("enrollment_with_data"), F.lit(0).cast("long")).alias("students_observed"),
        weighted_mean("pct_proficient", "enrollment_with_data", rated).alias("subgroup_pct_prof"))
    return subgroups.join(state_rate_unrounded(mart), ["school_year", "subject"], "left").select(
        "school_year", "subject", "subgroup", "n_schools", "n_no_data", "students", "students_observed",
        safe_ratio("students_observed", "students", 100.0).alias("pct_observed"), "subgroup_pct_prof",
        (F.col("subgroup_pct_prof") - F.col("_rate")).alias("gap_pp"))


def reconcile_published_rates(assessments: DataFrame, cells: DataFrame) -> DataFrame:
    """Newest published district and state rates beside the rates that the
    unsuppressed school cells give; the difference is the effect of suppression."""
    keys = ["school_year", "level", "_area", "subject", "grade"]
    rate = F.col("advanced") + F.col("proficient")
    published = assessments.where(
        F.col("education_agency_type").isin("District", "State") & F.col("indicator_subtype").isin(*SUBJECT_MAP)
        & F.col("grade_level").isin(*GRADES) & (F.col("report_subgroup") == ALL_STUDENTS) & rate.isNotNull()
    ).groupBy("school_year", F.col("education_agency_type").alias("level"), F.col("full_code").alias("entity_code"),
              map_values("indicator_subtype", SUBJECT_MAP).alias("subject"), F.col("grade_level").alias("grade")).agg(
        F.max(F.struct("published_at", rate.alias("pct")))["pct"].alias("published_pct"),
    ).withColumn("_area", F.when(F.col("level") == "District", F.substring("entity_code", 1, DISTRICT_WIDTH))
                 .otherwise(""))
    # Each cell counts for its district and for the state; partial sums keep that cheap.
    areas = F.explode(F.array(
        F.struct(F.lit("District").alias("level"), F.substring("school_code", 1, DISTRICT_WIDTH).alias("_area")),
        F.struct(F.lit("State").alias("level"), F.lit("").alias("_area"))))
    seen = ~F.col("is_suppressed")
    rebuilt = cells.select("*", areas.alias("_of")).select("*", "_of.*").groupBy(*keys).agg(
        F.sum("enrollment").alias("students"), F.sum(F.when(seen, F.col("enrollment"))).alias("students_observed"),
        weighted_mean("pct_proficient", "enrollment", seen).alias("rebuilt_pct"))
    none = F.lit(0).cast("long")
    return published.join(rebuilt, keys, "left").select(
        "school_year", "level", "entity_code", "subject", "grade", "published_pct",
        F.coalesce("students", none).alias("students"), F.coalesce("students_observed", none).alias("students_observed"),
        "rebuilt_pct", (F.col("rebuilt_pct") - F.col("published_pct")).alias("difference_pp"))


def peer_comparison(mart: DataFrame) -> DataFrame:
    """Each Complete school against the median of the Complete schools of its size
    bucket, in the same year and subject."""
    peers = ["school_year", "subject", "size_bucket"]
    schools = stage(mart.where(F.col("suppression_flag") == COMPLETE).select(
        "school_year", "school_code", "subject", "pct_proficient",
        bucketize("enrollment_in_universe", SIZE_EDGES, SIZE_LABELS).alias("size_bucket")), "complete-schools")
    medians = exact_quantiles(schools, peers, "pct_proficient", [0.5], ["peer_median"])
    return schools.join(medians, peers).select(
        "school_year", "school_code", "subject", "pct_proficient", "size_bucket", F.col("n").alias("n_peers"),
        "peer_median", (F.col("pct_proficient") - F.col("peer_median")).alias("difference_pp"))


def cohort_growth(curated: DataFrame) -> DataFrame:
    """Change of each class's rate from one grade and year to the next, beside the state's.

    ``curated`` are clean results, one row each.  Every result is filed under its own year and
    grade and under the following ones, so that one aggregate brings both ends together.
    """
    subject = map_values(F.lower("indicator_subtype"), {k.lower(): v for k, v in SUBJECT_MAP.items()})
    rate = F.col("advanced") + F.col("proficient")
    following = F.lpad((F.col("grade_level").cast("int") + 1).cast("string"), 2, "0")
    ends = F.explode(F.array(
        F.struct("school_year", F.col("grade_level").alias("grade"), F.lit(None).cast("double").alias("before"), rate.alias("after")),
        F.struct(next_school_year("school_year").alias("school_year"), following.alias("grade"), rate.alias("before"),
                 F.lit(None).cast("double").alias("after"))))
    rows = curated.where(subject.isNotNull() & F.col("grade_level").isin(*GRADES) & rate.isNotNull()).select(
        F.col("education_agency_type").alias("level"), F.col("full_code").alias("entity_code"), subject.alias("subject"),
        F.col("report_subgroup").alias("subgroup"), ends.alias("_end"))
    of_class = ["school_year", "subject", "grade", "subgroup"]
    growth = stage(rows.select("*", "_end.*").groupBy("level", "entity_code", *of_class).agg(
        F.max("before").alias("pct_before"), F.max("after").alias("pct_after")).where("pct_before IS NOT NULL AND pct_after IS NOT NULL")
        .withColumn("growth_pp", F.col("pct_after") - F.col("pct_before")), "growth")
    state = growth.where("level = 'State' AND entity_code = '00'").select(*of_class, F.col("growth_pp").alias("state_growth_pp"))
    return growth.join(state, of_class, "left").select(
        "school_year", "level", "entity_code", "subject", "grade", "subgroup", "pct_before", "pct_after", "growth_pp", "state_growth_pp")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _least_squares(products: pd.Series) -> pd.Series:
    """Coefficients from the weighted products of all pairs of (1, shares..., rate), row by row."""
    def solve(flat: np.ndarray) -> np.ndarray:
        size = int(len(flat) ** 0.5)
        table = np.reshape(flat, (size, size))
        return np.linalg.pinv(table[:-1, :-1], rcond=1e-12, hermitian=True) @ table[:-1, -1]

    return products.map(solve)


def expected_school_rates(mart: DataFrame, subgroup_enrollment: DataFrame, min_schools: int = 5) -> DataFrame:
    """Each Complete school against the rate that its mix of students predicts.

    The prediction is a linear function of three shares, fitted for each year and subject by
    least squares weighted with students.  Spark sums the products of all pairs of variables, so a fit
    sees 25 numbers, however many schools there are.
    """
    label = F.lower(F.trim("report_subgroup"))
    students = sum((F.greatest(F.coalesce(f"gr_{g}", F.lit(0)), F.lit(0)) for g in GRADES), F.lit(0))
    shares = [f"_share{i}" for i in range(len(INTAKE))]
    mix = subgroup_enrollment.where(label.isin(*INTAKE, *INTAKE.values())).distinct().groupBy(
        "school_year", school_key().alias("school_code")).agg(*[
            safe_ratio(F.sum(F.when(label == one, students).otherwise(0)), F.sum(F.when(label.isin(one, other), students))).alias(share)
            for share, (one, other) in zip(shares, INTAKE.items(), strict=True)]).na.drop(subset=shares)
    schools = stage(mart.where((F.col("suppression_flag") == COMPLETE) & F.col("school_code").isNotNull()).select(
        "school_year", "school_code", "subject", "pct_proficient", "enrollment_with_data").join(mix, ["school_year", "school_code"]), "school-intake")
    variables = [F.lit(1.0), *map(F.col, shares), F.col("pct_proficient")]
    products = F.array(*[F.sum(F.col("enrollment_with_data") * a * b) for a in variables for b in variables])
    fits = schools.groupBy("school_year", "subject").agg(products.alias("_products"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_schools).select("school_year", "subject", _least_squares("_products").alias("_fit"))
    expected = sum((F.col("_fit")[i + 1] * F.col(share) for i, share in enumerate(shares)), F.col("_fit")[0])
    return schools.join(fits, ["school_year", "subject"]).select(
        "school_year", "school_code", "subject", "pct_proficient", expected.alias("expected_pct"),
        (F.col("pct_proficient") - expected).alias("difference_pp"))
