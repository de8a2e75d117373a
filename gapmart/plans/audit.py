"""Audits that reconcile the layers, the keys and the expected universe.

All of them scan the user's tables on the cluster and return small result
sets.  Distinct counts reduce to distinct keys before counting; matches are
semi or anti joins on those keys, so nothing fans out before de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmart.functions.columns import count_if, key_length, next_school_year, round_half_away, safe_ratio
from gapmart.operators.joins import anti_join, child_count, row_counts_wide, semi_join
from gapmart.operators.ordering import sorted_small, top_k_per_group
from gapmart.plans.models import school_key
from gapmart.plans.schema import (
    AGENCY_TYPES,
    ALL_STUDENTS,
    GRADE_LABELS,
    KEY_WIDTH,
    ROSTER_GRADE_COLUMNS,
    SCHOOL,
    SUBJECT_LABELS,
)

LAYER_ORDER = ("raw_assessments", "raw_enrollment", "stg_assessments", "stg_enrollment",
               "int_enrollment_long", "int_school_subject_grade", "school_subject_proficiency")


#: The input tables that each layer is made from.
LAYER_INPUTS = {name: {"assessments", "enrollment"} for name in LAYER_ORDER} | {
    "raw_assessments": {"assessments"}, "stg_assessments": {"assessments"},
    "raw_enrollment": {"enrollment"}, "stg_enrollment": {"enrollment"}, "int_enrollment_long": {"enrollment"}}


def layer_counts(layers: dict[str, DataFrame | None], order=LAYER_ORDER) -> DataFrame:
    """Row count of every layer in order, with a presence flag.

    A missing layer (absent or None) gives ``present`` false and NULL rows;
    the present layers are counted in one job.
    """
    present = {name: layers.get(name) for name in order if layers.get(name) is not None}
    spark = SparkSession.active()
    order_rows = spark.createDataFrame([(i, name) for i, name in enumerate(order)],
                                       "_pos int, layer string")
    if present:
        wide = row_counts_wide(present)
        counts = wide.unpivot([], list(present), "layer", "n_rows")
        out = order_rows.join(counts, on="layer", how="left")
    else:
        out = order_rows.withColumn("n_rows", F.lit(None).cast("long"))
    out = out.withColumn("present", F.col("layer").isin(*present) if present else F.lit(False))
    return sorted_small(out, "_pos").select("layer", "present", F.col("n_rows").cast("long").alias("n_rows"))


def reconcile_layer_counts(assessments: DataFrame, stg_assessments: DataFrame,
                           enrollment: DataFrame, stg_enrollment: DataFrame,
                           long: DataFrame, cells: DataFrame) -> DataFrame:
    """One row: staging keeps all results, the roster loses only NULL site
    codes, and cells equal served grades times two subjects."""
    counts = row_counts_wide({
        "raw_assessments_n": assessments, "stg_assessments_n": stg_assessments,
        "raw_enrollment_n": enrollment,
        "raw_null_site_n": enrollment.where(F.col("school_code").isNull()),
        "stg_enrollment_n": stg_enrollment, "long_n": long, "cells_n": cells})
    return counts.select(
        "raw_assessments_n", "stg_assessments_n",
        (F.col("raw_assessments_n") == F.col("stg_assessments_n")).alias("assessments_1_to_1"),
        "raw_enrollment_n", "raw_null_site_n", "stg_enrollment_n", "long_n", "cells_n",
        (F.col("cells_n") == 2 * F.col("long_n")).alias("cells_exactly_2x"))


def roster_school_keys(enrollment: DataFrame) -> DataFrame:
    """Every roster row with the key it produces and that key's length."""
    key = school_key()
    return enrollment.select("school_year", "district_code", "school_code",
                             key.alias("school_key"), key_length(key).cast("int").alias("key_length"))


def _length_profile(keys: DataFrame, side: str, width: int) -> DataFrame:
    length = key_length("k")
    return keys.groupBy().agg(
        F.min(length).cast("int").alias("min_len"), F.max(length).cast("int").alias("max_len"),
        F.count_distinct(length).alias("n_distinct_lens"),
        count_if(F.col("k").isNotNull() & (length != width)).alias("n_wrong_len"),
    ).select(F.lit(side).alias("side"), "min_len", "max_len", "n_distinct_lens", "n_wrong_len",
             (F.col("n_wrong_len") == 0).alias("passed"))


def key_length_profile(stg_enrollment: DataFrame, assessments: DataFrame,
                       width: int = KEY_WIDTH) -> DataFrame:
    """Key lengths on the roster side and the school-level result side."""
    roster = stg_enrollment.select(F.col("school_code").alias("k"))
    results = assessments.where(F.col("education_agency_type") == F.lit(SCHOOL)).select(
        F.col("full_code").alias("k"))
    return _length_profile(roster, "enrollment", width).unionByName(
        _length_profile(results, "assessments", width))


def _roster_and_result_keys(stg_enrollment: DataFrame, assessments: DataFrame):
    roster = stg_enrollment.where(F.col("school_code").isNotNull()).select(
        "school_year", "school_code").distinct()
    results = assessments.where(F.col("education_agency_type") == F.lit(SCHOOL)).select(
        "school_year", F.col("full_code").alias("school_code")).distinct()
    return roster, results


def join_match_rate(stg_enrollment: DataFrame, assessments: DataFrame,
                    min_pct: float = 95.0) -> DataFrame:
    """Share of roster schools per year with any school-level result row."""
    roster, results = _roster_and_result_keys(stg_enrollment, assessments)
    years = stg_enrollment.select("school_year").distinct()
    flagged = roster.join(results.withColumn("_hit", F.lit(True)),
                          on=["school_year", "school_code"], how="left")
    per_year = flagged.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("roster_schools"), count_if(F.col("_hit")).alias("matched"))
    out = years.join(per_year, on="school_year", how="left").na.fill(0, ["roster_schools", "matched"])
    rate = F.coalesce(safe_ratio("matched", "roster_schools", 100.0), F.lit(0.0))
    return out.select("school_year", "roster_schools", "matched",
                      round_half_away(rate, 1).alias("match_pct"), (rate >= min_pct).alias("passed"))


def join_match_rate_approx(stg_enrollment: DataFrame, assessments: DataFrame,
                           min_pct: float = 95.0, rsd: float = 0.005) -> DataFrame:
    """The match rate from HyperLogLog++ distinct counts.

    Roster keys are sketched directly; matched keys are the roster keys with
    a same-year school result (a semi join), also sketched.  ``rsd`` is the
    relative standard deviation of each sketch; 0.005 keeps both counts well
    inside 2 % of the exact value.
    """
    roster = stg_enrollment.where(F.col("school_code").isNotNull()).select("school_year", "school_code")
    results = assessments.where(F.col("education_agency_type") == F.lit(SCHOOL)).select(
        "school_year", F.col("full_code").alias("school_code"))
    years = stg_enrollment.select("school_year").distinct()
    n_roster = roster.groupBy("school_year").agg(
        F.approx_count_distinct("school_code", rsd).alias("roster_schools"))
    n_matched = semi_join(roster, results, ["school_year", "school_code"]).groupBy("school_year").agg(
        F.approx_count_distinct("school_code", rsd).alias("matched"))
    out = (years.join(n_roster, "school_year", "left").join(n_matched, "school_year", "left")
           .na.fill(0, ["roster_schools", "matched"]))
    out = out.withColumn("matched", F.least(F.col("matched"), F.col("roster_schools")))
    rate = F.coalesce(safe_ratio("matched", "roster_schools", 100.0), F.lit(0.0))
    return out.select("school_year", "roster_schools", "matched", rate.alias("match_pct"),
                      (rate >= min_pct).alias("passed"))


def unmatched_roster_schools(stg_enrollment: DataFrame, assessments: DataFrame,
                             long: DataFrame, n: int = 5) -> DataFrame:
    """Per year, the ``n`` smallest roster keys with no school-level result,
    with how many served grades each has."""
    roster, results = _roster_and_result_keys(stg_enrollment, assessments)
    unmatched = anti_join(roster, results, ["school_year", "school_code"])
    sample = top_k_per_group(unmatched, ["school_year"], [F.col("school_code").asc()], n)
    counted = child_count(sample.select("school_year", "school_code"), long,
                          ["school_year", "school_code"], "grades_in_universe")
    return counted.select("school_year", "school_code", "grades_in_universe")


def universe_audit(long: DataFrame) -> DataFrame:
    """Total, positive and bad rows of the served-grade universe per year."""
    e = F.col("enrollment")
    agg = long.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("total_rows"), count_if(e > 0).alias("positive_rows"),
        count_if((e <= 0) | e.isNull()).alias("bad_rows"))
    return agg.withColumn("passed", F.col("bad_rows") == 0)


def tier_profile(mart: DataFrame) -> DataFrame:
    """Per tier, the range of observed and expected grades and of their ratio."""
    ratio = round_half_away(F.try_divide(F.col("grades_with_data").cast("double"),
                                         F.col("grades_in_universe").cast("double")), 2)
    return mart.groupBy("school_year", "suppression_flag").agg(
        F.min("grades_with_data").alias("min_with"), F.max("grades_with_data").alias("max_with"),
        F.min("grades_in_universe").alias("min_universe"), F.max("grades_in_universe").alias("max_universe"),
        F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio"))


def school_drilldown(cells: DataFrame, school_year: str | None, school_code: str | None,
                     subject: str = "ELA") -> DataFrame:
    """One school's cells for a subject and year, by grade: weight, rate and their product."""
    rows = cells.where((F.col("school_year") == F.lit(school_year))
                       & (F.col("school_code") == F.lit(school_code))
                       & (F.col("subject") == F.lit(subject)))
    return sorted_small(rows.select("grade", "enrollment", "pct_proficient",
                                    (F.col("pct_proficient") * F.col("enrollment")).alias("pct_x_enroll"),
                                    "is_suppressed"), "grade")


def recompute_rates(cells: DataFrame, mart: DataFrame) -> DataFrame:
    """Recompute every weighted rate from the cells and compare with the mart."""
    ok = ~F.col("is_suppressed")
    manual = cells.where(F.col("school_code").isNotNull()).groupBy(
        "school_year", "school_code", "subject").agg(
        F.try_divide(F.sum(F.when(ok, F.col("pct_proficient") * F.col("enrollment"))),
                     F.sum(F.when(ok, F.col("enrollment"))).cast("double")).alias("_manual"))
    joined = mart.where(F.col("school_code").isNotNull()).select(
        "school_year", "school_code", "subject", F.col("pct_proficient").alias("_mart")
    ).join(manual, on=["school_year", "school_code", "subject"], how="left")
    return joined.select(
        "school_year", "school_code", "subject",
        round_half_away("_manual", 4).alias("manual_calc"),
        round_half_away("_mart", 4).alias("mart_value"),
        round_half_away(F.col("_manual") - F.col("_mart"), 6).alias("difference"))


def cell_flag_counts(cells: DataFrame) -> DataFrame:
    """Expected, observed, explicit and structural cell rows per year and subject."""
    return cells.groupBy("school_year", "subject").agg(
        F.count(F.lit(1)).alias("n_cells"),
        count_if(~F.col("is_suppressed")).alias("n_observed"),
        count_if(F.col("is_explicitly_suppressed")).alias("n_explicit"),
        count_if(F.col("is_structurally_suppressed")).alias("n_structural"))


def explicit_suppression_cells(cells: DataFrame) -> DataFrame:
    """Expected cells whose result row exists but lacks a component."""
    return cells.where(F.col("is_explicitly_suppressed")).select(
        "school_year", "school_code", "subject", "grade", "enrollment", "school_name")


def structural_suppression_by_grade(cells: DataFrame) -> DataFrame:
    """Share of cells and students lost to suppression per year, subject and grade."""
    agg = cells.groupBy("school_year", "subject", "grade").agg(
        F.count(F.lit(1)).alias("n_cells"),
        count_if(F.col("is_structurally_suppressed")).alias("n_structural"),
        count_if(F.col("is_explicitly_suppressed")).alias("n_explicit"),
        F.coalesce(F.sum(F.when(F.col("is_suppressed"), F.col("enrollment"))),
                   F.lit(0).cast("long")).alias("students_suppressed"))
    return agg.withColumn("pct_suppressed", round_half_away(
        safe_ratio(F.col("n_structural") + F.col("n_explicit"), "n_cells", 100.0), 1))


def unexpected_observed_rows(relevant: DataFrame, long: DataFrame) -> DataFrame:
    """In-scope results that match no expected cell and so leave the mart."""
    served = long.where(F.col("school_code").isNotNull()).select(
        "school_year", "school_code", "grade").distinct()
    schools = served.select("school_year", "school_code").distinct().withColumn("_on_roster", F.lit(True))
    missing = anti_join(relevant, served, ["school_year", "school_code", "grade"])
    tagged = missing.join(schools, on=["school_year", "school_code"], how="left")
    return tagged.select(
        "school_year", "school_code", "subject", "grade", "pct_proficient",
        F.when(F.col("_on_roster").isNull(), F.lit("school_not_on_roster"))
        .otherwise(F.lit("grade_not_served")).alias("reason"))


def raw_label_audit(assessments: DataFrame) -> DataFrame:
    """Labels outside the published vocabulary, and whether cleaning would fix them."""
    def clean(c):
        return F.lower(F.trim(F.col(c)))

    def audit(col, allowed, cleaned_match, extra_ok=None):
        bad = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
        if extra_ok is not None:
            bad = bad & ~extra_ok
        return assessments.where(bad).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows")
        ).select(F.lit(col).alias("column_name"), "value", "n_rows",
                 cleaned_match(F.col("value")).alias("matches_if_cleaned"))

    def in_clean(values):
        lowered = [v.lower() for v in values]
        return lambda v: F.lower(F.trim(v)).isin(*lowered)

    def grade_clean(v):
        t = F.lower(F.trim(v))
        return t.isin(*[g.lower() for g in GRADE_LABELS]) | t.isin(*[str(i) for i in range(3, 9)])

    subgroup_ok = ~((clean("report_subgroup") == F.lit(ALL_STUDENTS.lower()))
                    & (F.col("report_subgroup") != F.lit(ALL_STUDENTS)))
    return (audit("education_agency_type", AGENCY_TYPES, in_clean(AGENCY_TYPES))
            .unionByName(audit("indicator_subtype", SUBJECT_LABELS, in_clean(SUBJECT_LABELS)))
            .unionByName(audit("grade_level", GRADE_LABELS, grade_clean))
            .unionByName(audit("report_subgroup", [ALL_STUDENTS], in_clean([ALL_STUDENTS]), subgroup_ok)))


def roster_fault_audit(enrollment: DataFrame) -> DataFrame:
    """Per year, roster rows whose faults break the key or the universe."""
    d = F.col("district_code")
    negative = None
    for c in ROSTER_GRADE_COLUMNS:
        term = F.when(F.col(c) < 0, F.lit(1)).otherwise(F.lit(0))
        negative = term if negative is None else negative + term
    faults = enrollment.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("school_code").isNull()).alias("null_site"),
        count_if(d.isNull()).alias("null_district"),
        count_if(d.isNotNull() & ((F.length(d) != 6) | (F.trim(d) != d))).alias("bad_district"),
        count_if(F.col("school_code") >= 1000).alias("long_site"),
        F.sum(negative).cast("long").alias("negative_counts"))
    # Extra copies: group identical rows (NULL equals NULL in grouping).
    copies = enrollment.groupBy(*enrollment.columns).agg(F.count(F.lit(1)).alias("_c")).groupBy(
        "school_year").agg(F.sum(F.col("_c") - 1).alias("repeated_rows"))
    return faults.join(copies, on="school_year", how="left").select(
        "school_year", "n_rows", "null_site", "null_district", "bad_district", "long_site",
        "negative_counts", F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"))


def roster_district_reconciliation(enrollment: DataFrame, district_enrollment: DataFrame) -> DataFrame:
    """Each district's published grade 3-12 total against its school rows."""
    def grade_total():
        out = None
        for c in ROSTER_GRADE_COLUMNS:
            term = F.coalesce(F.col(c), F.lit(0).cast("long"))
            out = term if out is None else out + term
        return out

    schools = enrollment.groupBy("school_year", "district_code").agg(
        F.sum(grade_total()).alias("school_total"))
    districts = district_enrollment.select("school_year", "district_code",
                                           grade_total().alias("district_total"))
    out = districts.join(schools, on=["school_year", "district_code"], how="left")
    out = out.withColumn("school_total", F.coalesce("school_total", F.lit(0).cast("long")))
    return out.select("school_year", "district_code", "district_total", "school_total",
                      (F.col("district_total") - F.col("school_total")).alias("difference"))


def roster_school_changes(stg_enrollment: DataFrame) -> DataFrame:
    """Schools that open or close between consecutive calendar roster years."""
    keys = stg_enrollment.where(F.col("school_code").isNotNull()).select(
        "school_year", "school_code").distinct()
    years = stg_enrollment.select("school_year").distinct()
    # Years Y whose predecessor Y-1 is also a roster year.
    pairs = years.select(next_school_year("school_year").alias("school_year")).join(
        years, on="school_year", how="inner")
    shifted = keys.select(next_school_year("school_year").alias("school_year"), "school_code",
                          F.lit(True).alias("_before"))
    both = keys.withColumn("_now", F.lit(True)).join(shifted, on=["school_year", "school_code"],
                                                     how="full_outer")
    scoped = semi_join(both, pairs, ["school_year"])
    return scoped.where(F.col("_now").isNull() | F.col("_before").isNull()).select(
        "school_year", "school_code",
        F.when(F.col("_before").isNull(), F.lit("opened")).otherwise(F.lit("closed")).alias("change"))


def suppression_trend(cells: DataFrame) -> DataFrame:
    """Per year and subject, the share of expected cells and of expected
    students that are suppressed -- whether withholding grows over time."""
    sup = F.col("is_suppressed")
    agg = cells.groupBy("school_year", "subject").agg(
        F.count(F.lit(1)).alias("n_cells"), count_if(sup).alias("n_suppressed"),
        F.sum("enrollment").alias("students"),
        F.coalesce(F.sum(F.when(sup, F.col("enrollment"))), F.lit(0).cast("long")).alias("students_suppressed"))
    return agg.select(
        "school_year", "subject", "n_cells", "n_suppressed", "students", "students_suppressed",
        round_half_away(safe_ratio("n_suppressed", "n_cells", 100.0), 1).alias("pct_cells_suppressed"),
        round_half_away(safe_ratio("students_suppressed", "students", 100.0), 1).alias("pct_students_suppressed"))
