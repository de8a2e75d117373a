"""Questions that missing and corrected results raise: which withheld results can be
worked out from published ones, why a result is missing, and what a later release changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmart.functions.columns import any_null, map_values, sum_components
from gapmart.operators.reshape import explode_constants, filter_scope, unpivot_positive
from gapmart.plans.extensions import subgroup_enrollment_long
from gapmart.plans.models import coverage_mart, enrollment_long, expected_cells, school_key, stage_enrollment
from gapmart.plans.releases import ALL_COLUMNS
from gapmart.plans.schema import ALL_STUDENTS, GRADES, MART_SUBJECTS, SCHOOL, SUBJECT_MAP
from gapmart.sources.tables import stage

#: Pairs of subgroups that together are all students of a school.
OPPOSITES = {
    "Female": "Male",
    "Economically Disadvantaged": "Not Economically Disadvantaged",
    "English Learner": "Not English Learner",
    "Students with Disabilities": "Students without Disabilities",
}
#: Results of fewer students are usually withheld.
SMALL_CELL = 10
_CELL = ["school_year", "school_code", "subject", "grade"]


def _in_scope(assessments: DataFrame, agency_type: str) -> DataFrame:
    return filter_scope(assessments, equals={"education_agency_type": agency_type},
                        within={"indicator_subtype": list(SUBJECT_MAP), "grade_level": list(GRADES)})


def _cell_columns() -> list[Column]:
    return [F.col("school_year"), F.col("full_code").alias("school_code"),
            map_values("indicator_subtype", SUBJECT_MAP).alias("subject"), F.col("grade_level").alias("grade")]


def disclosure_risk_audit(assessments: DataFrame, enrollment: DataFrame, subgroup_enrollment: DataFrame) -> DataFrame:
    """Withheld results of fewer than ten students that subtraction reveals.

    A school's result follows from its district's when it is the only one that the
    district withholds in that grade; a subgroup's follows from those of all students
    and of the opposite subgroup.
    """
    opposite = OPPOSITES | {b: a for a, b in OPPOSITES.items()}
    published = F.col("advanced").isNotNull() & F.col("proficient").isNotNull()
    # At most nine labels a cell.
    schools = _in_scope(assessments, SCHOOL).where(published & F.col("report_subgroup").isin(ALL_STUDENTS, *opposite)).groupBy(
        *_cell_columns()).agg(F.collect_set("report_subgroup").alias("_published"))
    counts = enrollment_long(stage_enrollment(enrollment)).withColumn("subgroup", F.lit(ALL_STUDENTS)).unionByName(
        subgroup_enrollment_long(subgroup_enrollment).where(F.col("subgroup").isin(*opposite)))
    students = counts.where(F.col("school_code").isNotNull()).groupBy("school_year", "school_code", "grade", "subgroup").agg(
        F.max("enrollment").alias("students")).select("*", explode_constants("subject", MART_SUBJECTS))
    known = students.join(schools, _CELL, "left").withColumn("_published", F.coalesce("_published", F.array().cast("array<string>")))
    withheld = stage(known.where(~F.array_contains("_published", F.col("subgroup"))), "withheld")

    small, out = F.col("students") < SMALL_CELL, [*_CELL, "subgroup", "students"]
    of_subgroups = withheld.where(small & F.array_contains("_published", F.lit(ALL_STUDENTS)) & F.array_contains(
        "_published", map_values("subgroup", opposite)))
    area = ["school_year", "district", "subject", "grade"]
    alone = withheld.where(F.col("subgroup") == ALL_STUDENTS).groupBy(
        "school_year", F.substring("school_code", 1, 6).alias("district"), "subject", "grade").agg(
        F.count(F.lit(1)).alias("_n"), F.max("school_code").alias("school_code"), F.max("students").alias("students")).where("_n = 1")
    districts = _in_scope(assessments, "District").where(published & (F.col("report_subgroup") == ALL_STUDENTS)
                                                         & (F.substring("full_code", 7, 10) == "000")).select(
        *_cell_columns()).withColumn("district", F.substring("school_code", 1, 6)).select(*area)
    of_schools = alone.where(small).join(districts, area, "left_semi").withColumn("subgroup", F.lit(ALL_STUDENTS))
    return of_schools.select(*out).unionByName(of_subgroups.select(*out))


def missing_result_causes(assessments: DataFrame, enrollment: DataFrame, repairs: DataFrame) -> DataFrame:
    """Why each expected result is missing, the first cause that holds.

    ``repairs`` are the roster rows with a broken key (``repair_roster_keys``).  A result
    fits a cell when its labels do, whatever their case, outer blanks and leading zero.
    """
    def folded(name: str) -> Column:
        return F.lower(F.trim(name))

    grade = F.when(F.trim("grade_level").rlike("^[0-9]$"), F.lpad(F.trim("grade_level"), 2, "0")).otherwise(F.trim("grade_level"))
    exact = ((F.col("education_agency_type") == SCHOOL) & (F.col("report_subgroup") == ALL_STUDENTS)
             & F.col("indicator_subtype").isin(*SUBJECT_MAP) & F.col("grade_level").isin(*GRADES))
    fits = stage(assessments.where((folded("education_agency_type") == SCHOOL.lower()) & (folded("report_subgroup") == ALL_STUDENTS.lower())).select(
        "school_year", F.col("full_code").alias("school_code"),
        map_values(folded("indicator_subtype"), {k.lower(): v for k, v in SUBJECT_MAP.items()}).alias("subject"),
        grade.alias("grade"), exact.alias("_exact")).where(F.col("subject").isNotNull() & F.col("grade").isin(*GRADES)).groupBy(
        *_CELL).agg(F.max("_exact").alias("_exact")), "fitting-results")

    # At most one entry for each subject and grade.
    row = ["school_year", "district_name", "school_name"]
    under_usual = repairs.select(*row, "school_key", F.col("usual_key").alias("school_code")).distinct().join(
        fits, ["school_year", "school_code"]).groupBy(*row, "school_key").agg(
        F.collect_set(F.concat("subject", "grade")).alias("_under_usual")).alias("u")
    roster = enrollment.where(F.col("school_code").isNotNull()).withColumn("_key", school_key()).alias("r")
    same = [F.col(f"r.{c}") == F.col(f"u.{c}") for c in row] + [F.col("r._key").eqNullSafe(F.col("u.school_key"))]
    rows = roster.join(under_usual, same, "left").select(
        *[f"r.{c}" for c in row], F.col("_key").alias("school_code"), "_under_usual", *[F.col(f"gr_{g}").cast("long").alias(f"gr_{g}") for g in GRADES])
    cells = unpivot_positive(rows, [*row, "school_code", "_under_usual"], {f"gr_{g}": g for g in GRADES}, "grade", "enrollment").select(
        "*", explode_constants("subject", MART_SUBJECTS))
    tested = assessments.select("school_year").distinct().withColumn("_tested", F.lit(True))
    missing = cells.join(fits, _CELL, "left").where(~F.coalesce("_exact", F.lit(False))).join(tested, "school_year", "left")
    cause = (F.when(F.col("_tested").isNull(), "not tested")
             .when(F.col("_exact").isNotNull(), "label fault")
             .when(F.array_contains("_under_usual", F.concat("subject", "grade")), "roster key fault")
             .when(F.col("enrollment") < SMALL_CELL, "small cell").otherwise("unexplained"))
    return missing.select(*row, "school_code", "subject", "grade", "enrollment", cause.alias("cause"))


def release_impact_report(assessments: DataFrame, enrollment: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Schools whose rate or coverage tier a later release of a school year changed.

    A school's mart row can only change with a release that holds results of that school,
    so it is worked out for these releases and the year's first, not for all.
    A result counts from its release until the next one of the same cell.
    """
    school = ["school_year", "school_code"]
    rows = _in_scope(assessments, SCHOOL).where((F.col("report_subgroup") == ALL_STUDENTS) & F.col("published_at").isNotNull()).select(
        *ALL_COLUMNS).distinct()
    later = Window.partitionBy("school_year", "full_code", "indicator_subtype", "grade_level").orderBy(
        F.unix_micros("published_at")).rangeBetween(1, Window.unboundedFollowing)
    parts = ["advanced", "proficient"]
    results = stage(rows.select(
        *_cell_columns(), "school_name", "district_name", sum_components(parts).alias("pct_proficient"),
        any_null(parts).alias("is_explicitly_suppressed"), F.col("published_at").alias("_from"),
        F.min("published_at").over(later).alias("_until")), "result-versions")

    first = assessments.groupBy("school_year").agg(F.min("published_at").alias("_first"))
    touched = results.select(*school, F.col("_from").alias("published_at")).distinct().join(first, "school_year")
    points = stage(touched.select(*school, F.explode(F.array("published_at", "_first")).alias("published_at")).distinct(), "releases-of-schools")

    keys = ["school_year", "published_at", "school_code", "subject"]
    expected = expected_cells(enrollment_long(stage_enrollment(enrollment))).join(points, school)
    observed = results.join(points, school).where(
        (F.col("published_at") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("published_at") < F.col("_until")))).drop("_from", "_until")
    before = Window.partitionBy("school_year", "school_code", "subject").orderBy("published_at")
    marts = coverage_mart(expected, observed, keys).select(
        *keys, F.lag("pct_proficient").over(before).alias("pct_before"), F.col("pct_proficient").alias("pct_after"),
        F.lag("suppression_flag").over(before).alias("flag_before"), F.col("suppression_flag").alias("flag_after"))
    moved = F.coalesce(F.abs(F.col("pct_after") - F.col("pct_before")) > tolerance,
                       F.col("pct_after").isNull() != F.col("pct_before").isNull())
    return marts.where(F.col("flag_before").isNotNull() & (moved | (F.col("flag_before") != F.col("flag_after"))))
