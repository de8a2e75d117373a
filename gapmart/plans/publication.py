"""The production run: repair both inputs, build the coverage mart and publish it only
if its declared tests pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.functions.columns import any_null, key_length, map_values, sum_components
from gapmart.plans import quality
from gapmart.plans.curation import curated_results, repair_roster_keys
from gapmart.plans.jobs import MART_TABLE
from gapmart.plans.models import enrollment_long, school_key, school_subject_grade_cells, school_subject_proficiency
from gapmart.plans.schema import ALL_STUDENTS, GRADES, KEY_WIDTH, MART_COLUMNS, SCHOOL, SUBJECT_MAP
from gapmart.sources.tables import TableStore, stage, with_column_order

REJECTED_TABLE = "rejected_roster_rows"
CHECKS_TABLE = "publication_checks"


def repaired_roster(enrollment: DataFrame, assessments: DataFrame) -> DataFrame:
    """The roster rows as stored, with ``repaired_key``: the school's usual key where the
    row's own is broken."""
    row = ["school_year", "district_name", "school_name"]
    repairs = repair_roster_keys(enrollment, assessments).select(*row, "school_key", "usual_key").distinct().alias("u")
    rows = enrollment.withColumn("_key", school_key()).alias("r")
    same = [F.col(f"r.{c}") == F.col(f"u.{c}") for c in row] + [F.col("r._key").eqNullSafe(F.col("u.school_key"))]
    return rows.join(repairs, same, "left").select(
        *[F.col(f"r.{c}") for c in enrollment.columns], F.coalesce("usual_key", "_key").alias("repaired_key"))


def clean_roster(repaired: DataFrame) -> DataFrame:
    """One staged roster row for each school year and valid key, with the highest count of each grade."""
    return repaired.where(key_length("repaired_key") == KEY_WIDTH).groupBy("school_year", F.col("repaired_key").alias("school_code")).agg(
        *[F.max(f"gr_{g}").cast("long").alias(f"grade_{g}") for g in GRADES])


def clean_observed(curated: DataFrame) -> DataFrame:
    """Curated school results of all students in the mart's scope, with rate and suppression flag."""
    parts = ["advanced", "proficient"]
    return curated.where((F.lower("education_agency_type") == SCHOOL.lower()) & (F.lower("report_subgroup") == ALL_STUDENTS.lower())
                         & F.lower("indicator_subtype").isin(*[s.lower() for s in SUBJECT_MAP]) & F.col("grade_level").isin(*GRADES)).select(
        "school_year", F.col("full_code").alias("school_code"), "school_name", "district_name",
        map_values(F.lower("indicator_subtype"), {k.lower(): v for k, v in SUBJECT_MAP.items()}).alias("subject"),
        F.col("grade_level").alias("grade"), sum_components(parts).alias("pct_proficient"), any_null(parts).alias("is_explicitly_suppressed"))


def publish_clean_mart(store: TableStore, assessments: DataFrame | None, enrollment: DataFrame | None) -> DataFrame:
    """Build the mart from repaired inputs and publish it if every check passes.

    Returns the checks (``check_name``, ``failures``, ``passed``), which are stored too: the presence
    of both inputs, then the eleven declared tests.  When an input is missing
    (None) or a test fails, the published mart stays as it was, and readers find a whole
    one throughout.  Roster rows without a valid key go to a table of their own.
    """
    inputs = {"assessments": assessments, "enrollment": enrollment}
    checks = [(f"{name} present", int(df is None), df is not None) for name, df in inputs.items()]
    if assessments is not None and enrollment is not None:
        roster = stage(repaired_roster(enrollment, assessments), "repaired-roster")
        valid = F.coalesce(key_length("repaired_key") == KEY_WIDTH, F.lit(False))
        store.replace_table(roster.where(~valid), REJECTED_TABLE)
        staged = stage(clean_roster(roster), "clean-roster")
        observed = stage(clean_observed(curated_results(assessments)), "clean-results")
        long = enrollment_long(staged)

        def all_pass(mart: DataFrame) -> bool:
            found = quality.run_declared_tests(staged, school_subject_grade_cells(long, observed), mart).collect()  # eleven rows
            checks.extend(tuple(r) for r in found)
            return all(r["passed"] for r in found)

        store.replace_table(school_subject_proficiency(long, observed), MART_TABLE, ["school_year"], accept=all_pass)
    return store.replace_table(store.spark.createDataFrame(checks, "check_name string, failures long, passed boolean"), CHECKS_TABLE)


def published_mart(store: TableStore) -> DataFrame:
    """The mart as last published."""
    return with_column_order(store.read(MART_TABLE), MART_COLUMNS)
