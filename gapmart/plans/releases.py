"""Release-level views of the results feed: copies, amendments, the current
version of every cell, arrival counts and subgroup publication.

A *result cell* is (school_year, full_code, education_agency_type,
indicator_subtype, grade_level, report_subgroup), compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.functions.columns import count_if, round_half_away, safe_ratio
from gapmart.operators.repeats import mark_shared_keys
from gapmart.plans.schema import ALL_STUDENTS, ASSESSMENTS, GRADES, SCHOOL, SUBJECT_MAP

RESULT_CELL = ("school_year", "full_code", "education_agency_type", "indicator_subtype",
               "grade_level", "report_subgroup")
ALL_COLUMNS = tuple(f.name for f in ASSESSMENTS.fields)


def duplicate_result_rows(assessments: DataFrame) -> DataFrame:
    """Full rows published more than once in identical form (NULL equals NULL).

    Only rows that may have a copy are brought together.
    """
    repeated = mark_shared_keys(assessments.select(*ALL_COLUMNS), ALL_COLUMNS).where("_shared")
    copies = repeated.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return copies.where(F.col("n_copies") > 1).select(
        "school_year", "full_code", "education_agency_type", "indicator_subtype", "grade_level",
        "report_subgroup", "published_at", "n_copies")


def amended_result_cells(assessments: DataFrame) -> DataFrame:
    """Cells published with more than one set of values across releases.

    Only cells with several rows can have several versions.  Their rows of one
    version collapse before the shuffle, then the versions of each cell are counted.
    """
    values = ("advanced", "proficient", "indicator_value")
    repeated = mark_shared_keys(assessments.select(*RESULT_CELL, *values, "published_at"), RESULT_CELL).where("_shared")
    per_version = repeated.groupBy(*RESULT_CELL, *values).agg(
        F.count(F.lit(1)).alias("_n"), F.min("published_at").alias("_first"),
        F.max("published_at").alias("_last"))
    per_cell = per_version.groupBy(*RESULT_CELL).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_published"), F.max("_last").alias("last_published"))
    return per_cell.where(F.col("n_versions") >= 2)


def latest_published_results(assessments: DataFrame) -> DataFrame:
    """For every result cell, the distinct rows published at its latest time.

    The only row of a cell is its latest, so it stays where it is.  Among the
    others, identical copies collapse first (a partial aggregate over all columns),
    the latest time per cell is a partial ``max``, and the distinct rows are
    semi-joined to it on cell and time.  No cell is gathered into one task
    before it is reduced, and adaptive execution splits a skewed join key.
    The cell columns are always filled in the feed, so plain equality joins.
    The operation is idempotent and associative: merging releases one at a
    time in any order gives the same table as one pass over all of them.
    """
    marked = mark_shared_keys(assessments.select(*ALL_COLUMNS), RESULT_CELL)
    alone = marked.where(~F.col("_shared")).select(*ALL_COLUMNS)
    distinct_rows = marked.where("_shared").select(*ALL_COLUMNS).distinct()
    latest = distinct_rows.groupBy(*RESULT_CELL).agg(F.max("published_at").alias("published_at"))
    # One row per cell: as large as the rows, so never a broadcast candidate.
    current = distinct_rows.join(latest.hint("shuffle_merge"), on=[*RESULT_CELL, "published_at"],
                                 how="left_semi")
    return alone.unionByName(current.select(*ALL_COLUMNS))


def release_arrival_counts(assessments: DataFrame) -> DataFrame:
    """Rows per release file and year, how many are in the mart's scope, and
    the earliest publication time.  All aggregates merge across batches."""
    in_scope = ((F.col("education_agency_type") == F.lit(SCHOOL))
                & F.col("indicator_subtype").isin(*SUBJECT_MAP)
                & F.col("grade_level").isin(*GRADES)
                & (F.col("report_subgroup") == F.lit(ALL_STUDENTS)))
    return assessments.groupBy("source_file", "school_year").agg(
        F.count(F.lit(1)).alias("n_rows"), count_if(in_scope).alias("n_in_scope"),
        F.min("published_at").alias("first_published"))


def subgroup_publication_rate(assessments: DataFrame) -> DataFrame:
    """How often a subgroup result is published where the all-students one is.

    Works on distinct (cell, subgroup) pairs, so repeated rows count once,
    and joins subgroup rows to base cells on the cell key; the hot
    'All' subgroup is only ever on the small side of that join.
    """
    scoped = assessments.where(
        (F.col("education_agency_type") == F.lit(SCHOOL))
        & F.col("indicator_subtype").isin(*SUBJECT_MAP)
        & F.col("grade_level").isin(*GRADES)
    ).select("school_year", "full_code",
             F.when(F.col("indicator_subtype") == "ELA", F.lit("ELA")).otherwise(F.lit("Math")).alias("subject"),
             "grade_level", "report_subgroup").distinct()
    cell = ["school_year", "full_code", "subject", "grade_level"]
    base = scoped.where(F.col("report_subgroup") == F.lit(ALL_STUDENTS)).select(*cell)
    n_base = base.groupBy("school_year", "subject").agg(F.count(F.lit(1)).alias("n_all_cells"))
    others = scoped.where(F.col("report_subgroup") != F.lit(ALL_STUDENTS))
    with_base = others.join(base, on=cell, how="left_semi")
    per_sub = with_base.groupBy("school_year", "subject", F.col("report_subgroup").alias("subgroup")).agg(
        F.count(F.lit(1)).alias("n_with_subgroup"))
    out = per_sub.join(n_base, on=["school_year", "subject"], how="inner")
    return out.select("school_year", "subject", "subgroup", "n_all_cells", "n_with_subgroup",
                      round_half_away(safe_ratio("n_with_subgroup", "n_all_cells", 100.0), 1)
                      .alias("pct_published"))
