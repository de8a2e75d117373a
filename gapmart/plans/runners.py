"""Every query of the package as a function of (spark, data_dir).

``data_dir`` is a folder holding ``assessments.parquet``,
``enrollment.parquet``, ``district_enrollment.parquet`` and
``subgroup_enrollment.parquet``.  Each function
reads those tables, builds the layers it needs and returns the result
DataFrame (lazy, except for jobs that store tables).  Jobs that store tables
write below the session's shared work folder, in a folder of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmart.plans import audit, comparisons, curation, extensions, investigations, jobs, publication, quality, releases, reports
from gapmart.plans.models import build_layers
from gapmart.plans.models import enrollment_long as _enrollment_long
from gapmart.plans.models import relevant_assessments as _relevant
from gapmart.plans.models import school_key
from gapmart.plans.models import stage_assessments as _stage_a
from gapmart.plans.models import stage_enrollment as _stage_e
from gapmart.session import work_dir
from gapmart.sources.tables import TableStore, stage

TABLES = ("assessments", "enrollment", "district_enrollment", "subgroup_enrollment")


class _Tables(dict):
    """The input tables of a folder, each read (file listing and footers)
    only when a query first asks for it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark, self._base = spark, data_dir.rstrip("/")

    def __missing__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        self[name] = self._spark.read.parquet(f"{self._base}/{name}.parquet")
        return self[name]


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _Tables(spark, data_dir)


def layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = load_tables(spark, data_dir)
    return build_layers(t["assessments"], t["enrollment"])


def _mart(spark, data_dir):
    return layers(spark, data_dir)["school_subject_proficiency"]


def _with_staged_mart(spark, data_dir):
    """Layers whose cells and mart are written once to the work folder, for jobs
    that read them many times (check and report bundles)."""
    lay = layers(spark, data_dir)
    lay["int_school_subject_grade"] = stage(lay["int_school_subject_grade"], "cells")
    lay["school_subject_proficiency"] = stage(lay["school_subject_proficiency"], "mart")
    return lay


# Layers -----------------------------------------------------------------------

def stage_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_a(load_tables(spark, data_dir)["assessments"])


def stage_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_e(load_tables(spark, data_dir)["enrollment"])


def enrollment_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrollment_long(_stage_e(load_tables(spark, data_dir)["enrollment"]))


def relevant_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relevant(_stage_a(load_tables(spark, data_dir)["assessments"]))


def school_subject_grade_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir)["int_school_subject_grade"]


def school_subject_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir)


def roster_school_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.roster_school_keys(load_tables(spark, data_dir)["enrollment"])


def cell_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cell_flag_counts(layers(spark, data_dir)["int_school_subject_grade"])


# Reports ----------------------------------------------------------------------

def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_distribution(_mart(spark, data_dir))


def tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_totals(_mart(spark, data_dir))


def enrollment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrollment_coverage(_mart(spark, data_dir))


def state_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_rate(_mart(spark, data_dir))


def suppression_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suppression_bias(_mart(spark, data_dir))


def rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_distribution(_mart(spark, data_dir))


def rate_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_distribution_approx(_mart(spark, data_dir))


def suppression_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.suppression_by_size(_mart(spark, data_dir))


def tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_comparison(_mart(spark, data_dir))


def example_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.example_schools(_mart(spark, data_dir))


def state_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_rate_trend(_mart(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_transitions(_mart(spark, data_dir))


def school_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.school_rate_changes(_mart(spark, data_dir))


def district_proficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_proficiency_rollup(_mart(spark, data_dir))


def district_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_tier_distribution(_mart(spark, data_dir))


def suppression_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.suppression_trend(layers(spark, data_dir)["int_school_subject_grade"])


def suppression_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.suppression_analysis_report(_with_staged_mart(spark, data_dir)["school_subject_proficiency"])


# Checks -----------------------------------------------------------------------

def run_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _with_staged_mart(spark, data_dir)
    return quality.run_declared_tests(lay["stg_enrollment"], lay["int_school_subject_grade"],
                                      lay["school_subject_proficiency"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return quality.check_not_null_columns(lay["stg_enrollment"], lay["school_subject_proficiency"])


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return quality.check_unique_grain(lay["stg_enrollment"], lay["int_school_subject_grade"],
                                      lay["school_subject_proficiency"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_mart_accepted_values(_mart(spark, data_dir))


def check_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rate_range(_mart(spark, data_dir))


def check_rate_null_iff_no_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_rate_null_iff_no_data(_mart(spark, data_dir))


def check_tier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_tier_rules(_mart(spark, data_dir))


def check_tier_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_tier_shape(_mart(spark, data_dir))


School = tuple[str | None, str | None]


def _school_layers(spark: SparkSession, data_dir: str, school: School) -> tuple[School, dict[str, DataFrame]]:
    """A school (year and key) and its layers, from its own rows of the tables only.

    Without a school, it is the first one that is Complete in both subjects.
    """
    if None in school:
        school = jobs.first_complete_school(_mart(spark, data_dir)).first() or (None, None)
    t, (year, code) = load_tables(spark, data_dir), school
    of_year = F.col("school_year") == F.lit(year)
    return school, build_layers(t["assessments"].where(of_year & (F.col("full_code") == F.lit(code))),
                                t["enrollment"].where(of_year & (school_key() == F.lit(code))))


def spot_check_school(spark: SparkSession, data_dir: str, school_year: str | None = None,
                      school_code: str | None = None) -> DataFrame:
    """Spot-checks one school, by default the first that is Complete in both subjects."""
    school, lay = _school_layers(spark, data_dir, (school_year, school_code))
    return quality.spot_check_school(lay["school_subject_proficiency"], *school)


def verify_smoke_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoke checks; with an input table missing, the layers made from it count as missing."""
    found = _found_layers(spark, data_dir)
    if len(found) == len(audit.LAYER_ORDER):
        found = _with_staged_mart(spark, data_dir)
    return jobs.verify_smoke_checks(found)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quality_report(_with_staged_mart(spark, data_dir))


# Audits -----------------------------------------------------------------------

def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every layer; a layer whose input table is missing is not present."""
    return audit.layer_counts(_found_layers(spark, data_dir))


def _found_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The layers whose input tables exist."""
    inputs = TableStore(spark, data_dir)
    found = {t for t in ("assessments", "enrollment") if inputs.exists(f"{t}.parquet")}
    lay = layers(spark, data_dir) if len(found) == 2 else build_layers(
        *[load_tables(spark, data_dir)[t] if t in found else None for t in ("assessments", "enrollment")])
    return {name: lay[name] for name in audit.LAYER_ORDER if audit.LAYER_INPUTS[name] <= found}


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.reconcile_layer_counts(lay["raw_assessments"], lay["stg_assessments"],
                                        lay["raw_enrollment"], lay["stg_enrollment"],
                                        lay["int_enrollment_long"], lay["int_school_subject_grade"])


def key_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.key_length_profile(lay["stg_enrollment"], lay["raw_assessments"])


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.join_match_rate(lay["stg_enrollment"], lay["raw_assessments"])


def join_match_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.join_match_rate_approx(lay["stg_enrollment"], lay["raw_assessments"])


def unmatched_roster_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.unmatched_roster_schools(lay["stg_enrollment"], lay["raw_assessments"],
                                          lay["int_enrollment_long"])


def universe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.universe_audit(layers(spark, data_dir)["int_enrollment_long"])


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.tier_profile(_mart(spark, data_dir))


def school_drilldown(spark: SparkSession, data_dir: str, school_year: str | None = None,
                     school_code: str | None = None, subject: str = "ELA") -> DataFrame:
    """Drills into the cells of one school, by default the first that is Complete in both subjects."""
    school, lay = _school_layers(spark, data_dir, (school_year, school_code))
    return audit.school_drilldown(lay["int_school_subject_grade"], *school, subject)


def recompute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.recompute_rates(lay["int_school_subject_grade"], lay["school_subject_proficiency"])


def layer_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.layer_audit_report(_with_staged_mart(spark, data_dir))


def explicit_suppression_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.explicit_suppression_cells(layers(spark, data_dir)["int_school_subject_grade"])


def structural_suppression_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.structural_suppression_by_grade(layers(spark, data_dir)["int_school_subject_grade"])


def unexpected_observed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return audit.unexpected_observed_rows(lay["int_relevant_assessments"], lay["int_enrollment_long"])


def raw_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.raw_label_audit(load_tables(spark, data_dir)["assessments"])


def roster_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.roster_fault_audit(load_tables(spark, data_dir)["enrollment"])


def roster_district_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return audit.roster_district_reconciliation(t["enrollment"], t["district_enrollment"])


def roster_school_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.roster_school_changes(_stage_e(load_tables(spark, data_dir)["enrollment"]))


# Releases and extensions -----------------------------------------------------

def duplicate_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.duplicate_result_rows(load_tables(spark, data_dir)["assessments"])


def amended_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.amended_result_cells(load_tables(spark, data_dir)["assessments"])


def subgroup_publication_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases.subgroup_publication_rate(load_tables(spark, data_dir)["assessments"])


def subgroup_proficiency_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return extensions.subgroup_proficiency_mart(t["subgroup_enrollment"], _stage_a(t["assessments"]))


def impute_suppressed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return extensions.impute_suppressed_rates(layers(spark, data_dir)["int_school_subject_grade"])


def imputed_state_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = extensions.impute_suppressed_rates(layers(spark, data_dir)["int_school_subject_grade"])
    return extensions.imputed_state_rate(imputed)


# Comparisons and repairs ------------------------------------------------------

def subgroup_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.subgroup_gap_report(subgroup_proficiency_mart(spark, data_dir), _mart(spark, data_dir))


def reconcile_published_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return comparisons.reconcile_published_rates(lay["raw_assessments"], lay["int_school_subject_grade"])


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.peer_comparison(_mart(spark, data_dir))


def repair_roster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return curation.repair_roster_keys(t["enrollment"], t["assessments"])


def cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.cohort_growth(curation.curated_results(load_tables(spark, data_dir)["assessments"]))


def expected_school_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.expected_school_rates(_mart(spark, data_dir), load_tables(spark, data_dir)["subgroup_enrollment"])


# Investigations ---------------------------------------------------------------

def disclosure_risk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return investigations.disclosure_risk_audit(t["assessments"], t["enrollment"], t["subgroup_enrollment"])


def missing_result_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return investigations.missing_result_causes(t["assessments"], t["enrollment"], repair_roster_keys(spark, data_dir))


def release_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return investigations.release_impact_report(t["assessments"], t["enrollment"])


# Jobs that store tables ------------------------------------------------------

def _store(spark: SparkSession, label: str, data_dir: str) -> TableStore:
    """The store that a job keeps for one input folder, the same in every run."""
    return TableStore(spark, f"{work_dir(spark)}/{label}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}")


def build_proficiency_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the mart, replacing any earlier one; the view
    ``declared_test_results`` has the failures of each declared test."""
    t = load_tables(spark, data_dir)
    return jobs.build_proficiency_mart(_store(spark, "mart", data_dir), t["assessments"], t["enrollment"])[0]


def rebuild_school_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the mart, then rebuilds its latest roster year in place."""
    t = load_tables(spark, data_dir)
    store = _store(spark, "rebuilt-mart", data_dir)
    jobs.build_proficiency_mart(store, t["assessments"], t["enrollment"])
    year = t["enrollment"].agg(F.max("school_year")).first()[0]
    return jobs.rebuild_school_year(store, t["assessments"], t["enrollment"], year)


def latest_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the release files of the results table into the store of current results."""
    return jobs.merge_release(_store(spark, "current-results", data_dir), load_tables(spark, data_dir)["assessments"])


def curate_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the clean results and the quarantined rows of the results table."""
    return curation.curate_result_feed(_store(spark, "curated", data_dir), load_tables(spark, data_dir)["assessments"])


def publish_clean_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs the inputs, builds the mart and publishes it if its tests pass; a missing table
    is a failed check.  Returns the published mart, or fails where none ever was."""
    tables, inputs = load_tables(spark, data_dir), TableStore(spark, data_dir)
    found = {name: tables[name] if inputs.exists(f"{name}.parquet") else None for name in ("assessments", "enrollment")}
    store = _store(spark, "clean-mart", data_dir)
    publication.publish_clean_mart(store, **found)
    return publication.published_mart(store)
