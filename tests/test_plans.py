"""The physical plans have the shape the design relies on at scale."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from gapmart.plans import audit, reports, runners
from gapmart.plans.extensions import subgroup_proficiency_mart
from gapmart.plans.models import build_layers, stage_assessments
from gapmart.plans.schema import GRADES


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def operators(text: str, name: str) -> int:
    """How many operators of a kind the formatted plan lists in its details."""
    return sum(1 for line in text.splitlines() if line.startswith("(") and f") {name}" in line)


def test_mart_is_one_exchange_with_pushed_scope(spark, data_root):
    mart = runners.school_subject_proficiency(spark, f"{data_root}/sf0.001")
    text = plan_text(mart)
    assert operators(text, "Exchange") == 1
    assert "Join" not in text
    assert "EqualTo(education_agency_type,School)" in text
    assert "EqualTo(report_subgroup,All)" in text
    assert "In(grade_level, [03,04,05,06,07,08])" in text
    # Only the read columns are scanned.
    assert "ReadSchema: struct<full_code:string,school_name:string,district_name:string," in text
    assert "indicator_value" not in text.split("ReadSchema: struct<full_code")[1].split(">")[0]
    assert "Generate" in text and "Expand" in text


def test_subgroup_rows_are_dealt_out_before_they_are_summed(spark):
    """Summed first, a scan task would hold the sums of every subgroup of every school in its file."""
    from tests import fixtures
    a, _ = fixtures.tables(spark)
    grades = ", ".join(f"gr_{g} long" for g in GRADES)
    roster = spark.createDataFrame([("2023-24", "01A001", 5.0, "Migrant", *[1] * len(GRADES))],
                                   f"school_year string, district_code string, school_code double, report_subgroup string, {grades}")
    text = plan_text(subgroup_proficiency_mart(roster, stage_assessments(a)))
    assert operators(text, "Exchange") == 1
    assert "REPARTITION_BY_COL" in text and "ENSURE_REQUIREMENTS" not in text


def test_no_python_udfs_in_the_pipeline(spark, data_root):
    lay = runners.layers(spark, f"{data_root}/sf0.001")
    for name in ("int_school_subject_grade", "school_subject_proficiency"):
        text = plan_text(lay[name])
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    text = plan_text(reports.tier_transitions(lay["school_subject_proficiency"]))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_limits_before_the_shuffle(spark, data_root):
    lay = runners.layers(spark, f"{data_root}/sf0.001")
    df = audit.unmatched_roster_schools(lay["stg_enrollment"], lay["raw_assessments"], lay["int_enrollment_long"])
    text = plan_text(df)
    limits = [line for line in text.splitlines() if "WindowGroupLimit" in line and line.startswith("(")]
    assert len(limits) == 2
    partial_at = text.index("Arguments: [school_year")
    assert "Partial" in text[partial_at:] and "Final" in text[partial_at:]


def test_windows_run_on_aggregated_rows(spark, data_root):
    mart = runners.school_subject_proficiency(spark, f"{data_root}/sf0.001")
    text = plan_text(reports.tier_distribution(mart))
    window_at = text.index("Window")
    # The window's input is the per-tier aggregate, not the mart rows.
    assert "HashAggregate" in text[window_at:]


def test_subject_expansion_is_not_a_join(spark):
    from tests import fixtures
    a, e = fixtures.tables(spark)
    text = plan_text(build_layers(a, e)["int_school_subject_grade"])
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_a_chosen_school_is_filtered_in_the_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cells = runners.school_subject_grade_cells(spark, folder).where("subject = 'Math' and school_code is not null")
    year, code = cells.orderBy("school_code", "school_year").select("school_year", "school_code").first()
    found = runners.school_drilldown(spark, folder, year, code, "Math")
    assert f"EqualTo(full_code,{code})" in plan_text(found)
    assert f"EqualTo(full_code,{code})" in plan_text(runners.spot_check_school(spark, folder, year, code))
    expected = cells.where(F.col("school_code") == code).where(F.col("school_year") == year)
    columns = ["grade", "enrollment", "pct_proficient", "is_suppressed"]
    assert [tuple(r) for r in found.select(columns).collect()] == [tuple(r) for r in expected.select(columns).orderBy("grade").collect()]
