"""Rows that share their key are found; rows that don't stay where they are."""

from __future__ import annotations

import datetime as dt

from gapmart.operators.repeats import mark_shared_keys
from gapmart.plans.curation import curated_results
from gapmart.plans.releases import amended_result_cells, duplicate_result_rows, latest_published_results
from gapmart.plans.schema import ASSESSMENTS
from tests import fixtures


def test_only_rows_that_share_their_key_are_marked(spark):
    rows = [("a", None, 1), ("a", None, 2), ("b", 0.0, 3), ("b", -0.0, 4), ("c", float("nan"), 5),
            ("c", float("nan"), 6), ("a", 1.0, 7), (None, None, 8), ("d", 2.0, 9)]
    df = spark.createDataFrame(rows + [(f"k{i}", float(i), 100 + i) for i in range(2000)], "k string, v double, id long")
    marked = {r["id"] for r in mark_shared_keys(df, ["k", "v"]).where("_shared").collect()}
    assert {1, 2, 3, 4, 5, 6} <= marked and len(marked) < 20


def test_latest_rows_join_only_the_cells_with_several_rows(spark):
    rows = fixtures.result_rows()
    later = [*rows[0][:7], 11.0, *rows[0][8:12], rows[0][12] + dt.timedelta(days=1)]
    df = spark.createDataFrame([*rows, rows[1], tuple(later)], ASSESSMENTS)
    got = latest_published_results(df)
    assert sorted(map(str, got.collect())) == sorted(
        map(str, spark.createDataFrame([*rows[1:], tuple(later)], ASSESSMENTS).collect()))
    # Rows that are alone in their cell reach the result straight from the input.
    assert got._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def _looks_up_shared_keys(df):
    return any("/shared-keys-" in f for f in df.inputFiles())


def test_copies_are_sought_among_rows_that_may_have_one(spark):
    rows = fixtures.result_rows()
    got = duplicate_result_rows(spark.createDataFrame([*rows, rows[1], rows[5], rows[5]], ASSESSMENTS))
    assert sorted((r["full_code"], r["grade_level"], r["n_copies"]) for r in got.collect()) == [
        ("01I001105", "04", 2), ("02I002105", "03", 3)]
    assert _looks_up_shared_keys(got)


def test_amendments_are_sought_among_cells_with_several_rows(spark):
    rows = fixtures.result_rows()
    amended = (*rows[0][:7], None, *rows[0][8:])
    got = amended_result_cells(spark.createDataFrame([*rows, rows[1], amended], ASSESSMENTS))
    assert [(r["full_code"], r["grade_level"], r["n_rows"], r["n_versions"]) for r in got.collect()] == [
        ("01I001105", "03", 2, 2)]
    assert _looks_up_shared_keys(got)


def test_only_results_with_several_rows_are_grouped(spark):
    rows = fixtures.result_rows()
    respelt = (*rows[0][:4], " ela ", "3", *rows[0][6:7], 12.0, *rows[0][8:])
    got = curated_results(spark.createDataFrame([*rows, respelt], ASSESSMENTS))
    found = {(r["full_code"], r["indicator_subtype"], r["grade_level"], r["report_subgroup"], r["education_agency_type"]):
             (r["advanced"], r["n_rows"]) for r in got.collect()}
    assert len(found) == len(rows) and found["01I001105", "ELA", "03", "All", "School"] == (12.0, 2)
    assert sum(n for _, n in found.values()) == len(rows) + 1
    assert _looks_up_shared_keys(got)
