"""Queries stay exact when one key holds a large share of the rows.

The input is derived from the sf0.01 tables: one in-scope result row is
repeated until its copies are about a third of all rows, one result cell is
republished with thousands of different values, and hundreds of roster rows
lose their district code (so their school keys are NULL).
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapmart.operators.quantiles import exact_quantiles
from gapmart.plans import runners
from gapmart.plans.oracle import oracle_queries
from tests.compare import assert_same_rows
from tests.model import Model

SQL = oracle_queries()


@pytest.fixture(scope="module")
def hot_dir(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("hot"))
    a = spark.read.parquet(f"{data_root}/sf0.01/assessments.parquet")
    e = spark.read.parquet(f"{data_root}/sf0.01/enrollment.parquet")
    d = spark.read.parquet(f"{data_root}/sf0.01/district_enrollment.parquet")
    n = a.count()
    one = a.where("education_agency_type = 'School' AND report_subgroup = 'All' AND grade_level = '04' "
                  "AND indicator_subtype = 'ELA' AND advanced IS NOT NULL AND proficient IS NOT NULL"
                  ).orderBy("full_code", "school_year").limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_k")).drop("_k")
    versions = one.select("*", F.explode(F.sequence(F.lit(0), F.lit(2999))).alias("_v")).select(
        *[F.col(c) if c not in ("proficient", "published_at") else
          (F.col("_v") % 97).cast("double").alias("proficient") if c == "proficient" else
          (F.col("published_at") + F.expr("make_interval(0, 0, 0, 0, 0, 0, _v)")).alias("published_at")
          for c in a.columns])
    hot_a = a.unionByName(copies).unionByName(versions)
    nulls = e.limit(300).withColumn("district_code", F.lit(None).cast("string"))
    hot_e = e.unionByName(nulls)
    hot_a.repartition(8).write.parquet(os.path.join(out, "assessments.parquet"))
    hot_e.write.parquet(os.path.join(out, "enrollment.parquet"))
    d.write.parquet(os.path.join(out, "district_enrollment.parquet"))
    return out


@pytest.mark.parametrize("name", ["duplicate_result_rows", "amended_result_cells", "latest_published_results",
                                  "subgroup_publication_rate"])
def test_release_views_on_hot_keys(spark, hot_dir, name):
    assert_same_rows(getattr(runners, name)(spark, hot_dir), hot_dir, SQL[name])


def test_mart_and_quantiles_on_hot_keys(spark, hot_dir):
    mart = runners.school_subject_proficiency(spark, hot_dir)
    expected = Model(hot_dir)
    assert {tuple(r)[:3]: (r["grades_in_universe"], r["suppression_flag"]) for r in mart.collect()} == {
        k: (row[3], row[-1]) for k, row in expected.mart.items()}
    rates = expected.by(lambda k, _: (k[0], k[2]), lambda _, row: row[4])
    for r in exact_quantiles(mart, ["school_year", "subject"], "pct_proficient", [0.1, 0.5, 0.9], ["a", "b", "c"]).collect():
        values = [v for v in rates[r["school_year"], r["subject"]] if v is not None]
        assert (r["a"], r["b"], r["c"]) == pytest.approx(tuple(np.quantile(values, [0.1, 0.5, 0.9])), abs=1e-9)
