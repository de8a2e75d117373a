"""Data-quality checks: generic rule operators and the pipeline's declared tests.

Rule checks return the violating rows, so an empty result passes.  Summary
checks return one verdict row per rule, always present, computed as
conditional counts in a single aggregate per checked layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmart.functions.columns import COMPLETE, NO_DATA, PARTIAL, SEVERELY, TIERS, count_if
from gapmart.plans.schema import MART_SUBJECTS


# Generic rule operators -------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where a required column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their counts; keys with a NULL part are skipped."""
    keyed = df
    for c in cols:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside the list, with how many rows hold each; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside ``[lo, hi]``; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def _verdicts(rows: DataFrame, label_col: str, count_col: str) -> DataFrame:
    return rows.withColumn("passed", F.col(count_col) == 0).select(label_col, count_col, "passed")


def _stack(agg_row: DataFrame, labels: Sequence[str], label_col: str, count_col: str) -> DataFrame:
    """Turn a one-row aggregate with one column per label into one row per label."""
    return agg_row.unpivot([], list(labels), label_col, count_col)


# The eleven declared tests ----------------------------------------------------

#: Names of the tests that :func:`mart_row_tests` gives.
MART_ROW_TESTS = ("mart_school_code_not_null", "mart_subject_not_null", "mart_subject_accepted", "mart_flag_not_null",
                  "mart_flag_accepted", "mart_rate_range", "mart_rate_null_iff_no_data")


def mart_row_tests() -> list[Column]:
    """The declared tests that look at one mart row at a time, as aggregates named for the test.

    Bad labels are counted as a set, which the mart's few derived labels keep small.
    """
    rate, flag, subject = F.col("pct_proficient"), F.col("suppression_flag"), F.col("subject")

    def others(label: Column, allowed: Sequence[str]) -> Column:
        return F.size(F.collect_set(F.when(~label.isin(*allowed), label))).cast("long")

    return [
        count_if(F.col("school_code").isNull()).alias("mart_school_code_not_null"),
        count_if(subject.isNull()).alias("mart_subject_not_null"),
        others(subject, MART_SUBJECTS).alias("mart_subject_accepted"),
        count_if(flag.isNull()).alias("mart_flag_not_null"),
        others(flag, TIERS).alias("mart_flag_accepted"),
        count_if(rate.isNotNull() & ~rate.between(0.0, 100.0)).alias("mart_rate_range"),
        count_if(rate.isNull() != F.coalesce(flag == F.lit(NO_DATA), F.lit(False))).alias("mart_rate_null_iff_no_data")]


def run_declared_tests(stg_enrollment: DataFrame, cells: DataFrame, mart: DataFrame) -> DataFrame:
    """Failures per declared test on the staged roster, the cells and the mart.

    For not-null tests the NULL rows; for unique tests the distinct keys that
    repeat; for accepted values the distinct values outside the list; for the
    range test the rows outside 0 to 100; for the last test the rows where a
    NULL rate and the No Data tier disagree.  Every key includes the year.

    One grouped pass per layer gives its grain test (and the roster's NULL
    count), and one global pass gives the mart's row tests.
    """
    return _verdicts(key_tests(stg_enrollment, cells, mart).unionByName(
        _stack(mart.groupBy().agg(*mart_row_tests()), MART_ROW_TESTS, "test_name", "failures")), "test_name", "failures")


def key_tests(stg_enrollment: DataFrame, cells: DataFrame, mart: DataFrame) -> DataFrame:
    """(``test_name``, ``failures``) of the declared tests that need the rows of a key together."""
    def grain(df, cols):
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        keyed = None
        for c in cols:
            keyed = F.col(c).isNotNull() if keyed is None else keyed & F.col(c).isNotNull()
        return per_key, count_if(keyed & (F.col("_n") > 1))

    stg_keys, stg_repeats = grain(stg_enrollment, ["school_year", "school_code"])
    stg = stg_keys.groupBy().agg(
        F.coalesce(F.sum(F.when(F.col("school_code").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("stg_school_code_not_null"),
        stg_repeats.alias("stg_school_code_unique"))
    cell_keys, cell_repeats = grain(cells, ["school_year", "school_code", "subject", "grade"])
    cell = cell_keys.groupBy().agg(cell_repeats.alias("cells_grain_unique"))
    mart_keys, mart_repeats = grain(mart, ["school_year", "school_code", "subject"])
    mart_grain = mart_keys.groupBy().agg(mart_repeats.alias("mart_grain_unique"))
    return (_stack(stg, ["stg_school_code_not_null", "stg_school_code_unique"], "test_name", "failures")
            .unionByName(_stack(cell, ["cells_grain_unique"], "test_name", "failures"))
            .unionByName(_stack(mart_grain, ["mart_grain_unique"], "test_name", "failures")))


# Named checks of the mart -----------------------------------------------------

def check_not_null_columns(stg_enrollment: DataFrame, mart: DataFrame) -> DataFrame:
    """NULL counts of the required columns: the staged key and three mart columns."""
    stg = stg_enrollment.groupBy().agg(count_if(F.col("school_code").isNull()).alias("school_code"))
    m = mart.groupBy().agg(*[count_if(F.col(c).isNull()).alias(c)
                             for c in ("school_code", "subject", "suppression_flag")])
    rows = (_stack(stg, ["school_code"], "column_name", "n_null").select(
                F.lit("stg_enrollment").alias("layer"), "column_name", "n_null")
            .unionByName(_stack(m, ["school_code", "subject", "suppression_flag"], "column_name", "n_null")
                         .select(F.lit("mart").alias("layer"), "column_name", "n_null")))
    return rows.withColumn("passed", F.col("n_null") == 0)


def check_unique_grain(stg_enrollment: DataFrame, cells: DataFrame, mart: DataFrame) -> DataFrame:
    """Keys repeated within their layer's grain, with their counts."""
    null = F.lit(None).cast("string")
    stg = check_unique(stg_enrollment, ["school_year", "school_code"]).select(
        F.lit("stg_enrollment").alias("layer"), "school_year", "school_code",
        null.alias("subject"), null.alias("grade"), "n_rows")
    c = check_unique(cells, ["school_year", "school_code", "subject", "grade"]).select(
        F.lit("cells").alias("layer"), "school_year", "school_code", "subject", "grade", "n_rows")
    m = check_unique(mart, ["school_year", "school_code", "subject"]).select(
        F.lit("mart").alias("layer"), "school_year", "school_code", "subject",
        null.alias("grade"), "n_rows")
    return stg.unionByName(c).unionByName(m)


def check_mart_accepted_values(mart: DataFrame) -> DataFrame:
    """Mart subjects and tier labels outside their lists; NULL passes."""
    subj = check_accepted_values(mart, "subject", MART_SUBJECTS).select(
        F.lit("subject").alias("column_name"), "value", "n_rows")
    flag = check_accepted_values(mart, "suppression_flag", TIERS).select(
        F.lit("suppression_flag").alias("column_name"), "value", "n_rows")
    return subj.unionByName(flag)


def check_rate_range(mart: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Mart rows with a rate outside the bounds, with the mart's extremes."""
    extremes = mart.groupBy().agg(F.min("pct_proficient").alias("min_pp"),
                                  F.max("pct_proficient").alias("max_pp"))
    bad = check_range(mart, "pct_proficient", lo, hi).select(
        "school_year", "school_code", "subject", "pct_proficient")
    # The extremes are one global-aggregate row: a broadcast of exactly one row
    # attached to each violating row by a constant key.
    one = F.lit(1).alias("_one")
    return (bad.select("*", one).join(F.broadcast(extremes.select("*", one)), on="_one", how="left")
            .drop("_one"))


def check_rate_null_iff_no_data(mart: DataFrame) -> DataFrame:
    """Both directions of the rule 'the rate is NULL exactly when No Data'."""
    no_data = F.col("suppression_flag") == F.lit(NO_DATA)
    rate_null = F.col("pct_proficient").isNull()
    agg = mart.groupBy().agg(
        count_if(no_data & ~rate_null).alias("no_data_with_rate"),
        count_if(~no_data & rate_null).alias("rate_missing_not_no_data"))
    rows = _stack(agg, ["no_data_with_rate", "rate_missing_not_no_data"], "direction", "n_violations")
    return _verdicts(rows, "direction", "n_violations")


def check_tier_rules(mart: DataFrame) -> DataFrame:
    """Each tier against its definition; violations per rule."""
    flag, w, u = F.col("suppression_flag"), F.col("grades_with_data"), F.col("grades_in_universe")
    r = F.try_divide(w.cast("double"), u.cast("double"))
    agg = mart.groupBy().agg(
        count_if((flag == F.lit(COMPLETE)) & (w != u)).alias("complete"),
        count_if((flag == F.lit(NO_DATA)) & (w != 0)).alias("no_data"),
        count_if((flag == F.lit(SEVERELY)) & (r >= 0.5)).alias("severely"),
        count_if((flag == F.lit(PARTIAL)) & ((r < 0.5) | (w >= u))).alias("partial"))
    rows = _stack(agg, ["complete", "no_data", "severely", "partial"], "rule", "violations")
    return _verdicts(rows, "rule", "violations")


def check_tier_shape(mart: DataFrame) -> DataFrame:
    """Per year: all four tiers occur, Complete is largest, Severely < Partial < Complete."""
    flag = F.col("suppression_flag")
    agg = mart.groupBy("school_year").agg(
        count_if(flag == F.lit(COMPLETE)).alias("n_complete"),
        count_if(flag == F.lit(PARTIAL)).alias("n_partial"),
        count_if(flag == F.lit(SEVERELY)).alias("n_severely"),
        count_if(flag == F.lit(NO_DATA)).alias("n_no_data"),
        count_if(flag.isNull() | ~flag.isin(*TIERS)).alias("_n_other"))
    c, p, s, n = (F.col(x) for x in ("n_complete", "n_partial", "n_severely", "n_no_data"))
    return agg.select(
        "school_year", "n_complete", "n_partial", "n_severely", "n_no_data",
        ((c > 0) & (p > 0) & (s > 0) & (n > 0) & (F.col("_n_other") == 0)).alias("all_four"),
        ((c >= p) & (c >= s) & (c >= n)).alias("complete_largest"),
        ((s < p) & (p < c)).alias("ordered"))


def spot_check_school(mart: DataFrame, school_year: str | None, school_code: str | None,
                      expected_rows: int = 2, tier: str = COMPLETE) -> DataFrame:
    """Verdict on the mart rows of one school: the expected number of rows, all
    in ``tier``.  An unknown school gives 0 rows and fails."""
    rows = mart.where((F.col("school_year") == F.lit(school_year)) & (F.col("school_code") == F.lit(school_code)))
    agg = rows.groupBy().agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.coalesce(F.col("suppression_flag") != F.lit(tier), F.lit(True))).alias("_off"))
    all_in = (F.col("n_rows") > 0) & (F.col("_off") == 0)
    return agg.select("n_rows", all_in.alias("all_in_tier"),
                      ((F.col("n_rows") == expected_rows) & all_in).alias("passed"))
