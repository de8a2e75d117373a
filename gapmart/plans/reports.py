"""Reports on the school-subject mart, per school year.

Each report is a lazy function of the mart.  Shares use windows over rows
that are already aggregated (a handful per partition); statewide figures are
partial-then-final aggregates; quantiles come from the distributed exact
selection in ``gapmart.operators.quantiles``, so a year's group is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmart.functions.columns import (
    COMPLETE,
    NO_DATA,
    PARTIAL,
    SEVERELY,
    TIERS,
    bucketize,
    count_if,
    next_school_year,
    round_half_away,
    safe_ratio,
    weighted_mean,
)
from gapmart.operators.aggregates import share_of_group
from gapmart.operators.ordering import nearest_k_per_group, ordinal, sorted_small, top_k_per_group
from gapmart.operators.quantiles import approx_quantiles, exact_quantiles
from gapmart.sources.tables import stage

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
QUANTILE_NAMES = ("p10", "p25", "median", "p75", "p90")

# School size buckets by students in the expected universe (half-open), with
# the labels used in the published analysis (en dashes).
SIZE_EDGES = (50, 150, 300, 600)
SIZE_LABELS = ("1) <50 students", "2) 50–149", "3) 150–299", "4) 300–599", "5) 600+")


def tier_distribution(mart: DataFrame) -> DataFrame:
    """Schools per tier and subject, with the tier's share of the subject."""
    counts = mart.groupBy("school_year", "subject", "suppression_flag").agg(
        F.count(F.lit(1)).alias("n_schools"))
    out = share_of_group(counts, "n_schools", ["school_year", "subject"], "pct_of_subject")
    return sorted_small(out, "school_year", "subject", "suppression_flag")


def tier_totals(mart: DataFrame) -> DataFrame:
    """Mart rows per tier, both subjects pooled, best tier first."""
    counts = mart.groupBy("school_year", "suppression_flag").agg(F.count(F.lit(1)).alias("n_rows"))
    out = share_of_group(counts, "n_rows", ["school_year"], "pct_of_total")
    return sorted_small(out, "school_year", ordinal("suppression_flag", TIERS))


def enrollment_coverage(mart: DataFrame) -> DataFrame:
    """Students per tier and subject as a share of the expected universe."""
    sums = mart.groupBy("school_year", "subject", "suppression_flag").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.sum("enrollment_in_universe").alias("total_enrollment"))
    out = share_of_group(sums, "total_enrollment", ["school_year", "subject"], "pct_of_state_enrollment")
    return out


def state_rate_unrounded(mart: DataFrame) -> DataFrame:
    """The statewide rate per year and subject as ``_rate``, over schools with a rate."""
    rated = mart.where(F.col("pct_proficient").isNotNull())
    return rated.groupBy("school_year", "subject").agg(
        weighted_mean("pct_proficient", "enrollment_with_data",
                      F.col("pct_proficient").isNotNull()).alias("_rate"))


def state_rate(mart: DataFrame) -> DataFrame:
    """Statewide rate per subject, weighting schools by observed enrollment."""
    return state_rate_unrounded(mart).select(
        "school_year", "subject", round_half_away("_rate", 2).alias("state_pct_prof"))


def suppression_bias(mart: DataFrame) -> DataFrame:
    """All rated schools against Complete schools only, in one aggregate."""
    rated = F.col("pct_proficient").isNotNull()
    complete = F.col("suppression_flag") == F.lit(COMPLETE)
    agg = mart.groupBy("school_year", "subject").agg(
        weighted_mean("pct_proficient", "enrollment_with_data", rated).alias("_all"),
        weighted_mean("pct_proficient", "enrollment_with_data", complete).alias("_complete"),
        count_if(complete).alias("_n_complete"))
    return agg.where(F.col("_n_complete") > 0).select(
        "school_year", "subject",
        round_half_away("_all", 2).alias("state_avg_all_schools"),
        round_half_away("_complete", 2).alias("state_avg_complete_only"),
        round_half_away(F.col("_complete") - F.col("_all"), 2).alias("delta_pp"))


def rate_distribution(mart: DataFrame) -> DataFrame:
    """Count, extremes, five exact quantiles and the mean of school rates."""
    q = exact_quantiles(mart, ["school_year", "subject"], "pct_proficient", QUANTILES, QUANTILE_NAMES)
    return q.select(
        "school_year", "subject", F.col("n").alias("n_schools"),
        round_half_away("min", 1).alias("min_pp"),
        *[round_half_away(name, 1).alias(name) for name in QUANTILE_NAMES],
        round_half_away("max", 1).alias("max_pp"),
        round_half_away("mean", 1).alias("mean_pp"))


def rate_distribution_approx(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The rate distribution from a one-pass sketch, unrounded.

    Rank error is at most n / accuracy (1 % of n needs accuracy >= 100);
    count, extremes and mean are exact.
    """
    q = approx_quantiles(mart, ["school_year", "subject"], "pct_proficient", QUANTILES,
                         QUANTILE_NAMES, accuracy)
    return q.select("school_year", "subject", F.col("n").alias("n_schools"),
                    F.col("min").alias("min_pp"), *QUANTILE_NAMES,
                    F.col("max").alias("max_pp"), F.col("mean").alias("mean_pp"))


def suppression_by_size(mart: DataFrame, subject: str = "ELA") -> DataFrame:
    """Tier counts per school size bucket for one subject."""
    sized = mart.where(F.col("subject") == F.lit(subject)).withColumn(
        "size_bucket", bucketize("enrollment_in_universe", SIZE_EDGES, SIZE_LABELS))
    flag = F.col("suppression_flag")
    agg = sized.groupBy("school_year", "size_bucket").agg(
        F.count(F.lit(1)).alias("n_schools"),
        count_if(flag == F.lit(COMPLETE)).alias("complete"),
        count_if(flag == F.lit(PARTIAL)).alias("partial"),
        count_if(flag == F.lit(SEVERELY)).alias("severely"),
        count_if(flag == F.lit(NO_DATA)).alias("no_data"))
    return agg.withColumn(
        "pct_not_complete",
        round_half_away(safe_ratio(F.col("n_schools") - F.col("complete"), F.col("n_schools"), 100.0), 1))


def tier_comparison(mart: DataFrame) -> DataFrame:
    """Exact median and mean rate of Complete against Partial schools."""
    both = mart.where(F.col("suppression_flag").isin(COMPLETE, PARTIAL))
    q = exact_quantiles(both, ["school_year", "subject", "suppression_flag"], "pct_proficient", [0.5], ["median"], keep_empty=True)
    return q.select(
        "school_year", "subject", "suppression_flag", F.col("n_rows").alias("n"),
        round_half_away("median", 1).alias("median_pp"),
        round_half_away("mean", 1).alias("mean_pp"))


def example_schools(mart: DataFrame, subject: str = "ELA", k: int = 3,
                    min_size: int = 100) -> DataFrame:
    """Top, nearest-to-median and bottom Complete schools of one subject.

    The median is over every rated school of the subject, all tiers; the
    candidates are Complete schools with more than ``min_size`` students.
    Ranking uses unrounded rates, ties go to the smaller school code.
    """
    of_subject = stage(mart.where(F.col("subject") == F.lit(subject)).select(
        "school_year", "school_code", "school_name", "district_name", "pct_proficient",
        "enrollment_in_universe", "suppression_flag"), "example-schools")
    medians = exact_quantiles(of_subject, ["school_year"], "pct_proficient", [0.5], ["_median"]).select("school_year", "_median")
    candidates = of_subject.where(
        (F.col("suppression_flag") == F.lit(COMPLETE))
        & (F.col("enrollment_in_universe") > F.lit(min_size))
        & F.col("pct_proficient").isNotNull()
    ).join(medians, on="school_year", how="inner")
    rate, code = F.col("pct_proficient"), F.col("school_code").asc_nulls_last()
    picks = {
        "TOP": top_k_per_group(candidates, ["school_year"], [rate.desc(), code], k),
        "MEDIAN": nearest_k_per_group(candidates, ["school_year"], "pct_proficient", "_median", k,
                                      "school_code"),
        "BOTTOM": top_k_per_group(candidates, ["school_year"], [rate.asc(), code], k),
    }
    out = None
    for position, ranked in picks.items():
        chosen = ranked.select(
            "school_year", F.lit(position).alias("position"), "school_code", "school_name",
            "district_name", round_half_away("pct_proficient", 1).alias("pct_prof"),
            F.col("enrollment_in_universe").alias("enrollment"), "_rank")
        out = chosen if out is None else out.unionByName(chosen)
    return out.drop("_rank")


def state_rate_trend(mart: DataFrame) -> DataFrame:
    """Year-over-year change of the statewide rate, skipping untested years."""
    rates = state_rate_unrounded(mart)
    w = Window.partitionBy("subject").orderBy("school_year")
    with_prev = rates.select(
        "school_year", "subject", "_rate",
        F.lag("school_year").over(w).alias("prev_school_year"),
        F.lag("_rate").over(w).alias("_prev"))
    return with_prev.select(
        "school_year", "subject", "prev_school_year",
        round_half_away("_rate", 2).alias("state_pct_prof"),
        round_half_away(F.col("_rate") - F.col("_prev"), 2).alias("change_pp"))


def _consecutive_pairs(mart: DataFrame) -> DataFrame:
    """Each mart row with the same school's row of the previous calendar year.

    A window per school and subject (a few rows each) replaces a self-join,
    so the mart is shuffled once.
    """
    w = Window.partitionBy("school_code", "subject").orderBy("school_year")
    cols = ["school_year", "suppression_flag", "pct_proficient"]
    lagged = mart.where(F.col("school_code").isNotNull()).select(
        "school_code", "subject", *cols, *[F.lag(c).over(w).alias(f"_prev_{c}") for c in cols])
    return lagged.where(next_school_year("_prev_school_year") == F.col("school_year"))


def tier_transitions(mart: DataFrame) -> DataFrame:
    """How schools move between tiers from one year to the next, per subject."""
    pairs = _consecutive_pairs(mart)
    return pairs.groupBy(
        "subject", F.col("_prev_school_year").alias("from_year"),
        F.col("_prev_suppression_flag").alias("from_flag"),
        F.col("suppression_flag").alias("to_flag"),
    ).agg(F.count(F.lit(1)).alias("n_schools"))


def school_rate_changes(mart: DataFrame) -> DataFrame:
    """Change in each school's rate between consecutive calendar years."""
    pairs = _consecutive_pairs(mart).where(
        F.col("pct_proficient").isNotNull() & F.col("_prev_pct_proficient").isNotNull())
    return pairs.select(
        "school_year", "school_code", "subject",
        F.col("_prev_pct_proficient").alias("prev_pct"),
        F.col("pct_proficient").alias("pct"),
        (F.col("pct_proficient") - F.col("_prev_pct_proficient")).alias("change_pp"),
        ((F.col("suppression_flag") == F.lit(COMPLETE))
         & (F.col("_prev_suppression_flag") == F.lit(COMPLETE))).alias("both_complete"),
    )


def district_proficiency_rollup(mart: DataFrame, district_width: int = 6) -> DataFrame:
    """Roll schools up to their district (the key's first characters).

    Large districts are hot groups, but every aggregate is partial, so each
    input partition sends one row per district.
    """
    rated = F.col("pct_proficient").isNotNull()
    schools = mart.where(F.col("school_code").isNotNull()).withColumn(
        "district_code", F.substring("school_code", 1, district_width))
    return schools.groupBy("school_year", "district_code", "subject").agg(
        F.count(F.lit(1)).alias("n_schools"),
        count_if(rated).alias("n_rated"),
        count_if(F.col("suppression_flag") == F.lit(COMPLETE)).alias("n_complete"),
        weighted_mean("pct_proficient", "enrollment_with_data", rated).alias("district_pct_prof"))


def district_tier_distribution(mart: DataFrame, district_width: int = 6) -> DataFrame:
    """Coverage tiers per district, subject and year, with the share of the
    district's schools that are not Complete -- to find districts whose
    published results cover far less than the state's do."""
    flag = F.col("suppression_flag")
    schools = mart.where(F.col("school_code").isNotNull()).withColumn(
        "district_code", F.substring("school_code", 1, district_width))
    agg = schools.groupBy("school_year", "district_code", "subject").agg(
        F.count(F.lit(1)).alias("n_schools"),
        count_if(flag == F.lit(COMPLETE)).alias("complete"),
        count_if(flag == F.lit(PARTIAL)).alias("partial"),
        count_if(flag == F.lit(SEVERELY)).alias("severely"),
        count_if(flag == F.lit(NO_DATA)).alias("no_data"),
        F.sum("enrollment_in_universe").alias("enrollment_in_universe"),
        F.sum(F.coalesce("enrollment_with_data", F.lit(0).cast("long"))).alias("enrollment_with_data"))
    return agg.withColumn(
        "pct_not_complete",
        round_half_away(safe_ratio(F.col("n_schools") - F.col("complete"), F.col("n_schools"), 100.0), 1))
