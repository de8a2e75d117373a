"""The layers of the school pipeline, from raw tables to the mart.

raw results  -> stage_assessments -> relevant_assessments --------------+
                                                                        | line up
raw roster   -> stage_enrollment  -> enrollment_long x subjects --------+-> cells -> mart

Every function is lazy: it only adds to the logical plan, and Catalyst pushes
the scope filters and the column choice down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.functions.columns import (
    any_null,
    cast_code,
    compound_key,
    coverage_tier,
    map_values,
    sum_components,
)
from gapmart.operators.joins import align_observed, flag_suppression
from gapmart.operators.reshape import drop_null_keys, explode_constants, filter_scope, unpivot_positive
from gapmart.plans.schema import ALL_STUDENTS, GRADES, MART_COLUMNS, MART_SUBJECTS, SCHOOL, SITE_WIDTH, SUBJECT_MAP

CELL_KEYS = ("school_year", "school_code", "subject", "grade")
MART_KEYS = ("school_year", "school_code", "subject")


def stage_assessments(raw: DataFrame) -> DataFrame:
    """Rename the read columns of the results feed; every row is kept as is."""
    return raw.select(
        "school_year",
        F.col("full_code").alias("school_code"),
        "school_name",
        "district_name",
        F.col("education_agency_type").alias("agency_type"),
        F.col("indicator_subtype").alias("subject_raw"),
        F.col("grade_level").alias("grade"),
        F.col("report_subgroup").alias("subgroup"),
        F.col("advanced").alias("pct_advanced"),
        F.col("proficient").alias("pct_proficient_only"),
        F.col("indicator_value").alias("indicator_value_raw"),
    )


def school_key(district_code: str = "district_code", site_code: str = "school_code") -> F.Column:
    """The 9-character school key: the district code as stored, then the site
    code rounded, written without '.0', zero-padded and cut to 3 characters."""
    return compound_key(F.col(district_code), cast_code(site_code), SITE_WIDTH)


def stage_enrollment(raw: DataFrame, grades: Sequence[str] = GRADES) -> DataFrame:
    """Build the school key and keep the tested grades wide.

    Only a NULL site code drops a row; a NULL district code gives a NULL key
    that the not-null check must report.
    """
    return drop_null_keys(raw, ["school_code"]).select(
        "school_year",
        school_key().alias("school_code"),
        *[F.col(f"gr_{g}").cast("long").alias(f"grade_{g}") for g in grades],
    )


def enrollment_long(stg: DataFrame, grades: Sequence[str] = GRADES) -> DataFrame:
    """One row per served school grade: the cells that should have results."""
    return unpivot_positive(stg, ["school_year", "school_code"],
                            {f"grade_{g}": g for g in grades}, "grade", "enrollment")


def relevant_assessments(stg: DataFrame, grades: Sequence[str] = GRADES,
                         subject_map: dict[str, str] = SUBJECT_MAP) -> DataFrame:
    """Scope staged results to school, all-students, in-scope subject and grade
    rows, and derive the rate and the explicit-suppression flag.

    Tests are exact (case and blanks count).  The rate is Advanced +
    Proficient, NULL when either part is NULL, and never capped.
    """
    scoped = filter_scope(stg, equals={"agency_type": SCHOOL, "subgroup": ALL_STUDENTS},
                          within={"subject_raw": list(subject_map), "grade": list(grades)})
    parts = ["pct_advanced", "pct_proficient_only"]
    return scoped.select(
        "school_year", "school_code", "school_name", "district_name",
        map_values("subject_raw", subject_map).alias("subject"),
        "grade",
        sum_components(parts).alias("pct_proficient"),
        any_null(parts).alias("is_explicitly_suppressed"),
    )


def expected_cells(long: DataFrame, subjects: Sequence[str] = MART_SUBJECTS) -> DataFrame:
    """Every served grade once per subject, by a narrow generator (no join)."""
    return long.select("school_year", "school_code", explode_constants("subject", subjects),
                       "grade", "enrollment")


def school_subject_grade_cells(long: DataFrame, relevant: DataFrame,
                               subjects: Sequence[str] = MART_SUBJECTS) -> DataFrame:
    """Line up expected cells with observed results and flag suppression.

    A left join on year, school, subject and grade: each match gives a row,
    an unmatched cell gives one row with NULL observed fields, and observed
    rows outside the expected set are dropped.  Structural suppression is a
    join miss, explicit suppression a matched row with a missing component.
    """
    observed = relevant.select(*CELL_KEYS, "school_name", "district_name", "pct_proficient",
                               F.col("is_explicitly_suppressed").alias("_explicit"))
    joined = align_observed(expected_cells(long, subjects), observed, CELL_KEYS, "_matched")
    return flag_suppression(joined, "_matched", "_explicit").select(
        *CELL_KEYS, "enrollment", "school_name", "district_name", "pct_proficient",
        "is_explicitly_suppressed", "is_structurally_suppressed", "is_suppressed")


def school_subject_proficiency_from_cells(cells: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The mart computed directly from the cells layer: one aggregate per
    school, subject and year.  Used to cross-check the one-shuffle build."""
    ok = ~F.col("is_suppressed")
    agg = cells.groupBy(*MART_KEYS).agg(
        F.max("school_name").alias("school_name"),
        F.max("district_name").alias("district_name"),
        F.count(F.when(ok, F.lit(1))).alias("grades_with_data"),
        F.count(F.lit(1)).alias("grades_in_universe"),
        F.try_divide(F.sum(F.when(ok, F.col("pct_proficient") * F.col("enrollment"))),
                     F.sum(F.when(ok, F.col("enrollment")).cast("double"))).alias("pct_proficient"),
        F.sum(F.when(ok, F.col("enrollment"))).alias("enrollment_with_data"),
        F.sum("enrollment").alias("enrollment_in_universe"))
    return agg.withColumn("suppression_flag",
                          coverage_tier("grades_with_data", "grades_in_universe", threshold)
                          ).select(*MART_COLUMNS)


def school_subject_proficiency(long: DataFrame, relevant: DataFrame,
                               subjects: Sequence[str] = MART_SUBJECTS,
                               grades: Sequence[str] = GRADES,
                               threshold: float = 0.5) -> DataFrame:
    """The school-subject mart: weighted rate over observed grades and a
    four-tier coverage flag, per school year, school and subject.

    Equal to aggregating ``school_subject_grade_cells`` (see
    ``school_subject_proficiency_from_cells``), but planned with a single
    shuffle.  Expected and observed rows are stacked and grouped once by
    (year, school, subject), with per-grade partial sums:

    * e_g  roster rows and  s_g  their enrollment, per grade;
    * m_g  matching result rows,  u_g  of them unsuppressed,  r_g  the sum of
      their rates (all plain sums, so pre-summed stats combine the same way).

    The left join would give e_g * max(m_g, 1) cell rows for grade g, of which
    e_g * u_g are observed, with sum(rate * enrollment) = s_g * r_g.  Grades
    are a fixed small list, so each group's buffer is bounded, and every
    aggregate is partial-then-final: no join and a single exchange.  (The
    carried names are strings, so Spark runs it as a sort-based aggregate.)
    Results for grades the roster does not serve are ignored (also for the
    names), exactly as the left join drops them.
    """
    observed = relevant.where(F.col("subject").isin(*subjects))
    return coverage_mart(expected_cells(long, subjects), observed, MART_KEYS, grades, threshold
                         ).select(*MART_COLUMNS)


def observed_row_stats(observed: DataFrame) -> DataFrame:
    """Per-row observation stats: one match, whether it is unsuppressed, its
    rate when unsuppressed, and the carried names."""
    ok = ~F.col("is_explicitly_suppressed")
    return observed.select(
        *[c for c in observed.columns if c not in _OBSERVED_VALUE_COLS],
        F.lit(1).cast("long").alias("_m"),
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_u"),
        F.when(ok, F.col("pct_proficient")).alias("_r"),
        F.col("school_name").alias("_sn"), F.col("district_name").alias("_dn"))


_OBSERVED_VALUE_COLS = ("pct_proficient", "is_explicitly_suppressed", "school_name", "district_name")


def observed_cell_stats(observed: DataFrame, keys: Sequence[str] = MART_KEYS) -> DataFrame:
    """Observation stats summed per cell (``keys`` + grade).  The sums merge:
    stats of two batches add up to the stats of both together."""
    cell = [*keys, "grade"]
    usable = F.lit(True)
    for k in cell:
        usable = usable & F.col(k).isNotNull()
    rows = observed_row_stats(observed.where(usable))
    return rows.groupBy(*cell).agg(
        F.sum("_m").alias("_m"), F.sum("_u").alias("_u"), F.sum("_r").alias("_r"),
        F.max("_sn").alias("_sn"), F.max("_dn").alias("_dn"))


def coverage_mart(expected: DataFrame, observed: DataFrame, keys: Sequence[str],
                  grades: Sequence[str] = GRADES, threshold: float = 0.5,
                  observed_are_stats: bool = False, many_groups: bool = False) -> DataFrame:
    """Weighted rate and coverage tier per ``keys`` group, in one shuffle.

    ``expected`` has ``keys``, ``grade`` and ``enrollment``.  ``observed`` has
    ``keys``, ``grade``, ``pct_proficient``, ``is_explicitly_suppressed``,
    ``school_name`` and ``district_name`` -- or, with ``observed_are_stats``,
    pre-summed ``_m``, ``_u``, ``_r``, ``_sn``, ``_dn`` per cell (see
    ``observed_cell_stats``).  The result is what a left join of expected to
    observed rows on ``keys`` + ``grade`` followed by a group-by on ``keys``
    gives (see ``school_subject_proficiency``).

    ``many_groups`` is for keys with only a few rows each.  Summing those before the
    shuffle hardly makes them fewer, yet keeps the sums of every group of a file in
    memory.  The rows are then dealt out by key first, and each task sums its share.
    """
    keys = list(keys)
    cell_keys = [*keys, "grade"]
    zero = F.lit(0).cast("long")
    expected = expected.select(
        *cell_keys, F.lit(1).cast("long").alias("_e"), F.col("enrollment").cast("long").alias("_s"),
        zero.alias("_m"), zero.alias("_u"), F.lit(None).cast("double").alias("_r"),
        F.lit(None).cast("string").alias("_sn"), F.lit(None).cast("string").alias("_dn"))
    # A NULL key part never matches in a join, so such results cannot count.
    usable = F.col("grade").isin(*grades)
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    stats = observed.where(usable)
    if not observed_are_stats:
        stats = observed_row_stats(stats)
    stats = stats.select(*cell_keys, zero.alias("_e"), F.lit(None).cast("long").alias("_s"),
                         "_m", "_u", F.col("_r").cast("double").alias("_r"), "_sn", "_dn")
    stacked = expected.unionByName(stats)
    if many_groups:
        stacked = stacked.repartition(*keys)

    # Per-grade sums, written as SQL expressions so the (fixed, small) set of
    # aggregates is parsed once on the JVM side.
    aggs = []
    for g in grades:
        at = f"grade = '{g}'"
        aggs += [
            F.expr(f"sum(CASE WHEN {at} THEN _e END)").alias(f"e_{g}"),
            F.expr(f"sum(CASE WHEN {at} THEN _s END)").alias(f"s_{g}"),
            F.expr(f"sum(CASE WHEN {at} THEN _m END)").alias(f"m_{g}"),
            F.expr(f"sum(CASE WHEN {at} THEN _u END)").alias(f"u_{g}"),
            F.expr(f"sum(CASE WHEN {at} THEN _r END)").alias(f"r_{g}"),
            F.expr(f"max(CASE WHEN {at} THEN _sn END)").alias(f"sn_{g}"),
            F.expr(f"max(CASE WHEN {at} THEN _dn END)").alias(f"dn_{g}"),
        ]
    per_grade = stacked.groupBy(*keys).agg(*aggs)

    def total(term: str) -> str:
        return " + ".join(term.format(g=g) for g in grades)

    e, s, m, u = "coalesce(e_{g}, 0L)", "coalesce(s_{g}, 0L)", "coalesce(m_{g}, 0L)", "coalesce(u_{g}, 0L)"
    universe_rows = total(f"{e} * greatest({m}, 1L)")
    with_data = total(f"{e} * {u}")
    enr_universe = total(f"{s} * greatest({m}, 1L)")
    enr_with_data = total(f"{s} * {u}")
    weighted = total(f"cast({s} as double) * coalesce(r_{{g}}, 0D)")
    names = {c: "greatest(" + ", ".join(f"CASE WHEN coalesce(e_{g}, 0L) > 0 THEN {c}_{g} END"
                                        for g in grades) + ")" for c in ("sn", "dn")}
    mart = per_grade.where(F.expr(total(e) + " > 0")).select(
        *keys,
        F.expr(names["sn"]).alias("school_name"),
        F.expr(names["dn"]).alias("district_name"),
        F.expr(with_data).alias("grades_with_data"),
        F.expr(universe_rows).alias("grades_in_universe"),
        F.expr(f"CASE WHEN {with_data} > 0 THEN try_divide({weighted}, cast({enr_with_data} as double)) END")
        .alias("pct_proficient"),
        F.expr(f"CASE WHEN {with_data} > 0 THEN {enr_with_data} END").alias("enrollment_with_data"),
        F.expr(enr_universe).alias("enrollment_in_universe"),
    )
    return mart.withColumn("suppression_flag",
                           coverage_tier("grades_with_data", "grades_in_universe", threshold))


class Layers(dict):
    """Named pipeline layers, each built on first use.

    Building a layer only adds to a logical plan, but analysing large plans
    costs driver time, so a query that needs two layers builds two.
    """

    def __init__(self, assessments: DataFrame, enrollment: DataFrame):
        super().__init__(raw_assessments=assessments, raw_enrollment=enrollment)
        self._makers = {
            "stg_assessments": lambda: stage_assessments(self["raw_assessments"]),
            "stg_enrollment": lambda: stage_enrollment(self["raw_enrollment"]),
            "int_enrollment_long": lambda: enrollment_long(self["stg_enrollment"]),
            "int_relevant_assessments": lambda: relevant_assessments(self["stg_assessments"]),
            "int_school_subject_grade": lambda: school_subject_grade_cells(
                self["int_enrollment_long"], self["int_relevant_assessments"]),
            "school_subject_proficiency": lambda: school_subject_proficiency(
                self["int_enrollment_long"], self["int_relevant_assessments"]),
        }

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._makers:
            raise KeyError(name)
        self[name] = self._makers[name]()
        return self[name]

    def get(self, name, default=None):
        try:
            return self[name]
        except KeyError:
            return default

    def names(self) -> list[str]:
        return ["raw_assessments", "raw_enrollment", *self._makers]


def build_layers(assessments: DataFrame, enrollment: DataFrame) -> Layers:
    """All named layers of the pipeline, keyed by layer name, built lazily."""
    return Layers(assessments, enrollment)
