"""Repairing the raw inputs: a clean results feed, and roster rows whose school
key is broken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmart.operators.repeats import mark_shared_keys
from gapmart.plans.models import school_key
from gapmart.plans.releases import ALL_COLUMNS, RESULT_CELL
from gapmart.plans.schema import SCHOOL
from gapmart.sources.tables import TableStore, stage

LABEL_COLUMNS = ("education_agency_type", "indicator_subtype", "grade_level", "report_subgroup")
CURATED_TABLE = "curated_results"
QUARANTINE_TABLE = "quarantined_results"
CURATED_COLUMNS = ("school_year", "full_code", *LABEL_COLUMNS, "school_name", "district_name",
                   "advanced", "proficient", "published_at", "n_rows")


def unusable_reason() -> Column:
    """Why a result row cannot be right, or NULL; a missing value is no fault."""
    parts = [F.col("advanced"), F.col("proficient")]
    return (F.when(F.isnan(parts[0]) | F.isnan(parts[1]), "not a number")
            .when((F.least(*parts) < 0) | (F.greatest(*parts) > 100), "outside 0 to 100")
            .when(parts[0] + parts[1] > 100, "sum above 100"))


def repaired_labels(assessments: DataFrame) -> DataFrame:
    """Every combination of labels in the feed with its repaired form (``_<column>``).

    Blanks at both ends go and one-digit grades gain a zero.  Of spellings that
    then differ only in case, the one on most rows wins, the smallest on a tie.
    The result is as small as the feed's vocabulary.
    """
    found = stage(assessments.groupBy(*LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("_rows")), "labels")

    def cleaned(name: str) -> Column:
        text = F.trim(name)
        return F.when(text.rlike("^[0-9]$"), F.lpad(text, 2, "0")).otherwise(text) if name == "grade_level" else text

    out = found.drop("_rows")
    for name in LABEL_COLUMNS:
        spellings = found.groupBy(cleaned(name).alias("_label")).agg(F.sum("_rows").alias("_rows"))
        # The first of (most rows, smallest text), as the minimum of (-rows, text).
        usual = spellings.groupBy(F.lower("_label").alias("_folded")).agg(
            F.min(F.struct(-F.col("_rows"), "_label"))["_label"].alias(f"_{name}"))
        out = out.join(usual, F.lower(cleaned(name)).eqNullSafe(F.col("_folded")), "left").drop("_folded")
    return out


def curated_results(assessments: DataFrame) -> DataFrame:
    """One row per result with the values of its newest usable row.

    On equal publication times the highest ``advanced`` wins, then the highest
    ``proficient``, with NULL lowest; ``n_rows`` counts the usable rows.  Only results
    with several rows are grouped; a single row is its result's newest.
    """
    labels = stage(repaired_labels(assessments), "repaired-labels")
    usable = assessments.where(unusable_reason().isNull()).alias("a")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"l.{c}")) for c in LABEL_COLUMNS]
    values = ("published_at", "advanced", "proficient", "school_name", "district_name")
    rows = usable.join(labels.alias("l"), same, "inner").select(
        "school_year", "full_code", *[F.col(f"_{c}").alias(c) for c in LABEL_COLUMNS], *values)
    marked = mark_shared_keys(rows, RESULT_CELL)
    alone = marked.where(~F.col("_shared")).withColumn("n_rows", F.lit(1).cast("long"))
    newest = marked.where("_shared").groupBy(*RESULT_CELL).agg(
        F.max(F.struct(*values)).alias("_newest"), F.count(F.lit(1)).alias("n_rows")).select("*", "_newest.*")
    return alone.select(*CURATED_COLUMNS).unionByName(newest.select(*CURATED_COLUMNS))


def curate_result_feed(store: TableStore, assessments: DataFrame) -> DataFrame:
    """Store the clean results and, in a table of their own, the unusable rows as
    published with the ``reason``; both replace earlier ones.  Every input row is
    either counted in ``n_rows`` of a clean result or quarantined."""
    store.replace_table(assessments.select(*ALL_COLUMNS, unusable_reason().alias("reason"))
                        .where(F.col("reason").isNotNull()), QUARANTINE_TABLE)
    return store.replace_table(curated_results(assessments), CURATED_TABLE)


def repair_roster_keys(enrollment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Roster rows whose school key is missing or not the school's usual one.

    A school is known by its district and school name, without outer blanks and
    case.  Its usual key is the one it has in more than half of its years.  Names
    with two keys in one year stand for several schools and are left out.
    ``has_results`` tells whether the usual key has results in that year.
    """
    names = ["_district", "_school"]
    rows = enrollment.select("school_year", "district_name", "school_name", school_key().alias("school_key"),
                             F.lower(F.trim("district_name")).alias("_district"),
                             F.lower(F.trim("school_name")).alias("_school"))
    years = rows.groupBy(*names, "school_year").agg(F.min("school_key").alias("_key"),
                                                    F.max("school_key").alias("_other"))
    keys = years.groupBy(*names, "_key").agg(F.count(F.lit(1)).alias("_years"),
                                             F.max(F.col("_key") != F.col("_other")).alias("_mixed"))
    usual = keys.groupBy(*names).agg(
        F.sum("_years").alias("_all"), F.max("_mixed").alias("_mixed"),
        F.max(F.when(F.col("_key").isNotNull(), F.struct("_years", "_key"))).alias("_top"),
    ).where((2 * F.col("_top._years") > F.col("_all")) & ~F.col("_mixed")).select(
        *names, F.col("_top._key").alias("usual_key"))
    broken = stage(rows.join(usual, names).where(~F.col("school_key").eqNullSafe(F.col("usual_key"))).drop(*names),
                   "broken-keys")
    published = assessments.where(F.col("education_agency_type") == SCHOOL).select(
        "school_year", F.col("full_code").alias("usual_key"))
    with_results = published.join(broken.select("school_year", "usual_key").distinct(),
                                  ["school_year", "usual_key"]).distinct().withColumn("_found", F.lit(True))
    return broken.join(with_results, ["school_year", "usual_key"], "left").select(
        "school_year", "district_name", "school_name", "school_key", "usual_key",
        F.col("_found").isNotNull().alias("has_results"))
