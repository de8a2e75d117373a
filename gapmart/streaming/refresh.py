"""Structured Streaming jobs that keep stored tables current as releases arrive.

Result files land in a folder in publication order.  Each job reads them with
the file source and keeps its progress in a checkpoint folder.  A micro-batch
is summed and stored in a folder of its own, ``batch_id=N``, so a replayed batch
overwrites only itself, and no stored sum is ever the one copy of older rows
while it is written.  What users read is derived from all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapmart.plans.models import (
    CELL_KEYS,
    MART_KEYS,
    coverage_mart,
    enrollment_long,
    expected_cells,
    observed_cell_stats,
    relevant_assessments,
    stage_assessments,
    stage_enrollment,
)
from gapmart.plans.releases import release_arrival_counts as arrival_counts
from gapmart.plans.schema import ASSESSMENTS, MART_COLUMNS
from gapmart.sources.tables import TableStore, with_column_order

MART_TABLE = "school_subject_proficiency"
CELL_STATS_TABLE = "observed_cell_stats"
ARRIVALS_TABLE = "release_arrival_counts"
_CELL_STATS = (", ".join(f"{k} string" for k in CELL_KEYS)
               + ", _m long, _u long, _r double, _sn string, _dn string, batch_id long")
_ARRIVALS = "source_file string, school_year string, n_rows long, n_in_scope long, first_published timestamp, batch_id long"


def read_release_stream(spark: SparkSession, release_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Result rows as a stream of files, oldest file first.

    ``release_dir`` is a folder or a glob (for example one sub-folder per
    release: ``releases/*/*.parquet``).
    """
    return (spark.readStream.schema(ASSESSMENTS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(release_dir))


def _start(stream: DataFrame, apply_batch, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply_batch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _mart_of(store: TableStore, expected: DataFrame, years: list[str] | None = None) -> DataFrame:
    """The mart of the ``expected`` cells over the sums of all stored batches, of some years or all."""
    stats = store.read(CELL_STATS_TABLE, _CELL_STATS)
    if years is not None:
        of_years = F.col("school_year").isin(years)
        stats, expected = stats.where(of_years), expected.where(of_years)
    stats = stats.groupBy(*CELL_KEYS).agg(
        F.sum("_m").alias("_m"), F.sum("_u").alias("_u"), F.sum("_r").alias("_r"),
        F.max("_sn").alias("_sn"), F.max("_dn").alias("_dn"))
    return coverage_mart(expected, stats, MART_KEYS, observed_are_stats=True).select(*MART_COLUMNS)


def incremental_mart_refresh(spark: SparkSession, release_dir: str, enrollment: DataFrame,
                             store: TableStore, checkpoint_dir: str,
                             max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the stored mart current while result files arrive.

    Each batch is summed per observed cell; the sums of batches add up, so late
    rows and amendments for finished years simply count in.  The years that a
    batch touches are recomputed in full from the roster and all batches.  A
    start, the first or after a stop, computes every year, so a mart that a stop
    left half-written is whole again.  Years with roster rows but no results
    stay 'No Data'.
    """
    expected = expected_cells(enrollment_long(stage_enrollment(enrollment)))
    if not store.exists(CELL_STATS_TABLE):
        store.replace_partition(spark.createDataFrame([], _CELL_STATS).drop("batch_id"), CELL_STATS_TABLE, "batch_id", "-1")
    store.replace_table(_mart_of(store, expected), MART_TABLE, partition_by=["school_year"])

    def apply_batch(rows: DataFrame, batch_id: int) -> None:
        stats = observed_cell_stats(relevant_assessments(stage_assessments(rows)))
        store.replace_partition(stats, CELL_STATS_TABLE, "batch_id", str(batch_id))
        stored = store.read(CELL_STATS_TABLE, _CELL_STATS).where(F.col("batch_id") == batch_id)
        years = [r[0] for r in stored.select("school_year").distinct().collect()]  # a few labels
        if years:
            store.replace_partitions(_mart_of(store, expected, years), MART_TABLE, ["school_year"])

    return _start(read_release_stream(spark, release_dir, max_files_per_trigger), apply_batch, checkpoint_dir, available_now)


def release_arrival_counts_stream(spark: SparkSession, release_dir: str, store: TableStore,
                                  checkpoint_dir: str, max_files_per_trigger: int = 1,
                                  available_now: bool = True) -> StreamingQuery:
    """Count rows per release file and year as files arrive."""
    def apply_batch(rows: DataFrame, batch_id: int) -> None:
        store.replace_partition(arrival_counts(rows), ARRIVALS_TABLE, "batch_id", str(batch_id))

    return _start(read_release_stream(spark, release_dir, max_files_per_trigger), apply_batch, checkpoint_dir, available_now)


def stored_mart(store: TableStore) -> DataFrame:
    return with_column_order(store.read(MART_TABLE), MART_COLUMNS)


def stored_arrivals(store: TableStore) -> DataFrame:
    """One row per release file and school year over all batches."""
    return store.read(ARRIVALS_TABLE, _ARRIVALS).groupBy("source_file", "school_year").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_in_scope").alias("n_in_scope"),
        F.min("first_published").alias("first_published"))
