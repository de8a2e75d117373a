"""The streaming jobs end equal to their batch versions, whatever the batches."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from gapmart.plans.models import build_layers
from gapmart.plans.releases import release_arrival_counts
from gapmart.sources.tables import TableStore
from gapmart.streaming import refresh


def _release_files(df, out_dir, n_files):
    df.repartitionByRange(n_files, "published_at").write.parquet(out_dir)
    return out_dir


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return (spark.read.parquet(f"{data_root}/odd/assessments.parquet"),
            spark.read.parquet(f"{data_root}/odd/enrollment.parquet"))


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_incremental_mart_equals_batch_mart(spark, odd, scratch, files_per_batch):
    a, e = odd
    releases = _release_files(a, os.path.join(scratch, "releases"), 6)
    store = TableStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    refresh.incremental_mart_refresh(spark, releases, e, store, ckpt, files_per_batch).awaitTermination()
    batch = build_layers(a, e)["school_subject_proficiency"]
    streamed = refresh.stored_mart(store)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart on the same checkpoint finds no new files and counts nothing twice.
    refresh.incremental_mart_refresh(spark, releases, e, store, ckpt, files_per_batch).awaitTermination()
    again = refresh.stored_mart(store)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_late_files_for_finished_years_are_applied(spark, odd, scratch):
    a, e = odd
    releases = os.path.join(scratch, "releases")
    late = F.col("source_file").contains("amendment")
    a.where(~late).write.parquet(os.path.join(releases, "first"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    files = os.path.join(releases, "*", "*.parquet")
    refresh.incremental_mart_refresh(spark, files, e, store, ckpt, 2).awaitTermination()
    a.where(late).write.parquet(os.path.join(releases, "second"))
    refresh.incremental_mart_refresh(spark, files, e, store, ckpt, 2).awaitTermination()
    batch = build_layers(a, e)["school_subject_proficiency"]
    streamed = refresh.stored_mart(store)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_arrival_counts_stream_equals_batch(spark, odd, scratch):
    a, _ = odd
    releases = _release_files(a, os.path.join(scratch, "releases"), 5)
    store = TableStore(spark, os.path.join(scratch, "store"))
    refresh.release_arrival_counts_stream(spark, releases, store, os.path.join(scratch, "ckpt"), 2
                                          ).awaitTermination()
    got = refresh.stored_arrivals(store)
    want = release_arrival_counts(a)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stop_in_mid_overwrite_loses_nothing(spark, odd, scratch):
    """A stop leaves the folder that was being replaced missing, and its batch uncommitted."""
    a, e = odd
    releases = _release_files(a, os.path.join(scratch, "releases"), 4)
    jobs = {refresh.ARRIVALS_TABLE: (lambda s, c: refresh.release_arrival_counts_stream(spark, releases, s, c, 1),
                                     refresh.stored_arrivals, release_arrival_counts(a)),
            refresh.CELL_STATS_TABLE: (lambda s, c: refresh.incremental_mart_refresh(spark, releases, e, s, c, 1),
                                       refresh.stored_mart, build_layers(a, e)["school_subject_proficiency"])}
    for table, (start, stored, want) in jobs.items():
        store, ckpt = TableStore(spark, os.path.join(scratch, table)), os.path.join(scratch, f"{table}-ckpt")
        start(store, ckpt).awaitTermination()
        last = max(int(f) for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit())
        for name in (str(last), f".{last}.crc"):
            os.remove(os.path.join(ckpt, "commits", name))
        shutil.rmtree(store.path(f"{table}/batch_id={last}"))
        if table == refresh.CELL_STATS_TABLE:
            shutil.rmtree(store.path(f"{refresh.MART_TABLE}/school_year=2018-19"))
        start(store, ckpt).awaitTermination()
        got = stored(store)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_derives_the_mart_from_the_sums_of_its_years(spark, odd, scratch):
    a, e = odd
    store = TableStore(spark, os.path.join(scratch, "store"))
    refresh.incremental_mart_refresh(spark, _release_files(a, os.path.join(scratch, "releases"), 2), e, store,
                                     os.path.join(scratch, "ckpt"), 2).awaitTermination()
    expected = refresh.expected_cells(refresh.enrollment_long(refresh.stage_enrollment(e)))
    got = refresh._mart_of(store, expected, ["2018-19"])
    want = build_layers(a, e)["school_subject_proficiency"].where("school_year = '2018-19'")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
