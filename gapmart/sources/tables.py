"""A path-based table store on Parquet.

Tables live under one root folder (a shared file system or object store on a
cluster).  Writes go through Spark's file committer:

* ``replace_table`` stores a whole table as a new version in a folder of its own.  An
  empty marker file, written last, makes it the current one, so readers
  always find a whole table, old or new;
* ``replace_partitions`` overwrites only the partitions present in the new
  rows (dynamic partition overwrite) and leaves every other partition's
  files of the current version untouched;
* ``replace_partition`` replaces one named partition, even with no rows.

A rerun of any write gives the same stored table, so a job that stopped
half-way is repaired by running it again.  Versions that this application replaced are
deleted when it ends; older ones stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapmart.session import drop_at_exit, fresh_path


_VERSIONS, _READY = ".versions", ".ready"
OPEN_PARTITIONS = 64


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block, a task that writes a partitioned table keeps the files of its
    first partitions open.  Without it, each task sorts its rows by partition, which
    spills a copy of large inputs to disk."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class TableStore:
    """Named Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}  # the last version of each table that this store wrote

    def path(self, name: str) -> str:
        """The folder of the current version of a table, or of ``table/partition`` in it."""
        table, _, partition = name.partition("/")
        versions = self._versions(table)
        folder = f"{self.root}/{table}{_VERSIONS}/{versions[-1]}" if versions else f"{self.root}/{table}"
        return f"{folder}/{partition}" if partition else folder

    def exists(self, name: str) -> bool:
        """Whether the table's folder is there; a damaged table is one that exists."""
        system, path = self._file(self.path(name))
        return system.exists(path)

    def _file(self, path: str) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _versions(self, table: str) -> list[str]:
        """The complete versions of a table, oldest first."""
        system, folder = self._file(f"{self.root}/{table}{_VERSIONS}")
        names = [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []
        return sorted(name.removesuffix(_READY) for name in names if name.endswith(_READY))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def replace_table(self, df: DataFrame, name: str,
                      partition_by: Sequence[str] = (),
                      accept: Callable[[DataFrame], bool] | None = None) -> DataFrame | None:
        """Store ``df`` as the whole table, replacing any earlier version.  A write that
        fails leaves the table as it was.  So does one whose stored rows ``accept``
        turns down; the result is None then."""
        versions = self._versions(name)
        number = int(versions[-1].split("-")[0]) + 1 if versions else 1
        version = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/{name}{_VERSIONS}"
        df.write.parquet(f"{folder}/{version}", partitionBy=list(partition_by) or None)
        if accept and not accept(self.spark.read.parquet(f"{folder}/{version}")):
            drop_at_exit(self.spark, f"{folder}/{version}")
            return None
        system, marker = self._file(f"{folder}/{version}{_READY}")
        system.create(marker, False).close()
        if replaced := self._written.get(name):
            drop_at_exit(self.spark, f"{folder}/{replaced}{_READY}")
            drop_at_exit(self.spark, f"{folder}/{replaced}")
        self._written[name] = version
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions that occur in ``df``."""
        with open_partitions(df.sparkSession):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by).parquet(self.path(name)))

    def replace_partition(self, df: DataFrame, name: str, column: str, value: str) -> None:
        """Replace the single partition ``column=value`` with ``df``'s rows.

        ``df`` carries every column but the partition column.  With no rows the
        partition is emptied, which dynamic overwrite alone would not do.
        """
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.path(name)}/{column}={value}"))


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a new Parquet folder in the shared work folder and read
    it back: a materialised copy that cuts the lineage, survives executor
    loss, and can be read while its sources are being replaced.  The copy is
    deleted when the application ends."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    drop_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_views(layers: dict[str, DataFrame]) -> list[str]:
    """Make layers queryable by name with ``spark.sql`` without storing them."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return list(layers)


def with_column_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order (partition columns come back last on read)."""
    return df.select(*[F.col(c) for c in columns])
