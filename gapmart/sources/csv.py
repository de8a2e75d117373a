"""CSV result files: one header line, RFC 4180 quoting, typed by a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapmart.plans.schema import ASSESSMENTS


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
             mode: str = "FAILFAST", multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header into typed rows.

    With a schema, codes and grades declared as strings keep their text
    ('03', '12E001007'); without one, types are inferred from every row
    (``samplingRatio`` 1.0), which turns such codes into numbers.  An empty
    field is NULL; blanks and non-ASCII text are kept as they are.  A missing
    path raises before any work runs.  ``multi_line`` allows quoted line
    breaks but makes each file a single split, so it is off by default.  Files
    named ``.gz`` are unpacked while they are read, each by one task.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("mode", mode).option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("encoding", "UTF-8"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_results_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The results feed from CSV files, with the feed's column types."""
    return read_csv(spark, paths, ASSESSMENTS)
