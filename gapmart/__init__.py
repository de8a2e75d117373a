"""gapmart: coverage-aware weighted aggregation on Spark.

The package turns published results with privacy gaps into a school-subject
mart: a roster says which cells should exist, observed result rows are lined
up against it, and each school gets an enrollment-weighted rate together with
a four-tier coverage flag.  Reports, data-quality checks and audits are
DataFrame functions over the same layers.

Subpackages
-----------
functions   Column expressions (keys, ratios, tiers, buckets, rounding).
operators   Generic DataFrame operators (reshaping, joins, aggregates,
            exact quantiles, ordering).
sources     Readers and stores: CSV results, XLSX roster workbooks, and a
            path-based table store with whole-table and per-partition replace.
plans       The school pipeline: staging, cells, mart, reports, checks,
            audits and jobs.
streaming   Structured Streaming jobs that keep stored tables current as
            result releases arrive.
"""

__version__ = "0.1.0"
