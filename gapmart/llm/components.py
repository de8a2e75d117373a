"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.sources.tables import stage


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) reaches.

    Alternates two steps over tables: every node hands its larger neighbours to
    the smallest node near it, then its smaller ones.  The minimum per node is
    aggregated before the shuffle, and joins on a hub can be split, so no node's
    links meet in one task.  The number of rounds grows with the logarithm of
    the longest chain.  Returns (``node``, ``root``) for nodes with a link.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = stage(small.select("e.*").where("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
