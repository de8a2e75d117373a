"""Finding the rows that share their key, without moving whole rows.

Where most keys occur once, only the few rows that share theirs need to be
brought together.  A first pass counts 64-bit hashes of the keys.  The hashes that
occur more than once mark bits in a map of fixed size, small enough for every
task, and each row looks up its own bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

#: Bits of the map, in words of 64; at most a million rows of two numbers.
MAP_BITS = 1 << 26


def mark_shared_keys(df: DataFrame, keys: Sequence[str], marker: str = "_shared") -> DataFrame:
    """``df`` with a flag that is true on every row whose ``keys`` another row has too.

    NULL equals NULL.  The flag may also be true on a few other rows, whose hash falls on a
    marked bit; it is never false on a row that shares its key.
    """
    key_hash = F.xxhash64(*keys)
    shared = df.groupBy(key_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    words = stage(shared.select(F.col("_hash").bitwiseAND(F.lit(MAP_BITS - 1)).alias("_bit")).groupBy(
        F.shiftright("_bit", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("_bits")), "shared-keys")
    bit = key_hash.bitwiseAND(F.lit(MAP_BITS - 1))
    found = df.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6)).join(
        F.broadcast(words), "_word", "left")
    return found.withColumn(marker, F.expr("coalesce((shiftright(_bits, cast(_bit & 63 as int)) & 1L) = 1L, false)")
                            ).select(*df.columns, marker)
