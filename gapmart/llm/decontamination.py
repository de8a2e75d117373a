"""Find benchmark passages in a corpus with an Aho-Corasick automaton.

Benchmark items are cut into windows of ten words.  All windows of a block of
items form one automaton, which scans each normalised text once; matches are
mapped back to word positions, and from there to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

WINDOW = 10
#: An automaton takes roughly 4 KB a window; a larger benchmark is scanned for in several blocks.
BLOCK_WORDS = 100_000

#: A-Z become lower case; other ASCII characters but letters and digits part words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class Hits(NamedTuple):
    """Word ranges [start, end) that windows cover, and the ids of their items, where they have one."""
    n_words: int
    ranges: list[tuple[int, int]]
    items: set[str]


class Scanner:
    """The automaton over the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]]):
        import ahocorasick

        owners: dict[str, list[str | None]] = defaultdict(list)
        self.lengths: dict[str, int] = {}
        for item_id, text in items:
            words = normal_words(text)
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                window = words[i:i + WINDOW]
                key = (b" " + b" ".join(window) + b" ").decode("latin-1")
                owners[key].append(item_id)
                self.lengths[key] = len(window)
        self.automaton = ahocorasick.Automaton()
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), self.lengths[key], tuple(set(ids) - {None})))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> Hits:
        words = normal_words(text)
        if not words or not len(self.automaton):
            return Hits(len(words), [], set())
        # One character a byte, so that positions are byte positions.
        flat = (b" " + b" ".join(words) + b" ").decode("latin-1")
        found = list(self.automaton.iter(flat))
        if not found:
            return Hits(len(words), [], set())
        spaces = np.flatnonzero(np.frombuffer(flat.encode("latin-1"), np.uint8) == 32)
        firsts = np.searchsorted(spaces, [end - size + 1 for end, (size, _, _) in found]).tolist()
        merged: list[tuple[int, int]] = []
        for start, end in sorted((first, first + n) for first, (_, (_, n, _)) in zip(firsts, found, strict=True)):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return Hits(len(words), merged, {item for _, (_, _, ids) in found for item in ids})


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in blocks of bounded size, one at a time."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        block.append((row[0], row[1]))
        held += len(normal_words(row[1]))
        if held >= block_words:
            yield block
            block, held = [], 0
    yield block


def _scan_block(docs: DataFrame, items: list[tuple[str | None, str]]) -> DataFrame:
    """``docs`` with ``text`` last, which is replaced by what the scan finds."""
    shared, kept = docs.sparkSession.sparkContext.broadcast(items), docs.columns[:-1]
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(shared.value)
        for batch in batches:
            hits = [scanner.scan(t.as_py()) for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([h.n_words for h in hits], pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in h.ranges] for h in hits], ranges),
                 pa.array([sorted(h.items) for h in hits], pa.list_(pa.string()))],
                [*kept, "n_words", "ranges", "items"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_words"),
                         F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("ranges"),
                         F.expr("cast(array() as array<string>)").alias("items")).schema
    return docs.mapInArrow(scan, schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: ``n_words``, ``ranges`` of covered words and the ``items`` found.

    An item of fewer than ten words is one window; items without words are passed
    over.  The words of an item without an id are covered like any other's, only
    ``items`` does not name it.  A null text has no words.  Repeated rows are kept.  A benchmark
    beyond one block adds a pass over the corpus for each further block.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    blocks = _blocks(benchmark, block_words)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return _scan_block(docs, block)
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-docs")
    found = None
    while block is not None:
        part = _scan_block(numbered, block)
        if found is not None:
            part = part.where(F.size("ranges") > 0)  # the first block's part has a row for every document
        # Stored before the next block is fetched, so that the driver never holds the whole benchmark.
        part = stage(part, "block-hits")
        found = part if found is None else found.unionByName(part)
        block, following = following, next(blocks, None)
    joined = found.groupBy("row").agg(F.any_value("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                                      F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return joined.drop("row")


def covered_words(ranges: str) -> Column:
    """How many words lie in sorted ranges, which may overlap."""
    return F.aggregate(F.col(ranges), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")), lambda s, r: F.struct(
        (s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(s["to"], r["start"]))).alias("n"),
        F.greatest(s["to"], r["end"]).alias("to")), lambda s: s["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, all columns unchanged."""
    blocks = _blocks(benchmark, BLOCK_WORDS)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    for block in blocks:
        rows = docs.select(F.struct(*columns).alias("row"), F.col("text").cast("string"))
        docs = _scan_block(rows, block).where(F.size("ranges") == 0).select("row.*")
    return docs
