"""Near-duplicate documents by SimHash and a binary trie self-join.

Equal fingerprints are collapsed first, so groups of copies cost one row.  The
distinct ones are cut into five blocks of bits: two that differ in at most three
bits agree on two whole blocks, hence they meet below one node of the trie that
starts with these two blocks.  Inside such a subtree, pairs of nodes are walked
down together; a pair collects an error wherever its branches differ and is
dropped once it has more errors than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmart.llm.components import component_roots
from gapmart.sources.tables import stage

MAX_BITS = 3
_WIDTHS = (13, 13, 13, 13, 12)
_SHIFTS = (51, 38, 25, 12, 0)
#: Two blocks that agree: with at most three errors in five blocks, one such pair always exists.
_AGREE = tuple(combinations(range(5), 5 - MAX_BITS))
_REST_BITS = 39
_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 (seed 42) of all word shingles."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    parts = [found[i:] for i in range(shingle_words)] if len(found) >= shingle_words else [[w] for w in found]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in zip(*parts, strict=False)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` holds ``text`` last; it is replaced by ``fp``, the fingerprint as a signed long."""
    kept = docs.columns[:-1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(len(kept))),
                                dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*kept, "fp"])

    schema = docs.select(*kept, F.lit(0).cast("long").alias("fp")).schema
    return docs.mapInArrow(add, schema)


def _bucket(fp: Column) -> Column:
    """A number for each pair of agreeing blocks and their bits."""
    def bits(block: int) -> Column:
        return F.shiftrightunsigned(fp, _SHIFTS[block]).bitwiseAND((1 << _WIDTHS[block]) - 1)
    return F.array(*[F.shiftleft(F.lit(k).cast("long"), 26) + F.shiftleft(bits(a), 13) + bits(b)
                     for k, (a, b) in enumerate(_AGREE)])


def _other_bits(fp: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    rest = np.zeros(len(fp), np.uint64)
    for k, agree in enumerate(_AGREE):
        of = (bucket >> 26) == k
        for block in set(range(5)) - set(agree):
            width, shift = np.uint64(_WIDTHS[block]), np.uint64(_SHIFTS[block])
            rest[of] = rest[of] << width | fp[of] >> shift & np.uint64((1 << _WIDTHS[block]) - 1)
    return rest


def trie_pairs(values: np.ndarray, starts: np.ndarray, bits: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values that differ in at most ``budget`` bits, within each trie.

    ``values`` are distinct and sorted within each trie; ``starts`` are the
    tries' first positions.  A node is a range of positions.  The walk is depth
    first in blocks of node pairs, so its memory stays bounded.
    """
    ends = np.append(starts[1:], len(values))
    several = ends - starts > 1
    lo, hi = starts[several], ends[several]
    stack = [(0, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    ones = {}
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        if depth not in ones:
            ones[depth] = np.append(0, np.cumsum(values >> np.uint64(bits - 1 - depth) & np.uint64(1), dtype=np.int64))
        before = ones[depth]
        a, a_end, b, b_end, errors = pairs
        a_mid, b_mid = a_end - before[a_end] + before[a], b_end - before[b_end] + before[b]
        apart = a != b
        pairs = np.concatenate([
            np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors]),
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, apart]], axis=1)
        a, a_end, b, b_end, errors = pairs
        pairs = pairs[:, (a < a_end) & (b < b_end) & (errors <= budget) & ((a != b) | (a_end - a > 1))]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        one, other = pairs[0, single], pairs[2, single]  # nothing branches below: compare what is left at once
        near = np.bitwise_count(values[one] ^ values[other]) <= budget
        if near.any():
            yield one[near], other[near]
        if not single.all():
            stack.append((depth + 1, pairs[:, ~single]))


def _join_roots(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union the trees of ``roots`` over the given links."""
    while True:
        a, b = roots[one], roots[other]
        if (a == b).all():
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _subtree_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all close fingerprints of each bucket: at most one per fingerprint."""
    held = np.empty((2, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        bucket, fp = rows
        values = _other_bits(fp.view(np.uint64), bucket)
        order = np.lexsort((values, bucket))
        bucket, fp, values = bucket[order], fp[order], values[order]
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(fp) else np.empty(0, np.int64)
        roots = np.arange(len(fp))
        for one, other in trie_pairs(values, starts, _REST_BITS, MAX_BITS):
            roots = _join_roots(roots, one, other)
        linked = np.flatnonzero(roots != np.arange(len(fp)))
        return pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[roots[linked]])], ["a", "b"])

    for batch in batches:
        held = np.concatenate([held, np.stack([np.asarray(c) for c in batch.columns])], axis=1)
        whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0  # the last bucket may go on
        if whole >= 1 << 16:
            yield links(np.ascontiguousarray(held[:, :whole]))
            held = held[:, whole:]
    yield links(np.ascontiguousarray(held))


def fingerprint_roots(prints: DataFrame) -> DataFrame:
    """(``fp``, ``root``) of each distinct fingerprint: equal roots mean linked, directly or in steps."""
    distinct = stage(prints.select("fp").distinct(), "fingerprints")
    rows = distinct.select(F.explode(_bucket(F.col("fp"))).alias("bucket"), "fp")
    links = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_subtree_links, "a long, b long")
    roots = component_roots(links)
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    Fingerprints link at ``MAX_BITS`` or fewer differing bits; ``component_id`` is
    the smallest id reachable over links.  Null and blank texts have fingerprint
    zero and link like any other.  Repeated rows share a component; a component
    whose ids are all null has a null ``component_id``.
    """
    prints = stage(with_fingerprints(docs.select("doc_id", F.col("text").cast("string")), shingle_words), "prints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    groups = stage(first.join(fingerprint_roots(prints), "fp"), "print-groups")
    ids = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(ids, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest ``doc_id``,
    with all columns of ``docs`` unchanged.  Rows that are equal throughout count once."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Spark does not hash maps, so they are written out.
    hashed = [F.to_json(c) if "map<" in f.dataType.simpleString() else c for c, f in zip(columns, docs.schema, strict=True)]
    key = F.struct(F.xxhash64(*hashed).alias("h1"), F.xxhash64(F.lit(2), *hashed).alias("h2"))
    rows = docs.select(F.struct(*columns).alias("row"), key.alias("key"))
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "key")
    texts = rows.select(order.alias("order"), F.col("row.text").cast("string").alias("text"))
    prints = stage(with_fingerprints(texts, shingle_words), "prints")
    best = prints.groupBy("fp").agg(F.min("order").alias("order")).join(fingerprint_roots(prints), "fp")
    kept = best.groupBy("root").agg(F.min("order").alias("order")).select("order.key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
