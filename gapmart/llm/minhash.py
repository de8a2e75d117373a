"""Near-duplicate documents by the share of word shingles they have in common.

Equal texts are collapsed first.  One hash of each shingle serves a whole MinHash
signature: its leading bits choose one of ``BINS`` bins, each bin keeps its
smallest hash, and an empty bin borrows from a bin drawn at random for it
(optimal densification).  Texts with an equal band of ``ROWS`` bins share a bucket.
Each bucket has one text as its centre.  The others are compared with the centre of most
of their buckets, on whole sets of shingles, so a family of copies costs one comparison each.  Texts that
buckets connect but that are not linked then, are compared with their whole family, in blocks of
bounded size; so a link between two texts that both differ from the centre is found, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmart.llm.components import component_roots
from gapmart.sources.tables import stage

BINS = 128
#: Two texts that share 80 % of their shingles miss all 32 buckets once in 20 million times.
ROWS = 4
#: Shingles that one task holds at a time, roughly.
BLOCK_SHINGLES = 1 << 19
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SLICE = 1 << 20
#: For each bin the order in which it looks for one that is not empty.
_PROBES = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_TEXT = ["t1", "t2"]
#: Bits that mark wanted texts by their hash; as a table for a broadcast they take 8 MB at most.
_MARKS = 1 << 26


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words make one shingle, none an empty set."""
    from xxhash import xxh3_64_intdigest

    data, parts, at = (text or "").encode().translate(_LOWER), [], 0
    while at < len(data):  # slices that end with a word bound the memory for long texts
        end = data.find(b" ", at + _SLICE)
        end = len(data) if end < 0 else end
        found = data[at:end].split()
        parts.append(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)))
        at = end
    hashes = np.concatenate([*parts, np.empty(0, np.uint64)])
    width = min(words, len(hashes))
    if not width:
        return hashes
    found = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        found = _mix(found ^ hashes[k:k + len(found)]) + np.uint64(k)
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a set that is not empty, gaps filled."""
    bins = (found >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled = np.zeros(BINS, bool)
    least = np.zeros(BINS, np.uint64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    least[bins[first]], filled[bins[first]] = found[first], True
    empty = np.flatnonzero(~filled)
    for probe in _PROBES.T:
        if not len(empty):
            break
        lender = probe[empty]
        lends = filled[lender]
        least[empty[lends]] = least[lender[lends]]
        empty = empty[~lends]
    return least


def buckets(found: np.ndarray) -> np.ndarray:
    """A number for each band of the signature and its content."""
    bands = signature(found).reshape(-1, ROWS)
    number = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        number = _mix(number ^ column) + np.uint64(1)
    return number.view(np.int64)


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the common shingles are ``percent`` of all, at least."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Shingle count and buckets of each row; ``docs`` has ``text`` last."""
    kept = docs.columns[:-1]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(len(kept)):
                own = shingles(text.as_py(), words)
                sizes.append(len(own))
                found.append(buckets(own) if len(own) else own.view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             [*kept, "n_shingles", "buckets"])

    return docs.mapInArrow(sketch, docs.select(*kept, F.lit(0).cast("long").alias("n_shingles"),
                                               F.expr("cast(array() as array<long>)").alias("buckets")).schema)


def _star_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of texts with their centre.  ``texts`` has ``node``, ``text``, its ``centre``, if any, and whether it ``is_centre``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, one, other in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != centre:  # rows mostly come sorted by a
                    centre, own = a, shingles(one.as_py(), words)
                keep.append(alike(own, shingles(other.as_py(), words), percent))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    centres = texts.where("is_centre").select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    others = texts.where("centre is not null").select(F.col("centre").alias("a"), F.col("node").alias("b"), F.col("text").alias("text_b"))
    return others.join(centres, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links_to(held: list[tuple[int, int, np.ndarray]], rows: Iterator[tuple[int, int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links between ``rows`` and ``held`` texts (node, group, shingles) that join two groups.

    The held shingles are sorted once; looking a text up there gives what it shares
    with every held text.
    """
    nodes, groups, sets = zip(*held, strict=True)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(hashes := np.concatenate(sets), kind="stable")
    hashes, owner = hashes[order], np.repeat(np.arange(len(sets)), sizes)[order]
    joined: dict[int, int] = {}

    def find(group: int) -> int:
        while group in joined:
            group = joined[group]
        return group

    for node, group, own in rows:
        first, end = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
        count = end - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        for k in np.flatnonzero(100 * shared >= percent * (sizes + len(own) - shared)).tolist():
            if (one := find(group)) != (other := find(groups[k])):
                joined[max(one, other)] = min(one, other)
                yield node, nodes[k]


def _links_of_others(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that stars have missed.

    ``members`` (``node``, ``n_shingles``, ``family``, ``group``) has families of texts that
    buckets connect, and the linked groups in them.  Texts outside the largest group of their family
    are compared with the whole family, a block of them with a slice of it at a time.
    """
    groups = members.groupBy("family", "group").agg(F.sum("n_shingles").alias("size"))
    families = groups.groupBy("family").agg(F.max(F.struct("size", "group")).alias("most"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    families = stage(families.where("n > 1").select(
        "family", F.col("most.group").alias("largest"), F.ceil((F.col("size") - F.col("most.size")) / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.col("size") / (4 * BLOCK_SHINGLES)).alias("slices")), "families")
    rows = stage(members.join(families, "family"), "family-members")

    def dealt(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    kept = ["family", "node", "group"]
    others = rows.where(F.col("group") != F.col("largest")).select(*kept, dealt("blocks", 1).alias("block"), each("slices").alias("slice"), F.lit(0).alias("side"))
    whole = rows.select(*kept, each("blocks").alias("block"), dealt("slices", 2).alias("slice"), F.lit(1).alias("side"))
    task = ["family", "block", "slice"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                for *key, side, node, group, text in zip(*[c.to_pylist() for c in batch.columns[:-1]], batch.column(6), strict=True):
                    yield key, side, (node, group, shingles(text.as_py(), words))

        for _, of_task in groupby(read(), key=lambda row: row[0]):
            held = []
            for side, rows in groupby(of_task, key=lambda row: row[1]):
                found = (row for _, _, row in rows)
                if side == 0:
                    held = list(found)
                elif held:
                    links = list(_links_to(held, found, percent))
                    yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    pairs = others.unionByName(whole).join(texts, "node").select(*task, "side", "node", "group", "text")
    return pairs.repartition(*task).sortWithinPartitions(*task, "side").mapInArrow(compare, "a long, b long")


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose text is not in ``wanted``, found without moving any text.

    Both have ``t1``, a hash of the text, which sets one of ``_MARKS`` bits.  The more texts are
    wanted, the more others pass as well, so an exact join has to follow.
    """
    slot = F.pmod(F.col("t1"), F.lit(_MARKS)) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    rows = docs.withColumn("part", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "part")
    return rows.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns)


def _linked(nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(``node``, ``root``) of texts that are linked with another."""
    rows = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    centres = rows.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("c"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored, so that the join has a shuffle of its own, which can split the texts of a frequent bucket.
    centres = stage(centres.select("bucket", F.col("c.node").alias("a"), F.col("c.n_shingles").alias("n_a")), "centres")
    stars = stage(rows.join(centres, "bucket").where("node <> a").groupBy("a", F.col("node").alias("b"), "n_a", F.col("n_shingles").alias("n_b"))
                  .agg(F.count(F.lit(1)).alias("shared")), "stars")
    families = stage(component_roots(stars.select("a", "b")), "candidate-families")
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct()).distinct()
    # Each text is compared with one centre, that of most of its buckets, so whole texts are moved once.
    close = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    nearest = stage(stars.where(close).groupBy(F.col("b").alias("node")).agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("centre")), "nearest-centres")
    wanted = families.withColumnRenamed("root", "family").join(nodes.drop("buckets"), "node").join(nearest, "node", "left")
    chosen = nearest.select(F.col("centre").alias("node"), F.lit(True).alias("is_centre")).distinct()
    wanted = stage(wanted.join(chosen, "node", "left"), "candidates")
    docs = _marked(docs, wanted)
    same_row = docs["doc_id"].eqNullSafe(wanted["least"]) & (docs["t1"] == wanted["t1"]) & (docs["t2"] == wanted["t2"])
    found = docs.join(wanted, same_row).select("node", "centre", "is_centre", "copies", "text")
    # Only a text that several rows have can come more than once.
    texts = stage(found.where("copies = 1").unionByName(found.where("copies > 1").dropDuplicates(["node"])).drop("copies"), "texts")

    links = stage(_star_links(texts, words, percent), "star-links")
    groups = component_roots(links).withColumnRenamed("root", "group")
    members = stage(wanted.join(groups, "node", "left").select("node", "n_shingles", "family", F.coalesce("group", "node").alias("group")), "members")
    return component_roots(links.unionByName(_links_of_others(members, texts.select("node", "text"), words, percent)))


def shingle_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when the distinct shingles they share are ``percent`` of all
    that either has.  A-Z count as lower case.  A text of fewer words is one shingle; null and blank
    texts have none and are linked with nothing.  ``component_id`` is the smallest id
    reachable over links, and that row is ``kept``.  Repeated rows share a component; one whose
    ids are all null has a null ``component_id`` and no kept row.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(2), F.col("text")).alias("t2"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = stage(_sketches(docs, shingle_words), "sketches")
    nodes = stage(rows.where("n_shingles > 0").groupBy(*_TEXT).agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n_shingles"), F.max("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    roots = stage(_linked(nodes, docs, shingle_words, percent), "roots")
    named = nodes.select(*_TEXT, "node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = stage(named.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    named = stage(named.join(ids, "root").select(*_TEXT, "component_id"), "text-components")
    found = rows.drop("buckets").join(named, _TEXT, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
