"""Prefix trie of conversations: which openings many conversations share.

Every distinct sequence of first turns is a node, and the empty one is the root.
Totals over subtrees come from a rollup in depth bands: a node adds its figures to
those of its ancestors that lie in the same band of ``BAND`` depths only.  The
tops of the bands, with these sums, form a trie that is ``BAND`` times
lower; it is rolled up in the same way, and the completed totals of each top are
then handed to its ancestors in the band above.  So no node is multiplied by more than
``BAND``, and the number of rounds is a logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

BAND = 32
#: Ids of 4,096 successive numbers are written to one string before a node's list is hashed.
_ID_BITS = 12
_PART_BITS = 33  # of monotonically_increasing_id, below the partition's number
_KEY = ["k1", "k2"]


def number_turns(turns: DataFrame) -> DataFrame:
    """The path of each conversation: ``conv_id``, ``depth`` from 1, the node there
    (``k1``, ``k2``), its parent (``p1``, ``p2``), ``n_bytes`` of the turn and whether it is the ``last``.

    Turns are sorted over ranges, so that a very long conversation is split as well:
    what a part of it needs to know of the parts before is one row for each part.
    """
    said = F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(said, F.lit(1)).alias("h1"), F.xxhash64(F.lit(2), said).alias("h2"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("h1"), F.asc("h2"), F.asc("row")]
    at = F.monotonically_increasing_id()
    rows = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.shiftright(at, _PART_BITS).alias("part"), at.alias("at"), "h1", "h2", "n_bytes"), "turns")

    of_conversation = Window.partitionBy("conv_id").orderBy("part")
    before = of_conversation.rowsBetween(Window.unboundedPreceding, -1)
    # At most two rows for each border between parts.
    split = (rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                     F.lead("part").over(of_conversation).isNotNull().alias("goes_on"))
             .where("earlier > 0 or goes_on"))
    run = Window.partitionBy("conv_id", "part").orderBy("at")
    placed = rows.join(F.broadcast(split), ["conv_id", "part"], "left").select(
        "conv_id", "part", "at", "n_bytes", "h1", "h2",
        (F.row_number().over(run) + F.coalesce("earlier", F.lit(0))).alias("depth"),
        (F.lead("at").over(run).isNull() & ~F.coalesce("goes_on", F.lit(False))).alias("last"))
    # A turn's mark depends on its depth, so the exclusive or of the marks names the sequence.
    marked = placed.withColumns({"h1": F.xxhash64("depth", "h1"), "h2": F.xxhash64("h2", "depth")})
    marked = stage(marked.withColumns({"k1": F.bit_xor("h1").over(run), "k2": F.bit_xor("h2").over(run)}), "paths")
    carried = (marked.join(F.broadcast(split.select("conv_id", "part")), ["conv_id", "part"])
               .groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("c1"), F.bit_xor("h2").alias("c2"))
               .select("conv_id", "part", *[F.bit_xor(c).over(before).alias(c) for c in ("c1", "c2")]))
    whole = marked.join(F.broadcast(carried), ["conv_id", "part"], "left")

    def key(k: str, c: str) -> Column:
        return F.col(k).bitwiseXOR(F.coalesce(c, F.lit(0).cast("long")))

    return whole.select("conv_id", F.col("depth").cast("long"), key("k1", "c1").alias("k1"), key("k2", "c2").alias("k2"),
                        key("k1", "c1").bitwiseXOR(F.col("h1")).alias("p1"), key("k2", "c2").bitwiseXOR(F.col("h2")).alias("p2"),
                        "n_bytes", "last")


def subtree_totals(paths: DataFrame, nodes: DataFrame, deepest: int) -> DataFrame:
    """``leaves`` and ``saved`` summed over the subtree of each node, its top included.

    ``paths`` (``conv_id``, ``depth``, key) has the nodes of each conversation;
    ``nodes`` has (``conv_id``, ``depth``, key, ``leaves``, ``saved``), where ``conv_id`` is any member.
    """
    band, place = F.floor(F.col("depth") / BAND), (F.col("depth") % BAND).cast("int")
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    # Joined to one conversation for each node: its part of the path has at most BAND nodes.
    bands = stage(paths.groupBy("conv_id", band.alias("band")).agg(
        F.array_sort(F.collect_list(F.struct("depth", *_KEY))).alias("path")), "bands")

    def to_ancestors(rows: DataFrame, path: Column) -> DataFrame:
        above = rows.join(bands, ["conv_id", "band"]).select(F.explode(path).alias("up"), "leaves", "saved")
        return above.select("up.*", "leaves", "saved").groupBy("depth", *_KEY).agg(*sums)

    local = to_ancestors(nodes.withColumns({"band": band, "place": place}), F.slice("path", 1, F.col("place") + 1))
    if deepest < BAND:
        return local.select(*_KEY, "leaves", "saved")
    local = stage(local, "band-totals")
    tops = F.col("depth") % BAND == 0
    lower = nodes.where(tops).select("conv_id", band.alias("depth"), *_KEY).join(
        local.select(*_KEY, "leaves", "saved"), _KEY)
    lower = stage(lower, "band-tops")
    complete = subtree_totals(paths.where(tops).select("conv_id", band.alias("depth"), *_KEY), lower, deepest // BAND)
    complete = stage(complete, "top-totals")
    handed = to_ancestors(lower.select("conv_id", "depth", *_KEY).where("depth > 0").join(complete, _KEY)
                          .select("conv_id", (F.col("depth") - 1).alias("band"), "leaves", "saved"), F.col("path"))
    others = local.unionByName(handed).where(~tops).groupBy(*_KEY).agg(*sums)
    return complete.select(*_KEY, "leaves", "saved").unionByName(others)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``conv_id`` of each node (``k1``, ``k2``).

    Ids are joined to longer strings first; these pass one by one through the
    hash, so a node's list is never held as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (k1, k2) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (k1, k2), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    span = F.shiftright("conv_id", _ID_BITS).alias("span")
    listed = ends.groupBy(*_KEY, span).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return listed.repartition(*_KEY).sortWithinPartitions(*_KEY, "span").select(*_KEY, "ids").mapInArrow(
        digest, "k1 long, k2 long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()], strict=True)],
                                      ["k1", "k2", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists the ``conv_id`` of conversations that may have no turn;
    they belong to the root alone.  Turns are ordered by ``turn``, null first, and equal
    numbers by a hash of what is said.  A null role or text is empty; repeated rows are
    turns of their own.  Rows without a ``conv_id`` are left out.  Without any
    conversation there is no node, not even the root.

    Returns per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``,
    that of its parent (root: null); ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes in its subtree; ``saved_tokens``, the UTF-8 bytes that
    storing each turn of the subtree once would save; ``ends_sha256``, the SHA-256 of the comma-joined
    ids of members that end here.
    """
    zero = F.lit(0).cast("long")
    steps = stage(number_turns(turns), "steps")
    convs = steps.select("conv_id").where("depth = 1").withColumn("last", F.lit(False))
    if conversations is not None:
        convs = convs.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(True).alias("last"))).groupBy("conv_id").agg(F.min("last").alias("last"))
    roots = convs.select("conv_id", "last", *[zero.alias(c) for c in ("depth", *_KEY, "n_bytes")],
                         *[F.lit(None).cast("long").alias(c) for c in ("p1", "p2")])
    paths = steps.unionByName(stage(roots, "roots"))
    found = paths.groupBy("depth", *_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2"), F.min("last").alias("childless"))
    nodes = stage(found, "nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    totals = subtree_totals(paths.select("conv_id", "depth", *_KEY), nodes.select(
        "conv_id", "depth", *_KEY, F.col("childless").cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), deepest)
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    parts = [nodes.drop("childless", "n_bytes"), totals, children, end_digests(paths.where("last").select(*_KEY, "conv_id"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    whole = stage(rows.groupBy(*_KEY).agg(*[F.max(c).alias(c) for c in rows.columns if c not in _KEY]), "trie")
    # Stored on both sides, so that Spark can split the children of a frequent opening.
    parents = whole.where("n_children > 0").select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
