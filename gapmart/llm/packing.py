"""Pack documents into fixed-length training sequences.

Shortest-pack-first over the length histogram.  Documents are encoded once and
cut at multiples of the sequence length, so each leaves full pieces and one
shorter rest.  The histogram of piece lengths has at most ``max_tokens`` bars
whatever the corpus, and is all the driver sees: it places lengths longest
first, each time into the shortest open packing pattern, and keeps a count per
pattern.  Every piece then finds its place from its rank among the pieces of its
length, which is computed without gathering a length in one task.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmart.llm.tokens import encoder, read_tokenizer
from gapmart.sources.tables import stage

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "ids array<int>, part int, nth long")
#: A task hands its pieces on when they have so many tokens.
_TOKENS_AT_ONCE = 1 << 19


class Place(NamedTuple):
    """Pieces of one length with ranks from ``first`` on go to consecutive
    sequences from ``sequence`` on, at ``offset``."""
    length: int
    first: int
    sequence: int
    offset: int


def plan_packs(histogram: dict[int, int], max_tokens: int) -> tuple[list[Place], int]:
    """Places for all pieces of a length histogram, and the number of sequences.

    Lengths are placed longest first.  A length goes into the shortest pattern
    that is open; when that has no room, none has, and a new pattern opens that
    holds the length as often as it fits.
    """
    patterns: list[tuple[int, tuple[int, ...], int]] = []  # tokens filled, lengths, sequences
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if patterns and patterns[0][0] + length <= max_tokens:
                filled, lengths, count = heapq.heappop(patterns)
                used = min(left, count)
                if used < count:
                    heapq.heappush(patterns, (filled, lengths, count - used))
                heapq.heappush(patterns, (filled + length, (*lengths, length), used))
                left -= used
            else:
                each = min(left, max_tokens // length)
                heapq.heappush(patterns, (each * length, (length,) * each, left // each))
                left %= each
    places, ranks, sequence = [], defaultdict(int), 0
    for _, lengths, count in patterns:
        offset = 0
        for length in lengths:
            places.append(Place(length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return places, sequence


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.list_(pa.int32()), pa.int32(), pa.int64()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "part", "nth"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def encode_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int,
                  keep_ids: bool) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut at multiples of ``max_tokens``.

    ``nth`` counts the pieces of one length within the task ``part``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start:start + max_tokens]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids),
                                 piece.astype("i4") if keep_ids else None, part, seen[len(piece)]))
                    seen[len(piece)] += 1
                held += len(ids)
                if held >= _TOKENS_AT_ONCE:
                    yield _piece_batch(rows)
                    rows, held = [], 0
        if rows:
            yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048,
                   end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``text``) into sequences.

    Returns one row per piece: its document, ``start`` and ``length`` there, the
    CRC-32 of its ids, the document's token count, its ``sequence_id`` and its
    ``offset`` in that sequence, and with ``keep_ids`` the ids themselves.
    A null or empty text is a document of the end token alone.  Repeated rows and
    null ids are packed like any other row.  An empty table gives no rows.
    """
    pieces = stage(encode_pieces(docs, tokenizer_path, max_tokens, end_id, keep_ids), "pieces")
    per_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    per_task = per_task.select("length", "part", before.alias("before"))
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, _ = plan_packs(histogram, max_tokens)
    places.sort()
    # At most a few places for each length: their number depends on max_tokens alone.
    shared = docs.sparkSession.sparkContext.broadcast(np.array(places, dtype=np.int64).reshape(-1, 4))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        span = int(table[:, 1].max(initial=0)) + 1
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            row = table[np.searchsorted(keys, length * span + np.minimum(rank, span - 1), side="right") - 1]
            out = {n: batch.column(n) for n in batch.schema.names if n != "rank"}
            out |= {"sequence_id": pa.array(row[:, 2] + rank - row[:, 1]), "offset": pa.array(row[:, 3])}
            yield pa.RecordBatch.from_pydict(out)

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    ranked = pieces.join(per_task, ["length", "part"]).select(
        *kept, (F.col("nth") + F.col("before")).alias("rank"))
    schema = ", ".join(f"{c} {'array<int>' if c == 'ids' else 'long'}" for c in [*kept, "sequence_id", "offset"])
    return ranked.mapInArrow(place, schema)
