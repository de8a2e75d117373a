"""Remove byte strings that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else.  The work is split by content, without a suffix array of the
whole corpus:

1. Each string of ``length`` bytes is filed under its anchor, the smallest hash of
   the short seeds inside it.  Equal strings have equal anchors wherever they lie,
   and neighbouring strings mostly share one, so a text becomes a few runs.
2. Runs are counted by anchor.  Copies of a run collapse here: a run that is
   there twice is repeated throughout, and an anchor seen once holds no repeat.
3. Where different runs share an anchor, their texts meet in one task.  Their
   Burrows-Wheeler transform is extended backwards, breadth first, which finds the
   common prefixes of neighbouring suffixes in increasing order; it stops at
   ``length``, and suffixes still joined then start a repeated string.

Seeds and runs are told apart by 64-bit hashes, and a run is known by both together.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

SEED = 64
_BLOCK = 1 << 15
#: Bytes of run texts from which a transform takes no further anchor.
TRANSFORM_BYTES = 1 << 18
#: An anchor with more bytes of run texts is split by string.
CROWD_BYTES = 1 << 21
#: A task hands its runs on when it has so many.
_RUNS_AT_ONCE = 1 << 16
#: ``place`` packs a run's start, its number of strings and the seed's distance from the start.
_RUNS = "row_id long, place long, anchor long, digest long"
_FIELD = 12
_FACTOR = 0x9E3779B97F4A7C15


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED bytes from each position on, by doubling."""
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    found, span, factor = table[data], 1, _FACTOR
    while span < SEED:
        found = found[:-span] * np.uint64(factor) + found[span:]
        span, factor = 2 * span, factor * factor % (1 << 64)
    found = (found ^ found >> np.uint64(29)) * np.uint64(_FACTOR)
    return found ^ found >> np.uint64(32)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def text_runs(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, distance of the seed and anchor of each run of one text."""
    low = np.uint64((1 << 18) - 1)
    for at in range(0, len(data) - length + 1, _BLOCK):
        hashes = _seed_hashes(data[at:at + _BLOCK + length - 1])
        # The low bits hold the position, so the leftmost of equal hashes wins.
        numbered = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        seeds = (_sliding_least(numbered, length - SEED + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        count = np.diff(np.append(first, len(seeds)))
        yield first + at, count, seeds[first] - first, hashes[seeds[first]].view(np.int64)


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = (1 << _FIELD) - 1
    return place >> 2 * _FIELD, place >> _FIELD & low, place & low


def corpus_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all ``texts`` (``row_id``, ``text``)."""
    def run_batch(rows: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], ["row_id", "place", "anchor", "digest"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest
        rows, held = [], 0
        for batch in batches:
            for row_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = (value.as_py() or "").encode()
                for start, count, seed, anchor in text_runs(np.frombuffer(text, np.uint8), length):
                    ends = (start + count + length - 1).tolist()
                    digest = np.array([xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), ends, strict=True)],
                                      np.uint64).view(np.int64)
                    place = start << 2 * _FIELD | count << _FIELD | seed
                    rows.append(np.stack([np.full(len(start), row_id), place, anchor, digest]))
                    held += len(start)
                    if held >= _RUNS_AT_ONCE:
                        yield run_batch(rows)
                        rows, held = [], 0
        if rows:
            yield run_batch(rows)

    return texts.mapInArrow(cut, _RUNS)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the next ``depth`` bytes at least."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key, span = np.zeros(len(data), np.uint64), 8
    for i in range(span):
        key = key << np.uint64(8) | padded[i:i + len(data)]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]), dtype=np.uint64) + np.uint64(1)
        if span >= depth or int(rank.max(initial=0)) == len(data):
            return order
        after = np.append(rank[span:], np.zeros(min(span, len(data)), np.uint64))[:len(data)]
        key, span = rank << np.uint64(32) | after, 2 * span


def repeated_strings(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its next ``length`` bytes also start elsewhere.

    ``data`` ends with a byte that is nowhere else.
    """
    n = len(data)
    order = suffix_order(data, length)
    symbols, codes = np.unique(data[order - 1], return_inverse=True)
    width = max(1, int(len(symbols) - 1).bit_length())
    counts = np.bincount(codes, minlength=len(symbols))
    begin = np.cumsum(counts) - counts  # first suffix that starts with each symbol
    # A wavelet matrix of the transform: it splits a range of rows by symbol.
    zeros, plane = [], codes
    for bit in reversed(range(width)):
        one = plane >> bit & 1 == 1
        zeros.append(np.append(0, np.cumsum(~one)).astype(np.int32))
        plane = np.concatenate([plane[~one], plane[one]])
    place = np.zeros(len(symbols), np.int64)
    first = np.flatnonzero(np.append(True, plane[1:] != plane[:-1]))
    place[plane[first]] = first

    parted = np.zeros(n + 1, bool)  # whether suffixes i - 1 and i differ within the bytes read so far
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        symbol = np.zeros(len(low), np.int64)
        for level in zeros:
            low0, high0 = level[low], level[high]
            low = np.concatenate([low0, level[-1] + low - low0])
            high = np.concatenate([high0, level[-1] + high - high0])
            symbol = np.concatenate([2 * symbol, 2 * symbol + 1])
            some = low < high
            low, high, symbol = low[some], high[some], symbol[some]
        shift = begin[symbol] - place[symbol]
        low, high = low + shift, high + shift
        new = ~parted[high] | ~parted[low]
        low, high = low[new], high[new]
        parted[high] = True
        parted[low] = True
        if not len(low):
            break
    found = np.zeros(n, bool)
    found[order] = ~(parted[:-1] & parted[1:])
    return found


def _run_texts(texts: DataFrame, samples: DataFrame, length: int) -> DataFrame:
    """The text of each of ``samples``, runs of which every one stands for its copies."""
    wanted = samples.groupBy("row_id").agg(F.collect_list(F.struct("place", "anchor", "digest", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, contents = [], []
            for text, found in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                text = text.as_py().encode()
                for run in found:
                    start, count, _ = _unpack(run["place"])
                    contents.append(text[start:start + count + length - 1])
                runs += found
            yield pa.RecordBatch.from_arrays([*[pa.array([r[c] for r in runs], pa.int64()) for c in (
                "anchor", "digest", "place", "n")], pa.array(contents, pa.binary())], ["anchor", "digest", "place", "n", "content"])

    return texts.join(wanted, "row_id").select("text", "runs").mapInArrow(
        cut, "anchor long, digest long, place long, n long, content binary")


def _may_match(rows: list[tuple], length: int) -> list[bool]:
    """Whether a run shares, beside its seed, half of what a string needs with another run.

    A common string holds the seed and ``length - SEED`` more bytes, at least half
    of them on one side.
    """
    half = (length - SEED) // 2
    sides = []
    for anchor, _, place, _, content in rows:
        seed = place & (1 << _FIELD) - 1
        left, right = content[max(0, seed - half):seed], content[seed + SEED:seed + SEED + half]
        sides.append(((anchor, 0, left) if len(left) == half else None, (anchor, 1, right) if len(right) == half else None))
    times = Counter(side for pair in sides for side in pair if side)
    return [any(side and times[side] > 1 for side in pair) for pair in sides]


def _shared_strings(rows: list[tuple], length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, digest, first, end) of the strings in each run that other runs hold, too."""
    rows = [row for row, may in zip(rows, _may_match(rows, length), strict=True) if may]
    if not rows:
        return
    contents = [row[4] for row in rows]
    # 0xFE parts the runs and 0xFF ends them; UTF-8 has neither.
    found = repeated_strings(np.frombuffer(b"\xFE".join(contents) + b"\xFF", np.uint8), length)
    at = 0
    for (anchor, digest, *_), content in zip(rows, contents, strict=True):
        mine = found[at:at + len(content) - length + 1]
        at += len(content) + 1
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
        for first, end in edges.reshape(-1, 2).tolist():
            yield anchor, digest, first, end


_PARTS = "anchor long, digest long, first long, end long"


def _transform_anchors(contents: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the runs of each anchor, several anchors at a time."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        found = list(_shared_strings(rows, length))
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "first", "end"])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held >= TRANSFORM_BYTES and row[0] != rows[-1][0]:
                    yield batch_of(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        yield batch_of(rows)

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(transform, _PARTS)


def _count_strings(contents: DataFrame, length: int) -> DataFrame:
    """The same for anchors with more runs than one task should hold: every string
    is counted by its hash, which is aggregated before the shuffle."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest
        for batch in batches:
            for anchor, digest, _, n, content in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                hashes = [xxh3_64_intdigest(content[i:i + length]) for i in range(len(content) - length + 1)]
                size = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * size), pa.array([digest] * size), pa.array([n] * size), pa.array(range(size)),
                     pa.array(np.array(hashes, np.uint64).view(np.int64))], ["anchor", "digest", "n", "first", "string"])

    strings = contents.mapInArrow(split, "anchor long, digest long, n long, first long, string long")
    repeated = strings.groupBy("anchor", "string").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    return strings.drop("n").join(repeated, ["anchor", "string"]).select("anchor", "digest", "first", (F.col("first") + 1).alias("end"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(``row_id``, ``spans``): the bytes [start, end) of each text that repeated strings cover."""
    runs = stage(corpus_runs(texts, length), "runs")
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("lo"), F.max("digest").alias("hi"))
    # Stored, so that the join has a shuffle of its own, which can split the runs of a frequent anchor.
    repeated = stage(anchors.where("n > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("mixed")), "anchors")
    shared = stage(runs.join(repeated, "anchor"), "shared-runs")
    mixed = shared.where("mixed")
    kinds = stage(mixed.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_id", "place")).alias("run"))
                  .select("anchor", "digest", "n", "run.*"), "run-kinds")
    crowd = stage(kinds.groupBy("anchor").agg((F.count(F.lit(1)) * 2 * length > CROWD_BYTES).alias("crowded")), "crowds")
    contents = stage(_run_texts(texts, kinds, length).join(crowd, "anchor"), "run-texts")
    columns = ["anchor", "digest", "place", "n", "content"]
    single = _transform_anchors(contents.where("not crowded").select(*columns), length).unionByName(
        _count_strings(contents.where("crowded").select(*columns), length))
    strings = F.shiftright("place", _FIELD).bitwiseAND((1 << _FIELD) - 1)
    copied = kinds.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), strings.alias("end"))
    start = F.shiftright("place", 2 * _FIELD)
    parts = mixed.join(single.unionByName(copied), ["anchor", "digest"]).select(
        "row_id", (start + F.col("first")).alias("start"), (start + F.col("end") + length - 1).alias("end"))
    whole = shared.where("not mixed").select("row_id", start.alias("start"), (start + strings + length - 1).alias("end"))
    return parts.unionByName(whole).groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _with_spans(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` (``row``, ``text``) with the spans to remove."""
    # Stored, so that a row keeps its number.
    texts = stage(rows.withColumn("row_id", F.monotonically_increasing_id()), "numbered-texts")
    spans = repeated_spans(texts.select("row_id", "text"), length)
    return texts.join(spans, "row_id", "left").select("row", "text", "spans")


def cut_spans(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """What is left of ``text``, and how many stretches without a gap went."""
    if not spans:
        return text, 0
    kept, at, removed = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not removed:
            kept.append(text[at:start])
            removed += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), removed


def removal_digests(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of each row.

    Every copy goes, the first included.  A null text is empty; texts shorter than
    ``length`` keep all bytes.  Rows that repeat an id and a text are copies of
    each other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = (text.as_py() or "").encode()
                kept, removed = cut_spans(text, spans.as_py())
                rows.append((len(text), len(text) - len(kept), removed, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("row"), F.col("text").cast("string"))
    return _with_spans(rows, length).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """All rows of ``docs`` with the repeated strings cut out of ``text``; other columns
    and null texts are unchanged.  A character that a cut splits goes whole."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t.as_py() is None else cut_spans(t.as_py().encode(), s.as_py())[0].decode(errors="ignore")
                     for t, s in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col("text").cast("string"))
    found = _with_spans(rows, length).mapInArrow(cut, rows.schema)
    return found.select("text", *[F.col("row")[c].alias(c) for c in others]).select(*[F.col(f"`{c}`") for c in docs.columns])
