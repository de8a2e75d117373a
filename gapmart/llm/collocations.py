"""Phrases of two and three words that occur together more than their parts suggest.

Texts are cut into blocks, in which words are small numbers.  Words that occur
often enough get an id for the whole corpus, as short as their number allows.  Phrases
of them are counted in quotient filters: the ids of a phrase are packed and permuted
without loss into a quotient and a remainder, both of which are kept, so counts are
exact and a phrase can be read back.  The filters are sorted, and filters of many
blocks are merged range by range of the quotient.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

UNKNOWN = "und"
#: Words that a task holds before it closes the block of its largest language; one text is never divided.
BLOCK_WORDS = 1 << 21
#: Words whose phrases are counted at a time.
_COUNT_WORDS = 1 << 19
#: Phrases that meet in one range of quotients, at most, before equal ones are merged.
RANGE_PHRASES = 1 << 20
#: Filters are merged as soon as they have so many entries together.
_MERGE_AT = 1 << 19
_SLICE = 1 << 20
_ROWS = 1 << 14

#: A-Z become lower case, a tab is a blank, and the marks between pieces are line ends.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_DROPPED, _BREAK = 0, 1


class _Words(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _words() -> _Words:
    return _Words({b"": _DROPPED, b"\n": _BREAK})


def number_words(text: str, known: _Words) -> np.ndarray:
    """The words of a text as numbers, ``_BREAK`` between pieces and at both ends."""
    data, parts, at = text.encode().translate(_NORMAL), [np.array([_BREAK])], 0
    while at < len(data):  # slices that end with a word bound the memory for long texts
        end = data.find(b" ", at + _SLICE)
        end = len(data) if end < 0 else end
        found = data[at:end].replace(b"\n", b" \n ").split(b" ")
        parts.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
        at = end
    numbers = np.concatenate([*parts, parts[0]])
    return numbers[numbers != _DROPPED].astype(np.int32)


def _number_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of numbered texts: a row with all ``numbers``, and a row per word with its count ``n``."""
    def block_rows(block: int, lang: str, known: _Words, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        numbers = np.concatenate(texts)
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([block]), "lang": pa.array([lang]), "word": pa.nulls(1, pa.string()), "number": pa.nulls(1, pa.int32()),
            "n": pa.nulls(1, pa.int64()), "numbers": pa.array([numbers.tobytes()], pa.binary())})
        counts, words = np.bincount(numbers, minlength=len(known)), list(known)
        for at in range(_BREAK + 1, len(words), _ROWS):
            some, n = pa.array(words[at:at + _ROWS], pa.binary()).cast(pa.string()), counts[at:at + _ROWS]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(n), block)), "lang": pa.array([lang] * len(n)), "word": some,
                "number": pa.array(np.arange(at, at + len(n), dtype=np.int32)), "n": pa.array(n), "numbers": pa.nulls(len(n), pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sizes, languages = TaskContext.get().partitionId() << 36, Counter(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                known, texts = languages.setdefault(lang, (_words(), []))
                texts.append(number_words(text.as_py(), known))
                sizes[lang] += len(texts[-1])
                if sizes.total() >= block_words:
                    largest = max(sizes, key=sizes.get)
                    yield from block_rows(block, largest, *languages.pop(largest))
                    del sizes[largest]
                    block += 1
        for k, (lang, held) in enumerate(languages.items()):
            yield from block_rows(block + k, lang, *held)

    return docs.mapInArrow(cut, "block long, lang string, word string, number int, n long, numbers binary")


class Filter(NamedTuple):
    """Phrases by quotient and remainder, sorted, with their counts."""
    quotient: np.ndarray
    remainder: np.ndarray
    count: np.ndarray


def _mix(remainder: np.ndarray) -> np.ndarray:
    mixed = remainder * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


def permute(first: np.ndarray, rest: np.ndarray, bits: int) -> np.ndarray:
    """The quotient of phrases: the first word's id, moved by a hash of the other ids.

    Together with the remainder ``rest`` it gives the phrase back.
    """
    return first + _mix(rest) & np.uint64((1 << bits) - 1)


def restore(quotient: np.ndarray, rest: np.ndarray, bits: int) -> np.ndarray:
    return quotient - _mix(rest) & np.uint64((1 << bits) - 1)


def merge(filters: list[Filter]) -> Filter:
    """One sorted filter with the counts of equal phrases added."""
    quotient, remainder, count = (np.concatenate(c) for c in zip(*filters, strict=True))
    order = np.lexsort((remainder, quotient))
    quotient, remainder, count = quotient[order], remainder[order], count[order]
    first = np.flatnonzero(np.append(True, (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1]))[:len(order)])
    return Filter(quotient[first], remainder[first], np.add.reduceat(count, first) if len(first) else count)


def count_phrases(ids: np.ndarray, bits: int, starts: int | None = None) -> Filter:
    """All phrases of two and three words in a sequence of ids, in which 0 parts phrases;
    only those that begin with one of the first ``starts`` ids."""
    ids = np.append(ids.astype(np.uint64), np.zeros(2, np.uint64))
    one, two, three = ids[:-2][:starts], ids[1:-1][:starts], ids[2:][:starts]
    pair = (one > 0) & (two > 0)
    triple = pair & (three > 0)
    first = np.concatenate([one[pair], one[triple]])
    rest = np.concatenate([two[pair] << np.uint64(bits), two[triple] << np.uint64(bits) | three[triple]])
    return merge([Filter(permute(first, rest, bits), rest, np.ones(len(first), np.int64))])


def _small(values: np.ndarray) -> bytes:
    """Numbers in one byte each; those of 255 and more follow in full."""
    small = np.minimum(values, 255).astype(np.uint8)
    return small.tobytes() + values[small == 255].astype("<i8").tobytes()


def _read_small(data: bytes, n: int, at: int) -> tuple[np.ndarray, int]:
    """The next ``n`` numbers, and where they end."""
    values = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    large = values == 255
    some = int(large.sum())
    values[large] = np.frombuffer(data, "<i8", some, at + n)
    return values, at + n + 8 * some


def pack(part: Filter, bits: int) -> bytes:
    """A filter as bytes: steps between quotients, counts, remainders in as many bytes as they need."""
    remainders = part.remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-2 * bits // 8)]
    steps = np.diff(part.quotient.astype(np.int64), prepend=0)
    return np.array([len(steps)], "<u4").tobytes() + _small(steps) + _small(part.count) + remainders.tobytes()


def unpack(data: bytes, bits: int) -> Filter:
    n, size = int(np.frombuffer(data, "<u4", 1)[0]), -(-2 * bits // 8)
    steps, at = _read_small(data, n, 4)
    count, at = _read_small(data, n, at)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :size] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
    return Filter(np.cumsum(steps).astype(np.uint64), remainders.view("<u8")[:, 0].astype(np.uint64), count)


def _frequent_phrases(blocks: DataFrame, bits: int, ranges: int, min_count: int) -> DataFrame:
    """Ids (``w1``, ``w2``, ``w3``, 0 for none) and count ``a`` of phrases; ``blocks`` has
    ``numbers`` and ``ids``, the corpus ids of the numbers that have one."""
    def ranged(found: Filter) -> pa.RecordBatch:
        # Ranges of equal width, since the permuted quotients are spread evenly.
        borders = np.searchsorted(found.quotient, (np.arange(ranges + 1) * (1 << bits) // ranges).astype(np.uint64)).tolist()
        rows = [(k, pack(Filter(*[c[a:b] for c in found]), bits)) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["range", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, known in zip(batch.column(0), batch.column(1), strict=True):
                numbers = np.frombuffer(numbers.as_py(), np.int32)
                ids = np.zeros(int(numbers.max(initial=0)) + 1, np.int64)
                pairs = known.values.flatten() if known.is_valid else None
                if pairs:
                    ids[np.asarray(pairs[0])] = np.asarray(pairs[1])
                for at in range(0, len(numbers), _COUNT_WORDS):
                    # Two more words end the phrases that start here, and those that start there are left to the next part.
                    yield ranged(count_phrases(ids[numbers[at:at + _COUNT_WORDS + 2]], bits, _COUNT_WORDS))

    def frequent(filters: list[Filter]) -> pa.RecordBatch:
        found = merge(filters) if filters else Filter(*[np.empty(0, np.uint64)] * 2, np.empty(0, np.int64))
        often = found.count >= min_count
        rest, mask = found.remainder[often], np.uint64((1 << bits) - 1)
        columns = [restore(found.quotient[often], rest, bits), rest >> np.uint64(bits), rest & mask, found.count[often]]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["w1", "w2", "w3", "a"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, filters, new = None, [], 0
        for batch in batches:
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if k != at:
                    yield frequent(filters)
                    at, filters, new = k, [], 0
                filters.append(unpack(data.as_py(), bits))
                new += len(filters[-1].count)
                if new >= _MERGE_AT:
                    filters, new = [merge(filters)], 0
        yield frequent(filters)

    parts = blocks.select("numbers", "ids").mapInArrow(count, "range long, filter binary")
    return parts.repartition("range").sortWithinPartitions("range").mapInArrow(combine, "w1 long, w2 long, w3 long, a long")


def _with_ids(words: DataFrame) -> tuple[DataFrame, int]:
    """``words``, stored, with a gapless ``id`` from 1 on, and their number."""
    at = F.monotonically_increasing_id()
    words = stage(words.select("*", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("at")), "words")
    parts = words.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row for each task that stored words
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (words.join(F.broadcast(parts), "part").withColumn("id", F.col("at") + F.col("before") + 1).drop("part", "at", "before"),
            words.count())


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50,
                 block_words: int = BLOCK_WORDS, range_phrases: int = RANGE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``) by score.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases lie within
    such a piece and occur ``min_count`` times or more.  A phrase that is cut into a part that
    occurs ``l`` times and one that occurs ``r`` times has the score a²/(l·r) in millionths, ``a``
    being its own count; its lowest-scoring cut counts.  A phrase goes when at least
    ``absorbed_percent`` of its occurrences lie in one longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  A null text is empty, a null language is ``und``.  Equal
    scores are ordered by count, then by the phrase's bytes.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    numbered = stage(_number_blocks(texts, block_words), "numbered-words")
    vocabulary = numbered.where("word is not null")
    counted = stage(vocabulary.groupBy("lang", "word").agg(F.sum("n").alias("f")), "word-counts")
    sizes = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    words, n_words = _with_ids(counted.where(F.col("f") >= min_count))
    words = stage(words, "frequent-words")
    bits = max(1, n_words.bit_length())
    total = sizes.agg(F.sum("n")).first()[0] or 0
    ids = vocabulary.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("number", "id")).alias("ids"))
    blocks = numbered.where("numbers is not null").select("block", "numbers").join(ids, "block")
    phrases = stage(_frequent_phrases(blocks, bits, 2 * total // range_phrases + 1, min_count), "phrases")

    def named(k: int) -> DataFrame:
        return words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"), *["lang"] * (k == 1))

    pairs = phrases.where("w3 = 0").drop("w3")
    triples = phrases.where("w3 > 0")
    inside = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
    longer = inside.select("p.*", "a").groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    pairs = stage(pairs.join(longer, ["w1", "w2"], "left").join(named(1), "w1").join(named(2), "w2"), "pairs")
    front = pairs.select("w1", "w2", "lang", "word1", "word2", "f1", F.col("a").alias("a12"))
    back = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("f2").alias("f3"), F.col("a").alias("a23"))
    triples = triples.join(front, ["w1", "w2"]).join(back, ["w2", "w3"])

    def score(left: str, right: str) -> Column:
        a, b, c = (f"cast({x} as decimal(18,0))" for x in ("a", left, right))
        return F.struct(F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({b} * {c})").alias("score"), F.expr(left).alias("l"), F.expr(right).alias("r"))

    kept = pairs.where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))).select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", score("f1", "f2").alias("cut"))
    one, two = score("f1", "a23"), score("a12", "f3")
    scored = kept.unionByName(triples.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                                             F.when(two["score"] < one["score"], two).otherwise(one).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
