"""Text quality from how well texts compress with good and with bad examples.

Two zstandard dictionaries are trained on labelled text of either class.  A text
is compressed piece by piece with both; the difference of the sizes, relative to
their sum, tells which class it resembles.  A logistic curve, fitted to labelled
texts that the dictionaries have not seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.llm.labelled import PIECES, held_out, training_texts

#: Short pieces, since a text soon teaches the compressor more than a dictionary does.
PIECE_BYTES = 256
DICTIONARY_BYTES = 112 << 10
_LEVEL = 3


class Model(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _difference(good: bytes, bad: bytes) -> Callable[[str], float]:
    """Compressed size with the bad dictionary minus that with the good one, over their sum."""
    import zstandard as zstd

    def sizes(content: bytes) -> Callable[[bytes], bytes]:
        dictionary = zstd.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=_LEVEL)
        return zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress

    with_good, with_bad = sizes(good), sizes(bad)

    def difference(text: str) -> float:
        pieces = _pieces(text)
        a, b = sum(len(with_good(p)) for p in pieces), sum(len(with_bad(p)) for p in pieces)
        return (b - a) / (a + b) if pieces else 0.0

    return difference


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - 1e-3 * weights
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves when they are too few to train one."""
    import zstandard as zstd

    pieces = [p for text in texts for p in _pieces(text)]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstd.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def fit(examples: list[tuple[str, int]]) -> Model | None:
    """A model from (text, label 0 or 1), or None unless both labels occur twice."""
    parts = {label: [text for text, of in examples if of == label] for label in (0, 1)}
    if min(map(len, parts.values())) < 2:
        return None
    good, bad = _dictionary(parts[1][::2]), _dictionary(parts[0][::2])
    difference = _difference(good, bad)
    unseen = [(difference(text), label) for label, texts in parts.items() for text in texts[1::2]]
    x, y = np.array(unseen, dtype=float).T
    return Model(good, bad, *_logistic(x, y))


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000, threshold: float = 0.3,
                  pieces_per_text: int = PIECES) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The model learns from at
    most ``per_label`` documents of each label outside the held-out fold, and of a
    long one from ``pieces_per_text`` pieces of 1,024 characters over its whole
    length; every whole text is scored.  Null and empty texts get the score of a text that
    compresses alike with both dictionaries.  Without examples of both labels
    every score is 0.5.
    """
    model = fit(training_texts(docs.select("doc_id", "text"), labels.select("doc_id", F.col("quality").cast("int").alias("label")),
                               per_label, pieces_per_text))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        difference = _difference(known.good, known.bad) if known else None
        for batch in batches:
            found = np.array([difference(t.as_py() or "") if known else 0.0 for t in batch.column(2)], dtype=float)
            slope, offset = (known.slope, known.offset) if known else (0.0, 0.0)
            scores = 1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")
