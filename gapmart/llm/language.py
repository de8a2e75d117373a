"""Language identification with a string kernel.

Two texts are alike when they hold the same short byte strings: the kernel
counts the n-grams of one to four bytes that occur in both, however often, and
normalises by how many each has.  Long texts are compared piece by piece, and the
results averaged.  A few landmark texts stand in for the training set (Nyström), on
which one ridge regression per language is solved.  The kernel is linear in the
n-grams' marks, so the solution comes down to one weight per n-gram and language,
and scoring is one matrix product per batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.llm.labelled import PIECES, held_out, training_texts

UNKNOWN = "und"
LONGEST = 4
#: n-grams are told apart by a hash of so many bits.
HASH_BITS = 13
#: A longer text is cut into pieces, since it would hold nearly every n-gram's hash, in any language.
PIECE_BYTES = 4096
RIDGE = 1e-2
_BATCH = 256


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each n-gram for each language


def gram_presence(texts: list[str]) -> np.ndarray:
    """One row per text that marks its n-grams, scaled to length one.

    A text of more than ``PIECE_BYTES`` has the average of the rows of its pieces,
    which are of equal size and together hold all its n-grams.
    """
    rows = np.zeros((len(texts), 1 << HASH_BITS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = np.frombuffer(text.lower().encode(), np.uint8)
        pieces = max(1, -(-len(data) // PIECE_BYTES))
        for k in range(pieces):
            # The n-grams that start in this piece may end in the next.
            piece = data[k * len(data) // pieces:(k + 1) * len(data) // pieces + LONGEST - 1].astype(np.uint32)
            marks = np.zeros(1 << HASH_BITS, np.float32)
            gram = np.zeros(len(piece) + 1, np.uint32)
            for n in range(min(LONGEST, len(piece))):
                gram = (gram[:-1] + np.uint32(n + 1)) * np.uint32(0x01000193) ^ piece[n:]
                marks[gram * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)] = 1
            row += marks / np.sqrt(max(marks.sum(), 1) * pieces ** 2)
    return rows


def fit(examples: list[tuple[str, str]], landmarks_per_language: int) -> Model | None:
    """A model from (text, language), or None without examples."""
    if not examples:
        return None
    languages = sorted({language for _, language in examples})
    place = {language: k for k, language in enumerate(languages)}
    of = np.array([place[language] for _, language in examples])
    chosen = np.concatenate([np.flatnonzero(of == k)[:landmarks_per_language] for k in range(len(languages))])
    landmarks = gram_presence([examples[i][0] for i in chosen])
    balance = len(of) / np.bincount(of)  # each language weighs the same
    left = RIDGE * len(of) * ((landmarks @ landmarks.T).astype(float) + 1e-3 * np.eye(len(chosen)))
    right = np.zeros((len(chosen), len(languages)))
    for start in range(0, len(of), _BATCH):
        part = of[start:start + _BATCH]
        kernel = (gram_presence([text for text, _ in examples[start:start + _BATCH]]) @ landmarks.T).astype(float)
        weighted = balance[part][:, None] * kernel
        left += kernel.T @ weighted
        right += weighted.T @ np.where(part[:, None] == np.arange(len(languages)), 1.0, -1.0)
    return Model(languages, landmarks.T @ np.linalg.solve(left, right).astype(np.float32))


def predict(model: Model | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language of each text, and a score from 0 to 1."""
    if model is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    values = gram_presence([t or "" for t in texts]) @ model.weights
    best, score = values.argmax(axis=1), np.clip((values.max(axis=1) + 1) / 2, 0, 1).astype(float)
    letters = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
    return [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters, strict=True)], np.where(letters, score, 0.0)


def identify_languages(docs: DataFrame, per_language: int = 500, landmarks_per_language: int = 50,
                       pieces_per_text: int = PIECES) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row of ``docs``.

    The model learns from at most ``per_language`` documents of each non-null
    ``lang`` outside the held-out fold, and of a long one from ``pieces_per_text``
    pieces of 1,024 characters over its whole length; every whole text is scored.  A text that is
    null or has no letter gets ``und`` and score 0, and so does every text when no
    language is known.
    """
    known = docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string").alias("label"))
    model = fit(training_texts(known, known.select("doc_id", "label"), per_language, pieces_per_text), landmarks_per_language)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for start in range(0, len(whole), _BATCH):
                batch = whole.slice(start, _BATCH)
                languages, scores = predict(known, batch.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(languages, pa.string()), pa.array(scores)],
                                                 ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(identify, "doc_id long, held_out boolean, lang_pred string, score double")
