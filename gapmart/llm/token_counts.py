"""Token counts of document sections from one encoding of the whole document.

A tokenizer merges text differently when sections are encoded alone, so each
document is encoded once.  Tokens and sections are then both ranges of the same
text, and an interval join attributes each token.  A token that crosses a
section boundary belongs to the section that holds most of its bytes, and to the
earlier one when these are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmart.llm.tokens import encoder, read_tokenizer, special_tokens, vocabulary_bytes

_SECTIONS = "doc_id long, section long, start_char long, n_chars long, n_tokens long, doc_tokens long"


def attribute_tokens(token_bytes: np.ndarray, section_bytes: np.ndarray) -> np.ndarray:
    """Tokens per section, given the byte lengths of both in text order."""
    if not len(token_bytes):
        return np.zeros(len(section_bytes), np.int64)
    token_ends, section_ends = np.cumsum(token_bytes), np.cumsum(section_bytes)
    starts = token_ends - token_bytes
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    for i in np.flatnonzero(first != last):  # few: tokens that cross a boundary
        among = np.arange(first[i], last[i] + 1)
        held = np.minimum(section_ends[among], token_ends[i]) - np.maximum(section_ends[among] - section_bytes[among], starts[i])
        owner[i] = among[np.argmax(held)]
    return np.bincount(owner, minlength=len(section_bytes))


def section_tokens(docs: DataFrame, tokenizer_path: str, separator: str = "\n") -> DataFrame:
    """One row per section of each document, with its count of tokens.

    Sections end with ``separator``, which they include, so they cover the text
    without gaps and their counts add up to ``doc_tokens``.  ``start_char`` and
    ``n_chars`` are in code points.  A null or empty text has one empty section.
    Repeated rows give repeated sections.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = encoder(shared.value), vocabulary_bytes(shared.value)
        vocabulary |= {token.encode(): i for token, i in special_tokens(shared.value).items()}
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(b) for b in vocabulary]
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                parts = text.split(separator)
                parts = [p + separator for p in parts[:-1]] + [parts[-1]] * (parts[-1] != "" or len(parts) == 1)
                chars = np.array([len(p) for p in parts])
                ids = encode(text)
                tokens = attribute_tokens(lengths[ids], np.array([len(p.encode()) for p in parts]))
                for column, values in zip(columns, (
                        [doc_id] * len(parts), range(len(parts)), np.cumsum(chars) - chars, chars, tokens,
                        [len(ids)] * len(parts)), strict=True):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             [f.split()[0] for f in _SECTIONS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, _SECTIONS)
