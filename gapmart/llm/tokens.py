"""Byte-level BPE encoding inside tasks, from a published tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

# The split pattern that belongs to this kind of byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_bytes(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes and id of each entry of a byte-level ``tokenizer.json``.

    Such files spell a byte as one character: printable Latin-1 characters stand
    for themselves, the other bytes follow in order from code point 256 on.
    """
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in itself)
    spelled = {chr(b): b for b in itself} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(tokenizer_json)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(spelled[c] for c in entry): i
            for entry, i in model["model"]["vocab"].items() if entry not in special}


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings that the file gives an id of their own wherever they occur."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids; none are added at the start or end.

    tiktoken runs the vocabulary several times faster than the tokenizers
    library and yields the same ids.  It refuses runs of white space that exceed
    its stack, so such a text goes to the tokenizers library.
    """
    import tiktoken

    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=special_tokens(tokenizer_json),
                             mergeable_ranks=vocabulary_bytes(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer
            return np.array(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
