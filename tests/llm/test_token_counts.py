import os

import numpy as np
import pytest

from gapmart.llm.token_counts import attribute_tokens, section_tokens


def test_boundary_tokens_go_to_the_larger_share():
    # Tokens of 2, 3, 2 and 4 bytes; sections of 4, 2, 0 and 5 bytes.
    assert attribute_tokens(np.array([2, 3, 2, 4]), np.array([4, 2, 0, 5])).tolist() == [2, 1, 0, 1]
    assert attribute_tokens(np.array([], int), np.array([0])).tolist() == [0]


def test_counts_add_up(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [None, "", "\n", "One line\nTwo  \n\n\nthree é日本\n", "x" * 5000, "a <|endoftext|> b\nc", "One line\nTwo  \n\n\nthree é日本\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = section_tokens(docs, f"{folder}/byte_bpe_50k.json").collect()
    for i, text in enumerate(texts):
        mine = sorted((r.section, r.start_char, r.n_chars, r.n_tokens, r.doc_tokens) for r in rows if r.doc_id == i)
        encoding = tokenizer.encode(text or "", add_special_tokens=False)
        assert "".join((text or "")[s:s + n] for _, s, n, _, _ in mine) == (text or "")
        assert sum(r[3] for r in mine) == len(encoding.ids) == mine[0][4]
    assert section_tokens(docs.limit(0), f"{folder}/byte_bpe_50k.json").count() == 0
