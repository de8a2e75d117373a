import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapmart.llm.packing import pack_documents, plan_packs

TEXTS = [None, "", "One short text.", "One short text.", "word " * 700, " " * 40, "<|endoftext|> é　ß x\n\n y", "a <|endoftext|> b<|endoftext|>",
         "a b c d e f g"]


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 200), max_size=30))
@settings(max_examples=60, deadline=None)
def test_plan_gives_each_piece_one_place_without_overlap(histogram):
    places, sequences = plan_packs(histogram, 64)
    used, ends = defaultdict(int), defaultdict(list)
    for p in places:
        ends[p.length].append((p.first, p))
    for length, count in histogram.items():
        rows = sorted(ends[length]) + [(count, None)]
        assert rows[0][0] == 0
        for (first, place), (after, _) in zip(rows, rows[1:], strict=False):
            for i in range(after - first):
                used[place.sequence + i] += length
    assert set(used) == set(range(sequences))
    assert max(used.values(), default=0) <= 64


def test_plan_leaves_little_padding():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.minimum(rng.lognormal(5.5, 1.2, 20_000).astype(int) + 1, 2047), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    _, sequences = plan_packs(histogram, 2048)
    assert (lengths * counts).sum() / (sequences * 2048) > 0.99


def test_pieces_hold_every_token_once(spark, tokenizer_path):
    from tokenizers import Tokenizer
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, sequence_id string, length int").repartition(3)
    rows = pack_documents(docs, tokenizer_path, max_tokens=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    got, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        got[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [x for _, piece, _ in sorted(got[i]) for x in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for _, _, n in got[i]} == {len(ids)}
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0


def test_white_space_beyond_the_fast_encoder(tokenizer_path):
    from gapmart.llm.tokens import encoder, read_tokenizer
    encode = encoder(read_tokenizer(tokenizer_path))
    assert len(encode(" " * 1_000_000 + "a")) > 1
