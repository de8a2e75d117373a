import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gapmart.llm import suffix_dedup
from gapmart.llm.suffix_dedup import removal_digests, remove_repeats, repeated_strings


@given(st.binary(max_size=80).map(lambda b: bytes(x % 3 for x in b)), st.integers(1, 12))
@settings(max_examples=300, deadline=None)
def test_transform_equals_counting(data, length):
    data += b"\xff"
    times = Counter(data[i:i + length] for i in range(len(data) - length + 1))
    found = repeated_strings(np.frombuffer(data, np.uint8), length)
    whole = range(len(data) - length + 1)
    assert [bool(found[i]) for i in whole] == [times[data[i:i + length]] > 1 for i in whole]


def _expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        yield len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()


def _texts():
    rnd = random.Random(4)
    new = lambda n: "".join(rnd.choice("abcdé \n日") for _ in range(n))  # noise that stands for prose
    passage, long_text, near = new(260), new(60_000), new(900)
    exact = new(200 - len("é"))
    return [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "cd" * 3000, new(700) + passage + new(300), passage,
            passage + new(90), new(50) + passage[3:] + new(50), long_text, new(40) + long_text[30_000:45_000], near, near,
            near[:400] + "CHANGED" + near[400:], near[:120] + "!" + near[121:], exact, new(3) + exact + new(3),
            *[new(30) + passage[:150] + new(100) for _ in range(20)]]


def test_documents_equal_counting(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, anchor string")
    expected = dict(enumerate(_expected(texts, 200)))
    for limit in (1 << 21, 2000):  # the second sends crowded anchors another way
        monkeypatch.setattr(suffix_dedup, "CROWD_BYTES", limit)
        assert {r.doc_id: tuple(r)[1:] for r in removal_digests(docs.repartition(4)).collect()} == expected


def test_cut_texts_keep_their_columns(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, i, None) for i, t in enumerate(texts)], "text string, doc_id long, row_id string")
    kept = remove_repeats(docs)
    assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert found[0] is None and found[2] == "short" and found[8] == found[13] == "" and len(found) == len(texts)
    assert removal_digests(docs.limit(0)).count() == remove_repeats(docs.limit(0)).count() == 0
