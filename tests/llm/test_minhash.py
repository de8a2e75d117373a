import random
import re

import numpy as np
import pytest

from gapmart.llm import minhash
from gapmart.llm.minhash import alike, buckets, shingle_duplicates, shingles

SCHEMA = "doc_id long, text string, node string"


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected_rows(docs):
    """By comparing all pairs."""
    sets = [_set(text) for _, text in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(s), least[find(i)], doc_id == least[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(docs, sets, strict=True)))


@pytest.mark.parametrize("block", [300, minhash.BLOCK_SHINGLES])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rnd = random.Random(8)
    vocabulary = [f"W{i}" for i in range(300)]
    docs, texts = [], []
    for _ in range(30):
        words = rnd.choices(vocabulary, k=rnd.choice([3, 5, 8, 40, 200, 700]))
        for _ in range(rnd.randint(1, 8)):  # a chain of copies, each a little further from the first
            texts.append(rnd.choice([" ", "\n"]).join(words))
            words = [w if rnd.random() > 0.012 else rnd.choice(vocabulary) for w in words] + rnd.choices(vocabulary, k=rnd.randint(0, 1))
    texts += [None, "", " \t", "One", "one", "one two", "x " * 500, "x " * 9]
    docs = list(zip(rnd.sample(range(10_000), len(texts)), texts, strict=True))
    table = spark.createDataFrame([(*d, "y") for d in docs], SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in shingle_duplicates(table).collect()) == expected_rows(docs)


def test_alike_texts_share_a_bucket():
    rng = np.random.default_rng(3)
    for size in (1, 5, 50, 1000):
        for _ in range(200):
            common = rng.integers(0, 1 << 63, 4 * size, dtype=np.uint64) * np.uint64(2)
            a, b = np.unique(common), np.unique(np.append(common, rng.integers(0, 1 << 63, size, dtype=np.uint64)))
            assert alike(a, b, 80) and (buckets(a) == buckets(b)).any()


def test_a_word_across_slices_counts_once():
    text = "word " * 300_000 + "end of it"
    assert len(shingles(text, 4)) == 4 and len(shingles("a" * 3_000_000, 4)) == 1


def test_null_ids_and_empty_table(spark):
    rows = [(None, "the same few words here", "a"), (None, "the same few words here", "b"), (4, "other words than those", "c"), (4, "other words than those", "c")]
    found = [tuple(r) for r in shingle_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == [(4, 1, 4, True), (4, 1, 4, True), (None, 2, None, False), (None, 2, None, False)]
    assert shingle_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wanted_texts_pass_and_most_others_do_not(spark):
    rows = spark.range(-4000, 4000).selectExpr("xxhash64(id) as t1", "id as doc_id")
    wanted = rows.where("doc_id % 50 = 0").select("t1")
    passed = {r["doc_id"] for r in minhash._marked(rows, wanted).collect()}
    assert {i for i in range(-4000, 4000) if i % 50 == 0} <= passed and len(passed) < 170
    assert minhash._marked(rows, wanted.where("false")).count() == 0
