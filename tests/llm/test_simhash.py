import random

import numpy as np
import xxhash

from gapmart.llm.components import component_roots
from gapmart.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_roots, near_duplicates, trie_pairs


def _components(nodes, linked):
    """Smallest node reachable from each node, by repeated search over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_is_the_majority_of_each_bit():
    text = "The CAT sat\ton  the mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text, 3) == expected
    assert fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_trie_pairs_equal_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 20, 12)
    values = np.unique([int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 20, (20, 2))])
    values = values.astype(np.uint64)
    found = {(int(min(i, j)), int(max(i, j))) for a, b in trie_pairs(values, np.array([0]), 20, 3)
             for i, j in zip(a, b, strict=True)}
    expected = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                if int(values[i] ^ values[j]).bit_count() <= 3}
    assert found == expected


def test_roots_link_fingerprints_within_three_bits(spark):
    rnd = random.Random(5)
    prints = [0, 7]
    for _ in range(40):
        value = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 6)):
            prints.append(value)
            for _ in range(rnd.randint(1, 4)):
                value ^= 1 << rnd.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = fingerprint_roots(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    expected = _components(sorted(set(signed)), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {r.fp: r.root for r in rows} == expected


def test_component_roots_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(500, 500)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(roots[i] == 0 for i in range(1, 31)) and all(roots[i] == 100 for i in range(101, 140))
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "One text.", 5, "a"), (2, "One text.", 6, "b")],
                                 "doc_id long, text string, row_hash int, `row` string")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "One text.", 5, "a")]


def test_a_map_column_is_kept(spark):
    docs = spark.createDataFrame([(1, "One text.", {"a": 1}), (2, "One text.", {"a": 2})], "doc_id long, text string, extra map<string,int>")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "One text.", {"a": 1})]


def test_documents(spark):
    long_text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long_text, 1), (3, long_text + " end", 1), (3, long_text + " end", 1), (9, "Another text altogether.", 2),
            (7, None, 3), (2, "", 3), (None, "Words without an id here.", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (7, 2), (2, 2), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, 9, None]
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0
