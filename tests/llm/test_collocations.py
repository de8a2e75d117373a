import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gapmart.llm.collocations import collocations, count_phrases, merge, pack, restore, unpack

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected_rows(docs, min_count, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, lowered = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for phrase, a in often.items():
            if any(len(q) == 3 and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            cuts = [(10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


def test_filters_give_phrases_back():
    rng = np.random.default_rng(4)
    for bits in (5, 17, 32):
        ids = rng.integers(0, min(1 << bits, 40), 5000) + (1 << bits) - min(1 << bits, 40)
        found = count_phrases(ids, bits)
        again = merge([unpack(pack(found, bits), bits), found])
        phrases = zip(restore(again.quotient, again.remainder, bits).tolist(), again.remainder.tolist(), again.count.tolist(), strict=True)
        expected = Counter()
        for i in range(len(ids) - 1):
            one, two, three = int(ids[i]), int(ids[i + 1]), int(ids[i + 2]) if i + 2 < len(ids) else 0
            if one and two:
                expected[one, two << bits] += 2
                if three:
                    expected[one, two << bits | three] += 2
        assert {(w, rest): n for w, rest, n in phrases} == expected
        assert (np.diff(again.quotient.astype(np.int64)) >= 0).all()


@pytest.mark.parametrize("at_once", [40, 1 << 19])
def test_phrases_equal_those_of_a_plain_count(spark, monkeypatch, at_once):
    monkeypatch.setattr("gapmart.llm.collocations._COUNT_WORDS", at_once)
    rnd = random.Random(6)
    words = ["New", "york", "city", "é", "über", "a", "b", "\x1c", "-", "the"]
    docs = [("".join(rnd.choice(words) + rnd.choice([" ", "  ", "\t", " ", ". ", ",", "\n", "\r"]) for _ in range(rnd.randint(0, 60))),
             rnd.choice(["en", "de", None])) for _ in range(90)]
    docs += [(None, "en"), ("", None), ("new york " * 300, "en"), ("same words here", "fr")] + [("copied text of all", "es")] * 12
    table = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(docs)], SCHEMA).repartition(4)
    for top, sizes in ((2000, {}), (7, {"block_words": 50, "range_phrases": 100})):
        assert sorted(tuple(r) for r in collocations(table, top=top, **sizes).collect()) == expected_rows(docs, 10, top)


def test_tables_without_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "one two", "en", "")], SCHEMA)).count() == 0
