import random

import numpy as np

from gapmart.llm.language import fit, gram_presence, identify_languages, predict

# Made-up words in four spellings stand for languages.
WORDS = {"en": ["the", "thing", "with", "wash", "ough"], "de": ["schön", "nicht", "und", "zeit", "größe"],
         "fr": ["été", "eaux", "que", "où", "çois"], "es": ["ción", "año", "que", "los", "llar"]}


def test_kernel_counts_common_grams():
    a, b = gram_presence(["abab", "ab"])
    # "abab" holds a b ab ba aba bab abab, "ab" holds a b ab.
    assert np.isclose(a @ b, 3 / np.sqrt(7 * 3)) and np.isclose(a @ a, 1)
    assert not gram_presence([""]).any()


def test_very_long_texts_keep_their_language():
    rnd = random.Random(3)

    def text(often, words):
        # Made-up words: all languages use all letters, each prefers some.
        letters = rnd.choices(often * 3 + "abcdefghijklmnopqrstuvwxyz", k=6 * words)
        return " ".join("".join(letters[i:i + 6]) for i in range(0, len(letters), 6))

    often = {"xa": "aeiourst", "xb": "bdglmnop", "xc": "cfhjkqvz"}
    model = fit([(text(of, 100), lang) for lang, of in often.items() for _ in range(40)], 20)
    found, scores = predict(model, [text(of, words) for of in often.values() for words in (580, 150_000)])
    assert found == ["xa", "xa", "xb", "xb", "xc", "xc"]
    assert np.abs(scores[::2] - scores[1::2]).max() < 0.1


def test_held_out_texts_get_their_language(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(rnd.choice(WORDS[lang]) for _ in range(rnd.randint(5, 80))), lang)
            for i, lang in enumerate(rnd.choices(list(WORDS), k=400))]
    odd = [(900, None, "en"), (901, "", None), (902, "12 ½² !", "en"), (903, "the thing with", None), (None, "nicht und zeit", "de")]
    docs = spark.createDataFrame(rows + odd + rows[:1], "doc_id long, text string, lang string")
    found = identify_languages(docs).collect()
    truth = {i: lang for i, _, lang in rows}
    unseen = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(found) == len(rows) + 6 and sum(r.lang_pred == truth[r.doc_id] for r in unseen) / len(unseen) > 0.97
    assert {r.doc_id: r.lang_pred for r in found if (r.doc_id or 0) >= 900} == {900: "und", 901: "und", 902: "und", 903: "en"}
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", docs["lang"].substr(9, 1)).where("false")).collect()} == set()
