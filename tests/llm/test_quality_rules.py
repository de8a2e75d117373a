import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gapmart.llm.quality_rules import RULES, keep_good, order_rules, quality_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


@given(st.lists(st.text(alphabet="ab é#|\n\t ", max_size=60) | st.none(), min_size=20, max_size=60))
@settings(max_examples=4, deadline=None)
def test_counts_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_counts(docs).collect():
        expected = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_filter_keeps_clean_rows_whole(spark):
    clean = " ".join(f"Word{i} and" for i in range(30))
    rows = [(1, clean, "x"), (1, clean, "x"), (2, "too short", "x"), (3, None, None), (4, clean.upper(), "x"),
            (5, " | ".join(clean.split()), "x"), (6, "again and again " * 20, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    assert sorted(keep_good(docs).collect()) == sorted(map(tuple, rows[:2]))
    assert {r.doc_id for r in quality_counts(docs).where("kept").collect()} == {1}
    assert sorted(order_rules(docs)) == sorted(RULES)
    assert keep_good(docs.limit(0)).count() == 0
