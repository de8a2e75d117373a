import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gapmart.llm import decontamination
from gapmart.llm.decontamination import Scanner, benchmark_hits, covered_words, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        for i in range(max(1, len(item) - 9) if item else 0):
            window = item[i:i + 10]
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item_id)
    return len(words), len(hit), found - {None}


text = st.lists(st.sampled_from(["a", "B", "ab", "é", "a-b", " ", "1", "\n"]), max_size=40).map(" ".join)


@given(text, st.lists(text, max_size=4))
@settings(max_examples=200, deadline=None)
def test_scan_equals_brute_force(document, items):
    items = [(str(i) if i else None, t) for i, t in enumerate(items)]
    found = Scanner(items).scan(document)
    assert (found.n_words, sum(b - a for a, b in found.ranges), found.items) == _brute(document, items)


def test_documents(spark):
    question = "What is the tallest of the three hills beside the old river town?"
    items = [("q1", question), ("q2", "Short answer"), ("q3", None), ("q4", " ?! "), (None, "nothing of note")]
    rows = [(1, "Intro. " + question.upper() + " End.", 1), (2, "A short, ANSWER here", 2), (3, "shorts answer", 3),
            (4, None, 4), (2, "A short, ANSWER here", 2), (None, "nothing of note", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted(((i, *_brute(t, items)) for i, t, _ in rows), key=str)
    for block_words in (1000, 1):
        hits = benchmark_hits(docs, benchmark, block_words).withColumn("n_hit", covered_words("ranges")).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, set(r["items"])) for r in hits), key=str) == expected
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["items"] for r in kept.collect()) == [3, 4]
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert benchmark_hits(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_few_blocks_of_the_benchmark_are_held_at_once(spark, monkeypatch):
    blocks, stage, held, most = decontamination._blocks, decontamination.stage, [], []

    def fetched(*args):
        for block in blocks(*args):
            held.append(block)
            most.append(len(held))
            yield block

    def stored(rows, label):
        table = stage(rows, label)
        if label == "block-hits":
            held.pop(0)
        return table

    monkeypatch.setattr(decontamination, "_blocks", fetched)
    monkeypatch.setattr(decontamination, "stage", stored)
    benchmark = spark.createDataFrame([(f"q{i}", f"word{i}") for i in range(5)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "word0 word4"), (2, "none")], "doc_id long, text string")
    found = {r.doc_id: r["items"] for r in benchmark_hits(docs, benchmark, 1).collect()}
    assert found == {1: ["q0", "q4"], 2: []} and len(most) >= 5 and max(most) == 2
