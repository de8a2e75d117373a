from collections import Counter

from gapmart.llm.labelled import training_texts


def test_every_label_gets_its_own_share(spark):
    rows = [(100 * k + i, f"text {k} {i}", f"label {k:02}") for k in range(70) for i in range(20)]
    repeated = [(1, "text 0 1", "label 00")] * 500
    docs = spark.createDataFrame(repeated + rows, "doc_id long, text string, label string")
    for texts in (docs, docs.drop("label")):
        found = training_texts(texts, docs.select("doc_id", "label"), 3)
        assert len(set(found)) == len(found) and Counter(label for _, label in found) == {f"label {k:02}": 3 for k in range(70)}
        assert all(text.split()[1] == str(int(label.split()[1])) for text, label in found)


def test_an_id_with_two_labels_gives_each_its_text(spark):
    docs = spark.createDataFrame([(2, "one", "a"), (2, "two", "b"), (2, None, "c")], "doc_id long, text string, label string")
    assert training_texts(docs, docs.select("doc_id", "label"), 5) == [("one", "a"), ("two", "b")]


def test_long_texts_are_learnt_over_their_whole_length(spark):
    long = "".join(f"{i:06} " for i in range(60_000))
    docs = spark.createDataFrame([(2, long, "a"), (3, "short", "a")], "doc_id long, text string, label string")
    (sample, _), (short, _) = training_texts(docs, docs.select("doc_id", "label"), 5)
    parts = [int(w) for w in sample.split() if len(w) == 6]
    assert short == "short" and sample.startswith(long[:1024]) and sample.endswith(long[-1024:])
    assert max(b - a for a, b in zip(parts, parts[1:], strict=False)) < 1000 and len(sample) < 70_000
    (one, _), _ = training_texts(docs, docs.select("doc_id", "label"), 5, pieces=1)
    assert one == long[:1024]
