import random
import zlib

from gapmart.llm.quality_classifier import score_quality


def _documents():
    rnd = random.Random(2)
    words = ["river", "stone", "garden", "window", "letter", "morning", "under", "quiet", "seven", "bright"]
    for i in range(300):
        text = [rnd.choice(words) for _ in range(rnd.randint(20, 200))]
        good = i % 3 > 0
        yield i, " ".join(text) if good else " ".join(w.upper() + "$$$" for w in text), int(good)


def test_held_out_texts_are_told_apart(spark):
    rows = list(_documents())
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(1000, None, 0.5), (1001, "", 0.5), (None, "a", 0.5), (5, rows[5][1], 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1000, 1), (7000, None)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(rows) + 4 and all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found if r.doc_id is not None)
    truth = {i: q for i, _, q in rows}
    unseen = [r for r in found if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in unseen) / len(unseen) > 0.95


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [(r.score, r.predicted) for r in score_quality(docs, labels).collect()] == [(0.5, 1)]
    assert score_quality(docs.limit(0), labels).count() == 0
