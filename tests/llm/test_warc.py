import hashlib
import tempfile
from collections import defaultdict

import pytest

from gapmart.llm import warc


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="warc-test-")


def test_pages_come_back_whole(spark, folder, monkeypatch):
    long_page = "é<p>WARC/1.1\r\n\r\n" * 70_000  # over one chunk, with text that looks like a record's start
    shared = "<p>" + "x" * 997
    rows = [(1, "http://a", shared, 0), (9, "http://b c\n", shared, 0), (4, None, shared, 0), (2, "u", "short", 0),
            (3, "u", "short", 0), (5, "u", None, 0), (6, "u", long_page, 0), (6, "u", long_page, 0), (None, "u", shared, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int").repartition(3)
    found = warc.archive_pages(pages, folder).withColumn("page_id", warc.page_id_of("record_id"))
    chunks = defaultdict(list)
    last = []
    for r in found.collect():
        if r.page_id == 6:
            chunks[r.chunk].append(r.content)
        if r.last:
            last.append((r.page_id, r.bytes_so_far, r.sha1_so_far, r.record_type, r.refers_to))
    def expected(page_id, html, refers_to=None):
        payload = (html or "").encode()
        return (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)
    assert sorted(last, key=str) == sorted(
        [expected(i, h, "urn:page:9" if h == shared and i in (1, 4) else None) for i, _, h, _ in rows], key=str)
    assert len(chunks) > 1
    assert b"".join(chunks[i][0] for i in sorted(chunks)) == long_page.encode()


def test_empty_table(spark, folder):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder).count() == 0
