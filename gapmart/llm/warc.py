"""Web pages written to and read from WARC archives in a shared folder.

Archives are gzip files with one member per record.  A task streams its records
into archives of its own and reports each finished one; readers open only
reported archives, so what a lost or repeated task leaves behind is never read.
Reading gives a table of chunks: an oversized payload is never held whole, since
each chunk row carries the size and SHA-1 of the payload up to its own end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmart.sources.tables import stage

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
_RECORD_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("target_uri", pa.string()), ("chunk", pa.int64()), ("content", pa.binary()),
                     ("bytes_so_far", pa.int64()), ("sha1_so_far", pa.string()), ("last", pa.bool_())])
_CHUNKS_DDL = ("record_id string, record_type string, refers_to string, target_uri string, chunk long, "
               "content binary, bytes_so_far long, sha1_so_far string, last boolean")


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def page_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """One record per page: of equal payloads of at least ``revisit_bytes``, the
    page with the largest id keeps the payload and the others refer to it."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"),
                           F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    shared = records.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("page_id") < F.col("first"), F.concat(F.lit(_RECORD_ID), F.col("first")))
    return records.join(shared, "sha1", "left").select(
        F.concat(F.lit(_RECORD_ID), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        "url", refers.alias("refers_to"), "sha1", "size", F.when(refers.isNull(), F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``page_records`` below ``folder``; returns the ``archive`` paths."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out, name = None, ""
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                record_id, url, refers_to, sha1, size = (c.as_py() for c in row[:5])
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
                fields = {
                    "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
                    "WARC-Date": date, "WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or ""),
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
                    **({"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _PROFILE} if refers_to else {}),
                    "Content-Type": "application/http; msgtype=response",
                    "Content-Length": len(head) + (0 if refers_to else size)}
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0, filename="") as member:
                    member.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
                                  + "\r\n" + head).encode())
                    content = row[5].as_buffer() if not refers_to else b""
                    for start in range(0, 0 if refers_to else size, CHUNK_BYTES):
                        member.write(content[start:start + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stage(records.mapInArrow(write, "archive string"), "archives")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """The named fields up to the next empty line."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.decode().strip()
    return found


def _record_chunks(stream: gzip.GzipFile, with_content: bool) -> Iterator[tuple]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("an archive has a record without a version line")
        record, at = _fields(stream), stream.tell()
        stream.readline()  # the status line
        http = _fields(stream)
        left = int(record["content-length"]) - (stream.tell() - at)
        named = (record["warc-record-id"].strip("<>"), record["warc-type"],
                 record.get("warc-refers-to", "").strip("<>") or None, record.get("warc-target-uri"))
        if record["warc-type"] == "revisit":
            sha1 = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield (*named, 0, None, int(http["content-length"]), sha1, True)
        else:
            digest, chunk, size = hashlib.sha1(), 0, 0
            while True:
                content = stream.read(min(left, CHUNK_BYTES))
                if left and not content:
                    raise ValueError("an archive ends inside a record")
                left, size = left - len(content), size + len(content)
                digest.update(content)
                yield (*named, chunk, content if with_content else None, size, digest.hexdigest(), not left)
                chunk += 1
                if not left:
                    break
        stream.readline(), stream.readline()


def read_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """The records of all ``archives`` as chunk rows.

    ``chunk`` counts from 0; ``bytes_so_far`` and ``sha1_so_far`` describe the
    payload up to the end of the chunk, so the row marked ``last`` describes it
    whole.  A revisit has one row without content and the figures of the payload
    that it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _record_chunks(stream, with_content):
                        rows.append(row)
                        held += len(row[5] or b"") + 200
                        if held >= 8 * CHUNK_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    # One task an archive: the paths are few bytes, so Spark would else merge them into one task.
    return archives.repartition(max(1, archives.count())).mapInArrow(read, _CHUNKS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _CHUNKS.types, strict=True)],
                                      schema=_CHUNKS)


def archive_pages(pages: DataFrame, folder: str, revisit_bytes: int = 1000, with_content: bool = True) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) to archives and read them back.

    A null html is an empty payload, a null url an empty target.  Rows that repeat
    a page are records of their own.  Pages without an id never refer to another
    page.  An empty table writes no archive.
    """
    return read_archives(write_archives(page_records(pages, revisit_bytes), folder), with_content)


def page_id_of(record_id: str) -> Column:
    """The page id in a column of record ids, or null."""
    return F.nullif(F.substring(F.col(record_id), len(_RECORD_ID) + 1, 40), F.lit("")).cast("long")
