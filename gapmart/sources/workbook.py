"""XLSX workbooks read as a Spark job.

Spark has no spreadsheet source, so the files are listed with the
``binaryFile`` source and decoded on the executors by ``mapInPandas``: each
task opens its workbooks with ``zipfile``, finds the named sheet through the
workbook's relationships, streams the sheet XML with ``iterparse`` and emits
typed Arrow batches.  Files are decoded in parallel; a workbook is the unit
of work, and the rows of a sheet are emitted in bounded chunks.

Cells are typed by the caller's schema: text columns come back as text (a
numeric cell such as 105 gives '105'), doubles and longs are parsed, and an
empty or missing cell is a real NULL, never NaN.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapmart.plans.schema import ENROLLMENT

# The decoder runs in executor Python workers; shipping this module's code by
# value means the workers need only the standard library, pandas and PySpark,
# not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROSTER_SHEET = "School Totals by Grade"
CHUNK_ROWS = 50_000


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(elem) -> str:
    """Concatenated text runs of a string item, skipping phonetic runs."""
    phonetic = {id(t) for r in elem.iter(f"{_MAIN}rPh") for t in r.iter(f"{_MAIN}t")}
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t") if id(t) not in phonetic)


def _sheet_member(zf: zipfile.ZipFile, sheet: str) -> str | None:
    """Archive member of the sheet called ``sheet``, or None when absent."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rel_id = None
    for s in wb.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{_REL}id")
            break
    if rel_id is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(io.BytesIO(zf.read("xl/sharedStrings.xml"))):
        if elem.tag == f"{_MAIN}si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _cell_value(c, strings: list[str]):
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(f"{_MAIN}is")
        return _text_of(is_) if is_ is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return strings[int(v.text)]
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return v.text == "1"
    return float(v.text)


def _iter_rows(zf: zipfile.ZipFile, member: str, strings: list[str]) -> Iterator[list]:
    with zf.open(member) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: dict[int, object] = {}
            pos = 0
            for c in elem.iter(f"{_MAIN}c"):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                cells[idx] = _cell_value(c, strings)
                pos = idx + 1
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]
            elem.clear()


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    return str(v)


def _as_float(v):
    if v is None or v == "":
        return None
    return float(v)


def _as_int(v):
    if v is None or v == "":
        return None
    return int(round(float(v)))


_CONVERT = {T.StringType: _as_text, T.DoubleType: _as_float, T.LongType: _as_int,
            T.IntegerType: _as_int}
_PANDAS = {T.StringType: "object", T.DoubleType: "Float64", T.LongType: "Int64",
           T.IntegerType: "Int32"}


def _frame(rows: list[list], schema: T.StructType) -> pd.DataFrame:
    data = {}
    for i, f in enumerate(schema.fields):
        conv = _CONVERT[type(f.dataType)]
        data[f.name] = pd.array([conv(r[i]) for r in rows], dtype=_PANDAS[type(f.dataType)])
    return pd.DataFrame(data)


def decode_sheet(content: bytes, sheet: str, schema: T.StructType,
                 chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """Rows of one sheet of one workbook, typed by ``schema``, in chunks.

    The first row is the header; columns are matched to the schema by name,
    and schema columns absent from the sheet are NULL.  A workbook without
    the sheet gives no rows.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        member = _sheet_member(zf, sheet)
        if member is None:
            return
        strings = _shared_strings(zf)
        rows = _iter_rows(zf, member, strings)
        header = next(rows, None)
        if header is None:
            return
        names = [_as_text(h) for h in header]
        where = [names.index(f.name) if f.name in names else None for f in schema.fields]
        batch: list[list] = []
        for raw in rows:
            if all(v is None for v in raw):
                continue
            batch.append([raw[j] if j is not None and j < len(raw) else None for j in where])
            if len(batch) >= chunk_rows:
                yield _frame(batch, schema)
                batch = []
        if batch:
            yield _frame(batch, schema)


def read_workbooks(spark: SparkSession, paths: str | list[str], sheet: str,
                   schema: T.StructType) -> DataFrame:
    """Every row of the named sheet across any number of XLSX workbooks.

    Other sheets are never read.  A missing path raises before any work runs.
    """
    files = spark.read.format("binaryFile").load(paths).select("content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_sheet(bytes(content), sheet, schema)

    return files.mapInPandas(decode, schema)


def read_roster_workbooks(spark: SparkSession, paths: str | list[str],
                          sheet: str = ROSTER_SHEET) -> DataFrame:
    """The enrollment roster from its workbooks, with the roster's types."""
    return read_workbooks(spark, paths, sheet, ENROLLMENT)
