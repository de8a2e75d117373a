"""CSV and XLSX readers, and the table store's replace semantics."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gapmart.plans import runners
from gapmart.plans.schema import ENROLLMENT
from gapmart.sources.csv import read_csv, read_results_csv
from gapmart.sources.tables import TableStore
from gapmart.sources.workbook import decode_sheet, read_roster_workbooks
from tests import fixtures

HEADER = ("full_code,school_name,district_name,education_agency_type,indicator_subtype,grade_level,"
          "report_subgroup,advanced,proficient,indicator_value,school_year,source_file,published_at")


def test_csv_keeps_codes_blanks_and_nulls(spark, scratch):
    # Made-up rows: a quoted comma, a trailing blank, non-ASCII letters, empty fields.
    lines = [HEADER,
             '12E001007,"OAK, WEST ES",NÚÑEZ,School,ELA ,03,All,10,20,,2024-25,r.csv,2025-08-20T14:30:00Z',
             '12E001007,,,School,Mathematics,3,all,,5,7,2024-25,r.csv,2025-08-20T14:30:00.000001Z']
    path = os.path.join(scratch, "r.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_results_csv(spark, path).collect()
    assert got[0]["full_code"] == "12E001007" and got[0]["grade_level"] == "03"
    assert got[0]["school_name"] == "OAK, WEST ES" and got[0]["district_name"] == "NÚÑEZ"
    assert got[0]["indicator_subtype"] == "ELA " and got[0]["indicator_value"] is None
    assert got[0]["published_at"] == dt.datetime(2025, 8, 20, 14, 30)
    assert got[1]["school_name"] is None and got[1]["advanced"] is None and got[1]["proficient"] == 5.0
    assert got[1]["grade_level"] == "3" and got[1]["report_subgroup"] == "all"
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["grade_level"] == "int"


def test_csv_missing_path_fails_before_work(spark, scratch):
    with pytest.raises(AnalysisException):
        read_results_csv(spark, os.path.join(scratch, "absent.csv"))


def _workbook(path, sheets):
    """A tiny XLSX with shared strings, sparse cells and several sheets."""
    strings = []

    def sidx(s):
        if s not in strings:
            strings.append(s)
        return strings.index(s)

    sheet_xml = []
    for name, rows in sheets:
        body = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    cells.append(f'<c r="{ref}" t="s"><v>{sidx(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            body.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                         f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/s{i + 1}.xml"/>'
                              for i in range(len(sheets))) + "</Relationships>")
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", xml)
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
            f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings) + "</sst>")


ROSTER_HEADER = [f.name for f in ENROLLMENT.fields]


def test_workbooks_read_only_the_named_sheet_with_real_nulls(spark, scratch):
    r1 = ["2024-25", "01I001 ", 105, "NORTH", "ALDER ELEMENTARY", 10, None, 0, 0, 0, 0, 0, 0, 0, -1]
    r2 = ["2024-25", "02I002", None, "SOUTH", "DISTRICT VIRTUAL PROGRAM", 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    _workbook(os.path.join(scratch, "a.xlsx"), [("Read Me", [["x"], ["not roster"]]),
                                               ("School Totals by Grade", [ROSTER_HEADER, r1])])
    _workbook(os.path.join(scratch, "b.xlsx"), [("School Totals by Grade", [ROSTER_HEADER, r2, r2])])
    df = read_roster_workbooks(spark, os.path.join(scratch, "*.xlsx"))
    got = sorted(df.collect(), key=lambda r: r["district_code"])
    assert len(got) == 3
    assert got[0]["district_code"] == "01I001 " and got[0]["school_code"] == 105.0
    assert got[0]["gr_04"] is None and got[0]["gr_12"] == -1
    assert got[1]["school_code"] is None and got[1]["gr_12"] == 10
    assert df.where(F.col("gr_04") > 0).count() == 2  # a NULL count is never > 0
    assert dict(df.dtypes)["gr_03"] == "bigint" and dict(df.dtypes)["school_code"] == "double"


def test_decode_sheet_without_the_sheet_gives_nothing(scratch):
    path = os.path.join(scratch, "c.xlsx")
    _workbook(path, [("Other", [["a"], ["b"]])])
    with open(path, "rb") as fh:
        assert list(decode_sheet(fh.read(), "School Totals by Grade", ENROLLMENT)) == []


def test_a_failed_write_leaves_the_whole_old_table(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace_table(spark.range(5), "numbers")
    reader = store.read("numbers")
    some_fail = spark.range(0, 100, 1, 10).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_table(some_fail, "numbers")
    assert store.read("numbers").count() == 5
    assert store.replace_table(spark.range(7), "numbers").count() == 7
    assert reader.count() == 5 and TableStore(spark, store.root).read("numbers").count() == 7


def test_smoke_checks_report_a_missing_table(spark, scratch):
    a, _ = fixtures.tables(spark)
    a.write.parquet(os.path.join(scratch, "assessments.parquet"))
    found = {r["label"]: r["passed"] for r in runners.verify_smoke_checks(spark, scratch).collect()}
    assert len(found) == 20 and {label for label, passed in found.items() if passed} == {
        "layer_counts.present: raw_assessments", "layer_counts.present: stg_assessments"}
