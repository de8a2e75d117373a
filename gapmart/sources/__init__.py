"""Readers and stores: CSV results, XLSX roster workbooks, Parquet tables."""

from gapmart.sources.csv import read_csv, read_results_csv
from gapmart.sources.tables import TableStore, publish_views
from gapmart.sources.workbook import decode_sheet, read_roster_workbooks, read_workbooks

__all__ = ["TableStore", "decode_sheet", "publish_views", "read_csv", "read_results_csv",
           "read_roster_workbooks", "read_workbooks"]
