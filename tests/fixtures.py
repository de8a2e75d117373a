"""A hand-checked example: six roster rows and seventeen result rows.

Names, codes and values are made up for the tests.  The last seven result
rows are out of scope and must not change the mart.
"""

from __future__ import annotations

import datetime as dt

from gapmart.plans.schema import ASSESSMENTS, ENROLLMENT

YEAR = "2024-25"
PUBLISHED = dt.datetime(2025, 8, 20, 14, 30)


def roster_rows():
    # district, site, grades 3..8 (grades 9..12 unused)
    rows = [
        ("01I001", 105.0, 10, 30, 0, 0, 0, 0),
        ("02I002", 105.0, 20, 20, 0, 0, 0, 0),
        ("02I002", 5.0, None, 0, 0, 30, 10, 10),
        ("03C003", 110.0, 4, 5, 0, 0, 0, 0),
        ("03C003", 705.0, 0, 0, 0, 0, 0, 0),
        ("03C003", None, 9, 9, 9, 9, 9, 9),
    ]
    return [(YEAR, d, s, "DISTRICT", "SITE", *g, 0, 0, 0, 0) for d, s, *g in rows]


def result_rows():
    rows = [
        ("01I001105", "ALDER ES", "NORTH", "School", "ELA", "03", "All", 10, 10, 77),
        ("01I001105", "ALDER ES", "NORTH", "School", "ELA", "04", "All", 20, 40, None),
        ("01I001105", "ALDER ES", "NORTH", "School", "Mathematics", "03", "All", 0, 0, 77),
        ("01I001105", "ALDER ES", "NORTH", "School", "Mathematics", "04", "All", 15, 25, 77),
        ("02I002105", "BIRCH ES", "SOUTH", "School", "ELA", "03", "All", 5, 25, 77),
        ("02I002105", "BIRCH ES", "SOUTH", "School", "Mathematics", "03", "All", None, 25, 77),
        ("02I002005", "CEDAR MS", "SOUTH", "School", "ELA", "06", "All", 10, 0, 77),
        ("02I002005", "CEDAR MS", "SOUTH", "School", "Mathematics", "06", "All", 50, 50, 77),
        ("02I002005", "CEDAR MS", "SOUTH", "School", "Mathematics", "07", "All", 20, 40, 77),
        ("02I002005", "CEDAR MS", "SOUTH", "School", "Mathematics", "08", "All", 20, None, 77),
        ("01I001105", "ALDER ES", "NORTH", "School", "ELA", "03", "Group A", 45, 45, 77),
        ("01I001105", "ALDER ES", "NORTH", "School", "Science", "04", "All", 45, 45, 77),
        ("01I001105", "ALDER ES", "NORTH", "School", "ELA", "All", "All", 45, 45, 77),
        ("01I001105", "ALDER ES", "NORTH", "School", "ELA", "05", "All", 45, 45, 77),
        ("03C003705", "ELM HS", "EAST", "School", "ELA", "HS", "All", 45, 45, 77),
        ("03C003110", None, "EAST", "District", "ELA", "03", "All", 45, 45, 77),
        ("00", None, None, "State", "ELA", "03", "All", 45, 45, 77),
    ]
    out = []
    for code, sn, dn, agency, subj, grade, sub, adv, prof, iv in rows:
        out.append((code, sn, dn, agency, subj, grade, sub,
                    None if adv is None else float(adv), None if prof is None else float(prof),
                    None if iv is None else float(iv), YEAR, "results_2025_annual.csv", PUBLISHED))
    return out


def tables(spark):
    return (spark.createDataFrame(result_rows(), ASSESSMENTS),
            spark.createDataFrame(roster_rows(), ENROLLMENT))


EXPECTED_MART = [
    (YEAR, "01I001105", "ELA", "ALDER ES", "NORTH", 2, 2, 50.0, 40, 40, "Complete"),
    (YEAR, "01I001105", "Math", "ALDER ES", "NORTH", 2, 2, 30.0, 40, 40, "Complete"),
    (YEAR, "02I002105", "ELA", "BIRCH ES", "SOUTH", 1, 2, 30.0, 20, 40, "Partial"),
    (YEAR, "02I002105", "Math", "BIRCH ES", "SOUTH", 0, 2, None, None, 40, "No Data"),
    (YEAR, "02I002005", "ELA", "CEDAR MS", "SOUTH", 1, 3, 10.0, 30, 50, "Severely Suppressed"),
    (YEAR, "02I002005", "Math", "CEDAR MS", "SOUTH", 2, 3, 90.0, 40, 50, "Partial"),
    (YEAR, "03C003110", "ELA", None, None, 0, 2, None, None, 9, "No Data"),
    (YEAR, "03C003110", "Math", None, None, 0, 2, None, None, 9, "No Data"),
]
