"""The coverage mart worked out row by row in plain Python, to compare queries with."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

SUBJECTS = {"ELA": "ELA", "Mathematics": "Math"}
SERVED = [f"{g:02d}" for g in range(3, 9)]


def school_key(district, site):
    if district is None or site is None:
        return None
    return district + str(round(site)).zfill(3)[:3]


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


class Model:
    """The mart over the tables of a folder, or over the given rows of either."""

    def __init__(self, folder=None, roster=None, results=None):
        roster = read(folder, "enrollment") if roster is None else roster
        results = read(folder, "assessments") if results is None else results
        self.roster = [(r["school_year"], school_key(r["district_code"], r["school_code"]), g, r[f"gr_{g}"])
                       for r in roster if r["school_code"] is not None
                       for g in SERVED if (r[f"gr_{g}"] or 0) > 0]
        observed = defaultdict(list)
        for r in results:
            if (r["education_agency_type"] == "School" and r["report_subgroup"] == "All"
                    and r["indicator_subtype"] in SUBJECTS and r["grade_level"] in SERVED):
                whole = r["advanced"] is not None and r["proficient"] is not None
                observed[r["school_year"], r["full_code"], SUBJECTS[r["indicator_subtype"]], r["grade_level"]].append(
                    (r["advanced"] + r["proficient"] if whole else None, r["school_name"], r["district_name"]))
        #: (year, school, subject, grade, students, rate, explicit, structural)
        self.cells = []
        names = defaultdict(lambda: ([], []))
        for year, school, grade, students in self.roster:
            for subject in SUBJECTS.values():
                found = observed.get((year, school, subject, grade), []) if school and year else []
                for rate, name, district in found:
                    self.cells.append((year, school, subject, grade, students, rate, rate is None, False))
                    for kept, value in zip(names[year, school, subject], (name, district), strict=True):
                        kept.extend([value] if value is not None else [])
                if not found:
                    self.cells.append((year, school, subject, grade, students, None, False, True))
        groups = defaultdict(list)
        for year, school, subject, _, students, rate, _, _ in self.cells:
            groups[year, school, subject].append((students, rate))
        #: (year, school, subject) -> (names, grades with data and in all, rate, students with data and in all, tier)
        self.mart = {}
        for key, cells in groups.items():
            rated = [(n, rate) for n, rate in cells if rate is not None]
            students = sum(n for n, _ in rated)
            tier = ("No Data" if not rated else "Complete" if len(rated) == len(cells)
                    else "Partial" if 2 * len(rated) >= len(cells) else "Severely Suppressed")
            self.mart[key] = (*[max(v, default=None) for v in names[key]], len(rated), len(cells),
                              sum(n * rate for n, rate in rated) / students if rated else None,
                              students if rated else None, sum(n for n, _ in cells), tier)

    def by(self, key, value):
        """Lists of ``value(key, row)`` of the mart by ``key(key, row)``."""
        found = defaultdict(list)
        for k, row in self.mart.items():
            found[key(k, row)].append(value(k, row))
        return found
