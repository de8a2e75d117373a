"""Curated results, repaired keys and the comparisons equal a row-by-row
computation in plain Python."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from gapmart.plans import curation, runners
from gapmart.sources.tables import TableStore
from tests.model import SERVED, SUBJECTS, Model, read, school_key

LABELS = curation.LABEL_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def close(found, expected):
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert all(a == b or None not in (a, b) and math.isclose(a, b, abs_tol=1e-9)
                   for a, b in zip(found[key], row, strict=True)), key


def lowest_first(values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def usable(row):
    parts = [v for v in (row["advanced"], row["proficient"]) if v is not None]
    return not any(math.isnan(v) or v < 0 or v > 100 for v in parts) and (len(parts) < 2 or sum(parts) <= 100)


def test_curated_results(spark, folder, scratch):
    rows = read(folder, "assessments")
    spellings = {c: defaultdict(Counter) for c in LABELS}

    def clean(column, value):
        value = value.strip(" ")
        return "0" + value if column == "grade_level" and len(value) == 1 and value in "0123456789" else value

    for r in rows:
        for c in LABELS:
            spellings[c][clean(c, r[c]).lower()][clean(c, r[c])] += 1
    usual = {c: {k: min(v, key=lambda s: (-v[s], s)) for k, v in found.items()} for c, found in spellings.items()}
    groups = defaultdict(list)
    for r in filter(usable, rows):
        groups[r["school_year"], r["full_code"], *[usual[c][clean(c, r[c]).lower()] for c in LABELS]].append(r)
    order = ("published_at", "advanced", "proficient", "school_name", "district_name")
    expected = {}
    for key, found in groups.items():
        best = max(found, key=lambda r: lowest_first(r[c] for c in order))
        expected[key] = (best["advanced"], best["proficient"], best["published_at"].replace(tzinfo=UTC), len(found))
    store = TableStore(spark, scratch)
    for _ in range(2):  # a second run replaces the first
        stored = curation.curate_result_feed(store, runners.load_tables(spark, folder)["assessments"]).collect()
    assert len(stored) == len(expected)
    assert {r[:6]: (*r[8:10], r[10].replace(tzinfo=UTC), r[11]) for r in stored} == expected
    bad = store.read(curation.QUARANTINE_TABLE)
    assert bad.count() == len(rows) - sum(r[11] for r in stored)
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_repaired_roster_keys(spark, folder):
    schools = defaultdict(lambda: defaultdict(set))
    roster = read(folder, "enrollment")
    named = lambda r: (r["district_name"].strip(" ").lower(), r["school_name"].strip(" ").lower())
    for r in roster:
        schools[named(r)][r["school_year"]].add(school_key(r["district_code"], r["school_code"]))
    usual = {}
    for name, years in schools.items():
        counts = Counter(k for keys in years.values() for k in keys if k is not None)
        if counts and all(len(keys - {None}) < 2 for keys in years.values()):
            key, n = counts.most_common(1)[0]
            if 2 * n > len(years):
                usual[name] = key
    published = {(r["school_year"], r["full_code"]) for r in read(folder, "assessments")
                 if r["education_agency_type"] == "School"}
    expected = Counter()
    for r in roster:
        key, right = school_key(r["district_code"], r["school_code"]), usual.get(named(r))
        if right and key != right:
            expected[r["school_year"], r["district_name"], r["school_name"], key, right,
                     (r["school_year"], right) in published] += 1
    assert expected
    assert Counter(map(tuple, runners.repair_roster_keys(spark, folder).collect())) == expected


def test_published_rates(spark, folder):
    newest = {}
    for r in read(folder, "assessments"):
        if (r["education_agency_type"] in ("District", "State") and r["indicator_subtype"] in SUBJECTS
                and r["grade_level"] in SERVED and r["report_subgroup"] == "All"
                and None not in (r["advanced"], r["proficient"])):
            key = (r["school_year"], r["education_agency_type"], r["full_code"], SUBJECTS[r["indicator_subtype"]],
                   r["grade_level"])
            newest[key] = max(newest.get(key, (r["published_at"], -1)),
                              (r["published_at"], r["advanced"] + r["proficient"]))
    sums = defaultdict(lambda: [0, 0, 0.0])
    for year, school, subject, grade, n, rate, *_ in Model(folder).cells:
        for area in {("State", ""), ("District", school and school[:6])}:
            total = sums[year, *area, subject, grade]
            total[0] += n
            if rate is not None:
                total[1] += n
                total[2] += n * rate
    expected = {}
    for key, (_, pct) in newest.items():
        year, level, code, subject, grade = key
        n, seen, weighted = sums.get((year, level, code[:6] if level == "District" else "", subject, grade), (0, 0, 0))
        rebuilt = weighted / seen if seen else None
        expected[key] = (pct, n, seen, rebuilt, None if rebuilt is None else rebuilt - pct)
    close({r[:5]: r[5:] for r in runners.reconcile_published_rates(spark, folder).collect()}, expected)


def test_peers(spark, folder):
    groups = defaultdict(dict)
    for (year, school, subject), row in Model(folder).mart.items():
        if row[-1] == "Complete":
            bucket = sum(row[6] >= edge for edge in (50, 150, 300, 600))
            groups[year, subject, bucket][year, school, subject] = row[4]
    expected = {}
    for (*_, bucket), rates in groups.items():
        median = statistics.median(rates.values())
        expected |= {k: (v, bucket + 1, len(rates), median, v - median) for k, v in rates.items()}
    close({r[:3]: (r[3], int(r[4][0]), *r[5:]) for r in runners.peer_comparison(spark, folder).collect()}, expected)


def test_subgroups(spark, folder):
    """Every subgroup with students has its row, also where nothing is published."""
    observed = defaultdict(list)
    for r in read(folder, "assessments"):
        if r["education_agency_type"] == "School" and r["indicator_subtype"] in SUBJECTS:
            whole = None not in (r["advanced"], r["proficient"])
            observed[r["school_year"], r["full_code"], SUBJECTS[r["indicator_subtype"]], r["report_subgroup"],
                     r["grade_level"]].append(r["advanced"] + r["proficient"] if whole else None)
    schools = defaultdict(list)
    for r in read(folder, "subgroup_enrollment"):
        key = school_key(r["district_code"], r["school_code"])
        for grade in SERVED if r["school_code"] is not None else ():
            if (r[f"gr_{grade}"] or 0) > 0:
                for subject in SUBJECTS.values():
                    cell = (r["school_year"], key, subject, r["report_subgroup"])
                    schools[cell] += [(r[f"gr_{grade}"], v) for v in observed.get((*cell, grade), [None])]
    groups = defaultdict(list)
    for (year, _, subject, subgroup), cells in schools.items():
        groups[year, subject, subgroup].append(cells)
    every = defaultdict(lambda: [0, 0.0])
    for (year, _, subject), row in Model(folder).mart.items():
        if row[4] is not None:
            every[year, subject][0] += row[5]
            every[year, subject][1] += row[4] * row[5]
    expected = {}
    for key, found in groups.items():
        rated = [(n, v) for cells in found for n, v in cells if v is not None]
        students, seen = sum(n for cells in found for n, _ in cells), sum(n for n, _ in rated)
        rate = sum(n * v for n, v in rated) / seen if seen else None
        total = every.get(key[:2])
        gap = rate - total[1] / total[0] if total and rate is not None else None
        expected[key] = (len(found), sum(all(v is None for _, v in cells) for cells in found), students, seen,
                         100 * seen / students, rate, gap)
    assert any(row[3] == 0 for row in expected.values())
    close({r[:3]: r[3:] for r in runners.subgroup_gap_report(spark, folder).collect()}, expected)
