"""Investigations, growth, expected rates and the published mart equal a row-by-row
computation in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapmart.plans import curation, publication, runners
from gapmart.plans.investigations import OPPOSITES
from gapmart.sources.tables import TableStore
from tests import fixtures
from tests.model import SERVED, SUBJECTS, Model, read, school_key

PAIRS = OPPOSITES | {b: a for a, b in OPPOSITES.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def close(a, b, tolerance=1e-6):
    return a == b or None not in (a, b) and math.isclose(a, b, abs_tol=tolerance)


def test_disclosure_risk(spark, folder):
    published = {(r["school_year"], r["full_code"], r["education_agency_type"], r["indicator_subtype"], r["grade_level"], r["report_subgroup"])
                 for r in read(folder, "assessments") if r["advanced"] is not None and r["proficient"] is not None}
    students = defaultdict(int)
    for table in ("enrollment", "subgroup_enrollment"):
        for r in read(folder, table):
            key = school_key(r["district_code"], r["school_code"])
            for g in SERVED if key else ():
                at = r["school_year"], key, g, r.get("report_subgroup", "All")
                students[at] = max(students[at], r[f"gr_{g}"] or 0)
    schools = defaultdict(set)
    for (year, key, g, group), n in students.items():
        if n > 0 and group == "All":
            schools[year, key[:6], g].add(key)
    expected = set()
    for (year, key, g, group), n in students.items():
        for subject in SUBJECTS:
            shown = lambda code, who, level="School": (year, code, level, subject, g, who) in published
            if not 1 <= n <= 9 or shown(key, group):
                continue
            if group == "All":
                exposed = shown(key[:6] + "000", "All", "District") and all(shown(k, "All") for k in schools[year, key[:6], g] - {key})
            else:
                exposed = group in PAIRS and shown(key, "All") and shown(key, PAIRS[group])
            if exposed:
                expected.add((year, key, SUBJECTS[subject], g, group, n))
    found = [tuple(r) for r in runners.disclosure_risk_audit(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_missing_result_causes(spark, folder):
    rows = read(folder, "assessments")
    years, fits, exact = {r["school_year"] for r in rows}, set(), set()
    for r in rows:
        level, subject, grade, group = (r[c].strip(" ").lower() for c in ("education_agency_type", "indicator_subtype", "grade_level", "report_subgroup"))
        grade = "0" + grade if len(grade) == 1 and grade.isdigit() else grade
        named = {"ela": "ELA", "mathematics": "Math"}.get(subject)
        if level == "school" and group == "all" and named and grade in SERVED:
            fits.add((r["school_year"], r["full_code"], named, grade))
            if (r["education_agency_type"], r["report_subgroup"], r["grade_level"]) == ("School", "All", grade) and r["indicator_subtype"] in SUBJECTS:
                exact.add((r["school_year"], r["full_code"], named, grade))
    usual = {tuple(r[:4]): r["usual_key"] for r in runners.repair_roster_keys(spark, folder).collect()}
    expected = Counter()
    for r in read(folder, "enrollment"):
        key, year = school_key(r["district_code"], r["school_code"]), r["school_year"]
        for g in SERVED if r["school_code"] is not None else ():
            for subject in SUBJECTS.values():
                n = r[f"gr_{g}"] or 0
                if n <= 0 or (year, key, subject, g) in exact:
                    continue
                row = year, r["district_name"], r["school_name"]
                cause = ("not tested" if year not in years else "label fault" if (year, key, subject, g) in fits
                         else "roster key fault" if (year, usual.get((*row, key)), subject, g) in fits
                         else "small cell" if n < 10 else "unexplained")
                expected[*row, key, subject, g, n, cause] += 1
    assert Counter(tuple(r) for r in runners.missing_result_causes(spark, folder).collect()) == expected


def test_release_impact(spark, folder):
    rows, roster = read(folder, "assessments"), read(folder, "enrollment")
    cell = ("school_year", "full_code", "education_agency_type", "indicator_subtype", "grade_level", "report_subgroup")
    expected = {}
    for year in {r["school_year"] for r in rows}:
        of_year, before = [r for r in rows if r["school_year"] == year], None
        for release in sorted({r["published_at"] for r in of_year}):
            latest = defaultdict(set)
            for r in of_year:
                if r["published_at"] <= release:
                    latest[tuple(r[c] for c in cell)].add(tuple(r.items()))
            current = [dict(r) for found in latest.values() for r in found
                       if dict(r)["published_at"] == max(dict(o)["published_at"] for o in found)]
            mart = Model(roster=[r for r in roster if r["school_year"] == year], results=current).mart
            for key, row in mart.items() if before else ():
                old = before[key]
                if not close(old[4], row[4]) or old[-1] != row[-1]:
                    expected[year, release.replace(tzinfo=UTC), *key[1:]] = old[4], row[4], old[-1], row[-1]
            before = mart
    found = runners.release_impact_report(spark, folder).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        old, new, *flags = expected[r[0], r[1].replace(tzinfo=UTC), r[2], r[3]]
        assert close(old, r["pct_before"]) and close(new, r["pct_after"]) and flags == list(r[6:8])


def test_cohort_growth(spark, folder):
    rates = {}
    for r in curation.curated_results(runners.load_tables(spark, folder)["assessments"]).collect():
        subject = {"ela": "ELA", "mathematics": "Math"}.get(r["indicator_subtype"].lower())
        if subject and r["grade_level"] in SERVED and None not in (r["advanced"], r["proficient"]):
            at = int(r["school_year"][:4]), r["education_agency_type"], r["full_code"], subject, int(r["grade_level"]), r["report_subgroup"]
            rates[at] = r["advanced"] + r["proficient"]
    growth = {at: (rates[at[0] - 1, *at[1:4], at[4] - 1, at[5]], rate) for at, rate in rates.items()
              if (at[0] - 1, *at[1:4], at[4] - 1, at[5]) in rates}
    found = runners.cohort_growth(spark, folder).collect()
    assert len(found) == len(growth) > 0
    for r in found:
        year, grade = int(r["school_year"][:4]), int(r["grade"])
        old, new = growth[year, r["level"], r["entity_code"], r["subject"], grade, r["subgroup"]]
        state = growth.get((year, "State", "00", r["subject"], grade, r["subgroup"]))
        assert (r["pct_before"], r["pct_after"], r["growth_pp"]) == (old, new, new - old)
        assert r["state_growth_pp"] == (state and state[1] - state[0])


def test_expected_school_rates(spark, folder):
    intake = defaultdict(Counter)
    for row in {tuple(r.items()) for r in read(folder, "subgroup_enrollment")}:
        r = dict(row)
        key = r["school_year"], school_key(r["district_code"], r["school_code"])
        intake[key][r["report_subgroup"].strip(" ").lower()] += sum(max(r[f"gr_{g}"] or 0, 0) for g in SERVED)
    pairs = [(a.lower(), b.lower()) for a, b in OPPOSITES.items() if a != "Female"]
    groups = defaultdict(list)
    for (year, school, subject), row in Model(folder).mart.items():
        found = intake[year, school]
        if row[-1] == "Complete" and school and all(found[a] + found[b] for a, b in pairs):
            groups[year, subject].append((school, row[5], row[4], [1, *[found[a] / (found[a] + found[b]) for a, b in pairs]]))
    expected = {}
    for (year, subject), rows in groups.items():
        if len(rows) >= 5:
            root = np.sqrt([r[1] for r in rows])
            x, y = np.array([r[3] for r in rows]), np.array([r[2] for r in rows])
            fit = np.linalg.lstsq(x * root[:, None], y * root, rcond=None)[0]
            expected |= {(year, r[0], subject): e for r, e in zip(rows, x @ fit, strict=True)}
    found = runners.expected_school_rates(spark, folder).collect()
    assert {tuple(r[:3]) for r in found} == expected.keys()
    for r in found:
        assert close(r["expected_pct"], expected[tuple(r[:3])]) and close(r["difference_pp"], r["pct_proficient"] - r["expected_pct"])


def test_published_mart(spark, folder, scratch):
    tables = runners.load_tables(spark, folder)
    usual = {tuple(r[:4]): r["usual_key"] for r in runners.repair_roster_keys(spark, folder).collect()}
    roster, rejected = {}, 0
    for r in read(folder, "enrollment"):
        own = school_key(r["district_code"], r["school_code"])
        key = usual.get((r["school_year"], r["district_name"], r["school_name"], own), own)
        if key is None or len(key) != 9:
            rejected += 1
            continue
        row = roster.setdefault((r["school_year"], key), {"school_year": r["school_year"], "district_code": key[:6], "school_code": int(key[6:])})
        for g in SERVED:
            row[f"gr_{g}"] = max(row.get(f"gr_{g}") or 0, r[f"gr_{g}"] or 0)
    named = {"ela": "ELA", "mathematics": "Mathematics"}
    results = [r.asDict() | {"education_agency_type": r["education_agency_type"].capitalize(), "report_subgroup": r["report_subgroup"].capitalize(),
                             "indicator_subtype": named.get(r["indicator_subtype"].lower())} for r in curation.curated_results(tables["assessments"]).collect()]
    expected = Model(roster=list(roster.values()), results=results).mart

    store = TableStore(spark, scratch)
    checks = publication.publish_clean_mart(store, tables["assessments"], tables["enrollment"]).collect()
    assert len(checks) == 13 and all(r["passed"] for r in checks)
    assert store.read(publication.REJECTED_TABLE).count() == rejected
    found = publication.published_mart(store).collect()
    assert len(found) == len(expected)
    for r in found:
        names, rest = expected[tuple(r[:3])][:2], expected[tuple(r[:3])][2:]
        assert tuple(r[3:5]) == names and close(r["pct_proficient"], rest[2])
        assert (r[5], r[6], r[8], r[9], r[10]) == (rest[0], rest[1], *rest[3:])


def test_a_failed_check_leaves_the_published_mart(spark, scratch, monkeypatch):
    results, roster = fixtures.tables(spark)
    store = TableStore(spark, scratch)
    publication.publish_clean_mart(store, results, roster)
    before = store.path("school_subject_proficiency")

    missing = publication.publish_clean_mart(store, None, roster)
    assert [r["check_name"] for r in missing.where(~F.col("passed")).collect()] == ["assessments present"]
    mart = publication.school_subject_proficiency
    monkeypatch.setattr(publication, "school_subject_proficiency", lambda *a: mart(*a).withColumn("subject", F.lit("History")))
    failed = {r["check_name"] for r in publication.publish_clean_mart(store, results, roster).where(~F.col("passed")).collect()}
    assert "mart_subject_accepted" in failed
    assert store.path("school_subject_proficiency") == before
    assert publication.published_mart(store).count() == 8
