"""Layers and reports equal a row-by-row computation in plain Python."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from gapmart.plans import runners
from tests.model import Model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return Model(folder), lambda name: [tuple(r) for r in getattr(runners, name)(spark, folder).collect()]


def near(value, digits=9):
    """Equal to ``value`` as rounded to ``digits``."""
    return None if value is None else pytest.approx(value, abs=0.5 * 10 ** -digits + 1e-9)


def rate(rows):
    students = sum(n or 0 for n, _ in rows)
    return sum(n * r for n, r in rows if r is not None) / students if students else None


def test_layers(case):
    model, run = case
    text = lambda rows: Counter(tuple(map(str, r)) for r in rows)
    assert text(run("enrollment_long")) == text(model.roster)
    assert text((*r[:5], r[7], r[8], r[9]) for r in run("school_subject_grade_cells")) == text(model.cells)


def test_mart(case):
    model, run = case
    for name in ("school_subject_proficiency", "build_proficiency_mart"):
        rows = run(name)
        assert len(rows) == len(model.mart)
        for r in rows:
            expected = model.mart[r[:3]]
            assert r[3:7] == expected[:4] and r[7] == near(expected[4]) and r[8:] == expected[5:]


def test_tiers(case):
    model, run = case
    counts = Counter((k[0], k[2], row[-1]) for k, row in model.mart.items())
    subject = Counter((k[0], k[2]) for k in model.mart)
    rows = run("tier_distribution")
    assert {r[:3]: r[3] for r in rows} == counts
    assert all(r[4] == near(100 * r[3] / subject[r[:2]], 1) for r in rows)
    assert rows == sorted(rows, key=lambda r: (r[0] or "", r[1], r[2]))
    totals = Counter((k[0], row[-1]) for k, row in model.mart.items())
    assert {r[:2]: r[2] for r in run("tier_totals")} == totals
    students = defaultdict(int)
    for k, row in model.mart.items():
        students[k[0], k[2], row[-1]] += row[6]
    assert {r[:3]: r[4] for r in run("enrollment_coverage")} == students


def test_state_rates(case):
    model, run = case
    rows = model.by(lambda k, _: (k[0], k[2]), lambda _, row: (row[5], row[4], row[-1]))
    every = {k: rate([r[:2] for r in v]) for k, v in rows.items()}
    complete = {k: rate([r[:2] for r in v if r[2] == "Complete"]) for k, v in rows.items()}
    found = {r[:2]: r[2] for r in run("state_rate")}
    assert found == {k: near(every[k], 2) for k in found} and {k for k, v in every.items() if v is not None} <= set(found)
    for r in run("suppression_bias"):
        assert r[2] == near(every[r[:2]], 2) and r[3] == near(complete[r[:2]], 2)
    trend = {r[:2]: r[3] for r in run("state_rate_trend")}
    assert trend == {k: near(every[k], 2) for k in trend}


def test_distribution(case):
    model, run = case
    rates = model.by(lambda k, _: (k[0], k[2]), lambda _, row: row[4])
    for r in run("rate_distribution"):
        values = sorted(v for v in rates[r[:2]] if v is not None)
        assert r[2] == len(values) and r[6] == near(statistics.median(values), 1)
        assert r[3] == near(values[0], 1) and r[9] == near(values[-1], 1) and r[10] == near(statistics.fmean(values), 1)


def test_cell_reports(case):
    model, run = case
    flags, explicit, students = defaultdict(lambda: [0, 0, 0, 0]), Counter(), defaultdict(lambda: [0, 0, 0, 0])
    for year, school, subject, grade, n, value, hidden, absent in model.cells:
        for i, one in enumerate((1, not absent and not hidden, hidden, absent)):
            flags[year, subject][i] += one
        explicit[year, school, subject, grade, n] += hidden
        for i, one in enumerate((1, value is None, n, n * (value is None))):
            students[year, subject][i] += one
    observed = {r[:2]: r[2:] for r in run("cell_flag_counts")}
    assert {k: (v[0], v[2], v[3]) for k, v in observed.items()} == {k: (v[0], v[2], v[3]) for k, v in flags.items()}
    assert Counter(r[:5] for r in run("explicit_suppression_cells")) == +explicit
    assert {r[:2]: list(r[2:6]) for r in run("suppression_trend")} == students
