"""Replicate errors equal a plain loop that drops one group of clusters at a time."""

import math

import numpy as np

from rosterflow.operators import merge as M
from rosterflow.operators import replicates as RP
from rosterflow.sources.tables import harmonize_employment, harmonize_roster

from .helpers import employment_frame, roster_frame


def _median(people):
    half = sum(w for _, w in people) / 2
    return min(x for x, _ in people if sum(w for v, w in people if v <= x) >= half - 1e-9)


def _gini(people):
    apart = sum(w * u * abs(x - y) for x, w in people for y, u in people)
    return apart / (2 * sum(w for _, w in people) * sum(w * x for x, w in people))


def _error(rows, statistic):
    people = lambda left_out: [(x, w) for cluster, x, w in rows if cluster % 20 != left_out]
    parts = {cluster % 20 for cluster, _, _ in rows}
    whole = statistic(people(None))
    squares = sum((statistic(people(g)) - whole) ** 2 for g in parts) if len(parts) > 1 else None
    return len(rows), whole, squares and math.sqrt((len(parts) - 1) / len(parts) * squares)


def _errors(spark, rows):
    module = [
        {"country": "C01", "wave": 2019, "hh1": cluster, "hh2": 1, "m1": i, "sitac": 1, "weightemploy": w, "AP13A": 1, "AP13B": income, "AP10C": hours}
        for i, (cluster, income, hours, w) in enumerate(rows)
    ]
    base = M.person_base(harmonize_roster(roster_frame(spark, [])), harmonize_employment(employment_frame(spark, module)))
    return {r.statistic: (r.persons, r.estimate, r.standard_error) for r in RP.replicate_errors(base).collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for name, row in want.items():
        assert got[name][0] == row[0]
        assert np.allclose([math.nan if v is None else v for v in got[name][1:]], [math.nan if v is None else v for v in row[1:]], equal_nan=True), name


def test_errors_match_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    # Few different values and weights, so that exact halves occur.
    rows = [
        (int(rng.integers(0, 33)), float(rng.integers(2, 60) * 5000) if rng.random() < 0.8 else None, float(rng.integers(1, 12) * 5), float(rng.choice([0.1, 0.2, 0.3, 2.5])))
        for _ in range(90)
    ]
    income, hours = [(c, x, w) for c, x, _, w in rows if x is not None], [(c, h, w) for c, _, h, w in rows]
    want = {"median_income": _error(income, _median), "median_hours": _error(hours, _median), "gini_income": _error(income, _gini)}
    _same(_errors(spark, rows), want)


def test_one_group_of_clusters_has_no_error(spark):
    got = _errors(spark, [(7, None, 40.0, 1.0), (27, None, 20.0, 1.0), (47, None, 30.0, 0.0)])
    assert got == {"median_hours": (2, 20.0, None)}
