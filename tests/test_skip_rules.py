"""Discovered gates equal those of a plain search, and the questionnaire's own routes are among them."""

import math
from collections import Counter

import pandas as pd

from rosterflow.operators import skip_rules as SR
from rosterflow.plans import jobs
from rosterflow.sources.tables import table_path

from .helpers import employment_frame


def _plain_search(module: pd.DataFrame, whole: set) -> dict:
    questions = [c for c in module.columns if c not in SR.NOT_ASKED]
    empty = lambda v: v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))
    found = {}
    for country, rows in module.groupby("country"):
        columns = {q: [None if empty(v) else v for v in rows[q]] for q in questions}
        for i, q in enumerate(questions):
            given = [v is not None for v in columns[q]]
            ungated, best = min(sum(given), len(given) - sum(given)), None
            for gate in questions[:i]:
                if gate not in whole:
                    continue
                n, yes = Counter(columns[gate]), Counter(v for v, g in zip(columns[gate], given) if g)
                asked = {v for v in n if 2 * yes[v] > n[v]}
                exceptions = sum(n[v] - yes[v] if v in asked else yes[v] for v in n)
                if best is None or exceptions < best[3]:
                    best = (gate, sorted(int(v) for v in asked if v is not None), None in asked, exceptions, ungated)
            if best and ungated and 2 * best[3] <= ungated:
                found[country, q] = best
    return found


def _rules(df) -> dict:
    return {(r.country, r.question): (r.gate, list(r.asked_codes), r.asked_if_missing, r.exceptions, r.ungated_exceptions) for r in df.collect()}


def _check(spark, data_dir):
    module = pd.read_parquet(table_path(data_dir, "employment"), dtype_backend="numpy_nullable").astype(object)
    whole = {f.name for f in spark.read.parquet(table_path(data_dir, "employment")).schema if f.dataType.simpleString() == "int"}
    got = _rules(jobs.discovered_skip_rules(spark, data_dir))
    assert got == _plain_search(module, whole)
    return got


def test_small_scale_matches_a_plain_search(spark, small_dir):
    gates = {(question, rule[0]) for (_, question), rule in _check(spark, small_dir).items()}
    assert {("AP13B", "AP13A"), ("AP13C", "AP13A"), ("SE11", "sitac")} <= gates


def test_odd_tables_match_a_plain_search(spark, odd_dir):
    _check(spark, odd_dir)


def test_renumbered_codes_change_only_the_asked_codes(spark):
    answers = [(1, 40.0), (1, 35.0), (1, None), (2, None), (2, None), (None, 20.0)] * 3
    rules = []
    for codes in ({1: 1, 2: 2}, {1: 9, 2: 4}):
        rows = [{"country": "C01", "wave": 2019, "hh1": 1, "hh2": 1, "m1": i, "sitac": codes.get(a), "AP10C": h} for i, (a, h) in enumerate(answers)]
        rules.append(_rules(SR.discovered_skip_rules(employment_frame(spark, rows)))["C01", "AP10C"])
    assert rules == [("sitac", [1], True, 3, 9), ("sitac", [9], True, 3, 9)]


def test_an_empty_module_has_no_rules(spark):
    assert _rules(SR.discovered_skip_rules(employment_frame(spark, []))) == {}
