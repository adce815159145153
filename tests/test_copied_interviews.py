"""Similar interviews equal those found by comparing all households, copies and repeated rows included."""

import itertools

import numpy as np

from rosterflow.operators import copied_interviews as CI
from rosterflow.operators.merge import MODULE_DOUBLES
from rosterflow.plans import jobs
from rosterflow.sources.tables import harmonize_employment, harmonize_roster

from .helpers import employment_frame, roster_frame


def _households(seed: int):
    """Made-up interviews: households answer at random, and some repeat an earlier one with a few changes."""
    rng = np.random.default_rng(seed)
    interviews = []
    for i in range(120):
        if i % 3 and interviews:
            people = [dict(p) for p in interviews[rng.integers(len(interviews))]]
            for _ in range(rng.integers(0, 9)):
                person = people[rng.integers(len(people))]
                person[str(rng.choice(list(person)))] = int(rng.integers(0, 5))
        else:
            people = [{q: int(rng.integers(0, 4)) for q in [*CI.ROSTER_ANSWERS, *CI.MODULE_ANSWERS] if rng.random() < 0.6} for _ in range(rng.integers(1, 5))]
        interviews.append(people)
    return interviews


def _all_pairs(interviews):
    said = [{(order, q, v) for order, person in enumerate(people) for q, v in person.items()} for people in interviews]
    found = {}
    for a, b in itertools.combinations(range(len(said)), 2):
        shared, either = len(said[a] & said[b]), len(said[a] | said[b])
        if a % 2 == b % 2 and min(len(said[a]), len(said[b])) >= 20 and 100 * shared >= 85 * either:
            found[a, b] = (shared, round(shared / either, 9))
    return found


def _frames(spark, interviews):
    roster, module = [], []
    for i, people in enumerate(interviews):
        for order, person in enumerate(people):
            key = {"country": "C01", "wave": 2017 + 2 * (i % 2), "hh1": i // 10, "hh2": i % 10}
            roster.append({**key, "M1": order, **{q: person.get(q) for q in CI.ROSTER_ANSWERS}})
            answers = {q: person.get(q) for q in CI.MODULE_ANSWERS}
            module.append({**key, "m1": order, **{q: float("nan" if v is None else v) if q in MODULE_DOUBLES else v for q, v in answers.items()}})
    return harmonize_roster(roster_frame(spark, roster + roster[:40])), harmonize_employment(employment_frame(spark, module[::-1] + module[:40]))


def _found(frames, folder):
    return {(r.a_hh1 * 10 + r.a_hh2, r.b_hh1 * 10 + r.b_hh2): (r.shared, round(r.similarity, 9)) for r in jobs.copied_interviews(*frames, folder).collect()}


def test_pairs_match_comparing_all(spark, scratch):
    interviews = _households(5)
    got, want = _found(_frames(spark, interviews), scratch), _all_pairs(interviews)
    assert len(want) > 30 and got == want


def test_every_two_blocks_meet_and_few_pairs_remain(spark, scratch, monkeypatch):
    monkeypatch.setattr(CI, "BLOCK_HOUSEHOLDS", 9)
    interviews = _households(6)
    got, want = _found(_frames(spark, interviews), scratch), _all_pairs(interviews)
    assert len(want) > 30 and got == want
    assert len(want) <= spark.read.parquet(f"{scratch}/pairs").distinct().count() == spark.read.parquet(f"{scratch}/pairs").count() < 3 * len(want)


def test_empty_sources_give_no_pairs(spark, scratch):
    frames = harmonize_roster(roster_frame(spark, [])), harmonize_employment(employment_frame(spark, []))
    assert jobs.copied_interviews(*frames, scratch).count() == 0
