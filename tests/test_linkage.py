"""Persons under different orders are linked once, and the others are set aside."""

from pyspark.sql import functions as F

from rosterflow.operators import linkage as LK
from rosterflow.operators import merge as M
from rosterflow.plans import jobs
from rosterflow.sources.tables import harmonize_employment, harmonize_roster

from .helpers import employment_frame, roster_frame

KEY = {"country": "C01", "wave": 2019, "hh1": 1}


def _base(spark, households, mistyped):
    """Made-up households of (sex, age); ``mistyped`` maps (household, order) to the module's order, None for no interview."""
    roster, module = [], []
    for home, members in enumerate(households):
        for order, (sex, age) in enumerate(members, 1):
            roster.append({**KEY, "hh2": home, "M1": order, "M3": sex, "M4": age})
            listed = mistyped.get((home, order), order)
            if listed is not None:
                asked = {"m3E": sex, "weightemploy": 1.0} if age >= 10 else {}
                module.append({**KEY, "hh2": home, "m1": listed, **asked, "sitac": 1 if age >= 15 else None})
    return M.person_base(harmonize_roster(roster_frame(spark, roster)), harmonize_employment(employment_frame(spark, module)))


def test_links_follow_sex_and_age_and_leave_unclear_persons_alone(spark, scratch):
    household = [(1, 40), (2, 38), (1, 12), (2, 6)]
    mistyped = {(0, 1): 90, (1, 1): 91, (1, 2): 90, (2, 3): 70, (2, 4): 71, (3, 1): None, (4, 1): 95, (4, 5): 96}
    base = _base(spark, [*[household] * 4, [*household, (1, 50)], *[household] * 40], mistyped)
    links = jobs.link_unmatched_persons(base, scratch)
    got = {(r.hh2, r.roster_order): r.module_order for r in links.collect()}
    # In household 4 two grown men are missing from both sides, so neither can be told from the other.
    assert got == {k: v for k, v in mistyped.items() if v is not None and k[0] != 4}
    left = spark.read.parquet(f"{scratch}/unmatched").select("hh2", "m1").collect()
    assert {tuple(r) for r in left} == {(3, 1), (4, 1), (4, 5), (4, 95), (4, 96)}


def test_nothing_to_link(spark):
    assert LK.link_persons(_base(spark, [[(1, 40)]], {})).count() == 0


def test_the_merged_base_is_computed_once(spark, scratch):
    rows = spark.sparkContext.accumulator(0)

    def counted(order):
        rows.add(1)
        return order

    people = _base(spark, [[(1, 40), (2, 38), (1, 12)]] * 2, {(0, 1): 90}).withColumn("m1", F.udf(counted, "long").asNondeterministic()("m1"))
    jobs.link_unmatched_persons(people, scratch).count()
    assert rows.value == 7
