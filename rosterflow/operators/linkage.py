"""Record linkage: persons whom roster and module list under different person orders.

Within a household, each person found only in the roster is compared with each
one found only in the module by sex and by age band, which the module shows by
the questions it asked.  How much an outcome speaks for one and the same person
is learnt from the persons that did merge: how often the two answers occur
together, against how often they would by chance.  How common true pairs are
among the candidates is learnt from the candidates by expectation-maximisation.

A pair competes with all others that either person could form.  Only pairs more
likely than all of those together are linked, so nobody is linked twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, HOUSEHOLD_KEYS, SurveyConfig
from ..functions import survey as S
from .merge import MATCHED, MODULE_ONLY, ROSTER_ONLY

C = F.col

#: Ages from which the module asks its questions, which bound the age bands.
MODULE_AGE, WORKING_AGE = 10, 15


def _said(cfg: SurveyConfig) -> tuple[Column, Column]:
    """What roster and module say of a person, as short codes of sex and age band."""
    age = S.clean_age(cfg)
    listed = F.when(age >= WORKING_AGE, 2).when(age >= MODULE_AGE, 1).when(age.isNotNull(), 0)
    asked = F.when(C("sitac").isNotNull(), 2).when(C("weightemploy").isNotNull(), 1).otherwise(0)
    code = lambda sex, band: F.concat_ws("/", F.coalesce(sex.cast("string"), F.lit("-")), F.coalesce(band.cast("string"), F.lit("-")))
    return code(C("M3"), listed), code(C("m3E"), asked)


def likelihood_ratios(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many times likelier two answers are of one person than of two: ``listed``, ``asked`` and ``ratio``.

    Answers that no merged person gave together are left out.
    """
    listed, asked = _said(cfg)
    # A few dozen combinations of answers, whatever the number of persons.
    counts = persons.where(C("merge_status") == MATCHED).groupBy(listed.alias("listed"), asked.alias("asked")).agg(F.count("*").alias("n"))
    row, column, every = (F.sum("n").over(Window.partitionBy(*keys)) for keys in (["listed"], ["asked"], []))
    return counts.select("listed", "asked", (C("n") * every / (row * column)).alias("ratio"))


def _share_of_pairs(pairs: DataFrame, rounds: int = 50) -> float:
    """The share of candidate pairs that are one person, by expectation-maximisation over their distinct ratios."""
    ratios = [(r.ratio, r.n) for r in pairs.groupBy("ratio").agg(F.count("*").alias("n")).collect()]  # one row for each combination of answers
    total, share = sum(n for _, n in ratios), 0.5
    for _ in range(rounds if total else 0):
        share = sum(n * share * ratio / (share * ratio + 1 - share) for ratio, n in ratios) / total
        share = min(max(share, 1e-6), 1 - 1e-6)
    return share


def link_persons(persons: DataFrame, least: float = 0.5, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links between roster-only and module-only persons of one household, from the merged person base.

    ``least`` (one half or more) is the probability that a link needs.  Persons
    without a counterpart in their household, or with several equally likely
    ones, stay unlinked, and so do pairs whose answers never occur together.
    """
    listed, asked = _said(cfg)
    alone = persons.where(C("merge_status") == ROSTER_ONLY).select(*HOUSEHOLD_KEYS, C("m1").alias("roster_order"), listed.alias("listed"))
    other = persons.where(C("merge_status") == MODULE_ONLY).select(*HOUSEHOLD_KEYS, C("m1").alias("module_order"), asked.alias("asked"))
    ratios = F.broadcast(likelihood_ratios(persons, cfg))
    pairs = alone.join(other, list(HOUSEHOLD_KEYS)).join(ratios, ["listed", "asked"])
    share = _share_of_pairs(pairs)
    odds = pairs.withColumn("odds", C("ratio") * share / (1 - share))
    rivals = [F.sum("odds").over(Window.partitionBy(*HOUSEHOLD_KEYS, side)) for side in ("roster_order", "module_order")]
    judged = odds.withColumn("match_probability", C("odds") / (1 + rivals[0] + rivals[1] - C("odds")))
    return judged.where(C("match_probability") > least).select(*HOUSEHOLD_KEYS, "roster_order", "module_order", "match_probability")


def still_unmatched(persons: DataFrame, links: DataFrame) -> DataFrame:
    """Persons of the merged base that neither merge nor links have matched."""
    sides = {ROSTER_ONLY: "roster_order", MODULE_ONLY: "module_order"}
    linked = [links.select(*HOUSEHOLD_KEYS, C(order).alias("m1"), F.lit(status).alias("merge_status")) for status, order in sides.items()]
    return persons.where(C("merge_status") != MATCHED).join(linked[0].unionByName(linked[1]), [*HOUSEHOLD_KEYS, "m1", "merge_status"], "left_anti")
