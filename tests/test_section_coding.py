"""Suggested sections: accuracy on codes that were hidden, ties, unknown words and empty tables."""

import pytest

from rosterflow.operators import section_coding as SC
from rosterflow.plans import jobs

# Made-up occupations: the trade decides the section, the detail doesn't.
TRADES = {"mason": 6, "baker": 3, "teacher": 16, "driver": 8, "farmer": 1, "nurse": 17}
DETAILS = ["", " in town", " for hire", " of the village", " and driver", " helping a farmer"]


def _module(spark, rows):
    return spark.createDataFrame(rows, "hh1 long, AP2_libelle string, AP2_Niv1 int")


def test_hidden_codes_are_found_again(spark, scratch):
    rows = [(i, f" {trade.upper()}{detail}", code if i % 2 else None) for i in range(200) for trade, code in TRADES.items() for detail in DETAILS]
    got = {r.titre: (r.rows, r.section) for r in jobs.suggest_sections(_module(spark, rows), scratch).collect()}
    assert got == {f"{trade}{detail}": (100, code) for trade, code in TRADES.items() for detail in DETAILS}
    report = spark.read.parquet(f"{scratch}/accuracy").first()
    assert report.rows > 0 and report.share == 1.0


def test_unknown_words_ties_and_empty_titles(spark):
    coded = spark.createDataFrame([("mason", 6, 5), ("baker", 3, 5), ("nurse", 17, 9)], "titre string, section int, n long")
    titles = spark.createDataFrame([("potter",), ("mason",), ("mason baker",)], "titre string")
    got = {r.titre: r for r in SC.suggest(titles, coded).collect()}
    assert got["potter"].section == 17 and got["potter"].certainty == pytest.approx(9 / 19)
    assert got["mason"].section == got["mason baker"].section == 6 and got["mason"].certainty > 0.9
    even = coded.where("section < 17")
    assert [r.section for r in SC.suggest(titles.where("titre = 'potter'"), even).collect()] == [3]
    assert SC.titled_rows(_module(spark, [(1, None, 3), (1, " \t ", 3)])).count() == 0


def test_nothing_coded_and_no_rows(spark, scratch):
    assert jobs.suggest_sections(_module(spark, [(1, "mason", None)]), f"{scratch}/a").count() == 0
    assert jobs.suggest_sections(_module(spark, []), f"{scratch}/b").count() == 0
