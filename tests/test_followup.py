"""Follow-up operators on hand-written rows; all persons and titles are made up."""

import numpy as np
import pandas as pd
import pytest

from rosterflow.config import SurveyConfig
from rosterflow.functions import survey as S
from rosterflow.operators import codebook, estimates, module_profiles
from rosterflow.operators.blocks import consolidated_person_columns
from rosterflow.operators.merge import person_base
from rosterflow.operators.quality import GateFailed, enforce

from .helpers import employment_frame, roster_frame


def person(m1, country="A", wave=2019, **more):
    return {"country": country, "wave": wave, "hh1": 1, "hh2": 1, "m1": m1, **more}


def listed(m1, **more):
    row = person(m1, **more)
    return {**row, "M1": row.pop("m1")}


def test_each_configuration_gets_its_own_limits(spark):
    rows = spark.createDataFrame([(50,)], "M4 int")
    for top in range(40, 60):
        cfg = SurveyConfig(age_max=top)
        assert rows.select(S.clean_age(cfg).alias("age")).first().age == (50 if top >= 50 else None)
        del cfg


def test_titles_differ_by_accent_but_not_by_spelling(spark):
    titles = ["Maçon", " MAÇON ", "maçon  ", "macon", None, "  ", "Maçon  chef", "x" * 5000]
    rows = [("A", t, s) for t, s in zip(titles, [7, 7, 3, None, 1, 1, 2, 1])]
    got = {r.titre: (r.persons, r.spellings, r.section) for r in module_profiles.occupation_titles(spark.createDataFrame(rows, "country string, AP2_libelle string, AP2_Niv1 int")).collect()}
    assert got == {"maçon": (3, 3, 7), "macon": (1, 1, None), "maçon chef": (1, 1, 2), "x" * 5000: (1, 1, 1)}


def test_codebook_covers_every_column_and_counts_by_hand(spark):
    specs = [codebook.DEMOGRAPHY_CODEBOOK, codebook.MAIN_JOB_CODEBOOK, codebook.SECOND_JOB_CODEBOOK]
    covered = {v for s in specs for part in ("ids", "numerics", "categoricals") for v in s[part]}
    assert covered >= set(consolidated_person_columns()) | {"id_men", "id_grappe", "id_menage", "id_ordre"}
    table = spark.createDataFrame([("A", 2019, 1, 2.0), ("A", 2019, 2, 1.0), ("A", 2019, None, 1.0)], "country string, wave int, sexe int, poids double")
    rows = codebook.codebook(table, "poids", [], ["poids"], ["sexe"]).collect()
    assert {(r.variable, r.modalite, r.effectif, r.part_ponderee_pct) for r in rows} == {
        ("sexe", "1", 1, 50.0), ("sexe", "2", 1, 25.0), ("sexe", "manquant", 1, None), ("poids", None, 3, None),
    }


def test_codebook_matches_counting_each_variable_on_its_own(spark):
    rng = np.random.default_rng(4)
    coded = [f"v{k}" for k in range(7)]
    table = pd.DataFrame({v: rng.choice([0, 1, 2, None], 200) for v in coded}).astype("Int64")
    table = table.assign(country=rng.choice(["A", "B"], 200), wave=2019, who=rng.choice(["x", "y", "z", None], 200), size=rng.choice([1.5, 2.0, 9.0, None], 200), w=rng.uniform(1, 5, 200))
    kinds = ", ".join(f"{v} long" for v in coded)
    frame = spark.createDataFrame([tuple(None if pd.isna(x) else getattr(x, "item", lambda x=x: x)() for x in r) for r in table.itertuples(index=False)], f"{kinds}, country string, wave int, who string, size double, w double")
    got = {(r.country, r.variable, r.modalite): r for r in codebook.codebook(frame, "w", ["who"], ["size"], coded).collect()}
    seen = 0
    for country, rows in table.groupby("country"):
        for v in coded:
            for code, some in rows.groupby(v, dropna=False):
                r = got[country, v, "manquant" if pd.isna(code) else str(code)]
                share = None if pd.isna(code) else round(100 * some.w.sum() / rows.w.sum(), 2)
                assert r.effectif == len(some) and (r.part_ponderee_pct == share or abs(r.part_ponderee_pct - share) < 0.011)
                seen += 1
        size, who = got[country, "size", None], got[country, "who", None]
        numbers = rows["size"].astype(float)
        assert (size.effectif, size.minimum, size.maximum, size.manquants) == (numbers.count(), numbers.min(), numbers.max(), numbers.isna().sum())
        assert abs(size.moyenne - numbers.mean()) < 1e-9
        assert (who.effectif, who.distincts, who.manquants) == (rows.who.count(), rows.who.nunique(), rows.who.isna().sum())
    assert len(got) == seen + 4


def test_sampling_error_matches_the_formula(spark):
    rng = np.random.default_rng(1)
    rows = [
        {"country": "A", "wave": 2019, "hh1": c, "hh2": 1, "m1": k, "sitac": int(rng.integers(1, 3)), "weightemploy": float(rng.uniform(1, 9))}
        for c in range(12) for k in range(5)
    ]
    rows += [person(1, country="B", sitac=1, weightemploy=2.0)]
    published = spark.createDataFrame([("A", 2019, "ilo_unemployment_rate", 0.0)], "country string, wave int, indicator string, published_value double")
    base = person_base(roster_frame(spark, []), employment_frame(spark, rows))
    got = {(r.country, r.indicateur): r for r in estimates.estimate_confidence(base, published).collect()}
    assert len(got) == 22
    a = [r for r in rows if r["country"] == "A"]
    w, y = np.array([r["weightemploy"] for r in a]), np.array([100.0 * (r["sitac"] == 2) for r in a])
    share = (w * y).sum() / w.sum()
    z = (w * (y - share) / w.sum()).reshape(12, 5).sum(1)
    row = got["A", "ilo_unemployment_rate"]
    assert row.valeur == pytest.approx(share, abs=1e-6)
    assert row.standard_error == pytest.approx(np.sqrt(12 / 11 * (z**2).sum()), abs=1e-6)
    assert row.agrees is False
    alone = got["B", "ilo_unemployment_rate"]
    assert (alone.valeur, alone.standard_error, alone.lower, alone.agrees) == (0.0, None, None, None)
