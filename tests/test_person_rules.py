"""Hand-built persons at the edges of every cleaning rule.

Every person and answer below is made up for the tests.
"""

import pytest

from rosterflow.operators import blocks as B
from rosterflow.operators import merge as M
from rosterflow.sources.tables import harmonize_employment, harmonize_roster

from .helpers import employment_frame, roster_frame

NAN = float("nan")


def base_of(spark, roster_rows, module_rows):
    r = harmonize_roster(roster_frame(spark, roster_rows))
    e = harmonize_employment(employment_frame(spark, module_rows))
    return M.person_base(r, e)


def person(country="C01", wave=2019, hh1=1, hh2=1, m=1, **kw):
    return {"country": country, "wave": wave, "hh1": hh1, "hh2": hh2, "M1": m, **kw}


def module(country="C01", wave=2019, hh1=1, hh2=1, m=1, **kw):
    return {"country": country, "wave": wave, "hh1": hh1, "hh2": hh2, "m1": m, **kw}


def by_order(df, *cols):
    return {r["id_ordre"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_age_cleaning_bounds(spark):
    ages = {1: 99, 2: 110, 3: 111, 4: -1, 5: None, 6: 0, 7: 98}
    base = base_of(spark, [person(m=k, M4=v) for k, v in ages.items()], [])
    got = by_order(B.clean_age(base), "age", "flag_age_aberrant")
    assert got == {1: (None, 0), 2: (110, 0), 3: (None, 1), 4: (None, 1), 5: (None, 0), 6: (0, 0), 7: (98, 0)}


def test_age_groups_are_left_closed(spark):
    ages = {1: 4, 2: 5, 3: 14, 4: 15, 5: 64, 6: 65, 7: 99}
    base = base_of(spark, [person(m=k, M4=v) for k, v in ages.items()], [])
    got = {k: v[0] for k, v in by_order(B.age_group(base), "groupe_age").items()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 7, 6: 8, 7: None}


def test_sex_disagreement_needs_both_sides(spark):
    roster = [person(m=1, M3=1), person(m=2, M3=1), person(m=3, M3=None), person(m=4, M3=2)]
    mod = [module(m=1, m3E=2), module(m=2, m3E=1), module(m=3, m3E=1)]
    got = by_order(B.clean_sex(base_of(spark, roster, mod)), "sexe", "flag_sexe_incoherent")
    assert got == {1: (1, 1), 2: (1, 0), 3: (None, 0), 4: (2, 0)}


def test_marital_status_scope_and_non_response(spark):
    roster = [person(m=1, M4=11, M25=2), person(m=2, M4=12, M25=None), person(m=3, M4=40, M25=3), person(m=4, M4=None, M25=None)]
    got = by_order(B.marital_status(base_of(spark, roster, [])), "matrimoniale", "flag_matrimoniale_manquant")
    assert got == {1: (0, 0), 2: (9, 1), 3: (3, 0), 4: (None, 0)}


def test_education_routing_first_match_wins(spark):
    roster = [
        person(m=1, M4=5, M13=None, M15=1, M16a=1),  # young and unasked: 0 although a level is present
        person(m=2, M4=30, M13=2),  # never at school
        person(m=3, M4=20, M13=1, M15=1, M16a=0),
        person(m=4, M4=20, M13=1, M15=2, M20a=None, M19a=4),  # fallback level
        person(m=5, M4=20, M13=1, M15=2, M20a=6, M19a=1),
        person(m=6, M4=20, M13=1, M15=1, M16a=7),  # invalid raw level
    ]
    got = by_order(B.education_track(base_of(spark, roster, [])), "niveau_etudes", "branche_etudes")
    assert got == {1: (0, 0), 2: (1, 0), 3: (2, 0), 4: (4, 2), 5: (6, 3), 6: (None, None)}


def test_weekly_hours_upper_bound_only(spark):
    hours = {1: 98.0, 2: 99.0, 3: NAN, 4: -3.0, 5: 0.0, 6: None}
    base = base_of(spark, [], [module(m=k, AP10C=v) for k, v in hours.items()])
    got = by_order(B.weekly_hours(base), "heures_semaine_principal", "flag_heures_aberrantes")
    assert got == {1: (98.0, 0), 2: (None, 1), 3: (None, 0), 4: (-3.0, 0), 5: (0.0, 0), 6: (None, 0)}


def test_hours_crosscheck_over_midnight(spark):
    # 22:00 to 06:00 is 8 hours a day; 5 days gives 40 against 45 declared.
    rows = [
        module(m=1, AP10C=45.0, AP10B=5, AP18A_H=22, AP18A_M=0, AP18B_H=6, AP18B_M=0),
        module(m=2, AP10C=60.0, AP10B=5, AP18A_H=22, AP18A_M=0, AP18B_H=6, AP18B_M=0),
        module(m=3, AP10C=60.0, AP10B=None, AP18A_H=8, AP18A_M=0, AP18B_H=17, AP18B_M=0),
    ]
    got = by_order(B.hours_crosscheck(base_of(spark, [], rows)), "flag_ecart_heures")
    assert got == {1: (0,), 2: (1,), 3: (0,)}


def test_monthly_income_modes_and_bounds(spark):
    rows = [
        module(m=1, AP13A=2, AP13B=12_000.0),
        module(m=2, AP13A=4, AP13C=25),
        module(m=3, AP13A=3, AP13C=3),
        module(m=4, AP13A=5),
        module(m=5, AP13A=1, AP13B=6.0),
        module(m=6, AP13A=1, AP13B=90_000_000.0),
        module(m=7, AP13A=3, AP13C=26),
        module(m=8, AP13A=1, AP13B=NAN),
        module(m=9, AP13A=7, AP13B=50_000.0),
    ]
    got = by_order(
        B.monthly_income(base_of(spark, [], rows)),
        "revenu_principal_mensuel_fcfa", "flag_revenu_non_renseigne", "flag_revenu_aberrant",
    )
    assert got == {
        1: (1_000.0, 0, 0),
        2: (250_000.0, 0, 0),
        3: (125_000.0, 0, 0),
        4: (None, 1, 0),
        5: (None, 0, 1),
        6: (None, 0, 1),
        7: (None, 0, 0),
        8: (None, 0, 0),
        9: (None, 0, 0),
    }


def test_underemployment_needs_cleaned_short_hours(spark):
    rows = [
        module(m=1, AP10C=30.0, AP11A=2, R3=1),
        module(m=2, AP10C=30.0, AP11A=1, R3=1),
        module(m=3, AP10C=120.0, AP11A=2, R3=1),  # implausible hours are NULL, so no class
        module(m=4, AP10C=40.0, AP11A=3, R3=1),
    ]
    got = by_order(B.underemployment(base_of(spark, [], rows)), "sous_emploi_duree")
    assert got == {1: (1,), 2: (2,), 3: (None,), 4: (2,)}


def test_formality_is_missing_when_an_answer_is_missing(spark):
    rows = [
        module(m=1, AP16_21A=1, AP16_22A=1, AP16_23A=1, AP6E=1, AP6A=1, AP6D=2),
        module(m=2, AP16_21A=1, AP16_22A=2, AP16_23A=1, AP6E=2, AP6A=3, AP6D=2),
        module(m=3, AP16_21A=1, AP16_22A=1, AP16_23A=None, AP6E=1, AP6A=None, AP6D=None),
        module(m=4, AP6E=3, AP6A=3, AP6D=1),
    ]
    got = by_order(B.consolidate_persons(base_of(spark, [], rows)), "formalite_emploi", "formalite_unite")
    assert got == {1: (1, 1), 2: (2, 2), 3: (None, None), 4: (None, None)}


def test_second_job_hours_income_and_holding(spark):
    rows = [
        module(m=1, AS1A=1, AS1B1=3, AS9C_AS1=120.0, AS9B_AS1=3, AS10A_AS1=2, AS10B_AS1=120_000.0),
        module(m=2, AS1A=2, AS9C_AS1=1_000.0, AS9B_AS1=7),
        module(m=3, AS1A=9),
        module(m=4, AS1A=None),
    ]
    got = by_order(
        B.consolidate_persons(base_of(spark, [], rows)),
        "a_emploi_secondaire", "nb_emplois_sec_grp", "heures_semaine_sec", "flag_heures_sec_abt", "revenu_sec_mensuel",
    )
    assert got == {
        1: (1, 2, 6.0, 0, 10_000.0),
        2: (0, None, None, 1, None),
        3: (0, None, None, 0, None),
        4: (None, None, None, 0, None),
    }


def test_merge_marks_sources_and_rejects_only_repeating_deliveries(spark):
    roster = [
        person(m=1, M4=30),
        person(m=2, M4=31),
        person(country="C02", m=1, M4=40),
        person(country="C02", m=1, M4=41),  # repeated key: C02 2019 is rejected
    ]
    mod = [
        module(m=1, weightemploy=2.0),
        module(m=3, weightemploy=NAN),
        module(country="C02", m=1),
    ]
    rows = M.person_base(
        harmonize_roster(roster_frame(spark, roster)), harmonize_employment(employment_frame(spark, mod))
    ).collect()
    got = {(r["country"], r["m1"]): (r["merge_status"], r["M4"], r["weightemploy"]) for r in rows}
    assert got == {
        ("C01", 1): ("both", 30, 2.0),
        ("C01", 2): ("left_only", 31, None),
        ("C01", 3): ("right_only", None, None),
    }
    assert all(r["roster_collected_at"] is None for r in rows if r["merge_status"] == "right_only")


def test_merge_without_delivery_scope_raises_on_repeats(spark):
    left = roster_frame(spark, [person(m=1), person(m=1)])
    right = employment_frame(spark, [module(m=1)])
    with pytest.raises(ValueError):
        M.merge_one_to_one(
            harmonize_roster(left).withColumnRenamed("collected_at", "a"),
            harmonize_employment(right).withColumnRenamed("collected_at", "b"),
            reject_by=None,
        )


def test_blocks_keep_one_row_per_person(spark, small_dir):
    from rosterflow.plans import jobs

    base = jobs.persons(spark, small_dir)
    n = base.count()
    for block in (B.demography_table, B.main_job_table, B.second_job_table, B.consolidate_persons):
        out = block(base)
        assert out.count() == n
        assert out.select(*B.KEY_NAMES).distinct().count() == n
    # Pooled surveys carry country and wave in front of each block's own columns.
    blocks = (B.demography_table, B.main_job_table, B.second_job_table, B.consolidate_persons)
    widths = [len(f(base).columns) - 2 for f in blocks]
    assert widths == [21, 24, 17, 53]
    assert all(f(base).columns[:2] == ["country", "wave"] for f in blocks)


def test_shared_columns_keep_the_left_value_or_both_with_suffixes(spark):
    # Made-up rows: a roster and a module that both carry a sex column.
    left = spark.createDataFrame([("C01", 2019, 1, 1, 1, 1), ("C01", 2019, 1, 1, 2, None)], "country string, wave int, hh1 long, hh2 long, m1 long, sex int")
    right = spark.createDataFrame([("C01", 2019, 1, 1, 1, 2), ("C01", 2019, 1, 1, 2, 1), ("C01", 2019, 1, 1, 3, 2)], "country string, wave int, hh1 long, hh2 long, m1 long, sex int")
    kept = {r["m1"]: (r["merge_status"], r["sex"]) for r in M.merge_one_to_one(left, right).collect()}
    assert kept == {1: ("both", 1), 2: ("both", None), 3: ("right_only", 2)}
    both = M.merge_one_to_one(left, right, suffixes=("_roster", "_module"))
    assert [c for c in both.columns if c.startswith("sex")] == ["sex_roster", "sex_module"]
    got = {r["m1"]: (r["sex_roster"], r["sex_module"]) for r in both.collect()}
    assert got == {1: (1, 2), 2: (None, 1), 3: (None, 2)}
