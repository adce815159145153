"""Person-level blocks: demography, main job and second job.

Each derived variable is a column expression over the merged person base
(see ``functions.survey``).  The per-topic functions below return the person
key plus that topic's variables; the three block builders return the ordered
thematic tables, and ``consolidate_persons`` the 53-column person table.
All of them are a single projection of the base: no shuffle, no Python,
everything inside one whole-stage-codegen stage.  Country and wave lead
every key so that pooled countries and waves stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SurveyConfig
from ..functions import survey as S
from ..functions.cleaning import flag, nan_to_null

C = F.col
KEY_NAMES = ["country", "wave", "id_grappe", "id_menage", "id_ordre"]
BLOCK_KEYS = ["country", "wave", "id_grappe", "id_menage", "id_ordre", "id_men"]


def _keys(with_household_id: bool = False) -> list[Column]:
    cols = list(S.person_key_columns())
    if with_household_id:
        cols.append(S.household_id().alias("id_men"))
    return cols


def _project(df: DataFrame, columns: dict) -> DataFrame:
    return df.select(*_keys(), *[c.alias(n) for n, c in columns.items()])


# Column sets, in block order ------------------------------------------------


def demography_columns(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    matri, matri_flag = S.marital_status(cfg)
    return {
        "poids": C("hhweight"),
        "taille_menage": C("hhsize"),
        "sexe": C("M3"),
        "age": S.clean_age(cfg),
        "groupe_age": S.age_group(cfg),
        "lien_cm": C("M2"),
        "lien_cm_grp": S.kinship_group(),
        "matrimoniale": matri,
        "niveau_etudes": S.education_level(cfg),
        "branche_etudes": S.education_track(cfg),
        "region": C("Region"),
        "departement": C("departement"),
        "milieu": C("MILIEU"),
        "milieu_etendu": C("milieu_etendu"),
        "flag_sexe_incoherent": S.sex_mismatch(),
        "flag_age_aberrant": S.age_flag(cfg),
        "flag_matrimoniale_manquant": matri_flag,
    }


def main_job_columns(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    return {
        "poids_emploi": C("weightemploy"),
        "eligible_module_emploi": S.module_eligible(),
        "situation_activite": C("sitac"),
        "situation_activite_grp": S.activity_group(),
        "raison_inactivite": C("SE11"),
        "statut_emploi": C("AP3"),
        "type_emploi": S.employment_type("AP3", cfg),
        "flag_travail_enfant_10_14": S.child_labour(cfg),
        "secteur_isic_principal": C("AP2_Niv1"),
        "secteur_isic_principal_4cat": S.sector_family(),
        "heures_semaine_principal": S.clean_hours(cfg),
        "sous_emploi_duree": S.underemployment(cfg),
        "flag_heures_aberrantes": S.hours_implausible(cfg).cast("int"),
        "flag_ecart_heures": S.hours_gap(cfg),
        "revenu_principal_mensuel_fcfa": S.main_income(cfg),
        "revenu_source": C("AP13A"),
        "flag_revenu_non_renseigne": S.income_non_response(cfg),
        "flag_revenu_aberrant": S.income_implausible("AP13A", "AP13B", "AP13C", cfg).cast("int"),
        "formalite_unite": S.unit_formality(),
        "formalite_emploi": S.job_formality(),
    }


def second_job_columns(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    hours, hours_flag = S.second_job_hours(cfg)
    income, income_flag = S.second_job_income(cfg)
    return {
        "poids_emploi": C("weightemploy"),
        "a_emploi_secondaire": S.second_job_holder(),
        "nb_emplois_sec": C("AS1B1"),
        "nb_emplois_sec_grp": S.second_job_count_group(),
        "statut_emploi_sec": C("AS4_AS1"),
        "type_emploi_sec": S.employment_type("AS4_AS1", cfg),
        "secteur_isic_sec_brut": C("AS3S1_OLD"),
        "flag_secteur_ancien_codage": flag(C("AS3S1_OLD").isNotNull()),
        "heures_semaine_sec": hours,
        "flag_heures_sec_abt": hours_flag,
        "revenu_sec_mensuel": income,
        "flag_revenu_sec_abt": income_flag,
        "formalite_emploi_sec": S.second_job_formality(),
    }


def _pick(cols: dict, names: list[str]) -> dict:
    return {n: cols[n] for n in names}


# Demography (one function per variable group) -------------------------------


def clean_sex(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["sexe", "flag_sexe_incoherent"]))


def clean_age(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["age", "flag_age_aberrant"]))


def age_group(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["age", "groupe_age"]))


def kinship_group(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["lien_cm", "lien_cm_grp"]))


def marital_status(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["matrimoniale", "flag_matrimoniale_manquant"]))


def education_level(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["niveau_etudes"]))


def education_track(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["niveau_etudes", "branche_etudes"]))


def geography(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(demography_columns(cfg), ["region", "departement", "milieu", "milieu_etendu"]))


# Main job ---------------------------------------------------------------------


def module_eligibility(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["poids_emploi", "eligible_module_emploi"]))


def activity_status(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(
        base, _pick(main_job_columns(cfg), ["situation_activite", "raison_inactivite", "situation_activite_grp"])
    )


def employment_type(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["statut_emploi", "type_emploi"]))


def child_labour_flag(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["flag_travail_enfant_10_14"]))


def industry_sector(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["secteur_isic_principal", "secteur_isic_principal_4cat"]))


def weekly_hours(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["heures_semaine_principal", "flag_heures_aberrantes"]))


def hours_crosscheck(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["heures_semaine_principal", "flag_ecart_heures"]))


def underemployment(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["sous_emploi_duree"]))


def monthly_income(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(
        base,
        _pick(
            main_job_columns(cfg),
            ["revenu_principal_mensuel_fcfa", "revenu_source", "flag_revenu_non_renseigne", "flag_revenu_aberrant"],
        ),
    )


def unit_formality(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["formalite_unite"]))


def job_formality(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(main_job_columns(cfg), ["formalite_emploi"]))


# Second job -------------------------------------------------------------------


def second_job_holding(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(second_job_columns(cfg), ["a_emploi_secondaire", "nb_emplois_sec", "nb_emplois_sec_grp"]))


def second_job_type(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(second_job_columns(cfg), ["statut_emploi_sec", "type_emploi_sec"]))


def second_job_sector(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(second_job_columns(cfg), ["secteur_isic_sec_brut", "flag_secteur_ancien_codage"]))


def second_job_hours(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(second_job_columns(cfg), ["heures_semaine_sec", "flag_heures_sec_abt"]))


def second_job_income(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(second_job_columns(cfg), ["revenu_sec_mensuel", "flag_revenu_sec_abt"]))


def second_job_formality(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return _project(base, _pick(second_job_columns(cfg), ["formalite_emploi_sec"]))


# Blocks -----------------------------------------------------------------------


def demography_table(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ordered 21-column demography block (plus country and wave)."""
    cols = demography_columns(cfg)
    return base.select(*_keys(True), *[c.alias(n) for n, c in cols.items()])


def main_job_table(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ordered 24-column main-job block (plus country and wave)."""
    cols = main_job_columns(cfg)
    return base.select(*_keys(True), *[c.alias(n) for n, c in cols.items()])


def second_job_table(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ordered 17-column second-job block (plus country and wave)."""
    cols = second_job_columns(cfg)
    return base.select(*_keys(True), *[c.alias(n) for n, c in cols.items()])


def consolidated_person_columns(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    cols = dict(demography_columns(cfg))
    cols.update(main_job_columns(cfg))
    second = dict(second_job_columns(cfg))
    second.pop("poids_emploi")
    cols.update(second)
    return cols


def consolidate_persons(base: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 53-column consolidated person table (plus country and wave).

    When the three blocks come from the same base, consolidation is one
    projection: the 1:1 joins of stored blocks vanish.
    """
    cols = consolidated_person_columns(cfg)
    return base.select(*_keys(True), *[c.alias(n) for n, c in cols.items()])


def join_blocks(demography: DataFrame, main: DataFrame, second: DataFrame) -> DataFrame:
    """Consolidate three stored blocks with 1:1 outer joins on the person key.

    Used when the blocks were written separately; the result has the same
    53 columns as :func:`consolidate_persons`.
    """
    main_rest = [c for c in main.columns if c not in BLOCK_KEYS]
    second_rest = [c for c in second.columns if c not in BLOCK_KEYS and c != "poids_emploi"]
    out = demography.join(main.select(*KEY_NAMES, *main_rest), KEY_NAMES, "full")
    out = out.join(second.select(*KEY_NAMES, *second_rest), KEY_NAMES, "full")
    id_men = F.coalesce(C("id_men"), F.concat(C("id_grappe").cast("string"), F.lit("_"), C("id_menage").cast("string")))
    rest = [c for c in demography.columns if c not in BLOCK_KEYS]
    return out.select(*KEY_NAMES, id_men.alias("id_men"), *rest, *main_rest, *second_rest)


def nan_safe(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column."""
    return df.select(
        *[nan_to_null(C(f.name)).alias(f.name) if f.dataType.typeName() in ("double", "float") else C(f.name) for f in df.schema.fields]
    )


# Reference SQL (DuckDB) -------------------------------------------------------------
# Each derived variable restated as a SQL expression over ``persons`` (see
# ``merge.PERSONS_SQL``); the per-topic queries select the key and theirs.

_AGE = "(CASE WHEN M4 = 99 OR M4 < 0 OR M4 > 110 THEN NULL ELSE M4 END)"
_RAW_LEVEL = "(CASE WHEN M15 = 1 THEN M16a WHEN M15 = 2 THEN coalesce(M20a, M19a) END)"
_LEVEL = (
    f"(CASE WHEN M13 IS NULL AND {_AGE} < 6 THEN 0 WHEN M13 = 2 THEN 1 WHEN {_RAW_LEVEL} = 0 THEN 2 "
    f"WHEN {_RAW_LEVEL} = 1 THEN 3 WHEN {_RAW_LEVEL} IN (2, 4) THEN 4 WHEN {_RAW_LEVEL} IN (3, 5) THEN 5 "
    f"WHEN {_RAW_LEVEL} = 6 THEN 6 END)"
)
_HOURS = "(CASE WHEN AP10C > 98 THEN NULL ELSE AP10C END)"
_SPAN = (
    "(CASE WHEN (AP18B_H + AP18B_M / 60.0) - (AP18A_H + AP18A_M / 60.0) < 0 "
    "THEN (AP18B_H + AP18B_M / 60.0) - (AP18A_H + AP18A_M / 60.0) + 24 "
    "ELSE (AP18B_H + AP18B_M / 60.0) - (AP18A_H + AP18A_M / 60.0) END)"
)
_MIDPOINT = (
    "(CASE {b} WHEN 1 THEN 17500.0 WHEN 2 THEN 67500.0 WHEN 19 THEN 950000.0 WHEN 20 THEN 1125000.0 "
    "WHEN 21 THEN 1375000.0 WHEN 22 THEN 1750000.0 WHEN 23 THEN 2250000.0 WHEN 24 THEN 2750000.0 "
    "WHEN 25 THEN 3000000.0 ELSE CASE WHEN {b} BETWEEN 3 AND 18 THEN 125000.0 + 50000.0 * ({b} - 3) END END)"
)


def income_sql(mode: str, amount: str, bracket: str) -> str:
    mid = _MIDPOINT.format(b=bracket)
    return (
        f"(CASE WHEN {mode} = 1 THEN {amount} WHEN {mode} = 2 THEN {amount} / 12.0 "
        f"WHEN {mode} = 3 THEN {mid} WHEN {mode} = 4 THEN {mid} / 12.0 END)"
    )


_INCOME = income_sql("AP13A", "AP13B", "AP13C")
_INCOME_SEC = income_sql("AS10A_AS1", "AS10B_AS1", "AS10C_AS1")
_HOURS_SEC = "(AS9C_AS1 / 60.0 * AS9B_AS1)"

SQL_EXPRESSIONS = {
    "poids": "hhweight",
    "taille_menage": "hhsize",
    "sexe": "M3",
    "flag_sexe_incoherent": "CASE WHEN M3 IS NOT NULL AND m3E IS NOT NULL AND M3 <> m3E THEN 1 ELSE 0 END",
    "age": _AGE,
    "flag_age_aberrant": "CASE WHEN M4 <> 99 AND (M4 < 0 OR M4 > 110) THEN 1 ELSE 0 END",
    "groupe_age": (
        f"CASE WHEN {_AGE} >= 65 THEN 8 WHEN {_AGE} >= 50 THEN 7 WHEN {_AGE} >= 35 THEN 6 WHEN {_AGE} >= 25 THEN 5 "
        f"WHEN {_AGE} >= 15 THEN 4 WHEN {_AGE} >= 10 THEN 3 WHEN {_AGE} >= 5 THEN 2 WHEN {_AGE} >= 0 THEN 1 END"
    ),
    "lien_cm": "M2",
    "lien_cm_grp": "CASE WHEN M2 IN (1, 2, 3) THEN M2 WHEN M2 BETWEEN 4 AND 7 THEN 4 WHEN M2 IN (8, 9) THEN 5 END",
    "matrimoniale": f"CASE WHEN {_AGE} < 12 THEN 0 WHEN {_AGE} >= 12 AND M25 IS NULL THEN 9 ELSE M25 END",
    "flag_matrimoniale_manquant": f"CASE WHEN {_AGE} >= 12 AND M25 IS NULL THEN 1 ELSE 0 END",
    "niveau_etudes": _LEVEL,
    "branche_etudes": (
        f"CASE WHEN {_LEVEL} IN (0, 1) OR {_RAW_LEVEL} IN (0, 1) THEN 0 WHEN {_RAW_LEVEL} IN (2, 3) THEN 1 "
        f"WHEN {_RAW_LEVEL} IN (4, 5) THEN 2 WHEN {_RAW_LEVEL} = 6 THEN 3 END"
    ),
    "region": "Region",
    "departement": "departement",
    "milieu": "MILIEU",
    "milieu_etendu": "milieu_etendu",
    "poids_emploi": "weightemploy",
    "eligible_module_emploi": "CASE WHEN weightemploy IS NOT NULL THEN 1 ELSE 2 END",
    "situation_activite": "sitac",
    "raison_inactivite": "SE11",
    "situation_activite_grp": "CASE WHEN sitac = 1 THEN 1 WHEN sitac = 2 THEN 2 WHEN sitac IN (31, 32, 33) THEN 3 WHEN sitac = 4 THEN 4 END",
    "statut_emploi": "AP3",
    "type_emploi": "CASE WHEN AP3 BETWEEN 1 AND 6 OR AP3 = 10 THEN 1 WHEN AP3 BETWEEN 7 AND 9 THEN 2 END",
    "flag_travail_enfant_10_14": "CASE WHEN M4 BETWEEN 10 AND 14 AND AP3 IS NOT NULL THEN 1 ELSE 0 END",
    "secteur_isic_principal": "AP2_Niv1",
    "secteur_isic_principal_4cat": (
        "CASE WHEN AP2_Niv1 = 1 THEN 1 WHEN AP2_Niv1 BETWEEN 2 AND 6 THEN 2 WHEN AP2_Niv1 = 7 THEN 3 "
        "WHEN AP2_Niv1 BETWEEN 8 AND 21 THEN 4 END"
    ),
    "heures_semaine_principal": _HOURS,
    "flag_heures_aberrantes": "CASE WHEN AP10C > 98 THEN 1 ELSE 0 END",
    "flag_ecart_heures": f"CASE WHEN abs({_HOURS} - {_SPAN} * AP10B) > 10 THEN 1 ELSE 0 END",
    "sous_emploi_duree": (
        f"CASE WHEN {_HOURS} IS NULL THEN NULL WHEN {_HOURS} < 40 AND AP11A IN (2, 3) AND R3 = 1 THEN 1 ELSE 2 END"
    ),
    "revenu_principal_mensuel_fcfa": f"CASE WHEN {_INCOME} BETWEEN 1000 AND 5000000 THEN {_INCOME} END",
    "revenu_source": "AP13A",
    "flag_revenu_non_renseigne": "CASE WHEN AP13A IN (5, 6) THEN 1 ELSE 0 END",
    "flag_revenu_aberrant": f"CASE WHEN {_INCOME} < 1000 OR {_INCOME} > 5000000 THEN 1 ELSE 0 END",
    "formalite_unite": (
        "CASE WHEN AP6E IN (1, 2) AND (AP6A = 3 OR AP6D IN (1, 3)) THEN 2 "
        "WHEN AP6E IN (1, 2) AND AP6A IS NOT NULL AND AP6A <> 3 AND AP6D = 2 THEN 1 END"
    ),
    "formalite_emploi": (
        "CASE WHEN AP16_21A IS NULL OR AP16_22A IS NULL OR AP16_23A IS NULL THEN NULL "
        "WHEN AP16_21A = 1 AND AP16_22A = 1 AND AP16_23A = 1 THEN 1 ELSE 2 END"
    ),
    "a_emploi_secondaire": "CASE WHEN AS1A IS NULL THEN NULL WHEN AS1A = 1 THEN 1 ELSE 0 END",
    "nb_emplois_sec": "AS1B1",
    "nb_emplois_sec_grp": "CASE WHEN AS1B1 = 1 THEN 1 WHEN AS1B1 >= 2 THEN 2 END",
    "statut_emploi_sec": "AS4_AS1",
    "type_emploi_sec": "CASE WHEN AS4_AS1 BETWEEN 1 AND 6 OR AS4_AS1 = 10 THEN 1 WHEN AS4_AS1 BETWEEN 7 AND 9 THEN 2 END",
    "secteur_isic_sec_brut": "AS3S1_OLD",
    "flag_secteur_ancien_codage": "CASE WHEN AS3S1_OLD IS NOT NULL THEN 1 ELSE 0 END",
    "heures_semaine_sec": f"CASE WHEN {_HOURS_SEC} > 98 THEN NULL ELSE {_HOURS_SEC} END",
    "flag_heures_sec_abt": f"CASE WHEN {_HOURS_SEC} > 98 THEN 1 ELSE 0 END",
    "revenu_sec_mensuel": f"CASE WHEN {_INCOME_SEC} BETWEEN 1000 AND 5000000 THEN {_INCOME_SEC} END",
    "flag_revenu_sec_abt": f"CASE WHEN {_INCOME_SEC} < 1000 OR {_INCOME_SEC} > 5000000 THEN 1 ELSE 0 END",
    "formalite_emploi_sec": (
        "CASE WHEN AS7B_AS1_A1 IS NULL OR AS7B_AS1_B1 IS NULL OR AS7B_AS1_C1 IS NULL THEN NULL "
        "WHEN AS7B_AS1_A1 = 1 AND AS7B_AS1_B1 = 1 AND AS7B_AS1_C1 = 1 THEN 1 ELSE 2 END"
    ),
}


def projection_sql(columns: list[str]) -> str:
    """Reference SQL of a per-person projection: the key plus the named variables."""
    from .merge import PERSONS_SQL

    body = ", ".join(f"{SQL_EXPRESSIONS[c]} AS {c}" for c in columns)
    return (
        PERSONS_SQL
        + f"SELECT country, wave, hh1 AS id_grappe, hh2 AS id_menage, m1 AS id_ordre, {body} FROM persons"
    )


CLEAN_SEX_SQL = projection_sql(["sexe", "flag_sexe_incoherent"])
CLEAN_AGE_SQL = projection_sql(["age", "flag_age_aberrant"])
AGE_GROUP_SQL = projection_sql(["age", "groupe_age"])
KINSHIP_GROUP_SQL = projection_sql(["lien_cm", "lien_cm_grp"])
MARITAL_STATUS_SQL = projection_sql(["matrimoniale", "flag_matrimoniale_manquant"])
EDUCATION_LEVEL_SQL = projection_sql(["niveau_etudes"])
EDUCATION_TRACK_SQL = projection_sql(["niveau_etudes", "branche_etudes"])
GEOGRAPHY_SQL = projection_sql(["region", "departement", "milieu", "milieu_etendu"])
MODULE_ELIGIBILITY_SQL = projection_sql(["poids_emploi", "eligible_module_emploi"])
ACTIVITY_STATUS_SQL = projection_sql(["situation_activite", "raison_inactivite", "situation_activite_grp"])
EMPLOYMENT_TYPE_SQL = projection_sql(["statut_emploi", "type_emploi"])
CHILD_LABOUR_FLAG_SQL = projection_sql(["flag_travail_enfant_10_14"])
INDUSTRY_SECTOR_SQL = projection_sql(["secteur_isic_principal", "secteur_isic_principal_4cat"])
WEEKLY_HOURS_SQL = projection_sql(["heures_semaine_principal", "flag_heures_aberrantes"])
HOURS_CROSSCHECK_SQL = projection_sql(["heures_semaine_principal", "flag_ecart_heures"])
UNDEREMPLOYMENT_SQL = projection_sql(["sous_emploi_duree"])
MONTHLY_INCOME_SQL = projection_sql(
    ["revenu_principal_mensuel_fcfa", "revenu_source", "flag_revenu_non_renseigne", "flag_revenu_aberrant"]
)
UNIT_FORMALITY_SQL = projection_sql(["formalite_unite"])
JOB_FORMALITY_SQL = projection_sql(["formalite_emploi"])
SECOND_JOB_HOLDING_SQL = projection_sql(["a_emploi_secondaire", "nb_emplois_sec", "nb_emplois_sec_grp"])
SECOND_JOB_TYPE_SQL = projection_sql(["statut_emploi_sec", "type_emploi_sec"])
SECOND_JOB_SECTOR_SQL = projection_sql(["secteur_isic_sec_brut", "flag_secteur_ancien_codage"])
SECOND_JOB_HOURS_SQL = projection_sql(["heures_semaine_sec", "flag_heures_sec_abt"])
SECOND_JOB_INCOME_SQL = projection_sql(["revenu_sec_mensuel", "flag_revenu_sec_abt"])
SECOND_JOB_FORMALITY_SQL = projection_sql(["formalite_emploi_sec"])
