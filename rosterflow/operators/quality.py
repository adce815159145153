"""Data-quality reports: rule counts per country-wave and data gates.

A QC report is long-format ``(controle, nombre, detail)``.  All rules of a
report are counted in a single aggregation (``count_if`` per rule), so the
table is scanned once whatever the number of rules.  Household-level rules
first reduce persons to one row per household (partial aggregation), then
count households.  Predicates are null-safe: "differs from" is true when the
value is missing, and a missing value never satisfies "equals".

The gates (``demography_invariants``, ``main_job_invariants``) turn the
same counts into verdicts ``(rule, severity, observed, threshold, passed)``;
a failed hard rule rejects the table (see :func:`enforce`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DELIVERY_KEYS, HOUSEHOLD_KEYS, SurveyConfig
from ..functions import survey as S
from ..functions.cleaning import differs, truthy
from .households import with_heads

C = F.col

# Free-text detail of each QC count, shared by the reports and their reference SQL.
DETAILS = {
    "households_without_head": "households with no member of kinship code 1",
    "households_with_several_heads": "households with two or more members of kinship code 1",
    "households_total": "households with at least one person",
    "heads_under_12": "household heads under 12",
    "married_under_12": "married persons under 12",
    "tertiary_under_18": "tertiary level under 18",
    "missing_sexe": "sex missing",
    "missing_age": "cleaned age missing",
    "missing_region": "region missing",
    "missing_milieu": "urban-rural code missing",
    "missing_lien_cm": "kinship to head missing",
    "sex_disagreements": "roster and module sex both present and different",
    "employed_without_status": "employed with no job status",
    "status_outside_employment": "job status present while not employed, working children aside",
    "child_labour": "children aged 10-14 with a job status",
    "employed_without_sector": "employed with no economic section",
    "implausible_hours": "weekly hours above the maximum",
    "hours_gap": "declared hours differ from the daily schedule by more than 10",
    "income_non_response": "income refused or unknown",
    "implausible_income": "monthly income outside the plausible range",
    "inactivity_reason_not_inactive": "inactivity reason present while not inactive",
    "employed_without_unit_formality": "employed with no unit formality",
    "holder_without_status": "second-job holder with no status",
    "non_holder_with_status": "non-holder with a second-job status",
    "implausible_second_job_hours": "second-job hours above the maximum",
    "implausible_second_job_income": "second-job monthly income outside the plausible range",
    "head_sex_missing": "head rows with sex missing",
    "head_age_missing": "head rows with cleaned age missing",
    "head_under_15": "head rows under 15",
    "size_mismatch": "declared size differs from the persons counted",
    "missing_cluster_id": "cluster identifier missing",
    "eligible_without_activity": "eligible without activity status; ages 10-14 are eligible and never have one, so not a gate",
    "employed_without_second_job_answer": "eligible and employed with no second-job answer",
    "missing_household_id": "household identifier missing",
    "more_employed_than_members": "more employed than members",
    "active_flag_without_employed": "has-employed flag set with nobody employed",
    "households_without_unique_head": "households whose head count is not exactly one, headless ones included",
}


def detail_lookup(details: Mapping[str, str]) -> Column:
    pairs = []
    for k, v in details.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[C("controle")]


def rule_counts(df: DataFrame, rules: Mapping[str, tuple], by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Rows matching each named predicate: ``{name: (predicate, detail)}`` -> (controle, nombre, detail)."""
    names = list(rules)
    wide = df.groupBy(*by).agg(*[F.count_if(truthy(p)).cast("long").alias(n) for n, (p, _) in rules.items()])
    long = wide.unpivot(list(by), names, "controle", "nombre")
    return long.withColumn("detail", detail_lookup({n: d for n, (_, d) in rules.items()}))


def exactly_one_per_group(df: DataFrame, keys: Sequence[str], pred: Column, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Per ``by``: groups with no matching row, with several, and all groups."""
    per_group = df.groupBy(*keys).agg(F.count_if(truthy(pred)).alias("k"))
    return per_group.groupBy(*by).agg(
        F.count_if(C("k") == 0).cast("long").alias("none"),
        F.count_if(C("k") > 1).cast("long").alias("several"),
        F.count(F.lit(1)).cast("long").alias("groups"),
    )


def household_head_counts(persons: DataFrame) -> DataFrame:
    summary = exactly_one_per_group(persons, HOUSEHOLD_KEYS, C("M2") == 1)
    rules = {
        "households_without_head": (C("none"), DETAILS["households_without_head"]),
        "households_with_several_heads": (C("several"), DETAILS["households_with_several_heads"]),
        "households_total": (C("groups"), DETAILS["households_total"]),
    }
    named = summary.select(*DELIVERY_KEYS, *[p.alias(n) for n, (p, _) in rules.items()])
    long = named.unpivot(list(DELIVERY_KEYS), list(rules), "controle", "nombre")
    return long.withColumn("detail", detail_lookup({k: v[1] for k, v in rules.items()}))


def _summed(homes: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """Add up counts per household to one row per country-wave and named count."""
    wide = homes.groupBy(*DELIVERY_KEYS).agg(*[F.sum(c).cast("long").alias(n) for n, c in counts.items()])
    long = wide.unpivot(list(DELIVERY_KEYS), list(counts), "controle", "nombre")
    return long.withColumn("detail", detail_lookup({n: DETAILS[n] for n in counts}))


def tertiary_under_18(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    age = S.clean_age(cfg)
    tertiary = truthy(S.raw_education_level() == 6)
    not_none = differs("M13", 2)
    not_preschool_age = ~(C("M13").isNull() & truthy(age < cfg.education_min_age))
    return truthy(age < cfg.tertiary_min_age) & tertiary & not_none & not_preschool_age


def demography_rules(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    age = S.clean_age(cfg)
    return {
        "heads_under_12": (truthy(C("M2") == 1) & truthy(age < cfg.head_min_age_demography), DETAILS["heads_under_12"]),
        "married_under_12": (S.married(cfg) & truthy(age < cfg.marital_min_age), DETAILS["married_under_12"]),
        "tertiary_under_18": (tertiary_under_18(cfg), DETAILS["tertiary_under_18"]),
        "missing_sexe": (C("M3").isNull(), DETAILS["missing_sexe"]),
        "missing_age": (age.isNull(), DETAILS["missing_age"]),
        "missing_region": (C("Region").isNull(), DETAILS["missing_region"]),
        "missing_milieu": (C("MILIEU").isNull(), DETAILS["missing_milieu"]),
        "missing_lien_cm": (C("M2").isNull(), DETAILS["missing_lien_cm"]),
        "sex_disagreements": (S.sex_mismatch() == 1, DETAILS["sex_disagreements"]),
    }


def demography_qc(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ten counts, taken per household first, since one of them is about households."""
    rules = demography_rules(cfg)
    homes = persons.groupBy(*HOUSEHOLD_KEYS).agg(
        F.count_if(truthy(C("M2") == 1)).alias("_heads"), *[F.count_if(truthy(p)).alias(n) for n, (p, _) in rules.items()]
    )
    return _summed(homes, {"households_without_unique_head": (C("_heads") != 1).cast("int"), **{n: C(n) for n in rules}})


def main_job_rules(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    employed = truthy(C("sitac") == 1)
    child = S.child_labour(cfg) == 1
    return {
        "employed_without_status": (employed & C("AP3").isNull(), DETAILS["employed_without_status"]),
        "status_outside_employment": (
            C("AP3").isNotNull() & differs("sitac", 1) & ~child,
            DETAILS["status_outside_employment"],
        ),
        "child_labour": (child, DETAILS["child_labour"]),
        "employed_without_sector": (employed & C("AP2_Niv1").isNull(), DETAILS["employed_without_sector"]),
        "implausible_hours": (S.hours_implausible(cfg), DETAILS["implausible_hours"]),
        "hours_gap": (S.hours_gap(cfg) == 1, DETAILS["hours_gap"]),
        "income_non_response": (S.income_non_response(cfg) == 1, DETAILS["income_non_response"]),
        "implausible_income": (
            S.income_implausible("AP13A", "AP13B", "AP13C", cfg),
            DETAILS["implausible_income"],
        ),
        "inactivity_reason_not_inactive": (
            C("SE11").isNotNull() & differs("sitac", 4),
            DETAILS["inactivity_reason_not_inactive"],
        ),
        "employed_without_unit_formality": (employed & S.unit_formality().isNull(), DETAILS["employed_without_unit_formality"]),
    }


def main_job_qc(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return rule_counts(persons, main_job_rules(cfg))


def second_job_rules(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    return {
        "holder_without_status": (truthy(C("AS1A") == 1) & C("AS4_AS1").isNull(), DETAILS["holder_without_status"]),
        "non_holder_with_status": (
            C("AS1A").isNotNull() & differs("AS1A", 1) & C("AS4_AS1").isNotNull(),
            DETAILS["non_holder_with_status"],
        ),
        "implausible_second_job_hours": (S.second_job_raw_hours() > cfg.hours_max, DETAILS["implausible_second_job_hours"]),
        "implausible_second_job_income": (
            S.income_implausible("AS10A_AS1", "AS10B_AS1", "AS10C_AS1", cfg),
            DETAILS["implausible_second_job_income"],
        ),
    }


def second_job_qc(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return rule_counts(persons, second_job_rules(cfg))


def household_qc(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five household counts: one over households, four over their heads."""
    homes = with_heads(persons, {"members": F.count("*")}, {"sex": C("M3"), "age": S.clean_age(cfg), "size": C("hhsize")})

    def heads(rule) -> Column:
        return F.size(F.filter("heads", rule))

    counts = {
        "households_without_unique_head": (F.size("heads") != 1).cast("int"),
        "head_sex_missing": heads(lambda h: h["sex"].isNull()),
        "head_age_missing": heads(lambda h: h["age"].isNull()),
        "head_under_15": heads(lambda h: truthy(h["age"] < cfg.head_min_age_household)),
        "size_mismatch": heads(lambda h: ~h["size"].eqNullSafe(C("members"))),
    }
    return _summed(homes, counts)


def consolidated_person_qc(persons: DataFrame) -> DataFrame:
    eligible = C("weightemploy").isNotNull()
    rules = {
        "missing_cluster_id": (C("hh1").isNull(), DETAILS["missing_cluster_id"]),
        "eligible_without_activity": (
            eligible & C("sitac").isNull(),
            DETAILS["eligible_without_activity"],
        ),
        "employed_without_second_job_answer": (
            eligible & truthy(C("sitac") == 1) & C("AS1A").isNull(),
            DETAILS["employed_without_second_job_answer"],
        ),
    }
    return rule_counts(persons, rules)


def consolidated_household_qc(persons: DataFrame) -> DataFrame:
    """Three counts over household heads and their household's totals."""
    homes = persons.groupBy(*HOUSEHOLD_KEYS).agg(
        F.count("*").alias("members"), F.count_if(truthy(C("sitac") == 1)).alias("employed"), F.count_if(truthy(C("M2") == 1)).alias("heads")
    )
    has_employed = (C("employed") > 0).cast("int")
    broken = {
        "missing_household_id": C("hh1").isNull() | C("hh2").isNull(),
        "more_employed_than_members": C("employed") > C("members"),
        "active_flag_without_employed": (has_employed == 1) & (C("employed") == 0),
    }
    return _summed(homes, {n: F.when(truthy(p), C("heads")).otherwise(0) for n, p in broken.items()})


# Gates ------------------------------------------------------------------------

HARD, SOFT = "hard", "soft"


def _verdicts(wide: DataFrame, rules: Sequence[tuple], by: Sequence[str]) -> DataFrame:
    """rules: (name, severity, comparison, threshold); observed columns are named after rules."""
    rows = []
    for name, severity, op, threshold in rules:
        observed = C(name).cast("double")
        passed = {
            "eq": observed == F.lit(float(threshold)),
            "le": observed <= F.lit(float(threshold)),
            "lt": observed < F.lit(float(threshold)),
        }[op]
        rows.append(
            F.struct(
                F.lit(name).alias("rule"),
                F.lit(severity).alias("severity"),
                observed.alias("observed"),
                F.lit(f"{op} {threshold}").alias("threshold"),
                F.coalesce(passed, F.lit(True)).alias("passed"),
            )
        )
    return wide.select(*by, F.inline(F.array(*rows)))


def demography_invariants(demography: DataFrame, by: Sequence[str] = DELIVERY_KEYS, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gate on the demography block: 11 hard and 2 soft rules per country-wave."""
    age, sex = C("age"), C("sexe")
    counts = {
        "sex_present": sex.isNull(),
        "sex_valid": sex.isNotNull() & ~sex.isin(1, 2),
        "age_missing_only_when_flagged": age.isNull() & (C("flag_age_aberrant") == 0),
        "age_in_bounds": (age < cfg.age_min) | (age > cfg.age_max),
        "nobody_married_under_12": (age < cfg.marital_min_age) & C("matrimoniale").isin(list(cfg.married_codes)),
        "region_present": C("region").isNull(),
        "milieu_present": C("milieu").isNull(),
        "no_code_0_from_12": (C("matrimoniale") == cfg.marital_not_applicable) & (age >= cfg.marital_min_age),
        "level_0_1_implies_track_0": C("niveau_etudes").isin(0, 1) & differs("branche_etudes", 0),
        "under_15_in_groups_1_3": (age < 15) & ~truthy(C("groupe_age").between(1, 3)),
        "no_tertiary_under_18": (C("niveau_etudes") == 6) & (age < cfg.tertiary_min_age),
    }
    homes = demography.groupBy(*by, "id_grappe", "id_menage").agg(
        F.count_if(truthy(C("lien_cm") == 1)).alias("_heads"),
        *[F.count_if(truthy(p)).alias(n) for n, p in counts.items()],
        F.sum("flag_sexe_incoherent").alias("sex_disagreements_below_500"),
    )
    wide = homes.groupBy(*by).agg(
        F.count_if(C("_heads") != 1).alias("one_head_per_household"), *[F.sum(n).alias(n) for n in (*counts, "sex_disagreements_below_500")]
    )
    rules = [
        ("sex_present", HARD, "eq", 0),
        ("sex_valid", HARD, "eq", 0),
        ("age_missing_only_when_flagged", HARD, "eq", 0),
        ("age_in_bounds", HARD, "eq", 0),
        ("one_head_per_household", HARD, "eq", 0),
        ("nobody_married_under_12", HARD, "eq", 0),
        ("region_present", HARD, "eq", 0),
        ("milieu_present", HARD, "eq", 0),
        ("no_code_0_from_12", HARD, "eq", 0),
        ("level_0_1_implies_track_0", HARD, "eq", 0),
        ("under_15_in_groups_1_3", HARD, "eq", 0),
        ("no_tertiary_under_18", SOFT, "eq", 0),
        ("sex_disagreements_below_500", SOFT, "lt", 500),
    ]
    return _verdicts(wide, rules, by)


def main_job_invariants(main: DataFrame, by: Sequence[str] = DELIVERY_KEYS, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gate on the main-job block: 14 hard and 2 soft rules per country-wave."""
    hours, income = C("heures_semaine_principal"), C("revenu_principal_mensuel_fcfa")
    flags = [
        "flag_travail_enfant_10_14",
        "flag_heures_aberrantes",
        "flag_ecart_heures",
        "flag_revenu_non_renseigne",
        "flag_revenu_aberrant",
    ]
    counts = {
        "eligible_has_weight": (C("eligible_module_emploi") == 1) & C("poids_emploi").isNull(),
        "type_is_1_or_2": C("type_emploi").isNotNull() & ~C("type_emploi").isin(1, 2),
        "unit_formality_is_1_or_2": C("formalite_unite").isNotNull() & ~C("formalite_unite").isin(1, 2),
        "job_formality_is_1_or_2": C("formalite_emploi").isNotNull() & ~C("formalite_emploi").isin(1, 2),
        "sector_family_is_1_to_4": C("secteur_isic_principal_4cat").isNotNull() & ~C("secteur_isic_principal_4cat").between(1, 4),
        "hours_in_0_98": (hours < 0) | (hours > cfg.hours_max),
        "income_in_bounds": (income < cfg.income_min) | (income > cfg.income_max),
        **{f"{f}_is_0_or_1": differs(f, 0) & differs(f, 1) for f in flags},
        "status_only_when_employed": C("statut_emploi").isNotNull()
        & differs("situation_activite", 1)
        & (C("flag_travail_enfant_10_14") == 0),
        "employed_without_status_at_most_5": (C("situation_activite") == 1) & C("statut_emploi").isNull(),
    }
    people = main.groupBy(*by, "id_grappe", "id_menage", "id_ordre").agg(
        (F.count("*") - 1).alias("person_key_unique"),
        *[F.count_if(truthy(p)).alias(n) for n, p in counts.items()],
        F.sum("flag_ecart_heures").alias("_gaps"),
        F.count("flag_ecart_heures").alias("_judged"),
    )
    wide = people.groupBy(*by).agg(
        *[F.sum(n).alias(n) for n in ("person_key_unique", *counts)],
        F.try_divide(F.sum("_gaps").cast("double"), F.sum("_judged")).alias("hours_gap_share_below_0_7"),
    )
    rules = [
        ("person_key_unique", HARD, "eq", 0),
        ("eligible_has_weight", HARD, "eq", 0),
        ("type_is_1_or_2", HARD, "eq", 0),
        ("unit_formality_is_1_or_2", HARD, "eq", 0),
        ("job_formality_is_1_or_2", HARD, "eq", 0),
        ("sector_family_is_1_to_4", HARD, "eq", 0),
        ("hours_in_0_98", HARD, "eq", 0),
        ("income_in_bounds", HARD, "eq", 0),
        *[(f"{f}_is_0_or_1", HARD, "eq", 0) for f in flags],
        ("status_only_when_employed", HARD, "eq", 0),
        ("employed_without_status_at_most_5", SOFT, "le", 5),
        ("hours_gap_share_below_0_7", SOFT, "lt", 0.7),
    ]
    return _verdicts(wide, rules, by)


class GateFailed(RuntimeError):
    pass


def enforce(verdicts: DataFrame) -> DataFrame:
    """Raise when a hard rule fails; return the verdict table otherwise.

    The failures are summarised per rule (one row per rule, with its number
    of failing deliveries), so the message stays small however many
    deliveries there are.
    """
    failed = (
        verdicts.where((C("severity") == HARD) & ~C("passed"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min(F.concat_ws("/", "country", C("wave").cast("string"))).alias("first"))
        .collect()
    )
    if failed:
        listed = ", ".join(f"{r['rule']} in {r['deliveries']} deliveries (first {r['first']})" for r in sorted(failed, key=lambda r: r["rule"]))
        raise GateFailed(f"hard data rules failed: {listed}")
    return verdicts


# Reference SQL (DuckDB) -------------------------------------------------------------

_AGE_SQL = "(CASE WHEN M4 = 99 OR M4 < 0 OR M4 > 110 THEN NULL ELSE M4 END)"
_RAW_LEVEL_SQL = "(CASE WHEN M15 = 1 THEN M16a WHEN M15 = 2 THEN coalesce(M20a, M19a) END)"
_HOURS_SQL = "(CASE WHEN AP10C > 98 THEN NULL ELSE AP10C END)"
_SPAN_SQL = (
    "(CASE WHEN (AP18B_H + AP18B_M / 60.0) - (AP18A_H + AP18A_M / 60.0) < 0 "
    "THEN (AP18B_H + AP18B_M / 60.0) - (AP18A_H + AP18A_M / 60.0) + 24 "
    "ELSE (AP18B_H + AP18B_M / 60.0) - (AP18A_H + AP18A_M / 60.0) END)"
)


def _income_sql(mode: str, amount: str, bracket: str) -> str:
    mid = (
        f"(CASE {bracket} WHEN 1 THEN 17500.0 WHEN 2 THEN 67500.0 WHEN 19 THEN 950000.0 WHEN 20 THEN 1125000.0 "
        f"WHEN 21 THEN 1375000.0 WHEN 22 THEN 1750000.0 WHEN 23 THEN 2250000.0 WHEN 24 THEN 2750000.0 "
        f"WHEN 25 THEN 3000000.0 ELSE CASE WHEN {bracket} BETWEEN 3 AND 18 THEN 125000.0 + 50000.0 * ({bracket} - 3) END END)"
    )
    return (
        f"(CASE WHEN {mode} = 1 THEN {amount} WHEN {mode} = 2 THEN {amount} / 12.0 "
        f"WHEN {mode} = 3 THEN {mid} WHEN {mode} = 4 THEN {mid} / 12.0 END)"
    )


def _counts_sql(source: str, rules: dict) -> str:
    """One row per country, wave and rule over ``source``."""
    return " UNION ALL ".join(
        f"SELECT country, wave, '{n}' AS controle, CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS nombre, "
        f"'{DETAILS[n]}' AS detail FROM {source} GROUP BY country, wave"
        for n, p in rules.items()
    )


def _qc_sql(body: str, extra_ctes: str = "") -> str:
    from .merge import PERSONS_SQL

    return PERSONS_SQL + extra_ctes + f", report AS ({body}) SELECT * FROM report"


_HEADS_PER_HOUSEHOLD = (
    ", hh AS (SELECT country, wave, hh1, hh2, count(*) FILTER (WHERE M2 = 1) AS k FROM persons GROUP BY ALL)"
)
_UNIQUE_HEAD_SQL = _counts_sql("hh", {"households_without_unique_head": "k <> 1"})
_CHILD_SQL = "(M4 BETWEEN 10 AND 14 AND AP3 IS NOT NULL)"
_EMP_SQL = "sitac = 1"

HOUSEHOLD_HEAD_COUNTS_SQL = _qc_sql(
    _counts_sql(
        "hh",
        {"households_without_head": "k = 0", "households_with_several_heads": "k > 1", "households_total": "TRUE"},
    ),
    _HEADS_PER_HOUSEHOLD,
)

DEMOGRAPHY_QC_SQL = _qc_sql(
    _UNIQUE_HEAD_SQL
    + " UNION ALL "
    + _counts_sql(
        "persons",
        {
            "heads_under_12": f"M2 = 1 AND {_AGE_SQL} < 12",
            "married_under_12": f"M25 IN (2, 3) AND {_AGE_SQL} >= 12 AND {_AGE_SQL} < 12",
            "tertiary_under_18": (
                f"{_AGE_SQL} < 18 AND {_RAW_LEVEL_SQL} = 6 AND (M13 IS NULL OR M13 <> 2) "
                f"AND NOT (M13 IS NULL AND coalesce({_AGE_SQL} < 6, FALSE))"
            ),
            "missing_sexe": "M3 IS NULL",
            "missing_age": f"{_AGE_SQL} IS NULL",
            "missing_region": "Region IS NULL",
            "missing_milieu": "MILIEU IS NULL",
            "missing_lien_cm": "M2 IS NULL",
            "sex_disagreements": "M3 IS NOT NULL AND m3E IS NOT NULL AND M3 <> m3E",
        },
    ),
    _HEADS_PER_HOUSEHOLD,
)

_UNIT_NULL_SQL = (
    "(CASE WHEN AP6E IN (1, 2) AND (AP6A = 3 OR AP6D IN (1, 3)) THEN 2 "
    "WHEN AP6E IN (1, 2) AND AP6A IS NOT NULL AND AP6A <> 3 AND AP6D = 2 THEN 1 END) IS NULL"
)
_MAIN_INCOME = _income_sql("AP13A", "AP13B", "AP13C")

MAIN_JOB_QC_SQL = _qc_sql(
    _counts_sql(
        "persons",
        {
            "employed_without_status": f"{_EMP_SQL} AND AP3 IS NULL",
            "status_outside_employment": f"AP3 IS NOT NULL AND sitac IS DISTINCT FROM 1 AND NOT coalesce({_CHILD_SQL}, FALSE)",
            "child_labour": _CHILD_SQL,
            "employed_without_sector": f"{_EMP_SQL} AND AP2_Niv1 IS NULL",
            "implausible_hours": "AP10C > 98",
            "hours_gap": f"abs({_HOURS_SQL} - {_SPAN_SQL} * AP10B) > 10",
            "income_non_response": "AP13A IN (5, 6)",
            "implausible_income": f"{_MAIN_INCOME} < 1000 OR {_MAIN_INCOME} > 5000000",
            "inactivity_reason_not_inactive": "SE11 IS NOT NULL AND sitac IS DISTINCT FROM 4",
            "employed_without_unit_formality": f"{_EMP_SQL} AND {_UNIT_NULL_SQL}",
        },
    )
)

_SEC_INCOME = _income_sql("AS10A_AS1", "AS10B_AS1", "AS10C_AS1")
SECOND_JOB_QC_SQL = _qc_sql(
    _counts_sql(
        "persons",
        {
            "holder_without_status": "AS1A = 1 AND AS4_AS1 IS NULL",
            "non_holder_with_status": "AS1A IS NOT NULL AND AS1A <> 1 AND AS4_AS1 IS NOT NULL",
            "implausible_second_job_hours": "AS9C_AS1 / 60.0 * AS9B_AS1 > 98",
            "implausible_second_job_income": f"{_SEC_INCOME} < 1000 OR {_SEC_INCOME} > 5000000",
        },
    )
)

HOUSEHOLD_QC_SQL = _qc_sql(
    _UNIQUE_HEAD_SQL
    + " UNION ALL "
    + _counts_sql(
        "dl LEFT JOIN heads USING (country, wave)",
        {
            "head_sex_missing": "heads.hh1 IS NOT NULL AND M3 IS NULL",
            "head_age_missing": f"heads.hh1 IS NOT NULL AND {_AGE_SQL} IS NULL",
            "head_under_15": f"heads.hh1 IS NOT NULL AND {_AGE_SQL} < 15",
            "size_mismatch": "heads.hh1 IS NOT NULL AND hhsize IS DISTINCT FROM members",
        },
    ),
    _HEADS_PER_HOUSEHOLD
    + ", dl AS (SELECT DISTINCT country, wave FROM persons)"
    + ", heads AS (SELECT p.*, c.members FROM persons p JOIN (SELECT country, wave, hh1, hh2, count(*) AS members "
    + "FROM persons GROUP BY ALL) c USING (country, wave, hh1, hh2) WHERE p.M2 = 1)",
)

CONSOLIDATED_PERSON_QC_SQL = _qc_sql(
    _counts_sql(
        "persons",
        {
            "missing_cluster_id": "hh1 IS NULL",
            "eligible_without_activity": "weightemploy IS NOT NULL AND sitac IS NULL",
            "employed_without_second_job_answer": "weightemploy IS NOT NULL AND sitac = 1 AND AS1A IS NULL",
        },
    )
)

CONSOLIDATED_HOUSEHOLD_QC_SQL = _qc_sql(
    _counts_sql(
        "dl LEFT JOIN heads USING (country, wave)",
        {
            "missing_household_id": "heads.k IS NOT NULL AND (hh1 IS NULL OR hh2 IS NULL)",
            "more_employed_than_members": "heads.k IS NOT NULL AND employed > members",
            "active_flag_without_employed": "heads.k IS NOT NULL AND (CASE WHEN employed > 0 THEN 1 ELSE 0 END) = 1 AND employed = 0",
        },
    ),
    ", dl AS (SELECT DISTINCT country, wave FROM persons)"
    + ", heads AS (SELECT p.hh1, p.hh2, p.country, p.wave, 1 AS k, c.members, c.employed FROM persons p JOIN "
    + "(SELECT country, wave, hh1, hh2, count(*) AS members, count(*) FILTER (WHERE sitac = 1) AS employed "
    + "FROM persons GROUP BY ALL) c USING (country, wave, hh1, hh2) WHERE p.M2 = 1)",
)
