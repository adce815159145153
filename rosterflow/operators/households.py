"""Households: member counts, employment rollup, head table and consolidation.

A household is ``country, wave, hh1, hh2``.  All rollups are ``groupBy``
aggregations with map-side partial aggregation, so a household (or any
key) with very many rows never has to sit in one task's memory, and the
shuffle carries at most one partial row per household per task instead of
every person.  The household table has a row for each head (kinship code 1),
whose attributes are gathered by the same aggregation.  A household
without a head disappears from the head table; one with two heads gives
two rows, so dirty data still reaches the reports (the QC reports count
such households).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, HOUSEHOLD_KEYS, SurveyConfig
from ..functions import survey as S
from ..functions.cleaning import truthy

C = F.col
HOUSEHOLD_OUT_KEYS = ["country", "wave", "id_grappe", "id_menage", "id_men"]


def group_totals(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column] | None = None, size_col: str = "group_size") -> DataFrame:
    """Group size and conditional group counts on every member's row (window, no ordering)."""
    w = Window.partitionBy(*keys)
    cols = {size_col: F.count(F.lit(1)).over(w)}
    for name, cond in (conditions or {}).items():
        cols[name] = F.count_if(truthy(cond)).over(w)
    return df.withColumns(cols)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, keep: bool = True, marker: str = "first_in_group") -> DataFrame:
    """Mark (or keep only) one row per group; an explicit order makes the choice deterministic."""
    w = Window.partitionBy(*keys).orderBy(*order)
    marked = df.withColumn(marker, (F.row_number().over(w) == 1).cast("int"))
    return marked.where(C(marker) == 1).drop(marker) if keep else marked


def member_totals(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every person with the size of their household and its number of men, women, children and employed members."""
    age = S.clean_age(cfg)
    counts = {
        "nb_hommes": C("M3") == 1,
        "nb_femmes": C("M3") == 2,
        "nb_u15": age < cfg.adult_age,
        "nb_occupes": C("sitac") == 1,
    }
    rows = group_totals(persons.select(*HOUSEHOLD_KEYS, "m1", "M3", "M4", "sitac"), HOUSEHOLD_KEYS, counts, "nb_membres")
    return rows.select(*_household_key_out(), C("m1").alias("id_ordre"), "nb_membres", *counts)


def reference_persons(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One person for each household: its head, or without one its oldest member; the first listed among several.

    The head table leaves out households without a head and repeats those with
    two; this table has every household once.
    """
    head = F.coalesce(C("M2") == 1, F.lit(False))
    rows = persons.select(*HOUSEHOLD_KEYS, "m1", "M3", head.alias("est_chef"), S.clean_age(cfg).alias("age"))
    chosen = first_per_group(rows, HOUSEHOLD_KEYS, [F.desc("est_chef"), F.desc_nulls_last("age"), "m1"])
    return chosen.select(*_household_key_out(), C("m1").alias("id_ordre"), "est_chef", C("M3").alias("sexe"), "age")


def _household_key_out() -> list[Column]:
    return [
        C("country"),
        C("wave"),
        C("hh1").alias("id_grappe"),
        C("hh2").alias("id_menage"),
        S.household_id().alias("id_men"),
    ]


def composition_aggregates(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    age = S.clean_age(cfg)
    return {
        "nb_membres": F.count(F.lit(1)),
        "nb_hommes": F.count_if(truthy(C("M3") == 1)),
        "nb_femmes": F.count_if(truthy(C("M3") == 2)),
        "nb_u15": F.count_if(truthy(age < cfg.adult_age)),
        "nb_15plus": F.count_if(truthy(age >= cfg.adult_age)),
    }


def employment_aggregates(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    employed = truthy(C("sitac") == 1)
    return {
        "nb_occupes": F.count_if(employed),
        "nb_salaries": F.count_if(employed & truthy(C("AP3").isin(list(cfg.wage_status_codes)))),
        "nb_informels": F.count_if(S.unit_informal() | S.job_informal()),
    }


def household_composition(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members, men, women, under 15 and 15 and over, per household."""
    aggs = composition_aggregates(cfg)
    out = persons.groupBy(*HOUSEHOLD_KEYS).agg(*[a.cast("long").alias(n) for n, a in aggs.items()])
    return out.select(*_household_key_out(), *aggs.keys())


def household_employment(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Employed, wage-earning and informal members, and whether anyone is employed."""
    aggs = employment_aggregates(cfg)
    out = persons.groupBy(*HOUSEHOLD_KEYS).agg(*[a.cast("long").alias(n) for n, a in aggs.items()])
    return out.select(
        *_household_key_out(), *aggs.keys(), (C("nb_occupes") > 0).cast("int").alias("a_actif_occupe")
    )


def dependency_ratio_expr() -> Column:
    return F.try_divide((C("nb_membres") - C("nb_occupes")).cast("double"), C("nb_occupes").cast("double"))


def dependency_ratio(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """(members - employed) / employed per household; NULL when nobody is employed."""
    out = persons.groupBy(*HOUSEHOLD_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("nb_membres"),
        F.count_if(truthy(C("sitac") == 1)).cast("long").alias("nb_occupes"),
    )
    return out.select(*_household_key_out(), "nb_membres", "nb_occupes", dependency_ratio_expr().alias("ratio_dependance"))


def head_columns(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    matri, _ = S.marital_status(cfg)
    return {
        "poids": C("hhweight"),
        "taille_menage": C("hhsize"),
        "sexe_cm": C("M3"),
        "age_cm": S.clean_age(cfg),
        "groupe_age_cm": S.age_group(cfg),
        "situation_matrimoniale_cm": matri,
        "niveau_etudes_cm": S.education_level(cfg),
        "branche_etudes_cm": S.education_track(cfg),
        "region": C("Region"),
        "departement": C("departement"),
        "milieu": C("MILIEU"),
        "milieu_etendu": C("milieu_etendu"),
    }


COMPOSITION_COLUMNS = ["nb_membres", "nb_hommes", "nb_femmes", "nb_u15", "nb_15plus"]
EMPLOYMENT_COLUMNS = ["nb_occupes", "nb_salaries", "nb_informels", "a_actif_occupe", "ratio_dependance"]


def with_heads(persons: DataFrame, totals: Mapping[str, Column], head: Mapping[str, Column]) -> DataFrame:
    """One row per household: ``totals`` over its persons, and ``heads``, the ``head`` columns of each head.

    A household has very few heads, so they travel with its totals; persons
    are grouped once and never joined back.
    """
    chosen = F.when(truthy(C("M2") == 1), F.struct(*[c.alias(n) for n, c in head.items()]))
    return persons.groupBy(*HOUSEHOLD_KEYS).agg(*[a.cast("long").alias(n) for n, a in totals.items()], F.collect_list(chosen).alias("heads"))


def consolidate_households(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, with_employment: bool = True) -> DataFrame:
    """Head rows with their household's totals: the 20- or 25-column household table."""
    attrs = head_columns(cfg)
    homes = with_heads(persons, {**composition_aggregates(cfg), **employment_aggregates(cfg)}, attrs)
    joined = homes.select("*", F.inline("heads"))
    cols = [*_household_key_out(), *attrs, *COMPOSITION_COLUMNS]
    if with_employment:
        cols += [
            "nb_occupes",
            "nb_salaries",
            "nb_informels",
            (C("nb_occupes") > 0).cast("int").alias("a_actif_occupe"),
            dependency_ratio_expr().alias("ratio_dependance"),
        ]
    return joined.select(*cols)


def household_table(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 20-column household table (plus country and wave)."""
    return consolidate_households(persons, cfg, with_employment=False)


def attach_household_rollup(households: DataFrame, persons_table: DataFrame) -> DataFrame:
    """Consolidate a stored household table with employment counts from a stored person table."""
    rollup = persons_table.groupBy("country", "wave", "id_men").agg(
        F.count_if(truthy(C("situation_activite") == 1)).cast("long").alias("nb_occupes"),
        F.count_if(truthy(C("situation_activite") == 1) & truthy(C("type_emploi") == 1)).cast("long").alias("nb_salaries"),
        F.count_if(truthy(C("formalite_unite") == 2) | truthy(C("formalite_emploi") == 2)).cast("long").alias("nb_informels"),
    )
    out = households.join(rollup, ["country", "wave", "id_men"], "left")
    return out.withColumns(
        {
            "a_actif_occupe": (C("nb_occupes") > 0).cast("int"),
            "ratio_dependance": dependency_ratio_expr(),
        }
    )


# Reference SQL (DuckDB) -------------------------------------------------------------

_AGE_SQL = "(CASE WHEN M4 = 99 OR M4 < 0 OR M4 > 110 THEN NULL ELSE M4 END)"


def _household_sql(select: str) -> str:
    from .merge import PERSONS_SQL

    return (
        PERSONS_SQL
        + "SELECT country, wave, hh1 AS id_grappe, hh2 AS id_menage, "
        + "CAST(hh1 AS VARCHAR) || '_' || CAST(hh2 AS VARCHAR) AS id_men, "
        + select
        + " FROM persons GROUP BY country, wave, hh1, hh2"
    )


HOUSEHOLD_COMPOSITION_SQL = _household_sql(
    "CAST(count(*) AS BIGINT) AS nb_membres, "
    "CAST(count(*) FILTER (WHERE M3 = 1) AS BIGINT) AS nb_hommes, "
    "CAST(count(*) FILTER (WHERE M3 = 2) AS BIGINT) AS nb_femmes, "
    f"CAST(count(*) FILTER (WHERE {_AGE_SQL} < 15) AS BIGINT) AS nb_u15, "
    f"CAST(count(*) FILTER (WHERE {_AGE_SQL} >= 15) AS BIGINT) AS nb_15plus"
)

HOUSEHOLD_EMPLOYMENT_SQL = _household_sql(
    "CAST(count(*) FILTER (WHERE sitac = 1) AS BIGINT) AS nb_occupes, "
    "CAST(count(*) FILTER (WHERE sitac = 1 AND (AP3 BETWEEN 1 AND 6 OR AP3 = 10)) AS BIGINT) AS nb_salaries, "
    "CAST(count(*) FILTER (WHERE (AP6E IN (1, 2) AND (AP6A = 3 OR AP6D IN (1, 3))) "
    "OR (AP16_21A IS NOT NULL AND AP16_22A IS NOT NULL AND AP16_23A IS NOT NULL "
    "AND NOT (AP16_21A = 1 AND AP16_22A = 1 AND AP16_23A = 1))) AS BIGINT) AS nb_informels, "
    "CASE WHEN count(*) FILTER (WHERE sitac = 1) > 0 THEN 1 ELSE 0 END AS a_actif_occupe"
)

DEPENDENCY_RATIO_SQL = _household_sql(
    "CAST(count(*) AS BIGINT) AS nb_membres, "
    "CAST(count(*) FILTER (WHERE sitac = 1) AS BIGINT) AS nb_occupes, "
    "(count(*) - count(*) FILTER (WHERE sitac = 1)) / NULLIF(count(*) FILTER (WHERE sitac = 1), 0)::DOUBLE "
    "AS ratio_dependance"
)
