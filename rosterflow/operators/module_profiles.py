"""Profiles of the employment module: income, derived main-job codes and occupation titles.

All of them describe module rows as delivered, repeated uploads included.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DELIVERY_KEYS, SurveyConfig
from ..functions import survey as S
from .blocks import income_sql
from .profile import boxplot_stats, histogram, numeric_summary

C = F.col


def module_income(module: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned monthly income of every module row, with its sector family and job type."""
    return module.select(
        *DELIVERY_KEYS,
        S.main_income(cfg).cast("double").alias("income"),
        S.sector_family().alias("sector"),
        S.employment_type("AP3", cfg).alias("job_type"),
    ).where(C("income").isNotNull())


def income_profile(module: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distribution of monthly income overall, by sector family and by job type."""
    groupings = [F.struct(F.lit("all").alias("grouping"), F.lit(0).alias("code"))]
    groupings += [F.struct(F.lit(g).alias("grouping"), C(g).cast("int").alias("code")) for g in ("sector", "job_type")]
    rows = module_income(module, cfg).select(*DELIVERY_KEYS, "income", F.inline(F.array(*groupings))).where(C("code").isNotNull())
    by = [*DELIVERY_KEYS, "grouping", "code"]
    whiskers = boxplot_stats(rows, "income", by).select(*by, "lower_whisker", "upper_whisker")
    return numeric_summary(rows, "income", by).join(whiskers, by)


def income_histogram(module: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, bins: int = 40) -> DataFrame:
    """Equal-width bins of monthly income."""
    return histogram(module_income(module, cfg), "income", bins)


def main_job_frequencies(module: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number and share of module rows per code of the derived main-job variables, NULL included."""
    variables = {
        "situation_activite_grp": S.activity_group(),
        "type_emploi": S.employment_type("AP3", cfg),
        "secteur_isic_principal_4cat": S.sector_family(),
        "formalite_unite": S.unit_formality(),
        "formalite_emploi": S.job_formality(),
    }
    # Few combinations of codes occur, so the rows are counted before they are multiplied by the variables.
    together = module.select(*DELIVERY_KEYS, *[e.cast("int").alias(n) for n, e in variables.items()])
    together = together.groupBy(*together.columns).agg(F.count("*").alias("n"))
    entries = F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), C(v).alias("code")) for v in variables]))
    counts = together.select(*DELIVERY_KEYS, "n", entries).groupBy(*DELIVERY_KEYS, "variable", "code").agg(F.sum("n").alias("persons"))
    totals = together.groupBy(*DELIVERY_KEYS).agg(F.sum("n").alias("total"))
    return counts.join(totals, list(DELIVERY_KEYS)).select(
        *DELIVERY_KEYS, "variable", "code", "persons", (C("persons") * 100.0 / C("total")).alias("pct")
    )


# Characters with the Unicode property White_Space.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_title(texts: pd.Series) -> pd.Series:
    """Lower case, composed accents, single spaces."""
    return texts.map(lambda t: None if t is None else _SPACES.sub(" ", unicodedata.normalize("NFC", t.lower())).strip(" "))


def occupation_titles(module: DataFrame) -> DataFrame:
    """Occupations as written (``AP2_libelle``), brought to one form, with the section they are mostly coded to."""
    written = module.where(C("AP2_libelle").isNotNull()).groupBy("country", "AP2_libelle", "AP2_Niv1").agg(F.count("*").alias("n"))
    titled = written.withColumn("titre", F.pandas_udf(plain_title, "string")("AP2_libelle")).where(C("titre") != "")
    spellings = titled.groupBy("country", "titre").agg(F.count_distinct("AP2_libelle").alias("spellings"))
    coded = titled.groupBy("country", "titre", "AP2_Niv1").agg(F.sum("n").alias("n"))
    section = C("AP2_Niv1")
    best = F.max(F.when(section.isNotNull(), F.struct("n", (-section).alias("minus"))))
    titles = coded.groupBy("country", "titre").agg(
        F.sum("n").alias("persons"), best.alias("best"), F.sum(F.when(section.isNotNull(), C("n"))).alias("with_section")
    )
    return titles.join(spellings, ["country", "titre"]).select(
        "country",
        "titre",
        "persons",
        "spellings",
        (-C("best.minus")).cast("int").alias("section"),
        (C("best.n") * 100.0 / C("with_section")).alias("section_pct"),
    )


# Reference SQL (DuckDB) -------------------------------------------------------------

_INCOME = income_sql("AP13A", "(CASE WHEN isnan(AP13B) THEN NULL ELSE AP13B END)", "AP13C")
_JOB_TYPE = "(CASE WHEN AP3 BETWEEN 1 AND 6 OR AP3 = 10 THEN 1 WHEN AP3 BETWEEN 7 AND 9 THEN 2 END)"
_SECTOR = "(CASE WHEN AP2_Niv1 = 1 THEN 1 WHEN AP2_Niv1 BETWEEN 2 AND 6 THEN 2 WHEN AP2_Niv1 = 7 THEN 3 WHEN AP2_Niv1 BETWEEN 8 AND 21 THEN 4 END)"
_ROWS = f"i AS (SELECT country, wave, CASE WHEN {_INCOME} BETWEEN 1000 AND 5000000 THEN {_INCOME} END AS v, {_SECTOR} AS s, {_JOB_TYPE} AS t FROM employment)"

INCOME_PROFILE_SQL = f"""
WITH {_ROWS},
g AS (SELECT country, wave, 'all' AS grouping, 0 AS code, v FROM i WHERE v IS NOT NULL
      UNION ALL SELECT country, wave, 'sector', s, v FROM i WHERE v IS NOT NULL AND s IS NOT NULL
      UNION ALL SELECT country, wave, 'job_type', t, v FROM i WHERE v IS NOT NULL AND t IS NOT NULL),
q AS (SELECT country, wave, grouping, code, count(*) AS n, avg(v) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS stddev,
             min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
      FROM g GROUP BY ALL)
SELECT q.*, (SELECT min(v) FROM g WHERE (g.country, g.wave, g.grouping, g.code) = (q.country, q.wave, q.grouping, q.code) AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(v) FROM g WHERE (g.country, g.wave, g.grouping, g.code) = (q.country, q.wave, q.grouping, q.code) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
FROM q
"""

_VARIABLES = ["situation_activite_grp", "type_emploi", "secteur_isic_principal_4cat", "formalite_unite", "formalite_emploi"]
_LONG = " UNION ALL ".join(f"SELECT country, wave, '{v}' AS variable, {v} AS code FROM c" for v in _VARIABLES)

MAIN_JOB_FREQUENCIES_SQL = f"""
WITH c AS (
  SELECT country, wave,
         CASE WHEN sitac IN (1, 2) THEN sitac WHEN sitac BETWEEN 31 AND 33 THEN 3 WHEN sitac = 4 THEN 4 END AS situation_activite_grp,
         {_JOB_TYPE} AS type_emploi, {_SECTOR} AS secteur_isic_principal_4cat,
         CASE WHEN AP6E IN (1, 2) THEN CASE WHEN AP6A = 3 OR AP6D IN (1, 3) THEN 2 WHEN AP6A IS NOT NULL AND AP6D = 2 THEN 1 END END AS formalite_unite,
         CASE WHEN AP16_21A IS NOT NULL AND AP16_22A IS NOT NULL AND AP16_23A IS NOT NULL
              THEN CASE WHEN AP16_21A = 1 AND AP16_22A = 1 AND AP16_23A = 1 THEN 1 ELSE 2 END END AS formalite_emploi
  FROM employment),
l AS ({_LONG})
SELECT country, wave, variable, code, count(*) AS persons, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY country, wave, variable) AS pct
FROM l GROUP BY country, wave, variable, code
"""
