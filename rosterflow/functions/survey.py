"""Derived survey variables as column expressions over the person base.

The person base carries the raw roster and module columns (``M4``, ``AP10C``,
...).  Each function below returns the expression of one derived variable
for a ``SurveyConfig``; the block builders and the reports reuse the same
expressions, so a rule is written once.  Order matters where one variable
reads another cleaned one (marital status and education read the cleaned
age, underemployment reads the cleaned hours), which is why these helpers
compose expressions instead of relying on column order.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SurveyConfig
from .cleaning import (
    bin_numeric,
    bracket_midpoint,
    classify_all_of,
    code_missing,
    composite_key,
    flag,
    flag_mismatch,
    neutralize_outliers,
    null_sentinels,
    out_of_range,
    recode,
    route_value,
    truthy,
)

C = F.col


def _memo(fn):
    """Build an expression once per Spark context and argument set.

    Expression trees are assembled through many calls into the JVM; derived
    variables reuse one another (cleaned age feeds groups, marital status,
    education...), so caching the built ``Column`` keeps plan construction
    fast.  Columns are immutable, so sharing them between plans is safe.
    Configurations are told apart by their values.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), tuple(repr(a) if isinstance(a, SurveyConfig) else a for a in args))
        hit = cache.get(key)
        if hit is None or hit[0] is not sc:
            hit = (sc, fn(*args))
            cache[key] = hit
        return hit[1]

    return wrapper


# Keys ---------------------------------------------------------------------


@_memo
def household_id() -> Column:
    """``id_men``: cluster and household as whole numbers, e.g. ``12_3``."""
    return composite_key("hh1", "hh2")


@_memo
def person_key_columns() -> list[Column]:
    return [
        C("country"),
        C("wave"),
        C("hh1").alias("id_grappe"),
        C("hh2").alias("id_menage"),
        C("m1").alias("id_ordre"),
    ]


# Demography ---------------------------------------------------------------


@_memo
def age_known(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Roster age with the "don't know" code removed (no flag)."""
    return null_sentinels("M4", cfg.age_unknown_codes)


@_memo
def age_implausible(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return out_of_range(age_known(cfg), cfg.age_min, cfg.age_max)


@_memo
def clean_age(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Age with unknown and implausible values set to NULL."""
    return F.when(~age_implausible(cfg), age_known(cfg))


@_memo
def age_flag(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return age_implausible(cfg).cast("int")


@_memo
def age_group(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return bin_numeric(clean_age(cfg), cfg.age_group_edges)


@_memo
def sex_mismatch() -> Column:
    return flag_mismatch("M3", "m3E")


@_memo
def kinship_group() -> Column:
    return recode("M2", {1: [1], 2: [2], 3: [3], 4: [4, 5, 6, 7], 5: [8, 9]})


@_memo
def marital_status(cfg: SurveyConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    """(matrimoniale, flag_matrimoniale_manquant)."""
    return code_missing("M25", clean_age(cfg) >= cfg.marital_min_age, cfg.marital_not_applicable, cfg.marital_missing)


@_memo
def married(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Married and in scope of the question (age not below the threshold)."""
    return truthy(C("M25").isin(list(cfg.married_codes)) & ~truthy(clean_age(cfg) < cfg.marital_min_age))


@_memo
def raw_education_level() -> Column:
    """Current level if at school now, else level reached (with its fallback)."""
    return route_value("M15", {1: C("M16a"), 2: F.coalesce(C("M20a"), C("M19a"))})


@_memo
def education_level(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    raw = raw_education_level()
    return (
        F.when(C("M13").isNull() & truthy(clean_age(cfg) < cfg.education_min_age), F.lit(0))
        .when(C("M13") == 2, F.lit(1))
        .when(raw == 0, F.lit(2))
        .when(raw == 1, F.lit(3))
        .when(raw.isin(2, 4), F.lit(4))
        .when(raw.isin(3, 5), F.lit(5))
        .when(raw == 6, F.lit(6))
    )


@_memo
def education_track(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    raw = raw_education_level()
    level = education_level(cfg)
    return (
        F.when(level.isin(0, 1) | raw.isin(0, 1), F.lit(0))
        .when(raw.isin(2, 3), F.lit(1))
        .when(raw.isin(4, 5), F.lit(2))
        .when(raw == 6, F.lit(3))
    )


# Main job -----------------------------------------------------------------


@_memo
def module_eligible() -> Column:
    return F.when(C("weightemploy").isNotNull(), F.lit(1)).otherwise(F.lit(2))


@_memo
def activity_group() -> Column:
    return recode("sitac", {1: [1], 2: [2], 3: [31, 32, 33], 4: [4]})


@_memo
def employment_type(status: str = "AP3", cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return recode(status, {1: list(cfg.wage_status_codes), 2: list(cfg.self_employed_status_codes)})


@_memo
def child_labour(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    lo, hi = cfg.child_labour_ages
    return flag(C("M4").between(lo, hi) & C("AP3").isNotNull())


@_memo
def sector_family() -> Column:
    return recode("AP2_Niv1", {1: [1], 2: range(2, 7), 3: [7], 4: range(8, 22)})


@_memo
def hours_implausible(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return out_of_range("AP10C", None, cfg.hours_max)


@_memo
def clean_hours(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Usual weekly hours; above the maximum becomes NULL.  No lower bound."""
    return neutralize_outliers("AP10C", None, cfg.hours_max)[0]


@_memo
def daily_span() -> Column:
    """Hours between start and end of the working day; shifts may cross midnight."""
    span = (C("AP18B_H") + C("AP18B_M") / 60.0) - (C("AP18A_H") + C("AP18A_M") / 60.0)
    return F.when(span < 0, span + 24.0).otherwise(span)


@_memo
def hours_gap(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return flag(F.abs(clean_hours(cfg) - daily_span() * C("AP10B")) > cfg.hours_gap_tolerance)


@_memo
def underemployment(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    hours = clean_hours(cfg)
    short = truthy(
        (hours < cfg.short_hours) & C("AP11A").isin(list(cfg.short_hours_reasons)) & (C("R3") == 1)
    )
    return F.when(hours.isNull(), F.lit(None).cast("int")).when(short, F.lit(1)).otherwise(F.lit(2))


@_memo
def converted_income(mode: str, amount: str, bracket: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    """Monthly amount from a declared amount or bracket, before bounds."""
    mid = bracket_midpoint(bracket, cfg.income_brackets)
    return (
        F.when(C(mode) == 1, C(amount))
        .when(C(mode) == 2, C(amount) / 12.0)
        .when(C(mode) == 3, mid)
        .when(C(mode) == 4, mid / 12.0)
    )


@_memo
def income_implausible(mode: str, amount: str, bracket: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return out_of_range(converted_income(mode, amount, bracket, cfg), cfg.income_min, cfg.income_max)


@_memo
def clean_income(mode: str, amount: str, bracket: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return F.when(
        ~income_implausible(mode, amount, bracket, cfg), converted_income(mode, amount, bracket, cfg)
    )


@_memo
def main_income(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return clean_income("AP13A", "AP13B", "AP13C", cfg)


@_memo
def income_non_response(cfg: SurveyConfig = DEFAULT_CONFIG) -> Column:
    return flag(C("AP13A").isin(list(cfg.income_non_response_codes)))


@_memo
def unit_informal() -> Column:
    """Market unit (1, 2) that keeps no accounts or pays no tax."""
    return truthy(C("AP6E").isin(1, 2) & ((C("AP6A") == 3) | C("AP6D").isin(1, 3)))


@_memo
def unit_formality() -> Column:
    market = truthy(C("AP6E").isin(1, 2))
    informal = truthy((C("AP6A") == 3) | C("AP6D").isin(1, 3))
    formal = truthy(C("AP6A").isNotNull() & (C("AP6A") != 3) & (C("AP6D") == 2))
    return F.when(market & informal, F.lit(2)).when(market & formal, F.lit(1))


@_memo
def job_formality() -> Column:
    return classify_all_of(["AP16_21A", "AP16_22A", "AP16_23A"])


@_memo
def job_informal() -> Column:
    return truthy(job_formality() == 2)


# Second job ---------------------------------------------------------------


@_memo
def second_job_holder() -> Column:
    """1 when AS1A = 1, 0 for any other answer, NULL when unanswered."""
    return F.when(C("AS1A").isNotNull(), (C("AS1A") == 1).cast("int"))


@_memo
def second_job_count_group() -> Column:
    return F.when(C("AS1B1") == 1, F.lit(1)).when(C("AS1B1") >= 2, F.lit(2))


@_memo
def second_job_raw_hours() -> Column:
    return C("AS9C_AS1") / 60.0 * C("AS9B_AS1")


@_memo
def second_job_hours(cfg: SurveyConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    raw = second_job_raw_hours()
    bad = out_of_range(raw, None, cfg.hours_max)
    return F.when(~bad, raw), bad.cast("int")


@_memo
def second_job_income(cfg: SurveyConfig = DEFAULT_CONFIG) -> tuple[Column, Column]:
    args = ("AS10A_AS1", "AS10B_AS1", "AS10C_AS1", cfg)
    return clean_income(*args), income_implausible(*args).cast("int")


@_memo
def second_job_formality() -> Column:
    return classify_all_of(["AS7B_AS1_A1", "AS7B_AS1_B1", "AS7B_AS1_C1"])
