"""Survey-weighted estimates: shares, means and the indicator reports.

All indicators of a report are computed in **one** aggregation per
country-wave (one scan, partial aggregation on the map side), then turned
into long format with ``unpivot``.  The aggregated result has one row per
country-wave, so everything after the aggregate is tiny.

Conventions:

* a share is ``100 * sum(w over domain rows meeting the condition) /
  sum(w over domain rows)``; a NULL condition stays in the denominator, no
  match gives 0 and an empty domain gives NULL;
* a mean is ``sum(w * x) / sum(w)`` over domain rows where x is present;
* a row with a NULL weight counts nowhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DELIVERY_KEYS, SurveyConfig
from ..functions import survey as S
from ..functions.cleaning import truthy
from .households import HOUSEHOLD_KEYS, dependency_ratio_expr, with_heads

C = F.col


def weighted_share(pred: Column, weight: Column, domain: Column | None = None) -> Column:
    """Aggregate: 100 * weighted share of ``pred`` within ``domain``."""
    dom = truthy(domain) if domain is not None else F.lit(True)
    num = F.sum(F.when(dom & truthy(pred), weight).otherwise(F.lit(0.0)))
    den = F.sum(F.when(dom, weight))
    return F.try_divide(num * 100.0, den)


def weighted_mean(value: Column, weight: Column, domain: Column | None = None) -> Column:
    """Aggregate: weighted mean of ``value`` over domain rows where value and weight are present."""
    dom = truthy(domain) if domain is not None else F.lit(True)
    keep = dom & value.isNotNull() & weight.isNotNull()
    return F.try_divide(F.sum(F.when(keep, weight * value)), F.sum(F.when(keep, weight)))


def indicator_report(df: DataFrame, indicators: Mapping[str, Column], by: Sequence[str] = DELIVERY_KEYS, digits: Mapping[str, int] | None = None, default_digits: int = 2) -> DataFrame:
    """One aggregation of all indicators per ``by`` group, unpivoted to (indicateur, valeur)."""
    digits = dict(digits or {})
    names = list(indicators)
    wide = df.groupBy(*by).agg(
        *[F.round(a.cast("double"), digits.get(n, default_digits)).alias(n) for n, a in indicators.items()]
    )
    return wide.unpivot(list(by), names, "indicateur", "valeur")


def with_reference(report: DataFrame, published: DataFrame, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Attach the published figure of each indicator (NULL where none is published).

    The published table is a fixed reference table and the report has one
    row per delivery and indicator, so this is a join of two small inputs.
    """
    pub = (
        published.select(*by, C("indicator").alias("indicateur"), C("published_value"))
        .dropDuplicates([*by, "indicateur"])
    )
    return report.join(pub, [*by, "indicateur"], "left").select(
        *report.columns, C("published_value").alias("reference_value")
    )


# Reports ------------------------------------------------------------------------


def demography_indicators(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    w = C("hhweight")
    age = S.clean_age(cfg)
    return {
        "share_women": weighted_share(C("M3") == 2, w),
        "share_under_15": weighted_share(age < 15, w),
        "share_65_plus": weighted_share(age >= 65, w),
        "share_urban": weighted_share(C("MILIEU") == 1, w),
        "share_married": weighted_share(S.married(cfg), w),
        "share_no_schooling": weighted_share(C("M13") == 2, w),
        "mean_age": weighted_mean(age, w),
    }


def demography_estimates(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    return indicator_report(persons, demography_indicators(cfg), by, {"mean_age": 1})


RATE_INDICATORS = [
    "ilo_unemployment_rate",
    "self_employment_rate",
    "wage_employment_rate",
    "primary_sector_share",
    "industry_sector_share",
    "trade_sector_share",
    "services_sector_share",
    "informal_employment_rate",
]
HOURS_INDICATORS = ["long_hours_rate", "time_underemployment_rate", "mean_weekly_hours"]
INCOME_INDICATORS = ["mean_monthly_income", "mean_hourly_pay"]


def labour_definitions(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict[str, tuple[str, Column, Column]]:
    """Each labour indicator as (``share`` or ``mean``, condition or value, domain)."""
    employed = C("sitac") == 1
    hours = S.clean_hours(cfg)
    income = S.main_income(cfg)
    sector = S.sector_family()
    formal = S.job_formality()
    under = S.underemployment(cfg)
    hourly = F.try_divide(income, hours * cfg.weeks_per_month)
    return {
        "ilo_unemployment_rate": ("share", C("sitac") == 2, C("sitac").isin(1, 2)),
        "self_employment_rate": ("share", C("AP3").isin(list(cfg.self_employed_status_codes)), employed),
        "wage_employment_rate": ("share", C("AP3").isin(list(cfg.wage_status_codes)), employed),
        "primary_sector_share": ("share", sector == 1, employed),
        "industry_sector_share": ("share", sector == 2, employed),
        "trade_sector_share": ("share", sector == 3, employed),
        "services_sector_share": ("share", sector == 4, employed),
        "informal_employment_rate": ("share", formal == 2, formal.isNotNull()),
        "long_hours_rate": ("share", hours > cfg.long_hours, employed & hours.isNotNull()),
        "time_underemployment_rate": ("share", under == 1, under.isNotNull()),
        "mean_weekly_hours": ("mean", hours, employed),
        "mean_monthly_income": ("mean", income, employed),
        "mean_hourly_pay": ("mean", hourly, employed & income.isNotNull() & (hours > 0)),
    }


def labour_indicators(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    estimators = {"share": weighted_share, "mean": weighted_mean}
    return {name: estimators[kind](what, C("weightemploy"), domain) for name, (kind, what, domain) in labour_definitions(cfg).items()}


def indicator_sums(names: Iterable[str], cfg: SurveyConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Aggregates that add up over groups: the weight ``w_<name>`` of an indicator's domain, and ``wy_<name>``.

    The indicator is ``wy / w``; for shares, a person counts 100 or 0.
    """
    weight, sums = C("weightemploy"), {}
    for name in names:
        kind, what, domain = labour_definitions(cfg)[name]
        value = F.when(truthy(what), 100.0).otherwise(0.0) if kind == "share" else what.cast("double")
        counted = truthy(domain) & weight.isNotNull() & value.isNotNull()
        sums |= {f"w_{name}": F.sum(F.when(counted, weight)), f"wy_{name}": F.sum(F.when(counted, weight * value))}
    return sums


def estimate_confidence(persons: DataFrame, published: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, z: float = 1.96) -> DataFrame:
    """Sampling error of the labour rates and hours, and whether the published figure lies within it.

    Survey clusters count as drawn with replacement.  Persons are summed up
    per cluster first; everything after that works on clusters.
    """
    by = [*DELIVERY_KEYS, "indicateur"]
    names = RATE_INDICATORS + HOURS_INDICATORS
    sums = [total.alias(name) for name, total in indicator_sums(names, cfg).items()]
    entries = [F.struct(F.lit(name).alias("indicateur"), C(f"w_{name}").alias("w"), C(f"wy_{name}").alias("wy")) for name in names]
    clusters = persons.groupBy(*DELIVERY_KEYS, "hh1").agg(*sums).select(*DELIVERY_KEYS, F.inline(F.array(*entries)))
    whole = Window.partitionBy(*by)
    placed = clusters.withColumn("total", F.sum("w").over(whole)).withColumn("r", F.try_divide(F.sum("wy").over(whole), C("total")))
    off = F.try_divide(F.coalesce("wy", F.lit(0.0)) - C("r") * F.coalesce("w", F.lit(0.0)), C("total"))
    report = placed.groupBy(*by).agg(F.max("r").alias("valeur"), F.count("*").alias("n"), F.sum(off * off).alias("squares"))
    error = F.when(C("n") > 1, F.sqrt(C("n") / (C("n") - 1) * C("squares")))
    known = with_reference(report.select(*by, "valeur", error.alias("standard_error")), published)
    lower, upper = C("valeur") - z * C("standard_error"), C("valeur") + z * C("standard_error")
    reference = C("reference_value")
    agrees = F.when(lower.isNotNull() & reference.isNotNull(), (reference >= lower) & (reference <= upper))
    rounded = {"valeur": C("valeur"), "standard_error": C("standard_error"), "lower": lower, "upper": upper}
    return known.select(*by, *[F.round(c, 6).alias(n) for n, c in rounded.items()], reference, agrees.alias("agrees"))


def labour_estimates(persons: DataFrame, published: DataFrame | None = None, cfg: SurveyConfig = DEFAULT_CONFIG, indicators: Sequence[str] | None = None, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Weighted labour indicators per country-wave, each beside its published figure."""
    allind = labour_indicators(cfg)
    names = list(indicators) if indicators else list(allind)
    report = indicator_report(persons, {n: allind[n] for n in names}, by)
    if published is None:
        return report.withColumn("reference_value", F.lit(None).cast("double"))
    return with_reference(report, published, by)


def labour_market_rates(persons: DataFrame, published: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return labour_estimates(persons, published, cfg, RATE_INDICATORS)


def labour_hours_estimates(persons: DataFrame, published: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return labour_estimates(persons, published, cfg, HOURS_INDICATORS)


def second_job_indicators(cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    w = C("weightemploy")
    holder = C("AS1A") == 1
    hours, _ = S.second_job_hours(cfg)
    income, _ = S.second_job_income(cfg)
    return {
        "second_job_rate": weighted_share(holder, w, C("AS1A").isNotNull()),
        "mean_second_job_income": weighted_mean(income, w, holder),
        "mean_second_job_hours": weighted_mean(hours, w, holder),
    }


def second_job_estimates(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    return indicator_report(persons, second_job_indicators(cfg), by)


def household_estimates(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Mean declared size, share of female heads and mean head age, over head rows."""
    heads = persons.where(truthy(C("M2") == 1))
    w = C("hhweight")
    inds = {
        "mean_household_size": weighted_mean(C("hhsize").cast("double"), w),
        "share_female_head": weighted_share(C("M3") == 2, w),
        "mean_head_age": weighted_mean(S.clean_age(cfg).cast("double"), w),
    }
    return indicator_report(heads, inds, by, {"mean_head_age": 1})


def household_rows(persons: DataFrame) -> DataFrame:
    """A row for each household head with the household's member and employed counts."""
    totals = {"nb_membres": F.count("*"), "nb_occupes": F.count_if(truthy(C("sitac") == 1))}
    homes = with_heads(persons, totals, {c: C(c) for c in ("hhweight", "hhsize", "M3", "M4")})
    return homes.select(*HOUSEHOLD_KEYS, *totals, F.inline("heads"))


def consolidated_estimates(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    rows = household_rows(persons)
    w = C("hhweight")
    inds = {
        "mean_members": weighted_mean(C("nb_membres").cast("double"), w),
        "mean_dependency_ratio": weighted_mean(dependency_ratio_expr(), w, C("nb_occupes") > 0),
        "share_with_employed": weighted_share(C("nb_occupes") > 0, w),
        "share_female_head": weighted_share(C("M3") == 2, w),
    }
    return indicator_report(rows, inds, by)


def regional_unemployment(persons: DataFrame) -> DataFrame:
    """ILO unemployment by country, wave, region and urban-rural area (unrounded)."""
    w = C("weightemploy")
    lf = persons.where(truthy(C("sitac").isin(1, 2)))
    out = lf.groupBy("country", "wave", C("Region").alias("region"), C("MILIEU").alias("milieu")).agg(
        F.count(F.lit(1)).cast("long").alias("persons"),
        F.sum(w).alias("labour_force"),
        F.sum(F.when(C("sitac") == 2, w).otherwise(F.lit(0.0))).alias("_unemployed"),
    )
    rate = F.when(C("labour_force") != 0, F.try_divide(C("_unemployed") * 100.0, C("labour_force")))
    return out.select("country", "wave", "region", "milieu", "persons", "labour_force", rate.alias("unemployment_rate"))


# Reference SQL (DuckDB) -------------------------------------------------------------
# Shares and means written out as plain sums; ``round`` on both sides.

_AGE_SQL = "(CASE WHEN M4 = 99 OR M4 < 0 OR M4 > 110 THEN NULL ELSE M4 END)"
_HOURS_SQL = "(CASE WHEN AP10C > 98 THEN NULL ELSE AP10C END)"


def _share_sql(cond: str, w: str, domain: str = "TRUE") -> str:
    return (
        f"100.0 * sum(CASE WHEN ({domain}) AND ({cond}) THEN {w} ELSE 0 END) "
        f"/ NULLIF(sum(CASE WHEN ({domain}) THEN {w} END), 0)"
    )


def _mean_sql(x: str, w: str, domain: str = "TRUE") -> str:
    keep = f"({domain}) AND ({x}) IS NOT NULL AND {w} IS NOT NULL"
    return f"sum(CASE WHEN {keep} THEN {w} * ({x}) END) / NULLIF(sum(CASE WHEN {keep} THEN {w} END), 0)"


def _report_sql(source: str, indicators: dict, digits: dict | None = None) -> str:
    from .merge import PERSONS_SQL

    digits = digits or {}
    rows = " UNION ALL ".join(
        f"SELECT country, wave, '{n}' AS indicateur, round({e}, {digits.get(n, 2)})::DOUBLE AS valeur "
        f"FROM {source} GROUP BY country, wave"
        for n, e in indicators.items()
    )
    return PERSONS_SQL + f", report AS ({rows}) SELECT * FROM report"


DEMOGRAPHY_ESTIMATES_SQL = _report_sql(
    "persons",
    {
        "share_women": _share_sql("M3 = 2", "hhweight"),
        "share_under_15": _share_sql(f"{_AGE_SQL} < 15", "hhweight"),
        "share_65_plus": _share_sql(f"{_AGE_SQL} >= 65", "hhweight"),
        "share_urban": _share_sql("MILIEU = 1", "hhweight"),
        "share_married": _share_sql(f"M25 IN (2, 3) AND coalesce({_AGE_SQL} >= 12, TRUE)", "hhweight"),
        "share_no_schooling": _share_sql("M13 = 2", "hhweight"),
        "mean_age": _mean_sql(_AGE_SQL, "hhweight"),
    },
    {"mean_age": 1},
)

_SECTOR = (
    "(CASE WHEN AP2_Niv1 = 1 THEN 1 WHEN AP2_Niv1 BETWEEN 2 AND 6 THEN 2 WHEN AP2_Niv1 = 7 THEN 3 "
    "WHEN AP2_Niv1 BETWEEN 8 AND 21 THEN 4 END)"
)
_ALL3 = "AP16_21A IS NOT NULL AND AP16_22A IS NOT NULL AND AP16_23A IS NOT NULL"
_LABOUR_SQL = {
    "ilo_unemployment_rate": _share_sql("sitac = 2", "weightemploy", "sitac IN (1, 2)"),
    "self_employment_rate": _share_sql("AP3 BETWEEN 7 AND 9", "weightemploy", "sitac = 1"),
    "wage_employment_rate": _share_sql("AP3 BETWEEN 1 AND 6 OR AP3 = 10", "weightemploy", "sitac = 1"),
    "primary_sector_share": _share_sql(f"{_SECTOR} = 1", "weightemploy", "sitac = 1"),
    "industry_sector_share": _share_sql(f"{_SECTOR} = 2", "weightemploy", "sitac = 1"),
    "trade_sector_share": _share_sql(f"{_SECTOR} = 3", "weightemploy", "sitac = 1"),
    "services_sector_share": _share_sql(f"{_SECTOR} = 4", "weightemploy", "sitac = 1"),
    "informal_employment_rate": _share_sql(
        "NOT (AP16_21A = 1 AND AP16_22A = 1 AND AP16_23A = 1)", "weightemploy", _ALL3
    ),
    "long_hours_rate": _share_sql(f"{_HOURS_SQL} > 48", "weightemploy", f"sitac = 1 AND {_HOURS_SQL} IS NOT NULL"),
    "time_underemployment_rate": _share_sql(
        f"{_HOURS_SQL} < 40 AND AP11A IN (2, 3) AND R3 = 1", "weightemploy", f"{_HOURS_SQL} IS NOT NULL"
    ),
    "mean_weekly_hours": _mean_sql(_HOURS_SQL, "weightemploy", "sitac = 1"),
}


def _with_reference_sql(names: list[str]) -> str:
    body = _report_sql("persons", {n: _LABOUR_SQL[n] for n in names})
    return body.replace(
        "SELECT * FROM report",
        "SELECT r.country, r.wave, r.indicateur, r.valeur, p.published_value AS reference_value FROM report r "
        "LEFT JOIN (SELECT DISTINCT country, wave, indicator, published_value FROM published_figures) p "
        "ON p.country = r.country AND p.wave = r.wave AND p.indicator = r.indicateur",
    )


LABOUR_MARKET_RATES_SQL = _with_reference_sql([n for n in RATE_INDICATORS])
LABOUR_HOURS_ESTIMATES_SQL = _with_reference_sql([n for n in HOURS_INDICATORS])

_INCOME_SEC_SQL = (
    "(CASE WHEN AS10A_AS1 = 1 THEN AS10B_AS1 WHEN AS10A_AS1 = 2 THEN AS10B_AS1 / 12.0 "
    "WHEN AS10A_AS1 IN (3, 4) THEN (CASE AS10C_AS1 WHEN 1 THEN 17500.0 WHEN 2 THEN 67500.0 WHEN 19 THEN 950000.0 "
    "WHEN 20 THEN 1125000.0 WHEN 21 THEN 1375000.0 WHEN 22 THEN 1750000.0 WHEN 23 THEN 2250000.0 "
    "WHEN 24 THEN 2750000.0 WHEN 25 THEN 3000000.0 ELSE CASE WHEN AS10C_AS1 BETWEEN 3 AND 18 "
    "THEN 125000.0 + 50000.0 * (AS10C_AS1 - 3) END END) / (CASE WHEN AS10A_AS1 = 4 THEN 12.0 ELSE 1.0 END) END)"
)
_INCOME_SEC_CLEAN = f"(CASE WHEN {_INCOME_SEC_SQL} BETWEEN 1000 AND 5000000 THEN {_INCOME_SEC_SQL} END)"
_HOURS_SEC_SQL = "(CASE WHEN AS9C_AS1 / 60.0 * AS9B_AS1 > 98 THEN NULL ELSE AS9C_AS1 / 60.0 * AS9B_AS1 END)"

SECOND_JOB_ESTIMATES_SQL = _report_sql(
    "persons",
    {
        "second_job_rate": _share_sql("AS1A = 1", "weightemploy", "AS1A IS NOT NULL"),
        "mean_second_job_income": _mean_sql(_INCOME_SEC_CLEAN, "weightemploy", "AS1A = 1"),
        "mean_second_job_hours": _mean_sql(_HOURS_SEC_SQL, "weightemploy", "AS1A = 1"),
    },
)

HOUSEHOLD_ESTIMATES_SQL = _report_sql(
    "(SELECT * FROM persons WHERE M2 = 1) h",
    {
        "mean_household_size": _mean_sql("hhsize", "hhweight"),
        "share_female_head": _share_sql("M3 = 2", "hhweight"),
        "mean_head_age": _mean_sql(_AGE_SQL, "hhweight"),
    },
    {"mean_head_age": 1},
)

CONSOLIDATED_ESTIMATES_SQL = _report_sql(
    "(SELECT p.country, p.wave, p.hhweight, p.M3, c.members, c.employed FROM persons p JOIN "
    "(SELECT country, wave, hh1, hh2, count(*) AS members, count(*) FILTER (WHERE sitac = 1) AS employed "
    "FROM persons GROUP BY ALL) c USING (country, wave, hh1, hh2) WHERE p.M2 = 1) h",
    {
        "mean_members": _mean_sql("members", "hhweight"),
        "mean_dependency_ratio": _mean_sql("(members - employed)::DOUBLE / employed", "hhweight", "employed > 0"),
        "share_with_employed": _share_sql("employed > 0", "hhweight"),
        "share_female_head": _share_sql("M3 = 2", "hhweight"),
    },
)

def _regional_sql() -> str:
    from .merge import PERSONS_SQL

    return PERSONS_SQL + _REGIONAL_BODY


_REGIONAL_BODY = """
SELECT country, wave, Region AS region, MILIEU AS milieu, CAST(count(*) AS BIGINT) AS persons,
       sum(weightemploy) AS labour_force,
       100.0 * sum(CASE WHEN sitac = 2 THEN weightemploy ELSE 0 END) / NULLIF(sum(weightemploy), 0) AS unemployment_rate
FROM persons WHERE sitac IN (1, 2) GROUP BY ALL
"""

REGIONAL_UNEMPLOYMENT_SQL = _regional_sql()
