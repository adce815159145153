"""Figures for publication: labour indicators by breakdown, and regional rates that few interviews can't upset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, DELIVERY_KEYS, SurveyConfig
from ..functions import survey as S
from ..functions.cleaning import truthy
from .estimates import _AGE_SQL, _LABOUR_SQL, indicator_sums
from .merge import PERSONS_SQL

C = F.col

DIMENSIONS = ("region", "milieu", "sexe", "groupe_age")

#: Published names of the figures and the indicators they show.
FIGURES = {
    "unemployment_rate": "ilo_unemployment_rate",
    "self_employment_rate": "self_employment_rate",
    "informal_employment_rate": "informal_employment_rate",
    "mean_weekly_hours": "mean_weekly_hours",
}


def publication_tables(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, least_persons: int = 30) -> DataFrame:
    """Labour figures for every breakdown by region, urban-rural area, sex and age group.

    A dimension that a breakdown leaves out is NULL.  Persons whose value is
    unknown count in the totals over that dimension only.  ``persons`` counts
    the labour force; cells with fewer than ``least_persons`` are withheld.

    Persons are summed to the finest cells once, and all breakdowns add those up.
    """
    dimensions = [C("Region").alias("region"), C("MILIEU").alias("milieu"), C("M3").alias("sexe"), S.age_group(cfg).alias("groupe_age")]
    sums = indicator_sums(FIGURES.values(), cfg)
    active = F.count_if(truthy(C("sitac").isin(1, 2))).alias("persons")
    cells = persons.groupBy(*DELIVERY_KEYS, *dimensions).agg(active, *[total.alias(name) for name, total in sums.items()])

    # A cube over all keys would also mix countries, so the sets are named one by one.
    subsets = [[d for i, d in enumerate(DIMENSIONS) if mask >> i & 1] for mask in range(1 << len(DIMENSIONS))]
    keys = [*DELIVERY_KEYS, *DIMENSIONS]
    added = cells.groupingSets([[C(k) for k in (*DELIVERY_KEYS, *subset)] for subset in subsets], *[C(k) for k in keys]).agg(
        F.sum("persons").alias("persons"), *[F.sum(name).alias(name) for name in sums], *[F.grouping(d).alias(f"all_{d}") for d in DIMENSIONS]
    )
    known = C("persons") > 0
    for d in DIMENSIONS:
        known = known & ((C(f"all_{d}") == 1) | C(d).isNotNull())
    enough = C("persons") >= least_persons
    figures = [F.when(enough, F.try_divide(f"wy_{i}", f"w_{i}")).alias(name) for name, i in FIGURES.items()]
    return added.where(known).select(*keys, "persons", *figures, (~enough).alias("withheld"))


def small_area_rates(persons: DataFrame) -> DataFrame:
    """Regional unemployment rates (0 to 1), drawn towards the national one the more their sampling error weighs.

    ``own_share`` is how much of a region's ``direct_rate`` its ``rate`` keeps:
    the variation between regions against that plus the region's sampling
    variance.  Regions keep nothing if they differ no more than chance allows.
    """
    w = C("weightemploy")
    active = persons.where(C("sitac").isin(1, 2) & C("Region").isNotNull() & (w > 0))
    regions = active.groupBy(*DELIVERY_KEYS, C("Region").alias("region")).agg(
        F.sum(w).alias("w"), F.sum(w * w).alias("ww"), F.sum(F.when(C("sitac") == 2, w).otherwise(0.0)).alias("unemployed")
    )
    country = Window.partitionBy(*DELIVERY_KEYS)  # one row for each region
    national, direct = C("national"), C("direct_rate")
    placed = regions.select(
        *DELIVERY_KEYS, "region", (C("w") * C("w") / C("ww")).alias("effective_n"), (C("unemployed") / C("w")).alias("direct_rate"),
        (F.sum("unemployed").over(country) / F.sum("w").over(country)).alias("national"),
    ).withColumn("sampling", national * (1 - national) / C("effective_n"))
    between = F.avg((direct - national) * (direct - national) - C("sampling")).over(country)
    shares = placed.withColumn("between", between).withColumn(
        "own_share", F.when(C("between") > 0, C("between") / (C("between") + C("sampling"))).otherwise(0.0)
    )
    mixed = C("own_share") * direct + (1 - C("own_share")) * national
    inside = F.greatest(F.least(direct, national), F.least(F.greatest(direct, national), mixed))  # whatever the last digit rounds to
    return shares.select(*DELIVERY_KEYS, "region", "effective_n", "direct_rate", "own_share", inside.alias("rate"))


# Reference SQL (DuckDB) -------------------------------------------------------------

_GROUP_SQL = (
    f"(CASE WHEN {_AGE_SQL} < 5 THEN 1 WHEN {_AGE_SQL} < 10 THEN 2 WHEN {_AGE_SQL} < 15 THEN 3 WHEN {_AGE_SQL} < 25 THEN 4 "
    f"WHEN {_AGE_SQL} < 35 THEN 5 WHEN {_AGE_SQL} < 50 THEN 6 WHEN {_AGE_SQL} < 65 THEN 7 WHEN {_AGE_SQL} >= 65 THEN 8 END)"
)
_FIGURES_SQL = ", ".join(f"CASE WHEN n >= 30 THEN {name} END AS {name}" for name in FIGURES)

PUBLICATION_TABLES_SQL = PERSONS_SQL + f"""
, p AS (SELECT *, {_GROUP_SQL} AS age_class FROM persons),
cells AS (
  SELECT country, wave, Region AS region, MILIEU AS milieu, M3 AS sexe, age_class AS groupe_age,
         grouping(Region) AS g1, grouping(MILIEU) AS g2, grouping(M3) AS g3, grouping(age_class) AS g4,
         count(*) FILTER (WHERE sitac IN (1, 2)) AS n, {", ".join(f"{_LABOUR_SQL[i]} AS {name}" for name, i in FIGURES.items())}
  FROM p GROUP BY country, wave, CUBE (Region, MILIEU, M3, age_class))
SELECT country, wave, region, milieu, sexe, groupe_age, n AS persons, {_FIGURES_SQL}, n < 30 AS withheld
FROM cells
WHERE n > 0 AND (g1 = 1 OR region IS NOT NULL) AND (g2 = 1 OR milieu IS NOT NULL)
  AND (g3 = 1 OR sexe IS NOT NULL) AND (g4 = 1 OR groupe_age IS NOT NULL)
"""

SMALL_AREA_RATES_SQL = PERSONS_SQL + """
, force AS (SELECT country, wave, Region AS region, weightemploy AS w, sitac = 2 AS u
            FROM persons WHERE sitac IN (1, 2) AND Region IS NOT NULL AND weightemploy > 0),
nation AS (SELECT country, wave, sum(w) FILTER (WHERE u) / sum(w) AS p FROM force GROUP BY ALL),
area AS (SELECT country, wave, region, sum(w) ^ 2 / sum(w * w) AS n, coalesce(sum(w) FILTER (WHERE u), 0) / sum(w) AS r FROM force GROUP BY ALL),
known AS (SELECT country, wave, region, n, r, coalesce(p, 0) AS p, coalesce(p, 0) * (1 - coalesce(p, 0)) / n AS d FROM area JOIN nation USING (country, wave)),
spread AS (SELECT country, wave, greatest(avg((r - p) ^ 2 - d), 0) AS a FROM known GROUP BY ALL),
share AS (SELECT *, CASE WHEN a = 0 THEN 0 ELSE a / (a + d) END AS s FROM known JOIN spread USING (country, wave))
SELECT country, wave, region, n AS effective_n, r AS direct_rate, s AS own_share, s * r + (1 - s) * p AS rate FROM share
"""
