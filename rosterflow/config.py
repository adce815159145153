"""Survey configuration: column names, codes, bounds and brackets in one place.

A country delivers its roster and employment module with its own column names
and code lists.  Every operator in the package reads names and codes from a
``SurveyConfig`` instead of hard-coding them, so one code path serves many
countries and waves.  The values here are the defaults of the household
labour-force survey the package was written for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Keys that identify one delivery (a country-wave) and one person inside it.
DELIVERY_KEYS = ("country", "wave")
HOUSEHOLD_KEYS = ("country", "wave", "hh1", "hh2")
PERSON_KEYS = ("country", "wave", "hh1", "hh2", "m1")

# Raw roster columns with their landed types.  departement is optional.
ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("hh1", T.LongType()),
        T.StructField("hh2", T.LongType()),
        T.StructField("M1", T.LongType()),
        T.StructField("hhsize", T.IntegerType()),
        T.StructField("hhweight", T.DoubleType()),
        T.StructField("Region", T.IntegerType()),
        T.StructField("departement", T.IntegerType()),
        T.StructField("milieu_etendu", T.IntegerType()),
        T.StructField("MILIEU", T.IntegerType()),
        T.StructField("M2", T.IntegerType()),
        T.StructField("M3", T.IntegerType()),
        T.StructField("M4", T.IntegerType()),
        T.StructField("M25", T.IntegerType()),
        T.StructField("M13", T.IntegerType()),
        T.StructField("M15", T.IntegerType()),
        T.StructField("M16a", T.IntegerType()),
        T.StructField("M20a", T.IntegerType()),
        T.StructField("M19a", T.IntegerType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)
ROSTER_OPTIONAL = ("departement",)

# Employment module columns used downstream; the free-text occupation is dropped.
EMPLOYMENT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("hh1", T.LongType()),
        T.StructField("hh2", T.LongType()),
        T.StructField("m1", T.LongType()),
        T.StructField("m3E", T.IntegerType()),
        T.StructField("weightemploy", T.DoubleType()),
        T.StructField("sitac", T.IntegerType()),
        T.StructField("SE11", T.IntegerType()),
        T.StructField("AP3", T.IntegerType()),
        T.StructField("AP2_Niv1", T.IntegerType()),
        T.StructField("AP10C", T.DoubleType()),
        T.StructField("AP10B", T.IntegerType()),
        T.StructField("AP18A_H", T.IntegerType()),
        T.StructField("AP18A_M", T.IntegerType()),
        T.StructField("AP18B_H", T.IntegerType()),
        T.StructField("AP18B_M", T.IntegerType()),
        T.StructField("AP11A", T.IntegerType()),
        T.StructField("R3", T.IntegerType()),
        T.StructField("AP13A", T.IntegerType()),
        T.StructField("AP13B", T.DoubleType()),
        T.StructField("AP13C", T.IntegerType()),
        T.StructField("AP6A", T.IntegerType()),
        T.StructField("AP6D", T.IntegerType()),
        T.StructField("AP6E", T.IntegerType()),
        T.StructField("AP16_21A", T.IntegerType()),
        T.StructField("AP16_22A", T.IntegerType()),
        T.StructField("AP16_23A", T.IntegerType()),
        T.StructField("AS1A", T.IntegerType()),
        T.StructField("AS1B1", T.IntegerType()),
        T.StructField("AS4_AS1", T.IntegerType()),
        T.StructField("AS5_AS1", T.IntegerType()),
        T.StructField("AS3S1_OLD", T.IntegerType()),
        T.StructField("AS9B_AS1", T.IntegerType()),
        T.StructField("AS9C_AS1", T.DoubleType()),
        T.StructField("AS10A_AS1", T.IntegerType()),
        T.StructField("AS10B_AS1", T.DoubleType()),
        T.StructField("AS10C_AS1", T.IntegerType()),
        T.StructField("AS7B_AS1_A1", T.IntegerType()),
        T.StructField("AS7B_AS1_B1", T.IntegerType()),
        T.StructField("AS7B_AS1_C1", T.IntegerType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)
EMPLOYMENT_OPTIONAL: tuple[str, ...] = ()

# Income bracket midpoints in FCFA for bracket codes 1-25: 17,500, 67,500,
# then 125,000 to 875,000 in steps of 50,000 (codes 3-18), then the open top.
INCOME_BRACKET_MIDPOINTS = {
    1: 17_500.0,
    2: 67_500.0,
    **{code: 125_000.0 + 50_000.0 * (code - 3) for code in range(3, 19)},
    19: 950_000.0,
    20: 1_125_000.0,
    21: 1_375_000.0,
    22: 1_750_000.0,
    23: 2_250_000.0,
    24: 2_750_000.0,
    25: 3_000_000.0,
}


@dataclass(frozen=True)
class SurveyConfig:
    """Names, codes and bounds of one survey design.

    The defaults describe the roster/employment-module layout; another
    country passes its own values (column names through ``roster_rename``
    and ``employment_rename``, bounds and code lists through the fields).
    """

    # Column renames applied when a source is harmonized: source name -> stable name.
    roster_rename: dict = field(default_factory=dict)
    employment_rename: dict = field(default_factory=dict)

    # Age cleaning: "don't know" sentinel codes, then plausible bounds.
    age_unknown_codes: tuple = (99,)
    age_min: int = 0
    age_max: int = 110
    # Left-closed lower edges of age groups 1-8.
    age_group_edges: tuple = (0, 5, 10, 15, 25, 35, 50, 65)
    marital_min_age: int = 12
    marital_not_applicable: int = 0
    marital_missing: int = 9
    married_codes: tuple = (2, 3)
    education_min_age: int = 6
    child_labour_ages: tuple = (10, 14)
    adult_age: int = 15
    head_min_age_demography: int = 12
    head_min_age_household: int = 15
    tertiary_min_age: int = 18

    # Main job.
    hours_max: float = 98.0
    hours_gap_tolerance: float = 10.0
    short_hours: float = 40.0
    long_hours: float = 48.0
    short_hours_reasons: tuple = (2, 3)
    income_min: float = 1_000.0
    income_max: float = 5_000_000.0
    income_brackets: dict = field(default_factory=lambda: dict(INCOME_BRACKET_MIDPOINTS))
    income_non_response_codes: tuple = (5, 6)
    wage_status_codes: tuple = (1, 2, 3, 4, 5, 6, 10)
    self_employed_status_codes: tuple = (7, 8, 9)
    weeks_per_month: float = 4.33

    def income_map(self) -> list:
        return sorted(self.income_brackets.items())


DEFAULT_CONFIG = SurveyConfig()
