"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``roster.parquet``, ``employment.parquet``,
``published_figures.parquet`` and ``value_labels.parquet``.  Every job reads
what it needs, builds its plan with the package's operators and returns a
lazy DataFrame (jobs that write data return the written result read back,
or a manifest of what they wrote).
"""

from __future__ import annotations

import inspect

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ROSTER_OPTIONAL, ROSTER_SCHEMA, SurveyConfig
from ..operators import blocks as B
from ..operators import calibration as CA
from ..operators import codebook as CB
from ..operators import copied_interviews as CI
from ..operators import drift as D
from ..operators import earnings as EA
from ..operators import estimates as E
from ..operators import followup as FU
from ..operators import households as H
from ..operators import linkage as LK
from ..operators import merge as M
from ..operators import module_profiles as MP
from ..operators import profile as R
from ..operators import publication as PB
from ..operators import quality as Q
from ..operators import replicates as RP
from ..operators import section_coding as SC
from ..operators import skip_rules as SR
from ..session import work_dir
from ..sources import labels as L
from ..sources.tables import harmonize, load_employment, load_roster, read_table


def persons(spark: SparkSession, data_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG, where: Column | str | None = None) -> DataFrame:
    """The merged person base of every accepted country-wave.

    ``where`` selects deliveries (a predicate on ``country`` and ``wave``).
    It is applied to both sources before the merge, so it reaches both
    Parquet scans (or prunes partitions of a landed table); a filter on the
    merged base would sit above the full outer join's coalesced keys and
    could not be pushed down.
    """
    roster, employment = load_roster(spark, data_dir, cfg), load_employment(spark, data_dir, cfg)
    if where is not None:
        roster, employment = roster.where(where), employment.where(where)
    return M.person_base(roster, employment)


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_figures")


# Merge ----------------------------------------------------------------------------


def merge_roster_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons(spark, data_dir)


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_report(load_roster(spark, data_dir), load_employment(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.duplicate_key_report(load_roster(spark, data_dir), load_employment(spark, data_dir))


def rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys that repeat, with their source and row count: why a country-wave is rejected.

    One row per repeated key and source (``roster`` or ``employment``); a
    country-wave listed here is left out of every merged output.
    """
    return M.repeated_keys(load_roster(spark, data_dir), load_employment(spark, data_dir), names=["roster", "employment"]).select(
        "source", "country", "wave", "hh1", "hh2", "m1", F.col("n").cast("long").alias("rows")
    )


def harmonize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_roster(spark, data_dir)


# Person projections ---------------------------------------------------------------


def _person_job(op):
    configured = "cfg" in inspect.signature(op).parameters

    def job(spark: SparkSession, data_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
        base = persons(spark, data_dir, cfg)
        return op(base, cfg=cfg) if configured else op(base)

    job.__name__ = op.__name__
    job.__doc__ = f"{op.__name__} over the merged person base, under the rules of ``cfg``."
    return job


clean_sex = _person_job(B.clean_sex)
clean_age = _person_job(B.clean_age)
age_group = _person_job(B.age_group)
kinship_group = _person_job(B.kinship_group)
marital_status = _person_job(B.marital_status)
education_level = _person_job(B.education_level)
education_track = _person_job(B.education_track)
geography = _person_job(B.geography)
module_eligibility = _person_job(B.module_eligibility)
activity_status = _person_job(B.activity_status)
employment_type = _person_job(B.employment_type)
child_labour_flag = _person_job(B.child_labour_flag)
industry_sector = _person_job(B.industry_sector)
weekly_hours = _person_job(B.weekly_hours)
hours_crosscheck = _person_job(B.hours_crosscheck)
underemployment = _person_job(B.underemployment)
monthly_income = _person_job(B.monthly_income)
unit_formality = _person_job(B.unit_formality)
job_formality = _person_job(B.job_formality)
second_job_holding = _person_job(B.second_job_holding)
second_job_type = _person_job(B.second_job_type)
second_job_sector = _person_job(B.second_job_sector)
second_job_hours = _person_job(B.second_job_hours)
second_job_income = _person_job(B.second_job_income)
second_job_formality = _person_job(B.second_job_formality)
demography_table = _person_job(B.demography_table)
main_job_table = _person_job(B.main_job_table)
second_job_table = _person_job(B.second_job_table)
consolidate_persons = _person_job(B.consolidate_persons)

# Households -----------------------------------------------------------------------

household_composition = _person_job(H.household_composition)
household_employment = _person_job(H.household_employment)
dependency_ratio = _person_job(H.dependency_ratio)
member_totals = _person_job(H.member_totals)
reference_persons = _person_job(H.reference_persons)
household_earnings = _person_job(EA.household_earnings)
household_table = _person_job(H.household_table)
consolidate_households = _person_job(H.consolidate_households)

# Estimates ------------------------------------------------------------------------

demography_estimates = _person_job(E.demography_estimates)
second_job_estimates = _person_job(E.second_job_estimates)
household_estimates = _person_job(E.household_estimates)
consolidated_estimates = _person_job(E.consolidated_estimates)
regional_unemployment = _person_job(E.regional_unemployment)
small_area_rates = _person_job(PB.small_area_rates)


def publication_tables(spark: SparkSession, data_dir: str, release_dir: str | None = None) -> DataFrame:
    """Write the publication tables as CSV files, one folder for each country, and return what they hold."""
    tables = PB.publication_tables(persons(spark, data_dir))
    path = f"{release_dir or work_dir(spark, 'publication')}/tables"
    tables.repartition("country").write.mode("overwrite").partitionBy("country").csv(path, header=True, encoding="UTF-8")
    return spark.read.schema(tables.schema).csv(path, header=True, encoding="UTF-8").select(*tables.columns)


def labour_market_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.labour_market_rates(persons(spark, data_dir), published(spark, data_dir))


def labour_hours_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.labour_hours_estimates(persons(spark, data_dir), published(spark, data_dir))


def labour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.labour_estimates(persons(spark, data_dir), published(spark, data_dir))


def estimate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour indicators with their sampling error, beside the published figures."""
    return E.estimate_confidence(persons(spark, data_dir), published(spark, data_dir))


def public_use_file(spark: SparkSession, data_dir: str, release_dir: str | None = None) -> DataFrame:
    """Write the release file for outside researchers and return what it holds.

    Rows are sorted by their own values, so that members of a household do not
    stand together.
    """
    rows = FU.public_use_rows(persons(spark, data_dir))
    path = f"{release_dir or work_dir(spark, 'release')}/persons"
    rows.orderBy(*rows.columns).write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def calibrated_weights(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Employment weights that add up to the roster's totals by sex, age group and milieu.

    The target and reached total of every category are written to
    ``report_dir``, and so are the country-waves that can't be calibrated.
    """
    people = persons(spark, data_dir)
    factors = CA.calibration_factors(people)
    report = report_dir or work_dir(spark, "calibration")
    factors.write.mode("overwrite").parquet(f"{report}/factors")
    factors = spark.read.schema(factors.schema).parquet(f"{report}/factors")
    CA.calibration_margins(factors).write.mode("overwrite").parquet(f"{report}/margins")
    factors.groupBy("country", "wave").agg(F.max("factor").alias("factor")).where("factor is null").drop("factor").write.mode("overwrite").parquet(f"{report}/not_calibrated")
    return CA.apply_factors(people, factors)


def calibration_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and reached total of every category to which the employment weights are calibrated."""
    return CA.calibration_margins(CA.calibration_factors(persons(spark, data_dir)))


wave_drift = _person_job(D.wave_drift)
replicate_errors = _person_job(RP.replicate_errors)


# Quality --------------------------------------------------------------------------

household_head_counts = _person_job(Q.household_head_counts)
demography_qc = _person_job(Q.demography_qc)
main_job_qc = _person_job(Q.main_job_qc)
second_job_qc = _person_job(Q.second_job_qc)
household_qc = _person_job(Q.household_qc)
consolidated_person_qc = _person_job(Q.consolidated_person_qc)
consolidated_household_qc = _person_job(Q.consolidated_household_qc)


def demography_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.demography_invariants(B.demography_table(persons(spark, data_dir)))


def main_job_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.main_job_invariants(B.main_job_table(persons(spark, data_dir)))


def household_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate on households; pass the result to ``quality.enforce`` to stop a run on a failed hard rule."""
    return FU.household_invariants(load_roster(spark, data_dir), load_employment(spark, data_dir))


def second_job_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate on the second-job block; pass the result to ``quality.enforce`` to stop a run on a failed hard rule."""
    return FU.second_job_invariants(load_roster(spark, data_dir), load_employment(spark, data_dir))


sex_disagreement_report = _person_job(FU.sex_disagreements)


def repair_resent_uploads(spark: SparkSession, data_dir: str, review_dir: str | None = None) -> DataFrame:
    """The module with one row per person; rows of undecided persons are written to ``review_dir``."""
    resolved, undecided = FU.latest_uploads(load_employment(spark, data_dir))
    undecided.write.mode("overwrite").parquet(f"{review_dir or work_dir(spark, 'resent-uploads')}/undecided")
    return resolved


def link_unmatched_persons(people: DataFrame, review_dir: str) -> DataFrame:
    """Links between persons of the merged base that only one source has; those left over are written to ``review_dir``."""
    people.write.mode("overwrite").parquet(f"{review_dir}/people")  # merged once: the steps below read it several times
    people = people.sparkSession.read.schema(people.schema).parquet(f"{review_dir}/people")
    links = LK.link_persons(people)
    links.write.mode("overwrite").parquet(f"{review_dir}/links")
    links = people.sparkSession.read.schema(links.schema).parquet(f"{review_dir}/links")
    LK.still_unmatched(people, links).write.mode("overwrite").parquet(f"{review_dir}/unmatched")
    return links


def copied_interviews(roster: DataFrame, module: DataFrame, store_dir: str) -> DataFrame:
    """Pairs of households with nearly equal interviews; every household's answers are stored in ``store_dir``."""
    spark = roster.sparkSession
    answers = CI.household_answers(roster, module)
    answers.write.mode("overwrite").parquet(f"{store_dir}/answers")
    answers = spark.read.schema(answers.schema).parquet(f"{store_dir}/answers")
    pairs = CI.likely_pairs(answers)
    pairs.write.mode("overwrite").parquet(f"{store_dir}/pairs")
    return CI.similar_interviews(answers, spark.read.schema(pairs.schema).parquet(f"{store_dir}/pairs"))


def suggest_sections(module: DataFrame, store_dir: str) -> DataFrame:
    """Economic sections for the occupations of module rows that have none yet.

    The share of right suggestions among codes kept out of learning is written to ``store_dir``.
    """
    rows = SC.titled_rows(module)
    rows.write.mode("overwrite").parquet(f"{store_dir}/titles")
    rows = module.sparkSession.read.schema(rows.schema).parquet(f"{store_dir}/titles")
    SC.accuracy(rows).write.mode("overwrite").parquet(f"{store_dir}/accuracy")
    return SC.suggest_sections(rows)


#: Countries whose main job is cleaned under rules of their own: hours cap, income bounds, legal week, self-employed statuses.
COUNTRY_SETTINGS = {
    "C02": SurveyConfig(
        hours_max=84.0, income_min=5_000.0, income_max=3_000_000.0, short_hours=45.0,
        self_employed_status_codes=(6, 7, 8, 9), wage_status_codes=(1, 2, 3, 4, 5, 10),
    ),
    "C07": SurveyConfig(hours_max=90.0, income_min=2_000.0, income_max=4_000_000.0, short_hours=35.0),
}


def country_settings_run(spark: SparkSession, data_dir: str, settings: dict[str, SurveyConfig] | None = None) -> DataFrame:
    """Main-job variables of all countries, each under its own settings.

    Loading checks the columns that each country's settings name before any
    data is read.
    """
    settings = COUNTRY_SETTINGS if settings is None else settings
    for cfg in settings.values():
        load_roster(spark, data_dir, cfg), load_employment(spark, data_dir, cfg)
    return FU.main_job_by_country(persons(spark, data_dir), settings)


# Profiles -------------------------------------------------------------------------


def _module_job(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(load_employment(spark, data_dir))

    job.__name__ = op.__name__
    job.__doc__ = f"{op.__name__} over every employment module row."
    return job


activity_frequency = _module_job(R.activity_frequency)
hours_summary = _module_job(R.hours_summary)
hours_histogram = _module_job(R.hours_histogram)
hours_boxplot = _module_job(R.hours_boxplot)
missing_patterns = _module_job(R.missing_patterns)
missingness_split = _module_job(R.missingness_split)
approx_hours_deciles = _module_job(R.approx_hours_deciles)
income_profile = _module_job(MP.income_profile)
income_histogram = _module_job(MP.income_histogram)
main_job_frequencies = _module_job(MP.main_job_frequencies)
population_pyramid = _person_job(R.population_pyramid)
education_by_milieu = _person_job(R.education_by_milieu)


def occupation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of the occupations written in free text."""
    return MP.occupation_titles(read_table(spark, data_dir, "employment"))


def discovered_skip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question that decides whether another one is asked, for every routed question of the module and each country."""
    return SR.discovered_skip_rules(read_table(spark, data_dir, "employment"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_counts(load_roster(spark, data_dir, align_key=False))


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    source_labels = L.collect_source_labels(read_table(spark, data_dir, "value_labels"))
    return CB.person_codebook(B.consolidate_persons(persons(spark, data_dir)), source_labels)


# Labels ---------------------------------------------------------------------------


def label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_catalog(read_table(spark, data_dir, "value_labels"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = harmonize(read_table(spark, data_dir, "roster"), ROSTER_SCHEMA, optional=ROSTER_OPTIONAL, source="roster")
    catalog = L.label_catalog(read_table(spark, data_dir, "value_labels"))
    return L.decode_labels(
        roster, catalog, "roster", ["M2", "M3", "M25", "MILIEU", "milieu_etendu", "Region"], keep=["country", "wave", "hh1", "hh2", "M1"]
    )


