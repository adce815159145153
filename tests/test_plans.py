"""Plan shape: derived blocks add no shuffle or Python step, scans read only used columns."""

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import blocks as B
from rosterflow.plans import jobs


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """Tables that other tests cached would stand in these plans for the steps that made them."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_person_blocks_add_no_exchange_and_no_python(spark, small_dir):
    base = jobs.persons(spark, small_dir)
    base_exchanges = _plan(base).count("Exchange")
    for block in (B.demography_table, B.main_job_table, B.second_job_table, B.consolidate_persons):
        plan = _plan(block(base))
        assert plan.count("Exchange") <= base_exchanges, block.__name__
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_the_columns_a_query_uses(spark, small_dir):
    plan = _plan(jobs.clean_age(spark, small_dir))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    employment_scan = [s for s in read_schemas if "employment" in s]
    for s in employment_scan:
        assert "AP13B" not in s and "AS10B_AS1" not in s


def test_delivery_filter_reaches_both_scans(spark, small_dir):
    df = jobs.persons(spark, small_dir, where=F.col("country") == "C07")
    plan = _plan(df)
    assert plan.count("EqualTo(country,C07)") >= 2
    full = jobs.persons(spark, small_dir).where(F.col("country") == "C07")
    assert df.count() == full.count()


@pytest.mark.parametrize(
    "job",
    [
        "household_table", "consolidate_households", "consolidated_estimates", "household_qc", "consolidated_household_qc",
        "demography_qc", "demography_invariants", "main_job_invariants",
    ],
)
def test_household_jobs_merge_the_sources_once(spark, small_dir, job):
    plan = getattr(jobs, job)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1
