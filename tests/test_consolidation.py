"""Fused consolidation equals consolidation of separately stored blocks."""

from pyspark.sql import functions as F

from rosterflow.operators import blocks as B
from rosterflow.operators import households as H
from rosterflow.plans import jobs


def test_fused_person_table_equals_joined_blocks(spark, odd_dir):
    base = jobs.persons(spark, odd_dir)
    fused = B.consolidate_persons(base)
    joined = B.join_blocks(B.demography_table(base), B.main_job_table(base), B.second_job_table(base))
    assert sorted(joined.columns) == sorted(fused.columns)
    joined = joined.select(*fused.columns)
    assert fused.exceptAll(joined).count() == 0
    assert joined.exceptAll(fused).count() == 0


def test_household_table_plus_stored_rollup_equals_consolidated_households(spark, odd_dir):
    base = jobs.persons(spark, odd_dir)
    fused = H.consolidate_households(base)
    attached = H.attach_household_rollup(H.household_table(base), B.consolidate_persons(base)).select(*fused.columns)
    assert fused.exceptAll(attached).count() == 0
    assert attached.exceptAll(fused).count() == 0


def test_household_rows_are_roster_heads(spark, odd_dir):
    from pyspark.sql import functions as F

    base = jobs.persons(spark, odd_dir)
    heads = base.where(F.col("M2") == 1).count()
    assert H.consolidate_households(base).count() == heads
    assert len(H.consolidate_households(base).columns) - 2 == 25
    assert len(H.household_table(base).columns) - 2 == 20


def test_group_totals_and_first_rows(spark):
    rows = spark.createDataFrame([("a", 3, True), ("a", 1, None), ("b", 2, False)], "g string, v int, ok boolean")
    totals = H.group_totals(rows, ["g"], {"n_ok": F.col("ok")})
    assert {(r.g, r.v, r.group_size, r.n_ok) for r in totals.collect()} == {("a", 3, 2, 1), ("a", 1, 2, 1), ("b", 2, 1, 0)}
    assert {(r.g, r.v) for r in H.first_per_group(rows, ["g"], ["v"]).collect()} == {("a", 1), ("b", 2)}
