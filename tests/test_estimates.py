"""Weighted estimators: their NULL rules and laws that must hold on any data."""

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import estimates as E
from rosterflow.plans import jobs


def test_weighted_share_keeps_null_predicates_in_the_denominator(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", None, 2.0), ("a", 0, 4.0), ("b", 0, 1.0), ("c", 1, 1.0)],
        "g string, x int, w double",
    )
    out = df.groupBy("g").agg(
        E.weighted_share(F.col("x") == 1, F.col("w")).alias("share"),
        E.weighted_share(F.col("x") == 1, F.col("w"), F.col("g") == "zzz").alias("empty"),
    )
    got = {r["g"]: (r["share"], r["empty"]) for r in out.collect()}
    assert got["a"] == (pytest.approx(25.0), None)  # 2 of 8: the NULL row still weighs
    assert got["b"] == (0.0, None)  # no match gives 0; an empty domain gives NULL
    assert got["c"] == (100.0, None)


def test_weighted_mean_skips_rows_without_value_or_weight(spark):
    df = spark.createDataFrame([(10.0, 1.0), (20.0, 3.0), (None, 5.0), (1000.0, None)], "x double, w double")
    row = df.agg(E.weighted_mean(F.col("x"), F.col("w")).alias("m")).first()
    assert row["m"] == pytest.approx(17.5)


def _values(df):
    return {(r["country"], r["wave"], r["indicateur"]): r["valeur"] for r in df.collect()}


def test_estimates_do_not_change_when_all_weights_scale(spark, small_dir):
    base = jobs.persons(spark, small_dir)
    scaled = base.withColumn("hhweight", F.col("hhweight") * 7.0).withColumn("weightemploy", F.col("weightemploy") * 7.0)
    for report in (E.demography_estimates, E.second_job_estimates, E.household_estimates, E.consolidated_estimates):
        a, b = _values(report(base)), _values(report(scaled))
        assert a.keys() == b.keys()
        for k in a:
            if a[k] is None:
                assert b[k] is None
            else:
                assert b[k] == pytest.approx(a[k], abs=0.011), k


def test_estimates_do_not_depend_on_partitioning(spark, small_dir):
    base = jobs.persons(spark, small_dir)
    published = jobs.published(spark, small_dir)
    one = _values(E.labour_estimates(base.coalesce(1), published))
    many = _values(E.labour_estimates(base.repartition(13), published))
    assert one.keys() == many.keys()
    for k in one:
        assert (one[k] is None and many[k] is None) or many[k] == pytest.approx(one[k], abs=1e-9), k


def test_labour_estimates_carry_thirteen_indicators_beside_published_figures(spark, small_dir):
    out = jobs.labour_estimates(spark, small_dir)
    assert out.columns[:4] == ["country", "wave", "indicateur", "valeur"]
    per_wave = out.groupBy("country", "wave").count().select("count").distinct().collect()
    assert [r["count"] for r in per_wave] == [13]


def test_data_gate_raises_on_a_failed_hard_rule(spark, odd_dir):
    from rosterflow.operators import blocks as B
    from rosterflow.operators import quality as Q

    verdicts = Q.demography_invariants(B.demography_table(jobs.persons(spark, odd_dir)))
    hard_failures = verdicts.where((F.col("severity") == Q.HARD) & ~F.col("passed")).count()
    if hard_failures:
        with pytest.raises(Q.GateFailed):
            Q.enforce(verdicts)
    else:
        assert Q.enforce(verdicts) is verdicts
