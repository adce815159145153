"""Calibrated weights meet every total, and country-waves that can't be calibrated say so."""

import pandas as pd
from rosterflow.plans import jobs


PEOPLE = [(1, 30, 1, 5.0, 2.0), (2, 30, 2, 7.0, 3.0), (1, 40, 2, 4.0, 1.0), (2, 40, 1, 6.0, None), (1, 30, 2, 3.0, 4.0), (2, 45, 1, 2.0, 5.0)]


def test_every_country_wave_of_the_tables_is_met_or_reported(spark, odd_dir, scratch):
    weights = jobs.calibrated_weights(spark, odd_dir, scratch).toPandas()
    margins = spark.read.parquet(f"{scratch}/margins").toPandas().dropna()
    assert (abs(margins.target - margins.reached) <= 1e-6 * margins.target).all()
    failed = {tuple(r) for r in spark.read.parquet(f"{scratch}/not_calibrated").collect()}
    assert {(c, w) for (c, w), x in weights.groupby(["country", "wave"]).calibrated_weight if x.isna().any()} <= failed
