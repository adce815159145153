"""Order statistics against brute force on rows the test builds, including one hot group.

The generated values are made up for the tests.
"""

import numpy as np
import pytest
from rosterflow.operators.quantiles import exact_quantiles


def _sample(spark):
    rng = np.random.default_rng(7)
    rows = []
    # "hot" holds most rows, so it spans many partitions after the sort.
    for g, n in (("hot", 3000), ("mid", 200), ("one", 1), ("two", 2)):
        vals = np.round(rng.gamma(2.0, 10.0, n), 1)
        vals[: max(1, n // 50)] = 7.0  # ties
        rows += [(g, float(v)) for v in vals]
    rows += [("mid", None), ("hot", None)]
    return spark.createDataFrame(rows, "g string, v double").repartition(11), rows


def test_exact_quantiles_match_linear_interpolation(spark):
    df, rows = _sample(spark)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    names = [f"p{int(p * 100)}" for p in probs]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
    for g in ("hot", "mid", "one", "two"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for p, name in zip(probs, names):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9), (g, p)
