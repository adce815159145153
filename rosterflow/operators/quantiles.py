"""Order statistics per group from counts of equal values.

Survey answers are whole or rounded numbers, so a group has far fewer
different values than rows.  Rows are first counted per (group, value), with
partial counts before the shuffle; running totals over those counts then give
each value's range of ranks.  No row is sorted or kept on its own, and a value
that very many rows share is one entry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

C = F.col


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position p * (n - 1), plus n, per group.

    Returns one row per group with columns ``n`` and one column per
    probability (named by ``names``).
    """
    groups = list(groups)
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    counts = (
        df.select(*groups, C(value).cast("double").alias("v")).where(C("v").isNotNull()).groupBy(*groups, "v").agg(F.count("*").alias("_c"))
    )
    up_to = Window.partitionBy(*groups).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *groups, "v", "_c", F.sum("_c").over(up_to).alias("_upto"), F.sum("_c").over(Window.partitionBy(*groups)).alias("_n")
    )

    def at(rank):
        """The value that holds a rank, counted from 0."""
        return F.max(F.when((rank < C("_upto")) & (rank >= C("_upto") - C("_c")), C("v")))

    wanted = []
    for p, name in zip(probs, names):
        position = F.lit(float(p)) * (C("_n") - 1)
        wanted += [at(F.floor(position)).alias(f"_lo_{name}"), at(F.ceil(position)).alias(f"_hi_{name}")]
    found = ranked.groupBy(*groups).agg(F.max("_n").alias("n"), *wanted)
    solved = []
    for p, name in zip(probs, names):
        position = F.lit(float(p)) * (C("n") - 1)
        low, high = C(f"_lo_{name}"), C(f"_hi_{name}")
        solved.append((low + (high - low) * (position - F.floor(position))).alias(name))
    return found.select(*groups, "n", *solved)


def approximate_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """Mergeable-sketch quantiles (``percentile_approx``) plus the exact count, per group."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    return df.where(C(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(C(value).cast("double"), list(probs), accuracy).alias("values"),
    )
