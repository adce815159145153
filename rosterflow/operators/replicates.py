"""Sampling error of medians and of income inequality, by leaving out a part of the clusters at a time.

The usual formula for the error of a share or mean does not hold for these
statistics.  Clusters are therefore dealt to groups, each statistic is computed
anew without each of the groups, and the spread of the results gives the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SurveyConfig
from ..functions import survey as S

C = F.col

#: Weights summed in another order differ in their last digits; a half reached up to this share counts as reached.
ROUNDING = 1e-12


def replicate_errors(persons: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, groups: int = 20) -> DataFrame:
    """Median income, median hours and the Gini index of income among the employed, with their ``standard_error``.

    Reads the persons once: they are summed by value with one weight for every
    replicate, so all later steps go over different values and not over persons.
    The error is NULL if only one group has values.  An index of incomes that add
    up to 0 is NULL.
    """
    entries = [
        F.struct(F.lit(name).alias("variable"), value.cast("double").alias("value"))
        for name, value in {"income": S.main_income(cfg), "hours": S.clean_hours(cfg)}.items()
    ]
    employed = persons.where((C("sitac") == 1) & (C("weightemploy") > 0))
    rows = employed.select("country", "wave", F.pmod("hh1", F.lit(groups)).alias("part"), C("weightemploy").alias("w"), F.inline(F.array(*entries)))
    # Each replicate adds up its own persons: subtracting a group from the total would leave rounding errors behind.
    without = [F.sum(F.when(C("part") != g, C("w")).otherwise(0.0)).alias(f"w{g}") for g in range(groups)]
    counts = [F.count(F.when(C("part") == g, 1)).alias(f"n{g}") for g in range(groups)]
    values = rows.where("value is not null").groupBy("country", "wave", "variable", "value").agg(F.sum("w").alias("w"), *without, *counts)

    by = ["country", "wave", "variable"]
    # A replicate's own n counts the persons of the group that it leaves out; for the whole sample it counts everyone.
    everyone = sum((C(f"n{g}") for g in range(1, groups)), C("n0"))
    whole = F.struct(F.lit(-1).alias("left_out"), C("w"), everyone.alias("n"))
    parts = [F.struct(F.lit(g).alias("left_out"), C(f"w{g}").alias("w"), C(f"n{g}").alias("n")) for g in range(groups)]
    replicates = values.select(*by, "value", F.inline(F.array(whole, *parts)))

    same = Window.partitionBy(*by, "left_out")
    up_to = F.sum("w").over(same.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    running = replicates.withColumn("up_to", up_to).withColumn("total", F.sum("w").over(same))
    reached = (C("w") > 0) & (C("up_to") * 2 >= C("total") * (1 - ROUNDING))
    sums = running.groupBy(*by, "left_out").agg(
        F.sum("n").alias("n"),
        F.min(F.when(reached, C("value"))).alias("median"),
        F.sum(C("w") * C("value") * (C("up_to") * 2 - C("w"))).alias("ranked"),
        (F.max("total") * F.sum(C("w") * C("value"))).alias("scale"),
    )
    gini = F.try_divide("ranked", "scale") - 1
    statistics = F.array(
        F.struct(F.concat(F.lit("median_"), C("variable")).alias("statistic"), C("median").alias("result")),
        F.struct(F.when(C("variable") == "income", "gini_income").alias("statistic"), gini.alias("result")),
    )
    results = sums.where("n > 0").select("country", "wave", "left_out", "n", F.inline(statistics)).where("statistic is not null")

    estimate = F.max(F.when(C("left_out") < 0, C("result"))).over(Window.partitionBy("country", "wave", "statistic"))
    part = C("left_out") >= 0
    spread = results.withColumn("estimate", estimate).groupBy("country", "wave", "statistic").agg(
        F.max(F.when(~part, C("n"))).alias("persons"),
        F.max("estimate").alias("estimate"),
        F.count(F.when(part, 1)).alias("parts"),
        F.sum(F.when(part, F.pow(C("result") - C("estimate"), 2))).alias("squares"),
    )
    error = F.when(C("parts") > 1, F.sqrt((C("parts") - 1) / C("parts") * C("squares")))
    return spread.select("country", "wave", "statistic", "persons", "estimate", error.alias("standard_error"))
