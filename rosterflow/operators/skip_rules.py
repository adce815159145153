"""Routing of a questionnaire, found from the answers: which earlier question decides whether a question is asked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

C = F.col

NOT_ASKED = {"country", "wave", "hh1", "hh2", "m1", "collected_at"}


def discovered_skip_rules(module: DataFrame) -> DataFrame:
    """The gate of every question of the module that has one, per country.

    A gate is an earlier question with whole-number codes.  Each of its codes,
    and a missing answer too, predicts what most rows with it do: answer the
    question or leave it empty.  ``exceptions`` counts the rows that do
    otherwise.  A question has a gate if that leaves at most half of the
    exceptions that it has without one (``ungated_exceptions``).

    Rows are counted by code and by which questions they answer.  Few such
    patterns exist, so every later step works on counts.
    """
    questions = [f for f in module.schema.fields if f.name not in NOT_ASKED]
    present = [C(f.name).isNotNull() & ~F.isnan(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else C(f.name).isNotNull() for f in questions]
    gates = [
        F.struct(F.lit(i).alias("gate"), C(f.name).cast("int").alias("code"))
        for i, f in enumerate(questions) if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
    ]
    if not gates:
        raise ValueError("the module has no question with whole-number codes")
    patterns = module.select("country", F.array(*present).alias("answered"), F.inline(F.array(*gates)))
    patterns = patterns.groupBy("country", "gate", "code", "answered").agg(F.count("*").alias("n"))

    each = patterns.select("country", "gate", "code", "n", F.posexplode("answered").alias("question", "given")).where("question > gate")
    codes = each.groupBy("country", "question", "gate", "code").agg(F.sum("n").alias("n"), F.sum(F.when(C("given"), C("n")).otherwise(0)).alias("given"))
    asked = C("given") * 2 > C("n")
    rules = codes.groupBy("country", "question", "gate").agg(
        F.sum(F.when(asked, C("n") - C("given")).otherwise(C("given"))).alias("exceptions"),
        F.least(F.sum("given"), F.sum(C("n") - C("given"))).alias("ungated_exceptions"),
        F.sort_array(F.collect_list(F.when(asked, C("code")))).alias("asked_codes"),
        F.coalesce(F.bool_or(C("code").isNull() & asked), F.lit(False)).alias("asked_if_missing"),
    )
    best = rules.groupBy("country", "question").agg(F.min(F.struct("exceptions", "gate", "asked_codes", "asked_if_missing", "ungated_exceptions")).alias("rule"))
    names = F.array(*[F.lit(f.name) for f in questions])
    found = best.select("country", F.get(names, C("question")).alias("question"), "rule.*")
    return found.where((C("ungated_exceptions") > 0) & (C("exceptions") * 2 <= C("ungated_exceptions"))).select(
        "country", "question", F.get(names, C("gate")).alias("gate"), "asked_codes", "asked_if_missing", "exceptions", "ungated_exceptions"
    )
