"""Economic sections for occupations that nobody has coded yet, learnt from those already coded.

A naive Bayes classifier over the words of a title.  A title names the trade
first and details after it, so its opening word counts as a feature of its own.
The learnt weights are a table with a row for each word, which Spark joins to
the words of the titles; neither vocabulary nor titles pass through one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .module_profiles import plain_title

C = F.col

#: How many rows a word is taken to have in sections where it never occurred.
UNSEEN = 0.1


def titled_rows(module: DataFrame, test_part: int = 10) -> DataFrame:
    """Module rows counted by ``titre`` and ``section`` (NULL: not coded yet).

    One in ``test_part`` clusters is marked ``for_test``: its codes are kept out of learning.
    """
    for_test = F.pmod(F.xxhash64("hh1"), F.lit(test_part)) == 0
    written = module.where(C("AP2_libelle").isNotNull()).groupBy("AP2_libelle", C("AP2_Niv1").alias("section"), for_test.alias("for_test")).agg(F.count("*").alias("n"))
    titled = written.withColumn("titre", F.pandas_udf(plain_title, "string")("AP2_libelle")).where("titre != ''")
    return titled.groupBy("titre", "section", "for_test").agg(F.sum("n").alias("n"))


def _words() -> Column:
    """The different words of a title, the opening one marked."""
    words = F.split("titre", " ")
    return F.array_distinct(F.concat(F.array(F.concat(F.lit("^"), words[0])), F.slice(words, 2, F.size(words))))


def suggest(titles: DataFrame, coded: DataFrame) -> DataFrame:
    """The likeliest ``section`` of each of the distinct ``titles`` and its ``certainty``, learnt from ``coded``.

    Titles without a known word get the most frequent section.  Equally likely
    sections go to the smaller code.  If nothing is coded, nothing is suggested.
    """
    # One row for each section of the classification, whatever the number of persons.
    sections = {r.section: r.n for r in coded.groupBy("section").agg(F.sum("n").alias("n")).orderBy("section").collect()}
    if not sections:
        return titles.select("titre", F.lit(1).alias("section"), F.lit(0.0).alias("certainty")).where(F.lit(False))
    found = {s: F.sum(F.when(C("section") == s, C("n")).otherwise(0)) for s in sections}
    weights = coded.select("section", "n", F.explode(_words()).alias("word")).groupBy("word").agg(
        *[F.log((n + UNSEEN) / (sections[s] + 2 * UNSEEN)).alias(f"s{s}") for s, n in found.items()]
    )
    # Titles can be thousands of characters long, so their words carry a hash in their place.
    keyed = titles.withColumn("key", F.xxhash64("titre"))
    scores = keyed.select("key", F.explode(_words()).alias("word")).join(weights, "word").groupBy("key").agg(*[F.sum(f"s{s}").alias(f"s{s}") for s in sections])
    # Rounded, so that the order in which weights were added up can't decide between equals.
    ranked = F.sort_array(F.array(*[
        F.struct(F.round(F.coalesce(f"s{s}", F.lit(0.0)) + math.log(n), 9).alias("score"), F.lit(-s).alias("minus")) for s, n in sections.items()
    ]), asc=False)
    judged = keyed.join(scores, "key", "left").select("titre", ranked.alias("ranked"))
    against = F.aggregate("ranked", F.lit(0.0), lambda total, r: total + F.exp(r["score"] - C("ranked")[0]["score"]))
    return judged.select("titre", (-C("ranked")[0]["minus"]).cast("int").alias("section"), (1 / against).alias("certainty"))


def suggest_sections(rows: DataFrame) -> DataFrame:
    """Suggestions for the titles of rows without a code, from :func:`titled_rows`; ``rows`` counts those rows."""
    open_titles = rows.where("section is null").groupBy("titre").agg(F.sum("n").alias("rows"))
    learnt = suggest(open_titles.select("titre"), rows.where("section is not null and not for_test"))
    return open_titles.join(learnt, "titre").select("titre", "rows", "section", "certainty")


def accuracy(rows: DataFrame) -> DataFrame:
    """How many coded rows kept out of learning get their own code: ``rows``, ``right`` and ``share``."""
    test = rows.where("section is not null and for_test")
    learnt = suggest(test.select("titre").distinct(), rows.where("section is not null and not for_test"))
    judged = test.join(learnt.withColumnRenamed("section", "suggested"), "titre")
    right = F.coalesce(F.sum(F.when(C("section") == C("suggested"), C("n")).otherwise(0)), F.lit(0))
    return judged.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), right.alias("right")).withColumn("share", F.try_divide("right", "rows"))
