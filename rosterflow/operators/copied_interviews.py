"""Households whose interviews are nearly equal: a sign of copied or invented answers.

An answer is a person order, a question and a value; two interviews are compared
by the share of answers they have in common.  Every household gets a sketch of 256
bits, of which each of its answers flips one.  Two sketches thus differ in no more
bits than their households do in answers, so comparing sketches rules out nearly
all pairs and misses none.  Only households with about as many answers are compared
at all, and only for pairs that remain are the answers themselves fetched.

Sketches are compared in blocks of bounded size.  The time for that grows with the
square of a country-wave, though a pair takes about a nanosecond; what is shuffled
and stored grows with the number of households and of the pairs that remain.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DELIVERY_KEYS, EMPLOYMENT_SCHEMA, HOUSEHOLD_KEYS

C = F.col

#: Questions that are compared: of the roster, and all of the module but its weight.
ROSTER_ANSWERS = ("M2", "M3", "M4", "M25", "M13", "M15", "M16a", "M20a", "M19a")
MODULE_ANSWERS = tuple(f.name for f in EMPLOYMENT_SCHEMA.fields if f.name not in {*HOUSEHOLD_KEYS, "m1", "weightemploy", "collected_at"})

#: A sketch is this many words of 64 bits.
SKETCH_WORDS = 4
SKETCH = [f"word{w}" for w in range(SKETCH_WORDS)]

#: A task compares two blocks of about this many households.
BLOCK_HOUSEHOLDS = 100_000

#: Households of remaining pairs are marked by hash in this many bits, so the marks have a fixed size.
MARK_BITS = 1 << 24

PAIR = ["a_hh1", "a_hh2", "b_hh1", "b_hh2"]


def _said(rows: DataFrame, questions: Sequence[str], first: int = 0) -> DataFrame:
    """Each row's answers as a short text: the person order, then a letter for each question answered and the value."""
    said = [F.concat(F.lit(chr(ord("A") + first + i)), (C(q) + 0).cast("string")) for i, q in enumerate(questions)]  # + 0 turns -0.0 into 0.0
    return rows.select(*HOUSEHOLD_KEYS, F.concat_ws(" ", F.coalesce(C("m1").cast("string"), F.lit("?")), *said).alias("said"))


def _sketch_word(w: int) -> Column:
    """An answer's lowest six bits choose the bit that it flips, the next two the word."""
    flipped = f"if((shiftright(a, 6) & {SKETCH_WORDS - 1}) = {w}, shiftleft(1L, int(a & 63)), 0L)"
    return F.expr(f"aggregate(answers, 0L, (word, a) -> word ^ {flipped})")


def household_answers(roster: DataFrame, module: DataFrame, least_answers: int = 20) -> DataFrame:
    """The distinct ``answers`` of every household with at least ``least_answers``, and their sketch."""
    rows = _said(roster, ROSTER_ANSWERS).unionByName(_said(module, MODULE_ANSWERS, len(ROSTER_ANSWERS)))
    # Equal rows collapse before they are gathered, so a household stays small however often it was uploaded.
    texts = rows.groupBy(*HOUSEHOLD_KEYS).agg(F.collect_set("said").alias("said"))
    hashes = "transform(said, row -> transform(slice(split(row, ' '), 2, length(row)), answer -> xxhash64(substring_index(row, ' ', 1), answer)))"
    sets = texts.select(*HOUSEHOLD_KEYS, F.array_distinct(F.flatten(F.expr(hashes))).alias("answers"))
    return sets.where(F.size("answers") >= least_answers).select("*", *[_sketch_word(w).alias(c) for w, c in enumerate(SKETCH)])


def _near(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs whose sketches and sizes allow ``percent`` in common; both tables are in order of ``n``."""
    a, b = (t[SKETCH].to_numpy().view(np.uint64) for t in (left, right))
    a_n, b_n = left["n"].to_numpy(), right["n"].to_numpy()
    # Words laid over each other differ in no more bits, and a few words tell small households apart.
    laid = {n: [[np.bitwise_xor.reduce(t[:, w::n], axis=1) for w in range(n)] for t in (a, b)] for n in (1, 2, SKETCH_WORDS)}
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for i in range(0, len(a), 32):
        sizes = a_n[i : i + 32]
        first, last = np.searchsorted(b_n * 100, sizes[0] * percent), np.searchsorted(b_n * percent, sizes[-1] * 100, "right")
        for j in range(first, last, 8192):
            end = min(j + 8192, last)
            most = np.minimum((100 - percent) * (sizes[-1] + b_n[j:end]) // (100 + percent), 255).astype(np.uint8)
            x, y = laid[1 if most[-1] <= 16 else 2 if most[-1] <= 40 else SKETCH_WORDS]
            differing = np.bitwise_count(x[0][i : i + 32, None] ^ y[0][j:end])
            for v, w in zip(x[1:], y[1:]):
                differing += np.bitwise_count(v[i : i + 32, None] ^ w[j:end])  # all 256 bits count as none, which is settled below
            p, q = np.divmod(np.flatnonzero(differing <= most), end - j)
            found.append((i + p, j + q))
    i, j = map(np.concatenate, zip(*found))
    bits = np.bitwise_count(a[i] ^ b[j]).sum(1, dtype=np.int64)
    kept = bits * (100 + percent) <= (a_n[i] + b_n[j]) * (100 - percent)
    return i[kept], j[kept]


def likely_pairs(households: DataFrame, percent: int = 85) -> DataFrame:
    """All pairs of one country-wave that share at least ``percent`` of their answers, and few others.

    Similar households are in the same class of size or in neighbouring ones, so
    each household also visits the class below its own.  Large classes are cut
    into blocks, and every two blocks meet.
    """
    by = [*DELIVERY_KEYS, "size_class"]
    size_class = F.floor(F.log("n") / (math.log(100 / percent) + 1e-6))  # a little wider, for rounding
    sized = households.dropna(subset=list(HOUSEHOLD_KEYS)).select(*HOUSEHOLD_KEYS, F.size("answers").cast("long").alias("n"), *SKETCH)
    placed = sized.select("*", F.posexplode(F.array(size_class, size_class - 1)).alias("visits", "size_class"))
    # As few rows as there are deliveries, times some thirty classes.
    sizes = placed.groupBy(*by).agg(F.count("*").alias("n"), F.min("visits").alias("empty")).where("empty = 0")
    blocks = F.broadcast(sizes.select(*by, F.ceil(C("n") / BLOCK_HOUSEHOLDS).alias("blocks")))
    dealt = placed.join(blocks, by).withColumn("block", F.pmod(F.xxhash64("hh1", "hh2"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), C("blocks") - 1)))
    met = met.select(*by, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "visits", "hh1", "hh2", "n", *SKETCH)

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        country, wave, _, low, high = key
        rows = rows.sort_values("n")
        home, one, other = rows["visits"] == 0, rows["block"] == low, rows["block"] == high
        meetings = [(rows[home & one], rows[other])] + ([(rows[home & other], rows[~home & one])] if low != high else [])
        pairs = []
        for left, right in meetings:
            i, j = _near(left, right, percent)
            a, b = left[["hh1", "hh2"]].to_numpy()[i], right[["hh1", "hh2"]].to_numpy()[j]
            ahead = (a[:, 0] < b[:, 0]) | ((a[:, 0] == b[:, 0]) & (a[:, 1] < b[:, 1]))
            once = ahead | (right["visits"].to_numpy()[j] == 1) | (low != high)  # households at home in one block meet twice
            pairs.append(np.where(ahead[:, None], np.hstack([a, b]), np.hstack([b, a]))[once])
        out = pd.DataFrame(np.concatenate(pairs), columns=PAIR)
        out.insert(0, "country", country)
        out.insert(1, "wave", wave)
        return out

    return met.groupBy(*by, "low", "high").applyInPandas(compare, f"country string, wave int, {', '.join(f'{c} long' for c in PAIR)}")


def _marked(households: DataFrame, pairs: DataFrame) -> DataFrame:
    """The households that occur in ``pairs``, and a few others whose hash is the same."""
    bit = F.pmod(F.xxhash64(*HOUSEHOLD_KEYS), F.lit(MARK_BITS))
    mask = F.expr("shiftleft(1L, int(bit & 63))")
    sides = [pairs.select(*DELIVERY_KEYS, C(f"{side}_hh1").alias("hh1"), C(f"{side}_hh2").alias("hh2")) for side in "ab"]
    marks = sides[0].unionByName(sides[1]).select(bit.alias("bit")).groupBy(F.floor(C("bit") / 64).alias("place")).agg(F.bit_or(mask).alias("marks"))
    found = households.withColumn("bit", bit).withColumn("place", F.floor(C("bit") / 64)).join(F.broadcast(marks), "place")
    return found.where(C("marks").bitwiseAND(mask) != 0).select(*HOUSEHOLD_KEYS, "answers")


def similar_interviews(households: DataFrame, pairs: DataFrame, percent: int = 85) -> DataFrame:
    """Those of the :func:`likely_pairs` that share at least ``percent`` of the answers either household has.

    Both tables are read several times, so store them first.  Household a is the
    one with the smaller keys.
    """
    fetched = _marked(households, pairs)
    for side in "ab":
        answers = fetched.select(*DELIVERY_KEYS, *[C(k).alias(f"{side}_{k}") for k in ("hh1", "hh2")], C("answers").alias(f"{side}_answers"))
        pairs = pairs.join(answers, [*DELIVERY_KEYS, f"{side}_hh1", f"{side}_hh2"])
    shared = F.size(F.array_intersect("a_answers", "b_answers")).cast("long")
    compared = pairs.withColumn("shared", shared).withColumn("either", F.size("a_answers") + F.size("b_answers") - C("shared"))
    return compared.where(C("shared") * 100 >= C("either") * percent).select(
        *DELIVERY_KEYS, *PAIR, "shared", (C("shared") / C("either")).alias("similarity")
    )
