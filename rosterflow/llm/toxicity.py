"""Toxicity from two Kneser-Ney bigram models, one of toxic and one of ordinary texts.

Both models count in how many different surroundings they have seen a word
pair, discount that and back off to how many different words precede a word in
their class, and from there to the same measure over the whole corpus, which
they share.  A rare expression therefore
gets nearly equal probability from both and says little.  The difference of
the two log-likelihoods per word, over the whole text and at its few most toxic
words, is mapped to the probability of the toxic label.

Class counts come from a bounded sample of labelled texts, the shared counts
from every text.  A word that neither class has counts for gets the shared
measure times a constant from both models, which leaves their difference the
same whatever the measure is.  So only words and pairs that the sample tells
something about are kept, all of them, and the models do not grow with the
vocabulary of the corpus.  Words are letters and digits, with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.frames import map_texts, sample_labels, shuffles_released, stored
from rosterflow.llm.line_quality import fit_logistic, sigmoid
from rosterflow.llm.words import chunks, hash_runs, mix, text_bytes

#: Different word pairs that a task gathers before it hands them on.
PAIRS_HELD = 4_000_000
#: Pairs are counted in 2 to this power parts: at least, at most, and with so many bytes of text for each.
PART_BITS = (12, 16)
PART_BYTES = 16_000_000
#: The most toxic words of a text whose differences count beside that of the whole text, by rank.
RANKS = (1, 2, 4)
#: What each count gives up to the next lower order.
PAIR_DISCOUNT = 3.0
WORD_DISCOUNT = 3.0

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Tokens:
    """Hashes of the words of a run of texts, of the word before each (0 at the start of a text), and of the two together."""

    first: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    data, bounds = text_bytes(texts)
    start, _, hashes = hash_runs(data, bounds, LETTER[data], fold_case=True)
    first = np.searchsorted(start, bounds)
    previous = np.zeros_like(hashes)
    previous[1:] = hashes[:-1]
    previous[first[:-1][first[:-1] < len(hashes)]] = 0
    return Tokens(first, hashes.view(np.int64), previous.view(np.int64), mix(previous * np.uint64(3) + hashes).view(np.int64))


@dataclass
class Counts:
    """Values of each class for sorted hashes, and in the last column those for every other hash."""

    keys: np.ndarray
    values: dict[str, np.ndarray]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The column of each hash."""
        if len(self.keys) == 0:
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, len(self.keys))


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, in no more bytes than the largest needs, highest bytes together."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(raw: bytes, count: int) -> np.ndarray:
    steps = np.zeros((count, 8), np.uint8)
    planes = np.frombuffer(raw, np.uint8).reshape(-1, count)
    steps[:, : len(planes)] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _preceding_words(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How many different words come before each of the sorted ``words`` over all texts, and before all others together.

    The start of a text counts as a word.  A pair is the place of its word in
    ``words`` and, in the other bits of 64, a hash of the pair.  Pairs are dealt
    out by that hash, so a common word is counted in many parts.
    """
    known = Counts(words, {})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(max((size // PART_BYTES).bit_length(), PART_BITS[0]), PART_BITS[1])
    bits = np.uint64(max(1, len(words).bit_length()))
    shift, low = np.uint64(64) - bits, np.uint64((1 << part_bits) - 1)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def rows(keys: np.ndarray) -> pa.RecordBatch:
        part = (keys & low).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        keys = keys[order] >> np.uint64(part_bits)
        size = np.diff(first, append=len(keys))
        packed = [_packed(keys[a : a + n]) for a, n in zip(first, size)]
        return pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(packed, pa.binary())], ["part", "size", "pairs"]
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                t = tokens(texts)
                held.append(np.unique(shared.value.find(t.word).astype(np.uint64) << shift | t.pair.view(np.uint64) >> bits))
                count += len(held[-1])
                if count > PAIRS_HELD:
                    held = [np.unique(np.concatenate(held))]
                    count = len(held[0])
                    if count > PAIRS_HELD // 2:
                        yield rows(held.pop())
                        count = 0
        if count:
            yield rows(np.unique(np.concatenate(held)))

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held, last = np.zeros(len(shared.value.keys) + 1, np.int64), [], None

        def add() -> None:
            if held:
                place, n = np.unique(np.unique(np.concatenate(held)) >> (shift - np.uint64(part_bits)), return_counts=True)
                totals[place.astype(np.int64)] += n
                held.clear()

        for batch in batches:
            for part, size, raw in zip(*(column.to_pylist() for column in batch.columns)):
                if part != last:
                    add()
                    last = part
                held.append(_unpacked(raw, size))
        add()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], ["place", "n"])

    dealt = docs.select("text").mapInArrow(gather, "part int, size int, pairs binary").repartition("part").sortWithinPartitions("part")
    counts = dealt.mapInArrow(count_parts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(words) + 1)
    out[counts["place"].to_numpy(np.int64)] = counts["n"]
    return out


def _class_pairs(docs: DataFrame) -> DataFrame:
    """For each word pair, how many different words come before it in toxic (``n1``) and in ordinary (``n0``) texts.

    Copies of a passage repeat the word before a pair, so they count once.
    """

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        t = tokens(texts)
        toxic = np.repeat(rows.column("label").to_numpy(zero_copy_only=False), np.diff(t.first)) == 1
        earlier = np.zeros_like(t.pair)
        earlier[1:] = t.pair[:-1]
        earlier[t.first[:-1][t.first[:-1] < len(earlier)]] = 0
        triple = mix(earlier.view(np.uint64) * np.uint64(3) + t.pair.view(np.uint64)).view(np.int64)
        found, where, which = np.unique(triple, return_index=True, return_inverse=True)
        return {
            "triple": found,
            "pair": t.pair[where],
            "before": t.before[where],
            "word": t.word[where],
            "n1": np.bincount(which, toxic, len(found)) > 0,
            "n0": np.bincount(which, ~toxic, len(found)) > 0,
        }

    triples = map_texts(docs.select("text", "label"), run, "triple long, pair long, before long, word long, n1 boolean, n0 boolean")
    once = triples.groupBy("triple").agg(*[F.max(c).alias(c) for c in ("pair", "before", "word", "n1", "n0")])
    return once.groupBy("pair").agg(
        F.max("before").alias("before"), F.max("word").alias("word"), F.count_if("n1").alias("n1"), F.count_if("n0").alias("n0")
    )


@dataclass
class ClassModels:
    """The two models, and the map from their difference to the probability of the toxic label.

    ``words`` has each word's probability in a class without context
    (``base``); ``contexts`` how often a word is followed by another (``seen``)
    and the share of that which its pairs give up to the lower order
    (``left``); ``pairs`` the count of each word pair (``count``).
    """

    words: Counts
    contexts: Counts
    pairs: Counts
    to_score: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: log-likelihood difference per word, that of its most toxic words by rank, length, and a constant."""
        t = tokens(texts)
        word, before, pair = self.words.find(t.word), self.contexts.find(t.before), self.pairs.find(t.pair)

        def log_likelihood(label: int) -> np.ndarray:
            own = np.maximum(self.pairs.values["count"][label] - PAIR_DISCOUNT, 0)[pair]
            seen, left = self.contexts.values["seen"][label][before], self.contexts.values["left"][label][before]
            return np.log(own / np.maximum(seen, 1) + left * self.words.values["base"][label][word])

        gain = np.clip(log_likelihood(1) - log_likelihood(0), -6, 6)
        size = np.diff(t.first)
        running = np.concatenate([[0.0], np.cumsum(gain)])
        whole = (running[t.first[1:]] - running[t.first[:-1]]) / np.maximum(size, 1)
        doc = np.repeat(np.arange(len(size)), size)
        high = np.flatnonzero(gain > 0)
        high = high[np.lexsort((-gain[high], doc[high]))]
        first = np.searchsorted(doc[high], np.arange(len(size) + 1))
        tops = np.zeros((len(size), len(RANKS)))
        for k, rank in enumerate(RANKS):
            enough = np.diff(first) >= rank
            tops[enough, k] = gain[high[first[:-1][enough] + rank - 1]]
        return np.column_stack([whole, tops, np.log1p(size) / 4, np.ones(len(size))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.evidence(texts) @ self.to_score)


def _by_class(rows: pd.DataFrame, name: str) -> np.ndarray:
    """The columns ``name0`` and ``name1`` as a row each, with a zero at the end."""
    return np.pad(rows[[f"{name}0", f"{name}1"]].to_numpy(float).T, ((0, 0), (0, 1)))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 10_000) -> ClassModels:
    """Count words and fit the models.

    At most ``most`` labelled texts of each class take part.  Three quarters of
    them give the class counts; the rest, which the models have not seen, fix
    the map to probabilities.  Every word pair whose count exceeds the discount
    keeps it, and the others back off.  Without any labels every text scores
    one half.
    """
    sample = stored(sample_labels(labels, label, most), "toxicity-sample")
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    with shuffles_released(docs.sparkSession):
        pairs = stored(_class_pairs(chosen.where(fold != 0)), "toxicity-pairs")
        followed = pairs.groupBy("word").agg(*[F.count_if(F.col(f"n{c}") > 0).alias(f"k{c}") for c in (0, 1)])
        followed = stored(followed, "toxicity-words")
    often = pairs.where(F.greatest("n0", "n1") > PAIR_DISCOUNT)
    counted = often.select("pair", "n0", "n1").toPandas().sort_values("pair")
    in_pairs = Counts(counted["pair"].to_numpy(np.int64), {"count": _by_class(counted, "n")})

    # A context without such pairs gives up all that it has seen, as an unknown one does, and needs no counts.
    given = [F.sum(F.least(F.col(f"n{c}"), F.lit(PAIR_DISCOUNT))).alias(f"d{c}") for c in (0, 1)]
    contexts = pairs.join(often.select("before").distinct(), "before", "left_semi")
    contexts = contexts.groupBy("before").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), *given).toPandas().sort_values("before")
    seen = _by_class(contexts, "n")
    left = np.where(seen > 0, _by_class(contexts, "d") / np.maximum(seen, 1), 1.0)
    in_contexts = Counts(contexts["before"].to_numpy(np.int64), {"seen": seen, "left": left})

    sums = followed.agg(*[F.sum(f"k{c}") for c in (0, 1)], *[F.sum(F.least(F.col(f"k{c}"), F.lit(WORD_DISCOUNT))) for c in (0, 1)]).first()
    total, given_up = np.array([x or 0 for x in sums], float).reshape(2, 2)
    paired = often.select("word").distinct().withColumn("paired", F.lit(True))
    telling = followed.join(paired, "word", "left").where((F.greatest("k0", "k1") > WORD_DISCOUNT) | F.col("paired"))
    words = telling.select("word", "k0", "k1").toPandas().sort_values("word")
    preceding = _preceding_words(docs, words["word"].to_numpy(np.int64))
    shared = np.append(preceding[:-1], 1) / max(preceding.sum(), 1)
    rest = np.where(total > 0, given_up / np.maximum(total, 1), 1.0)
    base = np.maximum(_by_class(words, "k") - WORD_DISCOUNT, 0) / np.maximum(total, 1)[:, None] + rest[:, None] * shared
    models = ClassModels(Counts(words["word"].to_numpy(np.int64), {"base": base}), in_contexts, in_pairs, np.zeros(len(RANKS) + 3))

    names = [f"x{k}" for k in range(len(models.to_score))]

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        return {"label": rows.column("label"), "weight": rows.column("weight")} | dict(zip(names, models.evidence(texts).T))

    schema = "label int, weight double" + "".join(f", {name} double" for name in names)
    judged = map_texts(chosen.where(fold == 0), run, schema).toPandas().sort_values([*names, "label"])
    if len(judged):
        models.to_score = fit_logistic(judged[names].to_numpy(), judged["label"].to_numpy(), judged["weight"].to_numpy())
    return models


def score_documents(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per input row: ``score``, the probability of the toxic label;
    ``whole`` and ``top_word``, the log-likelihood differences behind it.  Null
    and empty texts have differences of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        evidence = shared.value.evidence(texts)
        return {
            "doc_id": rows.column("doc_id"),
            "score": sigmoid(evidence @ shared.value.to_score),
            "whole": evidence[:, 0],
            "top_word": evidence[:, 1],
        }

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, score double, whole double, top_word double")
