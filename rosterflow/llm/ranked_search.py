"""Ranked lexical search: a tree of the documents' term lists, searched with score bounds.

Documents are reduced to the terms that the queries use, most frequent term
first.  Sorted by these lists, documents that begin alike lie side by side, and
each shared beginning is a node of a frequent-pattern tree.  A node knows, for
every term, the highest count below it, and the smallest length factor.
Together they bound the score of all its documents.  Each query walks the tree
depth first, best branch first, and leaves out branches whose bound is below
its current last place.

A task builds one tree for each block of its documents and keeps one ranking
for each query, so what leaves a task depends on the queries alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.frames import map_texts, stored
from rosterflow.llm.toxicity import LETTER
from rosterflow.llm.words import hash_runs, text_bytes

#: Queries that go over the documents together.
QUERY_BATCH = 2000
#: Documents in a tree, and documents that are not divided further.
BLOCK = 8192
BRANCH = 64


def _hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where those of each text begin."""
    data, bounds = text_bytes(texts)
    start, _, hashes = hash_runs(data, bounds, LETTER[data], fold_case=True)
    return hashes, np.searchsorted(start, bounds)


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms ``size``, and which of the sorted hashes in ``vocabulary`` it has how often.

    ``terms`` and ``counts`` are parallel lists of places in ``vocabulary`` and
    counts.  Texts without any term are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        known = shared.value
        hashes, first = _hashed_terms(texts)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[at] == hashes)
        doc = np.repeat(np.arange(len(texts)), np.diff(first))[hit]
        key, count = np.unique(doc * len(known) + at[hit], return_counts=True)
        ends = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * len(known)).astype(np.int32))
        return {
            "doc_id": rows.column("doc_id"),
            "size": np.diff(first),
            "terms": pa.ListArray.from_arrays(ends, pa.array((key % len(known)).astype(np.int32))),
            "counts": pa.ListArray.from_arrays(ends, pa.array(count)),
        }

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, size long, terms array<int>, counts array<long>").where("size > 0")


def gain(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; rises with its count and falls with the length factor."""
    return 1_000_000_000 * count // (1000 * count + 20 * factor)


class Tree:
    """The documents of a block, sorted by their term lists, and the tree of shared beginnings.

    ``terms``, ``counts`` and ``first`` hold the documents' lists one after the
    other; ``factor`` is each one's length factor.  Node ``i`` covers the
    documents from ``low[i]`` to ``high[i]`` and has the nodes ``below[i]``.
    """

    def __init__(self, ids: np.ndarray, terms: np.ndarray, counts: np.ndarray, first: np.ndarray, factor: np.ndarray, width: int) -> None:
        key = terms.astype(">u4").tobytes()
        lists = [key[4 * a : 4 * b] for a, b in zip(first[:-1], first[1:])]
        order = np.array(sorted(range(len(lists)), key=lists.__getitem__), np.int64)
        size = np.diff(first)[order]
        self.first = np.concatenate([[0], np.cumsum(size)])
        moved = np.repeat(first[:-1][order] - self.first[:-1], size) + np.arange(self.first[-1])
        self.ids, self.factor = ids[order], factor[order]
        self.terms, self.counts = terms[moved], counts[moved]
        self.gain = gain(self.counts, np.repeat(self.factor, size))
        self._divide(self._shared_with_previous(size))
        self._bound(size, width)

    def _shared_with_previous(self, size: np.ndarray) -> np.ndarray:
        """How many terms each list has in common with the beginning of the one before; 0 for the first."""
        own = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(self.terms)) - self.first[own]
        differs = place >= np.concatenate([[0], size[:-1]])[own]
        before = self.first[np.maximum(own - 1, 0)] + place
        same = np.flatnonzero(~differs)
        differs[same] = self.terms[before[same]] != self.terms[same]
        out = size.copy()
        where = np.flatnonzero(differs)
        np.minimum.at(out, own[where], place[where])
        return out

    def _divide(self, shared: np.ndarray) -> None:
        """Cut a node where the least beginning is shared; neighbouring small parts stay together."""
        self.low, self.high, self.below = [0], [len(shared)], [range(0)]
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            a, b = self.low[node], self.high[node]
            if b - a <= BRANCH:
                continue
            inner = shared[a + 1 : b]
            cuts = [a, *(np.flatnonzero(inner == inner.min()) + a + 1).tolist(), b]
            parts, start = [], a
            for here, after in zip(cuts[1:], [*cuts[2:], b + BRANCH + 1]):
                if after - start > BRANCH or here == b:
                    parts.append((start, here))
                    start = here
            children = range(len(self.low), len(self.low) + len(parts))
            self.below[node] = children
            for low, high in parts:
                self.low.append(low)
                self.high.append(high)
                self.below.append(range(0))
            open_nodes += children

    def _bound(self, size: np.ndarray, width: int) -> None:
        """The most that each term can add below each node, from the highest count and the smallest length factor there."""
        most, least = np.zeros((len(self.low), width), np.int64), np.zeros(len(self.low), np.int64)
        leaf = np.zeros(len(size), np.int64)
        for node in range(len(self.low) - 1, -1, -1):  # children come after their parents
            if not self.below[node]:
                leaf[self.low[node] : self.high[node]] = node
                least[node] = self.factor[self.low[node] : self.high[node]].min()
        np.maximum.at(most, (np.repeat(leaf, size), self.terms), self.counts)
        for node in range(len(self.low) - 1, -1, -1):
            if self.below[node]:
                below = slice(self.below[node].start, self.below[node].stop)
                most[node], least[node] = most[below].max(0), least[below].min()
        self.bound = np.ascontiguousarray(gain(most, least[:, None]).T)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Ranking) -> None:
        """Enter the documents for a query of ``terms`` with ``weights`` into ``best``."""
        weight = np.zeros(len(self.bound), np.int64)
        weight[terms] = weights
        bounds = (weights @ self.bound[terms]).tolist()
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] < best.last:
                continue
            if self.below[node]:
                stack += sorted(self.below[node], key=bounds.__getitem__)
                continue
            a, b = self.low[node], self.high[node]
            part = slice(self.first[a], self.first[b])
            running = np.concatenate([[0], np.cumsum(weight[self.terms[part]] * self.gain[part])])
            ends = running[self.first[a : b + 1] - self.first[a]]
            best.add(self.ids[a:b], ends[1:] - ends[:-1])


class Ranking:
    """The best documents so far, and the score that a document needs at least (``last``)."""

    def __init__(self, k: int) -> None:
        self.k, self.last = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.last
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.last = int(self.scores[-1])


def _length_factor(size: np.ndarray, documents: int, terms: int) -> np.ndarray:
    return 50 + 50 * size * documents // terms


def _search_batch(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """Best documents of each task for ``queries`` (id, text)."""
    spark = docs.sparkSession
    hashes, first = _hashed_terms(pa.array([text for _, text in queries], pa.string()))
    if len(hashes) == 0:
        return None
    vocabulary = np.unique(hashes)
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    documents, terms = vectors.agg(F.count("*"), F.sum("size")).first()
    if not documents:
        return None
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        frequency[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()])
    # Terms are renumbered by falling frequency, which makes the lists share long beginnings.
    number = np.empty(len(vocabulary), np.int64)
    number[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    places = [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
    shared = spark.sparkContext.broadcast((number, [(number[p], weight[p]) for p in places]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, asked = shared.value
        best = [Ranking(k) for _ in asked]
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                lists = batch.column(2)
                start = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                found = numbers[lists.flatten().to_numpy()]
                order = np.argsort(np.repeat(np.arange(len(lists)), np.diff(start)) * len(numbers) + found)
                factor = _length_factor(batch.column(1).to_numpy(), documents, terms)
                ids = batch.column(0).fill_null(MISSING).to_numpy()
                tree = Tree(ids, found[order], batch.column(3).flatten().to_numpy()[order], start, factor, len(numbers))
                for (wanted, weights), ranking in zip(asked, best):
                    if len(wanted):
                        tree.search(wanted, weights, ranking)
        number_of = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number_of), pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["query", "doc_id", "score"],
        )

    ranked = vectors.mapInArrow(run, "query long, doc_id long, score long")
    names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(queries)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "doc_id", "score")


#: Stands for a null ``doc_id`` and so comes last among equal scores.
MISSING = 2**63 - 1


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    Terms are runs of letters and digits with A-Z as a-z.  A document scores,
    for each different term of the query that it has, the term's rarity times a
    measure of its count that counts less in long documents; all in integers,
    so results are the same everywhere.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores go by ``doc_id``, and documents that
    share no term with a query are left out.

    Rows of one ``item_id`` are one query with the terms of all.  Repeated rows
    of a document are ranked each.  Null and empty texts match nothing, and a
    document without ``doc_id`` comes last among equals.  Queries go over the
    documents in batches of a fixed size.
    """
    joined = queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    asked = stored(joined, "search-queries")
    batches = asked.count() // QUERY_BATCH + 1
    found = None
    for number in range(batches):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == number).collect()
        part = _search_batch(docs, [(r.item_id, r.text) for r in rows], k)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(MISSING)).alias("doc_id"), "score")
