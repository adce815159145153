"""Removal of personal data and of the terms that give it away.

Email and IP addresses, card and phone numbers are found by their form.  A word
can reveal such an entity without having its form, as a nickname does that only
ever stands beside one address.  How strongly a word reveals an entity is
estimated from the corpus: their pointwise mutual information as a share of the
entity's own information.  It is one when the word never occurs without the
entity, and words above a threshold are replaced wherever they occur.

Occurrences are counted by their surroundings, so a text that was copied many
times is one piece of evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.frames import map_texts, stored
from rosterflow.llm.toxicity import LETTER
from rosterflow.llm.words import char_counts, chunks, gram_hashes, hash_runs, text_bytes

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words on either side of an entity that may reveal it, and word triples on either side that tell a copy.
NEAR = 8
AROUND = 20
#: Terms whose hashes go to the executors together.
TERMS_PER_PASS = 1_000_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                end = domain.end()
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in a text as (kind, start, end), by kind and start; offsets are in characters."""
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


_MARKED = np.zeros(256, dtype=bool)
_MARKED[list(b"@0123456789")] = True


class _Terms:
    """Words of a run of texts: character offsets, hashes, and the hash of each one's surroundings."""

    def __init__(self, texts: pa.Array) -> None:
        data, self.bounds = text_bytes(texts)
        start, end, self.hash = hash_runs(data, self.bounds, LETTER[data], fold_case=True)
        before = char_counts(data)
        self.first = np.searchsorted(start, self.bounds)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        offset = before[self.bounds[:-1]][self.doc]
        self.start, self.end = before[start] - offset, before[end] - offset
        marked = np.concatenate([[0], np.cumsum(_MARKED[data])])
        self.may_have_spans = marked[self.bounds[1:]] > marked[self.bounds[:-1]]

    @cached_property
    def triples(self) -> np.ndarray:
        return gram_hashes(self.hash, 3)

    def surroundings(self, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """A mark of the text before word ``at`` and from word ``after`` on: the smallest hash of three words nearby.

        A copy with a few changed words mostly keeps its mark; other texts have other marks.
        """
        doc = self.doc[np.minimum(at, len(self.doc) - 1)]
        lowest = np.full(len(at), 2**64 - 1, np.uint64)
        grams = self.triples
        if len(grams) and len(at):
            for k in range(AROUND):
                for where in (at - 3 - k, after + k):
                    inside = (where >= self.first[doc]) & (where + 3 <= self.first[doc + 1])
                    lowest = np.where(inside, np.minimum(lowest, grams[np.clip(where, 0, len(grams) - 1)]), lowest)
        return lowest


def _neighbours(docs: DataFrame) -> DataFrame:
    """Words near each entity: ``entity``, the ``place`` it was seen in, ``term``, and the term's own surroundings ``around`` (all hashes)."""

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        terms = _Terms(texts)
        entity, place, term, around = [], [], [], []
        for d in np.flatnonzero(terms.may_have_spans):
            text = texts[int(d)].as_py()
            spans = personal_spans(text) if text else []
            a, b = terms.first[d], terms.first[d + 1]
            if not spans or a == b:
                continue
            start, end = terms.start[a:b], terms.end[a:b]
            free = np.ones(b - a, bool)
            for _, s, e in spans:
                free[np.searchsorted(end, s, side="right") : np.searchsorted(start, e)] = False
            for kind, s, e in spans:
                low, high = np.searchsorted(end, s, side="right"), np.searchsorted(start, e)
                value = text[s:e].lower() if kind < 2 else _digits(text[s:e])
                raw = np.frombuffer(value.encode(), np.uint8)
                key = hash_runs(raw, np.array([0, len(raw)]), np.ones(len(raw), bool))[2][0] ^ np.uint64(kind)
                near = np.arange(max(0, low - NEAR), min(b - a, high + NEAR))
                near = near[free[near]]
                if len(near) == 0:
                    continue
                where = terms.surroundings(np.array([min(a + low, b - 1)]), np.array([a + high]))[0]
                hashes, first = np.unique(terms.hash[a + near], return_index=True)
                at = a + near[first]
                entity.append(np.full(len(hashes), key))
                place.append(np.full(len(hashes), where))
                term.append(hashes)
                around.append(terms.surroundings(at, at + 1))
        columns = {"entity": entity, "place": place, "term": term, "around": around}
        return {k: np.concatenate([np.zeros(0, np.uint64), *v]).view(np.int64) for k, v in columns.items()}

    return map_texts(docs.select("text"), run, "entity long, place long, term long, around long")


def _passes(terms: DataFrame) -> Iterator[np.ndarray]:
    """The hashes in ``term``, sorted, in parts of a bounded size, of which one is fetched at a time."""
    parts = -(-terms.count() // TERMS_PER_PASS)
    for k in range(parts):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == k).select("term").toPandas()["term"]
        yield np.sort(part.to_numpy(np.int64).view(np.uint64))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.flatnonzero(known[at] == hashes)


def _places_of(docs: DataFrame, terms: Iterator[np.ndarray]) -> DataFrame | None:
    """In how many different surroundings each of ``terms`` occurs, over all texts; None without any terms."""
    counts = None
    for part in terms:
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
            words = _Terms(texts)
            at = _among(words.hash, shared.value)
            place = words.surroundings(at, at + 1) if len(at) else np.zeros(0, np.uint64)
            return {"term": words.hash[at].view(np.int64), "place": place.view(np.int64)}

        found = map_texts(docs.select("text"), run, "term long, place long").distinct().groupBy("term").agg(F.count("*").alias("n_term"))
        found = stored(found, "term-places")
        shared.unpersist()
        counts = found if counts is None else counts.unionByName(found)
    return counts


def revealing_terms(docs: DataFrame, threshold: float = 0.8, least: int = 3) -> list[np.ndarray]:
    """Hashes of the words that reveal an entity, in sorted parts of a bounded size.

    A word must stand near the entity in ``least`` different surroundings, and
    their mutual information must reach ``threshold`` of the entity's.  Repeated
    rows are one piece of evidence, as copies are.
    """
    seen = stored(_neighbours(docs), "neighbours")
    total = F.lit(float(docs.count()))
    entities = seen.groupBy("entity").agg(F.count_distinct("place").alias("n_entity"))
    together = seen.groupBy("entity", "term").agg(F.count_distinct("place").alias("n_both")).where(F.col("n_both") >= least)
    own = F.log(F.greatest(total / F.col("n_entity"), F.lit(1.0)))

    def reveals(n_term):
        shared = F.log(F.col("n_both") * total / (n_term * F.col("n_entity")))
        return (own > 0) & (shared >= threshold * own)

    # A term has at least the surroundings in which it stands near any entity.  That alone rules out common words.
    near = seen.groupBy("term").agg(F.count_distinct("around").alias("n_near"))
    together = stored(together.join(entities, "entity").join(near, "term").where(reveals(F.col("n_near"))), "together")
    places = _places_of(docs, _passes(together.select("term").distinct()))
    if places is None:
        return []
    judged = together.join(places, "term").where(reveals(F.col("n_term")))
    return list(_passes(stored(judged.select("term").distinct(), "terms")))


def all_spans(texts: pa.Array, terms: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Personal data and revealing terms of each text; a term inside personal data is part of that."""
    words = _Terms(texts)
    spans = [[] for _ in range(len(texts))]
    for d in np.flatnonzero(words.may_have_spans):
        spans[d] = personal_spans(texts[int(d)].as_py() or "")
    hits = np.sort(np.concatenate([_among(words.hash, part) for part in terms])) if terms else np.zeros(0, np.int64)
    docs, first = np.unique(words.doc[hits], return_index=True)
    for d, at in zip(docs, np.split(hits, first[1:])):
        start, end = words.start[at], words.end[at]
        if spans[d]:
            taken = np.array(sorted((a, b) for _, a, b in spans[d]))
            reach = np.concatenate([[-1], np.maximum.accumulate(taken[:, 1])])  # where the spans that begin before a place end
            free = reach[np.searchsorted(taken[:, 0], end)] <= start
            start, end = start[free], end[free]
        spans[d] += [(4, a, b) for a, b in zip(start.tolist(), end.tolist())]
    return spans


def find_personal_data(docs: DataFrame, terms: list[np.ndarray]) -> DataFrame:
    """Spans of personal data in every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per input row, with ``spans``: ``kind``, ``start`` and ``end`` in
    characters, by kind and start.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in all_spans(texts, shared.value)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"doc_id": rows.column("doc_id"), "spans": pa.array(found, kind)}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def sanitise(docs: DataFrame, terms: list[np.ndarray]) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as ``[email]``, and revealing terms removed as ``[term]``.

    All columns and rows stay; texts without personal data stay as they are,
    null texts included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, at = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in spans):
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = batch.schema.get_field_index("text")
            for at, texts in chunks(batch.column(where)):
                rows = batch.slice(at, len(texts))
                spans = all_spans(texts, shared.value)
                if any(spans):
                    new = [clean(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans)]
                    rows = rows.set_column(where, batch.schema.field(where), pa.array(new, texts.type))
                yield rows

    return docs.mapInArrow(run, docs.schema)
