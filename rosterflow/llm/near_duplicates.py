"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is its set of distinct five-word shingles.  Equal sets are one class
from the start.  Each class gets a sketch: in every round all shingles are
hashed into the sketch's places, and a place keeps the smallest hash of the
first round that reaches it.  Large sets fill all places within a few rounds;
from a fixed round on each round fills one named place, so every place of every
set ends up full, and two sets agree in a place with a probability equal to
their similarity.

Classes that agree in a whole band of places are candidates.  Candidates that
hang together form a group, whose full sets are compared in blocks: shingle
counts shared by all pairs of a block come from one matrix product, and only a
spanning forest of the links leaves the block.  Blocks share a few documents
that connect them; what these leave apart is compared with the whole group.  So
a group of any size needs no list of its pairs and loses no link, and many near
copies of one text are shuffled about once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import connected_components
from rosterflow.llm.frames import map_texts, stored
from rosterflow.llm.words import gram_hashes, mix, split_words, text_bytes, within_one_text


@dataclass(frozen=True)
class Similarity:
    """When documents are linked: at least ``percent`` of their joint shingles are shared.

    A pair at the limit of 85 percent misses every one of ``bands`` bands of
    ``rows`` places with a probability of 4 in 100,000, a closer pair less.
    """

    percent: int = 85
    shingle: int = 5
    bands: int = 32
    rows: int = 8


#: Documents, and shingles, in one block of a group.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1_000_000
#: One in so many documents of a block's size represents the group in all of its blocks.
BLOCK_SHARE = 8


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, A-Z as a-z, and where each text's begin.

    A text with fewer words is one shingle; one without words has none.
    """
    words = split_words(texts, fold_case=True)
    counts = np.diff(words.first)
    full = np.flatnonzero(within_one_text(words.doc, n))
    hashes, docs = [gram_hashes(words.hash, n)[full]], [words.doc[full]]
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            hashes.append(mix(gram_hashes(words.hash, size)[words.first[short]] + np.uint64(size)))
            docs.append(short)
    value, doc = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    value, doc = value[new], doc[new]
    return value, np.searchsorted(doc, np.arange(len(texts) + 1))


def sketches(values: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """Fast similarity sketch of every set; the row of an empty set means nothing."""
    n_sets = len(first) - 1
    out = np.zeros((n_sets, places), np.uint64)
    empty = np.ones((n_sets, places), bool)
    empty[np.diff(first) == 0] = False
    owner = np.repeat(np.arange(n_sets), np.diff(first))
    highest = np.uint64(2**64 - 1)
    for turn in range(2 * places):
        open_sets = empty.any(1)
        if not open_sets.any():
            break
        if turn % 8 == 0 or turn < 8:  # sets that are full take no further part
            live = open_sets[owner]
            values, owner = values[live], owner[live]
        hashed = mix(values ^ mix(np.array([turn + 1], np.uint64)))
        place = (hashed % np.uint64(places)).astype(np.int64) if turn < places else np.full(len(values), turn - places)
        low = mix(hashed)
        slot = owner * places + place
        still = empty.ravel()[slot]
        slot, low = slot[still], low[still]
        found = np.full(0, 0)
        if len(slot):
            order = np.argsort(slot, kind="stable")
            slot, low = slot[order], low[order]
            begins = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            found = slot[begins]
            out.ravel()[found] = np.minimum(np.minimum.reduceat(low, begins), highest)
            empty.ravel()[found] = False
    return out


def _signatures(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and the keys of its sketch's bands."""
    factors = mix(np.arange(1, rule.rows + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1000, 1000 + rule.bands, dtype=np.uint64))

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        values, first = shingle_sets(texts, rule.shingle)
        size = np.diff(first)
        running = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(k)))]) for k in (1, 2)]
        marks = [(r[first[1:]] - r[first[:-1]]).view(np.int64) for r in running]
        places = sketches(values, first, rule.bands * rule.rows).reshape(-1, rule.bands, rule.rows)
        keys = mix((places * factors).sum(2, dtype=np.uint64) ^ salts).view(np.int64)
        ends = np.arange(len(texts) + 1, dtype=np.int32) * rule.bands
        return {
            "doc_id": rows.column("doc_id"),
            "n_shingles": size,
            "mark1": marks[0],
            "mark2": marks[1],
            "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
        }

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, n_shingles long, mark1 long, mark2 long, bands array<long>")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Classes that hang together through shared bands, as ``doc_id`` and ``group``; classes on their own are left out."""
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = keys.join(stored(shared, "bands"), "key").select(F.col("doc_id").alias("a"), "b")
    inner = stored(connected_components(edges), "groups")
    roots = inner.select(F.col("component").alias("node"), "component").distinct()
    return inner.unionByName(roots).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))


def linked_stars(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it hangs together with through links."""
    count = len(first) - 1
    size = np.diff(first)
    owner = np.repeat(np.arange(count), size)
    order = np.argsort(values, kind="stable")
    ranked, holder = values[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    spread = np.diff(begins, append=len(ranked))
    two = begins[spread == 2]
    shared = np.bincount(holder[two] * count + holder[two + 1], minlength=count * count).reshape(count, count).astype(np.float64)
    shared += shared.T
    wide = np.flatnonzero(spread > 2)
    step = max(1, 4_000_000 // count)
    for at in range(0, len(wide), step):
        some = wide[at : at + step]
        has = np.zeros((count, len(some)), np.float32)
        column = np.repeat(np.arange(len(some)), spread[some])
        inside = np.arange(len(column)) - np.repeat(np.cumsum(spread[some]) - spread[some], spread[some])
        has[holder[np.repeat(begins[some], spread[some]) + inside], column] = 1
        shared += has @ has.T
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(linked, True)
    lead = np.arange(count)
    while True:
        lower = np.where(linked, lead[None, :], count).min(1)
        lower = lower[lower]
        if (lower == lead).all():
            return lead
        lead = lower


def _blocks(docs: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(docs / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")


def _verified_links(docs: DataFrame, groups: DataFrame, rule: Similarity) -> DataFrame:
    """Links within each group, found on full sets, as edges (``a``, ``b``) that connect what all its links connect.

    Each block of a group is first compared together with the group's
    representatives, which are in all of its blocks and connect near copies of
    one text.  Then only documents outside the largest connected part of their
    group are compared with all of it.
    """
    sizes = groups.groupBy("group").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    placed = stored(groups.join(sizes, "group").select("doc_id", "group", "n_shingles", "blocks"), "blocks")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    represents = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * BLOCK_SHARE) == 0
    inside = F.when(represents, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    meetings = F.transform(inside, lambda k: F.struct(k.alias("low"), k.alias("high")))
    first = stored(_compared(docs, placed.select("doc_id", "group", meetings.alias("meetings")), rule), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return first
    return first.unionByName(_compared(docs, _apart(large, first), rule))


def _apart(large: DataFrame, links: DataFrame) -> DataFrame:
    """Where the documents of groups that ``links`` leave in several parts meet, so that only pairs inside the largest part don't."""
    known = connected_components(links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    part = F.coalesce("component", "doc_id").alias("part")
    parts = stored(large.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "group", "n_shingles", part), "parts")
    counts = parts.groupBy("group", "part").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("docs", "part", "shingles")).alias("main")
    split = counts.groupBy("group").agg(F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"), largest).where("docs > main.docs")
    outer = _blocks(F.col("docs") - F.col("main.docs"), F.col("shingles") - F.col("main.shingles"))
    inner = _blocks(F.col("main.docs"), F.col("main.shingles"))
    split = stored(split.select("group", F.col("main.part").alias("main"), outer.alias("outer"), inner.alias("inner")), "split")

    is_main, mark = F.col("part") == F.col("main"), F.xxhash64("doc_id")
    own = F.when(is_main, F.col("outer") + F.pmod(mark, "inner")).otherwise(F.pmod(mark, "outer")).cast("int")
    others = F.sequence(F.lit(0), F.col("outer") + F.when(is_main, 0).otherwise(F.col("inner")) - 1)
    meetings = F.transform(others, lambda k: F.struct(F.least(own, k).alias("low"), F.greatest(own, k).alias("high")))
    return stored(parts.join(split, "group").select("doc_id", "group", meetings.alias("meetings")), "apart")


def _compared(docs: DataFrame, placed: DataFrame, rule: Similarity) -> DataFrame:
    """Links among the documents that share one of their ``meetings``, a pair of blocks of their group."""

    def sets(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        values, first = shingle_sets(texts, rule.shingle)
        raw = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        return {name: rows.column(name) for name in ("doc_id", "group", "meetings")} | {"shingles": pa.array(raw, pa.binary())}

    schema = "doc_id long, group long, meetings array<struct<low:int,high:int>>, shingles binary"
    members = map_texts(docs.select("doc_id", "text").join(placed, "doc_id"), sets, schema)
    paired = members.select("group", F.inline("meetings"), "doc_id", "shingles")
    together = paired.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "doc_id")
    return together.mapInArrow(_link_runs(rule.percent), "a long, b long")


def _link_runs(percent: int):
    """Compare the rows of each run of equal (group, low, high); a run may span Arrow batches."""

    def links(run: pa.Table) -> pa.RecordBatch:
        ids = run.column("doc_id").to_numpy()
        data, bounds = text_bytes(run.column("shingles").combine_chunks())
        lead = linked_stars(data.view(np.uint64), bounds // 8, percent)
        tied = lead != np.arange(len(lead))
        return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[lead[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = np.column_stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and tuple(keys[a]) != last:
                    yield links(pa.Table.from_batches(held))
                    held = []
                last = tuple(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_duplicates(docs: DataFrame, rule: Similarity | None = None) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``; other columns are ignored) by near-equal texts.

    One row per input row: ``n_shingles``; ``component_id``, the smallest
    ``doc_id`` that links lead to; and ``kept``, true for that document alone.
    Null texts and texts without words link with nothing and are kept.  Rows
    that repeat a ``doc_id`` count as one document; a row without one is kept
    unless its shingles equal another document's.
    """
    rule = rule or Similarity()
    signed = stored(_signatures(docs, rule), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("mark1", "mark2")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n_shingles")),
        "classes",
    )
    groups = _candidate_groups(classes).join(classes.select("doc_id", "n_shingles"), "doc_id")
    links = connected_components(_verified_links(docs, groups, rule))
    leads = classes.select("mark1", "mark2", F.col("doc_id").alias("node")).join(links, "node", "left")
    leads = stored(leads.select("mark1", "mark2", F.coalesce("component", "node").alias("component")), "leads")
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id"))
    return (
        signed.drop("bands")
        .join(leads, ["mark1", "mark2"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity | None = None) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``; all columns stay.

    Of rows that repeat a kept ``doc_id`` one stays; rows without an id all stay.
    """
    judged = near_duplicates(docs, rule).where("doc_id is not null").groupBy("doc_id").agg(F.every("kept").alias("kept"), F.count("*").alias("n"))
    marked = stored(judged.where("not kept or n > 1").select("doc_id", "kept"), "copies")
    repeated = docs.join(marked.where("kept"), "doc_id", "left_semi").select(*docs.columns)
    return docs.join(marked, "doc_id", "left_anti").select(*docs.columns).unionByName(repeated.dropDuplicates(["doc_id"]))
