"""Runnable corpus jobs: each applies one operator to a whole table of a data folder.

The operators return texts, spans, files or token ids; these jobs reduce them
to compact columns that can be compared and stored beside the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import (
    licenses,
    line_quality,
    near_duplicates,
    packing,
    ranked_search,
    repetition,
    sanitise,
    source_mixing,
    spelling,
    toxicity,
    vector_search,
    warc,
)
from rosterflow.llm.frames import in_fold, read_table
from rosterflow.session import work_dir


#: Scores from here on count as the label.
DECISION = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    field = line_quality.learn(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return _decided(line_quality.score_documents(docs, field), 5, 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    models = toxicity.learn(docs, labels.where(~in_fold("doc_id", 4, 2)))
    return _decided(toxicity.score_documents(docs, models), 4, 2)


def _decided(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    extra = [c for c in scores.columns if c not in ("doc_id", "score")]
    predicted = (F.col("score") >= DECISION).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", predicted, *extra)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep verdict of every document."""
    return repetition.repetition_coverage(read_table(spark, data_dir, "documents"))


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary that packing uses, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and keep verdict of every document among its near copies."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and describe every page as read back from them."""
    folder = work_dir(spark, "warc")
    warc.write_monolithic(read_table(spark, data_dir, "pages"), f"{folder}/monolithic")
    index = warc.normalise(spark, f"{folder}/monolithic", f"{folder}/records")
    records = warc.read_records(index, f"{folder}/records")
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what has a fixed form, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = sanitise.find_personal_data(docs, sanitise.revealing_terms(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    formal = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [number(kind) for kind in sanitise.KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(formal), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the mix of sources."""
    mixed = source_mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", *source_mixing.ADDED[1:])


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every longer word of the corpus and the form that it is a variant of."""
    return spelling.group_variants(spelling.vocabulary(spelling.letter_runs(read_table(spark, data_dir, "documents"))))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or is released under."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "notices")), ",").alias("labels"),
        "score",
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 50)
