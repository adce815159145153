"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet and read
again, so a stage that fails starts from files.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import line_quality, near_duplicates, packing, sanitise, source_mixing
from rosterflow.llm.frames import read_table, stored
from rosterflow.llm.jobs import tokenizer_file

#: With so many bands, a pair at the limit is missed with a probability of 8 in a million.
NEAR_COPIES = near_duplicates.Similarity(percent=80, bands=64)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality model, learnt from the labelled ones, rejects."""
    field = line_quality.learn(docs, read_table(spark, data_dir, "labels"))
    return line_quality.keep_good(docs, field)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share at least 80 percent of their shingles."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_COPIES)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kinds."""
    clean = sanitise.sanitise(docs, sanitise.revealing_terms(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into an order that has the target mix of sources throughout."""
    return source_mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the token stream of all documents, in the order of the mix, into training sequences."""
    return packing.pack(docs, tokenizer_file(), by_file=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
