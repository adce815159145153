from pyspark.sql import functions as F

import corpus_pipeline
from rosterflow.llm import source_mixing
from rosterflow.llm.frames import read_table, stored

from .rows import documents, prose


def test_stages_hand_on_the_columns_of_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, small_dir), name)
        counts.append(docs.count())
        if name != "packing":
            assert docs.dtypes == before.dtypes
    assert counts[0] > counts[1] >= counts[2] == counts[3] == counts[4]
    assert docs.where("start = 0").count() == counts[4]


def test_an_empty_table_passes_all_stages(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), name)
        assert docs.count() == 0


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = prose(1, 204, words=10**6).split()
    # Each changed word takes five of the 200 shingles: 180 of 220 stay shared with four changes, 175 of 225 with five.
    near, far = ([f"new{i}" if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words)] for n in (4, 5))
    docs = documents(spark, [" ".join(text) for text in (words, near)])
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [0]
    docs = documents(spark, [" ".join(text) for text in (words, far)])
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").count() == 2


def test_sequences_follow_the_mix_over_several_files(spark):
    # Sources of very different sizes, so that the end of the mix holds the largest one alone.
    texts = [prose(i, 40 if i % 3 else 5 + i % 90) for i in range(900)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 10 < 7, "a").when(F.col("doc_id") % 10 < 9, "b").otherwise("c"))
    options = {"block_chars": 2000, "period": 20}
    order = ["mix_slot", "mix_source", "mix_offset"]
    want = [(r.doc_id, r.source) for r in source_mixing.mix(docs, **options).orderBy(*order).collect()]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(source_mixing.in_mixed_order(docs, **options), "mixed")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(mixed.inputFiles()) > 4
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").join(docs.select("doc_id", "source"), "doc_id")
    got = pieces.where("start = 0").orderBy("sequence_id", "offset").select("doc_id", "source").collect()
    assert [tuple(r) for r in got] == want

    shares = pieces.groupBy("sequence_id").pivot("source", ["a", "b", "c"]).agg(F.sum("length")).na.fill(0).orderBy("sequence_id").collect()
    early = shares[: len(shares) // 4]
    assert all(sum(r[source] for r in early) > 0 for source in "abc")
    assert shares[-1]["a"] > 0 and shares[-1]["b"] == shares[-1]["c"] == 0
