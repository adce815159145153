import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score int"


def by_hand(rows, every, k):
    whole = {i: np.floor(1024 * np.array([*v, *[0] * (8 - len(v))], np.float32).astype(float)) for i, v, _ in rows}
    out = []
    for q in (i for i in whole if i % every == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_results_match_comparing_all(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BUCKET", 16)
    monkeypatch.setattr(vector_search, "HEAD", 32)
    monkeypatch.setattr(vector_search, "QUERY_BATCH", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + spread * rng.normal(size=8)) * rng.uniform(0.1, 3) for i in range(400)]
    vectors[7] = vectors[6]
    rows = [(i, v.astype(np.float32).tolist(), None) for i, v in enumerate(vectors)] + [(400, [0.0] * 8, 0), (401, [1.0], 0)]
    got = vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=5)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 10, 5)


def test_no_hit_is_lost_when_one_task_reads_several_files(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET", 48)
    monkeypatch.setattr(vector_search, "HEAD", 16)
    one_task = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.minPartitionNum": "1"}
    rng = np.random.default_rng(5)
    # The longest vectors have few distinct values, so their files are the smallest and are read last.
    vectors = [rng.normal(size=8) if i % 4 else 3.0 * rng.choice([-1, 1], 8) * (1 + i % 3) for i in range(600)]
    rows = [(i, v.astype(np.float32).tolist(), None) for i, v in enumerate(vectors)]
    before = {key: spark.conf.get(key, None) for key in one_task}
    try:
        for key, value in one_task.items():
            spark.conf.set(key, value)
        table = vector_search.integer_vectors(spark.createDataFrame(rows, SCHEMA))
        assert len(table.inputFiles()) > 1 and table.rdd.getNumPartitions() == 1
        got = vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=5).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sorted(tuple(r) for r in got) == by_hand(rows, 10, 5)


def test_products_beyond_the_exact_range_of_floating_point(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.uniform(1, 2, 6) * 2e5).astype(np.float32).tolist(), None) for i in range(60)]
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v, _ in rows}
    got = vector_search.top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=4).collect()
    for q in range(0, 60, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        assert best[0][0] < -(2**53)
        assert sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]


def test_rows_that_repeat_an_id_count_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), None) for i in range(80)]
    copies = [(i, [x + 9 for x in v], None) for i, v, _ in rows[:20]] + rows[20:40]
    got = vector_search.top_k(spark.createDataFrame(rows + copies, SCHEMA), F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 10, 5)


def test_unusable_vectors_few_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, None, 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 512)]
    assert vector_search.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
