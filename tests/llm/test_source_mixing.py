import math

import numpy as np
import pytest

from rosterflow.llm import source_mixing

from .rows import documents, odd_documents, prose


@pytest.mark.parametrize("weights", [[5.0, 3.0, 2.0, 0.37, 0.01], [1.0], [1.0] * 7, [90.0, 5.0, 5.0]])
def test_every_source_stays_within_one_block_of_its_share(spark, weights):
    table = spark.createDataFrame([(f"s{i}", w) for i, w in enumerate(weights)], "source string, weight double")
    rows = source_mixing.schedule(table, 200).collect()
    period = rows[0].period
    assert sorted(s for r in rows for s in r.slots) == list(range(period))
    for r in rows:
        placed = np.cumsum(np.isin(np.arange(period), r.slots))
        assert np.abs(placed - np.arange(1, period + 1) * r.quota / period).max() < 1


def test_places_follow_given_weights_and_no_row_is_lost(spark):
    docs = documents(spark, [prose(i, 20) for i in range(600)])
    options = {"weights": {"s0": 2.0}, "block_chars": 500, "period": 8, "chunk_chars": 3000}
    rows = source_mixing.mix(docs, **options).toPandas()
    assert sorted(rows["doc_id"]) == list(range(600))
    head = rows[rows["mix_slot"] < 16].groupby("source")["mix_slot"].nunique()
    assert head.to_dict() == {"s0": 8, "s1": 4, "s2": 4}
    for _, group in rows.groupby("source"):
        offsets = group.sort_values("mix_offset")
        sizes = np.diff(offsets["mix_offset"])
        assert (sizes == offsets["text"].str.len().to_numpy()[:-1] + 1).all()
    ordered = source_mixing.in_mixed_order(docs.drop("mix_slot"), **options)
    assert ordered.columns == docs.drop("mix_slot").columns and ordered.count() == 600


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark).selectExpr("* except (source)", "if(doc_id = 3, null, source) as source")
    placed = source_mixing.mix(docs)
    assert placed.count() == docs.count() and placed.where("mix_slot is null").count() == 0
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["period", "quota", "slots", "chunks", "chars", "mix_size", "mix_chunk", "mix_start", "mix__size", "MIX_QUOTA"]
    docs = documents(spark, [prose(i, 20) for i in range(30)]).drop("mix_slot").selectExpr("*", *[f"doc_id + {k} as {n}" for k, n in enumerate(names)])
    rows = source_mixing.in_mixed_order(docs)
    assert rows.columns == docs.columns
    assert sorted(map(str, rows.collect())) == sorted(map(str, docs.collect()))


def test_slots_match_a_plain_schedule(spark):
    table = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0), ("d", 1.0)], "source string, weight double")
    rows = sorted(source_mixing.schedule(table, 44).collect(), key=lambda r: r.source)
    placed, slots = [0] * 4, [[] for _ in rows]
    for slot in range(rows[0].period):
        shares = [r.quota / rows[0].period for r in rows]
        ready = [(math.ceil(round((placed[i] + 1) / w, 9)), i) for i, w in enumerate(shares) if math.floor(placed[i] / w + 1e-9) <= slot]
        chosen = min(ready)[1]
        placed[chosen] += 1
        slots[chosen].append(slot)
    assert [r.slots for r in rows] == slots
