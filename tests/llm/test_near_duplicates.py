import re

import numpy as np

from rosterflow.llm import near_duplicates as nd
from rosterflow.llm.components import connected_components

from .rows import ODD_TEXTS, WORD, documents, odd_documents, prose


def by_hand(texts, percent=85):
    """Smallest id of each component, comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    lead = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= percent * len(a | sets[j]):
                old, new = max(lead[i], lead[j]), min(lead[i], lead[j])
                lead = [new if x == old else x for x in lead]
    return lead, [len(s) for s in sets]


def edited(text, seed, changes):
    rng = np.random.default_rng(seed)
    words = text.split()
    for at in rng.choice(len(words), changes, replace=False):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


def test_components_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCS", 16)  # so that a group spans blocks
    base = prose(1, 150)
    texts = [edited(base, i, i % 5) for i in range(70)]
    texts += [prose(100 + i, 60) for i in range(20)] + ["Two Words", "two words", "TWO words more", None, "", "  "]
    texts += [prose(100, 60).upper(), *ODD_TEXTS]
    rows = {r.doc_id: r for r in nd.near_duplicates(documents(spark, texts)).collect()}
    lead, sizes = by_hand(texts)
    assert [rows[i].component_id for i in range(len(texts))] == lead
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_a_chain_across_blocks_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCS", 8)
    words = prose(7, 500).split()
    texts = [" ".join(words[5 * i : 5 * i + 100]) for i in range(60)]  # only neighbours reach 85 percent
    del texts[30:33]
    texts += [edited(prose(8, 200), i, 1) for i in range(30)]
    rows = {r.doc_id: r.component_id for r in nd.near_duplicates(documents(spark, texts)).collect()}
    lead, _ = by_hand(texts)
    assert [rows[i] for i in range(len(texts))] == lead
    assert len(set(lead)) == 3


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None, None])
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]


def test_rows_that_repeat_an_id_leave_one_row(spark):
    docs = documents(spark, [prose(1, 50)] * 3 + [prose(2, 50)] * 2 + [prose(3, 50)] * 2, [4, 4, 9, 5, 5, None, None])
    assert sorted(str(r.doc_id) for r in nd.drop_near_duplicates(docs).collect()) == ["4", "5", "None", "None"]


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = nd.near_duplicates(docs).collect()
    assert len(rows) == docs.count() and all(r.kept for r in rows)
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 300, dtype=np.uint64)
    first, second = pool[:250], pool[50:]  # similarity 200 / 300
    got = nd.sketches(np.concatenate([first, second, pool[:1]]), np.array([0, 250, 500, 501]), 2048)
    assert abs((got[0] == got[1]).mean() - 2 / 3) < 0.05
    assert (got != 0).all()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 30)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 30)}
