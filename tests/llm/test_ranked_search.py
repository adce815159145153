import math
import random
import re
from collections import Counter

import pytest

from rosterflow.llm import ranked_search

from .rows import ODD_TEXTS, documents, odd_documents, prose

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(texts, items, k):
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    count, total = len(docs), sum(sum(d.values()) for d in docs.values())
    held = Counter(t for d in docs.values() for t in d)
    out = set()
    for item, text in items:
        scores = []
        for i, d in docs.items():
            m = 50 + 50 * sum(d.values()) * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 20 * m)) for t in set(terms(text)) if t in d
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("words", [12, 300])
def test_ranks_match_scoring_all_documents(spark, monkeypatch, words):
    monkeypatch.setattr(ranked_search, "BRANCH", 4)
    monkeypatch.setattr(ranked_search, "BLOCK", 64)
    monkeypatch.setattr(ranked_search, "QUERY_BATCH", 5)
    rng = random.Random(words)
    texts = [prose(i, rng.randint(1, 60), words) for i in range(300)] + [prose(7, 40, words)] * 12 + ODD_TEXTS
    items = [(i, prose(1000 + i, 15, words)) for i in range(12)] + [(50, "two Words,漢字"), (51, None), (52, "unknown"), (53, "!?")]
    found = ranked_search.rank_documents(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == by_hand(texts, items, 7)


def test_repeated_and_empty_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "same"), (1, "line"), (1, None), (None, "one")], "item_id long, text string")
    rows = ranked_search.rank_documents(docs, items).collect()
    assert [r.doc_id for r in rows if r.item_id == 1] == [7, 7]
    assert [r.doc_id for r in rows if r.item_id is None] == [3]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
