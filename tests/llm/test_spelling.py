import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterflow.llm import spelling

from .rows import ODD_TEXTS, documents, odd_documents


def one_apart(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return any(y[:i] + y[i + 1 :] == x for i in range(len(y))) and len(y) == len(x) + 1


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_what_comparing_all_words_finds(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(4, 7))) for _ in range(300)})
    codes = spelling._codes(words)
    index = spelling.WordIndex(codes)
    for size in (4, 5, 6, 7):
        same = [k for k, w in enumerate(words) if len(w) == size]
        exact = size - size // 2
        asked, found = index.one_letter_apart(np.stack([codes[k] for k in same]), exact)
        want = {(w, y) for w in words for y in words if len(w) == size <= len(y) and one_apart(w, y) and w[-exact:] == y[-exact:]}
        assert {(words[same[a]], words[b]) for a, b in zip(asked, found)} == want


def by_hand(texts):
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            counts[word] += 1
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [y for y in words if y != w and one_apart(w, y)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda y: (-words[y], y), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def test_groups_match_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROWS_PER_INDEX", 100)  # so that words are dealt to several indexes
    rng = random.Random(3)
    stems = ["Repetition", "organised", "Évidence", "aaaaaaaa", "aaaaaaaaa", "harbour", "harbours", "hàrbours", "x" * 300, "x" * 301]
    texts = []
    for i in range(120):
        words = [rng.choice(stems[:4]) for _ in range(30)] + rng.choices(stems, k=4)
        if i % 9 == 0:
            at = rng.randrange(len(words[0]))
            words[0] = words[0][:at] + rng.choice("aeé") + words[0][at + 1 :]
        texts.append(" ".join(words))
    texts += ODD_TEXTS
    rows = spelling.group_variants(spelling.vocabulary(spelling.letter_runs(documents(spark, texts)))).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == by_hand(texts)
    assert len({r.word for r in rows}) == len(rows)


def test_roots_follow_a_chain_of_forms(spark):
    words = [("abcdefg", 1), ("abcdefgh", 10), ("abcdefghi", 100), ("abcdefghij", 1000), ("abcdefghijk", 10_000), ("zzzzzzz", 5)]
    rows = spelling.group_variants(spark.createDataFrame(words, "word string, n long")).collect()
    assert {r.word: r.root for r in rows} == {w: "abcdefghijk" if w[0] == "a" else w for w, _ in words}


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert {r.word for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()} == set()
    assert spelling.group_variants(spelling.vocabulary(spelling.letter_runs(docs.limit(0)))).count() == 0
