"""The two text classifiers, on made-up documents."""

import numpy as np
import pyarrow as pa

from rosterflow.llm import line_quality, toxicity

from .rows import documents, odd_documents, prose

# Stand-ins for abusive words, so that no real ones are needed here.
ABUSE = ["badword", "worseword", "worstword"]


def quality_text(i):
    good = [prose(10 * i + k, 12) for k in range(4)]
    return "\n".join(good) if i % 2 else "\n".join([good[0], *(" | ".join(g.upper().split()) for g in good[1:])])


def toxic_text(i):
    words = prose(i, 60).split()
    return " ".join(w for k, w in enumerate(words) for w in ([w, ABUSE[(i + k) % 3]] if i % 2 and k % 15 == 7 else [w]))


def labels_for(spark, n, name):
    return spark.createDataFrame([(i, i % 2) for i in range(n)] + [(0, None), (1, 1)], f"doc_id long, {name} int")


def test_quality_is_learnt_and_bad_lines_are_found(spark):
    docs = documents(spark, [quality_text(i) for i in range(200)])
    field = line_quality.learn(docs, labels_for(spark, 120, "quality"))
    rows = line_quality.score_documents(docs.where("doc_id >= 120"), field).collect()
    assert len(rows) == 80
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in rows)
    assert all(r.n_bad_lines >= 3 for r in rows if r.doc_id % 2 == 0)
    kept = line_quality.keep_good(docs, field)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(1, 200, 2))


def test_marginals_match_summing_over_all_labellings():
    rng = np.random.default_rng(0)
    evidence, change = rng.normal(size=7), rng.normal(size=(2, 2))
    first = np.array([0, 0, 4, 7])  # the first text has no lines
    got, pairs = line_quality.marginals(evidence, first, change)
    want, all_pairs = np.zeros(7), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        labels = np.array(np.meshgrid(*[[0, 1]] * (b - a))).reshape(b - a, -1).T
        weight = np.exp([l @ evidence[a:b] + sum(change[x, y] for x, y in zip(l, l[1:])) for l in labels])
        weight /= weight.sum()
        want[a:b] = weight @ labels
        for w, l in zip(weight, labels):
            for x, y in zip(l, l[1:]):
                all_pairs[x, y] += w
    assert np.allclose(got, want) and np.allclose(pairs, all_pairs)


def test_toxicity_is_learnt(spark):
    docs = documents(spark, [toxic_text(i) for i in range(400)])
    models = toxicity.learn(docs, labels_for(spark, 300, "toxic"))
    rows = toxicity.score_documents(docs.where("doc_id >= 300"), models).collect()
    assert len(rows) == 100
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in rows]) > 0.97


def test_both_models_without_labels_and_on_odd_rows(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (line_quality, toxicity):
        model = module.learn(docs, none)
        assert {r.score for r in module.score_documents(docs, model).collect()} == {0.5}
        assert module.score_documents(docs.limit(0), model).count() == 0
        trained = module.learn(docs, none.union(spark.createDataFrame([(5, 1, 1), (7, 0, 0), (1, 1, 0)], none.schema)))
        scores = [r.score for r in module.score_documents(docs, trained).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_every_word_counts_all_words_before_it(spark):
    texts = [" ".join(f"w{i} common" for i in range(k, k + 500)) for k in (0, 250, 500)] + ["One, two", None, "", "two"]
    want = {}
    for text in texts:
        words = (text or "").lower().replace(",", "").split()
        for before, word in zip(["", *words], words):
            want.setdefault(word, set()).add(before)
    names = list(want)
    hashes = toxicity.tokens(pa.array(names)).word
    order = np.argsort(hashes)[::2]  # every other word is counted on its own, the rest together
    got = toxicity._preceding_words(documents(spark, texts).repartition(3), hashes[order])
    assert got[:-1].tolist() == [len(want[names[i]]) for i in order]
    assert got.sum() == sum(map(len, want.values()))
    common = hashes[[names.index("common")]]
    assert toxicity._preceding_words(documents(spark, texts), common)[0] == 1000


def test_words_and_the_ones_before_them():
    t = toxicity.tokens(pa.array(["One, two", None, "", "two"]))
    assert t.first.tolist() == [0, 2, 2, 2, 3]
    assert t.word[1] == t.word[2] and t.before[0] == t.before[2] == 0


def test_models_keep_words_apart_in_a_large_vocabulary(spark):
    # 400,000 invented words, each before "common" once.  "common" follows in half of all different
    # pairs, so half of its class measure is its own, and it gets half of the other half, which all words share.
    texts = [" ".join(f"v{i} common" for i in range(k, k + 4000)) for k in range(0, 400_000, 4000)]
    models = toxicity.learn(documents(spark, texts), labels_for(spark, 40, "toxic"))
    common = models.words.find(toxicity.tokens(pa.array(["common"])).word)
    assert np.allclose(models.words.values["base"][:, common], 0.75, atol=0.01)
