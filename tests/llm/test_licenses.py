import re

from rosterflow.llm import licenses

from .rows import ODD_TEXTS, documents, odd_documents, prose


def notice(label):
    return next(n.text for n in licenses.NOTICES if n.label == label).translate({ord("["): None, ord("]"): None})


def by_hand(text):
    words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    named = [(i, label) for i in range(len(words)) for name, label in licenses.NAMED.items() if words[i:][: len(name.split())] == name.split()]
    return len(words), [i for i, _ in named], sorted({label for _, label in named})


def test_names_match_a_plain_search(spark):
    parts = ["gnu general public", "License", "apache", "CC", "by", "BY-SA", "MIT", "mit license", "cc by cc by", "§", "the"]
    texts = [" ".join(parts[(i * k) % len(parts)] for k in range(1, 12)) for i in range(60)] + ODD_TEXTS + ["MIT License\n" * 3000]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    assert [(r.n_words, r.places, r.named) for r in sorted(rows, key=lambda r: r.doc_id)] == [by_hand(t) for t in texts]


def test_notices_are_found_anywhere_and_with_other_words_changed(spark):
    labels = [n.label for n in licenses.NOTICES]
    texts = [f"{prose(i, 50)} {notice(label).upper()}. {prose(i + 100, 50)}" for i, label in enumerate(labels)]
    texts.append(notice("mit-permission").replace("copy", "version"))
    texts.append(notice("mit-permission").replace("hereby", "never"))
    texts.append("the of and under is this work version license free software")
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert all(label in rows[i].notices and rows[i].score == 1 for i, label in enumerate(labels))
    changed, denied, loose = (rows[len(labels) + k] for k in range(3))
    assert changed.notices == ["mit-permission"] and 0.9 < changed.score < 1
    assert denied.notices == [] and denied.score == 0
    assert loose.notices == [] and loose.named == [] and loose.score == 0


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = licenses.find_licenses(docs).collect()
    assert len(rows) == docs.count() and all(r.score == 0 and r.places == [] for r in rows)
    assert licenses.find_licenses(docs.limit(0)).count() == 0
