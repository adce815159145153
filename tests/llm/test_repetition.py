import re
from collections import Counter

from rosterflow.llm.repetition import repetition_coverage

from .rows import ODD_TEXTS, WORD, documents, odd_documents, prose


def by_hand(text):
    text = text or ""
    words = re.findall(WORD, text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


def test_counts_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, prose(1, 300, 12), prose(2, 90) + "\n" + prose(2, 90), "# a | b\n\n# a | b", prose(3, 60) + " $%"]
    rows = {r.doc_id: r for r in repetition_coverage(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = by_hand(text)
        assert {k: rows[i][k] for k in want} == want


def test_repeated_passages_are_rejected_and_plain_prose_is_kept(spark):
    passage = prose(4, 40)
    texts = [prose(5, 200), " ".join([passage, prose(6, 40), passage]), "\n".join([prose(7, 20)] * 2 + [prose(8, 60)] * 2)]
    kept = {r.doc_id: r.kept for r in repetition_coverage(documents(spark, texts)).collect()}
    assert kept == {0: True, 1: False, 2: False}


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert repetition_coverage(docs).count() == docs.count()
    assert repetition_coverage(docs.limit(0)).count() == 0
