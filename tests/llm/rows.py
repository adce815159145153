"""Small made-up documents for the tests of the text operators."""

import random

WORD = r"[^\x20\x09-\x0D]+"

#: Null, empty, blank, short, repeated and unusual texts; invented for the tests.
ODD_TEXTS = [None, "", " \t\n ", "one", "two words", "Ünï cödé ｗｉｄｅ 漢字 🙂", "x" * 5000, "same line\nsame line\nsame line", "a b c", "\x1c\x00 z"]

#: Columns that operators use as names of their own results.
EXTRA = "score double, spans string, kept boolean, mix_slot string, ids int, label string, n_words string"


def prose(seed, n_words, words=400):
    """A line of invented words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n_words))


def documents(spark, texts, ids=None):
    """A documents table with extra columns of clashing names."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", f"s{n % 3}", None, *[None] * 7) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")


def odd_documents(spark):
    """Odd texts, one of the rows twice, one without an id and one without a source."""
    texts = [*ODD_TEXTS, ODD_TEXTS[7], prose(1, 80)]
    ids = [*range(len(ODD_TEXTS)), 7, None]
    return documents(spark, texts, ids)
