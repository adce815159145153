import math
import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa

from rosterflow.llm import sanitise

from .rows import documents, odd_documents, prose

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_forms_match_the_plain_expressions():
    # Invented fragments that fit together into addresses and numbers.
    parts = ["@", "a", ".", "b1", "%", "+", "1", "23", "4111111111111111", " ", "-", "(", "255", "256", ".1.2.3", "+1 ", "x@y.zz", "é"]
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        want = [(k, *m.span()) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if valid(kind, m[0])]
        assert sanitise.personal_spans(text) == want, text


def test_long_runs_take_no_quadratic_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 100_000):
        sanitise.personal_spans(text)


def test_a_term_that_reveals_an_address_is_removed_everywhere(spark):
    # A made-up nickname that stands only beside one made-up address; copies of one text prove nothing.
    texts = [prose(i, 60, 3000) for i in range(500)]
    for i in range(6):
        words = texts[i].split()
        texts[i] = " ".join([*words[:20], "Nickname7", "ab.cd@mail.example.com", *words[20:]])
    texts[10] += " nickname7"
    copied = prose(900, 30, 3000) + " onlycopied x.y@mail.example.com " + prose(901, 30, 3000)
    docs = documents(spark, texts + [copied] * 20)
    clean = sanitise.sanitise(docs, sanitise.revealing_terms(docs))
    got = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns
    assert all("[term] [email]" in got[i] for i in range(6))
    assert got[10].endswith("[term]")
    assert "onlycopied [email]" in got[510]
    assert all(got[i] == texts[i] for i in range(11, 500))


def revealing_by_hand(texts, threshold=0.8, least=3):
    """The same terms from plain loops over all words and all entities."""
    entities, together, everywhere = defaultdict(set), defaultdict(set), defaultdict(set)
    for text in texts:
        words = sanitise._Terms(pa.array([text]))
        spans = sanitise.personal_spans(text)

        def place(low, high):
            return int(words.surroundings(np.array([low]), np.array([high]))[0])

        inside = [any(a < e and b > s for _, s, e in spans) for a, b in zip(words.start, words.end)]
        for k, term in enumerate(words.hash.tolist()):
            everywhere[term].add(place(k, k + 1))
        for kind, s, e in spans:
            low, high = sum(b <= s for b in words.end), sum(a < e for a in words.start)
            near = {words.hash[k].item() for k in range(max(0, low - sanitise.NEAR), min(len(inside), high + sanitise.NEAR)) if not inside[k]}
            key = (kind, text[s:e].lower() if kind < 2 else re.sub("[^0-9]", "", text[s:e]))
            if near:
                entities[key].add(place(min(low, len(inside) - 1), high))
            for term in near:
                together[key, term].add(place(min(low, len(inside) - 1), high))
    found = set()
    for (key, term), seen in together.items():
        own = math.log(max(len(texts) / len(entities[key]), 1))
        shared = math.log(len(seen) * len(texts) / (len(everywhere[term]) * len(entities[key])))
        if len(seen) >= least and own > 0 and shared >= threshold * own:
            found.add(term)
    return found


def test_revealing_terms_match_a_plain_calculation(spark):
    # Made-up nicknames and numbers: one stands among 14 phone numbers, in 5 of 60 texts.
    texts = [prose(i, 60, 900) for i in range(60)]
    numbers = [f"+49 30 {5550000 + k}" for k in range(14)]
    for i in range(5):
        texts[i] = " ".join([prose(200 + i, 25, 900), *numbers[:7], "Hideaway", *numbers[7:], prose(300 + i, 25, 900)])
    for i in range(10, 22):
        texts[i] += f" {prose(400 + i, 9, 900)} {'sunny7' if i % 3 else 'rainy7'} a{i % 2}@mail.example.com {prose(500 + i, 30, 900)}"
    got = {int(h) for part in sanitise.revealing_terms(documents(spark, texts)) for h in part}
    assert got == revealing_by_hand(texts)
    assert sanitise._Terms(pa.array(["hideaway"])).hash[0].item() in got


def test_many_terms_in_one_text_take_little_time():
    # Invented text with as many terms as addresses.
    text = " ".join(f"nick{k} 10.0.{k % 256}.{k // 256}" for k in range(16_000))
    terms = np.unique(sanitise._Terms(pa.array([re.sub(r"10\.\S+", "", text)])).hash)
    began = time.process_time()
    spans = sanitise.all_spans(pa.array([text]), [terms])[0]
    assert time.process_time() - began < 2
    assert [text[a:b] for k, a, b in spans if k == 4] == [f"nick{k}" for k in range(16_000)]


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    terms = sanitise.revealing_terms(docs)
    assert terms == []
    assert sanitise.find_personal_data(docs, terms).where("size(spans) = 0").count() == docs.count()
    assert sorted(map(str, sanitise.sanitise(docs, terms).collect())) == sorted(map(str, docs.collect()))
    assert sanitise.sanitise(docs.limit(0), sanitise.revealing_terms(docs.limit(0))).count() == 0
