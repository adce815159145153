import os

import numpy as np
from tokenizers import Tokenizer

from rosterflow.llm.packing import pack

from .rows import documents, odd_documents, prose


def check(docs, texts, window):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack(docs, path, window).collect()
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    pieces = {}
    sequences = {}
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in want.items():
        assert [x for _, part in sorted(pieces[i]) for x in part] == ids
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == window or number == max(sequences)


def test_every_id_lies_in_one_piece_and_only_the_last_sequence_is_short(spark):
    texts = {i: prose(i, 1 + 37 * i) for i in range(40)} | {40: "It's <|endoftext|> HÉ ΣΑΣ 12", 41: None, 42: ""}
    docs = documents(spark, list(texts.values())).repartition(5)
    check(docs, texts, 256)


def test_odd_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_documents(spark)
    assert pack(docs, path, 16).where("start = 0").count() == docs.count()
    assert pack(docs.limit(0), path).count() == 0
