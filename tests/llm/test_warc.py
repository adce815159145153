import base64
import glob
import gzip
import hashlib

import pytest

from rosterflow.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def archive(spark, rows, folder):
    warc.write_monolithic(spark.createDataFrame(rows, SCHEMA), f"{folder}/whole")
    index = warc.normalise(spark, f"{folder}/whole", f"{folder}/records")
    return index, warc.read_records(index, f"{folder}/records")


def test_pages_read_back_and_copies_become_revisits(spark, scratch):
    # Made-up pages; one holds what looks like a record of its own.
    trap = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a.example/\r\nX: 1", "same"), (2, None, "same"), (9, "u", "same"), (4, "u", trap), (5, "u", None), (6, "u", ""), (7, "u", "é" * 99999)]
    index, records = archive(spark, [(*p, "x") for p in pages], scratch)
    got = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert set(got) == {p[0] for p in pages}
    for number, _, html in pages:
        payload = (html or "").encode()
        row = got[number]
        last = max(n for n, _, h in pages if (h or "") == (html or ""))
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if last == number else ("revisit", f"<urn:page:{last}>"))
        assert row.payload == (payload if last == number else None)
    # Every indexed member inflates on its own, and the members fill their archive.
    for path in glob.glob(f"{scratch}/records/*.warc.gz"):
        raw = open(path, "rb").read()
        members = sorted((r.offset, r.length) for r in index.collect() if path.endswith(r.archive))
        assert [gzip.decompress(raw[o : o + n])[:8] for o, n in members] == [b"WARC/1.1"] * len(members)
        assert sum(n for _, n in members) == len(raw)


def test_repeated_rows_missing_ids_and_empty_tables(spark, scratch):
    _, records = archive(spark, [(1, "u", "a", ""), (1, "u", "a", ""), (None, "u", "b", "")], f"{scratch}/1")
    assert sorted((r.record_id, r.record_type) for r in records.collect()) == [("<urn:page:1>", "response")] * 2 + [("<urn:page:none>", "response")]
    assert archive(spark, [], f"{scratch}/2")[1].count() == 0


def test_a_stream_that_ends_early_is_an_error():
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n" * 3)
    pieces = [whole[i : i + 7] for i in range(0, len(whole), 7)]
    assert len(list(warc.split_records(iter(pieces)))) == 3
    with pytest.raises(ValueError):
        list(warc.split_records(iter([gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nabcde")])))


def test_highly_compressed_records_are_inflated_in_steps(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 1000)
    record = b"WARC/1.1\r\nContent-Length: 2000\r\n\r\n" + b"a" * 2000 + b"\r\n\r\n"
    for members in ([record * 50], [record] * 50):
        raw = b"".join(gzip.compress(m) for m in members)
        assert list(warc.split_records(iter([raw]))) == [record] * 50
