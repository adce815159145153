"""Web pages as WARC archives with one gzip member per record and an offset index.

Archives often come as one gzip stream over the whole file, in which no record
can be reached without inflating all before it.  ``normalise`` inflates such a
stream once, piece by piece, writes every record as a member of its own and
lists where each one lies.  ``read_records`` then opens single members.

``write_monolithic`` makes such whole-file archives from a table of pages.  Of
pages with equal payloads one is stored as a response, and the others as
revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.frames import stored

#: Records in a whole-file archive, and bytes read from one at a time.
RECORDS_PER_FILE = 20_000
READ_BYTES = 1 << 20
#: Bytes of an archive that one task reads back.
STRETCH_BYTES = 8 << 20
#: Speed matters more than the last percent of size.
GZIP_LEVEL = 1

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset long, length long, record_id string"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32."""
    # 15 hexadecimal digits are 12 base32 digits; conv writes those as 0-9 and A-V.
    hexadecimal = F.sha1(payload)
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    digits = [F.lpad(F.conv(F.substring(hexadecimal, at, n), 16, 32), width, "0") for at, n, width in parts]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_monolithic(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files that are one gzip stream each.

    Of pages with the same payload the one with the largest ``page_id`` is the
    response; if that page has several rows, all of them are.  A null ``html``
    is an empty payload; a page without ``url`` is named by its record.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html")).withColumn("digest", payload_digest(F.encode("html", "utf-8")))
    # Only payloads that occur twice are looked up; a stored table lets the planner size the join and split a frequent payload.
    repeated = known.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    typed = known.join(stored(repeated, "payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END + _END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    uri = F.coalesce(F.regexp_replace("url", r"[\r\n]+", ""), F.regexp_replace(name("page_id"), "[<>]", ""))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}WARC-Type: "),
        F.when(revisit, F.concat(F.lit(f"revisit{_END}WARC-Profile: {_PROFILE}{_END}WARC-Refers-To: "), name("first"))).otherwise("response"),
        F.lit(f"{_END}WARC-Record-ID: "),
        name("page_id"),
        F.lit(f"{_END}WARC-Target-URI: "),
        uri,
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), f"'{_END}WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{_END}WARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit(f"{_END}Content-Type: application/http; msgtype=response{_END}Content-Length: "),
    )
    record = F.concat(header, F.octet_length("block").cast("string"), F.lit(_END + _END), F.col("block"))
    # Two line ends close a WARC record, so they can separate the rows of a text file.
    (
        typed.withColumn("block", block)
        .select(record.alias("value"))
        .write.options(lineSep=_END + _END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE)
        .option("zlib.compress.level", "BEST_SPEED")
        .text(path)
    )


def _file_system(uri: str):
    """The file system and the path in it for a location that Spark names."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^(file:/+|/)", "file:///", uri))


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Inflate a gzip stream of one or more members and cut it into records, holding one record at a time."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), 0
    for piece in pieces:
        more = b""
        while piece or len(more) == READ_BYTES:
            more = inflate.decompress(piece, READ_BYTES)  # a few bytes can hold very much text
            held += more
            piece = inflate.unused_data or inflate.unconsumed_tail
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            while len(held) > need:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                length = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", held[:head])[1])
                need = head + 4 + length + 4
                if len(held) < need:
                    need -= 1  # go on once the whole record is there
                    break
                yield bytes(held[:need])
                del held[:need]
                need = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def _fields(record: bytes) -> tuple[dict[str, str], int]:
    """Header fields of a record, with lower-case names, and where its block begins."""
    head = record.index(b"\r\n\r\n")
    lines = record[:head].decode("utf-8", "replace").split("\r\n")[1:]
    return {key.lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}, head + 4


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive under ``source`` with one gzip member per record under ``target``.

    Returns the index, stored beside the archives: ``archive``, ``offset`` and
    ``length`` of each member, and its ``record_id``.  An attempt of a task
    that fails leaves a file that the index does not name.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, folder = _file_system(target)
        store.create_dir(folder, recursive=True)
        number = 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = f"records-{context.partitionId():05d}-{context.taskAttemptId()}-{number:05d}.warc.gz"
                number += 1
                rows, offset = [], 0
                origin, inner = _file_system(path)
                with origin.open_input_stream(inner, compression=None) as stream, store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    for record in split_records(iter(lambda: stream.read(READ_BYTES), b"")):
                        pack = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        rows.append((offset, len(member), _fields(record)[0].get("warc-record-id")))
                        offset += len(member)
                offsets, lengths, ids = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(rows), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.string())],
                    ["archive", "offset", "length", "record_id"],
                )

    # One file for each task; the paths alone are too few bytes for the planner to keep them apart.
    files.repartition(max(files.count(), 1)).mapInArrow(run, _INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(_INDEX).parquet(f"{target}/index")


def read_records(index: DataFrame, target: str) -> DataFrame:
    """Open every member that ``index`` lists under ``target`` and return its record.

    Columns: ``record_id``, ``record_type``, ``refers_to`` (the record that a
    revisit stands for), ``payload_digest``, ``payload_bytes`` of the full
    payload, and ``payload``, which is null for revisits.  A payload that does
    not match its digest is an error.
    """

    def one(member: bytes) -> tuple:
        record = zlib.decompress(member, 31)
        fields, at = _fields(record)
        http = record.index(b"\r\n\r\n", at) + 4
        size = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", record[at:http])[1])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        payload = None
        if fields["warc-type"] == "response":
            payload = record[http : http + size]
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        return fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), digest, size, payload

    names = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(target)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if archive != name:
                    name, file = archive, store.open_input_file(f"{folder}/{archive}")
                file.seek(offset)
                rows.append(one(file.read(length)))
                held += rows[-1][4]
                if held > 8 * READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    tasks = index.select("archive", stretch.alias("stretch")).distinct().count()
    placed = index.select("archive", "offset", "length").repartition(max(tasks, 1), "archive", stretch)
    return placed.sortWithinPartitions("archive", "offset").mapInArrow(run, schema)


def page_number(record_id: Column) -> Column:
    """The ``page_id`` in a record's name, null if it had none."""
    return F.nullif(F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("long")
