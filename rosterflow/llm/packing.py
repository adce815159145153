"""Concatenate-and-cut packing: documents become one long token stream that is cut into fixed windows.

Two passes give every document its place in the stream.  The first tokenises
each partition once, stores the ids and numbers them from the start of their
stretch, which is the partition or, where the order of files counts, what the
partition holds of one file; prefix sums over the stretches' token totals then
turn those into global offsets.  The second pass cuts at multiples of the
window.  Only the last sequence of a corpus can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.frames import stored
from rosterflow.llm.words import chunks, split_words, text_bytes

#: Distinct words whose ids a worker remembers before it starts afresh.
MAX_KNOWN_WORDS = 1_500_000


class WordTokenizer:
    """Token ids of texts for a vocabulary that never joins words across white space.

    Ids of such a vocabulary depend on each word alone, so every distinct
    word goes through the tokenizer once and texts are put together from the
    remembered ids.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task already is one of many
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.n_ids = 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Remember the ids of new words, whose hashes come in ascending order."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = self.n_ids + int(sizes.sum())
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(total, np.uint32)])
        self.ids[self.n_ids : total] = np.fromiter(chain.from_iterable(encoded), np.uint32, total - self.n_ids)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, self.n_ids + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, at, sizes)
        self.n_ids = total

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each followed by ``end_id``, and the number for each text."""
        words = split_words(texts)
        distinct, where, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MAX_KNOWN_WORDS:
            self._forget()
        new = distinct if len(self.known) == 0 else distinct[~np.isin(distinct, self.known, assume_unique=True)]
        if len(new):
            at = where[np.searchsorted(distinct, new)]
            raw = words.data.tobytes()
            self._learn(new, [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[at], words.end[at])])
        slot = np.searchsorted(self.known, distinct)[which]
        sizes = self.size[slot]
        running = np.concatenate([[0], np.cumsum(sizes)])
        per_text = running[words.first[1:]] - running[words.first[:-1]]
        ends = np.cumsum(per_text + 1) - 1
        out = np.empty(int(running[-1]) + len(texts), np.uint32)
        body = np.ones(len(out), bool)
        body[ends] = False
        out[ends] = end_id
        out[body] = self.ids[_ranges(self.first[slot], sizes)]
        return out, per_text + 1


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer; later tasks of the same worker find its words already known."""
    return WordTokenizer(path)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + length - 1`` of every range, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut an array into one little-endian binary value for each size."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int, chunk_bytes: int = 2 << 20) -> DataFrame:
    """Ids of each text with the end token, numbered within their stretch.

    ``docs`` has ``doc_id``, ``text``, ``file`` and ``row``.  A stretch is a run
    of rows of one partition and file; its ``file`` and first ``row`` name it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        file, first, last, done = None, 0, -1, 0
        for batch in batches:
            for at, texts in chunks(batch.column(1), chunk_bytes):
                ids, sizes = tokenizer.encode(texts, end_id)
                files = batch.column(2).slice(at, len(texts)).dictionary_encode()
                code, rows = files.indices.to_numpy(), batch.column(3).slice(at, len(texts)).to_numpy()
                cuts = [0, *(np.flatnonzero((code[1:] != code[:-1]) | (rows[1:] < rows[:-1])) + 1), len(texts)]
                start, names, firsts = np.cumsum(sizes) - sizes, [], np.empty(len(texts), np.int64)
                for a, b in zip(cuts[:-1], cuts[1:]):
                    name = files.dictionary[int(code[a])].as_py()
                    if name != file or rows[a] < last:
                        file, first, done = name, int(rows[a]), 0
                    last = rows[b - 1]
                    start[a:b] += done - start[a]
                    done += int(sizes[a:b].sum())
                    names += [file] * (b - a)
                    firsts[a:b] = first
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(names, pa.string()),
                        pa.array(firsts),
                        pa.array(start),
                        pa.array(sizes),
                        _binary(ids.astype("<u4"), sizes),
                    ],
                    ["doc_id", "file", "first_row", "part_start", "doc_tokens", "ids"],
                )

    schema = "doc_id long, file string, first_row long, part_start long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text", "file", "row").mapInArrow(run, schema)


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = batch.column(1).to_numpy()
            sizes = batch.column(2).to_numpy()
            pieces = (begin + sizes - 1) // window - begin // window + 1
            doc = np.repeat(np.arange(len(begin)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[doc] // window + nth
            first = np.maximum(begin[doc], sequence * window)
            last = np.minimum((begin + sizes)[doc], (sequence + 1) * window)
            # Pieces follow the stored ids in order and leave none out, so the ids stay as they are.
            flat = text_bytes(batch.column(3))[0].view("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(first - begin[doc]),
                    pa.array(last - first),
                    pa.array(sizes[doc]),
                    pa.array(sequence),
                    pa.array(first - sequence * window),
                    _binary(flat, last - first),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, by_file: bool = False) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``; other columns are ignored) into sequences of ``window`` tokens.

    One row per piece of a document: ``start`` and ``length`` within the
    document's ``doc_tokens`` ids, its ``sequence_id`` and ``offset`` there,
    and the piece's ``ids`` as little-endian unsigned 32-bit integers.  A
    piece that starts after 0 or ends before ``doc_tokens`` marks a document
    cut at a window boundary.  A null or empty text is its end token alone;
    repeated rows are packed each; an empty table gives no pieces.

    Documents follow one another as in the partitions of ``docs``.  Spark reads
    files by size, though, so a table whose files were written in a meaningful
    order needs ``by_file``: then the numbers in the files' names and the rows
    within them give the order.  ``docs`` must come straight from such files.
    """
    if by_file:
        file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    else:
        file, row = F.lit(""), F.monotonically_increasing_id()
    placed = docs.select("doc_id", "text", file.alias("file"), row.alias("row"))
    tokens = stored(tokenise(placed, tokenizer_path, end_id), "tokens")
    # One row for each partition and file, so these sums stay small at any size of the corpus.
    stretch = ["file", "first_row"]
    totals = tokens.groupBy(*stretch).agg(F.sum("doc_tokens").alias("tokens"))
    number = F.regexp_extract("file", "[0-9]+", 0).try_cast("long")
    before = Window.orderBy(number, *stretch).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*stretch, F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), stretch).select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("begin"), "doc_tokens", "ids"
    )
    return placed.mapInArrow(
        _cut(window), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
