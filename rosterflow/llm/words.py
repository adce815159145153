"""Vectorised word splitting and hashing over Arrow string columns.

Words are maximal runs of bytes other than ASCII white space (space, tab to
carriage return).  Those bytes never occur inside a multi-byte UTF-8
character, so splitting the raw bytes splits the text.  A word's hash is a
sum of random byte values times random position values modulo 2**64, so all
words of many documents are hashed with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled by one round of numpy work; whole texts only, so one longer text is its own chunk.
CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_FACTOR = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (one to one) so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a run of documents.

    ``data`` holds the bytes of all texts one after the other and ``bounds``
    where each text starts, plus the end.  Word ``i`` covers
    ``data[start[i]:end[i]]`` and belongs to text ``doc[i]``; ``first[d]`` to
    ``first[d + 1]`` are the words of text ``d``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the bounds of each value in them; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into slices of whole texts with about ``chunk_bytes`` bytes each; yields (first row, slice)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(bounds, bounds[at] + chunk_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, column.slice(at, to - at)
        at = to


def hash_runs(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every maximal run of ``inside`` bytes; no run crosses the bounds of a text."""
    n = len(data)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < n]
    opens[cuts] = inside[cuts]
    start = np.flatnonzero(opens)
    if len(start) == 0:
        return start, start, np.zeros(0, np.uint64)
    where = np.flatnonzero(inside)
    begins = np.flatnonzero(opens[where])
    lengths = np.diff(begins, append=len(where))
    position = np.arange(len(where)) - np.repeat(begins, lengths)
    place_value = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    letters = data[where]
    if fold_case:
        letters = _FOLDED[letters]
    return start, start + lengths, mix(np.add.reduceat(_BYTE_VALUE[letters] * place_value[position], begins))


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash every word of a string column; ``fold_case`` hashes A-Z as a-z."""
    data, bounds = text_bytes(column)
    start, end, hashes = hash_runs(data, bounds, _IS_WORD[data], fold_case)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(data, bounds, start, end, doc, first, hashes)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += words[k : k + count] * _GRAM_FACTOR[k]
    return mix(total)


def within_one_text(doc: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each position on belong to one text."""
    count = len(doc) - n + 1
    if count <= 0:
        return np.zeros(0, bool)
    return doc[:count] == doc[n - 1 :]


def char_counts(data: np.ndarray) -> np.ndarray:
    """Running number of characters (code points) before each byte, plus the total."""
    out = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
