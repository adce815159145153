"""Repetition rules: how many characters of a text lie inside repeated word sequences and lines.

Every word gets a 64-bit hash, and the rolling hash of ``n`` words stands for
an n-gram.  An n-gram counts as repeated when the same text has it twice or
more; its words are covered at every occurrence.  The share of word
characters that repeated n-grams cover, for several lengths, and the share in
lines that copy an earlier line, decide whether a text is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.frames import map_texts
from rosterflow.llm.words import Words, char_counts, gram_hashes, hash_runs, mix, split_words, within_one_text


@dataclass(frozen=True)
class RepetitionLimits:
    """Highest shares of word characters that a kept text may have in repetitions.

    ``gram_share`` maps an n-gram length in words to the share its repeated
    n-grams may cover.  ``line_share`` limits characters in repeated lines.
    ``min_words`` and ``window_share`` are the basic length and three-word
    window rules.
    """

    gram_share: dict[int, float] = field(default_factory=lambda: {5: 0.30, 7: 0.25, 10: 0.20})
    line_share: float = 0.30
    min_words: int = 50
    window_words: int = 3
    window_share: float = 0.50


_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Which keys equal one at an earlier position."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.zeros(len(keys), bool)
    out[order[1:][ranked[1:] == ranked[:-1]]] = True
    return out


def covered_words(words: Words, n: int) -> np.ndarray:
    """For each word, whether it lies in an n-word sequence that its text has twice or more."""
    total = len(words.hash)
    grams = gram_hashes(words.hash, n)
    if len(grams) == 0:
        return np.zeros(total, bool)
    at = np.flatnonzero(within_one_text(words.doc, n))
    hits = at[repeated(grams[at] ^ mix(words.doc[at]))]
    depth = np.zeros(total + 1, np.int32)
    depth[hits] += 1
    np.add.at(depth, hits + n, -1)
    return np.cumsum(depth[:-1]) > 0


def _sum_by_text(values: np.ndarray, words: Words) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[words.first[1:]] - running[words.first[:-1]]


def _repeated_lines(words: Words, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line of their text: their number and their characters, by text."""
    count = np.zeros(words.n_docs, np.int64)
    size = np.zeros(words.n_docs, np.int64)
    start, end, hashes = hash_runs(words.data, words.bounds, words.data != 0x0A)
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, hashes = start[has_word], end[has_word], hashes[has_word]
    doc = np.searchsorted(words.bounds, start, side="right") - 1
    copy = _later_copies(hashes ^ mix(doc))
    np.add.at(count, doc[copy], 1)
    # Characters of the words only, so that the share is of word characters.
    running = np.concatenate([[0], np.cumsum(chars)])
    inside = running[np.searchsorted(words.start, end[copy])] - running[np.searchsorted(words.start, start[copy])]
    np.add.at(size, doc[copy], inside)
    return count, size


def measure(texts: pa.Array, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """Counts, covered shares and the verdict for each text of a column."""
    words = split_words(texts)
    before = char_counts(words.data)
    chars = before[words.end] - before[words.start]
    n_words = np.diff(words.first)
    word_chars = _sum_by_text(chars, words)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data], dtype=np.int64)])
    n_dup_lines, line_chars = _repeated_lines(words, chars)
    n_repeat = _sum_by_text(covered_words(words, limits.window_words), words)
    base_failed = (n_words < limits.min_words) | (n_repeat > limits.window_share * n_words)
    whole = np.maximum(word_chars, 1)
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols[words.bounds[1:]] - symbols[words.bounds[:-1]],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "line_share": line_chars / whole,
    }
    kept = ~base_failed & (out["line_share"] <= limits.line_share)
    for n, most in sorted(limits.gram_share.items()):
        share = _sum_by_text(np.where(covered_words(words, n), chars, 0), words) / whole
        out[f"gram{n}_share"] = share
        kept &= share <= most
    return out | {"kept": kept}


def repetition_coverage(docs: DataFrame, limits: RepetitionLimits | None = None) -> DataFrame:
    """Measure repetition in every whole text of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    One row per input row: the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` for
    texts that break the length or window rule; ``kept``; and the covered
    shares.  A null or empty text has no words, so it fails the length rule;
    repeated rows are measured each; an empty table gives an empty result.
    There is no shuffle.
    """
    limits = limits or RepetitionLimits()
    shares = "".join(f", gram{n}_share double" for n in sorted(limits.gram_share))
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        f"base_failed boolean, kept boolean, line_share double{shares}"
    )
    return map_texts(
        docs.select("doc_id", "text"), lambda rows, texts: {"doc_id": rows.column(0)} | measure(texts, limits), schema
    )
