"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line's own measures and those of the
lines before and after it give its evidence; transition weights tie
neighbouring labels together.  Forward-backward turns that into each line's
probability of being good, and their mean, weighted by line length, is the
quality of the text.

Only whole documents are labelled.  Training therefore starts from the
document's label on all of its lines, lets a plain line model take clean lines
of bad documents out again, fits the field on the result, and finally maps the
document means to probabilities of the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.frames import filter_texts, map_texts, sample_labels
from rosterflow.llm.repetition import covered_words, repeated
from rosterflow.llm.words import hash_runs, mix, split_words

_CLASSES = np.zeros((5, 256), dtype=bool)
_CLASSES[0, list(b"#*$%&|<>")] = True
_CLASSES[1, list(b"!?")] = True
_CLASSES[2, ord("A") : ord("Z") + 1] = True
_CLASSES[3, ord("0") : ord("9") + 1] = True
_CLASSES[4, list(b"\"'(),-./:;=@[\\]^_`{}~+")] = True

#: Measures of one line, in the order of the columns that ``line_measures`` makes.
MEASURES = (
    "log_words", "word_length", "symbols", "exclamations", "capitals", "digits", "punctuation",
    "short_words", "stuttered_words", "repeated_sequences", "copied_line",
)


@dataclass
class Lines:
    """Lines with a word of a run of texts: text ``d`` has lines ``first[d]`` to ``first[d + 1]``."""

    first: np.ndarray
    length: np.ndarray
    measures: np.ndarray


def line_measures(texts: pa.Array) -> Lines:
    """Measure every line that has a word."""
    words = split_words(texts)
    start, end, hashes = hash_runs(words.data, words.bounds, words.data != 0x0A)
    from_word, to_word = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = to_word > from_word
    start, end, hashes, from_word, to_word = start[full], end[full], hashes[full], from_word[full], to_word[full]
    first = np.searchsorted(start, words.bounds)
    doc = np.repeat(np.arange(words.n_docs), np.diff(first))

    def total(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return running[b] - running[a]

    n_bytes = (end - start).astype(float)
    n_words = (to_word - from_word).astype(float)
    size = words.end - words.start
    stutter = np.zeros(len(size), bool)
    if len(size) > 1:
        stutter[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    columns = [np.log1p(n_words) / 4, np.minimum(total(size, from_word, to_word) / n_words / 10, 5)]
    columns += [total(kind[words.data], start, end) / n_bytes for kind in _CLASSES]
    columns += [total(flag, from_word, to_word) / n_words for flag in (size <= 3, stutter, covered_words(words, 3))]
    columns.append(repeated(hashes ^ mix(doc)).astype(float))
    return Lines(first, n_bytes, np.column_stack(columns))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's measures beside those of the lines before and after it in the same text, and a constant."""
    own = lines.measures
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts = lines.first[:-1][np.diff(lines.first) > 0]
    ends = lines.first[1:][np.diff(lines.first) > 0] - 1
    before[starts], after[ends] = own[starts], own[ends]
    return np.column_stack([own, before, after, np.ones(len(own))])


def marginals(evidence: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``evidence`` is the log-odds of each line being good, ``change[a, b]`` the
    weight of label ``b`` after ``a``.  Returns each line's probability of
    being good and the expected number of each pair of neighbouring labels.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")  # texts with more than t lines
    odds = np.clip(evidence, -30, 30)
    local = np.column_stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))])
    step = np.exp(change)
    ahead = np.empty_like(local)
    for t in range(longest):
        at = starts[: active[t]] + t
        value = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
        ahead[at] = value / value.sum(1, keepdims=True)
    back = np.ones_like(local)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        here = back[at] * local[at]
        joint = ahead[at - 1][:, :, None] * step * here[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        value = here @ step.T
        back[at - 1] = value / value.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / np.maximum(both.sum(1), 1e-300), pairs


def _ascend(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Adam steps up a gradient."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        x += rate * (1 - k / (steps + 1)) * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, labels: np.ndarray, weight: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression with a small penalty."""
    return _ascend(lambda w: (x.T @ (weight * (labels - sigmoid(x @ w))) - 0.1 * w) / weight.sum(), np.zeros(x.shape[1]), steps)


@dataclass
class LineField:
    """A fitted field: evidence weights, label transitions and the map from text means to probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    to_score: np.ndarray

    def text_quality(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Length-weighted mean probability of good lines by text (0.5 without lines), and the lines' own."""
        good, _ = marginals(((with_neighbours(lines) - self.centre) / self.scale) @ self.weights, lines.first, self.change)
        return _weighted_mean(good, lines), good

    def score(self, lines: Lines) -> np.ndarray:
        """Probability that each text is labelled good."""
        return sigmoid(_text_terms(self.text_quality(lines)[0], lines) @ self.to_score)


def _weighted_mean(values: np.ndarray, lines: Lines) -> np.ndarray:
    def by_text(x):
        running = np.concatenate([[0.0], np.cumsum(x)])
        return running[lines.first[1:]] - running[lines.first[:-1]]

    size = by_text(lines.length)
    return np.where(size > 0, by_text(values * lines.length) / np.maximum(size, 1), 0.5)


def _text_terms(quality: np.ndarray, lines: Lines) -> np.ndarray:
    inner = np.clip(quality, 0.001, 0.999)
    return np.column_stack([np.log(inner / (1 - inner)) / 4, quality - 0.5, np.ones(len(quality))])


def fit(lines: Lines, labels: np.ndarray, weight: np.ndarray | None = None, steps: int = 150, penalty: float = 1.0) -> LineField:
    """Fit the field on labelled texts (1 good, 0 bad); ``weight`` counts in the map from means to scores."""
    if len(lines.measures) == 0:
        width = 3 * len(MEASURES) + 1
        return LineField(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)), np.zeros(3))
    weight = np.ones(len(labels)) if weight is None else weight
    x = with_neighbours(lines)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    x = (x - centre) / scale
    n = max(len(x), 1)
    doc = np.repeat(np.arange(len(labels)), np.diff(lines.first))
    target = labels[doc].astype(float)
    shrink = penalty / n
    plain = _ascend(lambda w: x.T @ (target - sigmoid(x @ w)) / n - shrink * w, np.zeros(x.shape[1]), steps)
    # Clean lines of bad texts are good lines; a bad text keeps its worst line as bad.
    looks_good = sigmoid(x @ plain)
    worst = np.full(len(labels), 2.0)
    np.minimum.at(worst, doc, looks_good)
    target = np.where((target == 0) & (looks_good > 0.8) & (looks_good > worst[doc]), 1.0, target)
    follows = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[follows - 1].astype(int), target[follows].astype(int)), 1)

    def gradient(theta: np.ndarray) -> np.ndarray:
        good, pairs = marginals(x @ theta[:-4], lines.first, theta[-4:].reshape(2, 2))
        return np.concatenate([x.T @ (target - good), (seen - pairs).ravel()]) / n - shrink * theta

    theta = _ascend(gradient, np.concatenate([plain, np.zeros(4)]), steps // 2)
    field = LineField(centre, scale, theta[:-4], theta[-4:].reshape(2, 2), np.zeros(3))
    terms = _text_terms(field.text_quality(lines)[0], lines)
    field.to_score = fit_logistic(terms, labels, weight)
    return field


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4096, most_lines: int = 256) -> LineField:
    """Fit the field on a bounded sample of labelled documents.

    At most ``most`` documents of each label take part, and of those only
    texts of up to ``most_lines`` lines, so what reaches the driver has a
    fixed limit.  Scoring has no such limits.  Without any labels every text
    scores one half.
    """
    sample = F.broadcast(sample_labels(labels, label, most))
    rows = (
        map_texts(
            docs.select("doc_id", "text").join(sample, "doc_id"),
            _sampled_lines(most_lines),
            "label int, weight double, n_lines int, length binary, measures binary",
        )
        .where("n_lines <= " + str(most_lines))
        .collect()
    )
    rows.sort(key=lambda r: (bytes(r.measures), r.label))
    length = np.frombuffer(b"".join(bytes(r.length) for r in rows), np.float32).astype(float)
    measures = np.frombuffer(b"".join(bytes(r.measures) for r in rows), np.float32).astype(float)
    first = np.concatenate([[0], np.cumsum([r.n_lines for r in rows])]).astype(np.int64)
    weight = np.array([r.weight for r in rows], float)
    return fit(Lines(first, length, measures.reshape(-1, len(MEASURES))), np.array([r.label for r in rows], float), weight)


def _sampled_lines(most_lines: int):
    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        lines = line_measures(texts)
        counts = np.diff(lines.first)
        spans = [(a, b if b - a <= most_lines else a) for a, b in zip(lines.first[:-1], lines.first[1:])]
        return {
            "label": rows.column("label"),
            "weight": rows.column("weight"),
            "n_lines": counts.astype(np.int32),
            "length": [lines.length[a:b].astype(np.float32).tobytes() for a, b in spans],
            "measures": [lines.measures[a:b].astype(np.float32).tobytes() for a, b in spans],
        }

    return run


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per input row: ``score``, the probability that the text is good;
    ``good_share``, the length-weighted share of good lines; ``n_lines`` and
    ``n_bad_lines``.  Null and empty texts have no lines and get the score of
    an undecided text.
    """

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        lines = line_measures(texts)
        quality, good = field.text_quality(lines)
        bad = np.concatenate([[0], np.cumsum(good < 0.5)])
        return {
            "doc_id": rows.column("doc_id"),
            "score": field.score(lines),
            "good_share": quality,
            "n_lines": np.diff(lines.first),
            "n_bad_lines": bad[lines.first[1:]] - bad[lines.first[:-1]],
        }

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, score double, good_share double, n_lines long, n_bad_lines long")


def keep_good(docs: DataFrame, field: LineField, least: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``least``, with all their columns."""
    return filter_texts(docs, lambda texts: field.score(line_measures(texts)) >= least)
