"""Spelling variants: words one letter apart, found with an FM-index searched from both ends.

Two words that differ by one inserted, deleted or replaced letter agree in one
of their halves.  A search therefore matches one half of a word exactly and
extends it letter by letter across the other half, where it may go wrong once.
The index holds the words one after the other between delimiters.  Extending a
match by a letter maps an interval of ranked suffixes to another, whatever
number of words share it.  It is kept in both reading directions: one runs from
the end of a word to its start, the other, over reversed words, from start to end.

Words are dealt to tasks by their halves, so all words that can match in a half
meet in one index, and the size of an index stays bounded as the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.frames import stored

#: Upper-case letters that count as lower-case ones; accented capitals stay.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows (a word's halves) that share an index, and words searched together.
ROWS_PER_INDEX = 100_000
SEARCHED_TOGETHER = 2048


class WordIndex:
    """FM-index over distinct words, given as arrays of positive letter codes, in ascending order.

    Suffixes are ranked over ``$w0$w1$...$``.  Of the delimiters, the one before
    word ``i`` ranks ``i``-th, so the suffixes that begin with a whole word's
    delimiter are numbered as the words are.
    """

    def __init__(self, words: list[np.ndarray]) -> None:
        sizes = np.array([len(w) for w in words])
        self.count = len(words)
        text = np.zeros(int(sizes.sum()) + len(words) + 1, np.int64)
        at = np.concatenate([[0], np.cumsum(sizes + 1)])
        inside = np.ones(len(text), bool)
        inside[at] = False
        text[inside] = np.concatenate(words)
        rank = text + self.count
        rank[at] = np.arange(self.count + 1)
        step = 1
        while True:  # each pass ranks suffixes by twice as many letters
            follow = np.zeros(len(text), np.int64)
            follow[:-step] = rank[step:] + 1
            order = np.argsort(rank * (max(int(follow.max()), 1) + 1) + follow, kind="stable")
            key, more = rank[order], follow[order]
            new = np.concatenate([[0], np.cumsum((key[1:] != key[:-1]) | (more[1:] != more[:-1]))])
            rank = np.empty(len(text), np.int64)
            rank[order] = new
            if new[-1] == len(text) - 1:
                break
            step = min(2 * step, len(text) - 1)
        self.letters = np.unique(text[inside])
        self.stride = len(text) + 1
        # The letter before each suffix, and its rank.  The last delimiter comes before none, and counts after all other delimiters.
        places = text[order - 1] * self.stride + np.arange(len(text))
        places[order == 0] = len(text)
        self.places = np.sort(places)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that begin with ``letter`` and go on with one from ``low`` to ``high``."""
        start = letter * self.stride
        return np.searchsorted(self.places, start + low), np.searchsorted(self.places, start + high)

    def one_letter_apart(self, words: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, indexed word) that agree in the last ``exact`` letters and differ by one before them.

        ``words`` has words of one length as rows.  The indexed word is as long,
        with one letter replaced, or one letter longer.
        """
        size = words.shape[1]
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.count + 1)
        for k in range(size - 1, size - exact - 1, -1):
            low, high = self.extend(low, high, words[:, k])
        mine = np.flatnonzero(low < high)
        low, high = low[mine], high[mine]
        wrong = [np.zeros(0, np.int64)] * 3  # row, low and high of matches that have gone wrong once
        for k in range(size - exact - 1, -2, -1):
            # Any letter may come next: in place of the word's own, or before it.
            row = np.repeat(mine, len(self.letters))
            letter = np.tile(self.letters, len(mine))
            a, b = self.extend(np.repeat(low, len(self.letters)), np.repeat(high, len(self.letters)), letter)
            live = a < b
            row, letter, a, b = row[live], letter[live], a[live], b[live]
            if k < 0:
                wrong = [np.concatenate(pair) for pair in zip(wrong, (row, a, b))]
                break
            wrong = [np.concatenate(pair) for pair in zip(wrong, (row, a, b))]
            a2, b2 = self.extend(wrong[1], wrong[2], words[wrong[0], k])
            other = letter != words[row, k]
            wrong = [np.concatenate(pair) for pair in zip((wrong[0], a2, b2), (row[other], a[other], b[other]))]
            live = wrong[1] < wrong[2]
            wrong = [x[live] for x in wrong]
            low, high = self.extend(low, high, words[mine, k])
            live = low < high
            mine, low, high = mine[live], low[live], high[live]
        first, last = self.extend(wrong[1], wrong[2], np.zeros(len(wrong[0]), np.int64))
        whole = first < last
        return wrong[0][whole], first[whole]


def _codes(words: list[str]) -> list[np.ndarray]:
    data = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.split(data, np.cumsum([len(w) for w in words])[:-1])


def _near_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among the rows of a task (``word``, ``n``, ``from_start``, ``searched``)."""
    table = pa.Table.from_batches(list(batches), None) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    word = np.array(table.column("word").to_pylist(), object)
    n, from_start, searched = (table.column(c).to_numpy() for c in ("n", "from_start", "searched"))
    for side in (True, False):
        mine = np.flatnonzero(from_start == side)
        if len(mine) == 0:
            continue
        # Read from the start, a word's known half is the end of the reversed word.
        turned = {w[::-1] if side else w: k for k, w in zip(mine, word[mine])}
        names = sorted(turned)
        rows = np.array([turned[w] for w in names])
        codes = _codes(names)
        index = WordIndex(codes)
        asks = {turned_word for k, w in zip(mine, word[mine]) if searched[k] for turned_word in [w[::-1] if side else w]}
        sizes = np.array([len(c) if w in asks else 0 for w, c in zip(names, codes)])
        for size in np.unique(sizes[sizes > 0]):
            same = np.flatnonzero(sizes == size)
            exact = size // 2 if side else size - size // 2
            for at in range(0, len(same), SEARCHED_TOGETHER):
                part = same[at : at + SEARCHED_TOGETHER]
                asked, found = index.one_letter_apart(np.stack([codes[k] for k in part]), int(exact))
                asked, found = np.unique(np.stack([part[asked], found]), axis=1)
                a, b = rows[asked], rows[found]
                longer = np.array([len(word[y]) > len(word[x]) for x, y in zip(a, b)], bool)
                # A longer word does not search for shorter ones, so it is told of them here.
                a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[a], pa.string()), pa.array(word[b], pa.string()), pa.array(n[b])], ["word", "near", "near_n"]
                )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct ``word``, and ``n``) that differ by one letter: ``word``, ``near`` and ``near_n``, both ways round."""
    size = F.length("word")

    def halves(shorter: Column, searched: bool) -> list[Column]:
        """The halves in which a word may agree with others, of which the shorter one has ``shorter`` letters."""
        half = F.floor(shorter / 2).cast("int")
        parts = [(True, F.left("word", half)), (False, F.right("word", shorter - half))]
        return [
            F.struct(shorter.alias("size"), part.alias("half"), F.lit(side).alias("from_start"), F.lit(searched).alias("searched"))
            for side, part in parts
        ]

    keyed = words.select("word", "n", F.explode(F.array(*halves(size, True), *halves(size - 1, False))).alias("key"))
    tasks = max(1, -(-4 * words.count() // ROWS_PER_INDEX))
    dealt = keyed.select("word", "n", "key.*").repartition(tasks, "size", "half", "from_start")
    found = dealt.select("word", "n", "from_start", "searched").mapInArrow(_near_in_task, "word string, near string, near_n long")
    return found.distinct()  # a pair may agree in both halves


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """Every run of at least ``shortest`` Latin letters in the whole texts of ``docs``, as ``doc_id`` and ``word``, with A-Z as a-z.

    Null texts have none, and repeated rows count each.
    """
    run = F.lit(r"[a-zA-ZÀ-ÿ]{%d,}" % shortest)
    folded = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded, run, F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Different ones of ``words`` (``word``) that have ``shortest`` letters and occur ``least`` times, with their number ``n``."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.col("n") >= least) & (F.length("word") >= shortest))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead every word of ``words`` (distinct ``word``, and ``n``) to the form that it is a variant of.

    A word's ``form`` is its most frequent near word (of equally frequent ones
    the first in code-point order), if that occurs at least ``times`` as often.
    ``root`` follows forms to the last; ``n_near`` counts near words, and
    ``form_n`` is the form's frequency.  A word without a form is its own root.
    """
    words = stored(words, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rare"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rare") >= times * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"),
            F.when(is_form, -F.col("best.rare")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each round doubles how far a word looks ahead; frequencies rise by `times` a step, so few rounds are needed.
    ahead = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = stored(ahead, "spelling-roots")
        beyond = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(beyond, "root", "left_semi").isEmpty():
            break
        ahead = ahead.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
