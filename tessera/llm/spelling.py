"""Spelling variants: words that differ by one letter, and the frequent form that a rare one stands for.

One edit changes the letter counts of a word little: a replaced letter adds one to a count and takes one from
another, an added letter adds one. So the near words of a word lie in a small box around its letter counts, among the
words of the same length or of the next. K-d trees find them: a subtree is left out once its box is too far away. What
is found has the right letters, and only their order remains to be compared.

The words are dealt over tasks by a first tree, made from a sample, which only decides where a cell ends. Every word
lies in one cell and visits the other cells within its reach; each cell is searched with a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import hand_over

WORD = "([A-Za-zÀ-ÿ]+)"
BINS = 32  # a to z, and all other letters in six bins; bins can only bring words closer, so no near word is lost
SAMPLE = 1 << 15  # words from which the cells are made
CELL_WORDS = 1 << 13
LEAF_WORDS = 16
# How far a search goes: letters more in total, letters that a near word may have more, and fewer.
REPLACED, ADDED, HERE = (0, 1, 1), (1, 1, 0), (0, 0, 0)


def words(text: Column) -> Column:
    """All runs of Latin letters in ``text``, A-Z lower-cased; none for null."""
    runs = F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), 1)
    return F.coalesce(runs, F.array().cast("array<string>"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: its length, and how many of its letters are in each bin."""
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    bins = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (BINS - 26))
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * BINS + bins, minlength=len(words) * BINS).reshape(-1, BINS)
    return np.column_stack([lengths, counts]).astype(np.int32)


def within(counts: np.ndarray, low: np.ndarray, high: np.ndarray, reach: tuple[int, int, int]) -> np.ndarray:
    """Whether a word with these letter counts can have a near word in the box from ``low`` to ``high``."""
    longer, more, fewer = reach
    length = counts[..., 0] + longer
    return ((low[..., 0] <= length) & (length <= high[..., 0])
            & (np.maximum(low[..., 1:] - counts[..., 1:], 0).sum(-1) <= more)
            & (np.maximum(counts[..., 1:] - high[..., 1:], 0).sum(-1) <= fewer))


class LetterTree:
    """A k-d tree over letter counts. Its boxes hold just the given points, or with ``open_ended`` the whole space."""

    def __init__(self, points: np.ndarray, leaf: int, open_ended: bool = False):
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self.children: list[tuple[int, int] | None] = []
        self.items: list[np.ndarray] = []
        wide = np.iinfo(np.int32).max // 4
        waiting = [(np.arange(len(points)), np.full(BINS + 1, -wide, np.int32), np.full(BINS + 1, wide, np.int32), None)]
        while waiting:
            items, low, high, parent = waiting.pop()
            at, inside = len(self.boxes), points[items]
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), at)
            least, most = (inside.min(0), inside.max(0)) if len(items) else (low, low)
            self.boxes.append((low, high) if open_ended else (least, most))
            self.children.append(None)
            self.items.append(items)
            if len(items) > leaf and (most > least).any():
                axis = int(np.argmax(inside.var(0)))
                cut = min(int(np.median(inside[:, axis])), int(most[axis]) - 1)
                below = inside[:, axis] <= cut
                end, start = high.copy(), low.copy()
                end[axis], start[axis] = cut, cut + 1
                waiting += [(items[below], low, end, at), (items[~below], start, high, at)]

    def leaves(self, counts: np.ndarray, reach: tuple[int, int, int]) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the rows of ``counts`` that reach it."""
        waiting = [(0, np.arange(len(counts)))]
        while waiting:
            node, rows = waiting.pop()
            rows = rows[within(counts[rows], *self.boxes[node], reach)]
            if len(rows) and self.children[node] is None:
                yield node, rows
            elif len(rows):
                waiting += [(child, rows) for child in self.children[node]]


def one_edit(a: str, b: str) -> bool:
    """Whether ``b``, which is as long as ``a`` or one longer, comes from it by replacing or adding one character."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]
    return len(b) == len(a) + 1


def _visits(known: DataFrame, cells: LetterTree) -> DataFrame:
    """``(cell, home, replaced, added, word, n)``: each word in its own cell, and in the others that it searches and for what."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist())
            own = np.zeros(len(counts), np.int64)
            for cell, at in cells.leaves(counts, HERE):
                own[at] = cell
            # Two words of equal length in different cells are compared in the cell with the higher number.
            replaced = {(w, cell) for cell, at in cells.leaves(counts, REPLACED) for w in at[own[at] < cell].tolist()}
            added = {(w, cell) for cell, at in cells.leaves(counts, ADDED) for w in at[own[at] != cell].tolist()}
            visits = sorted(replaced | added)
            word = np.concatenate([np.arange(len(counts)), np.array([w for w, _ in visits], np.int64)])
            cell = np.concatenate([own, np.array([c for _, c in visits], np.int64)])
            flags = [[True] * len(counts) + [v in found for v in visits] for found in (replaced, added)]
            home = [True] * len(counts) + [False] * len(visits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(home), *map(pa.array, flags), *(batch.column(i).take(pa.array(word)) for i in (0, 1))],
                ["cell", "home", "replaced", "added", "word", "n"])

    return known.select("word", "n").mapInArrow(rows, "cell long, home boolean, replaced boolean, added boolean, word string, n long")


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """``(a, n_a, b, n_b)``: pairs of near words, the second of which lies in the cell."""
    cell = cell.sort_by([("home", "descending"), ("word", "ascending")])
    words, home = cell["word"].to_pylist(), sum(cell["home"].to_pylist())
    counts = letter_counts(words)
    tree = LetterTree(counts[:home], LEAF_WORDS)
    first, second = [], []
    for name, reach in (("replaced", REPLACED), ("added", ADDED)):
        asking = np.flatnonzero(np.array(cell[name].to_pylist(), bool))
        for leaf, rows in tree.leaves(counts[asking], reach):
            items, rows = tree.items[leaf], asking[rows]
            a, b = np.nonzero(within(counts[rows][:, None], counts[items], counts[items], reach))
            for i, j in zip(rows[a].tolist(), items[b].tolist()):
                if (i < j or i >= home or name == "added") and one_edit(words[i], words[j]):
                    first.append(i)
                    second.append(j)
    a, b = (cell.select(["word", "n"]).take(pa.array(side, pa.int64())) for side in (first, second))
    return pa.table({"a": a["word"], "n_a": a["n"], "b": b["word"], "n_b": b["n"]})


def near_words(known: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``: all pairs of words that differ by one character, each pair once; ``known`` has distinct ``word`` and ``n``."""
    sample = [r.word for r in known.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect()]
    cells = LetterTree(letter_counts(sample), max(2, len(sample) * CELL_WORDS // max(1, known.count())), open_ended=True)
    pairs = _visits(known, cells).groupBy("cell").applyInArrow(_near_in_cell, "a string, n_a long, b string, n_b long")
    return hand_over(pairs, "near-pairs")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms from each word ends. Forms get more frequent along it, so it has an end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = hand_over(roots.join(further, "root", "left").select("word", "root", "next"), "roots")
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
        if steps.where("next IS NOT NULL").isEmpty():
            return roots


def variants(occurrences: DataFrame, word_col: str = "word", min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: one row per word of ``min_chars`` characters or more, found ``min_count`` times or more.

    ``n_near`` words differ from it by exactly one added, missing or other character. The most frequent of them (ties: the first in
    code-point order) is its ``form`` if it is at least ``ratio`` times as frequent. ``root`` is the last word on the way from form to
    form. Null words are ignored; an empty table gives an empty result.
    """
    counted = occurrences.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    known = hand_over(counted.where((F.col("n") >= min_count) & (F.char_length("word") >= min_chars)), "words")
    pairs = near_words(known)
    both = pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))
    found = both.groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    form = F.struct(F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    best = hand_over(found.select("word", "n_near", F.when(-F.col("best.order") >= ratio * F.col("n"), form).alias("f")).select(
        "word", "n_near", "f.*"), "near-words")
    roots = _roots(best.where("form IS NOT NULL"))
    return known.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
