"""Spelling variants: words one letter apart, grouped under their usual form.

A word is a point whose coordinates say how often it has each letter.  One replaced
letter moves a point by one up in one coordinate and one down in another; one inserted
letter moves it by one up.  K-d trees cut the points of each length into boxes, so a
word is compared only with the words in boxes that such a move can reach.  The order of
the letters then decides.

A tree over a sample of the vocabulary spreads the words over tasks: each belongs to one
box and visits the others within reach.  Each task cuts its box further by a tree of
its own.  The sample shapes the boxes and never decides what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.tables import kept, map_arrow

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5            # a usual form occurs so many times as often as its variant
SAMPLE = 100_000     # words that shape the boxes, about so many at most
BOX_WORDS = 8000     # words of a box that one task compares
_LEAF = 12           # words of a box within a task
_PAIRS = 1_000_000   # compared at a time
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` (``n``) occurs in the ``text`` of ``docs``: runs of Latin
    letters up to U+00FF, A-Z folded.  A null text has none."""
    text = F.translate("text", _CAPITALS, _CAPITALS.lower())
    words = F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


class Letters:
    """Words of these letters, one byte for each letter."""

    def __init__(self, words: list[str]) -> None:
        self.data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.length = np.array([len(x) for x in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        letter = np.where(self.data < 0xC0, self.data - np.uint8(ord("a")), self.data - np.uint8(0xC0 - 26))
        place = np.repeat(np.arange(len(words)), self.length) * 90 + letter
        self.counts = np.bincount(place, minlength=90 * len(words)).reshape(-1, 90).astype(np.int32)


class LetterTree:
    """Boxes of points with whole coordinates.

    An inner node sends points whose coordinate ``letter`` is at most ``limit`` to
    ``child`` and the others to the node after it; a leaf has ``child`` 0.
    """

    def __init__(self, points: np.ndarray, leaf: float) -> None:
        self.letter, self.limit, self.child = [0], [0], [0]
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if len(own) <= leaf:
                continue
            inside = points[own]
            limit = inside.sum(0) // len(own)
            low = (inside <= limit).sum(0)
            letter = int(np.argmin(np.abs(2 * low - len(own))))
            if low[letter] == len(own):  # all points are equal
                continue
            self.letter[node], self.limit[node], self.child[node] = letter, int(limit[letter]), len(self.child)
            left = inside[:, letter] <= limit[letter]
            todo += [(len(self.child), own[left]), (len(self.child) + 1, own[~left])]
            for column in (self.letter, self.limit, self.child):
                column += [0, 0]
        self.letter, self.limit, self.child = map(np.array, (self.letter, self.limit, self.child))

    def visit(self, points: np.ndarray, up: int, down: int) -> tuple[np.ndarray, np.ndarray]:
        """All (point, leaf) such that up to ``up`` coordinates raised by one and up to
        ``down`` lowered by one, neither more than 1, take the point into the leaf's box.
        With 0 and 0 this is the leaf that holds the point."""
        point = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        up, down = np.full(len(points), up), np.full(len(points), down)
        found = []
        while len(point):
            leaf = self.child[node] == 0
            found.append((point[leaf], node[leaf]))
            point, node, up, down = (x[~leaf] for x in (point, node, up, down))
            above = points[point, self.letter[node]] - self.limit[node]
            left = (above <= 0) | ((above == 1) & (down > 0))
            right = (above > 0) | ((above == 0) & (up > 0))
            child = self.child[node]
            point = np.r_[point[left], point[right]]
            node = np.r_[child[left], child[right] + 1]
            up, down = np.r_[up[left], (up - (above <= 0))[right]], np.r_[(down - (above > 0))[left], down[right]]
        return tuple(map(np.concatenate, zip(*found))) if found else (point, node)


def _one_replaced(letters: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of words of one length, whether exactly one letter differs."""
    place = np.arange(letters.length[a[0]])
    return (letters.data[letters.start[a][:, None] + place] != letters.data[letters.start[b][:, None] + place]).sum(1) == 1


def _one_inserted(letters: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``b``, one letter longer, is ``a`` with a letter inserted."""
    length = int(letters.length[a[0]])
    short = letters.data[letters.start[a][:, None] + np.arange(length)]
    long = letters.data[letters.start[b][:, None] + np.arange(length + 1)]
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= length


def near_words(words: list[str], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (word, near word) of which the second is in ``own``, numbers of words of
    one length; the others have that length or one letter less.  Pairs of different
    lengths come both ways round."""
    letters = Letters(words)
    length = letters.length[own[0]]
    tree = LetterTree(letters.counts[own], _LEAF)
    _, leaf = tree.visit(letters.counts[own], 0, 0)
    members = own[_[np.argsort(leaf, kind="stable")]]
    begins = np.searchsorted(np.sort(leaf), np.arange(len(tree.child) + 1))
    found = [(np.zeros(0, np.int64),) * 2]
    for visitors, down, near in ((np.flatnonzero(letters.length == length), 1, _one_replaced),
                                 (np.flatnonzero(letters.length == length - 1), 0, _one_inserted)):
        if not len(visitors):
            continue
        visitor, leaf = tree.visit(letters.counts[visitors], 1, down)
        sizes = np.diff(begins)[leaf]
        most = max(_PAIRS // max(int(length) // 8, 1), 1)
        block = np.cumsum(sizes) // most
        for part in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(block)) + 1):
            size = sizes[part]
            if not size.sum():
                continue
            a = np.repeat(visitors[visitor[part]], size)
            b = members[np.repeat(begins[leaf[part]] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            right = near(letters, a, b)
            found.append((a[right], b[right]))
            if near is _one_inserted:
                found.append((b[right], a[right]))
    return tuple(map(np.concatenate, zip(*found)))


def _trees(words: DataFrame) -> dict[int, LetterTree]:
    """For each length a tree over a sample, with boxes of about ``BOX_WORDS`` of all words."""
    total = words.count()
    share = -(-total // SAMPLE) or 1
    rows = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").collect()
    by_length: dict[int, list[str]] = {}
    for row in rows:
        by_length.setdefault(len(row[0]), []).append(row[0])
    return {n: LetterTree(Letters(own).counts, BOX_WORDS / share) for n, own in by_length.items()}


def _neighbourhoods(words: DataFrame) -> DataFrame:
    """For each ``word`` with near words in a box, how many there are and the most frequent."""
    trees = words.sparkSession.sparkContext.broadcast(_trees(words))
    whole = LetterTree(np.zeros((0, 90), np.int32), 1)

    def assign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        letters = Letters(batch.column(0).to_pylist())
        for length in np.unique(letters.length):
            own = np.flatnonzero(letters.length == length)
            for longer in (0, 1):
                tree = trees.value.get(int(length) + longer, whole)
                home = np.full(len(own), -1)
                if not longer:
                    at, leaf = tree.visit(letters.counts[own], 0, 0)
                    home[at] = leaf
                at, leaf = tree.visit(letters.counts[own], 1, 1 - longer)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), length + longer), pa.int32()), pa.array(leaf, pa.int32()),
                     pa.array(home[at] == leaf), *(x.take(pa.array(own[at])) for x in batch.columns)],
                    ["length", "box", "own", "word", "n"])

    def compare(box: pa.Table) -> pa.Table:
        box = box.sort_by("word").combine_chunks()
        word, n = box["word"].to_pylist(), box["n"].to_numpy()
        own = np.flatnonzero(box["own"].to_numpy())
        a, b = near_words(word, own) if len(own) else (own, own)
        order = np.lexsort((b, -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][:len(a)])
        return pa.table({"word": box["word"].take(pa.array(a[first])),
                         "n_near": pa.array(np.diff(np.r_[first, len(a)]), pa.int64()),
                         "form": box["word"].take(pa.array(b[first])), "form_n": pa.array(n[b[first]], pa.int64())})

    boxes = map_arrow(words, assign, "length int, box int, own boolean, word string, n long")
    return (boxes.groupBy("length", "box").applyInArrow(compare, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms (``word``, ``root``) of forms lead in the end.  A form is several
    times as frequent as its variant, so chains are short and have an end."""
    while True:
        forms = kept(forms, "word_forms")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not forms.join(further, "root", "left_semi").limit(1).count():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      times: int = TIMES) -> DataFrame:
    """The words in the ``text`` of ``docs`` and their usual forms.

    Counts all words and takes those of at least ``least_letters`` letters and
    ``least_count`` occurrences ``n``.  Two of them are near if one letter inserted,
    deleted or replaced turns one into the other; ``n_near`` counts near words.  A
    word's ``form`` is the most frequent of these, the first by code points among equals,
    if it has ``times`` as many occurrences or more; ``form_n`` is that number.  ``root`` is
    where the forms of forms end, the word itself if it has none.  Null and empty texts
    have no words; repeated rows count as often as they occur; other columns are ignored.
    """
    words = kept(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)),
                 "vocabulary")
    form, form_n = F.col("best.form"), -F.col("best.less")
    near = words.join(_neighbourhoods(words), "word", "left")
    named = kept(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(form_n >= times * F.col("n"), form).alias("form"),
                             F.when(form_n >= times * F.col("n"), form_n).alias("form_n")), "word_neighbours")
    roots = _roots(named.where("form is not null").select("word", F.col("form").alias("root")))
    return (named.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
