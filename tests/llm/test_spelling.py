"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from hedonic.llm import spelling
from hedonic.llm.spelling import LetterTree, spelling_variants


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
            | {a + x + b[1:] for a, b in cuts if b for x in letters}) - {word}


def _expected(counts, times=5):
    letters = {x for w in counts for x in w}
    forms, rows = {}, []
    for word, n in counts.items():
        near = [(-counts[x], x) for x in _edits(word, letters) & counts.keys()]
        if near and -min(near)[0] >= times * n:
            forms[word] = min(near)[1]
        rows.append([word, forms.get(word), None, n, len(near), counts.get(forms.get(word))])
    for row in rows:
        row[2] = row[0]
        while row[2] in forms:
            row[2] = forms[row[2]]
    return sorted(map(tuple, rows))


def _vocabulary():
    """Invented words that differ by a letter or two, and some far apart."""
    random.seed(4)
    words = {"".join(random.choices("abcñÞ", k=random.randint(6, 9))) for _ in range(1200)}
    words |= {w[:i] + w[i + 1:] for w in list(words)[:300] for i in (0, 3) if len(w) > 6}
    counts = {w: int(5 * 6 ** random.randint(0, 3)) for w in words}
    return counts | {"a" * 400: 30, "a" * 399 + "b": 6, "a" * 401: 5}


def test_equals_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BOX_WORDS", 50)
    monkeypatch.setattr(spelling, "SAMPLE", 500)
    counts = _vocabulary()
    rows = [(" ".join([w] * n),) for w, n in counts.items()]
    rows += [("Short rareword rareword",), (None,), ("",), ("123 ; -",)]
    docs = spark.createDataFrame(rows, "text string").repartition(4)
    found = [tuple(r) for r in spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert sorted(found) == _expected(counts)
    assert max(x[4] for x in found) >= 5 and any(x[1] != x[2] for x in found if x[1])


def test_tree_reaches_every_point_one_step_away():
    points = np.random.default_rng(1).integers(0, 4, (400, 5)).astype(np.int32)
    tree = LetterTree(points, 3)
    home = dict(zip(*tree.visit(points, 0, 0)))
    assert len(home) == 400 and len(set(home.values())) > 50
    reached = set(zip(*tree.visit(points, 1, 1)))
    for a, b in combinations(range(400), 2):
        step = points[b] - points[a]
        if abs(step).sum() == 2 and step.sum() == 0 and step.max() == 1:
            assert (a, home[b]) in reached and (b, home[a]) in reached


def test_no_words(spark):
    docs = spark.createDataFrame([(None, "x"), ("word " * 9, "y")], "text string, word string")
    assert spelling_variants(docs).collect() == [] and spelling_variants(docs.where("false")).collect() == []
    assert [tuple(r) for r in spelling_variants(docs, least_letters=4).collect()] == [("word", None, "word", 9, 0, None)]
