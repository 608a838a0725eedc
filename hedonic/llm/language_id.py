"""Languages of words in mixed text, by a linear-chain conditional random field.

Each word has features: its first and last one to three bytes, its middle, and
its hash, which stands for an entry in a lexicon.  Each has a weight for every
language, as has each step from one language to the next.  The chance that a word
is of a language comes from all labellings of the whole text (forward-backward).
A document's language is the one with the most words.

Weights are learned from documents whose language is known.  Training sequences
join stretches of several documents, so that steps between languages occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.samples import labelled_sample
from hedonic.llm.tables import map_arrow
from hedonic.llm.text_arrays import Words, text_slices

UNKNOWN = "und"
SAMPLE = 1500         # documents of each language to learn from, at most about so many
_CELLS = 2**15        # weights of each kind of feature
_STRETCH, _STRETCHES = 16, 3  # words of one document in a training sequence; documents
_BATCH, _BATCHES, _RATE = 192, 400, 0.5


def word_features(words: Words) -> np.ndarray:
    """For each word, the cell of each of its eight features."""
    data = words.data.astype(np.uint32)
    data |= ((data >= 65) & (data <= 90)).astype(np.uint32) << np.uint32(5)
    start, last, length = words.start, words.end - 1, words.end - words.start
    out = np.empty((8, len(words)), np.uint32)
    front, back = np.zeros(len(words), np.uint32), np.zeros(len(words), np.uint32)
    for i in range(3):
        inside = length > i
        front = front * np.uint32(257) + np.where(inside, data[np.minimum(start + i, last)] + 1, 0).astype(np.uint32)
        back = back * np.uint32(257) + np.where(inside, data[np.maximum(last - i, start)] + 1, 0).astype(np.uint32)
        out[2 * i], out[2 * i + 1] = front, back
    middle = start + length // 2
    out[6] = data[middle] * np.uint32(257) + data[np.minimum(middle + 1, last)]
    out *= np.uint32(2654435761)
    out >>= np.uint32(17)
    out[7] = words.hashes() >> np.uint64(49)
    return out


class LanguageField(NamedTuple):
    """Languages, feature weights [kind, cell, language] and steps [from, to]."""
    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Summed feature weights of each word for each language."""
        total = self.weights[0][features[0]]
        for kind in range(1, len(features)):
            total += self.weights[kind][features[kind]]
        return total


def marginals(evidence: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Forward-backward over many texts at once.

    ``evidence``: for all words of all texts, one text after the other;
    ``first``: the first word of each and the end.  Returns each word's
    probabilities over the labels.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    at, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    open_texts = np.searchsorted(-counts, -np.arange(longest), "left")
    chance = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    step = np.exp(steps - steps.max()).astype(chance.dtype)
    forward = np.empty_like(chance)
    state = None
    for t in range(longest):
        here = at[:open_texts[t]] + t
        state = chance[here] if state is None else (state[:len(here)] @ step) * chance[here]
        state /= state.sum(axis=1, keepdims=True)
        forward[here] = state
    back = np.ones((0, evidence.shape[1]), chance.dtype)
    for t in range(longest - 1, -1, -1):
        here = at[:open_texts[t]] + t
        if len(back) < len(here):  # texts that end here
            back = np.concatenate([back, np.ones((len(here) - len(back), back.shape[1]), back.dtype)])
        forward[here] *= back
        back = (back * chance[here]) @ step.T
        back /= back.sum(axis=1, keepdims=True)
    return forward / np.maximum(forward.sum(axis=1, keepdims=True), 1e-30)


def expected_steps(evidence: np.ndarray, found: np.ndarray, length: int, steps: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one, over texts of ``length``
    words, given their evidence and their words' probabilities ``found``."""
    chance = np.exp(evidence - evidence.max(axis=1, keepdims=True)).reshape(-1, length, evidence.shape[1])
    found, step = found.reshape(chance.shape), np.exp(steps - steps.max())
    total, state = np.zeros_like(step), chance[:, 0]
    for t in range(1, length):
        state = state / state.sum(axis=1, keepdims=True)
        ahead = np.maximum(state @ step, 1e-30)
        # A word's label came from each former one in proportion to that one's part in ``ahead``.
        total += step * (state.T @ (found[:, t] / ahead))
        state = ahead * chance[:, t]
    return total


def fit(texts: list[str], languages: list[str], seed: int = 0) -> LanguageField:
    """Learn weights by stochastic gradient steps on the likelihood of the labels."""
    names = sorted(set(languages))
    known = np.array([names.index(x) for x in languages])
    parts = [Words(part) for _, part in text_slices(pa.array(texts, pa.string()))]
    features = np.concatenate([word_features(words) for words in parts], axis=1)
    counts = np.concatenate([words.counts for words in parts])
    begins = np.r_[0, np.cumsum(counts)]
    model = LanguageField(names, np.zeros((len(features), _CELLS, len(names)), np.float32),
                          np.eye(len(names)) * 2)
    usable = np.flatnonzero(counts > 0)
    if not len(usable):
        return model
    chance = np.random.default_rng(seed)
    by_language = [usable[known[usable] == i] for i in range(len(names))]
    by_language = [x for x in by_language if len(x)]
    length = _STRETCH * _STRETCHES
    first = np.arange(_BATCH + 1) * length
    for turn in range(_BATCHES):
        kind = chance.integers(len(by_language), size=(_BATCH, _STRETCHES))
        kind[: _BATCH // 2] = kind[: _BATCH // 2, :1]
        text = np.array([by_language[k][chance.integers(len(by_language[k]))] for k in kind.reshape(-1)])
        begin = begins[text] + chance.integers(np.maximum(counts[text] - _STRETCH, 0) + 1)
        at = np.minimum(begin[:, None] + np.arange(_STRETCH), begins[text + 1][:, None] - 1).reshape(-1)
        label = np.repeat(known[text], _STRETCH)
        own = features[:, at]
        evidence = model.evidence(own)
        found = marginals(evidence, first, model.steps)
        wrong = -found
        wrong[np.arange(len(label)), label] += 1
        rate = _RATE * (1 - turn / _BATCHES) / 8
        for i in range(len(features)):
            np.add.at(model.weights[i], own[i], wrong * rate)
        inner = np.flatnonzero(np.arange(len(label)) % length)
        seen = np.zeros_like(model.steps)
        np.add.at(seen, (label[inner - 1], label[inner]), 1)
        expected = expected_steps(evidence, found, length, model.steps)
        model.steps[:] += 0.5 * (seen - expected) / len(inner)
    return model


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def document_languages(docs: DataFrame, training: Column) -> DataFrame:
    """The language of each document (``doc_id``, ``text``), learned from those with a
    ``lang`` where ``training`` is true.

    Returns ``doc_id``, ``training``, ``lang_pred``, ``score`` (the share of words in
    that language, by expectation) and ``shares``, the same for every language with
    at least a hundredth.  A null text and one without any letter are ``und`` with
    score 0, as is everything when no language is known.  Only the text of a document
    bears on its result.
    """
    docs = docs.withColumn("training", F.coalesce(training, F.lit(True)))
    known = labelled_sample(docs.where("training and lang is not null and text is not null")
                            .select("text", "lang"), "lang", SAMPLE).collect()
    known.sort()
    shared = docs.sparkSession.sparkContext.broadcast(
        fit([r["text"] for r in known], [r["lang"] for r in known]) if known else None)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model, texts = shared.value, batch.column(1)
        best, score, shares = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
        if model:
            evidence, counts = [], []
            for _, part in text_slices(texts):
                words = Words(part)
                evidence.append(model.evidence(word_features(words)))
                counts.append(words.counts)
            evidence = np.concatenate(evidence)
            first = np.r_[0, np.cumsum(np.concatenate(counts))]
            sums = np.zeros((len(evidence) + 1, evidence.shape[1]))
            np.cumsum(marginals(evidence, first, model.steps), axis=0, out=sums[1:])
            share = np.diff(sums[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
            for i, text in enumerate(texts):
                if _has_letter(text.as_py()):
                    top = int(np.argmax(share[i]))
                    best[i], score[i] = model.languages[top], min(share[i, top], 1.0)
                    shares[i] = [(n, float(s)) for n, s in zip(model.languages, share[i]) if s >= 0.01]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(best), pa.array(score),
             pa.array(shares, pa.map_(pa.string(), pa.float64()))],
            ["doc_id", "training", "lang_pred", "score", "shares"])

    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs.select("doc_id", "text", "training"), rows,
                     f"doc_id {kind}, training boolean, lang_pred string, score double, shares map<string,double>")
