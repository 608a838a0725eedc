"""Toxic documents, by a bidirectional gated recurrent network over word windows.

A word goes in as the sum of vectors for its spelling (its first and last
characters, in several lengths) and for the word itself, as far as these occur in
toxic training texts clearly more or less often than in others.  Two recurrent layers read
each window, one from either end; attention weighs their states and gives the
window a score.  Windows overlap by half and cover the whole text, and the
worst one decides about the document.

Labels belong to documents, not windows.  Training starts with every window under
its document's label and then keeps, of toxic documents, the windows that the
network itself finds worst.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.samples import labelled_sample
from hedonic.llm.tables import map_arrow
from hedonic.llm.text_arrays import Words, text_slices

SAMPLE = 1500       # documents of each label to learn from, at most about so many
WINDOW = 16         # words; the next window begins half as many further on
LEAST_TEXTS = 5     # sampled texts that must share a spelling or word for it to count,
LEAST_LINK = 4.0    # and by how many standard deviations they must lean to one label
_CELL_BITS = 20
_SIZE = 8           # length of word vectors and of states
_ROUNDS, _BATCHES, _BATCH, _RATE, _DECAY = 3, 120, 384, 0.02, 0.1


def word_inputs(words: Words) -> np.ndarray:
    """For each word, hashes of its first 3, 5 and 7 bytes, its last 3 and 5, and all."""
    start, end = words.start, words.end
    spans = [(start, np.minimum(start + n, end)) for n in (3, 5, 7)]
    spans += [(np.maximum(end - n, start), end) for n in (3, 5)] + [(start, end)]
    return np.stack([h ^ np.uint64(kind * 0x9E3779B97F4A7C15 % 2**64)
                     for kind, h in enumerate(words.hashes_between(spans))])


class KnownInputs:
    """Numbers from 1 for the inputs that tell toxic texts from others, 0 for the rest."""

    def __init__(self, inputs: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> None:
        cuts = np.r_[0, np.cumsum(counts)]
        once = [np.unique(inputs[:, a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        known, at, texts = np.unique(np.concatenate(once), return_inverse=True, return_counts=True)
        share = toxic.mean()
        lean = np.bincount(at, np.repeat(toxic - share, [len(x) for x in once]))
        lean = np.abs(lean) / np.sqrt(texts * share * (1 - share) + 1e-9)
        known = known[(texts >= LEAST_TEXTS) & (lean >= LEAST_LINK)]
        self.row = np.zeros(2**_CELL_BITS, np.int32)
        self.check = np.zeros(2**_CELL_BITS, np.uint32)
        cell = known >> np.uint64(64 - _CELL_BITS)
        self.row[cell] = np.arange(1, len(known) + 1)
        self.check[cell] = known.astype(np.uint32)
        self.size = len(known) + 1

    def rows(self, inputs: np.ndarray) -> np.ndarray:
        cell = inputs >> np.uint64(64 - _CELL_BITS)
        return np.where(self.check[cell] == inputs.astype(np.uint32), self.row[cell], 0)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each window and its first word within that text."""
    half = WINDOW // 2
    n = np.where(counts > 0, np.maximum(-(-(counts - half) // half), 1), 0)
    text = np.repeat(np.arange(len(counts)), n)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * half


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedNetwork:
    """Weights by name.  ``vectors``: one for each known input.  For each direction
    ``into`` and ``again`` lead from the word and from the last state to the update
    gate, the reset gate and the new state."""

    def __init__(self, known: KnownInputs, seed: int = 0) -> None:
        chance = np.random.default_rng(seed)
        s, self.known = _SIZE, known
        shapes = {"vectors": (known.size, s), "into": (2, s, 3 * s), "again": (2, s, 3 * s), "shift": (2, 3 * s),
                  "attend": (2 * s,), "out": (2 * s,), "bias": (1,)}
        self.w = {k: (chance.normal(size=v) * 0.3).astype(np.float32) for k, v in shapes.items()}
        self.w["vectors"] *= 0.1
        self.w["vectors"][0] = 0
        self.w["shift"] *= 0
        self.scale = np.array([1.0, 0.0])

    def inputs(self, cells: np.ndarray) -> np.ndarray:
        """The vector of each word."""
        total = self.w["vectors"][cells[0]]
        for own in cells[1:]:
            total += self.w["vectors"][own]
        return total

    def forward(self, x: np.ndarray, inside: np.ndarray, keep: bool = False):
        """Scores (log-odds) of windows.  ``x``: [step, window, size] word vectors;
        ``inside``: whether the step is a word at all."""
        s, steps, n = _SIZE, *x.shape[:2]
        states = np.zeros((steps, n, 2 * s), np.float32)
        trace = []
        for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            into, again, shift = self.w["into"][way], self.w["again"][way], self.w["shift"][way]
            h = np.zeros((n, s), np.float32)
            for t in order:
                a, b = x[t] @ into + shift, h @ again
                gates = _sigmoid(a[:, :2 * s] + b[:, :2 * s])
                new = np.tanh(a[:, 2 * s:] + gates[:, s:] * b[:, 2 * s:])
                update = gates[:, :s] * inside[t][:, None]
                following = h + update * (new - h)
                if keep:
                    trace.append((way, t, h, b, gates, new))
                states[t, :, way * s:(way + 1) * s] = h = following
        attention = np.where(inside, states @ self.w["attend"], -30)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        score = pooled @ self.w["out"] + self.w["bias"]
        return (score, states, attention, pooled, trace) if keep else score

    def gradients(self, cells: np.ndarray, inside: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for windows given as known inputs [kind, step, window]."""
        s, x = _SIZE, self.inputs(cells)
        score, states, attention, pooled, trace = self.forward(x, inside, keep=True)
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        d_score = (_sigmoid(score) - label) / len(label)
        g["out"], g["bias"][0] = pooled.T @ d_score, d_score.sum()
        d_pooled = d_score[:, None] * self.w["out"]
        pull = (states * d_pooled).sum(axis=2)
        d_attention = attention * (pull - (attention * pull).sum(axis=0))
        d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * self.w["attend"]
        g["attend"] = np.einsum("tn,tns->s", d_attention, states)
        d_x = np.zeros_like(x)
        d_h, last_way = np.zeros((x.shape[1], s), np.float32), 1
        for way, t, h, b, gates, new in reversed(trace):
            if way != last_way:
                d_h, last_way = np.zeros_like(d_h), way
            d = d_h + d_states[t, :, way * s:(way + 1) * s]
            update = gates[:, :s] * inside[t][:, None]
            d_new = d * update * (1 - new**2)
            d_update = d * (new - h) * inside[t][:, None]
            d_gates = np.concatenate([d_update, d_new * b[:, 2 * s:]], axis=1) * gates * (1 - gates)
            d_a = np.concatenate([d_gates, d_new], axis=1)
            d_b = np.concatenate([d_gates, d_new * gates[:, s:]], axis=1)
            g["into"][way] += x[t].T @ d_a
            g["shift"][way] += d_a.sum(axis=0)
            g["again"][way] += h.T @ d_b
            d_x[t] += d_a @ self.w["into"][way].T
            d_h = d * (1 - update) + d_b @ self.w["again"][way].T
        for own in cells:
            np.add.at(g["vectors"], own, d_x)
        g["vectors"][0] = 0
        return g

    def window_scores(self, cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of each window of some texts, and its score."""
        text, first = windows(counts)
        begin = (np.cumsum(counts) - counts)[text] + first
        left = counts[text] - first
        x = np.concatenate([self.inputs(cells), np.zeros((WINDOW, _SIZE), np.float32)])
        steps = np.arange(WINDOW)[:, None]
        out = np.zeros(len(text), np.float32)
        for a in range(0, len(text), 4096):
            part = slice(a, a + 4096)
            out[part] = self.forward(x[begin[part] + steps], steps < left[part])
        return text, out

    def text_scores(self, cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic, by its worst window; 0 without words."""
        text, score = self.window_scores(cells, counts)
        worst = np.full(len(counts), -np.inf)
        np.maximum.at(worst, text, score)
        return np.where(counts > 0, _sigmoid(self.scale[0] * np.where(counts > 0, worst, 0) + self.scale[1]), 0.0)


def _cut(worst: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and shift of the logistic curve from a document's worst window to its
    score: one half where the share of mistakes in both groups is least, at the
    middle of the best range."""
    order = np.argsort(worst, kind="stable")
    worst, toxic = worst[order], toxic[order]
    missed = np.r_[0, np.cumsum(toxic == 1)] / max((toxic == 1).sum(), 1)
    blamed = 1 - np.r_[0, np.cumsum(toxic == 0)] / max((toxic == 0).sum(), 1)
    best = int(np.argmin(missed + blamed))
    middle = (worst[max(best - 1, 0)] + worst[min(best, len(worst) - 1)]) / 2
    slope = 10 / max(np.median(worst[toxic == 1]) - np.median(worst[toxic == 0]), 1.0)
    return np.array([slope, -slope * middle])


def fit(texts: list[str], toxic: np.ndarray, seed: int = 0) -> GatedNetwork:
    """Train on whole documents with labels 0 and 1, with Adam."""
    chance = np.random.default_rng(seed)
    parts = [Words(part) for _, part in text_slices(pa.array(texts, pa.string()))]
    inputs = np.concatenate([word_inputs(words) for words in parts], axis=1)
    counts = np.concatenate([words.counts for words in parts])
    learned = np.arange(len(counts)) % 5 > 0  # the others place the cut
    known = KnownInputs(inputs[:, np.repeat(learned, counts)], counts[learned], toxic[learned])
    model, cells = GatedNetwork(known, seed), known.rows(inputs)
    text, first = windows(counts)
    begin, left = (np.cumsum(counts) - counts)[text] + first, counts[text] - first
    cells = np.concatenate([cells, np.zeros((len(cells), WINDOW), cells.dtype)], axis=1)
    steps = np.arange(WINDOW)[:, None]
    good, bad = (np.flatnonzero((toxic[text] == x) & learned[text]) for x in (0, 1))
    if not len(good) or not len(bad):
        model.scale = np.array([0.0, 4.0 if len(bad) else -4.0])
        return model
    mean = {k: np.zeros_like(v) for k, v in model.w.items()}
    square = {k: np.zeros_like(v) for k, v in model.w.items()}
    turn, hard = 0, good
    for _ in range(_ROUNDS):
        for _ in range(_BATCHES):
            turn += 1
            use = np.concatenate([chance.choice(x, _BATCH // n) for x, n in ((bad, 2), (good, 4), (hard, 4))])
            g = model.gradients(cells[:, begin[use] + steps], steps < left[use], toxic[text[use]].astype(np.float32))
            for k, v in g.items():
                mean[k] += 0.1 * (v - mean[k])
                square[k] += 0.01 * (v * v - square[k])
                model.w[k] -= _RATE * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-7)
            model.w["vectors"] *= 1 - _RATE * _DECAY
        _, score = model.window_scores(cells[:, :-WINDOW], counts)
        worst = np.full(len(counts), -np.inf)
        np.maximum.at(worst, text, score)
        bad = np.flatnonzero((toxic[text] == 1) & learned[text] & ((score == worst[text]) | (score > 1)))
        hard = good[np.argsort(-score[good], kind="stable")[:max(len(good) // 20, 1)]]
    apart = (counts > 0) & ~learned
    if len(set(toxic[apart])) < 2:
        apart = counts > 0
    model.scale = _cut(worst[apart], toxic[apart])
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, training: Column, threshold: float = 0.7) -> DataFrame:
    """How likely each document (``doc_id``, ``text``) is toxic, learned from those
    with a ``toxic`` mark in ``labels`` (``doc_id``, ``toxic``) where ``training`` is true.

    Returns ``doc_id``, ``training``, ``score`` and ``predicted``.  A null text, an empty
    one and one without words score 0.  Without any label all scores are 0; if all
    labels agree, all other texts get the same score.  Several labels of one document
    count each.  Only the text of a document bears on its score.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = labelled_sample(docs.where("training and text is not null"), "toxic", SAMPLE, marked).collect()
    known.sort()
    shared = docs.sparkSession.sparkContext.broadcast(
        fit([r["text"] for r in known], np.array([r["toxic"] for r in known])) if known else None)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        score = np.zeros(batch.num_rows)
        for first, part in text_slices(batch.column(1)):
            words = Words(part)
            if shared.value and len(words):
                score[first:first + len(part)] = shared.value.text_scores(
                    shared.value.known.rows(word_inputs(words)), words.counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
            ["doc_id", "training", "score", "predicted"])

    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs, rows, f"doc_id {kind}, training boolean, score double, predicted int")
