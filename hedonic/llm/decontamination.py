"""Passages of a benchmark in documents.

Each benchmark item is compared with windows of its own length in words.  The
SimHash of a window sums its word shingles; windows whose fingerprint differs
from the item's in at most ``RADIUS`` bits are looked up through four tables,
one for each quarter of the fingerprint: two fingerprints within the radius
have a quarter that differs in at most RADIUS // 4 bits, so none is missed.
The weighted Jaccard similarity of the shingles then decides.

Windows without a single shingle of any item have similarity 0 and get no
fingerprint.  Words are runs of letters and digits, A-Z folded, so changed
punctuation hides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.tables import map_arrow
from hedonic.llm.text_arrays import Words, shingle_hashes, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19          # at similarity 0.8 fingerprints differ in 10 of 64 bits, give or take 3
ITEMS_AT_A_TIME = 2000
_QUARTER = 16
_WINDOWS = 4096      # fingerprinted at a time


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    ones = bits.sum(axis=1, dtype=np.int32)
    return np.packbits(2 * ones > shingles.shape[1], axis=1).view(np.uint64)[:, 0]


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two lists of shingles, each weighted by how often it occurs."""
    x, n = np.unique(a, return_counts=True)
    y, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(a) + len(b) - shared)


class BenchmarkIndex:
    """Fingerprints of some benchmark items, found by any quarter of their bits."""

    def __init__(self, texts: list[str], k: int = SHINGLE_WORDS) -> None:
        words = Words(pa.array(texts, pa.string()), plain=True)
        shingles, at = shingle_hashes(words.hashes(), words.first, k)
        self.k = k
        self.length = words.counts
        self.shingles = [shingles[a:b] for a, b in zip(at[:-1], at[1:])]
        usable = [i for i, n in enumerate(self.length) if n >= k]
        self.known, self.owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.prints = np.zeros(len(texts), np.uint64)
        if usable:
            own = [np.unique(self.shingles[i]) for i in usable]
            known, owner = np.concatenate(own), np.repeat(usable, [len(x) for x in own])
            order = np.argsort(known, kind="stable")
            self.known, self.owner = known[order], owner[order]
            self.prints[usable] = [fingerprints(self.shingles[i][None])[0] for i in usable]
        self.seen = np.zeros(2**20, bool)
        self.seen[self.known >> np.uint64(44)] = True
        near = np.array([sum(1 << b for b in flips) for r in range(RADIUS // 4 + 1)
                         for flips in combinations(range(_QUARTER), r)], np.uint16)
        self.tables = []
        for q in range(4):
            value = (self.prints[usable] >> np.uint64(q * _QUARTER)).astype(np.uint16)
            cell = (value[:, None] ^ near[None, :]).reshape(-1)
            order = np.argsort(cell, kind="stable")
            self.tables.append((np.searchsorted(cell[order], np.arange(2**_QUARTER + 1)),
                                np.repeat(np.array(usable, np.int32), len(near))[order]))

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """All (row of ``prints``, item) whose fingerprints differ in RADIUS bits at most."""
        for row, value in enumerate(prints):
            items = np.unique(np.concatenate([
                item[start[v]:start[v + 1]] for q, (start, item) in enumerate(self.tables)
                for v in [int(value) >> q * _QUARTER & 0xFFFF]]))
            for item in items[np.bitwise_count(self.prints[items] ^ value) <= RADIUS]:
                yield row, int(item)

    def windows(self, shingles: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First shingle and item length of every window that shares a shingle
        with an item of that length."""
        hits = np.flatnonzero(self.seen[shingles >> np.uint64(44)])
        low, high = (np.searchsorted(self.known, shingles[hits], side) for side in ("left", "right"))
        if not (high > low).any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        times = high - low
        hit = np.repeat(hits, times)
        owner = self.owner[np.repeat(low, times) + np.arange(len(hit))
                           - np.repeat(np.cumsum(times) - times, times)]
        length = self.length[owner]
        pairs = np.unique(np.stack([hit, length], 1), axis=0)
        span = pairs[:, 1] - self.k + 1
        start = np.repeat(pairs[:, 0], span) - (np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span))
        length = np.repeat(pairs[:, 1], span)
        text = np.searchsorted(at, np.repeat(pairs[:, 0], span), "right") - 1
        fits = (start >= at[text]) & (start + length - self.k + 1 <= at[text + 1])
        found = np.unique(np.stack([start[fits], length[fits]], 1), axis=0)
        return found[:, 0], found[:, 1]

    def matches(self, shingles: np.ndarray, at: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """For each (text, item) that is similar enough, the best similarity and
        the word at which that window begins."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        starts, lengths = self.windows(shingles, at)
        for length in np.unique(lengths):
            own = starts[lengths == length]
            for first in range(0, len(own), _WINDOWS):
                part = own[first:first + _WINDOWS]
                inside = shingles[part[:, None] + np.arange(length - self.k + 1)]
                for row, item in self.within_radius(fingerprints(inside)):
                    if self.length[item] != length:
                        continue
                    similarity = weighted_jaccard(inside[row], self.shingles[item])
                    if similarity >= least:
                        text = int(np.searchsorted(at, part[row], "right")) - 1
                        key, value = (text, item), (similarity, -int(part[row] - at[text]))
                        found[key] = max(found.get(key, value), value)
        return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Where documents (``doc_id``, ``text``) hold items of ``benchmark``
    (``item_id``, ``text``): rows ``doc_id``, ``item_id``, ``similarity`` and
    ``first_word``, the position at which the most similar window begins.

    All documents are searched for ``ITEMS_AT_A_TIME`` items in turn, so the index
    that tasks hold doesn't grow with the benchmark.  Items of fewer than five
    words can't be told from chance and match nothing, nor do null or empty
    texts.  Repeated rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    item_kind, doc_kind = dict(benchmark.dtypes)["item_id"], dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {doc_kind}, item_id {item_kind}, similarity double, first_word long"
    items = benchmark.where("text is not null").select("item_id", "text").toLocalIterator()
    found = None
    while block := list(islice(items, ITEMS_AT_A_TIME)):
        shared = spark.sparkContext.broadcast(
            (pa.array([r[0] for r in block]), BenchmarkIndex([r[1] for r in block])))

        def rows(batch: pa.RecordBatch, shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for first, part in text_slices(batch.column(1)):
                words = Words(part, plain=True)
                shingles, at = shingle_hashes(words.hashes(), words.first, index.k)
                hits = index.matches(shingles, at, similarity)
                if hits:
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array([first + text for text, _ in hits])),
                        names.take(pa.array([item for _, item in hits])),
                        pa.array([s for s, _ in hits.values()]),
                        pa.array([-w for _, w in hits.values()], pa.int64()),
                    ], ["doc_id", "item_id", "similarity", "first_word"])

        part = map_arrow(docs.select("doc_id", "text"), rows, schema)
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], schema) if found is None else found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                               similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, whatever their ids are."""
    text = F.md5(F.col("text").cast("binary"))
    found = benchmark_passages(docs.select(text.alias("doc_id"), "text"), benchmark, similarity)
    found = found.select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(found, text == found["leaking"], "left_anti")
