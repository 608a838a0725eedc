"""Ranked search for words, over an index of documents grouped by length.

A document's score for a query sums, over the query's words, a weight that falls
with the number of documents holding the word, times an impact that rises with the
word's occurrences ``tf`` and falls with the document's normaliser ``m``, its length
in percent of the mean, damped.  Documents of equal ``m`` form a stratum.  A word's
impact there depends on ``tf`` alone, so postings are kept by ``tf`` and each impact
is computed once.

The best postings of a stratum bound every score in it.  Strata are visited from the
highest bound down, and those that can't reach the best documents found so far are
left out.  All arithmetic on scores is in whole numbers, so ties are exact.

Terms are runs of ASCII letters and digits and of any character beyond ASCII, with
A-Z folded.  They are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.llm.tables import kept, map_arrow, map_task
from hedonic.llm.text_arrays import Words, text_slices

BEST = 10
BLOCK_TERMS = 500_000      # words of the queries that are searched for at a time
LENGTH_SHARE = 75          # percent of the normaliser that depends on length
_SLICE = 2_000_000
_MORE = 8                  # each visit takes in so many times the strata of the one before


class Index(NamedTuple):
    """``strata``: rows of documents with equal ``m``; with the totals they were made by."""
    strata: DataFrame
    documents: int


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted ``keys`` begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _sorted_by(key: np.ndarray) -> np.ndarray:
    """A stable order; keys of 16 bits sort much faster than wider ones."""
    return np.argsort(key.astype(np.uint16) if len(key) and key.max() < 2**16 else key, kind="stable")


def _totals(docs: DataFrame) -> tuple[int, int]:
    """How many documents have a term, and how many terms all have together."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = [Words(part, plain=True).counts for _, part in text_slices(batch.column(0), _SLICE)]
        n = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([int((n > 0).sum())]), pa.array([int(n.sum())])],
                                         ["documents", "terms"])
    found = map_arrow(docs.select("text"), rows, "documents long, terms long").agg(
        F.sum("documents"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def build_index(docs: DataFrame) -> Index:
    """Index every row of ``docs`` (``doc_id``, ``text``) that has a term.

    A row of the index holds the documents of one stratum from one stretch of the
    input: ``m``, ``doc_ids``, and its postings as parallel little-endian arrays
    ``term`` (64 bits), ``tf`` and ``doc`` (32 bits, a place in ``doc_ids``), the
    highest ``tf`` first.  Nothing is shuffled, and a common word is spread over as
    many rows as the documents that hold it.
    """
    documents, terms = _totals(docs)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, part in text_slices(batch.column(1), _SLICE):
            words = Words(part, plain=True)
            if not len(words):
                continue
            length, which = np.unique(words.counts, return_inverse=True)
            m = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // terms for n in length.tolist()])[which]
            m[words.counts == 0] = -1
            # Documents by stratum, then the postings of each document.
            docs_by_m = np.argsort(m, kind="stable")[int((m < 0).sum()):]
            place = np.empty(len(m), np.int64)
            place[docs_by_m] = np.arange(len(docs_by_m))
            term, doc = words.hashes(), place[words.text_of()]
            order = np.argsort(term)
            order = order[_sorted_by(doc[order])]
            term, doc = term[order], doc[order]
            begins = _runs(doc, term)
            tf = np.diff(np.r_[begins, len(term)])
            term, doc = term[begins], doc[begins]
            order = _sorted_by(tf.max() - tf)
            stratum_start = _runs(m[docs_by_m])
            stratum = np.searchsorted(stratum_start, doc, "right") - 1
            order = order[_sorted_by(stratum[order])]
            term, doc, tf, stratum = term[order], doc[order], tf[order], stratum[order]
            doc = (doc - stratum_start[stratum]).astype(np.uint32)
            cuts = np.searchsorted(stratum, np.arange(len(stratum_start) + 1))
            spans = list(zip(cuts[:-1], cuts[1:]))
            tf = tf.astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(m[docs_by_m][stratum_start], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.r_[stratum_start, len(docs_by_m)], pa.int32()),
                                         batch.column(0).take(pa.array(first + docs_by_m))),
                *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (term, tf, doc)),
            ], ["m", "doc_ids", "term", "tf", "doc"])

    kind = dict(docs.dtypes)["doc_id"]
    strata = map_arrow(docs.select("doc_id", "text"), rows,
                       f"m long, doc_ids array<{kind}>, term binary, tf binary, doc binary")
    return Index(kept(strata, "length_strata"), documents)


class _Terms:
    """The distinct terms of some queries, sorted, and a quick test for them."""

    def __init__(self, terms: np.ndarray) -> None:
        self.known = np.unique(terms)
        self.seen = np.zeros(2**20, bool)
        self.seen[self.known >> np.uint64(44)] = True

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are known, and their numbers."""
        at = np.flatnonzero(self.seen[terms >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.known, terms[at]), len(self.known) - 1)
        right = self.known[number] == terms[at]
        return at[right], number[right]


def _column(batch: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)


class _Stretch:
    """Postings of some strata for the terms of the queries, by term and stratum."""

    def __init__(self, batch: pa.RecordBatch, terms: _Terms) -> None:
        m, stratum = np.unique(batch.column("m").to_numpy(), return_inverse=True)
        sizes = np.diff(batch.column("doc_ids").offsets.to_numpy())
        postings = np.cumsum([len(x) // 4 for x in batch.column("tf").to_pylist()])
        at, number = terms.find(_column(batch, "term", np.uint64))
        row = np.searchsorted(postings, at, "right")
        tf = _column(batch, "tf", np.uint32)[at].astype(np.int64)
        doc = _column(batch, "doc", np.uint32)[at] + (np.cumsum(sizes) - sizes)[row]
        # One impact for each run of equal tf.
        begins = _runs(row, tf)
        impact = 1_000_000_000 * tf[begins] // (1000 * tf[begins] + 8 * m[stratum[row[begins]]])
        impact = np.repeat(impact, np.diff(np.r_[begins, len(tf)]))
        order = _sorted_by(stratum[row])
        order = order[_sorted_by(number[order])]
        self.doc, self.impact, number = doc[order], impact[order], number[order]
        self.documents, self.strata = int(sizes.sum()), len(m)
        # The postings of a term in a stratum are a run with one highest impact.
        of = stratum[row[order]]
        self.start = _runs(number, of)
        self.size = np.diff(np.r_[self.start, len(of)])
        self.stratum = of[self.start]
        self.highest = np.maximum.reduceat(self.impact, self.start) if len(of) else self.impact
        self.first = np.searchsorted(number[self.start], np.arange(len(terms.known) + 1))

    def best(self, terms: np.ndarray, weight: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``most`` best with a score of ``least`` or
        more, and their scores: all with the last score that counts, if several have it."""
        low, times = self.first[terms], np.diff(self.first)[terms]
        run = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        weight, stratum = np.repeat(weight, times), self.stratum[run]
        bound = np.zeros(self.strata, np.int64)
        np.add.at(bound, stratum, weight * self.highest[run])
        order = np.argsort(-bound, kind="stable")
        visit_of = np.empty_like(order)
        visit_of[order] = np.arange(len(order))
        visit_of = visit_of[stratum]
        score = np.zeros(self.documents, np.int64)
        seen, visit = 0, max(self.strata // _MORE**2, 1)
        while seen < self.strata and bound[order[seen]] >= least:
            reach = min(seen + visit, int(np.searchsorted(-bound[order], -least, "right")))
            now = np.flatnonzero((visit_of >= seen) & (visit_of < reach))
            start, size = self.start[run[now]], self.size[run[now]]
            posting = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            np.add.at(score, self.doc[posting], np.repeat(weight[now], size) * self.impact[posting])
            if len(score) > most:
                least = max(least, int(np.partition(score, -most)[-most]))
            seen, visit = reach, visit * _MORE
        found = np.flatnonzero(score >= least)
        return found, score[found]


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Names and terms of the queries, ``BLOCK_TERMS`` terms or one query at a time."""
    names, terms, size = [], [], 0
    for name, text in queries.toLocalIterator():
        own = Words(pa.array([text or ""]), plain=True).hashes()
        if names and size + len(own) > BLOCK_TERMS:
            yield names, terms
            names, terms, size = [], [], 0
        names.append(name)
        terms.append(own)
        size += len(own)
    if names:
        yield names, terms


def search(index: Index, queries: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` best documents of the index for each query (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0.
    Equal scores rank by ascending ``doc_id``, null last.  A query without a term that
    any document holds has no rows; repeated queries count once, and an id with
    several texts has results for each.  Queries are searched for in blocks of bounded
    size, each in two passes over the index: one counts documents by term.
    """
    spark = index.strata.sparkSession
    item_kind = dict(queries.dtypes)["item_id"]
    doc_kind = dict(index.strata.dtypes)["doc_ids"][len("array<"):-1]
    schema = f"item int, item_id {item_kind}, doc_id {doc_kind}, score long"
    found = spark.createDataFrame([], f"block int, {schema}")
    for number, (names, words) in enumerate(_blocks(queries.select("item_id", "text").distinct())):
        terms = spark.sparkContext.broadcast(_Terms(np.concatenate(words)))

        def count(batch: pa.RecordBatch, terms=terms) -> Iterator[pa.RecordBatch]:
            n = np.bincount(terms.value.find(_column(batch, "term", np.uint64))[1])
            term = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(n[term], pa.int64())], ["term", "n"])

        known = terms.value.known
        holding = np.zeros(len(known), np.int64)
        for term, n in (map_arrow(index.strata.select("term"), count, "term long, n long")
                        .groupBy("term").agg(F.sum("n")).collect()):  # at most one row for each term of the block
            holding[term] = n
        weight = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * holding + 1))).astype(np.int64)
        wanted = []
        for own in words:
            term, times = np.unique(np.searchsorted(known, own), return_counts=True)
            wanted.append((term, weight[term] * times))
        block = spark.sparkContext.broadcast((pa.array(names), wanted))

        def look(batches: Iterator[pa.RecordBatch], terms=terms, block=block) -> Iterator[pa.RecordBatch]:
            names, wanted = block.value
            top = [np.zeros(0, np.int64)] * len(wanted)  # best scores that this task has met
            for batch in batches:
                stretch = _Stretch(batch, terms.value)
                ids = batch.column("doc_ids").flatten()
                hits = []
                for i, (term, weights) in enumerate(wanted):
                    least = max(int(top[i][0]) if len(top[i]) == most else 1, 1)
                    doc, score = stretch.best(term, weights, least, most)
                    if len(doc):
                        top[i] = np.sort(np.r_[top[i], score])[-most:]
                        hits.append((np.full(len(doc), i), doc, score))
                if hits:
                    item, doc, score = map(np.concatenate, zip(*hits))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item, pa.int32()), names.take(pa.array(item)), ids.take(pa.array(doc)),
                         pa.array(score)], ["item", "item_id", "doc_id", "score"])

        found = found.unionByName(map_task(index.strata, look, schema).withColumn("block", F.lit(number)))
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """``search`` for ``queries`` over an index of ``docs`` made for it.  A null or empty
    text is in no result; repeated rows are documents of their own; other columns of
    either table are ignored."""
    return search(build_index(docs), queries, most)
