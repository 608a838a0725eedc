"""Jaccard join of documents on their word n-grams.

Two documents link when the n-grams they share are at least ``threshold`` of
all that either has.  The result names the groups that links connect.

The overlaps of a group of documents are the product of its document by n-gram
incidence matrix with the transpose.  It is computed block by block, and only
for documents that can link at all:

1. One pass counts in how many documents each n-gram occurs.  A table
   keeps the magnitude of the count per hash cell.  It has more cells for larger inputs, as
   n-grams that only one document has stand out only where few others share their cell.
2. Documents that link must share one of the few rarest n-grams of each, as
   many as the size-derived bound leaves room for.  N-grams that no other
   document has are left out of these.
3. Documents that share such n-grams form families.  A family's matrix product
   runs over blocks of documents, first each block with one chosen block; only
   documents that this leaves apart are compared with the others.

The count table steers how much is compared, never what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.components import connected_components
from hedonic.llm.tables import kept, map_arrow
from hedonic.llm.text_arrays import Words, shingle_hashes, text_slices

NGRAM_WORDS = 5
THRESHOLD = Fraction(4, 5)
RANGE_BITS = 12        # hash ranges that are counted separately
CELL_BITS = 12, 16     # log2 of the cells in each range of the count table, at least and at most
CELL_TEXT = 32         # bytes of text for each cell, between these bounds
BLOCK_DOCUMENTS = 256  # documents in a block of the matrix product
_COLUMNS = 8192        # n-grams multiplied at a time
_COUNTED_BYTES = 3     # of an n-gram's hash, after its range, that tell it from others when counting


def ngram_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, part in text_slices(texts):
        words = Words(part)
        found, at = shingle_hashes(words.hashes(), words.first, k)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(found[a:b])


def _range_counts(docs: DataFrame, k: int) -> DataFrame:
    """Per hash range, the n-grams of some documents and how many have each."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batch.column(0), 3_000_000):
            sets = list(ngram_sets(part, k))
            grams, counts = np.unique(np.concatenate(sets), return_counts=True)
            short = (grams >> np.uint64(64 - RANGE_BITS - 8 * _COUNTED_BYTES)).astype("<u4")
            short = short.view(np.uint8).reshape(-1, 4)[:, :_COUNTED_BYTES]
            cuts = np.searchsorted(grams >> np.uint64(64 - RANGE_BITS), np.arange(2**RANGE_BITS + 1))
            counts = counts.astype(np.uint32)
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(used.astype(np.int32)),
                pa.array([short[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary()),
                pa.array([counts[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary()),
            ], ["part", "grams", "counts"])
    return map_arrow(docs.select("text"), rows, "part int, grams binary, counts binary")


def _cell_bits(text_bytes: int) -> int:
    """log2 of the cells in each range of the count table for so much text."""
    wanted = round(math.log2(max(text_bytes / CELL_TEXT, 1))) - RANGE_BITS
    return min(max(wanted, CELL_BITS[0]), CELL_BITS[1])


def count_table(docs: DataFrame, k: int = NGRAM_WORDS) -> np.ndarray:
    """For each hash cell, the magnitude of the largest document count of an
    n-gram in it: 0 for one document, else 1 + log2 of the count, in halves.
    It has a byte for each cell, and cells grow with the text up to a quarter of a GB."""
    bits = _cell_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def finish(part: int, grams: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        short = np.frombuffer(b"".join(grams), np.uint8).reshape(-1, _COUNTED_BYTES)
        gram = np.pad(short, ((0, 0), (0, 4 - _COUNTED_BYTES))).view("<u4")[:, 0]
        order = np.argsort(gram, kind="stable")
        gram = gram[order]
        count = np.frombuffer(b"".join(counts), np.uint32)[order]
        first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        total = np.add.reduceat(count.astype(np.int64), first)
        level = np.where(total > 1, 1 + 2 * np.log2(total), 0).astype(np.uint8)
        cells = np.zeros(2**bits, np.uint8)
        np.maximum.at(cells, gram[first] >> np.uint32(8 * _COUNTED_BYTES - bits), level)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()),
                                           pa.array([cells.tobytes()], pa.binary())], ["part", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, grams, counts = None, [], []
        for batch in batches:
            for part, g, c in zip(*(x.to_pylist() for x in batch.columns)):
                if part != now and grams:
                    yield finish(now, grams, counts)
                    grams, counts = [], []
                now = part
                grams.append(g)
                counts.append(c)
        if grams:
            yield finish(now, grams, counts)

    ranges = _range_counts(docs, k).repartition("part").sortWithinPartitions("part")
    table = np.zeros((2**RANGE_BITS, 2**bits), np.uint8)
    for part, cells in ranges.mapInArrow(run, "part int, cells binary").toLocalIterator():
        table[part] = np.frombuffer(cells, np.uint8)
    return table.reshape(-1)


def _signatures(docs: DataFrame, k: int, threshold: Fraction) -> DataFrame:
    """Per document its number of n-grams, a name for their set (``node``), the
    rare n-grams under which partners can meet it, and the set if there are any."""
    counts = count_table(docs, k)
    table = docs.sparkSession.sparkContext.broadcast(counts)
    shift = np.uint64(65 - len(counts).bit_length())

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        level_of, sizes, nodes, rare, sets = table.value, [], [], [], []
        for grams in ngram_sets(batch.column(1), k):
            n = len(grams)
            sizes.append(n)
            if not n:
                nodes.append(None), rare.append([]), sets.append(None)
                continue
            nodes.append(grams.sum(dtype=np.uint64).tobytes()
                         + (grams * (grams >> np.uint64(31) | np.uint64(1))).sum(dtype=np.uint64).tobytes())
            level = level_of[grams >> shift]
            room = n + (-n * threshold.numerator // threshold.denominator) + 1
            first = np.argsort(level, kind="stable")[:room]
            first = first[level[first] > 0]
            rare.append(grams[first].view(np.int64))
            sets.append(grams.tobytes() if len(first) else None)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
            pa.array(rare, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            ["doc_id", "n_shingles", "node", "rare", "grams"])
    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs.select("doc_id", "text"), rows,
                     f"doc_id {kind}, n_shingles long, node binary, rare array<long>, grams binary")


def _block_links(threshold: Fraction):
    """The links within a block, or between two, that connect what they can."""
    def links(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        size = np.array([len(x) for x in sets])
        doc = np.repeat(np.arange(len(sets)), size)
        column = np.unique(np.concatenate(sets), return_inverse=True)[1]
        shared = np.bincount(column)[column] > 1
        order = np.argsort(column[shared], kind="stable")
        doc, column = doc[shared][order], column[shared][order]
        column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
        overlap = np.zeros((len(sets), len(sets)), np.float64)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
            a, b = np.searchsorted(column, [start, start + _COLUMNS])
            incidence = np.zeros((len(sets), _COLUMNS), np.float32)
            incidence[doc[a:b], column[a:b] - start] = 1
            overlap += incidence @ incidence.T
        union = size[:, None] + size[None, :] - overlap
        linked = overlap * threshold.denominator >= union * threshold.numerator
        root = np.arange(len(sets))
        pairs = []
        for i in range(len(sets)):  # one link for each part that document i joins
            for j in np.flatnonzero(linked[i, :i]):
                if root[j] != root[i]:
                    root[root == root[j]] = root[i]
                    pairs.append((i, j))
        node = table["node"].to_pylist()
        return pa.table({"a": pa.array([node[i] for i, _ in pairs], pa.binary()),
                         "b": pa.array([node[j] for _, j in pairs], pa.binary())})
    return links


def _families(sets: DataFrame, rare: DataFrame) -> DataFrame:
    """The sets that can have partners, by family and block."""
    met = rare.groupBy("gram").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = rare.join(met, "gram").select(F.col("node").alias("a"), "b").distinct()
    family = kept(connected_components(edges), "families")
    blocks = family.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    return (sets.join(family, "node").join(blocks, "root")
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")))


def _set_links(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Links (``a``, ``b``) that connect every group of different n-gram sets."""
    candidates = signatures.where(F.size("rare") > 0)
    rare = candidates.select("node", F.explode("rare").alias("gram")).distinct()
    sets = candidates.groupBy("node").agg(F.first("grams").alias("grams"))
    members = kept(_families(sets, kept(rare, "rare_ngrams")), "families")
    product = _block_links(threshold)
    columns = ["root", "x", "y", "node", "grams"]

    # Every block with itself and with block 0 of its family.
    chosen = members.where("block = 0").select(
        "*", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("y"))
    first = (members.where("block > 0").withColumn("y", F.col("block")).unionByName(chosen)
             .withColumn("x", F.lit(0)).select(columns)
             .groupBy("root", "x", "y").applyInArrow(product, "a binary, b binary"))
    first = kept(first, "ngram_links")

    # What these links leave outside a family's largest part meets all its blocks.
    large = members.where("blocks > 1")
    part = connected_components(first).select("node", F.col("root").alias("part"))
    large = kept(large.join(part, "node", "left").withColumn("part", F.coalesce("part", "node")),
                 "families")
    main = (large.groupBy("root", "part").count().groupBy("root")
            .agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    large = large.join(main, "root").withColumn("apart", F.col("part") != F.col("main"))
    blocks = large.groupBy("root", "apart", "block").agg(F.count("*").alias("n"))
    apart = blocks.where("apart").select("root", F.col("block").alias("x"))
    pairs = apart.join(blocks.select("root", F.col("apart").alias("other"), F.col("block").alias("y")),
                       "root").where("not other or x <= y")
    left = pairs.join(large.where("apart").drop("apart").withColumnRenamed("block", "x"), ["root", "x"])
    right = pairs.where("not other or x <> y").join(
        large.withColumnsRenamed({"apart": "other", "block": "y"}), ["root", "other", "y"])
    second = (left.select("other", *columns).unionByName(right.select("other", *columns))
              .groupBy("root", "x", "y", "other").applyInArrow(product, "a binary, b binary"))
    return first.unionByName(second)


def _named(signatures: DataFrame, threshold: Fraction, name: Column) -> DataFrame:
    """For each n-gram set (``node``) the least ``name`` that links reach from it."""
    root = connected_components(_set_links(signatures, threshold))
    classes = (signatures.where("node is not null").groupBy("node").agg(F.min(name).alias("least"))
               .join(root, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = classes.groupBy("root").agg(F.min("least").alias("name"))
    return classes.join(least, "root").select("node", "name")


def jaccard_groups(docs: DataFrame, k: int = NGRAM_WORDS, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Groups of documents connected by links, from columns ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``k`` words, A-Z folded;
    a shorter text counts as one run) and ``component_id``, the least doc_id that
    links reach.  A null or blank text has no n-grams and stays alone.  Repeated
    rows come out as often as they went in, in the same component.  Other columns
    are ignored.
    """
    signatures = kept(_signatures(docs, k, threshold), "ngram_signatures")
    named = _named(signatures, threshold, F.col("doc_id"))
    return (signatures.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, k: int = NGRAM_WORDS, threshold: Fraction = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one document stays, that
    with the least doc_id (null last), then by a digest of the text.  Rows that share
    an id or have none are documents of their own.  Null and blank texts all stay."""
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                    F.md5(F.col("text").cast("binary")).alias("text"))
    signatures = kept(_signatures(docs.select(name.alias("doc_id"), "text"), k, threshold), "ngram_signatures")
    stay = _named(signatures, threshold, F.col("doc_id")).select("name").distinct()
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # The names that stay are gathered together with the rows, so the texts are shuffled once.
    row = docs.where(worded).select(name.alias("name"), F.struct("*").alias("row"), F.lit(False).alias("stays"))
    one = (row.unionByName(stay.withColumn("stays", F.lit(True)), allowMissingColumns=True)
           .groupBy("name").agg(F.first("row", ignorenulls=True).alias("row"), F.max("stays").alias("stays"))
           .where("stays and row is not null"))
    return one.select("row.*").unionByName(docs.where(~worded))
