"""Class-based language model after Brown: how likely are a corpus's texts?

Words belong to classes.  The chance of a text is the product, over its words and
one end mark, of the class's chance after the class before it and of the word's
chance within its class.

* Spark counts all words and all pairs of neighbours of the training texts.
* Exchange clustering first forms the classes from the ``FREQUENT`` most frequent
  words; the others take part as one unit for each of ``ENDINGS`` hashed endings.
  It moves units between classes as long as that makes the training texts likelier.
* Every other word then joins the class whose frequent words have neighbours like its
  own, and the classes that follow each other are counted anew.
* Within a class, known words share what Good and Turing's rule leaves after setting
  aside the chance of a word never seen before.  Such a word stands for its ending's
  class only towards the word after it.

Counts and classes of up to ``TABLE_WORDS`` words are held by every task; rarer words
are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.tables import kept, map_arrow
from hedonic.llm.text_arrays import Words, byte_offsets, text_slices

CLASSES = 64
FREQUENT = 1000
ENDINGS = 200
TABLE_WORDS = 2**19
SWEEPS = 8
_END = np.int64(1)     # stands for the end of a text among word hashes
_NEW = 128             # added to the class byte of a word that is not known
_PART = 4_000_000      # bytes of text counted at a time


def _words(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each word of some texts, an end mark after each text,
    and the position at which each text begins."""
    words = Words(part)
    last = words.data[words.end - 1].astype(np.int64) | 32
    last += 256 * (words.data[np.maximum(words.end - 2, words.start)].astype(np.int64) | 32)
    end = words.first[1:]
    hashes = np.insert(words.hashes().view(np.int64), end, _END)
    return hashes, np.insert(last * 40503 % 65521 % ENDINGS, end, 0), words.first + np.arange(len(words.first))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in ``texts`` (column ``text``): ``word`` (its
    hash), ``ending`` and ``n``.  The end of a text is a word."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batch.column(0), _PART):
            hashes, endings, _ = _words(part)
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word), pa.array(endings[at].astype(np.int32)), pa.array(n, pa.int64())],
                ["word", "ending", "n"])
    return (map_arrow(texts.select("text"), rows, "word long, ending int, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """Words that every task knows: sorted hashes, counts, and units or classes."""
    word: np.ndarray
    n: np.ndarray
    kind: np.ndarray
    ending: np.ndarray    # the unit or class that each ending gives to other words

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count, 0 if not in the table, and unit or class of each word."""
        at = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        hit = self.word[at] == hashes
        return np.where(hit, self.n[at], 0), np.where(hit, self.kind[at], self.ending[endings])


def _vocabulary(word: np.ndarray, n: np.ndarray, kind: np.ndarray, ending: np.ndarray) -> Vocabulary:
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], kind[order], ending)


def _totals(counts: DataFrame) -> tuple[int, int, int]:
    """Tokens, different words, and the least count of words that tasks hold."""
    sizes = counts.groupBy(F.floor(8 * F.log2("n")).alias("size")).agg(
        F.count("*").alias("types"), F.sum("n").alias("tokens"), F.min("n").alias("least")).toPandas()
    sizes = sizes.sort_values("size", ascending=False)
    fits = sizes[sizes["types"].cumsum() <= TABLE_WORDS]
    return int(sizes["tokens"].sum()), int(sizes["types"].sum()), int(fits["least"].min()) if len(fits) else 2**62


def _before(kind: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What stands before each word; a text begins after an end."""
    before = np.roll(kind, 1)
    before[at[:-1]] = kind[at[1:] - 1]
    return before


def _neighbours(texts: DataFrame, shared) -> np.ndarray:
    """How often each unit follows each other one; a text begins after an end."""
    units = FREQUENT + ENDINGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                hashes, endings, at = _words(part)
                unit = shared.value.look_up(hashes, endings)[1]
                total += np.bincount(_before(unit, at) * units + unit, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(total[pair])], ["pair", "n"])

    counts = (texts.select("text").mapInArrow(run, "pair int, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(units * units)
    table[counts["pair"].to_numpy()] = counts["n"]
    return table.reshape(units, units)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, from the table of how often each follows another.

    Starts with units dealt out by frequency.  Each is then taken out of its class
    and put where the likelihood of the class pairs becomes greatest, until a sweep
    moves none.  Ties go to the lower class.
    """
    own = pairs.sum(axis=0)
    group = np.empty(len(pairs), np.int64)
    group[np.argsort(-own, kind="stable")] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[group]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for unit in np.flatnonzero(own):
            old, self_count = group[unit], pairs[unit, unit]
            before = np.bincount(group, pairs[:, unit], classes)
            after = np.bincount(group, pairs[unit], classes)
            before[old] -= self_count
            after[old] -= self_count
            table[:, old] -= before
            table[old] -= after
            table[old, old] -= self_count
            flat = _x_log_x(table)
            gain = ((_x_log_x(table + before[:, None]) - flat).sum(0)
                    + (_x_log_x(table + after[None, :]) - flat).sum(1))
            d = np.diag(table)
            gain += (_x_log_x(d + before + after + self_count) + _x_log_x(d)
                     - _x_log_x(d + before) - _x_log_x(d + after))
            for total, more in ((table.sum(0), before.sum() + self_count), (table.sum(1), after.sum() + self_count)):
                gain -= _x_log_x(total + more) - _x_log_x(total)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[:, new] += before
            table[new] += after
            table[new, new] += self_count
            group[unit], moved = new, moved or new != old
        if not moved:
            break
    return group


def transition_scores(pairs: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the chance of each class after each other, and of each unit within
    its class.  Both add up to 1; pairs never seen get their share by class size."""
    classes = int(group.max()) + 1
    member = np.eye(classes)[group]
    table = member.T @ pairs @ member
    own = pairs.sum(axis=0) + 0.5
    size = np.bincount(group, own, classes)
    follow = (table + (size / size.sum())[None, :]) / (table.sum(1) + 1)[:, None]
    return np.log10(np.maximum(follow, 1e-300)), np.log10(own / size[group])


def word_classes(texts: DataFrame, shared, group: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """The best class of each word that is no unit of its own: ``word``, ``n``, ``class``.

    ``shared``: the frequent words and their units, broadcast; ``group``: the class of
    each unit.  A word joins the class whose frequent words most likely have neighbours
    like its own.  Units of endings don't count there, as they mix words of all kinds.
    """
    member = np.eye(int(group.max()) + 1)[group]
    classes, frequent = member.shape[1], member[:FREQUENT]
    share = pairs.sum(axis=0) @ member / max(pairs.sum(), 1)

    def beside(table: np.ndarray) -> np.ndarray:
        """log10 of the chance of each class beside the frequent words of each class."""
        return np.log10(np.maximum((table + share[:, None]) / (table.sum(axis=0) + 1), 1e-30))
    # One row for each class before and class after, where the last means that none follows.
    before = beside(member.T @ pairs[:, :FREQUENT] @ frequent)
    after = np.vstack([beside(member.T @ pairs[:FREQUENT].T @ frequent), np.zeros(classes)])
    chance = (before[:, None] + after[None]).reshape(-1, classes)
    chance = texts.sparkSession.sparkContext.broadcast(chance.astype(np.float32))

    def places(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batch.column(0), _PART):
            hashes, endings, at = _words(part)
            n, unit = shared.value.look_up(hashes, endings)
            kind = group[unit]
            after = np.roll(kind, -1)
            after[at[1:] - 1] = classes
            place = _before(kind, at) * (classes + 1) + after
            other = np.flatnonzero(n == 0)
            order = other[np.lexsort((place[other], hashes[other]))]
            word, place = hashes[order], place[order]
            first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (place[1:] != place[:-1])][:len(word)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(word[first]), pa.array(place[first].astype(np.int32)),
                 pa.array(np.diff(np.r_[first, len(word)]).astype(np.int64))], ["word", "place", "n"])

    def best(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        place, n = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
        ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
        starts = np.r_[0, ends[:-1]]
        found, row = np.zeros(len(ends), np.int32), 0
        while row < len(ends):
            last = max(int(np.searchsorted(ends, starts[row] + 50_000)), row + 1)
            own = slice(starts[row], ends[last - 1])
            values = chance.value[place[own]] * n[own, None].astype(np.float32)
            found[row:last] = np.add.reduceat(values, starts[row:last] - starts[row]).argmax(axis=1)
            row = last
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.add.reduceat(n, starts) if len(n) else n), pa.array(found)], ["word", "n", "class"])

    # Dealt out by word once; both groupings work on that.  No word has more places
    # than there are pairs of classes.
    seen = (map_arrow(texts.select("text"), places, "word long, place int, n long").repartition("word")
            .groupBy("word", "place").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("p")).select("word", "p.place", "p.n"))
    return map_arrow(seen, best, "word long, n long, class int")


def _binary(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Bytes of each text, which begin at ``at``."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(values)])


def _class_links(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class before each word, the word's own byte, and where texts begin."""
    at = byte_offsets(column)
    kinds = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0]:at[-1]].astype(np.int64)
    at = at - at[0]
    return _before(kinds % _NEW, at), kinds, at


def _class_pairs(texts: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one in ``texts`` (column ``kinds``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            before, kinds, _ = _class_links(batch.column(0))
            total += np.bincount(before * classes + kinds % _NEW, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int32)), pa.array(total[pair])], ["pair", "n"])

    counts = (texts.select("kinds").mapInArrow(run, "pair int, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros(classes * classes)
    table[counts["pair"].to_numpy(np.int64)] = counts["n"]
    return table.reshape(classes, classes)


def class_model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score each document (``doc_id``, ``text``) by a model of those where
    ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score``, both log10 of the
    text's probability over the known words and one mark for all others.  A null
    text is an empty one: only its end is scored.  Repeated rows count as often
    in training as they occur.  Without training texts every word is unknown and
    ``score`` equals ``base_score``.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    learned = docs.where("training")
    counts = kept(word_counts(learned), "word_counts")
    tokens, types, least = _totals(counts)
    if not tokens:
        return docs.select(
            "doc_id", "training", (F.size(F.regexp_extract_all(
                F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) + 1).cast("long").alias("n_tokens"),
            F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("train_tokens"),
            F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    top_word, top_n = top["word"].to_numpy(), top["n"].to_numpy()
    units = spark.sparkContext.broadcast(
        _vocabulary(top_word, top_n, np.arange(len(top)), FREQUENT + np.arange(ENDINGS)))
    pairs = _neighbours(learned, units)
    group = exchange_clusters(pairs)
    classes = int(group.max()) + 1
    others = kept(word_classes(learned, units, group, pairs), "word_classes")

    held = others.where((F.col("n") >= least) | (F.col("word") == int(_END))).toPandas()
    shared = spark.sparkContext.broadcast(_vocabulary(
        np.r_[top_word, held["word"].to_numpy(np.int64)], np.r_[top_n, held["n"].to_numpy(np.int64)],
        np.r_[group[:len(top)], held["class"].to_numpy(np.int64)], group[FREQUENT:]))
    sums = others.groupBy("class").agg(F.sum("n").alias("n"), F.sum((F.col("n") == 1).cast("long")).alias("once")).toPandas()
    size = np.bincount(group[:len(top)], top_n, classes)
    once = np.bincount(group[:len(top)], top_n == 1, classes)
    size[sums["class"].to_numpy(np.int64)] += sums["n"].to_numpy(np.int64)
    once[sums["class"].to_numpy(np.int64)] += sums["once"].to_numpy(np.int64)
    unseen = np.minimum(np.maximum(once, 1) / np.maximum(size, 2), 0.5)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, part in text_slices(batch.column(1)):
            hashes, endings, at = _words(part)
            n, kind = shared.value.look_up(hashes, endings)

            def total(x: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(x)][at])
            rare = np.flatnonzero(n == 0)
            kinds = np.where(n > 0, kind, kind + _NEW).astype(np.uint8)
            task = TaskContext.get().partitionId() << 40
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(part)), batch.column(2).slice(first, len(part)),
                pa.array(task + rows.count + np.arange(len(part))),
                pa.array(np.diff(at)), pa.array(total(n > 0).astype(np.int64)), pa.array(total(np.log10(n + 1))),
                pa.array(total(np.log10(np.maximum(n, 1)))), _binary(kinds, at),
                pa.ListArray.from_arrays(np.searchsorted(rare, at).astype(np.int32), pa.array(hashes[rare])),
            ], ["doc_id", "training", "row", "n_tokens", "n_known", "base", "own", "kinds", "rare"])
            rows.count += len(part)
    rows.count = 0

    kind = dict(docs.dtypes)["doc_id"]
    first = (f"doc_id {kind}, training boolean, row long, n_tokens long, n_known long, "
             "base double, own double, kinds binary")
    read = kept(map_arrow(docs.select("doc_id", "text", "training"), rows, f"{first}, rare array<long>"), "class_words")
    rare = (read.select("row", F.posexplode("rare").alias("at", "word"))
            .join(others.where(F.col("n") < least), "word")
            .groupBy("row").agg(
                F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
                F.sum(F.log10("n")).alias("more_own"), F.collect_list(F.struct("at", "class")).alias("r")))
    none = F.lit(0)

    def fill(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Put the classes of rare words, found by the join, in their places."""
        at = byte_offsets(batch.column(7))
        kinds = np.frombuffer(batch.column(7).buffers()[2] or b"", np.uint8)[at[0]:at[-1]].copy()
        at -= at[0]
        new = np.flatnonzero(kinds >= _NEW)
        begins = np.repeat(np.searchsorted(new, at[:-1]), batch.column(8).value_lengths().fill_null(0).to_numpy())
        kinds[new[begins + batch.column(8).flatten().to_numpy()]] = batch.column(9).flatten().to_numpy()
        yield pa.RecordBatch.from_arrays([*batch.columns[:7], _binary(kinds, at)], batch.schema.names[:8])

    joined = read.join(rare, "row", "left").select(
        "doc_id", "training", "row", "n_tokens", (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", none)).alias("base"),
        (F.col("own") + F.coalesce("more_own", none)).alias("own"), "kinds", "r.at", "r.class")
    found = kept(map_arrow(joined, fill, first), "class_texts")
    table = _class_pairs(found.where("training"), classes)
    follow = transition_scores(table, np.arange(classes))[0]
    # One more column for words never seen before, whatever their class.
    model = spark.sparkContext.broadcast(np.hstack([
        follow + np.log10((1 - unseen) / np.maximum(size, 1)), np.log10(10**follow @ unseen)[:, None]]))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        before, kinds, at = _class_links(batch.column(5))
        values = model.value[before, np.where(kinds < _NEW, kinds, classes)]
        sums = np.diff(np.r_[0, np.cumsum(values)][at])
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sums)],
                                         ["doc_id", "training", "n_tokens", "n_known", "base", "score"])

    scored = map_arrow(found.select("doc_id", "training", "n_tokens", "n_known",
                                    F.struct("base", "own").alias("sums"), "kinds"), score,
                       f"doc_id {kind}, training boolean, n_tokens long, n_known long, "
                       "base struct<base:double,own:double>, score double")
    return scored.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base.base") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("score") + F.col("base.own")).alias("score"))
