"""Quality rules: word and line statistics, and bands of perplexity.

A character 4-gram model with modified Kneser-Ney smoothing is counted over all
distinct texts of each language.  Characters are folded to 64 symbols, so a model
never has more than 64^4 entries, however large the corpus.  Its n-grams are
kept as sorted arrays of hashes with one log-probability each.  Perplexity is
taken per word of letters, so marks strewn between or behind words count in
full.  Text much less predictable than its language (noise) or much more
(repetition) falls outside the band around the language's median and is rejected.
Models and bands count a text once, however many copies of it there are; otherwise
a much-copied text would become the measure of all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.llm.tables import kept, map_arrow
from hedonic.llm.text_arrays import Words, byte_offsets, shingle_hashes, text_slices

ORDER = 4
LEAST_WORDS = 50
MOST_REPEATED = 50    # percent of words in repeated runs of three
BAND = 9.0            # width of a band on each side, in median distances from the median
LEAST_BAND = 0.5      # the same in natural log of perplexity, where texts hardly differ
_SYMBOLS = b"#*$%&|<>"
_NO_LANGUAGE = "und"


def _alphabet() -> np.ndarray:
    """The symbol of each UTF-8 byte: letters a-z 0-25, A-Z 26, digits 27, white
    space 28 and 29 for line ends, punctuation 30-43, others by their last bits."""
    symbol = np.full(256, 43, np.uint32)
    symbol[ord("a"):ord("z") + 1] = np.arange(26)
    symbol[ord("A"):ord("Z") + 1] = 26
    symbol[ord("0"):ord("9") + 1] = 27
    symbol[[0x20, 0x09]] = 28
    symbol[0x0A:0x0E] = 29
    for i, mark in enumerate(b".,!?'-:;#*$%&|"[:13]):
        symbol[mark] = 30 + i
    symbol[0x80:0xC0] = 44 + np.arange(64) % 19
    symbol[0xC0:] = 63
    return symbol


_ALPHABET = _alphabet()


def grams(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams that end at each byte of some texts, as 24-bit numbers, and
    where each text begins.  Three line ends stand before each text."""
    offsets = byte_offsets(part)
    data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    symbol, at = _ALPHABET[data], offsets - offsets[0]
    n = len(symbol)
    out = symbol.copy()
    for back in range(1, ORDER):
        before = np.full(n, 29, np.uint32)
        before[back:] = symbol[:max(n - back, 0)]
        for place in range(back):
            head = at[:-1] + place
            before[head[head < at[1:]]] = 29
        out |= before << np.uint32(6 * back)
    return out, at


def _letter_words(gram: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many runs of letters each text has."""
    last, before = gram & 63, gram >> 6 & 63
    begins = ((last < 27) | (last > 43)) & (before > 26) & (before < 44)
    return np.diff(np.r_[0, np.cumsum(begins)][at])


def _counts(docs: DataFrame) -> DataFrame:
    """How often each 4-gram occurs in the distinct texts of each language."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        languages = np.array(batch.column(0).to_pylist(), object)
        for language in set(languages):
            own = batch.column(1).filter(pa.array(languages == language))
            for _, part in text_slices(own, 4_000_000):
                gram, count = np.unique(grams(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram), pa.string()), pa.array(gram.astype(np.int32)),
                     pa.array(count, pa.int64())], ["language", "gram", "n"])
    return (map_arrow(docs.select("language", "text").distinct(), rows, "language string, gram int, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The amounts taken from counts of 0, 1, 2 and 3 or more, after Chen and Goodman."""
    n = [max(int((counts == i).sum()), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), 0.9 * i) for i in (1, 2, 3)])


class KneserNey:
    """Log-probabilities of 4-grams: sorted hash arrays, longest n-grams first.

    ``levels`` holds for each length the known n-grams and their values, and the
    known contexts with the weight that they leave to shorter n-grams.
    """

    def __init__(self, gram: np.ndarray, count: np.ndarray) -> None:
        order = np.argsort(gram)
        gram, count = gram[order].astype(np.int64), count[order].astype(np.float64)
        tables = []
        for length in range(ORDER, 0, -1):
            tables.append((gram, count))
            # A shorter n-gram counts once for each symbol seen before it.
            gram, count = np.unique(gram & (1 << 6 * (length - 1)) - 1, return_counts=True)
        below, self.levels = None, []
        for length, (gram, count) in zip(range(1, ORDER + 1), reversed(tables)):
            off = _discounts(count)[np.minimum(count, 3).astype(int)]
            context, at = np.unique(gram >> 6, return_inverse=True)
            total = np.bincount(at, count)
            left = np.bincount(at, off) / total
            shorter = np.full(len(gram), 1 / 64) if below is None else below(gram & (1 << 6 * (length - 1)) - 1)
            value = (count - off) / total[at] + left[at] * shorter
            self.levels.insert(0, (gram.astype(np.int32), np.log(value).astype(np.float32),
                                   context.astype(np.int32), np.log(left).astype(np.float32)))
            below = self._probability
        context = self.levels[0][2]
        self.row_of = np.full(1 << 6 * (ORDER - 1), -1, np.int32)
        self.row_of[context] = np.arange(len(context))
        self.rows = self.log_probability(
            ((context << 6)[:, None] + np.arange(64, dtype=np.int32)).reshape(-1)).reshape(-1, 64)

    def _probability(self, gram: np.ndarray) -> np.ndarray:
        return np.exp(self.log_probability(gram.astype(np.int32)))

    def score(self, gram: np.ndarray) -> np.ndarray:
        """As ``log_probability``, through a ready row for each known context."""
        row = self.row_of[gram >> 6]
        out = self.rows[row, gram & 63]
        new = row < 0
        if new.any():
            out[new] = self.log_probability(gram[new])
        return out

    def log_probability(self, gram: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each n-gram's last symbol after the others."""
        out = np.zeros(len(gram), np.float32)
        todo = np.arange(len(gram))
        for step, (known, value, context, left) in enumerate(self.levels):
            length = len(self.levels) - step
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            hit = known[at] == gram
            out[todo[hit]] += value[at[hit]]
            todo, gram = todo[~hit], gram[~hit]
            if not len(todo):
                return out
            at = np.minimum(np.searchsorted(context, gram >> 6), len(context) - 1)
            out[todo] += np.where(context[at] == gram >> 6, left[at], 0)
            gram = gram & np.int32((1 << 6 * (length - 1)) - 1)
        out[todo] += np.float32(-math.log(64))
        return out


def perplexity_models(docs: DataFrame) -> dict[str, KneserNey]:
    """A model for each language in ``docs`` (``language``, ``text``)."""
    table = _counts(docs).toPandas()
    return {language: KneserNey(own["gram"].to_numpy(), own["n"].to_numpy())
            for language, own in table.groupby("language")}


def _repeated(at: np.ndarray, windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in runs of three that it has more than once."""
    n = int(counts.sum())
    text = np.repeat(np.arange(len(counts)), np.diff(at))
    order = np.lexsort((windows, text))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    first = np.cumsum(counts) - counts
    start = np.flatnonzero(again)
    start = start - at[text[start]] + first[text[start]]
    inside = np.zeros(n + 3, np.int64)
    inside[start] += 1
    inside[start + 3] -= 1
    covered = np.cumsum(np.cumsum(inside)[:n] > 0) if n else np.zeros(0, np.int64)
    covered = np.r_[0, covered]
    return covered[first + counts] - covered[first]


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, character, line and repetition counts of each text."""
    found: dict[str, list] = {k: [] for k in
                              ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    marks = np.zeros(256, bool)
    marks[list(_SYMBOLS)] = True
    for _, part in text_slices(texts):
        words = Words(part)
        sums = np.zeros((2, len(words.data) + 1), np.int64)
        np.cumsum((words.data & 0xC0) != 0x80, out=sums[0, 1:])
        np.cumsum(marks[words.data], out=sums[1, 1:])
        chars = np.r_[0, np.cumsum(sums[0, words.end] - sums[0, words.start])]
        found["n_words"].append(words.counts)
        found["word_chars"].append(chars[words.first[1:]] - chars[words.first[:-1]])
        found["n_symbols"].append(np.diff(sums[1, words.text_at]))
        found["n_dup_lines"].append(np.array([_duplicate_lines(x) for x in part.to_pylist()]))
        windows, at = shingle_hashes(words.hashes(fold=False), words.first, 3)
        found["n_repeat_words"].append(_repeated(at, windows, words.counts))
    return {k: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for k, v in found.items()}


def _judged(docs: DataFrame, carry: list[Column]) -> DataFrame:
    """The verdict on each row of ``docs``, next to its columns ``carry`` in ``row``."""
    docs = docs.select(F.struct(*carry).alias("row"), F.coalesce("lang", F.lit(_NO_LANGUAGE)).alias("language"), "text",
                       F.xxhash64("text").alias("text_hash"))
    models = docs.sparkSession.sparkContext.broadcast(perplexity_models(docs))

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        languages = np.array(batch.column(1).to_pylist(), object)
        counts = text_statistics(batch.column(2))
        score = np.zeros(len(languages))
        for first, part in text_slices(batch.column(2)):
            gram, at = grams(part)
            gram = gram.astype(np.int32)
            own = languages[first:first + len(part)]
            for language in set(own):
                mine = own == language
                use = np.repeat(mine, np.diff(at))
                sums = np.zeros(len(gram) + 1)
                values = np.zeros(len(gram))
                if language in models.value:
                    values[use] = models.value[language].score(gram[use])
                np.cumsum(values, out=sums[1:])
                score[first:first + len(part)][mine] = (
                    -np.diff(sums[at])[mine] / np.maximum(_letter_words(gram, at)[mine], 1))
        failed = (counts["n_words"] < LEAST_WORDS) | (
            100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(3), *(pa.array(v) for v in counts.values()),
             pa.array(failed), pa.array(score)],
            ["row", "language", "text_hash", *counts, "base_failed", "log_perplexity"])

    found = T.StructType.fromDDL(
        "language string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, log_perplexity double")
    scored = kept(map_arrow(docs, rows, T.StructType([docs.schema["row"], *found])), "quality")
    # Medians of rounded values, one for each text: exact, the same in every run.  Equal
    # values are counted first, so no task meets all documents of a common language.
    fair = (scored.where("not base_failed")
            .groupBy("language", "text_hash").agg(F.min(F.round("log_perplexity", 3)).alias("value"))
            .groupBy("language", "value").agg(F.count("*").alias("n")))
    middle = fair.groupBy("language").agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("middle"))
    spread = (fair.join(F.broadcast(middle), "language").groupBy("language", "middle")
              .agg(F.percentile(F.round(F.abs(F.col("value") - F.col("middle")), 3), F.lit(0.5), F.col("n")).alias("spread"))
              .withColumn("width", F.greatest(F.col("spread") * BAND, F.lit(LEAST_BAND))))
    bands = spread.select("language", (F.col("middle") - F.col("width")).alias("low"),
                          (F.col("middle") + F.col("width")).alias("high"))
    # One row per language, each of which has a model in memory already.
    return (scored.join(F.broadcast(bands), "language", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(
                F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False)))
            .select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "language", "log_perplexity", "low", "high"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each document (``doc_id``, ``text``, ``lang``).

    ``base_failed``: under 50 words, or more than half of the words in runs of
    three that repeat.  ``kept``: not failed, and ``log_perplexity`` within its
    language's band.  A null text counts as empty and fails; documents without a
    language share a model of their own.  Other columns are ignored, and repeated
    rows get the same verdict each.
    """
    judged = _judged(docs, [F.col("doc_id")])
    return judged.select("row.doc_id", *judged.columns[1:])


def without_poor_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep.  Rows pass through the scoring whole,
    so null and repeated ids don't matter."""
    return _judged(docs, [F.col(f"`{x}`") for x in docs.columns]).where("kept").select("row.*")
