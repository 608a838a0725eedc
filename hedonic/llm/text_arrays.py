"""Words and shingles of many texts at once, as numpy arrays.

Inside a Spark task a column of texts arrives as one Arrow array: a buffer of
UTF-8 bytes and the offsets of its texts.  The functions here find the words
in that buffer and hash them without a Python step per word.  A word is a run
of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).

Hashes are 64 bits wide: two different words of a corpus share one with a
probability of about (number of distinct words)^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# The same and ASCII punctuation, for words that are letters and digits only.
_MARKS = np.zeros(256, bool)
_MARKS[:128] = [not chr(b).isalnum() for b in range(128)]
_STEP = 0x9E3779B97F4A7C15 | 1
_random = np.random.default_rng(20)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def _powers(step: int, n: int) -> np.ndarray:
    factors = np.full(n, step, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> "_Powers":
        if len(self.up) < n:
            self.up = _powers(_STEP, n)
            self.down = _powers(pow(_STEP, -1, 2**64), n)
        return self


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into (first row, part) with at most ``limit`` bytes
    each, or a single text; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    n = len(texts)
    if not n:
        return
    ends = byte_offsets(texts)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, texts.slice(first, last - first)
        first = last


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the shared buffer, and where the last one ends."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    return offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


class Words:
    """The words of some texts.

    ``data``: bytes of all texts; ``text_at``: where each text begins in it;
    ``start`` and ``end``: of each word; ``first``: number of the first word of
    each text, with one more entry for the end.  With ``plain``, ASCII punctuation
    parts words as white space does.
    """

    def __init__(self, texts: pa.Array, plain: bool = False) -> None:
        offsets = byte_offsets(texts)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.text_at = offsets - offsets[0]
        n = len(self.data)
        inside = np.zeros(n + 1, bool)
        inside[:n] = ~(_MARKS if plain else _SPACE)[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = self.text_at[:-1]
        begins[cuts] = inside[cuts]
        ends = np.zeros(n + 1, bool)
        ends[1:] = inside[:-1] & ~inside[1:]
        after = cuts[cuts > 0]
        ends[after] = inside[after - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, self.text_at)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A hash of each word; with ``fold``, A-Z count as a-z."""
        return self.hashes_between([(self.start, self.end)], fold)[0]

    def hashes_between(self, spans: list[tuple[np.ndarray, np.ndarray]], fold: bool = True) -> list[np.ndarray]:
        """Hashes of the bytes from each start to each end, for several pairs of arrays."""
        powers = _POWERS.to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _EXACT)[self.data] * powers.up[:len(self.data)], out=sums[1:])
        return [mix((sums[end] - sums[start]) * powers.down[start]) for start, end in spans]


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a text, and each text's first one.

    ``words``: word hashes of all texts; ``first``: as in ``Words``.  A text with
    fewer words, but at least one, has a single shingle: its whole sequence.
    """
    counts = np.diff(first)
    runs = np.where(counts >= k, counts - k + 1, (counts > 0).astype(counts.dtype))
    at = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=at[1:])
    if not len(words):
        return np.zeros(0, np.uint64), at
    factors = _powers(0xC2B2AE3D27D4EB4F, k + 1)
    whole = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for j in range(k if len(whole) else 0):
        whole += words[j:len(words) - k + 1 + j] * factors[j + 1]
    out = np.empty(int(at[-1]), np.uint64)
    text = np.repeat(np.arange(len(runs)), runs)
    begins = first[:-1][text] + np.arange(len(out)) - at[:-1][text]
    long = counts[text] >= k
    out[long] = whole[begins[long]]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        part = words[first[i]:first[i + 1]]
        out[at[i]] = (part * factors[1:len(part) + 1]).sum(dtype=np.uint64) + np.uint64(len(part))
    return mix(out), at
