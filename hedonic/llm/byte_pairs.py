"""Byte-level BPE: encoding by a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when each pair of
neighbours is the encoding of the pair's bytes.  Encoding is therefore finite-state:
a reader only has to know which token it has begun and which came before.  Several
beginnings can be open at once.  ``Transducer`` follows the longest first and returns
to a shorter one where that can't go on.  Only one way leads to any place in the
bytes, so a place that led nowhere is never tried again: time grows with the length.
"""

from __future__ import annotations

import base64
import hashlib
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from hedonic.llm.tables import map_arrow, once_per_worker

# How the rank files' texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts without the characters below, in the faster standard module.
_PLAIN_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
# Numbers that aren't digits, separators that only one module counts as space, and
# all rare planes.
_UNLIKE = re.compile("[\x1c-\x1f" + "".join(
    chr(i) for i in range(128, 2**16) if unicodedata.category(chr(i)) in ("No", "Nl")) + "\U00010000-\U0010ffff]")
_PAIRS_KEPT = 200_000
_PIECES_KEPT = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file, local to the driver, of lines ``<base64> <id>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


class Transducer:
    """Reads bytes, writes token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = {number: token for token, number in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        for token, number in sorted(ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                pair = ranks.get(token[:cut], number), ranks.get(token[cut:], number)
                if max(pair) < number and self._stay_apart(*pair, number):
                    self.halves[number] = pair
                    break
        # The tree of tokens: the places after each, and the longest token up to each.
        self.children: list[dict[int, int]] = [{}]
        self.longest = [-1]
        self.shorter: dict[int, int] = {}  # the longest token that begins another
        for token, number in sorted(ranks.items(), key=lambda x: len(x[0])):
            if len(token) > 1 and number not in self.halves:
                continue  # no merge makes it
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.longest)
                    self.children.append({})
                    self.longest.append(self.longest[node])
                node = self.children[node][byte]
            self.shorter[number], self.longest[node] = self.longest[node], number
        self.most = max(map(len, ranks), default=0)
        self.fits: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether merges below rank ``until`` that build two neighbouring tokens never
        join a part of the one to a part of the other.  Goes back through the merges,
        the last first.  Merges of equal rank happen from left to right."""
        while True:
            joined = self.ranks.get(self.token[left] + self.token[right])
            if joined is not None and joined < until:
                return False
            if left in self.halves and (left > right or right not in self.halves):
                until, left = left, self.halves[left][1]
            elif right in self.halves:
                until, right = right + 1, self.halves[right][0]
            else:
                return True

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        if len(self.fits) >= _PAIRS_KEPT:
            self.fits.clear()
        fit = self.fits[left << 32 | right] = self._stay_apart(left, right)
        return fit

    def _begin(self, piece: bytes, at: int) -> int:
        """The longest token that ``piece`` goes on with at a place."""
        node, children = 0, self.children
        for byte in piece[at:at + self.most]:
            following = children[node].get(byte)
            if following is None:
                break
            node = following
        return self.longest[node]

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        fits, shorter, tokens = self.fits, self.shorter, self.token
        out: list[int] = []
        ends = [0]  # of the tokens in ``out``, after the start
        closed: set[int] = set()  # places from which no way leads to the end
        token = self._begin(piece, 0)
        while ends[-1] < len(piece):
            while token >= 0:
                end = ends[-1] + len(tokens[token])
                if end not in closed:
                    if not out:
                        break
                    fit = fits.get(out[-1] << 32 | token)
                    if self._neighbours(out[-1], token) if fit is None else fit:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                ends.append(end)
                token = self._begin(piece, end)
            else:
                closed.add(ends.pop())
                token = shorter[out.pop()]
        return out


class Encoder(dict):
    """Ids of pieces of text, as little-endian 32-bit numbers; the first pieces met
    are remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.transducer = Transducer(ranks)
        self.exact = regex.compile(SPLIT).findall
        self.plain = re.compile(_PLAIN_SPLIT).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode()), "<u4").tobytes()
        if len(self) < _PIECES_KEPT:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        pieces = self.exact if _UNLIKE.search(text) else self.plain
        return b"".join(map(self.__getitem__, pieces(text)))


class Utf8Machine:
    """Turns bytes into text as they come.  Its state is the bytes of a character
    begun, and the range that the next byte must be in.  Bytes that can't go on a
    character become one replacement character."""

    def __init__(self) -> None:
        self.begun, self.left, self.low, self.high = bytearray(), 0, 0x80, 0xBF

    def feed(self, data: bytes) -> str:
        out = []
        for byte in data:
            if self.left and not self.low <= byte <= self.high:
                out.append("�")
                self.begun.clear()
                self.left = 0
            if self.left:
                self.begun.append(byte)
                self.left -= 1
                self.low, self.high = 0x80, 0xBF
                if not self.left:
                    out.append(self.begun.decode())
                    self.begun.clear()
            elif byte < 0x80:
                out.append(chr(byte))
            elif 0xC2 <= byte <= 0xF4:
                self.left = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                self.low = {0xE0: 0xA0, 0xF0: 0x90}.get(byte, 0x80)
                self.high = {0xED: 0x9F, 0xF4: 0x8F}.get(byte, 0xBF)
                self.begun.append(byte)
            else:
                out.append("�")
        return "".join(out)

    def close(self) -> str:
        """What a character cut off at the end of the stream leaves."""
        rest = "�" if self.left else ""
        self.begun.clear()
        self.left = 0
        return rest


class Decoder:
    """Text from token ids; whole characters don't pass through the state machine."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.data = {number: token for token, number in ranks.items()}
        self.whole: dict[int, str] = {}
        for number, token in self.data.items():
            try:
                self.whole[number] = token.decode()
            except UnicodeDecodeError:
                pass

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        try:
            return "".join(map(self.whole.__getitem__, numbers))
        except KeyError:
            pass
        machine, whole, out = Utf8Machine(), self.whole, []
        for number in numbers:
            text = None if machine.left else whole.get(number)
            out.append(machine.feed(self.data[number]) if text is None else text)
        return "".join(out) + machine.close()


class Codec(NamedTuple):
    encoder: Encoder
    decoder: Decoder


class SharedRanks:
    """A vocabulary broadcast to all tasks; its file bounds the size.  Its name is the
    file's digest, so workers know it again in later jobs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as data:
            self.name = hashlib.sha256(data.read()).hexdigest()
        self.sent = spark.sparkContext.broadcast(read_ranks(path))

    def codec(self) -> Codec:
        """The encoder and decoder of this Python worker."""
        return once_per_worker(self.name, lambda: Codec(Encoder(self.sent.value), Decoder(self.sent.value)))


def encode_texts(docs: DataFrame, ranks: SharedRanks) -> DataFrame:
    """Token ids of each document (``doc_id``, ``text``): ``doc_id``, ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit numbers.  A null or empty text has
    none.  One row comes out per row that went in; other columns are ignored."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = ranks.codec().encoder.encode
        ids = [encode(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "n_tokens", "ids"])
    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs.select("doc_id", "text"), rows, f"doc_id {kind}, n_tokens long, ids binary", ranks.name)


def decode_texts(encoded: DataFrame, ranks: SharedRanks) -> DataFrame:
    """``encoded`` (as from ``encode_texts``) with the ``text`` that its ids stand for."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decode = ranks.codec().decoder.decode
        text = pa.array([decode(ids.as_py() or b"") for ids in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, text], ["doc_id", "n_tokens", "ids", "text"])
    kind = dict(encoded.dtypes)["doc_id"]
    return map_arrow(encoded.select("doc_id", "n_tokens", "ids"), rows,
                     f"doc_id {kind}, n_tokens long, ids binary, text string", ranks.name)


def round_trip(docs: DataFrame, ranks: SharedRanks) -> DataFrame:
    """``decode_texts(encode_texts(docs, ranks), ranks)`` in one pass, by the same
    workers."""
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode, decode = ranks.codec().encoder.encode, ranks.codec().decoder.decode
        ids = [encode(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
             pa.array(map(decode, ids), pa.string())], ["doc_id", "n_tokens", "ids", "text"])
    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs.select("doc_id", "text"), rows,
                     f"doc_id {kind}, n_tokens long, ids binary, text string", ranks.name)
