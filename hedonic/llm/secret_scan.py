"""Credentials in text: known forms, and strings that decode to keys or tokens.

Base64 and hex strings are only candidates.  They are decoded, and reported if what
comes out is built like a secret: a private key whose nested lengths add up, an OpenSSH
key container, or a signed token whose header names its algorithm.  Keys that are
encrypted as a whole (PKCS#8 or the older PEM headers) are not reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hedonic.llm.tables import map_arrow

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.I | re.A)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]{16,}")
# How a DER sequence or an OpenSSH container begins, in base64 and in hex.
_KEY_HEAD = re.compile(r"M[A-P]|30|b3BlbnNzaC1rZXktdjE|6[fF]70656[eE]7373682[dD]")
# Lines of a key may be parted by white space or, inside quoted strings, by written-out \n.
_PIECE = re.compile(r"(?:\s|\\[rn])*([A-Za-z0-9+/_-]+)")
_PADDING = re.compile("={0,2}")
_LEAST_ENCODED = 48
_CONTAINER = b"openssh-key-v1\0"
KINDS = ("assign", "access", "hex", "key", "signed")  # in this order at equal starts


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, if its length fits."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        start += size - 0x80
        if not 0x80 < size <= 0x84 or start > len(data):
            return None
        size = int.from_bytes(data[at + 2:start], "big")
    return (data[at], start, start + size) if start + size <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """An OpenSSH key container, or a DER sequence that begins with a version number
    and whose elements fill it exactly, as RSA, EC and PKCS#8 private keys do."""
    if data.startswith(_CONTAINER):
        return True
    outer = _element(data, 0)
    if not outer or outer[0] != 0x30 or len(data) - outer[2] > 2:
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at)
        if not part or part[2] > outer[2]:
            return False
        parts.append(part)
        at = part[2]
    return (len(parts) >= 2 and parts[0][0] == 0x02 and parts[0][2] - parts[0][1] == 1
            and data[parts[0][1]] <= 1 and any(p[0] in (0x02, 0x04) and p[2] - p[1] >= 16 for p in parts[1:]))


def _take(text: str, start: int, size: int, digits: bool) -> tuple[bytes, int]:
    """Up to ``size`` bytes encoded from ``start`` on, across line ends, and where they end."""
    left = 2 * size if digits else -(-4 * size // 3)
    pieces, end = [], start
    while left and (m := _PIECE.match(text, end)):
        pieces.append(m[1][:left])
        left -= len(pieces[-1])
        end = m.start(1) + len(pieces[-1])
    code = "".join(pieces)
    try:
        if digits:
            return binascii.unhexlify(code[:len(code) // 2 * 2]), end
        code = code[:-1] if len(code) % 4 == 1 else code
        return base64.urlsafe_b64decode(code.replace("+", "-").replace("/", "_") + "=" * (-len(code) % 4))[:size], end
    except binascii.Error:
        return b"", end


def _key_size(head: bytes, most: int) -> int:
    """The length that a DER private key states in its first bytes; 0 if it is none."""
    if len(head) < 12 or head[0] != 0x30:
        return 0
    wide = max(head[1] - 0x80, 0)
    size = 2 + wide + (int.from_bytes(head[2:2 + wide], "big") if wide else head[1])
    version = head[2 + wide:5 + wide]
    return size if wide <= 4 and version in (b"\2\1\0", b"\2\1\1") and size <= most else 0


def _container_size(data: bytes) -> int:
    """The length of an OpenSSH key container: three strings, the number of keys, and
    a string for each public key and for the private ones."""
    at, strings = len(_CONTAINER), 3
    for part in range(2):
        for _ in range(strings):
            at += 4 + int.from_bytes(data[at:at + 4], "big")
            if at > len(data):
                return 0
        if not part:
            strings = int.from_bytes(data[at:at + 4], "big") + 1
            at += 4
    return at


def _key_spans(text: str) -> Iterator[tuple[int, int]]:
    """Where private keys stand in base64 or hex, on one line or wrapped, bare or between
    armour lines.  The key's own lengths tell where it ends, whatever follows it."""
    done = 0
    for m in _KEY_HEAD.finditer(text):
        start, digits = m.start(), m[0][0] in "36"
        before = text[max(start - 5, 0):start]
        if start < done or (_PIECE.fullmatch(before[-1:]) and before != "-----" and before[-2:] not in ("\\n", "\\r")):
            continue
        if len(m[0]) > 2:
            data = _take(text, start, len(text), digits)[0]
            size = _container_size(data) if data.startswith(_CONTAINER) else 0
        else:
            size = _key_size(_take(text, start, 12, digits)[0], len(text))
        if size:
            data, end = _take(text, start, size, digits)
            if end - start >= _LEAST_ENCODED and is_private_key(data):
                done = _PADDING.match(text, end).end()
                yield start, done


def _is_signed_token(text: str) -> bool:
    head = text.split(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, in code points, by start and kind.

    Assigned values have 6 characters or more; of the matches of that form, a shorter
    one still uses up its text.
    """
    text = text or ""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    found += [(*span, "key") for span in _key_spans(text)]
    if "eyJ" in text:
        found += [(*m.span(), "signed") for m in _SIGNED.finditer(text) if _is_signed_token(m[0])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each document (``doc_id``, ``text``): ``doc_id`` and ``spans``, an
    array of ``start``, ``end`` and ``kind``, empty for a null or clean text.  One row comes
    out per row that went in; other columns are ignored."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(x.as_py())] for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])
    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs.select("doc_id", "text"), rows,
                     f"doc_id {kind}, spans array<struct<start:long,end:long,kind:string>>")
