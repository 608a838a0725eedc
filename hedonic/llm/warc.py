"""Web archives (WARC 1.1) written by many tasks at once, the same in every run.

Records are sorted by the digest of their payload, in shards that each hold a range of
digests.  Equal payloads therefore lie together: the page with the greatest ``page_id``
is written out, the others become revisits of it.  A shard is a sequence of files, each
closed once its compressed size reaches a limit.

A file is written under a temporary name and renamed when complete; a manifest, which is
published after all files are there, names those that belong to the archive.  What a lost
task leaves behind is in no manifest, and its repetition writes the same bytes again.

Folders are reached through Arrow's file systems: a path that all executors share, or the
URI of an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import kept, map_task
from hedonic.sources.versions import latest, publish

FILE_BYTES = 1_000_000_000
UNDATED = "1970-01-01T00:00:00Z"
_LEAST_SHARD, _MOST_SHARD, _SHARDS = 16_000_000, 1_000_000_000, 256
_HOT = 1000                # payloads of more than one page in so many are spread over all shards
_READ = 1_000_000
_BATCH = 8_000_000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, shard long, records long, bytes long"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(kind: str, name: str, date: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record, compressed by itself."""
    head = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", date), *fields,
            ("WARC-Block-Digest", "sha1:" + _base32(hashlib.sha1(block).digest())),
            ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def _name(page_id: object) -> str:
    return "<urn:x-page>" if page_id is None else f"<urn:x-page:{quote(str(page_id), safe='')}>"


def _page_id(name: str | None) -> str | None:
    return unquote(name[len("<urn:x-page:"):-1]) if name and name.startswith("<urn:x-page:") else None


def _page_record(page_id: object, url: str | None, digest: bytes, payload: bytes, size: int,
                 original: object, revisit: bool, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    fields = [("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", "sha1:" + _base32(digest))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub("[\x00-\x20\x7f]", lambda x: quote(x[0]), url)))
    if revisit:
        fields += [("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", _name(original))]
    return _record("revisit" if revisit else "response", _name(page_id), date, fields,
                   http if revisit else http + payload)


class _Files:
    """The files of a shard, one after the other."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str) -> None:
        self.system, self.folder = _file_system(folder)
        self.shard, self.file_bytes, self.date = shard, file_bytes, date
        self.number = self.size = self.records = 0
        self.stream = None

    def add(self, record: bytes) -> tuple | None:
        """Append a record; the manifest's row if that completes a file."""
        if self.stream is None:
            self.name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.system.open_output_stream(self.temporary, compression=None)
            info = f"format: WARC File Format 1.1\r\nfilename: {self.name}\r\n".encode()
            head = _record("warcinfo", f"<urn:x-file:{self.name}>", self.date,
                           [("Content-Type", "application/warc-fields"), ("WARC-Filename", self.name)], info)
            self.stream.write(head)
            self.size, self.records = len(head), 0
        self.stream.write(record)
        self.size += len(record)
        self.records += 1
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> tuple | None:
        if self.stream is None:
            return None
        self.stream.close()
        self.stream = None
        self.system.move(self.temporary, f"{self.folder}/{self.name}")
        self.number += 1
        return self.name, self.shard, self.records, self.size


def _sharded(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The pages in shards, each sorted by digest and falling ``page_id``.

    A payload that very many pages share would fill one shard.  There are fewer than
    ``_HOT`` such payloads, so the page that keeps each is broadcast; the others lose
    theirs at once and go to any shard.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                         F.unhex(F.sha1(payload)).alias("digest"))
    groups = kept(pages.groupBy("digest").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"),
                                              F.max("page_id").alias("original")), "payload_digests")
    rows, total = groups.agg(F.sum("n"), F.sum("bytes")).first()
    shards = -(-(total or 1) // min(max((total or 1) // _SHARDS, _LEAST_SHARD), _MOST_SHARD))
    hot = groups.where(F.col("n") * _HOT > F.lit(rows)).where(f"bytes >= n * {least_bytes}").select("digest", "original")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    start = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long")
    return (pages.join(F.broadcast(hot), "digest", "left").withColumn("revisit", revisit)
            .withColumn("payload", F.when(~F.col("revisit"), F.col("payload")))
            .withColumn("shard", F.when(F.col("revisit"), F.pmod(F.xxhash64("page_id"), F.lit(shards)))
                        .otherwise(F.floor(start * shards / 2**32)).cast("long"))
            .repartition("shard").sortWithinPartitions("shard", "digest", F.desc_nulls_last("page_id"), "url")
            .select("shard", "page_id", "url", "digest", "payload", "size", "original", "revisit"))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = UNDATED,
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and
    publish the archive in ``folder``; returns the manifest.

    Of pages with the same payload of at least ``least_bytes``, that with the greatest
    ``page_id`` is a response and the others are revisits of it; if several rows have
    that id, or none has any, each of these is a response.  Shorter payloads are always
    responses.  A null ``html`` is an empty payload, and a null ``url`` is left out.
    ``date`` is written into every record.  Other columns are ignored.  Earlier archives
    in ``folder`` stay as they are.
    """
    archive = uuid.uuid4().hex
    system, path = _file_system(f"{folder}/archives/{archive}")
    system.create_dir(path, recursive=True)
    target = f"{folder}/archives/{archive}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, digest, top, done = None, None, None, []
        for batch in batches:
            for shard, page_id, url, own, payload, size, original, revisit in zip(*(x.to_pylist() for x in batch.columns)):
                if files is None or files.shard != shard:
                    done.append(files and files.close())
                    files, digest = _Files(target, shard, file_bytes, date), None
                if not revisit:
                    if own != digest:
                        digest, top = own, page_id
                    original = top
                    revisit = page_id != top and size >= least_bytes
                done.append(files.add(_page_record(page_id, url, own, payload, size, original, revisit, date)))
        done.append(files and files.close())
        complete = [(f"{archive}/{name}", *rest) for name, *rest in filter(None, done)]
        columns = zip(*complete) if complete else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
            ["file", "shard", "records", "bytes"])

    return publish(map_task(_sharded(pages, least_bytes), run, _MANIFEST), f"{folder}/manifest")


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes


def records(stream) -> Iterator[Record]:
    """The records of a compressed archive file, read a piece at a time."""
    unpacker, parts, data = zlib.decompressobj(31), [], b""
    while data := data or stream.read(_READ):
        parts.append(unpacker.decompress(data))
        data = b""
        if unpacker.eof:
            data = unpacker.unused_data
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield Record(fields, block[:int(fields["Content-Length"])])
            unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The pages of the archive that was last published in ``folder``.

    Returns ``page_id`` (a string), ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32) and, unless not wanted,
    ``payload``, which is null for revisits.  Every payload is checked against its
    digest.  Files are read in parallel, each by one task.
    """
    manifest = latest(spark, f"{folder}/manifest").select("file")
    schema = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string" + (", payload binary" if payloads else ""))
    names = [x.split()[0] for x in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds[:len(names)])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = _file_system(f"{folder}/archives/{name}")
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for fields, block in records(stream):
                        kind = fields["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and _base32(hashlib.sha1(payload).digest()) != digest:
                            raise ValueError(f"{name}: {fields['WARC-Record-ID']} differs from its digest")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        row = (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                               _page_id(fields.get("WARC-Refers-To")), length, digest,
                               payload if kind == "response" else None)
                        rows.append(row[:len(names)])
                        size += 200 + (len(payload) if payloads else 0)
                        if size >= _BATCH:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return map_task(manifest.repartition(max(manifest.count(), 1)), run, schema)
