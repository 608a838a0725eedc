"""Archives written by Spark, read back and compared with the pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from hedonic.llm import warc
from hedonic.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string"


def _digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def _expected(pages, least_bytes=0):
    rows = []
    for page_id, _, html in pages:
        html = html or ""
        top = max((p for p, _, h in pages if (h or "") == html and p is not None), default=None)
        revisit = page_id != top and len(html.encode()) >= least_bytes
        rows.append((page_id, len(html.encode()), _digest(html), "revisit" if revisit else "response",
                     top if revisit else None))
    return sorted(rows, key=str)


def _read(spark, folder):
    found = read_archives(spark, folder, payloads=False)
    return sorted(((r.page_id and int(r.page_id), r.payload_bytes, r.payload_digest, r.record_type,
                    r.refers_to and int(r.refers_to)) for r in found.collect()), key=str)


def _pages():
    # Invented pages: one payload that a third shares, pairs, and odd rows.
    pages = [(i, f"http://a.example/{i}", "<p>same for many</p>" if i % 3 == 0 else f"<p>{i // 2} é\r\n\r\n</p>" * (i % 50))
             for i in range(1, 700)]
    return pages + [(1000, None, None), (1001, "http://a.example/ \r\nX: y", ""), (1002, "http://b.example/", "x" * 300_000)]


def test_equals_plain_grouping(spark, scratch):
    pages = _pages()
    write_archives(spark.createDataFrame(pages, PAGES).repartition(7), scratch)
    assert _read(spark, scratch) == _expected(pages)
    payload = {r.page_id: r.payload for r in read_archives(spark, scratch).where("record_type = 'response'").collect()}
    texts = {str(p): (h or "").encode() for p, _, h in pages}
    assert all(texts[p] == data for p, data in payload.items())


def test_short_payloads_are_never_revisits(spark, scratch):
    pages = _pages()[:60]
    write_archives(spark.createDataFrame(pages, PAGES), scratch, least_bytes=30)
    assert _read(spark, scratch) == _expected(pages, 30)


def test_files_are_the_same_in_every_run_and_roll_by_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "_LEAST_SHARD", 100_000)
    pages = spark.createDataFrame(_pages(), PAGES)
    runs = []
    for parts in (3, 8):
        manifest = write_archives(pages.repartition(parts), scratch, file_bytes=4000).collect()
        runs.append({Path(r.file).name: Path(scratch, "archives", r.file).read_bytes() for r in manifest})
        assert all(r.bytes == len(runs[-1][Path(r.file).name]) for r in manifest)
    assert runs[0] == runs[1] and len(runs[0]) > len({name.split("-")[1] for name in runs[0]}) > 1
    # Other tools unpack such a file as a whole.
    assert gzip.decompress(next(iter(runs[0].values()))).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_no_pages_and_pages_without_id(spark, scratch):
    none = spark.createDataFrame([], PAGES)
    write_archives(none, scratch)
    assert _read(spark, scratch) == []
    pages = [(None, "http://a.example/", "a"), (None, "http://a.example/", "a"), (3, None, "b"), (None, None, "b")]
    extra = spark.createDataFrame(pages, PAGES).selectExpr("*", "'x' as digest", "1 as shard")
    write_archives(extra, scratch)
    assert _read(spark, scratch) == _expected(pages)
