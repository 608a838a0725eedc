"""Corpus operators against brute-force versions, other libraries and held-out labels.

All texts are made up for the tests, credentials and personal data included.
"""

from __future__ import annotations

import base64
import json
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hedonic.llm.samples import MOST_COPIES, labelled_sample
from hedonic.llm import (byte_pairs, class_model, decontamination, language_id, main_text, ngram_join,
                         personal_data, quality, secret_scan, toxicity)
from hedonic.llm.text_arrays import Words

ODD = [None, "", " \n\t", "one", "a b c d", "x" * 20_000, "é\x1cà  É", "1 " * 4000, "🙂 ok 🙂"]


def _text(seed: int, n: int, words: str = "river stone cloud amber field north light water glass thorn") -> str:
    return " ".join(random.Random(seed).choices(words.split(), k=n))


def _docs(spark, texts, **more):
    """Documents with columns whose names operators use themselves."""
    rows = [(i, t, more.get("lang", "en"), "node", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, size int")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words():
    texts = [t or "" for t in ODD] + ["The the", "tail "]
    words = Words(pa.array(texts))
    got = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert got == [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t)]
    hashes = words.hashes()
    assert hashes[-3] == hashes[-2] != hashes[-1]


def test_near_copy_groups(spark):
    base = _text(1, 300, " ".join(f"w{i}" for i in range(400)))
    parts = base.split()
    near = [" ".join(parts[:i * 9] + ["new"] + parts[i * 9 + 1:]) for i in range(30)]
    half = " ".join(parts[:150]) + " " + _text(2, 150)
    texts = ODD + [base, base, base.upper(), half, "a b c d", *near]
    got = {r[0]: (r[1], r[2]) for r in ngram_join.jaccard_groups(_docs(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = _words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}
    left = ngram_join.one_of_each_group(_docs(spark, texts))
    assert left.columns == ["doc_id", "text", "lang", "row", "size"] and left.count() == len(set(root))


def test_count_table_has_cells_for_all_text():
    """Few n-grams share a cell, however much text there is."""
    for text_bytes in (5e8, 1e9, 3e9, 8e9):
        assert text_bytes / 2 ** (ngram_join.RANGE_BITS + ngram_join._cell_bits(text_bytes)) < 50


def test_large_family_in_blocks(spark, monkeypatch):
    """More near copies than a block holds, some of them linked to a few others only."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 8)
    parts = [f"w{i}" for i in range(200)]
    texts = [" ".join([f"v{i}" if i < 3 * k else w for i, w in enumerate(parts)] + [f"end{k}"]) for k in range(40)]
    got = {r[0]: r[2] for r in ngram_join.jaccard_groups(_docs(spark, texts)).collect()}
    assert set(got.values()) == {0}


def test_empty_tables(spark):
    none = _docs(spark, []).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert ngram_join.jaccard_groups(none).count() == 0
    assert quality.quality_verdicts(none).count() == 0
    assert class_model.class_model_scores(none, F.lit(True)).count() == 0
    assert language_id.document_languages(none, F.lit(True)).count() == 0
    assert toxicity.toxicity_scores(none, labels, F.lit(True)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert decontamination.benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_decontamination(spark):
    item = _text(3, 40, " ".join(f"q{i}" for i in range(90)))
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    edited = item.replace(item.split()[2], "other", 1)
    texts = [*ODD, _text(4, 200), f"{_text(5, 90)} {item.upper()}! {_text(6, 50)}", edited, " ".join(item.split()[:20])]
    found = decontamination.benchmark_passages(_docs(spark, texts), items).collect()
    n = len(ODD)
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n + 1, 7), (n + 2, 7)}
    assert next(r for r in found if r["doc_id"] == n + 1)["first_word"] == 90
    assert decontamination.without_benchmark_passages(_docs(spark, texts), items).count() == len(texts) - 2


def test_all_fingerprints_within_the_radius():
    index = decontamination.BenchmarkIndex([_text(i, 30, " ".join(f"u{j}" for j in range(200))) for i in range(50)])
    chance = np.random.default_rng(1)
    flips = [int(sum(1 << int(b) for b in chance.choice(64, chance.integers(0, 30), replace=False))) for _ in range(300)]
    probes = np.array([int(index.prints[i % 50]) ^ f for i, f in enumerate(flips)], np.uint64)
    expected = {(i, j) for i, p in enumerate(probes) for j, q in enumerate(index.prints)
                if bin(int(p) ^ int(q)).count("1") <= decontamination.RADIUS}
    assert set(index.within_radius(probes)) == expected


def test_byte_pairs_as_tiktoken(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(2)
    letters = [*"abc the \n\t'slABé漢ß🙂²½Ⅷ#_-.\x1c ", "aaaa", "  ", "ing"]
    texts = ODD + ["".join(chance.choices(letters, k=60)) for _ in range(500)]
    rows = byte_pairs.round_trip(_docs(spark, texts), byte_pairs.SharedRanks(spark, path)).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert r["text"] == text and r["n_tokens"] == len(r["ids"]) // 4


def test_words_never_seen_are_encoded_quickly():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    machine, chance = byte_pairs.Transducer(ranks), random.Random(4)
    parts = [t for t in ranks if 1 < len(t) < 5 and t.isalpha()][:300]
    words = ["".join(p.decode() for p in chance.choices(parts, k=4)).encode() for _ in range(30_000)]
    start = time.process_time()
    for word in words:
        for cut in range(len(word)):
            for end in range(cut + 1, len(word) + 1):
                ranks.get(word[cut:end])
    middle = time.process_time()
    for word in words:
        machine.encode(word)
    # About as long as it takes to look up every part of every word.
    assert time.process_time() - middle < 2 * (middle - start)


def test_utf8_machine():
    chance = random.Random(3)
    for _ in range(2000):
        data = bytes(chance.choice([65, 0xC3, 0xA9, 0xE2, 0x82, 0xAC, 0xF0, 0x9F, 0x99, 0x82, 0xED, 0xA0, 0xFF]) for _ in range(9))
        machine = byte_pairs.Utf8Machine()
        assert "".join(machine.feed(bytes([b])) for b in data) + machine.close() == data.decode(errors="replace")


def test_class_model(spark):
    texts = [_text(i, 60) if i % 2 else _text(i, 60, "alpha beta gamma delta") for i in range(60)] + ODD
    docs = _docs(spark, texts)
    rows = {r["doc_id"]: r for r in class_model.class_model_scores(docs, F.col("doc_id") % 7 != 2).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*_words(t), "\n"])
    total, types = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        words = [*_words(t), "\n"]
        assert rows[i]["n_tokens"] == len(words) and rows[i]["n_known"] == sum(w in counts for w in words)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
    held = [r for i, r in rows.items() if i % 7 == 2 and i < 60]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_rare_words_have_classes_of_their_own(spark, monkeypatch):
    """Two kinds of rare words end alike but stand between different neighbours."""
    common = [" ".join(f"w{i}" for i in range(j, 1200, 40)) for j in range(40)] * 9
    common += [f"the w{i} runs" if i % 2 else f"to w{i} it" for i in range(200)] * 9
    pairs = [("the", "a", "runs"), ("to", "b", "it")]
    rare = [f"{x} {y}{i}xx {z} {x} {y}{i}xx {z}" for x, y, z in pairs for i in range(300)]
    held = ["the a7xx runs", "the b7xx runs", "to b8xx it", "to a8xx it", "the newxx runs"]
    docs = _docs(spark, [*held, *common, *rare])
    def scores():
        return {r["doc_id"]: r for r in class_model.class_model_scores(docs, F.col("doc_id") >= len(held)).collect()}
    found = scores()
    assert found[0]["score"] > found[1]["score"] + 1 and found[2]["score"] > found[3]["score"] + 1
    assert found[4]["n_known"] == 3
    monkeypatch.setattr(class_model, "TABLE_WORDS", 100)
    joined = scores()
    assert all(joined[i][k] == pytest.approx(found[i][k]) for i in found for k in ("n_known", "base_score", "score"))


def test_class_chances_add_up():
    pairs = np.random.default_rng(4).integers(0, 9, (30, 30)).astype(float)
    group = class_model.exchange_clusters(pairs, classes=4)
    follow, within = class_model.transition_scores(pairs, group)
    assert np.allclose((10**follow).sum(axis=1), 1)
    assert np.allclose(np.bincount(group, 10**within), 1)


def test_quality(spark):
    fine = [_text(i, 200, " ".join(_text(j, 1)[:3] + _text(j + 9, 1)[:4] for j in range(99))) for i in range(60)]
    noisy = " ".join(w + "$$%%" for w in fine[0].split())
    texts = [*ODD, *fine, noisy, "same old words " * 40, "l\nl\n\nk\nl " * 3]
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(_docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often, inside = Counter(runs), set()
        for j, run in enumerate(runs):
            inside |= {j, j + 1, j + 2} if often[run] > 1 else set()
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_dup_lines"], rows[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert rows[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", t or ""))
    kept = [rows[i]["kept"] for i in range(len(texts))]
    assert not any(kept[:len(ODD)]) and not any(kept[-3:]) and sum(kept) >= 55


def test_quality_counts_a_text_once(spark):
    words = " ".join(_text(j, 1)[:3] + _text(j + 9, 1)[:4] for j in range(99))
    fine = [_text(i, 200, words) for i in range(60)]
    copied = _text(0, 200, " ".join(a + b + c for a in "aeiou" for b in "lmnr" for c in ("ta", "so", "ne")))
    alone = {r["doc_id"]: r for r in quality.quality_verdicts(_docs(spark, [*fine, copied])).collect()}
    often = {r["doc_id"]: r for r in quality.quality_verdicts(_docs(spark, [*fine, *[copied] * 300])).collect()}
    assert sum(often[i]["kept"] for i in range(60)) >= 55 and len(often) == 360
    assert all(alone[i][k] == pytest.approx(often[i][k]) for i in range(61) for k in ("log_perplexity", "low", "high", "kept"))


def test_language_and_toxicity_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    known = docs.where("lang is not null").select("doc_id", "lang")
    found = language_id.document_languages(docs, F.col("doc_id") % 5 != 0).where("not training").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    scores = toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 3 != 1).where("not training").join(labels, "doc_id")
    rate = {r["toxic"]: r["rate"] for r in scores.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.85 and rate[0] < 0.05


def test_language_of_odd_texts(spark):
    docs = _docs(spark, [*ODD, "123 456"])
    rows = {r["doc_id"]: r["lang_pred"] for r in language_id.document_languages(docs, F.lit(True)).collect()}
    assert [rows[i] for i in (0, 1, 2, 3, 7, 9)] == ["und", "und", "und", "en", "und", "und"]


def test_page_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
    <div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First   <b>part</b>,
    &eacute;.<p>Second.</p><div class="comments"><p>Nice!</p></div><script>"</p>"</script></article>
    <aside>More</aside><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "A & B\n\nFirst part, é.\n\nSecond."
    body = "".join(f"<p>{_text(i, 40)}</p>" for i in range(4))
    plain = f"<div><a href=a>Menu entry</a></div><div><a href=b>Other</a></div><div>{body}</div><div><a href=c>Next</a></div>"
    assert main_text.main_text(plain) == "\n\n".join(_text(i, 40) for i in range(4))
    assert [main_text.main_text(x) for x in (None, "", "<", "<p></p>")] == ["", "", "<", ""]


def test_secrets():
    key = bytes([0x30, 0x25, 2, 1, 0, 4, 32]) + bytes(range(32))
    encoded = base64.b64encode(key).decode()
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    signed = f"{head}.eyJzdWIiOiIxIn0.{'s' * 43}"
    text = f"é ToKen = 'abc123' secret=token:abcdef AKIA{'A' * 16} {'0f' * 12} {encoded} {signed} {'Q' * 60}"
    kinds = [k for _, _, k in secret_scan.secret_spans(text)]
    assert kinds == ["assign", "access", "hex", "key", "signed"]
    assert text[slice(*secret_scan.secret_spans(text)[0][:2])] == "ToKen = 'abc123"
    assert not secret_scan.is_private_key(key[:-1]) and all(not secret_scan.secret_spans(t) for t in ODD)


def _der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body).to_bytes(2, "big")
    return bytes([tag]) + (size[1:] if len(body) < 128 else b"\x81" + size[1:] if size[0] == 0 else b"\x82" + size) + body


def test_armoured_private_keys():
    """Keys made of counted bytes, wrapped as files hold them: no real key is among them."""
    def number(n: int) -> bytes:
        return _der(2, bytes(i % 127 + 1 for i in range(n)))
    def string(data: bytes) -> bytes:
        return len(data).to_bytes(4, "big") + data
    rsa = _der(0x30, _der(2, b"\0"), number(257), _der(2, b"\1\0\1"), number(256), *[number(129)] * 2, *[number(128)] * 3)
    ec = _der(0x30, _der(2, b"\1"), _der(4, bytes(range(32))), _der(0xA0, _der(6, b"\x2a\x86\x48\xce\x3d\3\1\7")))
    wrapped = _der(0x30, _der(2, b"\0"), _der(0x30, _der(6, b"\x2a\x86\x48\x86\xf7\x0d\1\1\1"), b"\5\0"), _der(4, rsa))
    openssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(bytes(51)) + string(bytes(139))
    for name, key in (("RSA ", rsa), ("EC ", ec), ("", wrapped), ("OPENSSH ", openssh)):
        code = base64.b64encode(key).decode()
        for width, end in ((64, "\n"), (70, "\r\n"), (76, "\n    "), (64, "\\n"), (len(code) - 3, "\n")):
            body = end.join(code[i:i + width] for i in range(0, len(code), width))
            for text in (f"My key:{end}-----BEGIN {name}PRIVATE KEY-----{end}{body}{end}-----END {name}PRIVATE KEY-----{end}",
                         f"the key{end}{body}{end}ends here"):
                found = [text[a:b] for a, b, kind in secret_scan.secret_spans(text) if kind == "key"]
                assert found == [body], (name, width, end)
    public = base64.encodebytes(_der(0x30, number(257), _der(2, b"\1\0\1"))).decode()
    assert not secret_scan.secret_spans(f"-----BEGIN RSA PUBLIC KEY-----\n{public}-----END RSA PUBLIC KEY-----")


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _personal(text):
    out = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            double = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256
                    or kind == "card" and 12 <= len(digits) <= 19 and sum(double) % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), rank, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(out)]


def test_personal_data(spark):
    chance = random.Random(5)
    parts = ["a@b.c", "_x@d.e", "1.2.3.4", "255.0.0.256", "4111 1111 1111 1111", "+1 (212) 555-0100", " ", ".", "é", "🙂", "9"]
    texts = [*ODD, "a" * 30_000 + "@", "call 212-555-0199 today"] + ["".join(chance.choices(parts, k=12)) for _ in range(300)]
    docs = _docs(spark, texts)
    for r in personal_data.find_personal_data(docs).collect():
        assert [tuple(s) for s in r["spans"] if s["kind"] != "number"] == _personal(texts[r["doc_id"]])
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs).collect()}
    assert [clean[i] for i in range(len(ODD))] == ODD
    assert personal_data.without_personal_data(docs).columns == docs.columns


def test_sample_bounds_copies(spark):
    rows = [("the same text", 1)] * 500 + [(f"text {i}", i % 2) for i in range(40)]
    found = labelled_sample(spark.createDataFrame(rows, "text string, label int"), "label", 10_000).collect()
    assert sum(r["text"] == "the same text" for r in found) == MOST_COPIES
    assert sorted(r["text"] for r in found if r["text"] != "the same text") == sorted(f"text {i}" for i in range(40))
