"""The corpus queries over stored tables, and the pipeline, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import tiktoken

import corpus_pipeline
from hedonic.llm import queries
from hedonic.llm.byte_pairs import SPLIT


def _digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)).encode()).hexdigest()


def _luhn(digits):
    total = sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits)))
    return total % 10 == 0


def _spans(text, kinds):
    return [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, right)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text) if right(m)]


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+",
             lambda m: 12 <= len(re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(re.sub("[^0-9]", "", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}


def _check_spans(found, texts, kinds):
    assert len(found) == len(texts)
    for row in found:
        spans = _spans(texts[row.doc_id] or "", kinds)
        assert row.base_sha256 == _digest(spans), row.doc_id
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[2] == k for s in spans) for k in kinds]
        assert {f"{k}:{a}:{b}" for a, _, k, b in spans} <= set(row.spans.split(","))


def test_base_spans(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    _check_spans(queries.document_secrets(spark, root).collect(), texts, SECRETS)
    _check_spans(queries.document_personal_data(spark, root).collect(), texts, PERSONAL)


def test_tokens_equal_the_public_tokenizer(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    for row in queries.document_tokens(spark, root).collect():
        ids = plain.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_models_mark_held_out_documents_and_predict_them(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    language = {r.doc_id: r.lang for r in docs.collect()}
    found = queries.document_language(spark, root).collect()
    assert {r.doc_id for r in found if r.held_out} == {d for d in language if zlib.crc32(str(d).encode()) % 5 == 0}
    judged = [r.lang_pred == language[r.doc_id] for r in found if r.held_out and language[r.doc_id] and r.lang_pred != "und"]
    assert sum(judged) >= 0.95 * len(judged)


def test_pipeline_keeps_clean_rows_and_drops_copies(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    now, sizes = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, root)
        assert now.columns == docs.columns, name
        sizes.append(now.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert corpus_pipeline.run(spark, root).count() == sizes[-1]
