"""Ranked search against plain Python over whole texts."""

from __future__ import annotations

import math
import re
from collections import Counter

from hedonic.llm import ranked_search
from hedonic.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def _expected(docs, items, most=10):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    documents, length = len(counted), sum(c.total() for _, c in counted)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * documents // length
            score = 0
            for term in _terms(text):
                holding = sum(term in other for _, other in counted)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)}
    return rows


def test_equals_scoring_every_document(spark):
    words = "Ärger über Tee; tea TEA sea-salt x1 the the of end. sea, tee".split(" ")
    docs = [(i, " ".join(words[(i * j) % len(words)] for j in range(1, 3 + i % 23))) for i in range(300)]
    docs += [(900, "tea " * 5000), (901, None), (902, ""), (903, "... !"), (904, "tea"), (905, "tea")]
    items = [(1, "tea"), (2, "The sea, the SEA and salt"), (3, "über ärger Ärger"), (4, None), (5, "unheard"),
             (6, "x1 end of tee"), (6, "salt")]
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                           spark.createDataFrame(items + items[:1], "item_id long, text string"))
    got = [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(docs, items)


def test_blocks_of_queries_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(6)], "item_id long, text string")
    at_once = sorted(map(tuple, best_documents(docs, items).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 3)
    assert sorted(map(tuple, best_documents(docs, items).collect())) == at_once


def test_odd_tables(spark):
    """No documents, no queries, ids of another type, null and repeated ids, other columns."""
    docs = spark.createDataFrame([("b", "tea", 1), (None, "tea", 2), ("b", "tea", 1)], "doc_id string, text string, score int")
    items = spark.createDataFrame([(None, "tea sea", 5)], "item_id string, text string, rank int")
    found = best_documents(docs.where("false"), items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and not found.collect()
    assert not best_documents(docs, items.where("false")).collect()
    more = docs.unionByName(spark.createDataFrame([("c", "salt", 1)] * 5, docs.schema))
    assert [(r.item_id, r["rank"], r.doc_id) for r in best_documents(more, items).orderBy("rank").collect()] == [
        (None, 1, "b"), (None, 2, "b"), (None, 3, None)]
