"""Filters judge rows by their text: null and repeated ids neither lose nor save any."""

from __future__ import annotations

import random

import pytest

from hedonic.llm.decontamination import without_benchmark_passages
from hedonic.llm.ngram_join import one_of_each_group
from hedonic.llm.quality import without_poor_documents

SCHEMA = "doc_id long, text string, lang string, row string, kept string"


def _text(seed, words=80):
    """Made-up prose, different for each seed."""
    random.seed(seed)
    parts = "ta re min do sal ver ki lo pan est or ul".split()
    return " ".join("".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(words)) + "."


def _docs(spark, texts, ids=(None, 7, 7, None)):
    rows = [(ids[i % len(ids)], text, "en", "r", f"k{i}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _left(found):
    assert found.columns == ["doc_id", "text", "lang", "row", "kept"]
    return sorted(r.kept for r in found.collect())


def test_quality_rules(spark):
    good, poor = [_text(i) for i in range(40)], ["too short", "again and again " * 60, None, ""]
    docs = _docs(spark, good + poor)
    assert _left(without_poor_documents(docs)) == sorted(f"k{i}" for i in range(40))


def test_near_copies(spark):
    texts = [_text(i) for i in range(12)]
    copies = [texts[0], texts[1] + " more", texts[1], texts[2].upper()]
    stay = one_of_each_group(_docs(spark, texts + copies + [None, "", " \n", None]))
    kept = [(r.text, r.kept) for r in stay.collect()]
    assert len(kept) == 12 + 4
    for text in texts:
        same = [t for t, _ in kept if t and t.lower().startswith(text.lower())]
        assert len(same) == 1


def test_decontamination(spark):
    texts = [_text(i) for i in range(12)] + [None]
    item = " ".join(texts[3].split()[20:60])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _left(without_benchmark_passages(_docs(spark, texts), benchmark)) == sorted(
        f"k{i}" for i in range(13) if i != 3)


@pytest.mark.parametrize("keep", [without_poor_documents, one_of_each_group])
def test_no_documents(spark, keep):
    assert _left(keep(_docs(spark, ["x"]).where("false"))) == []


def test_texts_are_not_joined_to_keep_one_of_each_group(spark):
    docs = spark.createDataFrame([(i, f"the same few words and {i % 3}") for i in range(9)], "doc_id long, text string")
    one = one_of_each_group(docs)
    assert sorted(r.doc_id for r in one.collect()) == [0, 1, 2]
    # Names that stay meet the texts while these are gathered; a join would shuffle all texts once more.
    assert "LeftSemi" not in one._jdf.queryExecution().executedPlan().toString()
