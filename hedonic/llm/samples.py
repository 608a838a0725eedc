"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_COPIES = 20
_STEPS = 1_000_000


def labelled_sample(docs: DataFrame, label: str, most: int, marks: DataFrame | None = None) -> DataFrame:
    """``text`` and ``label`` of about ``most`` rows of ``docs`` for each value of ``label``, or all there are.

    The labels are a column of ``docs``, or of ``marks``, which names documents by
    ``doc_id``.  Rows are chosen by a hash of their text, so the choice is the same
    whenever it is made.  A text with the same label comes ``MOST_COPIES`` times at most,
    so one that a third of all rows share can't swell the sample.

    Only hashes are joined and counted; texts stay where they are until they are chosen.
    Every task gets one row count per value of ``label`` and the hashes of the sample.
    """
    place = F.xxhash64("text").alias("place")
    rows = docs.select(label, place) if marks is None else docs.select("doc_id", place).join(marks, "doc_id")
    size = rows.groupBy(label).agg(F.count("*").alias("size"))
    chosen = (rows.join(F.broadcast(size), label)
              .where(F.pmod("place", F.lit(_STEPS)) * F.col("size") < F.lit(most * _STEPS))
              .groupBy("place", label).agg(F.least(F.count("*"), F.lit(MOST_COPIES)).cast("int").alias("copies")))
    texts = docs.select("text", place).join(F.broadcast(chosen), "place").select("text", label, "copies").distinct()
    return texts.select(F.explode(F.array_repeat("text", F.col("copies"))).alias("text"), label)
