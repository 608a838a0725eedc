"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.llm.tables import kept


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the least node around it.

    ``edges`` point from the greater node ``a`` to the lesser one ``b``.  With
    ``both_ways`` only the greater neighbours move, else the lesser ones and the
    node itself do.
    """
    around = edges
    if both_ways:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    met = around.join(least, "a")
    if both_ways:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a``, ``b``, of one
    orderable type): rows (``node``, ``root``), root being its least node.

    Alternates two steps that turn any graph into stars within about log(n)
    turns; each turn works on edges only, so a node with very many neighbours
    is combined before it is shuffled.  Edges with a null end or from a node to
    itself are ignored.
    """
    now = kept(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
        now = kept(_stars(_stars(now, True), False), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
