"""Iterative sigma clipping per group, as a loop of distributed aggregations.

Each pass computes the mean ``m`` and sample deviation ``s`` of the values a
group still keeps and drops those with ``|v - m| > k * s``; a group stops when
a pass removes nothing (or ``s`` is null or 0).  Because every pass keeps an
interval around the mean, the kept set after pass ``t`` is exactly the values
passing all conditions so far, so the state carried between passes is tiny:
per group, the list of ``(m, s)`` of the passes that ran.  The values
themselves are first collapsed to ``(group, value, multiplicity)``, so repeated
prices cost nothing, and no group is ever gathered into one task: each pass is
a grouped aggregation with map-side partial sums.  Groups come from a bounded
list, such as zipcodes, so their state is broadcast to the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import col


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise to the reliable checkpoint folder (never a local one)."""
    return df.checkpoint(eager=True)


def sigma_clip(df: DataFrame, group: str, value: str, k: float = 3.0) -> DataFrame:
    """Per group with at least one value: ``n_kept``, ``n_removed``,
    ``iterations`` (passes that removed something), ``trimmed_mean`` and
    ``trimmed_stddev`` of the values finally kept."""
    spark: SparkSession = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from hedonic.session import checkpoint_root
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    values = (df.select(col(group).alias("g"), col(value).cast("double").alias("v"))
              .where(F.col("v").isNotNull())
              .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")))
    values = _cut_lineage(values)

    cond_type = "array<struct<m:double,s:double>>"
    state = (values.groupBy("g").agg(F.sum("c").alias("n_all"), F.min("v").alias("m"))
             .select("g", "n_all", F.array().cast(cond_type).alias("conds"),
                     F.lit(None).cast("long").alias("n_prev"), F.lit(False).alias("done"),
                     "m", F.lit(None).cast("double").alias("s"),
                     F.lit(0).alias("iterations")))
    state = _cut_lineage(state)

    while state.where(~F.col("done")).limit(1).count() > 0:
        active = state.where(~F.col("done")).select(F.col("g").alias("ag"), "conds", F.col("m").alias("shift"))
        kept = (values.join(F.broadcast(active), values["g"].eqNullSafe(active["ag"]), "inner")
                .where(F.forall("conds", lambda x: F.abs(F.col("v") - x.getField("m")) <= k * x.getField("s"))))
        # Sums about the previous pass's mean (the least value at first): one aggregation per
        # pass, and centring near the mean keeps the squares from cancelling.
        d = F.col("v") - F.coalesce(F.col("shift"), F.lit(0.0))
        sums = kept.groupBy("g").agg(
            F.sum("c").alias("n"), F.sum(F.col("c") * d).alias("s1"),
            F.sum(F.col("c") * d * d).alias("s2"), F.first("shift").alias("sh"))
        dev = sums.select(
            F.col("g").alias("sg"), "n",
            (F.coalesce(F.col("sh"), F.lit(0.0)) + F.col("s1") / F.col("n")).alias("mn"),
            F.when(F.col("n") > 1, F.sqrt(F.greatest(
                (F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / (F.col("n") - 1),
                F.lit(0.0)))).alias("sd"))
        nxt = state.join(dev, state["g"].eqNullSafe(dev["sg"]), "left")
        removed_before = F.col("n_prev").isNotNull() & (F.col("n") < F.col("n_prev"))
        finished = ~F.col("done") & F.col("n_prev").isNotNull() & (F.col("n") == F.col("n_prev"))
        stop_now = ~F.col("done") & (F.col("sd").isNull() | (F.col("sd") == 0))
        state = nxt.select(
            "g", "n_all",
            F.when(F.col("done"), F.col("conds"))
             .otherwise(F.concat("conds", F.array(F.struct(F.col("mn").alias("m"), F.col("sd").alias("s")))))
             .alias("conds"),
            F.when(F.col("done"), F.col("n_prev")).otherwise(F.col("n")).alias("n_prev"),
            (F.col("done") | finished | stop_now).alias("done"),
            F.when(F.col("done"), F.col("m")).otherwise(F.col("mn")).alias("m"),
            F.when(F.col("done"), F.col("s")).otherwise(F.col("sd")).alias("s"),
            (F.col("iterations") + F.when(~F.col("done") & removed_before, 1).otherwise(0))
            .cast("int").alias("iterations"))
        state = _cut_lineage(state)

    return state.select(
        F.col("g").alias(group), F.col("n_prev").alias("n_kept"),
        (F.col("n_all") - F.col("n_prev")).alias("n_removed"), "iterations",
        F.col("m").alias("trimmed_mean"), F.col("s").alias("trimmed_stddev"))
