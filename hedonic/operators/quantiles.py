"""Exact nearest-rank quantiles that scale: a sketch narrows, counts decide.

The ``p``-quantile by nearest rank is the ``ceil(p * n)``-th smallest value.
Sorting a whole column (or a whole group) into one task to find it does not
scale, and ``percentile_disc`` keeps every distinct value of a group in one
aggregation buffer.  Instead:

1. one aggregation per group gives ``n`` and approximate quantiles at
   ``p - 2e`` and ``p + 2e`` (``e`` the sketch's relative rank error), a bracket
   that holds rank ``ceil(p * n)``;
2. a second aggregation counts the values below and up to the bracket, which
   checks the bracket exactly (a group whose bracket fails falls back to its
   whole range, so the result is exact in every case);
3. only the values inside the bracket -- about ``4 e n`` of them -- are counted
   per distinct value, and a running sum over that short list picks the value
   whose cumulative count reaches the wanted rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col

DEFAULT_ACCURACY = 10_000


def nearest_rank_quantiles(df: DataFrame, value: str | Column, probs: Mapping[str, float],
                           by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY,
                           count_name: str = "n") -> DataFrame:
    """Exact nearest-rank quantiles of the non-null ``value`` per group of ``by``.

    Returns one row per group with at least one non-null value: the ``by``
    columns, ``count_name`` (the number of non-null values) and one double
    column per entry of ``probs``.  With ``by`` empty there is at most one row.

    ``by`` takes keys from a bounded list, such as calendar months or five-digit
    zipcodes: the few numbers kept for each are broadcast, so that the values of a
    group that holds much of the table are never shuffled to one place.
    """
    names = list(probs)
    ps = [float(probs[k]) for k in names]
    m = len(ps)
    eps = 1.0 / accuracy
    g = [f"_g{i}" for i in range(len(by))]
    vals = (df.select(*[col(b).alias(a) for b, a in zip(by, g)], col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull()))

    lo_p = [max(p - 2 * eps, 0.0) for p in ps]
    hi_p = [min(p + 2 * eps, 1.0) for p in ps]
    summary = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_q"))
    rank_exprs = [F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(p))).cast("long") for p in ps]
    summary = summary.select(
        *g, "_n",
        F.array(*rank_exprs).alias("_k"),
        F.slice("_q", 1, m).alias("_lo"),
        F.slice("_q", m + 1, m).alias("_hi"))

    def attach(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
        if not g:
            packed = right.select(F.struct(*cols).alias("_s")).scalar()
            return left.select("*", *[packed.getField(c).alias(c) for c in cols])
        r = right.select(*[F.col(a).alias(f"_r{a}") for a in g], *cols)
        cond = [left[a].eqNullSafe(r[f"_r{a}"]) for a in g]
        return left.join(F.broadcast(r), cond, "inner").drop(*[f"_r{a}" for a in g])

    # Pass 2: validate each bracket by exact counts.
    with_bounds = attach(vals, summary, ["_n", "_k", "_lo", "_hi"])
    counts = with_bounds.groupBy(*g).agg(
        F.first("_n").alias("_n"), F.first("_k").alias("_k"),
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        *[F.count(F.when(F.col("_v") < F.col("_lo")[i], 1)).alias(f"_below{i}") for i in range(m)],
        *[F.count(F.when(F.col("_v") <= F.col("_hi")[i], 1)).alias(f"_upto{i}") for i in range(m)])
    ok = [(F.col(f"_below{i}") < F.col("_k")[i]) & (F.col("_k")[i] <= F.col(f"_upto{i}")) for i in range(m)]
    inf = F.lit(math.inf)
    bounds = counts.select(
        *g, "_n",
        F.array(*[F.when(ok[i], F.col("_lo")[i]).otherwise(-inf) for i in range(m)]).alias("_elo"),
        F.array(*[F.when(ok[i], F.col("_hi")[i]).otherwise(inf) for i in range(m)]).alias("_ehi"),
        F.array(*[(F.col("_k")[i] - F.when(ok[i], F.col(f"_below{i}")).otherwise(0)).cast("long")
                  for i in range(m)]).alias("_need"))

    # Pass 3: distinct values inside each bracket, with their multiplicities.
    inside = attach(vals, bounds, ["_elo", "_ehi", "_need"])
    inside = inside.select(
        *g, "_v", "_need",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(m - 1)),
                           lambda i: (F.col("_v") >= F.col("_elo")[i]) & (F.col("_v") <= F.col("_ehi")[i])
                           )).alias("_i"))
    per_value = inside.groupBy(*g, "_i", "_v").agg(
        F.count(F.lit(1)).alias("_c"), F.first(F.col("_need")[F.col("_i")]).alias("_need"))
    w = (Window.partitionBy(*g, "_i").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (per_value.withColumn("_cum", F.sum("_c").over(w))
              .groupBy(*g, "_i")
              .agg(F.min(F.when(F.col("_cum") >= F.col("_need"), F.col("_v"))).alias("_q")))
    wide = picked.groupBy(*g).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(names[i]) for i in range(m)])

    if g:
        wide = wide.select(*[F.col(a).alias(f"_w{a}") for a in g], *names)
        cond = [bounds[a].eqNullSafe(wide[f"_w{a}"]) for a in g]
        out = bounds.select(*g, "_n").join(wide, cond, "left")
    else:
        packed = wide.select(F.struct(*names).alias("_s")).scalar()
        out = bounds.select("_n", *[packed.getField(c).alias(c) for c in names])
    return out.select(*[F.col(a).alias(b) for a, b in zip(g, by)],
                      F.col("_n").alias(count_name), *names)
