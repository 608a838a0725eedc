"""Pearson correlations in two aggregations, whatever the number of features.

Pass one is a small eager aggregate: count, mean, minimum and maximum of each
column (over the rows where its partner is known, when either side can be
null).  Its result is a few numbers per column and is all that reaches the
driver.  Pass two is one aggregate of centred cross-product sums with those
means as literals -- never one job per feature -- and again one row of sums is
fetched, from which the correlations follow.  Centring keeps sums of
large values (years, coordinates) from cancelling, and a column whose minimum
equals its maximum has zero variance exactly, so its correlation is null
rather than rounding noise.

Grouped correlations (one per zipcode, say) cannot use global means, so they
use Spark's covariance and deviation aggregates, which merge the moments with
the stable pairwise update in a single grouped pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col, pearson

Side = tuple[str, "str | None"]


def pearson_pass(df: DataFrame, pairs: Sequence[tuple[str, str]],
                 shift_from: DataFrame | None = None) -> list[tuple[float | None, int]]:
    """For each pair its correlation (within [-1, 1]; none for fewer than two
    complete rows or a zero-variance side) and the number of rows where both are
    known.

    ``shift_from`` may be the same rows before de-duplication: the shift only has
    to be near the mean (the second pass corrects for it exactly) and minimum
    and maximum do not change under repeated rows, so the first pass can skip
    the de-duplication shuffle.
    """
    nullable = {f.name: f.nullable for f in df.schema.fields}
    sides: dict[Side, int] = {}

    def side(c: str, partner: str) -> Side:
        key = (c, partner if (nullable[c] or nullable[partner]) else None)
        sides.setdefault(key, len(sides))
        return key

    keyed = [(side(a, b), side(b, a)) for a, b in pairs]

    def raw(key: Side) -> Column:
        c, partner = key
        v = col(c).cast("double")
        return v if partner is None else F.when(col(partner).isNotNull(), v)

    stats = []
    for key, i in sides.items():
        v = raw(key)
        stats += [F.avg(v).alias(f"m{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    first = (shift_from if shift_from is not None else df).agg(*stats).first()
    shift = {k: first[f"m{i}"] or 0.0 for k, i in sides.items()}
    const = {k: first[f"lo{i}"] is None or first[f"lo{i}"] == first[f"hi{i}"]
             for k, i in sides.items()}

    sums: list[Column] = []
    names: dict[tuple, str] = {}

    def add(key: tuple, expr: Column) -> str:
        if key not in names:
            names[key] = f"s{len(names)}"
            sums.append(expr.alias(names[key]))
        return names[key]

    places = []
    for (a, b), (ka, kb) in zip(pairs, keyed):
        partial = ka[1] is not None or kb[1] is not None
        da, db = (col(c).cast("double") - F.lit(shift[k]) for c, k in ((a, ka), (b, kb)))
        if partial:
            both = col(a).isNotNull() & col(b).isNotNull()
            da, db = F.when(both, da), F.when(both, db)
        scope = (a, b) if partial else None
        places.append((
            add(("n", scope), F.count(da) if partial else F.count(F.lit(1))),
            add(("s", ka, scope), F.sum(da)), add(("s", kb, scope), F.sum(db)),
            add(("ss", ka, scope), F.sum(da * da)), add(("ss", kb, scope), F.sum(db * db)),
            add(("ab", ka, kb, scope), F.sum(da * db))))
    total = df.agg(*sums).first().asDict()

    out = []
    for (ka, kb), names_of_pair in zip(keyed, places):
        n, sa, sb, saa, sbb, sab = (total[name] for name in names_of_pair)
        found = None
        if n >= 2 and not (const[ka] or const[kb]):
            var_a, var_b = saa - sa * sa / n, sbb - sb * sb / n
            if var_a > 0 and var_b > 0:
                found = max(-1.0, min(1.0, (sab - sa * sb / n) / math.sqrt(var_a * var_b)))
        out.append((found, n))
    return out


def target_correlations(df: DataFrame, target: str, features: Sequence[str],
                        by: Sequence[str] = (), shift_from: DataFrame | None = None) -> DataFrame:
    """``(by..., Feature, Correlation)``: Pearson correlation of each feature with
    ``target`` over all rows (per group of ``by``).

    Null when either side has zero variance or there are fewer than two rows.
    """
    if not by:
        found = pearson_pass(df, [(target, f) for f in features], shift_from)
        return df.sparkSession.createDataFrame(
            [(f, c) for f, (c, _) in zip(features, found)], "Feature string, Correlation double")
    aggs = [pearson(target, f).alias(f"c{i}") for i, f in enumerate(features)]
    wide = df.groupBy(*[col(b) for b in by]).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("Feature"), F.col(f"c{i}").alias("Correlation"))
                      for i, f in enumerate(features)])
    return wide.select(*[col(b) for b in by], F.inline(pairs))


def complete_pair_correlations(df: DataFrame, target: str, features: Sequence[str],
                               shift_from: DataFrame | None = None) -> DataFrame:
    """Like :func:`target_correlations`, but each feature only over rows where it
    and the target are known, with that row count as ``n_pairs``."""
    found = pearson_pass(df, [(target, f) for f in features], shift_from)
    return df.sparkSession.createDataFrame(
        [(f, c, n) for f, (c, n) in zip(features, found)], "Feature string, Correlation double, n_pairs long")


def correlation_matrix(df: DataFrame, columns: Sequence[str],
                       shift_from: DataFrame | None = None) -> DataFrame:
    """``(feature_a, feature_b, correlation)`` for every unordered pair of distinct
    columns, ``feature_a`` first in byte order."""
    names = sorted(columns, key=lambda s: s.encode("utf-8"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    found = pearson_pass(df, pairs, shift_from)
    return df.sparkSession.createDataFrame(
        [(a, b, c) for (a, b), (c, _) in zip(pairs, found)],
        "feature_a string, feature_b string, correlation double")


def rank_by_correlation(df: DataFrame, by: Sequence[str] = (), value: str = "Correlation",
                        name_col: str = "Feature", rank_name: str = "rank") -> DataFrame:
    """Rank rows by signed ``value`` descending, nulls last, ties by name, from 1.

    The ranked table has one row per feature (per group), so each window
    partition is bounded by the number of features.
    """
    # Mathematically equal correlations can differ in the last bits; ordering
    # on 12 decimals lets such ties fall back to the name, as intended.
    order = (F.desc_nulls_last(F.round(value, 12)), F.asc(name_col))
    w = Window.partitionBy(*[col(b) for b in by]).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w))
