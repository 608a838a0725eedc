"""Ordinary least squares from aggregated cross-products.

The data never leaves the executors: one aggregation gives the means, a second
one gives the centred cross-product matrix ``X'X`` and vector ``X'y`` (a
``k x k`` summary, ``k`` the number of features).  Only that summary reaches the
driver, where the small system is solved.  Centring removes the intercept from
the system and keeps sums of large values (years, square feet) from cancelling;
scaling by the diagonal and a least-squares solve cope with collinear or
constant features (their coefficients come out as the minimum-norm solution,
which reaches the same minimal squared error).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import col


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    intercept: float | None
    coefficients: tuple[float, ...]
    n_train: int

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        """``(term, coefficient)`` rows: 'intercept' then one per feature; no rows
        when the model was fitted on no records."""
        schema = T.StructType([T.StructField("term", T.StringType()),
                               T.StructField("coefficient", T.DoubleType())])
        if self.intercept is None:
            return spark.createDataFrame([], schema)
        rows = [("intercept", float(self.intercept))]
        rows += [(f, float(c)) for f, c in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, schema)


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> LinearModel:
    """Fit ``target = intercept + sum(coef * feature)`` by least squares."""
    feats = list(features)
    k = len(feats)
    xs = [col(f).cast("double") for f in feats]
    y = col(target).cast("double")
    first = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
                   *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    n = int(first["n"])
    if n == 0:
        return LinearModel(tuple(feats), None, tuple(), 0)
    my = float(first["my"])
    means = [float(first[f"m{i}"]) for i in range(k)]
    cx = [x - F.lit(m) for x, m in zip(xs, means)]
    cy = y - F.lit(my)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = df.agg(*[F.sum(cx[i] * cx[j]).alias(f"g{i}_{j}") for i, j in pairs],
                  *[F.sum(cx[i] * cy).alias(f"b{i}") for i in range(k)]).first()
    gram = np.zeros((k, k))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = float(sums[f"g{i}_{j}"] or 0.0)
    rhs = np.array([float(sums[f"b{i}"] or 0.0) for i in range(k)])
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    scaled = gram / np.outer(scale, scale)
    sol, *_ = np.linalg.lstsq(scaled, rhs / scale, rcond=1e-12)
    coef = sol / scale
    intercept = my - float(np.dot(coef, means))
    return LinearModel(tuple(feats), intercept, tuple(float(c) for c in coef), n)


def predict(df: DataFrame, model: LinearModel, name: str = "predicted_price") -> DataFrame:
    """Add the model's prediction as a built-in linear expression (no UDF)."""
    if model.intercept is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    expr = F.lit(model.intercept)
    for f, c in zip(model.features, model.coefficients):
        expr = expr + F.lit(c) * col(f).cast("double")
    return df.withColumn(name, expr)
