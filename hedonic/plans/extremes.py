"""Which feature combinations have extreme prices?

Sales are de-duplicated by ``sale_id``, grouped by (bedrooms, bathrooms,
sqft_living), and the groups whose mean price lies in the lowest or highest 1%
of all group means are kept, ties at a cutoff included.  The quantiles are over
group means, unweighted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.groups import (HIGH_TAIL, LOW_TAIL, approx_cutoffs, group_mean,
                                      keep_tails, label_tails)
from hedonic.operators.quantiles import nearest_rank_quantiles
from hedonic.operators.records import sale_records
from hedonic.sources.tables import read_table

FEATURE_KEYS = ["bedrooms", "bathrooms", "sqft_living"]


def feature_group_means(sales: DataFrame, keys: list[str] = FEATURE_KEYS) -> DataFrame:
    """Mean price per feature combination over de-duplicated sale records."""
    return group_mean(sale_records(sales, [*keys, "price"]), keys, "price", "avg_price")


def extreme_groups_of(sales: DataFrame) -> DataFrame:
    """Groups in either 1% tail of group means, by the approximate cutoffs."""
    means = feature_group_means(sales)
    low, high = approx_cutoffs(means, "avg_price", LOW_TAIL, HIGH_TAIL)
    return keep_tails(means, low, high)


def extreme_price_groups(spark: SparkSession, root: str) -> DataFrame:
    """Feature combinations whose mean price is in the lowest or highest 1% of
    all combinations' means (approximate cutoffs, relative rank error 0.0001)."""
    return extreme_groups_of(read_table(spark, root, "house_sales"))


def extreme_group_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every feature combination with its mean and a 'low'/'high'/'other' tail
    label -- the data behind the tail scatter chart."""
    means = feature_group_means(read_table(spark, root, "house_sales"))
    low, high = approx_cutoffs(means, "avg_price", LOW_TAIL, HIGH_TAIL)
    return label_tails(means, low, high)


def extreme_price_groups_exact(spark: SparkSession, root: str) -> DataFrame:
    """The tail groups with exact nearest-rank cutoffs (the ``ceil(p*n)``-th mean)."""
    means = feature_group_means(read_table(spark, root, "house_sales"))
    cut = nearest_rank_quantiles(means, "avg_price", {"low": LOW_TAIL, "high": HIGH_TAIL})
    packed = cut.select(F.struct("low", "high")).scalar()
    return keep_tails(means, packed.getField("low"), packed.getField("high"))


def extreme_groups_by_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """Within each zipcode, the feature combinations in that zipcode's 1% tails
    (exact nearest-rank cutoffs per zipcode)."""
    keys = ["zipcode", *FEATURE_KEYS]
    means = feature_group_means(read_table(spark, root, "house_sales"), keys)
    cuts = nearest_rank_quantiles(means, "avg_price", {"low": LOW_TAIL, "high": HIGH_TAIL},
                                  by=["zipcode"])
    cuts = cuts.select(F.col("zipcode").alias("_z"), "low", "high")
    joined = means.join(cuts, means["zipcode"].eqNullSafe(cuts["_z"]), "inner")
    kept = joined.where((F.col("avg_price") <= F.col("low")) | (F.col("avg_price") >= F.col("high")))
    return kept.select(*keys, "avg_price")


# Exact nearest-rank tails of the feature-group means, as a DuckDB query over
# ``house_sales``; the approximate query equals it while the group count is
# small enough for the sketch to be exact.
EXTREME_GROUPS_NEAREST_RANK_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
means AS (
  SELECT bedrooms, bathrooms, sqft_living, avg(price) AS avg_price
  FROM recs GROUP BY ALL),
ranked AS (
  SELECT avg_price, row_number() OVER (ORDER BY avg_price) AS r,
         count(*) OVER () AS n
  FROM means WHERE avg_price IS NOT NULL),
cut AS (
  SELECT max(CASE WHEN r = ceil(0.01 * n) THEN avg_price END) AS lo,
         max(CASE WHEN r = ceil(0.99 * n) THEN avg_price END) AS hi
  FROM ranked)
SELECT m.bedrooms, m.bathrooms, m.sqft_living, m.avg_price
FROM means m, cut
WHERE m.avg_price <= cut.lo OR m.avg_price >= cut.hi
"""

EXTREME_GROUPS_BY_ZIPCODE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
means AS (
  SELECT zipcode, bedrooms, bathrooms, sqft_living, avg(price) AS avg_price
  FROM recs GROUP BY ALL),
ranked AS (
  SELECT zipcode, avg_price,
         row_number() OVER (PARTITION BY zipcode ORDER BY avg_price) AS r,
         count(*) OVER (PARTITION BY zipcode) AS n
  FROM means WHERE avg_price IS NOT NULL),
cut AS (
  SELECT zipcode,
         max(CASE WHEN r = ceil(0.01 * n) THEN avg_price END) AS lo,
         max(CASE WHEN r = ceil(0.99 * n) THEN avg_price END) AS hi
  FROM ranked GROUP BY zipcode)
SELECT m.zipcode, m.bedrooms, m.bathrooms, m.sqft_living, m.avg_price
FROM means m JOIN cut ON m.zipcode IS NOT DISTINCT FROM cut.zipcode
WHERE m.avg_price <= cut.lo OR m.avg_price >= cut.hi
"""
