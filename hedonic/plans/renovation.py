"""What is a renovation worth?

Priced sale records get an imputed renovation year (unknown years take the
latest build year among priced records) and a 0/1 ``IsRenovated`` flag; the
cohorts are then compared overall, per zipcode, per construction decade, and
for other yes/no traits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import col, flag
from hedonic.operators.cohorts import cohort_comparison_by, cohort_difference, cohort_stats
from hedonic.operators.records import sale_records, with_renovation_flag
from hedonic.sources.tables import SALE_COLUMNS, read_table


def renovation_records(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Priced, de-duplicated records with imputed ``yr_renovated`` and ``IsRenovated``.

    ``columns`` narrows the records before the de-duplication shuffle; the
    imputation needs price, yr_built and yr_renovated, which are always kept.
    """
    needed = None
    if columns is not None:
        needed = list(dict.fromkeys([*columns, "price", "yr_built", "yr_renovated"]))
    return with_renovation_flag(sale_records(sales, needed), max_from=sales)


def renovation_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of price for renovated (1) and not
    renovated (0) houses, one row per flag value present."""
    recs = renovation_records(read_table(spark, root, "house_sales"), [])
    return cohort_stats(recs, "IsRenovated", "price")


def renovation_price_difference(spark: SparkSession, root: str) -> DataFrame:
    """One row: renovated mean, other mean, their difference and the difference
    as a percentage of the other mean."""
    recs = renovation_records(read_table(spark, root, "house_sales"), [])
    return cohort_difference(recs, "IsRenovated", "price")


def renovation_impact_by_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """Renovated versus not renovated counts and means within each zipcode; the
    imputation year stays global."""
    recs = renovation_records(read_table(spark, root, "house_sales"), ["zipcode"])
    return cohort_comparison_by(recs, [col("zipcode")])


def renovation_impact_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Renovated versus not renovated counts and means per construction decade."""
    recs = renovation_records(read_table(spark, root, "house_sales"), [])
    decade = (col("yr_built") - F.pmod(col("yr_built"), F.lit(10))).alias("decade")
    return cohort_comparison_by(recs, [decade])


FLAG_TRAITS = ["renovated", "waterfront", "view", "basement"]


def feature_flag_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics with and without each yes/no trait (renovated,
    waterfront, a view, a basement): one row per trait and flag value present.

    All eight cohorts come out of one global aggregation with conditional
    aggregates, so the records are scanned once and never multiplied.
    """
    recs = renovation_records(read_table(spark, root, "house_sales"),
                              ["waterfront", "view", "sqft_basement"])
    flags = {
        "renovated": col("IsRenovated"),
        "waterfront": flag(col("waterfront") > 0),
        "view": flag(col("view") > 0),
        "basement": flag(col("sqft_basement") > 0),
    }
    price = col("price")
    aggs, cells = [], []
    for t in FLAG_TRAITS:
        for v in (0, 1):
            p = F.when(flags[t] == v, price)
            i = len(cells)
            aggs += [F.count(p).alias(f"n{i}"), F.avg(p).alias(f"a{i}"), F.stddev_samp(p).alias(f"s{i}")]
            cells.append((t, v))
    wide = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("flag"), F.lit(v).alias("flag_value"),
                              F.col(f"n{i}").alias("n_sales"), F.col(f"a{i}").alias("avg_price"),
                              F.col(f"s{i}").alias("price_stddev"))
                     for i, (t, v) in enumerate(cells)])
    return wide.select(F.inline(rows)).where(F.col("n_sales") > 0)


RENOVATION_PRICE_IMPACT_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
m AS (SELECT max(yr_built) AS my FROM recs),
prep AS (
  SELECT price, CASE WHEN coalesce(yr_renovated, m.my) > yr_built THEN 1 ELSE 0 END AS IsRenovated
  FROM recs, m)
SELECT IsRenovated, avg(price) AS AveragePrice, stddev_samp(price) AS PriceStdDev
FROM prep GROUP BY IsRenovated
"""

RENOVATION_IMPACT_BY_ZIPCODE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
m AS (SELECT max(yr_built) AS my FROM recs),
prep AS (
  SELECT zipcode, price,
         CASE WHEN coalesce(yr_renovated, m.my) > yr_built THEN 1 ELSE 0 END AS f
  FROM recs, m)
SELECT zipcode,
       count(*) FILTER (WHERE f = 1) AS n_renovated,
       count(*) FILTER (WHERE f = 0) AS n_not_renovated,
       avg(price) FILTER (WHERE f = 1) AS renovated_avg,
       avg(price) FILTER (WHERE f = 0) AS not_renovated_avg,
       avg(price) FILTER (WHERE f = 1) - avg(price) FILTER (WHERE f = 0) AS price_difference
FROM prep GROUP BY zipcode
"""

RENOVATION_IMPACT_BY_DECADE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
m AS (SELECT max(yr_built) AS my FROM recs),
prep AS (
  SELECT yr_built - (yr_built % 10) AS decade, price,
         CASE WHEN coalesce(yr_renovated, m.my) > yr_built THEN 1 ELSE 0 END AS f
  FROM recs, m)
SELECT CAST(decade AS INTEGER) AS decade,
       count(*) FILTER (WHERE f = 1) AS n_renovated,
       count(*) FILTER (WHERE f = 0) AS n_not_renovated,
       avg(price) FILTER (WHERE f = 1) AS renovated_avg,
       avg(price) FILTER (WHERE f = 0) AS not_renovated_avg,
       avg(price) FILTER (WHERE f = 1) - avg(price) FILTER (WHERE f = 0) AS price_difference
FROM prep GROUP BY decade
"""

RENOVATION_PRICE_DIFFERENCE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
m AS (SELECT max(yr_built) AS my FROM recs),
prep AS (
  SELECT price, CASE WHEN coalesce(yr_renovated, m.my) > yr_built THEN 1 ELSE 0 END AS f
  FROM recs, m),
s AS (SELECT avg(price) FILTER (WHERE f = 1) AS r, avg(price) FILTER (WHERE f = 0) AS nr FROM prep)
SELECT r AS renovated_avg, nr AS not_renovated_avg, r - nr AS price_difference,
       CASE WHEN nr <> 0 THEN 100 * (r - nr) / nr END AS difference_pct
FROM s
"""

FEATURE_FLAG_PRICE_IMPACT_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
m AS (SELECT max(yr_built) AS my FROM recs),
prep AS (
  SELECT price,
         CASE WHEN coalesce(yr_renovated, m.my) > yr_built THEN 1 ELSE 0 END AS renovated,
         CASE WHEN waterfront > 0 THEN 1 ELSE 0 END AS waterfront,
         CASE WHEN "view" > 0 THEN 1 ELSE 0 END AS "view",
         CASE WHEN sqft_basement > 0 THEN 1 ELSE 0 END AS basement
  FROM recs, m),
long AS (
  SELECT 'renovated' AS flag, renovated AS flag_value, price FROM prep
  UNION ALL SELECT 'waterfront', waterfront, price FROM prep
  UNION ALL SELECT 'view', "view", price FROM prep
  UNION ALL SELECT 'basement', basement, price FROM prep)
SELECT flag, flag_value, count(*) AS n_sales, avg(price) AS avg_price,
       stddev_samp(price) AS price_stddev
FROM long GROUP BY flag, flag_value
"""
