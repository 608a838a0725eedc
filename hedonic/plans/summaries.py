"""Table profiles and per-group price summaries of the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import col, sale_month
from hedonic.operators.quantiles import nearest_rank_quantiles
from hedonic.operators.records import sale_records
from hedonic.operators.trimming import sigma_clip
from hedonic.session import scratch_path
from hedonic.sources.tables import read_table
from hedonic.sources.versions import publish

PREVIEW_ROWS = 20
BIN_WIDTH = 50_000.0


def sales_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows as stored (repeats included) and distinct sale records, one row."""
    sales = read_table(spark, root, "house_sales")
    return sales.agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct("sale_id").alias("sale_count"))


def schema_profile(df: DataFrame) -> DataFrame:
    """``(column_name, position, data_type)`` of a DataFrame's columns, with
    Spark's short type names ('bigint', 'int', 'double', 'string', ...)."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("data_type", T.StringType())])
    return df.sparkSession.createDataFrame(rows, schema)


def sales_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """The sales table's columns with their positions and types as stored."""
    return schema_profile(spark.read.parquet(f"{root.rstrip('/')}/house_sales.parquet"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and fraction of every column over all rows as stored (NaN is
    not null); one aggregation for all columns."""
    sales = read_table(spark, root, "house_sales")
    names = sales.columns
    wide = sales.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.when(col(c).isNull(), 1)).alias(f"z{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("null_count"))
                     for i, c in enumerate(names)])
    return wide.select("_rows", F.inline(rows)).select(
        "column_name", "null_count",
        F.try_divide(F.col("null_count").cast("double"), F.when(F.col("_rows") > 0, F.col("_rows")))
        .alias("null_fraction"))


def sales_preview(spark: SparkSession, root: str) -> DataFrame:
    """A quick look at up to 20 sale rows, in no set order (the limit is the feature)."""
    return read_table(spark, root, "house_sales").limit(PREVIEW_ROWS)


def house_sales_dedup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per sale record: repeated deliveries are identical, any copy serves.

    Written as the next version of the table in ``folder``, by default a new one below
    the checkpoint root."""
    records = sale_records(read_table(spark, root, "house_sales"))
    return publish(records, folder or scratch_path(spark, "house_sales_dedup"))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of sale prices in bins of 50,000 dollars (bins with sales only)."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["price"])
    bin_start = (F.floor(F.col("price") / BIN_WIDTH) * BIN_WIDTH).cast("double")
    return (recs.where(F.col("price").isNotNull())
            .groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_sales")))


def price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st percentile, median and 99th percentile of price (relative
    rank error 0.0001), one row per probability."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["price"])
    probs = [0.01, 0.5, 0.99]
    # Asked for half the nominal error: the sketch can land one rank past it.
    q = recs.agg(F.percentile_approx("price", probs, 20_000).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("q").alias("price"))
    return q.where(F.col("q").isNotNull()).select(F.inline(rows))


def zipcode_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per zipcode (rank error
    at most 0.001 of the zipcode's prices; exact below 1,000 prices)."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price"])
    q = (recs.where(F.col("price").isNotNull()).groupBy("zipcode")
         .agg(F.count(F.lit(1)).alias("n_priced"),
              F.percentile_approx("price", [0.1, 0.5, 0.9], 10_000).alias("q")))
    return q.select("zipcode", "n_priced", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def monthly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sales count, mean and exact median price (the ceil(n/2)-th) per sale month."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["date", "price"])
    months = recs.select(sale_month("date").alias("month"), "price")
    counts = months.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count("price").alias("n_priced"),
        F.avg("price").alias("avg_price"))
    med = nearest_rank_quantiles(months, "price", {"median_price": 0.5}, by=["month"])
    med = med.select(F.col("month").alias("_m"), "median_price")
    return (counts.join(med, counts["month"].eqNullSafe(med["_m"]), "left")
            .select("month", "n_sales", "n_priced", "avg_price", "median_price"))


def zipcode_price_summary_of(recs: DataFrame) -> DataFrame:
    """Per zipcode: counts, price statistics and mean price per square foot."""
    ppsf = F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living"))
    return recs.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count("price").alias("n_priced"),
        F.avg("price").alias("avg_price"), F.stddev_samp("price").alias("price_stddev"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg(ppsf).alias("avg_price_per_sqft"))


def zipcode_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and price statistics per zipcode, including price per sq ft."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price", "sqft_living"])
    return zipcode_price_summary_of(recs)


def approx_distinct_houses_by_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """Sales and distinct houses per zipcode.

    Houses are counted exactly, for every zipcode in the same way: equal
    (zipcode, id) pairs are combined before and after one shuffle, so a zipcode
    with very many sales is spread over tasks.
    """
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "id"])
    return (recs.groupBy("zipcode", "id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("zipcode").agg(F.sum("n").alias("n_sales"), F.count("id").alias("approx_houses")))


def trimmed_zipcode_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per zipcode, price mean and spread after repeatedly removing prices more
    than three standard deviations from the mean."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price"])
    return sigma_clip(recs, "zipcode", "price", 3.0)


SALES_ROW_COUNT_SQL = """
SELECT count(*) AS row_count, count(DISTINCT sale_id) AS sale_count FROM house_sales
"""

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS null_count, "
    f"CASE WHEN count(*) > 0 THEN (count(*) - count(\"{c}\")) / count(*) END AS null_fraction "
    f"FROM house_sales"
    for c in ["sale_id", "id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot",
              "floors", "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement",
              "yr_built", "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15"])

HOUSE_SALES_DEDUP_SQL = "SELECT DISTINCT ON (sale_id) * FROM house_sales"

PRICE_DISTRIBUTION_SQL = """
SELECT CAST(50000 * floor(price / 50000) AS DOUBLE) AS bin_start, count(*) AS n_sales
FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales) WHERE price IS NOT NULL
GROUP BY 1
"""

# Nearest-rank quantiles; the sketch is exact at these sizes.
PRICE_QUANTILES_SQL = """
WITH p AS (SELECT price FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales) WHERE price IS NOT NULL),
r AS (SELECT price, row_number() OVER (ORDER BY price) AS k, count(*) OVER () AS n FROM p),
probs AS (SELECT unnest([0.01, 0.5, 0.99]) AS probability)
SELECT probability, (SELECT price FROM r WHERE k = greatest(1, ceil(probability * n))) AS price
FROM probs WHERE (SELECT count(*) FROM p) > 0
"""

ZIPCODE_PRICE_QUANTILES_SQL = """
WITH p AS (SELECT zipcode, price FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales)
           WHERE price IS NOT NULL),
r AS (SELECT zipcode, price, row_number() OVER (PARTITION BY zipcode ORDER BY price) AS k,
             count(*) OVER (PARTITION BY zipcode) AS n FROM p)
SELECT zipcode, max(n) AS n_priced,
       max(CASE WHEN k = ceil(0.1 * n) THEN price END) AS p10,
       max(CASE WHEN k = ceil(0.5 * n) THEN price END) AS p50,
       max(CASE WHEN k = ceil(0.9 * n) THEN price END) AS p90
FROM r GROUP BY zipcode
"""

MONTHLY_PRICE_TREND_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month, price
              FROM house_sales),
r AS (SELECT month, price, row_number() OVER (PARTITION BY month ORDER BY price) AS k,
             count(*) OVER (PARTITION BY month) AS n FROM recs WHERE price IS NOT NULL),
med AS (SELECT month, max(CASE WHEN k = ceil(0.5 * n) THEN price END) AS median_price FROM r GROUP BY month)
SELECT recs.month, count(*) AS n_sales, count(price) AS n_priced, avg(price) AS avg_price,
       any_value(med.median_price) AS median_price
FROM recs LEFT JOIN med ON recs.month = med.month
GROUP BY recs.month
"""

ZIPCODE_PRICE_SUMMARY_SQL = """
SELECT zipcode, count(*) AS n_sales, count(price) AS n_priced, avg(price) AS avg_price,
       stddev_samp(price) AS price_stddev, min(price) AS min_price, max(price) AS max_price,
       avg(CASE WHEN sqft_living > 0 THEN price / sqft_living END) AS avg_price_per_sqft
FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales)
GROUP BY zipcode
"""

DAILY_SALES_SQL = """
SELECT CAST(strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS sale_day, count(*) AS n_sales,
       count(price) AS n_priced, avg(price) AS avg_price
FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales)
GROUP BY 1
"""
