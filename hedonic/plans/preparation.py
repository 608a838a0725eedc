"""Sale records made ready for regression: outliers found and limited, features
standardized.

Mean and deviation of price and the features are a few numbers for each, taken in one
aggregation and fetched, so that both results use the same ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col
from hedonic.operators.records import numeric_features
from hedonic.plans.features import PRICE_FEATURES, RENOVATION_RECORDS_SQL, TARGET, prepared_records
from hedonic.plans.renovation import renovation_records
from hedonic.session import scratch_path
from hedonic.sources.tables import SALE_COLUMNS, read_table

LIMIT = 3.0  # standard deviations from the mean
CATEGORIES = ["waterfront", "view", "condition", "grade", "zipcode"]


class Spread(NamedTuple):
    """Known values of a column, their mean and sample deviation."""
    feature: str
    n_values: int
    mean: float | None
    stddev: float | None


def spreads(records: DataFrame, columns: list[str]) -> list[Spread]:
    """The spread of each column over its non-null values.  Equal values have a
    deviation of exactly 0; fewer than two have none."""
    row = records.agg(*[x for i, c in enumerate(columns) for v in [col(c).cast("double")] for x in (
        F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
        F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"))]).first()
    found = []
    for i, c in enumerate(columns):
        n, mean, stddev = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
        if n and row[f"lo{i}"] == row[f"hi{i}"]:
            mean, stddev = row[f"lo{i}"], 0.0 if n > 1 else None
        found.append(Spread(c, n, mean, stddev))
    return found


def outlying_values(records: DataFrame, found: list[Spread]) -> DataFrame:
    """``sale_id``, ``Feature`` and ``value`` of each value beyond the limit."""
    values = F.array(*[
        F.when(F.abs(col(s.feature) - F.lit(s.mean)) > LIMIT * s.stddev,
               F.struct(F.lit(s.feature).alias("Feature"), col(s.feature).cast("double").alias("value")))
        for s in found if s.stddev] or [F.lit(None).cast("struct<Feature:string,value:double>")])
    return records.select("sale_id", F.inline(F.filter(values, lambda v: v.isNotNull())))


def _records(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    records = renovation_records(read_table(spark, root, "house_sales"), SALE_COLUMNS)
    return records, numeric_features(records, TARGET)


def write_outlier_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the outlying values of price and all features to the new Parquet folder
    ``out`` and return, for each, its bounds and how many values lie beyond them."""
    records, features = _records(spark, root)
    found = spreads(records, [TARGET, *features])
    outlying_values(records, found).write.parquet(out)
    report = spark.createDataFrame(
        [(*s, *((s.mean - LIMIT * s.stddev, s.mean + LIMIT * s.stddev) if s.stddev is not None else (None, None)))
         for s in found],
        "Feature string, n_values long, mean double, stddev double, lower_bound double, upper_bound double")
    mean = F.create_map(*[F.lit(x) for s in found if s.mean is not None for x in (s.feature, s.mean)])
    below = F.col("value") < F.try_element_at(mean, F.col("Feature"))
    counts = spark.read.schema("Feature string, value double").parquet(out).groupBy("Feature").agg(
        F.count_if(below).alias("n_low"), F.count_if(~below).alias("n_high"))
    return report.join(counts, "Feature", "left").fillna(0, ["n_low", "n_high"])


def feature_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Values of price and each feature beyond three standard deviations, counted; the
    values themselves are written below the session's checkpoint folder."""
    return write_outlier_report(spark, root, scratch_path(spark, "feature_outliers"))


def standardized_sale_features(spark: SparkSession, root: str) -> DataFrame:
    """Sale id, price and all features in standard deviations from their mean, limited
    to three either way; unknown and constant ones are 0."""
    records, features = _records(spark, root)

    def scaled(s: Spread):
        if not s.stddev:
            return F.lit(0.0).alias(s.feature)
        value = (col(s.feature) - F.lit(s.mean)) / F.lit(s.stddev)
        limited = F.when(value > LIMIT, LIMIT).when(value < -LIMIT, -LIMIT).otherwise(value)
        return F.coalesce(limited, F.lit(0.0)).alias(s.feature)
    return records.select("sale_id", TARGET, *map(scaled, spreads(records, features)))


def category_slots(records: DataFrame) -> DataFrame:
    """A slot for each value of each categorical feature, numbered from 0 by feature and value,
    with the number of ``records`` that have it."""
    values = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(c).alias("feature"), col(c).alias("value"))
                       for i, c in enumerate(CATEGORIES)))
    counts = records.select(F.inline(values)).groupBy("place", "feature", "value").agg(F.count("*").alias("n_records"))
    # One row per value is numbered here, not the records.
    slot = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("place", "value")) - 1
    return counts.select(slot.alias("slot"), "feature", "value", "n_records")


def write_encoded_features(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the dictionary of slots to the new Parquet folder ``out`` and return each
    record's slots: the ones among ``n_slots`` zeros and ones that stand for it."""
    records = prepared_records(read_table(spark, root, "house_sales")).select("sale_id", TARGET, *CATEGORIES)
    slots = category_slots(records)
    slots.write.parquet(out)
    slots = spark.read.schema(slots.schema).parquet(out)
    for c in CATEGORIES:
        own = slots.where(F.col("feature") == c).select(F.col("value").alias(c), F.col("slot").alias(f"{c}_slot"))
        records = records.join(own, c)
    return records.select("sale_id", TARGET, F.array(*(f"{c}_slot" for c in CATEGORIES)).alias("slots"),
                          F.lit(slots.count()).cast("int").alias("n_slots"))


def encoded_sale_features(spark: SparkSession, root: str) -> DataFrame:
    """The categorical features as yes/no slots for regression; the dictionary of slots is
    written below the session's checkpoint folder."""
    return write_encoded_features(spark, root, scratch_path(spark, "category_slots"))


_IMPUTED_SQL = "WITH " + RENOVATION_RECORDS_SQL + """,
prep AS (SELECT * EXCLUDE (yr_renovated, yr_ren, is_ren), yr_ren AS yr_renovated, is_ren AS "IsRenovated" FROM ren)"""

FEATURE_OUTLIER_REPORT_SQL = _IMPUTED_SQL + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS Feature, count("{c}") AS n_values, any_value(m) AS mean, any_value(s) AS stddev,
       any_value(m - 3 * s) AS lower_bound, any_value(m + 3 * s) AS upper_bound,
       count(*) FILTER ("{c}" < m - 3 * s) AS n_low, count(*) FILTER ("{c}" > m + 3 * s) AS n_high
FROM prep, (SELECT avg("{c}") AS m, stddev_samp("{c}") AS s FROM prep)""" for c in [TARGET, *PRICE_FEATURES])

STANDARDIZED_SALE_FEATURES_SQL = _IMPUTED_SQL + "\nSELECT sale_id, price, " + ", ".join(
    f"""coalesce(CASE WHEN (SELECT stddev_samp("{c}") FROM prep) > 0 THEN greatest(-3.0, least(3.0,
       ("{c}" - (SELECT avg("{c}") FROM prep)) / (SELECT stddev_samp("{c}") FROM prep)))
       + 0 * "{c}" END, 0) AS "{c}\"""" for c in PRICE_FEATURES) + "\nFROM prep"

ENCODED_SALE_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (sale_id) sale_id, price, [{", ".join(f"coalesce({c}, 0)" for c in CATEGORIES)}] AS v
           FROM house_sales WHERE price IS NOT NULL),
u AS (SELECT sale_id, price, unnest(range(len(v))) AS place, unnest(v) AS value FROM r),
d AS (SELECT place, value, row_number() OVER (ORDER BY place, value) - 1 AS slot
      FROM (SELECT DISTINCT place, value FROM u))
SELECT sale_id, price, list(slot::INT ORDER BY slot) AS slots, (SELECT count(*) FROM d)::INT AS n_slots
FROM u JOIN d USING (place, value) GROUP BY sale_id, price
"""
