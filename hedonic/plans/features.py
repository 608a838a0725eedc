"""Which features track price?

The prepared records are the renovation records (priced, de-duplicated,
imputed, flagged) with every null in an int or double column set to 0; the
features are all int and double columns except price.  Correlations are taken
in a single aggregation pass.  A least-squares model of price on the same
features is fitted from one aggregated cross-product matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.correlation import (complete_pair_correlations, correlation_matrix,
                                           rank_by_correlation, target_correlations)
from hedonic.operators.records import fill_numeric_zero, numeric_features, with_renovation_flag
from hedonic.operators.regression import fit_least_squares, predict
from hedonic.plans.renovation import renovation_records
from hedonic.sources.tables import SALE_COLUMNS, read_table

TARGET = "price"
TOP_K = 5


def prepared_records(sales: DataFrame, dedupe: bool = True) -> DataFrame:
    """Renovation records with nulls of int and double columns set to 0.

    With ``dedupe=False`` the same preparation runs on the rows as stored,
    repeats included: enough for statistics that ignore repeats (minimum,
    maximum, a centring shift) and free of the de-duplication shuffle.
    """
    if dedupe:
        return fill_numeric_zero(renovation_records(sales, SALE_COLUMNS))
    return fill_numeric_zero(with_renovation_flag(sales))


def price_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric feature with its Pearson correlation with price, ranked by
    signed correlation descending (nulls last, ties by name)."""
    sales = read_table(spark, root, "house_sales")
    prepared = prepared_records(sales)
    corr = target_correlations(prepared, TARGET, numeric_features(prepared, TARGET),
                               shift_from=prepared_records(sales, dedupe=False))
    return rank_by_correlation(corr)


def top_price_features(spark: SparkSession, root: str) -> DataFrame:
    """The five features most positively correlated with price."""
    return price_feature_ranking(spark, root).where(F.col("rank") <= TOP_K)


def price_feature_ranking_complete_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Correlation ranking using, per feature, only records where it is known."""
    sales = read_table(spark, root, "house_sales")
    recs = renovation_records(sales, SALE_COLUMNS)
    feats = numeric_features(recs, TARGET)
    return rank_by_correlation(complete_pair_correlations(
        recs, TARGET, feats, shift_from=with_renovation_flag(sales)))


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every unordered pair of price and the features."""
    sales = read_table(spark, root, "house_sales")
    prepared = prepared_records(sales)
    return correlation_matrix(prepared, [TARGET, *numeric_features(prepared, TARGET)],
                              shift_from=prepared_records(sales, dedupe=False))


def feature_ranking_by_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """The correlation ranking computed inside each zipcode.

    Groups are fixed before the zero fill, so records without a zipcode form
    their own group; one grouped aggregation gives every zipcode's correlations.
    """
    recs = renovation_records(read_table(spark, root, "house_sales"), SALE_COLUMNS)
    prepared = fill_numeric_zero(recs.withColumn("_zip", F.col("zipcode")), keep=["_zip"])
    feats = [f for f in numeric_features(prepared, TARGET) if f != "_zip"]
    corr = target_correlations(prepared, TARGET, feats, ["_zip"])
    ranked = rank_by_correlation(corr, ["_zip"])
    return ranked.select(F.col("_zip").alias("zipcode"), "Feature", "Correlation", "rank")


def train_and_test(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records that price models learn from, and the fifth held out to judge them."""
    held_out = F.pmod(F.col("sale_id"), F.lit(5)) == 0
    return prepared.where(~held_out), prepared.where(held_out)


def price_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of price on the numeric features, fitted on
    the training records (sale_id not divisible by 5)."""
    prepared = prepared_records(read_table(spark, root, "house_sales"))
    train, _ = train_and_test(prepared)
    model = fit_least_squares(train, TARGET, numeric_features(prepared, TARGET))
    return model.as_dataframe(spark)


def price_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price of every held-out record (sale_id divisible by 5)."""
    prepared = prepared_records(read_table(spark, root, "house_sales"))
    train, test = train_and_test(prepared)
    model = fit_least_squares(train, TARGET, numeric_features(prepared, TARGET))
    return predict(test, model).select("sale_id", "price", "predicted_price")


def price_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out quality of the price model: counts, RMSE and R-squared."""
    prepared = prepared_records(read_table(spark, root, "house_sales"))
    train, test = train_and_test(prepared)
    model = fit_least_squares(train, TARGET, numeric_features(prepared, TARGET))
    scored = predict(test, model)
    err = F.col("price") - F.col("predicted_price")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        F.var_pop("price").alias("vp"))
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("vp") > 0, F.col("vp") * F.col("n_test")))
    return stats.select(F.lit(model.n_train).cast("long").alias("n_train"), "n_test", "rmse",
                        r2.alias("r2"))


FEATURE_SUMMARY_COLUMNS = [c for c in SALE_COLUMNS if c not in ("sale_id", "id", "date")]


def feature_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, missing count, mean, sample standard deviation, minimum and
    maximum of price and each raw numeric feature (no imputation or fill)."""
    from hedonic.operators.records import sale_records
    recs = sale_records(read_table(spark, root, "house_sales"), FEATURE_SUMMARY_COLUMNS)
    aggs = []
    for i, c in enumerate(FEATURE_SUMMARY_COLUMNS):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.count(F.when(v.isNull(), 1)).alias(f"z{i}"),
                 F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(f"n{i}").alias("n_values"),
                              F.col(f"z{i}").alias("n_nulls"), F.col(f"a{i}").alias("mean"),
                              F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(FEATURE_SUMMARY_COLUMNS)])
    return wide.select(F.inline(rows))


# The 19 features of the prepared records, in table order.
PRICE_FEATURES = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront",
                  "view", "condition", "grade", "sqft_above", "sqft_basement", "yr_built",
                  "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15",
                  "IsRenovated"]


def _corr_sql(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN "
            f"greatest(-1.0, least(1.0, covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})))) END")


def _q(c: str) -> str:
    return f'"{c}"'


_RAW = [f for f in PRICE_FEATURES if f not in ("yr_renovated", "IsRenovated")]

# Renovation records in DuckDB: priced, one row per sale, imputed, flagged.
RENOVATION_RECORDS_SQL = """
recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
m AS (SELECT max(yr_built) AS my FROM recs),
ren AS (
  SELECT recs.*, coalesce(yr_renovated, m.my) AS yr_ren,
         CASE WHEN coalesce(yr_renovated, m.my) > yr_built THEN 1 ELSE 0 END AS is_ren
  FROM recs, m)"""

_PREPARED_SQL = RENOVATION_RECORDS_SQL + """,
prep AS (
  SELECT sale_id, zipcode AS grp, price, """ + ", ".join(
    [f"coalesce({_q(c)}, 0) AS {_q(c)}" for c in _RAW]
    + ['coalesce(yr_ren, 0) AS "yr_renovated"', 'is_ren AS "IsRenovated"']) + """
  FROM ren)"""

PRICE_FEATURE_RANKING_SQL = "WITH " + _PREPARED_SQL + """,
c AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS Feature, {_corr_sql('price', _q(f))} AS Correlation FROM prep"
    for f in PRICE_FEATURES) + """)
SELECT Feature, Correlation,
       CAST(row_number() OVER (ORDER BY round(Correlation, 12) DESC NULLS LAST, Feature) AS INTEGER) AS rank
FROM c
"""

TOP_PRICE_FEATURES_SQL = f"SELECT * FROM ({PRICE_FEATURE_RANKING_SQL}) WHERE rank <= 5"

PRICE_FEATURE_RANKING_COMPLETE_PAIRS_SQL = "WITH " + RENOVATION_RECORDS_SQL + """,
prep AS (SELECT price, """ + ", ".join(
    [_q(c) for c in _RAW] + ['yr_ren AS "yr_renovated"', 'is_ren AS "IsRenovated"']) + """ FROM ren),
c AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{f}' AS Feature, "
    f"{_corr_sql(f'CASE WHEN {_q(f)} IS NOT NULL THEN price END', _q(f))} AS Correlation, "
    f"count({_q(f)}) AS n_pairs FROM prep" for f in PRICE_FEATURES) + """)
SELECT Feature, Correlation, n_pairs,
       CAST(row_number() OVER (ORDER BY round(Correlation, 12) DESC NULLS LAST, Feature) AS INTEGER) AS rank
FROM c
"""

_MATRIX_COLS = sorted(["price", *PRICE_FEATURES], key=lambda s: s.encode("utf-8"))

FEATURE_CORRELATION_MATRIX_SQL = "WITH " + _PREPARED_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr_sql(_q(a), _q(b))} AS correlation FROM prep"
    for i, a in enumerate(_MATRIX_COLS) for b in _MATRIX_COLS[i + 1:])

FEATURE_RANKING_BY_ZIPCODE_SQL = "WITH " + _PREPARED_SQL + """,
c AS (""" + "\n  UNION ALL ".join(
    f"SELECT grp AS zipcode, '{f}' AS Feature, {_corr_sql('price', _q(f))} AS Correlation "
    f"FROM prep GROUP BY grp" for f in PRICE_FEATURES) + """)
SELECT zipcode, Feature, Correlation,
       CAST(row_number() OVER (PARTITION BY zipcode
                               ORDER BY round(Correlation, 12) DESC NULLS LAST, Feature) AS INTEGER) AS rank
FROM c
"""

FEATURE_SUMMARY_STATS_SQL = "WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales)\n" + \
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS Feature, count({_q(c)}) AS n_values, "
        f"count(*) - count({_q(c)}) AS n_nulls, avg({_q(c)}::DOUBLE) AS mean, "
        f"stddev_samp({_q(c)}::DOUBLE) AS stddev, min({_q(c)})::DOUBLE AS min, "
        f"max({_q(c)})::DOUBLE AS max FROM recs" for c in FEATURE_SUMMARY_COLUMNS)
