"""Price statistics of flagged cohorts and the difference between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import col, pct_change


def cohort_stats(df: DataFrame, flag: str = "IsRenovated", value: str = "price",
                 mean_name: str = "AveragePrice", std_name: str = "PriceStdDev") -> DataFrame:
    """Mean and sample standard deviation of ``value`` per flag value.

    The sample deviation (divisor n - 1) is null for a single record.
    """
    return df.groupBy(col(flag)).agg(
        F.avg(col(value)).alias(mean_name),
        F.stddev_samp(col(value)).alias(std_name))


def cohort_difference(df: DataFrame, flag: str = "IsRenovated", value: str = "price",
                      treated: int = 1, control: int = 0) -> DataFrame:
    """Exactly one row comparing the treated and control cohorts.

    Cohorts are chosen by flag value, never by row position; a missing cohort
    gives null means and a null difference.  One global aggregate, no shuffle
    beyond the final merge of partial results.
    """
    f, v = col(flag), col(value)
    stats = df.agg(
        F.avg(F.when(f == treated, v)).alias("renovated_avg"),
        F.avg(F.when(f == control, v)).alias("not_renovated_avg"))
    diff = F.col("renovated_avg") - F.col("not_renovated_avg")
    return stats.select(
        "renovated_avg", "not_renovated_avg",
        diff.alias("price_difference"),
        pct_change(F.col("renovated_avg"), F.col("not_renovated_avg")).alias("difference_pct"))


def cohort_comparison_by(df: DataFrame, keys: Sequence[str | object], flag: str = "IsRenovated",
                         value: str = "price") -> DataFrame:
    """Treated versus control counts and means within each group of ``keys``.

    One hash aggregation with conditional aggregates, so both cohorts of a group
    come out of the same pass.
    """
    f, v = col(flag), col(value)
    agg = df.groupBy(*keys).agg(
        F.count(F.when(f == 1, F.lit(1))).alias("n_renovated"),
        F.count(F.when(f == 0, F.lit(1))).alias("n_not_renovated"),
        F.avg(F.when(f == 1, v)).alias("renovated_avg"),
        F.avg(F.when(f == 0, v)).alias("not_renovated_avg"))
    return agg.withColumn("price_difference", F.col("renovated_avg") - F.col("not_renovated_avg"))
