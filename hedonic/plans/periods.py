"""Price quantiles of any span of days, from one stored summary per sale day.

A summary counts a day's priced sales and holds a mergeable sketch of their prices.  Days
are added without reading earlier sales, and a span is answered by merging its days, so
neither gets slower as sales pile up.  With ``SKETCH_SIZE`` values kept per level, a
quantile is off by about 0.1% of the span's sales in rank; a span of fewer sales than that
is answered exactly.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import sale_day
from hedonic.operators.records import sale_records
from hedonic.session import scratch_path
from hedonic.sources.tables import read_table

SKETCH_SIZE = 4000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_SUMMARY = "day date, n_priced long, prices binary, added long"


def add_days(sales: DataFrame, folder: str) -> None:
    """Summarise the days in ``sales`` (``sale_id``, ``date``, ``price``) and add them to ``folder``.

    ``sales`` holds its days completely; a day that was added before is replaced.  Repeated
    sales count once, and those without a price not at all.
    """
    priced = sale_records(sales, ["date", "price"]).where("price is not null")
    days = priced.groupBy(sale_day("date").alias("day")).agg(
        F.count("*").alias("n_priced"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))
    days.withColumn("added", F.lit(time.time_ns())).write.mode("append").parquet(folder)


def day_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of each day in ``folder``: ``day``, ``n_priced`` and the sketch ``prices``."""
    days = spark.read.schema(_SUMMARY).parquet(folder)
    latest = days.groupBy("day").agg(F.max_by(F.struct("n_priced", "prices"), "added").alias("s"))
    return latest.select("day", "s.*")


def _with_quantiles(spans: DataFrame, *keys: str) -> DataFrame:
    ranks = F.array(*map(F.lit, QUANTILES.values()))
    return (spans.withColumn("q", F.kll_sketch_get_quantile_double("prices", ranks))
            .select(*keys, "n_priced", *(F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES))))


def quantiles_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row with the count and price quantiles of the sales from ``first`` to ``last``,
    both included; no row if there are none."""
    span = summaries.where(F.col("day").between(first, last)).agg(
        F.sum("n_priced").alias("n_priced"), F.kll_merge_agg_double("prices").alias("prices"))
    return _with_quantiles(span.where("n_priced > 0"))


def quantiles_of_month_spans(summaries: DataFrame) -> DataFrame:
    """Count and quantiles for every span of whole months, ``first_month`` to ``last_month``.

    Days are merged into months once.  Each span then adds one month to the span before it,
    so the work is one merge per span.
    """
    months = summaries.groupBy(F.date_format("day", "yyyy-MM").alias("last_month")).agg(
        F.sum("n_priced").alias("n_priced"), F.kll_merge_agg_double("prices").alias("prices"))
    firsts = summaries.select(F.date_format("day", "yyyy-MM").alias("first_month")).distinct()
    so_far = (Window.partitionBy("first_month").orderBy("last_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = firsts.join(months, F.col("first_month") <= F.col("last_month")).select(
        "first_month", "last_month", F.sum("n_priced").over(so_far).alias("n_priced"),
        F.kll_merge_agg_double("prices").over(so_far).alias("prices"))
    return _with_quantiles(spans, "first_month", "last_month")


def price_quantiles_any_period(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outer and median prices of every span of months, from daily summaries written to ``folder``
    (else below the session's checkpoint folder)."""
    folder = folder or scratch_path(spark, "price_summaries")
    add_days(read_table(spark, root, "house_sales"), folder)
    return quantiles_of_month_spans(day_summaries(spark, folder))
