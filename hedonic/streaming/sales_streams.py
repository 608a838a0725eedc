"""Streaming aggregates over sale records.

Repeated deliveries of a sale may arrive in any later micro-batch, so every job
starts with a streaming ``dropDuplicates`` on ``sale_id``, whose state holds
the ids seen so far.  Group results are kept in the aggregation state and the
complete result table (bounded by the number of groups, not by the records) is
rewritten after each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.functions.columns import flag, sale_day
from hedonic.operators.groups import approx_cutoffs, keep_tails
from hedonic.plans.summaries import zipcode_price_summary_of


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(result: DataFrame, out_path: str, checkpoint: str, mode: str,
           writer: Callable[[DataFrame, int], None] | None = None,
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    w = (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(writer or _overwrite(out_path)))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def distinct_sales(stream: DataFrame) -> DataFrame:
    """Each sale_id once, whichever batch its copies arrive in."""
    return stream.dropDuplicates(["sale_id"])


def location_year_means_stream(stream: DataFrame, out_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the (zipcode, yr_built) mean-price matrix current; the long form
    is rewritten to ``out_path`` after each batch."""
    result = (distinct_sales(stream).groupBy("zipcode", "yr_built")
              .agg(F.avg("price").alias("avg_price")))
    return _start(result, out_path, checkpoint, "complete", available_now=available_now)


def zipcode_price_summary_stream(stream: DataFrame, out_path: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep per-zipcode counts and price statistics current."""
    result = zipcode_price_summary_of(distinct_sales(stream))
    return _start(result, out_path, checkpoint, "complete", available_now=available_now)


def daily_sales_stream(stream: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Sales count and mean price per sale day; a late record updates its day,
    however late (the state keeps one row per day)."""
    result = (distinct_sales(stream).groupBy(sale_day("date").alias("sale_day"))
              .agg(F.count(F.lit(1)).alias("n_sales"), F.count("price").alias("n_priced"),
                   F.avg("price").alias("avg_price")))
    return _start(result, out_path, checkpoint, "complete", available_now=available_now)


def daily_sales_watermarked_stream(stream: DataFrame, out_path: str, checkpoint: str,
                                   lateness: str = "3 days",
                                   available_now: bool = True) -> StreamingQuery:
    """Daily counts and mean price, emitted once the event-time watermark
    (latest sale day seen minus ``lateness``) passes the day; records arriving
    after their day was emitted are dropped.  Duplicate state is bounded by the
    watermark too.  Each batch appends the days it finalises.  Days are placed on
    the time line at midnight UTC, where windows of a day begin, so the session's
    time zone doesn't matter."""
    seconds = F.unix_date(sale_day("date")).cast("long") * 86400
    events = stream.withColumn("event_time", F.timestamp_seconds(seconds))
    result = (events.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["sale_id"])
              .groupBy(F.window("event_time", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_sales"), F.count("price").alias("n_priced"),
                   F.avg("price").alias("avg_price"))
              .select(F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int")).alias("sale_day"), "n_sales", "n_priced",
                      "avg_price"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    return _start(result, out_path, checkpoint, "append", append, available_now)


def renovation_impact_stream(stream: DataFrame, out_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the renovated / not renovated price statistics current.

    The imputation year is the latest build year among priced records so far,
    so a record with an unknown renovation year changes cohort as it grows.
    The state therefore keeps partial moments (count, mean, squared deviations)
    per known flag and, for unknown years, per build year; each batch decides
    the cohorts with the current maximum and merges the moments exactly.
    """
    priced = distinct_sales(stream).where(F.col("price").isNotNull())
    unknown = F.col("yr_renovated").isNull()
    parts = (priced.groupBy(unknown.alias("unknown"),
                            F.when(~unknown, flag(F.col("yr_renovated") > F.col("yr_built"))).alias("known_flag"),
                            F.when(unknown, F.col("yr_built")).alias("built"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"),
                  (F.var_pop("price") * F.count(F.lit(1))).alias("m2"),
                  F.max("yr_built").alias("max_built")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest = batch.agg(F.max("max_built")).first()[0]
        cohort = F.when(~F.col("unknown"), F.col("known_flag")).otherwise(
            flag(F.lit(latest).cast("int") > F.col("built")))
        tagged = batch.withColumn("IsRenovated", cohort)
        totals = tagged.groupBy("IsRenovated").agg(
            F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean"))
        merged = (tagged.join(totals, "IsRenovated")
                  .groupBy("IsRenovated")
                  .agg(F.first("_n").alias("n"), F.first("_mean").alias("AveragePrice"),
                       F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).alias("m2")))
        out = merged.select("IsRenovated", "AveragePrice",
                            F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("PriceStdDev"))
        out.write.mode("overwrite").parquet(out_path)
        batch.unpersist()
    return _start(parts, out_path, checkpoint, "complete", write, available_now)


def extreme_groups_stream(stream: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the feature-group means in state and rewrite the 1% tails over all
    groups so far after each batch."""
    means = (distinct_sales(stream).groupBy("bedrooms", "bathrooms", "sqft_living")
             .agg(F.avg("price").alias("avg_price")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        low, high = approx_cutoffs(batch, "avg_price")
        keep_tails(batch, low, high).write.mode("overwrite").parquet(out_path)
        batch.unpersist()
    return _start(means, out_path, checkpoint, "complete", write, available_now)


def read_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The result table a stream wrote last, without the names of its batch folders."""
    return spark.read.parquet(out_path).drop("batch")
