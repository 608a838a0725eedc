"""Streaming runs over the stored tables: each reads a table as a file stream,
processes every file available now in micro-batches, and returns the result
table the stream wrote.  Output and checkpoint go to ``folder``: naming that of an
earlier run resumes it, so only files that have come since are read.  Without one, a
run begins anew in a folder below the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hedonic.operators.records import sale_records
from hedonic.session import scratch_path
from hedonic.sources.tables import read_table, stream_table
from hedonic.streaming import csv_stream, resale_alerts, sales_streams, updates_stream


def _run(spark: SparkSession, root: str, name: str, job, folder: str | None) -> DataFrame:
    base = folder or scratch_path(spark, name)
    q = job(stream_table(spark, root, "house_sales"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return sales_streams.read_result(spark, f"{base}/out")


def streaming_location_year_means(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The zipcode-by-build-year mean-price matrix, kept current as sales stream in."""
    return _run(spark, root, "streaming_location_year_means", sales_streams.location_year_means_stream, folder)


def streaming_zipcode_price_summary(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-zipcode counts and price statistics, kept current as sales stream in."""
    return _run(spark, root, "streaming_zipcode_price_summary", sales_streams.zipcode_price_summary_stream, folder)


def streaming_renovation_impact(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Renovated versus not renovated price statistics, kept current."""
    return _run(spark, root, "streaming_renovation_impact", sales_streams.renovation_impact_stream, folder)


def daily_sales_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sales count and mean price per sale day, late records included."""
    return _run(spark, root, "daily_sales_stream", sales_streams.daily_sales_stream, folder)


def daily_sales_stream_watermarked(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily counts finalised once the event-time watermark passes the day."""
    return _run(spark, root, "daily_sales_stream_watermarked",
                sales_streams.daily_sales_watermarked_stream, folder)


def streaming_extreme_groups(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The extreme-price feature groups over all groups so far."""
    return _run(spark, root, "streaming_extreme_groups", sales_streams.extreme_groups_stream, folder)


def sale_updates_stream_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The sale records kept current by merging the change feed as it arrives."""
    base = folder or scratch_path(spark, "sale_updates_stream_merge")
    q = updates_stream.merge_updates_stream(stream_table(spark, root, "sale_updates"),
                                            f"{base}/net", f"{base}/checkpoint")
    q.awaitTermination()
    records = sale_records(read_table(spark, root, "house_sales"))
    return updates_stream.merged_sales(spark, records, f"{base}/net")


def sales_csv_stream_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed sale rows ingested from the delivered lines as a stream."""
    base = folder or scratch_path(spark, "sales_csv_stream_ingest")
    q1, q2 = csv_stream.ingest_stream(stream_table(spark, root, "sale_csv_lines"),
                                      f"{base}/out", f"{base}/checkpoint")
    q1.awaitTermination()
    q2.awaitTermination()
    return csv_stream.loaded_table(spark, f"{base}/out")


def resale_alerts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Houses sold again within a year, reported as soon as both records are there."""
    base = folder or scratch_path(spark, "resale_alerts_stream")
    resale_alerts.resale_alerts_stream(stream_table(spark, root, "house_sales"), f"{base}/out",
                                       f"{base}/checkpoint").awaitTermination()
    return resale_alerts.alerts(spark, f"{base}/out")
