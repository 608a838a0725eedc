"""Loading the delivered CSV lines: typed rows, quarantine, per-file summary,
the types inference would pick, and a write/read round trip of the sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.records import sale_records
from hedonic.session import scratch_path
from hedonic.sources.csv_files import read_csv, write_csv
from hedonic.sources.delivered_csv import (fields_of_full_lines, inferred_types, loaded_rows,
                                           parse_lines, quarantined)
from hedonic.sources.tables import HOUSE_SALES_SCHEMA, read_table
from hedonic.sources.versions import publish


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered lines; how the files split decides how many tasks parse them."""
    return read_table(spark, root, "sale_csv_lines")


def sales_csv_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed sale rows from the delivered lines: headers and blanks skipped,
    malformed lines rejected, repeated deliveries kept once (first copy).

    They are written as the next version of the table ``loaded`` in ``folder`` (by
    default a new one below the checkpoint root), and rejected lines as that of
    ``quarantine``.  Both come from all delivered lines, so ingesting the same files
    again adds no rows."""
    folder = folder or scratch_path(spark, "sales_csv_ingest")
    publish(sales_csv_quarantine(spark, root), f"{folder}/quarantine")
    return publish(loaded_rows(parse_lines(delivered_lines(spark, root))), f"{folder}/loaded")


def sales_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines the ingest rejects, with the first rule each breaks."""
    return quarantined(parse_lines(delivered_lines(spark, root)))


def sales_csv_inferred_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV column, the type inference from the delivered text would give."""
    return inferred_types(fields_of_full_lines(delivered_lines(spark, root)))


def sales_csv_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, skipped, loaded, repeated and rejected."""
    parsed = parse_lines(delivered_lines(spark, root))
    none = F.lit(0).cast("long")

    def lines(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1))
    delivered = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), lines("skipped").alias("n_skipped"), none.alias("n_loaded"),
        lines("valid").alias("n_valid"), lines("rejected").alias("n_rejected"))
    loaded = loaded_rows(parsed).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_loaded"))
    counts = delivered.unionByName(loaded, allowMissingColumns=True).groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in delivered.columns[1:]])
    return counts.select("file_name", "n_lines", "n_skipped", "n_loaded",
                         (F.col("n_valid") - F.col("n_loaded")).alias("n_repeated"), "n_rejected")


def csv_round_trip(records: DataFrame, path: str) -> DataFrame:
    """Write records as headed CSV files under ``path`` (replacing earlier
    output) and read them back with the explicit sales schema."""
    write_csv(records, path)
    return read_csv(records.sparkSession, path, HOUSE_SALES_SCHEMA)


def sales_csv_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The sale records after a CSV write and a read with the explicit schema.

    The files replace those in ``folder``, by default a new one below the session's
    checkpoint root, which every executor can reach.
    """
    records = sale_records(read_table(spark, root, "house_sales"))
    return csv_round_trip(records, folder or scratch_path(spark, "csv_roundtrip"))
