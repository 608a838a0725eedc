"""Ingesting delivered CSV lines as they arrive.

Two streaming queries share one source of lines, each with its own checkpoint:
one appends rejected lines to the quarantine, the other keeps, per distinct
typed sale, the smallest ``(file_name, line_no)`` seen (a streaming ``min``),
upserting changed sales after each batch.  A line delivered again, in any
batch, is dropped by the ``(file_name, line_no)`` de-duplication state first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.sources.delivered_csv import CSV_NAMES, parse_lines


def _trigger(w, available_now: bool):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def ingest_stream(lines: DataFrame, out_root: str, checkpoint_root: str,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the quarantine and the loaded-rows queries."""
    parsed = parse_lines(lines.dropDuplicates(["file_name", "line_no"]))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("status") == "rejected")
         .select("file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}"))
    q1 = _trigger(parsed.writeStream.outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_root}/quarantine")
                  .foreachBatch(quarantine), available_now).start()

    first = (parsed.where(F.col("status") == "valid").groupBy(*CSV_NAMES)
             .agg(F.min(F.struct("file_name", "line_no")).alias("_first")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_root}/loaded/batch_id={batch_id}"))
    q2 = _trigger(first.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{checkpoint_root}/loaded")
                  .foreachBatch(upsert), available_now).start()
    return q1, q2


def loaded_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Current loaded rows: per typed sale, its latest upsert's first copy."""
    rows = spark.read.parquet(f"{out_root}/loaded")
    cur = rows.groupBy(*CSV_NAMES).agg(F.min("_first").alias("_first"))
    return cur.select(F.col("_first.file_name").alias("file_name"),
                      F.col("_first.line_no").alias("line_no"), *CSV_NAMES)


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame:
    """All quarantined lines so far."""
    return spark.read.parquet(f"{out_root}/quarantine").drop("batch_id")
