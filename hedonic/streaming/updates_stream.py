"""Merging the change feed continuously, late and out of order.

The merged state of a sale does not depend on the order changes arrive in
(see :mod:`hedonic.operators.changes`), so a streaming aggregation by sale_id
keeps each sale's net change exactly.  After every batch the net changes of
the sales it touched are upserted into the target: they are written under the
batch id (a replayed batch overwrites its own folder), and the current net
change of a sale is the one from its latest batch.  The merged sales table is
the stored records with those net changes applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.operators.changes import CHANGED_FIELDS, apply_net_changes, net_changes, normalized_changes


def merge_updates_stream(updates: DataFrame, net_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Upsert each batch's changed net changes into the table at ``net_path``."""
    net = net_changes(normalized_changes(updates))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{net_path}/batch_id={batch_id}"))
    w = (net.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_net_changes(spark: SparkSession, net_path: str) -> DataFrame:
    """The latest upserted net change of every sale."""
    rows = spark.read.parquet(net_path)
    latest = rows.groupBy("sale_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "sale_id"]),
                                                  "batch_id").alias("r"))
    return latest.select("sale_id", "r.deleted", *[f"r.{c}" for c in CHANGED_FIELDS])


def merged_sales(spark: SparkSession, records: DataFrame, net_path: str) -> DataFrame:
    """Stored records with the current net changes applied."""
    return apply_net_changes(records, current_net_changes(spark, net_path))
