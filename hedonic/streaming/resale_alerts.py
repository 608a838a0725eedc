"""Alerts for houses that are sold again within a year, as the records arrive.

Every sale seen so far is kept in a table, as none is too late to complete a pair.  Each batch
adds its new sales to that table and joins them with it, so a pair comes out once: in the
batch that brings its second record, whichever sale that is.  A stream joined with itself
would look up every single sale in its state, which takes far longer than a join of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.functions.columns import sale_day

MOST_DAYS = 365
_ALERT = "sale_id long, prev_sale_id long, id long, days_between int, price_change double"
_SALE = "sale_id long, id long, day int, price double, batch int"


def resale_alerts(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pairs of sales (``sale_id``, ``id``, ``day``, ``price``) of one house that are 1 to 365 days apart.

    Sales meet by house and period, the earlier one also in the period after its own, so the
    history of a house that is sold very often is spread over many keys.
    """
    period = F.floor(F.col("day") / (MOST_DAYS + 1))
    later = later.select("sale_id", "id", "day", "price", period.alias("period"))
    earlier = earlier.select(F.col("sale_id").alias("prev_sale_id"), "id", F.col("day").alias("prev_day"),
                             F.col("price").alias("prev_price"), F.explode(F.array(period, period + 1)).alias("period"))
    apart = F.col("day") - F.col("prev_day")
    return (later.join(earlier, ["id", "period"]).where(apart.between(1, MOST_DAYS))
            .select("sale_id", "prev_sale_id", "id", apart.alias("days_between"),
                    (F.col("price") - F.col("prev_price")).alias("price_change")))


def resale_alerts_stream(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each batch's alerts below ``out_path``, exactly once even after a restart: a batch that
    is repeated overwrites its own folders.  The sales seen so far are kept in ``checkpoint``."""
    seen_path = f"{checkpoint}/seen_sales"

    def give(batch: DataFrame, batch_id: int) -> None:
        sales = (batch.select("sale_id", "id", F.unix_date(sale_day("date")).alias("day"), "price")
                 .dropDuplicates(["sale_id"]))
        spark = batch.sparkSession
        if batch_id:
            before = spark.read.schema(_SALE).parquet(seen_path).where(F.col("batch") < batch_id).drop("batch")
            sales = sales.join(before, "sale_id", "left_anti")
        sales.write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        new = spark.read.schema(sales.schema).parquet(f"{seen_path}/batch={batch_id}")
        alerts = resale_alerts(new, new)
        if batch_id:
            alerts = alerts.unionByName(resale_alerts(new, before)).unionByName(resale_alerts(before, new))
        alerts.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(give)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts given so far."""
    return spark.read.schema(_ALERT).parquet(out_path).drop("batch")
