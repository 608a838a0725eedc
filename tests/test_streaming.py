"""Streams over several files, stopped and restarted, end equal to the batch
results; a replayed or repeated input adds nothing."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hedonic.operators.records import sale_records
from hedonic.plans.summaries import zipcode_price_summary_of
from hedonic.sources.tables import HOUSE_SALES_SCHEMA, SALE_UPDATES_SCHEMA, read_table
from hedonic.streaming import sales_streams, updates_stream
from hedonic.operators.changes import apply_net_changes, net_changes, normalized_changes
from tests.helpers import assert_same_rows


def _split_table(src: str, dest: str, parts: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def test_zipcode_summary_stream_survives_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    import os
    os.makedirs(landing)
    _split_table(f"{root}/house_sales.parquet", scratch, 4)
    files = sorted(f for f in os.listdir(scratch) if f.startswith("part-"))

    def run():
        stream = spark.readStream.schema(HOUSE_SALES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
        sales_streams.zipcode_price_summary_stream(stream, out, ckpt).awaitTermination()

    for name in files[:2]:
        os.rename(f"{scratch}/{name}", f"{landing}/{name}")
    run()
    for name in files[2:]:
        os.rename(f"{scratch}/{name}", f"{landing}/{name}")
    run()
    run()  # nothing new: the result must not change
    batch = zipcode_price_summary_of(sale_records(read_table(spark, root, "house_sales")))
    assert_same_rows(spark.read.parquet(out).collect(), batch.collect())


def test_update_stream_merge_equals_batch_merge(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    import os
    landing = f"{scratch}/in"
    os.makedirs(landing)
    # received_at order, as the feed arrives
    table = pq.read_table(f"{root}/sale_updates.parquet").sort_by("received_at")
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), f"{landing}/part-{i}.parquet")
    stream = spark.readStream.schema(SALE_UPDATES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    updates_stream.merge_updates_stream(stream, f"{scratch}/net", f"{scratch}/ckpt").awaitTermination()
    records = sale_records(read_table(spark, root, "house_sales"))
    streamed = updates_stream.merged_sales(spark, records, f"{scratch}/net")
    batch = apply_net_changes(records, net_changes(normalized_changes(read_table(spark, root, "sale_updates"))))
    assert_same_rows(streamed.collect(), batch.collect())
