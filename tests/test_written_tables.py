"""Tables and files that jobs write: complete, replaced by a rerun, resumed by name."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from hedonic.plans import csv_ingest, report, streams, summaries, updates
from hedonic.sources.versions import latest, publish
from tests.helpers import assert_same_rows


def test_readers_see_the_last_complete_version(spark, scratch):
    first = publish(spark.range(3), scratch)
    publish(latest(spark, scratch).where("id > 0"), scratch)  # reads what it replaces
    spark.range(9).write.parquet(f"{scratch}/versions/99999999999999999999")  # never published
    assert_same_rows(latest(spark, scratch).collect(), [(1,), (2,)])
    assert first.count() == 3


def test_reruns_publish_the_same_tables(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    jobs = {"dedup": (summaries.house_sales_dedup, ""), "merge": (updates.sale_updates_merge, "/sales"),
            "history": (updates.sale_record_versions, ""), "ingest": (csv_ingest.sales_csv_ingest, "/loaded")}
    for name, (job, table) in jobs.items():
        folder = f"{scratch}/{name}"
        rows = job(spark, root, folder).collect()
        job(spark, root, folder)
        assert_same_rows(latest(spark, folder + table).collect(), rows)
        assert len(os.listdir(f"{folder}{table}/versions")) == 2
    assert_same_rows(latest(spark, f"{scratch}/merge/unknown_sales").collect(),
                     updates.sale_updates_orphans(spark, root).collect())
    assert_same_rows(latest(spark, f"{scratch}/ingest/quarantine").collect(),
                     csv_ingest.sales_csv_quarantine(spark, root).collect())


def test_report_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        counts = dict(tuple(r) for r in report.house_price_report(spark, root, scratch).collect())
    assert list(counts) == report.OUTPUTS
    heads = {"q1": "bedrooms,", "q2": "zipcode,", "q2_more": "zipcode,", "q3": "IsRenovated,", "q4": "Feature,"}
    for name, head in heads.items():
        (path,) = glob.glob(f"{scratch}/{name}/*.csv")
        with open(path) as f:
            lines = f.read().splitlines()
        assert lines[0].startswith(head) and len(lines) == counts[name] + 1
    assert counts["q4"] == 19


def test_named_stream_resumes(spark, data_dir, scratch):
    """The second run reads only the file that came after the first."""
    table = pq.read_table(f"{data_dir}/sf0.001/house_sales.parquet")
    landing = f"{scratch}/house_sales.parquet"
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/1.parquet")
    streams.daily_sales_stream(spark, scratch, f"{scratch}/run")
    pq.write_table(table.slice(half - 5), f"{landing}/2.parquet")  # five sales come again
    resumed = streams.daily_sales_stream(spark, scratch, f"{scratch}/run")
    assert len(os.listdir(f"{scratch}/run/checkpoint/commits")) >= 4  # two batches and their checksums
    assert_same_rows(resumed.collect(), streams.daily_sales_stream(spark, f"{data_dir}/sf0.001").collect())
