"""The batch report, line rules at their edges, and days in any time zone."""

from __future__ import annotations

import datetime
import glob

from hedonic.operators.trimming import sigma_clip
from hedonic.plans import csv_ingest, report, summaries
from hedonic.sources.delivered_csv import parse_lines
from hedonic.sources.tables import SALE_CSV_LINES_SCHEMA
from hedonic.streaming import sales_streams


def _statuses(spark, lines):
    rows = [("f.csv", i, line) for i, line in enumerate(lines, 1)]
    parsed = parse_lines(spark.createDataFrame(rows, SALE_CSV_LINES_SCHEMA))
    return [r["status"] for r in parsed.orderBy("line_no").collect()]


def test_very_many_quotes_and_line_ends(spark):
    """Lines made up for the test: only one carriage return belongs to the line's end."""
    good = "1,20210104T000000,3" + "," * 18
    assert _statuses(spark, ['""' * 100_000, good, good + "\r", good + "\r\r", "\r", "\r\r",
                             good.replace(",3,", ",3,3\n,", 1)]) == [
        "rejected", "valid", "valid", "rejected", "skipped", "rejected", "rejected"]


def test_distinct_houses(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sales = spark.read.parquet(f"{root}/house_sales.parquet").toPandas().drop_duplicates("sale_id")
    expected = {(None if z != z else int(z)): (len(g), g["id"].nunique())
                for z, g in sales.groupby("zipcode", dropna=False)}
    got = {r[0]: (r[1], r[2]) for r in summaries.approx_distinct_houses_by_zipcode(spark, root).collect()}
    assert got == expected


def test_csv_report(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):  # the second run replaces the first
        found = report.write_csv_price_report(spark, root, scratch).orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1, 9))
    assert found[2]["value"] == found[0]["value"] - found[1]["value"]
    values = [r["value"] for r in found[3:]]
    assert values == sorted(values, reverse=True)
    loaded = csv_ingest.sales_csv_ingest(spark, root)
    assert spark.read.csv(f"{scratch}/q2", header=True).count() == loaded.select("zipcode").distinct().count()
    for name in ("q2", "q2_more"):
        with open(glob.glob(f"{scratch}/{name}/*.csv")[0]) as lines:
            zipcodes = [line.split(",")[0].strip('"') for line in lines][1:]
        assert len(zipcodes) > 5 and zipcodes == sorted(zipcodes, key=lambda z: int(z or 0))
    ranks = [float(r["Correlation"]) for r in spark.read.csv(f"{scratch}/q4", header=True).collect() if r["Correlation"]]
    assert ranks == sorted(ranks, reverse=True)


def test_watermarked_days_in_two_time_zones(spark, scratch):
    rows = [(i, f"202101{d:02d}T000000", 100.0 * d) for i, d in enumerate([4, 4, 5, 6, 20])]
    spark.createDataFrame(rows, "sale_id long, date string, price double").coalesce(1).write.parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            stream = spark.readStream.schema("sale_id long, date string, price double").parquet(f"{scratch}/in")
            out = f"{scratch}/{zone.split('/')[0]}"
            sales_streams.daily_sales_watermarked_stream(stream, f"{out}/out", f"{out}/state").awaitTermination()
            days = sales_streams.read_result(spark, f"{out}/out")
            assert days.columns == ["sale_day", "n_sales", "n_priced", "avg_price"]
            assert {(r[0], r[1]) for r in days.collect()} == {
                (datetime.date(2021, 1, d), n) for d, n in ((4, 2), (5, 1), (6, 1))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_deviation_of_high_prices_a_cent_apart(spark):
    rows = [(1, 5_000_000.00), (1, 5_000_000.01), (2, 7.0)]
    found = {r["g"]: r["trimmed_stddev"] for r in sigma_clip(spark.createDataFrame(rows, "g int, v double"), "g", "v").collect()}
    assert abs(found[1] - 0.00707107) < 1e-6 and found[2] is None
