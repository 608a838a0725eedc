"""Quantiles of stored days, areas of expensive sales and resale alerts against plain
computations of the same."""

from __future__ import annotations

import datetime
import math
import os
import random

import duckdb
import pyarrow.parquet as pq

from hedonic.plans import hot_spots, periods, streams
from hedonic.sources.tables import HOUSE_SALES_SCHEMA, stream_table
from hedonic.streaming import resale_alerts
from tests.helpers import assert_same_rows


def _near_rank(prices, p, value):
    """Whether ``value`` is a price at a position near enough to the wanted one."""
    prices, wanted = sorted(prices), math.ceil(p * len(prices))
    return any(v == value and abs(i - wanted) <= 0.01 * len(prices) + 1 for i, v in enumerate(prices, 1))


def test_quantiles_of_all_month_spans(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    prices = {}
    for month, price in duckdb.sql(f"""SELECT date[:4] || '-' || date[5:6], price FROM (
            SELECT DISTINCT sale_id, date, price FROM '{root}/house_sales.parquet') WHERE price IS NOT NULL""").fetchall():
        prices.setdefault(month, []).append(price)
    rows = {(r["first_month"], r["last_month"]): r for r in periods.price_quantiles_any_period(spark, root).collect()}
    assert set(rows) == {(a, b) for a in prices for b in prices if a <= b}
    for (first, last), r in rows.items():
        span = [p for month in prices if first <= month <= last for p in prices[month]]
        assert r["n_priced"] == len(span) and r["p10"] <= r["p50"] <= r["p90"]
        assert all(_near_rank(span, p, r[name]) for name, p in periods.QUANTILES.items())


def test_days_are_added_and_replaced(spark, scratch):
    def add(*rows):
        periods.add_days(spark.createDataFrame(rows, "sale_id long, date string, price double"), f"{scratch}/days")
    add((1, "20210101T000000", 5.0), (1, "20210101T000000", 5.0), (2, "20210102T000000", 9.0), (3, "20210102T000000", None))
    add((4, "20210103T000000", 1.0))
    add((2, "20210102T000000", 7.0), (5, "20210102T000000", 8.0))
    days = periods.day_summaries(spark, f"{scratch}/days")

    def between(first, last):
        return [tuple(r) for r in periods.quantiles_between(
            days, datetime.date(2021, 1, first), datetime.date(2021, 1, last)).collect()]
    assert between(1, 3) == [(4, 1.0, 5.0, 8.0)] and between(2, 2) == [(2, 7.0, 7.0, 8.0)] and between(4, 9) == []


def _areas(rows):
    """Areas found by comparing all expensive sales with each other."""
    prices = sorted(r[1] for r in rows if r[1] is not None)
    cutoff = prices[math.ceil(0.9 * len(prices)) - 1] if prices else 0
    dear = [r for r in rows if r[1] is not None and r[1] >= cutoff and None not in r[2:]]
    spots = [(round(r[2] * 1e4), round(r[3] * 1e4)) for r in dear]

    def near(i):
        y, x = spots[i]
        return [j for j, (v, u) in enumerate(spots) if 100 * (v - y)**2 + 49 * (u - x)**2 <= 3240000]
    around = [near(i) for i in range(len(dear))]
    left, found = {i for i, n in enumerate(around) if 200 * len(n) >= len(dear)}, []
    while left:
        area, edge = set(), [left.pop()]
        while edge:
            i = edge.pop()
            area.add(i)
            edge += [j for j in around[i] if j in left]
            left -= set(edge)
        own = [dear[i] for i in area]
        found.append((min(r[0] for r in own), len(own), sum(r[1] for r in own) / len(own),
                      min(r[2] for r in own), max(r[2] for r in own), min(r[3] for r in own), max(r[3] for r in own)))
    return found


def test_hot_spots_equal_comparing_all_sales(spark):
    chance = random.Random(5)
    rows = [(i, 100.0, 47.0, -122.0) for i in range(9000)] + [(9990, None, 47.0, -122.0), (9991, 900.0, None, -122.0)]
    for i in range(1000):
        # Dense clusters, chains between them and single sales far away.
        lat, long = chance.choice([
            (chance.gauss(47.5, 0.01), chance.gauss(-122.2, 0.01)), (chance.gauss(47.62, 0.02), chance.gauss(-122.1, 0.02)),
            (47.3 + chance.randrange(20) / 60, -122.3), (47.3, -122.3 + chance.randrange(20) / 41),
            (chance.uniform(-1, 1), chance.uniform(-1, 1))])
        rows.append((10_000 + i, 500.0 + i % 7, round(lat, 4), round(long, 4)))
    expected = _areas(rows)
    assert len(expected) == 3  # the two clusters and the two chains, which meet
    found = hot_spots.hot_spots(spark.createDataFrame(rows, "sale_id long, price double, lat double, long double"))
    assert_same_rows(found.collect(), expected)


def test_hot_spots_of_the_stored_table_and_of_none(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = duckdb.sql(f"SELECT DISTINCT sale_id, price, lat, long FROM '{root}/house_sales.parquet'").fetchall()
    assert_same_rows(hot_spots.price_hot_spots(spark, root).collect(), _areas(rows))
    none = spark.createDataFrame([(1, None, 1.0, 1.0)], "sale_id long, price double, lat double, long double")
    assert hot_spots.hot_spots(none).count() == 0


RESALES_WITHIN_A_YEAR = """
WITH s AS (SELECT DISTINCT sale_id, id, price, strptime(date[:8], '%Y%m%d')::DATE AS day FROM '{}')
SELECT b.sale_id, a.sale_id, b.id, (b.day - a.day)::INT, b.price - a.price
FROM s a JOIN s b ON a.id = b.id AND b.day - a.day BETWEEN 1 AND 365"""


def test_alerts_in_batches_and_after_restarts(spark, data_dir, scratch):
    table = f"{data_dir}/odd/house_sales.parquet"
    expected = duckdb.sql(RESALES_WITHIN_A_YEAR.format(table)).fetchall()
    assert expected
    rows = pq.read_table(table)
    rows = rows.take(random.Random(2).sample(range(len(rows)), len(rows)))  # later sales may come first
    os.makedirs(f"{scratch}/in")
    step, given = -(-len(rows) // 3), set()
    for i in range(3):
        for part in range(2):  # the second file repeats some sales of the first
            pq.write_table(rows.slice(i * step + part * step // 3, step - part * step // 3), f"{scratch}/in/{i}{part}.parquet")
        stream = spark.readStream.schema(HOUSE_SALES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
        resale_alerts.resale_alerts_stream(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()
        now = {tuple(r) for r in resale_alerts.alerts(spark, f"{scratch}/out").collect()}
        assert given <= now
        given = now
    assert_same_rows(resale_alerts.alerts(spark, f"{scratch}/out").collect(), expected)


def test_alerts_of_the_stored_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_rows(streams.resale_alerts_stream(spark, root).collect(),
                     duckdb.sql(RESALES_WITHIN_A_YEAR.format(f"{root}/house_sales.parquet")).fetchall())


def test_alerts_need_no_lookup_for_each_sale(spark, data_dir, scratch):
    """Sales seen before are joined as a table; the stream holds no state of its own."""
    query = resale_alerts.resale_alerts_stream(stream_table(spark, f"{data_dir}/sf0.001", "house_sales"),
                                               f"{scratch}/out", f"{scratch}/state")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
