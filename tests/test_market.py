"""Comparables, month-end values, the market model, subtotals and price breaks against
plain computations of the same."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from hedonic.operators.nearest import few_of_each_spot, with_close_points
from hedonic.plans import market, updates
from tests.helpers import assert_same_rows

SALE = "sale_id long, id long, date string, price double, lat double, long double, sqft_living int"


def _comparables(rows, most=15):
    rows = [r for r in rows if None not in (r[3], r[4], r[5]) and r[6] and r[6] > 0]
    latest = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        latest[r[1]] = r
    ids = np.array(sorted(latest))
    spot = np.array([[round(latest[i][4] * 1e4), round(latest[i][5] * 1e4)] for i in ids]).reshape(-1, 2)
    per_sqft = np.array([latest[i][3] / latest[i][6] for i in ids])
    sqft = np.array([latest[i][6] for i in ids])
    found = []
    for sale_id, own, _, price, lat, long, living in rows:
        dy, dx = spot[:, 0] - round(lat * 1e4), spot[:, 1] - round(long * 1e4)
        order = np.argsort(100 * dy * dy + 49 * dx * dx, kind="stable")
        order = order[ids[order] != own][:most]
        mean = per_sqft[order].mean() if len(order) else None
        found.append((sale_id, len(order), mean, float(sqft[order].mean()) if len(order) else None,
                      price / living / mean if mean else None))
    return found


def test_comparables_equal_comparing_all_houses(spark):
    random.seed(3)
    rows = []
    for i in range(900):
        # A crowded spot, a dense area, a sparse one and a few houses far away.
        lat, long = random.choice([(47.5, -122.0), (47.5 + random.randint(0, 30) / 1e4, -122 + random.randint(0, 9) / 1e3),
                                   (47 + random.random(), -122 - random.random()), (47.5, -122.001)])
        if i % 300 == 0:
            lat, long = 10.0 + i, 20.0
        rows.append((i, i % 800, f"2021{1 + i % 12:02d}01T000000", random.choice([None, 0.0, 1e5 * (1 + i % 9), 3e5]),
                     round(lat, 4), round(long, 3), random.choice([0, None, 1000, 1500 + i])))
    found = market.comparables(spark.createDataFrame(rows, SALE)).collect()
    assert_same_rows(found, _comparables(rows))


@pytest.mark.parametrize("houses", [0, 1, 7])
def test_comparables_of_few_houses(spark, houses):
    rows = [(i, i, "20210101T000000", 100.0 * (i + 1), 47.0 + i, -122.0, 10) for i in range(houses)]
    assert_same_rows(market.comparables(spark.createDataFrame(rows, SALE)).collect(), _comparables(rows))


def test_nearest_sales_of_the_stored_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = duckdb.sql(f"""SELECT DISTINCT sale_id, id, date, price, lat, long, sqft_living
                          FROM '{root}/house_sales.parquet'""").fetchall()
    assert_same_rows(market.nearest_sales_comparables(spark, root).collect(), _comparables(rows))


def test_month_end_values_equal_a_replay(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sales = duckdb.sql(f"""SELECT DISTINCT sale_id, date[:4] || '-' || date[5:6], price, condition, yr_renovated
                           FROM '{root}/house_sales.parquet'""").fetchall()
    feed = duckdb.sql(f"""SELECT DISTINCT changed_at, update_id, sale_id, upper(trim(op)), price, condition, yr_renovated
                          FROM '{root}/sale_updates.parquet' WHERE upper(trim(op)) IN ('U', 'D')""").fetchall()
    changes = {s[0]: [] for s in sales}
    for change in sorted(feed, key=lambda c: c[:2]):
        if change[2] in changes:
            changes[change[2]].append(change)
    months = {s[1] for s in sales} | {f"{c[0]:%Y-%m}" for own in changes.values() for c in own}
    day, every = datetime.date.fromisoformat(min(months) + "-01"), []
    while f"{day:%Y-%m}" <= max(months):
        every.append(f"{day:%Y-%m}")
        day = (day + datetime.timedelta(days=32)).replace(day=1)
    expected = []
    for sale_id, sold, *values in sales:
        for month in every:
            now, there = list(values), month >= sold
            for changed_at, _, _, op, *new in changes[sale_id]:
                if f"{changed_at:%Y-%m}" > month:
                    break
                if op == "D":
                    there = False
                    break
                now = [old if x is None else x for old, x in zip(now, new)]
            if there:
                expected.append((month, sale_id, *now))
    found = updates.sale_values_at_month_end(spark, root)
    assert_same_rows(found.collect(), expected)
    merged = updates.sale_updates_merge(spark, root).select("sale_id", "price", "condition", "yr_renovated")
    assert_same_rows(found.where(found.month == max(months)).drop("month").collect(), merged.collect())


def test_market_model_equals_a_dense_fit(spark):
    random.seed(5)
    months = [f"2021-{m:02d}" for m in range(1, 9)]
    rows = [(random.choice([1, 1, 1, *range(2, 60)]), random.choice(months), random.gauss(12, 0.4),
             random.randint(0, 5), random.randint(0, 1)) for _ in range(400)]
    table = spark.createDataFrame(rows, "id long, month string, y double, condition int, IsRenovated int")
    found = market.house_and_month_effects(table, "id", "month", "y", ["condition", "IsRenovated"])
    assert [t for t, _ in found] == [*months, "condition", "IsRenovated"] and found[0][1] == 0
    houses = sorted({r[0] for r in rows})
    design = np.array([[*(float(r[0] == h) for h in houses), *(float(r[1] == m) for m in months), r[3], r[4]] for r in rows])
    y = np.array([r[2] for r in rows])
    least = np.sum((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2)
    rest = y - design[:, len(houses):] @ np.array([c for _, c in found])
    error = sum(np.sum((own - own.mean()) ** 2) for h in houses for own in [rest[[r[0] == h for r in rows]]])
    assert error <= least * (1 + 1e-6) + 1e-9


def test_market_model_without_repeated_sales(spark):
    none = spark.createDataFrame([], "id long, month string, y double, c int")
    assert market.house_and_month_effects(none, "id", "month", "y", ["c"]) == []
    once = spark.createDataFrame([(1, "2021-01", 5.0, 1), (2, "2021-02", 6.0, 2)], none.schema)
    assert dict(market.house_and_month_effects(once, "id", "month", "y", ["c"])).keys() == {"2021-01", "2021-02", "c"}


def test_price_cube_equals_grouping_sets(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    with duckdb.connect() as db:
        for name in ("house_sales", "zip_areas"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
        expected = db.execute(market.PRICE_CUBE_SQL).fetchall()
    found = market.price_cube(spark, root).collect()
    assert_same_rows(found, expected)
    # An unknown decade is a group of its own, apart from the subtotal over all decades.
    assert {r.by_decade for r in found if r.location_level == "all" and r.decade is None} == {True, False}


def _cost(values, cuts, whole):
    parts = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
    return sum(float(np.sum((p - p.mean()) ** 2)) for p in parts) + 0.3 * whole * (len(parts) - 1)


def test_price_levels_equal_an_exhaustive_search():
    chance = np.random.default_rng(2)
    for n in range(1, 14):
        for _ in range(12):
            values = np.round(chance.normal(5e5, 1e4, n) + 1e5 * (np.arange(n) > chance.integers(0, n)), -3)
            whole = float(np.sum((values - values.mean()) ** 2))
            cuts = [[0, *inner] for k in range(n // 3) for inner in combinations(range(3, n - 2), k)
                    if all(b - a >= 3 for a, b in zip([0, *inner], [*inner, n]))] or [[0]]
            least = min(_cost(values, c, whole) for c in cuts)
            found = market.price_levels(values)
            assert found in cuts and _cost(values, found, whole) <= least + 1e-6 * whole
            assert market.price_levels(values * 7) == found
    assert market.price_levels(np.full(24, 123456.7)) == [0]


def test_price_breaks_cover_each_zipcode(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    monthly = duckdb.sql(f"""SELECT zipcode, month, avg(price) FROM (
        SELECT DISTINCT sale_id, zipcode, date[:4] || '-' || date[5:6] AS month, price FROM '{root}/house_sales.parquet')
        WHERE price IS NOT NULL GROUP BY ALL ORDER BY month""").fetchall()
    series = {}
    for zipcode, month, price in monthly:
        series.setdefault(zipcode, []).append((month, price))
    expected = []
    for zipcode, own in series.items():
        cuts = market.price_levels(np.array([p for _, p in own]))
        for a, b in zip(cuts, [*cuts[1:], len(own)]):
            expected.append((zipcode, own[a][0], own[b - 1][0], b - a, float(np.mean([p for _, p in own[a:b]]))))
    assert_same_rows(market.zipcode_price_breaks(spark, root).collect(), expected)


def test_places_among_many_points_find_the_nearest_without_a_wider_search(spark):
    random.seed(5)
    spots = [(random.randrange(3000), random.randrange(3000)) for _ in range(12_000)]
    points = few_of_each_spot(spark.createDataFrame([(y, x, i, float(i)) for i, (y, x) in enumerate(spots)],
                                                    "y long, x long, id long, value double"), 4)
    places = spark.createDataFrame([(i, *spots[i]) for i in range(0, 12_000, 40)], "place long, y long, x long")
    found = with_close_points(places, points, 4).collect()
    assert len(found) == 300
    assert sum(r["near"] is not None for r in found) > 290
    at = np.array(spots)
    for r in found:
        distance = 100 * (at[:, 0] - r["y"]) ** 2 + 49 * (at[:, 1] - r["x"]) ** 2
        nearest = np.argsort(distance, kind="stable")[:4].tolist()
        assert r["near"] is None or [tuple(p) for p in r["near"]] == [(distance[i], i, float(i)) for i in nearest]
