"""Each analysis against the DuckDB statement of what it returns, at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from hedonic.plans import (features,
                           summaries)

TABLES = ["house_sales", "sale_updates", "zip_areas", "sale_csv_lines", "house_renovations"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return root, con


def test_price_quantiles_within_rank_bound(spark, tables):
    """Each returned price holds a position within 0.0001 * n of ceil(p * n)."""
    import math
    root, con = tables
    rows = summaries.price_quantiles(spark, root).collect()
    prices = [r[0] for r in con.sql(
        "SELECT price FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales) "
        "WHERE price IS NOT NULL ORDER BY price").fetchall()]
    n = len(prices)
    assert [r["probability"] for r in rows] == [0.01, 0.5, 0.99]
    for r in rows:
        target = max(1, math.ceil(r["probability"] * n))
        first = prices.index(r["price"]) + 1
        last = n - prices[::-1].index(r["price"])
        gap = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert gap <= 0.0001 * n
