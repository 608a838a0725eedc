"""Hand-built inputs for the decisions that are easy to get wrong, checked
against hand-worked answers or brute-force Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.functions.columns import col
from hedonic.operators.changes import apply_net_changes, net_changes, normalized_changes
from hedonic.operators.cohorts import cohort_difference, cohort_stats
from hedonic.operators.correlation import rank_by_correlation, target_correlations
from hedonic.operators.quantiles import nearest_rank_quantiles
from hedonic.operators.records import fill_numeric_zero, numeric_features, with_renovation_flag
from hedonic.operators.regression import fit_least_squares, predict
from hedonic.operators.sequences import with_previous
from hedonic.operators.trimming import sigma_clip
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_rank_quantiles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 50)) if rnd.random() > 0.1 else None)
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    # A tiny accuracy makes the sketch coarse, exercising the bracket checks.
    for acc in (10_000, 7):
        got = {r.g: r for r in nearest_rank_quantiles(df, "v", probs, by=["g"], accuracy=acc).collect()}
        for g in ["a", "b", None]:
            vals = sorted(v for k, v in rows if k == g and v is not None)
            for name, p in probs.items():
                assert got[g][name] == vals[max(1, math.ceil(p * len(vals))) - 1]
            assert got[g]["n"] == len(vals)


def test_renovation_flag_and_cohorts(spark):
    rows = [(100.0, 1950, 0), (200.0, 1960, 1960), (400.0, 1970, 1990), (600.0, 1980, None),
            (300.0, 2000, None), (None, 2010, 0)]
    df = spark.createDataFrame(rows, "price double, yr_built int, yr_renovated int")
    flagged = with_renovation_flag(df)
    assert sorted((r.price, r.IsRenovated) for r in flagged.collect()) == \
        [(100.0, 0), (200.0, 0), (300.0, 0), (400.0, 1), (600.0, 1)]
    stats = {r.IsRenovated: (r.AveragePrice, r.PriceStdDev) for r in cohort_stats(flagged).collect()}
    assert stats[0][0] == 200.0 and math.isclose(stats[0][1], 100.0)
    assert stats[1][0] == 500.0 and math.isclose(stats[1][1], 141.421356, rel_tol=1e-6)
    diff = cohort_difference(flagged).first()
    assert diff.price_difference == 300.0 and diff.difference_pct == 150.0
    one = cohort_difference(flagged.where("IsRenovated = 0")).first()
    assert one.renovated_avg is None and one.price_difference is None


def test_correlation_nulls_as_zero_constant_is_null_and_signed_order(spark):
    rows = [(1.0, 2.0, 4, 5.0, 1), (2.0, None, 3, 5.0, 2), (3.0, 7.0, 2, 5.0, 3), (4.0, 8.0, 1, 5.0, 4)]
    df = spark.createDataFrame(rows, "y double, x double, neg int, c double, id bigint")
    prepared = fill_numeric_zero(df)
    feats = numeric_features(prepared, "y")
    assert feats == ["x", "neg", "c"]
    ranked = rank_by_correlation(target_correlations(prepared, "y", feats)).collect()
    got = {r.Feature: (r.Correlation, r["rank"]) for r in ranked}
    assert math.isclose(got["x"][0], 0.835658, rel_tol=1e-5) and got["x"][1] == 1
    assert got["neg"] == (-1.0, 2)
    assert got["c"] == (None, 3)


def _brute_clip(values, k=3.0):
    kept, iterations = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / (len(kept) - 1)) if len(kept) > 1 else None
        if not s:
            return kept, iterations, m, s
        nxt = [v for v in kept if abs(v - m) <= k * s]
        if len(nxt) == len(kept):
            return kept, iterations, m, s
        kept, iterations = nxt, iterations + 1


def test_sigma_clip_matches_brute_force(spark):
    rnd = random.Random(7)
    groups = {1: [100.0] * 30 + [1e6], 2: [5.0], 3: [float(rnd.randint(1, 20)) for _ in range(200)] + [500.0, 900.0, 5000.0],
              None: [1.0, 2.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(4, None)]
    got = {r.g: r for r in sigma_clip(spark.createDataFrame(rows, "g int, v double"), "g", "v").collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        kept, it, m, s = _brute_clip(vs)
        assert got[g].n_kept == len(kept) and got[g].n_removed == len(vs) - len(kept)
        assert got[g].iterations == it
        assert math.isclose(got[g].trimmed_mean, m, rel_tol=1e-9)
        assert (got[g].trimmed_stddev is None) == (s is None)


def test_previous_record_matches_window_order(spark):
    rows = [(1, "20210101", 10, 1.0), (1, "20210101", 11, 2.0), (1, "20210105", 9, 3.0),
            (2, "20210103", 5, None), (1, "20220101", 20, 4.0), (3, "20210101", 1, 1.0)]
    df = spark.createDataFrame(rows, "id int, date string, sale_id int, price double")
    out = with_previous(df, "id", "date", "sale_id", ["sale_id", "price"]).collect()
    prev = {r.sale_id: r.prev_sale_id for r in out}
    assert prev == {10: None, 11: 10, 9: 11, 20: 9, 5: None, 1: None}


def test_change_feed_merge_is_order_free_and_idempotent(spark):
    # Invented change rows for the test.
    ups = [(1, 100, " u ", "2021-01-02 00:00:00", 5.0, None), (2, 100, "U", "2021-01-01 00:00:00", 7.0, 3),
           (2, 100, "U", "2021-01-01 00:00:00", 7.0, 3), (3, 200, "d", "2021-01-01 00:00:00", None, None),
           (4, 300, "X", "2021-01-01 00:00:00", 1.0, None), (5, 999, "U", "2021-01-01 00:00:00", 1.0, None)]
    updates = spark.createDataFrame(ups, "update_id long, sale_id long, op string, changed_at string, "
                                         "price double, condition int").withColumn(
        "changed_at", F.to_timestamp("changed_at")).withColumn("yr_renovated", F.lit(None).cast("int"))
    records = spark.createDataFrame([(100, 1.0, 1, 0), (200, 2.0, 2, 0), (300, 3.0, 3, 0)],
                                    "sale_id long, price double, condition int, yr_renovated int")
    merged = apply_net_changes(records, net_changes(normalized_changes(updates)))
    assert sorted(tuple(r) for r in merged.collect()) == [(100, 5.0, 3, 0), (300, 3.0, 3, 0)]
    again = apply_net_changes(merged, net_changes(normalized_changes(updates)))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def test_least_squares_reaches_the_minimum(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(400, 3)) * [1000, 30, 0.2] + [2000, 1970, 45]
    x = np.column_stack([x, x[:, 0] * 2, np.zeros(400)])  # a collinear and a constant column
    y = 50 + x[:, 0] * 3 - x[:, 1] * 7 + x[:, 2] * 1000 + rnd.normal(size=400)
    names = ["a", "b", "c", "d", "z"]
    df = spark.createDataFrame([(float(t), *map(float, row)) for t, row in zip(y, x)],
                               "y double, " + ", ".join(f"{n} double" for n in names))
    model = fit_least_squares(df, "y", names)
    pred = np.array([r.p for r in predict(df, model, "p").select("p").collect()])
    order = [float(r.y) for r in df.select("y").collect()]
    design = np.column_stack([np.ones(400), x])
    best, *_ = np.linalg.lstsq(design, y, rcond=None)
    mse_best = float(np.mean((design @ best - y) ** 2))
    mse = float(np.mean((pred - np.array(order)) ** 2))
    assert abs(mse - mse_best) <= 1e-6 * mse_best


def test_sigma_clip_on_the_sales_table(spark, data_dir):
    """Every zipcode of the stored sales against the plain-Python passes."""
    from hedonic.plans.summaries import trimmed_zipcode_price_stats
    from hedonic.operators.records import sale_records
    from hedonic.sources.tables import read_table
    root = f"{data_dir}/sf0.01"
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price"]).collect()
    groups: dict = {}
    for r in recs:
        if r.price is not None:
            groups.setdefault(r.zipcode, []).append(r.price)
    got = {r.zipcode: r for r in trimmed_zipcode_price_stats(spark, root).collect()}
    assert set(got) == set(groups)
    for z, vs in groups.items():
        kept, it, m, s = _brute_clip(vs)
        assert (got[z].n_kept, got[z].iterations) == (len(kept), it)
        assert math.isclose(got[z].trimmed_mean, m, rel_tol=1e-9)
