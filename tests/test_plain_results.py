"""Analyses against plain pandas and numpy versions of what they return."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from hedonic.plans import csv_ingest, extremes, features, streams, summaries, updates
from hedonic.sources.delivered_csv import CSV_NAMES
from hedonic.sources.tables import SALE_CSV_LINES_SCHEMA, SALE_CSV_COLUMNS, SALE_COLUMNS
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def sales(root) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/house_sales.parquet").drop_duplicates("sale_id")


def test_labels_mark_the_extreme_groups(spark, root, sales):
    rows = extremes.extreme_group_labels(spark, root).collect()
    assert len(rows) == len(sales.groupby(["bedrooms", "bathrooms", "sqft_living"], dropna=False))
    tails = [r for r in rows if r["tail"] != "other"]
    assert_same_rows([r[:4] for r in tails], extremes.extreme_price_groups(spark, root).collect())
    low, other, high = ([r["avg_price"] for r in rows if r["tail"] == t and r["avg_price"] is not None]
                        for t in ("low", "other", "high"))
    assert max(low) < min(other) and max(other) < min(high)


def test_price_model_on_held_out_sales(spark, root, sales):
    known = sales[sales["price"].notna()].copy()
    known["yr_renovated"] = known["yr_renovated"].fillna(known["yr_built"].max())
    known["IsRenovated"] = (known["yr_renovated"] > known["yr_built"]).astype(float)
    x = known[features.PRICE_FEATURES].fillna(0).to_numpy(float)
    x = np.c_[np.ones(len(x)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)]
    y, test = known["price"].to_numpy(), known["sale_id"].to_numpy() % 5 == 0
    guess = x[test] @ np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    rmse = np.sqrt(np.mean((y[test] - guess) ** 2))
    found = features.price_model_evaluation(spark, root).first()
    assert (found["n_train"], found["n_test"]) == ((~test).sum(), test.sum())
    assert math.isclose(found["rmse"], rmse, rel_tol=1e-3)
    assert math.isclose(found["r2"], 1 - rmse ** 2 / y[test].var(), rel_tol=1e-3)
    predicted = {r["sale_id"]: r["predicted_price"] for r in features.price_predictions(spark, root).collect()}
    assert set(predicted) == set(known["sale_id"][test])
    assert np.allclose([predicted[i] for i in known["sale_id"][test]], guess, rtol=1e-2, atol=rmse / 100)


def test_profile_and_preview(spark, root):
    profile = summaries.sales_schema_profile(spark, root).orderBy("position").collect()
    assert [r["column_name"] for r in profile] == SALE_COLUMNS
    assert [r["data_type"] for r in profile][:4] == ["bigint", "bigint", "string", "double"]
    preview = summaries.sales_preview(spark, root)
    stored = spark.read.parquet(f"{root}/house_sales.parquet")
    assert preview.count() == 20
    assert preview.exceptAll(stored).count() == 0


def test_every_version_of_every_sale(spark, root, sales, scratch):
    fields = ["price", "condition", "yr_renovated"]
    feed = pd.read_parquet(f"{root}/sale_updates.parquet").drop_duplicates("update_id")
    feed["op"] = feed["op"].str.strip().str.upper()
    changes = {k: g for k, g in feed.sort_values(["changed_at", "update_id"]).groupby("sale_id")}
    expected = []
    for sale in sales[["sale_id", *fields]].itertuples(index=False):
        versions, values = [[0, *sale[1:], None, None, True]], list(sale[1:])
        for change in changes.get(sale[0], feed[:0]).itertuples():
            if change.op not in ("U", "D"):
                continue
            versions[-1][5:] = [change.changed_at.to_pydatetime(), False]
            if change.op == "D":
                break
            values = [old if pd.isna(new) else new for old, new in zip(values, (getattr(change, f) for f in fields))]
            versions.append([len(versions), *values, change.changed_at.to_pydatetime(), None, True])
        expected += [(sale[0], *(None if v is None or v != v else v for v in row)) for row in versions]
    got = updates.sale_record_versions(spark, root, scratch)
    seconds = [(*r[:5], *(t and t.timestamp() for t in r[5:7]), r[7]) for r in got.collect()]
    for i, row in enumerate(expected):
        at = [t and pd.Timestamp(t).tz_localize(t.tzinfo or "UTC").timestamp() if t and t.tzinfo is None
              else t and t.timestamp() for t in row[5:7]]
        expected[i] = (*row[:5], *at, row[7])
    assert_same_rows(seconds, expected)
    current = got.where("is_current").select("sale_id", *fields)
    merged = updates.sale_updates_merge(spark, root, f"{scratch}/merge").select("sale_id", *fields)
    assert_same_rows(current.collect(), merged.collect())


def test_files_add_up_and_types_are_inferred(spark, root, scratch):
    """Lines made up for the test: two files that repeat a sale, with junk between."""
    good = ",".join(["7", "20210104T000000", "3e5", "3"] + [""] * 17)
    other = good.replace("3e5", "4")
    lines = [("a", 1, ",".join(CSV_NAMES)), ("a", 2, good), ("a", 3, good), ("a", 4, "x,y"),
             ("b", 1, " "), ("b", 2, good + "\r"), ("b", 3, other), ("b", 4, good.replace(",3,", ",none,"))]
    (spark.createDataFrame(lines, SALE_CSV_LINES_SCHEMA).write.parquet(f"{scratch}/sale_csv_lines.parquet"))
    assert_same_rows(csv_ingest.sales_csv_file_summary(spark, scratch).collect(),
                     [("a", 4, 1, 1, 1, 1), ("b", 4, 1, 1, 1, 1)])
    kinds = {r[0]: r[2] for r in csv_ingest.sales_csv_inferred_schema(spark, scratch).collect()}
    assert (kinds["id"], kinds["date"], kinds["price"], kinds["bedrooms"], kinds["lat"]) == (
        "int", "string", "double", "string", "string")
    assert len(kinds) == len(SALE_CSV_COLUMNS)
    totals = csv_ingest.sales_csv_file_summary(spark, root).toPandas()
    assert (totals["n_lines"] == totals[["n_skipped", "n_loaded", "n_repeated", "n_rejected"]].sum(axis=1)).all()
    assert totals["n_loaded"].sum() == csv_ingest.sales_csv_ingest(spark, root).count()


def test_round_trip_and_streamed_lines_lose_nothing(spark, root, scratch):
    back = csv_ingest.sales_csv_roundtrip(spark, root, f"{scratch}/csv")
    assert_same_rows(back.collect(), summaries.house_sales_dedup(spark, root).collect())
    assert_same_rows(streams.sales_csv_stream_ingest(spark, root, f"{scratch}/stream").collect(),
                     csv_ingest.sales_csv_ingest(spark, root).collect())
