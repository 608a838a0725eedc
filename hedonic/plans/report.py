"""The batch run: all four analyses written as single CSV files.

``q1`` holds the extreme feature groups, ``q2`` the zipcode-by-year matrix
(wide), ``q2_more`` the same matrix gap-filled, ``q3`` the renovation cohorts
and ``q4`` the feature ranking in rank order.  Each output is a folder with one
headed CSV file (nulls as empty fields), replaced on every run.  The root can
be a local folder or any Hadoop file-system URI (object stores included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.plans.csv_ingest import sales_csv_ingest
from hedonic.plans.extremes import extreme_groups_of
from hedonic.plans.features import price_feature_ranking, top_price_features
from hedonic.plans.matrices import location_year_filled_wide, location_year_wide
from hedonic.plans.renovation import renovation_price_impact
from hedonic.session import scratch_path
from hedonic.sources.csv_files import write_csv
from hedonic.sources.tables import SALE_COLUMNS, read_table, table_path

OUTPUTS = ["q1", "q2", "q2_more", "q3", "q4"]


def write_report(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the five outputs under ``out_root`` and return ``(output, row_count)``
    with the data rows of each written file, counted by reading it back."""
    out_root = out_root.rstrip("/")
    sales = read_table(spark, root, "house_sales")
    ranking = price_feature_ranking(spark, root)
    tables = {
        "q1": (extreme_groups_of(sales), None),
        "q2": (location_year_wide(spark, root), ["zipcode"]),
        "q2_more": (location_year_filled_wide(spark, root), ["zipcode"]),
        "q3": (renovation_price_impact(spark, root), None),
        "q4": (ranking.select("Feature", "Correlation"), [F.desc_nulls_last(F.round("Correlation", 12)), "Feature"]),
    }
    counts = []
    for name in OUTPUTS:
        df, order = tables[name]
        write_csv(df, f"{out_root}/{name}", single_file=True, order_by=order)
        written = spark.read.option("header", "true").csv(f"{out_root}/{name}")
        counts.append((name, written.count()))
    schema = T.StructType([T.StructField("output", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def house_price_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the batch report into ``out_root``, by default a new folder below the checkpoint root."""
    return write_report(spark, root, out_root or scratch_path(spark, "house_price_report"))


def findings(spark: SparkSession, root: str) -> DataFrame:
    """What the analyses found, in eight numbered rows: the mean price of renovated and
    of other houses, their difference, and the five features that go most with price.
    A missing cohort gives null, and so does the difference with it."""
    means = {r["IsRenovated"]: r["AveragePrice"] for r in renovation_price_impact(spark, root).collect()}
    renovated, others = means.get(1), means.get(0)
    rows = [("renovated_avg", renovated), ("not_renovated_avg", others),
            ("price_difference", None if None in (renovated, others) else renovated - others)]
    rows += [(r["Feature"], r["Correlation"]) for r in top_price_features(spark, root).collect()]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)],
                                 "position int, name string, value double")


def as_sales_table(records: DataFrame, root: str) -> str:
    """Write sale records from CSV files as the table that the analyses read, below
    ``root``, which is returned.  CSV files name no sale: every row is one, and gets a
    number of its own."""
    numbered = records.withColumn("sale_id", F.monotonically_increasing_id()).select(SALE_COLUMNS)
    numbered.write.mode("overwrite").parquet(table_path(root, "house_sales"))
    return root


def write_csv_price_report(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """The batch run from delivered CSV lines: load them, write the five outputs under
    ``out_root``, loaded and rejected lines under ``delivered`` there, and return the findings."""
    table = as_sales_table(sales_csv_ingest(spark, root, f"{out_root}/delivered"), scratch_path(spark, "csv_price_report"))
    write_report(spark, table, out_root)
    return findings(spark, table)


def csv_price_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the report on delivered CSV lines into ``out_root``, by default a new folder
    below the checkpoint root."""
    return write_csv_price_report(spark, root, out_root or scratch_path(spark, "csv_price_report"))
