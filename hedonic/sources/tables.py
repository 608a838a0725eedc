"""Schemas of the house-sale tables and readers that apply them.

Reading with an explicit schema skips inference and keeps the column types
stable across files, which the correlation analysis depends on (only int and
double columns count as features).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 21 columns of the delivered house-sales CSV files, in file order.
SALE_CSV_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("date", T.StringType()),
    ("price", T.DoubleType()),
    ("bedrooms", T.IntegerType()),
    ("bathrooms", T.DoubleType()),
    ("sqft_living", T.IntegerType()),
    ("sqft_lot", T.IntegerType()),
    ("floors", T.DoubleType()),
    ("waterfront", T.IntegerType()),
    ("view", T.IntegerType()),
    ("condition", T.IntegerType()),
    ("grade", T.IntegerType()),
    ("sqft_above", T.IntegerType()),
    ("sqft_basement", T.IntegerType()),
    ("yr_built", T.IntegerType()),
    ("yr_renovated", T.IntegerType()),
    ("zipcode", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("sqft_living15", T.IntegerType()),
    ("sqft_lot15", T.IntegerType()),
]

SALE_CSV_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALE_CSV_COLUMNS])

HOUSE_SALES_SCHEMA = T.StructType(
    [T.StructField("sale_id", T.LongType(), True)] + list(SALE_CSV_SCHEMA.fields))

SALE_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType(), True),
    T.StructField("sale_id", T.LongType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("changed_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("condition", T.IntegerType(), True),
    T.StructField("yr_renovated", T.IntegerType(), True),
])

ZIP_AREAS_SCHEMA = T.StructType([
    T.StructField("zipcode", T.IntegerType(), True),
    T.StructField("area_name", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("center_lat", T.DoubleType(), True),
    T.StructField("center_long", T.DoubleType(), True),
    T.StructField("land_sqmi", T.DoubleType(), True),
])

SALE_CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

HOUSE_RENOVATIONS_SCHEMA = T.StructType([
    T.StructField("permit_id", T.LongType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("issued_on", T.DateType(), True),
    T.StructField("finished_on", T.DateType(), True),
    T.StructField("work", T.StringType(), True),
    T.StructField("cost", T.DoubleType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "house_sales": HOUSE_SALES_SCHEMA,
    "sale_updates": SALE_UPDATES_SCHEMA,
    "zip_areas": ZIP_AREAS_SCHEMA,
    "sale_csv_lines": SALE_CSV_LINES_SCHEMA,
    "house_renovations": HOUSE_RENOVATIONS_SCHEMA,
}

SALE_COLUMNS: list[str] = [f.name for f in HOUSE_SALES_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a local folder or any Hadoop URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every Parquet file that lands at the
    table's location becomes input of a later micro-batch.

    The location may be a folder of files or a single file; a single file is
    given to the file source as a one-name glob, which it accepts as input.
    """
    path = table_path(root, name)
    base, _, leaf = path.rpartition("/")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base}/{{{leaf}}}")
