"""Headed CSV files: reading with or without a schema, and single-file writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed, comma-separated files.  With ``schema`` the types are fixed
    (no inference pass); without, Spark infers them from the values."""
    reader = spark.read.option("header", "true").option("sep", ",")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              order_by: Sequence[Column | str] | None = None) -> None:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output.

    Nulls are written as empty fields.  ``single_file`` gathers the rows into
    one part file -- meant for small result tables such as the analyses'
    outputs; large tables keep one file per partition.  ``order_by`` sorts the
    rows (within the single file when one is asked for).
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    (out.write.mode("overwrite").option("header", "true").option("sep", ",")
     .option("nullValue", "").csv(path))
