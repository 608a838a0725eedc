"""Tables kept as versions: each run adds a complete one, readers take the latest.

``versions/<time>`` below a table's folder holds one version as Parquet, and
``published`` names those that were written to the end.  A job can therefore read the
table that it replaces, a run that dies leaves the former version in force, and
nothing is deleted: whoever owns the folder decides how long old versions stay.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "version string"


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and return that version."""
    version = f"{time.time_ns():020d}"
    df.write.parquet(f"{folder}/versions/{version}")
    name = df.sparkSession.createDataFrame([(version,)], _PUBLISHED).coalesce(1)
    name.write.mode("append").parquet(f"{folder}/published")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/versions/{version}")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The version of the table in ``folder`` that was published last."""
    version = spark.read.schema(_PUBLISHED).parquet(f"{folder}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{folder}/versions/{version}")
