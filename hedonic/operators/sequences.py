"""Previous record per key, without piling a hot key into one task.

``lag`` over ``partitionBy(key)`` sorts every record of a key in one task, so a
key holding a large share of the rows becomes a straggler.  Here the records
are partitioned by ``(key, bucket)`` instead, where ``bucket`` is a leading
part of the order (the sale day): within a bucket ``lag`` finds the previous
record, and the first record of a bucket takes the last record of the
previous non-empty bucket of the same key, found by ``lag`` over a table with
one row per (key, bucket).  That table grows with the number of buckets a key
spans (calendar days), not with its number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col


def with_previous(df: DataFrame, key: str, bucket: str, tiebreak: str,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the values of the previous
    record of the same ``key`` in ``(bucket, tiebreak)`` order (null for the
    first record of a key)."""
    fields = list(dict.fromkeys([bucket, tiebreak, *carry]))
    rec = F.struct(*[col(c).alias(c) for c in fields])
    within = Window.partitionBy(col(key), col(bucket)).orderBy(col(tiebreak))
    last_of_bucket = (df.groupBy(col(key), col(bucket))
                      .agg(F.max_by(rec, col(tiebreak)).alias("_last")))
    across = Window.partitionBy(col(key)).orderBy(col(bucket))
    prior = (last_of_bucket.select(col(key).alias("_k"), col(bucket).alias("_b"),
                                   F.lag("_last").over(across).alias("_prior")))
    joined = df.join(prior, (df[key] == prior["_k"]) & (df[bucket] == prior["_b"]), "left")
    prev = F.coalesce(F.lag(rec).over(within), F.col("_prior"))
    out = joined.withColumn("_prev", prev).drop("_k", "_b", "_prior")
    return out.select(*[c for c in out.columns if c != "_prev"],
                      *[F.col("_prev").getField(c).alias(prefix + c) for c in carry])
