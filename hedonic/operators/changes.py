"""Change feeds of corrections and deletions, applied as commutative merges.

A change names a record, an operation (U correct, D delete), the time it was
made and the corrected values (null = unchanged).  The merged state of a
record does not depend on arrival order: it is deleted if any change deletes
it, and each field takes the value of its latest change carrying one
(greatest ``changed_at``, then ``update_id``).  Both are aggregates that Spark
combines map-side (``max``, ``max_by``), so a record with very many changes
never gathers them in one place, and applying the same changes twice changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import col

CHANGED_FIELDS = ["price", "condition", "yr_renovated"]


def normalized_changes(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (repeated deliveries are identical), ``op``
    trimmed and upper-cased, and only U and D operations kept."""
    op = F.upper(F.trim(col("op")))
    return (updates.dropDuplicates(["update_id"]).withColumn("op", op)
            .where(F.col("op").isin("U", "D")))


def net_changes(changes: DataFrame, fields: Sequence[str] = CHANGED_FIELDS,
                key: str = "sale_id") -> DataFrame:
    """One row per record: ``deleted``, the latest non-null value of each field,
    ``n_changes`` and ``last_changed_at``."""
    order = F.struct(col("changed_at"), col("update_id"))
    return changes.groupBy(col(key)).agg(
        F.max(F.col("op") == "D").alias("deleted"),
        *[F.max_by(col(f), F.when(col(f).isNotNull(), order)).alias(f) for f in fields],
        F.count(F.lit(1)).alias("n_changes"),
        F.max("changed_at").alias("last_changed_at"))


def apply_net_changes(records: DataFrame, net: DataFrame, fields: Sequence[str] = CHANGED_FIELDS,
                      key: str = "sale_id") -> DataFrame:
    """Records with their net changes applied; deleted records removed, changes
    for unknown records ignored, columns and their order unchanged."""
    n = net.select(col(key).alias("_k"), F.col("deleted").alias("_del"),
                   *[col(f).alias(f"_n_{f}") for f in fields])
    joined = records.join(n, records[key] == n["_k"], "left")
    kept = joined.where(~F.coalesce(F.col("_del"), F.lit(False)))
    return kept.select(*[F.coalesce(F.col(f"_n_{c}"), col(c)).alias(c) if c in fields else col(c)
                         for c in records.columns])


def orphan_changes(updates: DataFrame, records: DataFrame, key: str = "sale_id") -> DataFrame:
    """Changes (one per ``update_id``, as stored) naming a record that does not exist."""
    known = records.select(col(key).alias("_k")).distinct()
    return (updates.dropDuplicates(["update_id"])
            .join(known, updates[key] == known["_k"], "left_anti"))
