"""Applying the sale change feed: merge, orphans, net changes, history, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import hours_between, sale_day, utc_day
from hedonic.operators.changes import (CHANGED_FIELDS, apply_net_changes, net_changes,
                                       normalized_changes, orphan_changes)
from hedonic.operators.records import sale_records
from hedonic.session import scratch_path
from hedonic.sources.tables import read_table
from hedonic.sources.versions import publish


def sale_updates_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current version of every sale after corrections and deletions.

    It is written as the next version of the table ``sales`` in ``folder`` (by default
    a new one below the checkpoint root), and changes that name no known sale as that
    of ``unknown_sales``.  Records and net changes are both aggregated by sale_id, so
    the join that applies them needs no further shuffle of either side.
    """
    folder = folder or scratch_path(spark, "sale_updates_merge")
    publish(sale_updates_orphans(spark, root), f"{folder}/unknown_sales")
    records = sale_records(read_table(spark, root, "house_sales"))
    changes = normalized_changes(read_table(spark, root, "sale_updates"))
    return publish(apply_net_changes(records, net_changes(changes)), f"{folder}/sales")


def sale_updates_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Changes whose sale_id the sales table lacks, one per update_id, as stored."""
    records = read_table(spark, root, "house_sales").select("sale_id")
    orphans = orphan_changes(read_table(spark, root, "sale_updates"), records)
    return orphans.select("update_id", "sale_id", "op", "changed_at", "received_at")


def latest_sale_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed collapsed to one net change per sale_id."""
    changes = normalized_changes(read_table(spark, root, "sale_updates"))
    return net_changes(changes).select("sale_id", "deleted", *CHANGED_FIELDS, "n_changes",
                                       "last_changed_at")


def update_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: changes, changes over a day late, changes that
    arrived before they were made, and the worst delay in hours."""
    updates = read_table(spark, root, "sale_updates").dropDuplicates(["update_id"])
    delay = hours_between("received_at", "changed_at")
    return (updates.select(utc_day("received_at").alias("arrival_day"), delay.alias("h"))
            .groupBy("arrival_day").agg(
                F.count(F.lit(1)).alias("n_updates"),
                F.count(F.when(F.col("h") > 24.0, 1)).alias("n_late"),
                F.count(F.when(F.col("h") < 0.0, 1)).alias("n_early"),
                F.max("h").alias("max_delay_hours")))


def record_versions(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every record under normalised changes, with validity times.

    Version 0 is the stored record; each U change before the first D makes the next
    one, carrying forward the latest non-null value of each field.  Stored records and
    changes share one window per sale, whose frames only look back, so a sale with
    very many changes is streamed through its task and spills where it must.
    """
    stored = records.select("sale_id", F.lit("stored").alias("op"), F.lit(0).alias("step"),
                            F.lit(None).cast("timestamp").alias("changed_at"),
                            F.lit(None).cast("long").alias("update_id"), *CHANGED_FIELDS)
    made = changes.select("sale_id", "op", F.lit(1).alias("step"), "changed_at", "update_id", *CHANGED_FIELDS)
    order = Window.partitionBy("sale_id").orderBy("step", "changed_at", "update_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    next_op = F.lead("op").over(order)
    return (stored.unionByName(made)
            .select("sale_id", (F.row_number().over(order) - 1).alias("version"),
                    *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in CHANGED_FIELDS],
                    F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(order).alias("valid_to"),
                    next_op.isNull().alias("is_current"), "op",
                    F.first("op").over(so_far).alias("_first"),
                    F.coalesce(F.max(F.col("op") == "D").over(before), F.lit(False)).alias("_ended"))
            .where((F.col("_first") == "stored") & ~F.col("_ended") & (F.col("op") != "D"))
            .drop("op", "_first", "_ended"))


def sale_record_versions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The history of every sale under the change feed, written as the next version of
    the table in ``folder`` (by default a new one below the checkpoint root)."""
    records = sale_records(read_table(spark, root, "house_sales"), ["sale_id", *CHANGED_FIELDS])
    history = record_versions(records, normalized_changes(read_table(spark, root, "sale_updates")))
    return publish(history, folder or scratch_path(spark, "sale_record_versions"))


def month_end_values(records: DataFrame, changes: DataFrame) -> DataFrame:
    """``records`` (``sale_id``, ``date`` and the changed fields) as they stood at the end of
    each month under normalised changes.

    A version of a record stands at the end of every month from the one in which it was made
    to the one before its successor, or its deletion, was made.  So each version gives its
    own months, and records never meet a calendar.  The last month is the latest with a sale
    or with a change of a known record.
    """
    def month(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    sold = records.select("sale_id", month(sale_day("date")).alias("sold"))
    made = changes.join(sold, "sale_id", "left_semi").select(month(utc_day("changed_at")).alias("month"))
    last = made.unionByName(sold.select(F.col("sold").alias("month"))).agg(F.max("month")).first()[0]
    start = F.greatest("sold", month(utc_day("valid_from")))
    end = F.coalesce(month(utc_day("valid_to")) - 1, F.lit(last))
    versions = record_versions(records, changes).join(sold, "sale_id")
    return (versions.withColumns({"start": start, "end": end}).where("start <= end")
            .withColumn("number", F.explode(F.sequence("start", "end")))
            .select(F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1).alias("month"),
                    "sale_id", *CHANGED_FIELDS))


def sale_values_at_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Every sale record as it stood at the end of each month, so that an earlier report can
    be made again after corrections and deletions."""
    records = sale_records(read_table(spark, root, "house_sales"), ["sale_id", "date", *CHANGED_FIELDS])
    return month_end_values(records, normalized_changes(read_table(spark, root, "sale_updates")))


LATEST_SALE_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) update_id, sale_id, upper(trim(op)) AS op, changed_at,
                  price, condition, yr_renovated FROM sale_updates),
v AS (SELECT * FROM u WHERE op IN ('U', 'D'))
SELECT sale_id, bool_or(op = 'D') AS deleted,
       arg_max(price, (changed_at, update_id)) FILTER (WHERE price IS NOT NULL) AS price,
       arg_max(condition, (changed_at, update_id)) FILTER (WHERE condition IS NOT NULL) AS condition,
       arg_max(yr_renovated, (changed_at, update_id)) FILTER (WHERE yr_renovated IS NOT NULL) AS yr_renovated,
       count(*) AS n_changes, max(changed_at) AS last_changed_at
FROM v GROUP BY sale_id
"""

SALE_UPDATES_MERGE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
net AS (""" + LATEST_SALE_CHANGES_SQL + """)
SELECT r.* REPLACE (coalesce(n.price, r.price) AS price, coalesce(n.condition, r.condition) AS condition,
                    coalesce(n.yr_renovated, r.yr_renovated) AS yr_renovated)
FROM recs r LEFT JOIN net n ON r.sale_id = n.sale_id
WHERE NOT coalesce(n.deleted, false)
"""

SALE_UPDATES_ORPHANS_SQL = """
SELECT DISTINCT ON (update_id) update_id, sale_id, op, changed_at, received_at
FROM sale_updates WHERE sale_id NOT IN (SELECT sale_id FROM house_sales)
"""

UPDATE_ARRIVAL_LATENESS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM sale_updates),
d AS (SELECT CAST(received_at AS DATE) AS arrival_day,
             (epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 AS h FROM u)
SELECT arrival_day, count(*) AS n_updates, count(*) FILTER (WHERE h > 24) AS n_late,
       count(*) FILTER (WHERE h < 0) AS n_early, max(h) AS max_delay_hours
FROM d GROUP BY arrival_day
"""
