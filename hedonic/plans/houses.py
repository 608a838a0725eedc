"""Per-house histories, per-zipcode rankings and the zipcode area table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import col, normalize_name, sale_day, strip_white
from hedonic.operators.records import sale_records
from hedonic.operators.sequences import with_previous
from hedonic.sources.tables import SALE_COLUMNS, read_table

TOP_PER_ZIPCODE = 3


def house_resale_gains(spark: SparkSession, root: str) -> DataFrame:
    """For each sale of a house sold before: the previous sale, the price change
    and the calendar days between them (order: date, then sale_id)."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["id", "date", "price"])
    out = with_previous(recs, "id", "date", "sale_id", ["sale_id", "date", "price"])
    return (out.where(F.col("prev_sale_id").isNotNull())
            .select("id", "sale_id", "date", "price", "prev_sale_id", "prev_date", "prev_price",
                    (F.col("price") - F.col("prev_price")).alias("price_change"),
                    F.datediff(sale_day("date"), sale_day("prev_date")).cast("int").alias("days_between")))


def resale_gain_by_renovation(spark: SparkSession, root: str) -> DataFrame:
    """Price change between consecutive sales of a house, apart for houses on which
    permitted work was finished in between (after the earlier sale day, up to the later).

    The latest finished work by each sale day is found among distinct days of a house,
    so neither many permits nor many sales of one house multiply rows.
    """
    resales = house_resale_gains(spark, root).withColumn("day", sale_day("date"))
    finished = (read_table(spark, root, "house_renovations").where(F.col("finished_on").isNotNull())
                .select("id", F.col("finished_on").alias("day"), F.col("finished_on").alias("done")))
    days = (resales.select("id", "day", F.lit(None).cast("date").alias("done")).unionByName(finished)
            .groupBy(F.col("id").alias("house"), F.col("day").alias("on")).agg(F.max("done").alias("done")))
    so_far = Window.partitionBy("house").orderBy("on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = days.select("house", "on", F.max("done").over(so_far).alias("latest"))
    joined = resales.join(latest, (resales["id"] == latest["house"]) & (resales["day"] == latest["on"]), "left")
    renovated = F.coalesce(F.col("latest") > sale_day("prev_date"), F.lit(False))
    return joined.groupBy(renovated.alias("renovated")).agg(
        F.count(F.lit(1)).alias("n_resales"), F.count("price_change").alias("n_priced"),
        F.avg("price_change").alias("avg_price_change"),
        F.avg(F.when(F.col("prev_price") > 0, 100 * F.col("price_change") / F.col("prev_price")))
        .alias("avg_change_pct"))


def renovation_payback(spark: SparkSession, root: str) -> DataFrame:
    """Per kind of work, its cost and how much more a house gained until its next sale than
    houses without work.

    A permit belongs to the resale between whose two sale days its work was finished.  That
    is the next resale of the house by day, found among the distinct days of a house, so many
    permits and many sales of one house don't multiply.  Different works before one
    resale count as 'several'.
    """
    resales = (house_resale_gains(spark, root).where("price_change is not null")
               .select("id", sale_day("prev_date").alias("prev_day"), sale_day("date").alias("day"), "price_change"))
    permits = read_table(spark, root, "house_renovations").dropDuplicates(["permit_id"]).where("finished_on is not null")
    finished = permits.groupBy("id", F.col("finished_on").alias("day")).agg(
        F.min(F.struct("work")).alias("least"), F.max(F.struct("work")).alias("most"), F.sum("cost").alias("cost"),
        F.count_if(F.col("cost").isNull()).alias("n_unknown"))
    sold = resales.where("prev_day < day").select("id", "day", F.struct("day", "prev_day").alias("resale"))
    onward = Window.partitionBy("id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    works = (finished.unionByName(sold, allowMissingColumns=True).withColumn("resale", F.min("resale").over(onward))
             .where("least is not null and day > resale.prev_day").groupBy("id", F.col("resale").alias("span"))
             .agg(F.min("least").alias("least"), F.max("most").alias("most"),
                  F.when(F.sum("n_unknown") == 0, F.sum("cost")).alias("cost")))
    work = F.when(F.col("least").eqNullSafe(F.col("most")), F.col("least.work")).otherwise("several")
    gains = (resales.withColumn("span", F.struct("day", "prev_day")).join(works, ["id", "span"], "left")
             .groupBy(F.col("least").isNotNull().alias("worked"), F.when(F.col("least").isNotNull(), work).alias("work"))
             .agg(F.count("*").alias("n_resales"), F.avg("cost").alias("avg_cost"), F.avg("price_change").alias("gain")))
    # One row per kind of work is left here.
    without = F.max(F.when(~F.col("worked"), F.col("gain"))).over(Window.partitionBy(F.lit(0)))
    return (gains.withColumn("extra_gain", F.col("gain") - without).where("worked")
            .select("work", "n_resales", "avg_cost", "extra_gain",
                    F.try_divide("extra_gain", "avg_cost").alias("gain_per_dollar")))


def sale_price_vs_comparables(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Each sale's price per square foot against the mean of those sold in its zipcode
    in the ``days`` days before, to find houses sold far from their local market.

    Sales are summed per zipcode and day; the window runs over these sums, and each
    sale then joins its own day, so a busy zipcode is spread over its days.
    """
    recs = sale_records(read_table(spark, root, "house_sales"), ["date", "price", "sqft_living", "zipcode"])
    recs = (recs.where("price is not null and zipcode is not null and sqft_living > 0")
            .select("sale_id", "zipcode", F.unix_date(sale_day("date")).alias("day"),
                    (F.col("price") / F.col("sqft_living")).alias("price_per_sqft")))
    daily = recs.where("day is not null").groupBy(F.col("zipcode").alias("area"), F.col("day").alias("on")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_per_sqft").alias("total"))
    before = Window.partitionBy("area").orderBy("on").rangeBetween(-days, -1)
    local = daily.select("area", "on", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    mean = F.col("total") / F.col("n")
    return (recs.join(local, (recs["zipcode"] == local["area"]) & (recs["day"] == local["on"]), "left")
            .select("sale_id", "price_per_sqft", F.coalesce("n", F.lit(0)).cast("long").alias("n_comparables"),
                    mean.alias("comparable_price_per_sqft"),
                    F.try_divide("price_per_sqft", F.when(mean != 0, mean)).alias("price_ratio")))


def house_latest_sale(spark: SparkSession, root: str) -> DataFrame:
    """The latest sale record of every house (greatest date, then sale_id) with
    the number of its sales; a grouped max_by, combined map-side."""
    recs = sale_records(read_table(spark, root, "house_sales"))
    rec = F.struct(*[col(c) for c in SALE_COLUMNS])
    latest = recs.groupBy("id").agg(F.max_by(rec, F.struct("date", "sale_id")).alias("r"),
                                    F.count(F.lit(1)).alias("n_sales"))
    return latest.select(*[F.col("r").getField(c).alias(c) for c in SALE_COLUMNS], "n_sales")


def top_sales_per_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-priced sales of each zipcode, ties kept (rank <= 3).

    A rank filter over a window lets Spark insert a per-partition group limit
    before the shuffle, so only each partition's leaders are exchanged.
    """
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price"])
    w = Window.partitionBy("zipcode").orderBy(F.desc("price"))
    return (recs.where(F.col("price").isNotNull())
            .withColumn("price_rank", F.rank().over(w))
            .where(F.col("price_rank") <= TOP_PER_ZIPCODE)
            .select("zipcode", "sale_id", "price", F.col("price_rank").cast("int")))


def zipcode_price_rank(spark: SparkSession, root: str) -> DataFrame:
    """Zipcodes by mean price, most expensive first (dense rank), with area names.

    The ranking window sees one row per zipcode, so its single partition is
    bounded by the number of zipcodes.
    """
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price"])
    means = (recs.where(F.col("price").isNotNull() & F.col("zipcode").isNotNull())
             .groupBy("zipcode").agg(F.avg("price").alias("avg_price")))
    areas = read_table(spark, root, "zip_areas").select(
        F.col("zipcode").alias("_z"), strip_white("area_name").alias("area_name"))
    ranked = means.withColumn("price_rank",
                              F.dense_rank().over(Window.orderBy(F.desc("avg_price"))).cast("int"))
    return (ranked.join(areas, ranked["zipcode"] == areas["_z"], "left")
            .select("zipcode", "area_name", "avg_price", "price_rank"))


def _zipcode_totals(recs: DataFrame) -> DataFrame:
    """Pre-aggregate records per zipcode before any join with the area table."""
    ppsf = F.when(F.col("sqft_living") > 0, F.col("price") / F.col("sqft_living"))
    return recs.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"), F.count("price").alias("np"),
        F.sum(ppsf).alias("sq"), F.count(ppsf).alias("nq"))


def district_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales and mean prices per district of the zipcode table.

    Records are first summed per zipcode, so the join with the area table sees
    one row per zipcode instead of one per sale.
    """
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "price", "sqft_living"])
    totals = _zipcode_totals(recs.where(F.col("zipcode").isNotNull()))
    areas = read_table(spark, root, "zip_areas").select(F.col("zipcode").alias("_z"), "district")
    joined = totals.join(areas, totals["zipcode"] == areas["_z"], "inner")
    return joined.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_zipcodes"), F.sum("n").alias("n_sales"),
        F.try_divide(F.sum("sp"), F.when(F.sum("np") > 0, F.sum("np"))).alias("avg_price"),
        F.try_divide(F.sum("sq"), F.when(F.sum("nq") > 0, F.sum("nq"))).alias("avg_price_per_sqft"))


def zip_area_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each zipcode of the area table or of the sales: its area name, whether
    the area table knows it, and its number of sales (0 when none)."""
    recs = sale_records(read_table(spark, root, "house_sales"), ["zipcode"])
    counts = (recs.where(F.col("zipcode").isNotNull()).groupBy("zipcode")
              .agg(F.count(F.lit(1)).alias("n_sales")))
    areas = read_table(spark, root, "zip_areas").select(F.col("zipcode").alias("_z"), "area_name")
    joined = counts.join(areas, counts["zipcode"] == areas["_z"], "full_outer")
    return joined.select(F.coalesce("zipcode", "_z").alias("zipcode"), "area_name",
                         F.col("_z").isNotNull().alias("known"),
                         F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"))


def zip_area_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Area names shared by several zipcodes once white space and case are
    ignored (accents kept), with those zipcodes in ascending order."""
    areas = read_table(spark, root, "zip_areas")
    grouped = (areas.groupBy(normalize_name("area_name").alias("normalized_name"))
               .agg(F.count(F.lit(1)).alias("n_zipcodes"),
                    F.sort_array(F.collect_list("zipcode")).alias("zipcodes")))
    return grouped.where(F.col("n_zipcodes") >= 2)


QUALITY_RULES = ["price_missing", "renovated_not_after_built", "unknown_zipcode",
                 "area_mismatch", "repeated_record"]


def house_sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of sale records breaking each consistency rule, five rows.

    One pass de-duplicates and counts repeated copies per sale_id; rule counts
    are summed per zipcode before the (one row per zipcode) join that decides
    whether the zipcode is known.
    """
    sales = read_table(spark, root, "house_sales")
    recs = sales.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ["price", "yr_built", "yr_renovated", "zipcode",
                                         "sqft_above", "sqft_basement", "sqft_living"]])
    bad_ren = (F.col("yr_renovated") > 0) & F.col("yr_built").isNotNull() & \
        (F.col("yr_renovated") <= F.col("yr_built"))
    bad_area = (F.col("sqft_above").isNotNull() & F.col("sqft_basement").isNotNull()
                & F.col("sqft_living").isNotNull()
                & (F.col("sqft_above") + F.col("sqft_basement") != F.col("sqft_living")))
    per_zip = recs.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("r0"),
        F.count(F.when(bad_ren, 1)).alias("r1"),
        F.count(F.when(bad_area, 1)).alias("r3"),
        F.sum(F.col("copies") - 1).alias("r4"))
    areas = read_table(spark, root, "zip_areas").select(F.col("zipcode").alias("_z"))
    joined = per_zip.join(areas, per_zip["zipcode"] == areas["_z"], "left")
    totals = joined.agg(
        F.coalesce(F.sum("r0"), F.lit(0)).alias("c0"),
        F.coalesce(F.sum("r1"), F.lit(0)).alias("c1"),
        F.coalesce(F.sum(F.when(F.col("_z").isNull(), F.col("n"))), F.lit(0)).alias("c2"),
        F.coalesce(F.sum("r3"), F.lit(0)).alias("c3"),
        F.coalesce(F.sum("r4"), F.lit(0)).alias("c4"))
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"c{i}").cast("long").alias("n_rows"))
                     for i, r in enumerate(QUALITY_RULES)])
    return totals.select(F.inline(rows))


HOUSE_RESALE_GAINS_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
o AS (SELECT id, sale_id, date, price,
             lag(sale_id) OVER w AS prev_sale_id, lag(date) OVER w AS prev_date,
             lag(price) OVER w AS prev_price
      FROM recs WINDOW w AS (PARTITION BY id ORDER BY date, sale_id))
SELECT id, sale_id, date, price, prev_sale_id, prev_date, prev_price, price - prev_price AS price_change,
       CAST(date_diff('day', strptime(substr(prev_date, 1, 8), '%Y%m%d'),
                      strptime(substr(date, 1, 8), '%Y%m%d')) AS INTEGER) AS days_between
FROM o WHERE prev_sale_id IS NOT NULL
"""

RESALE_GAIN_BY_RENOVATION_SQL = "WITH g AS (" + HOUSE_RESALE_GAINS_SQL + """),
r AS (SELECT *, EXISTS (SELECT 1 FROM house_renovations p WHERE p.id = g.id
                        AND p.finished_on > strptime(substr(g.prev_date, 1, 8), '%Y%m%d')
                        AND p.finished_on <= strptime(substr(g.date, 1, 8), '%Y%m%d')) AS renovated FROM g)
SELECT renovated, count(*) AS n_resales, count(price_change) AS n_priced, avg(price_change) AS avg_price_change,
       avg(CASE WHEN prev_price > 0 THEN 100 * price_change / prev_price END) AS avg_change_pct
FROM r GROUP BY renovated
"""

SALE_PRICE_VS_COMPARABLES_SQL = """
WITH recs AS (SELECT sale_id, zipcode, price / sqft_living AS p,
                     CAST(strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS d
              FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales)
              WHERE price IS NOT NULL AND zipcode IS NOT NULL AND sqft_living > 0)
SELECT a.sale_id, any_value(a.p) AS price_per_sqft, count(b.p) AS n_comparables,
       avg(b.p) AS comparable_price_per_sqft,
       CASE WHEN avg(b.p) <> 0 THEN any_value(a.p) / avg(b.p) END AS price_ratio
FROM recs a LEFT JOIN recs b ON a.zipcode = b.zipcode AND b.d BETWEEN a.d - 90 AND a.d - 1
GROUP BY a.sale_id
"""

HOUSE_LATEST_SALE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, sale_id DESC) AS k,
             count(*) OVER (PARTITION BY id) AS n_sales FROM recs)
SELECT * EXCLUDE (k) FROM r WHERE k = 1
"""

TOP_SALES_PER_ZIPCODE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE price IS NOT NULL),
r AS (SELECT zipcode, sale_id, price, rank() OVER (PARTITION BY zipcode ORDER BY price DESC) AS price_rank
      FROM recs)
SELECT zipcode, sale_id, price, CAST(price_rank AS INTEGER) AS price_rank FROM r WHERE price_rank <= 3
"""

ZIPCODE_PRICE_RANK_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
m AS (SELECT zipcode, avg(price) AS avg_price FROM recs
      WHERE price IS NOT NULL AND zipcode IS NOT NULL GROUP BY zipcode)
SELECT m.zipcode, trim(z.area_name) AS area_name, m.avg_price,
       CAST(dense_rank() OVER (ORDER BY m.avg_price DESC) AS INTEGER) AS price_rank
FROM m LEFT JOIN zip_areas z ON m.zipcode = z.zipcode
"""

DISTRICT_PRICE_SUMMARY_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales)
SELECT z.district, count(DISTINCT r.zipcode) AS n_zipcodes, count(*) AS n_sales,
       avg(r.price) AS avg_price,
       avg(CASE WHEN r.sqft_living > 0 THEN r.price / r.sqft_living END) AS avg_price_per_sqft
FROM recs r JOIN zip_areas z ON r.zipcode = z.zipcode
GROUP BY z.district
"""

ZIP_AREA_COVERAGE_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales),
c AS (SELECT zipcode, count(*) AS n_sales FROM recs WHERE zipcode IS NOT NULL GROUP BY zipcode)
SELECT coalesce(c.zipcode, z.zipcode) AS zipcode, z.area_name, z.zipcode IS NOT NULL AS known,
       coalesce(c.n_sales, 0) AS n_sales
FROM c FULL OUTER JOIN zip_areas z ON c.zipcode = z.zipcode
"""

ZIP_AREA_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT lower(trim(regexp_replace(area_name, '\\s+', ' ', 'g'))) AS normalized_name, zipcode
           FROM zip_areas)
SELECT normalized_name, count(*) AS n_zipcodes, list_sort(list(zipcode)) AS zipcodes
FROM n GROUP BY normalized_name HAVING count(*) >= 2
"""

HOUSE_SALES_QUALITY_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT ON (sale_id) * FROM house_sales)
SELECT 'price_missing' AS rule, count(*) FILTER (WHERE price IS NULL) AS n_rows FROM recs
UNION ALL SELECT 'renovated_not_after_built', count(*) FILTER (
    WHERE yr_renovated > 0 AND yr_built IS NOT NULL AND yr_renovated <= yr_built) FROM recs
UNION ALL SELECT 'unknown_zipcode', count(*) FILTER (
    WHERE zipcode IS NULL OR zipcode NOT IN (SELECT zipcode FROM zip_areas)) FROM recs
UNION ALL SELECT 'area_mismatch', count(*) FILTER (
    WHERE sqft_above IS NOT NULL AND sqft_basement IS NOT NULL AND sqft_living IS NOT NULL
      AND sqft_above + sqft_basement <> sqft_living) FROM recs
UNION ALL SELECT 'repeated_record', (SELECT count(*) FROM house_sales) - (SELECT count(DISTINCT sale_id) FROM house_sales)
"""

RENOVATION_PAYBACK_SQL = f"""
WITH g AS (SELECT id, sale_id, price_change, strptime(prev_date[:8], '%Y%m%d')::DATE AS prev_day,
                  strptime(date[:8], '%Y%m%d')::DATE AS day
           FROM ({HOUSE_RESALE_GAINS_SQL}) WHERE price_change IS NOT NULL),
p AS (SELECT DISTINCT ON (permit_id) * FROM house_renovations),
w AS (SELECT sale_id, any_value(price_change) AS gain, CASE WHEN count(*) = count(cost) THEN sum(cost) END AS cost,
             CASE WHEN count(DISTINCT work) + max((work IS NULL)::INT) = 1 THEN min(work) ELSE 'several' END AS work
      FROM g JOIN p ON g.id = p.id AND finished_on > prev_day AND finished_on <= day GROUP BY sale_id)
SELECT work, count(*) AS n_resales, avg(cost) AS avg_cost, avg(gain) - any_value(other) AS extra_gain,
       (avg(gain) - any_value(other)) / nullif(avg(cost), 0) AS gain_per_dollar
FROM w, (SELECT avg(price_change) AS other FROM g ANTI JOIN w USING (sale_id)) GROUP BY work
"""
