"""How prices move by place and time: comparables, a market index, subtotals and breaks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import sale_month
from hedonic.operators.nearest import few_of_each_spot, grid, nearest_points, with_close_points
from hedonic.operators.records import sale_records
from hedonic.plans.renovation import renovation_records
from hedonic.session import written
from hedonic.sources.tables import read_table

COMPARABLES = 15
LEAST_MONTHS = 3        # in a segment of a price level
BREAK_COST = 0.3        # of the whole series' squared deviations, for each further segment


def comparables(records: DataFrame, most: int = COMPARABLES) -> DataFrame:
    """Each of ``records`` (``sale_id``, ``id``, ``date``, ``price``, ``lat``, ``long``,
    ``sqft_living``) against the ``most`` nearest other houses.

    A house is represented by its latest record; ties in distance go to the smaller id.
    The search is for one house more than wanted, so that every record can leave out its own.
    Records find their neighbours where they are, and only the few in lonely places are
    searched for again in a wider area.
    """
    per_sqft = F.col("price") / F.col("sqft_living")
    records = written(records.where("price is not null and lat is not null and long is not null and sqft_living > 0")
                      .select("sale_id", "id", "date", grid("lat").alias("y"), grid("long").alias("x"),
                              F.struct(per_sqft.alias("per_sqft"), F.col("sqft_living").cast("double").alias("sqft")).alias("value")),
                      "comparable_records")
    houses = records.groupBy("id").agg(F.max_by(F.struct("y", "x", "value"), F.struct("date", "sale_id")).alias("h"))
    houses = few_of_each_spot(houses.select("h.y", "h.x", "id", "h.value"), most + 1)
    others = F.slice(F.filter("near", lambda p: p["id"] != F.col("id")), 1, most)

    def mean(field: str):
        total = F.aggregate("others", F.lit(0.0), lambda s, p: s + p["value"][field])
        return F.when(F.size("others") > 0, total / F.size("others"))

    def compared(near: DataFrame) -> DataFrame:
        return near.withColumn("others", others).select(
            "sale_id", "id", "y", "x", F.col("value.per_sqft").alias("own"),
            F.when(F.col("near").isNotNull(), F.size("others")).alias("n_comparables"),
            mean("per_sqft").alias("comparable_price_per_sqft"), mean("sqft").alias("comparable_sqft_living"))
    places = records.select("sale_id", "id", "y", "x", "value")
    close = written(compared(with_close_points(places, houses, most + 1)), "close_comparables")
    lonely = written(close.where("n_comparables is null").select(
        "sale_id", "id", "y", "x", F.struct(F.col("own").alias("per_sqft")).alias("value")), "lonely_records")
    far = compared(lonely.join(nearest_points(lonely, houses, most + 1), ["y", "x"]))
    return close.where("n_comparables is not null").unionByName(far).select(
        "sale_id", "n_comparables", "comparable_price_per_sqft", "comparable_sqft_living",
        F.try_divide("own", F.when(F.col("comparable_price_per_sqft") != 0,
                                   F.col("comparable_price_per_sqft"))).alias("price_ratio"))


def nearest_sales_comparables(spark: SparkSession, root: str) -> DataFrame:
    """Every sale against the 15 nearest houses, across zipcode borders."""
    columns = ["id", "date", "price", "lat", "long", "sqft_living"]
    return comparables(sale_records(read_table(spark, root, "house_sales"), columns))


def house_and_month_effects(records: DataFrame, house: str, month: str, log_price: str,
                            traits: list[str]) -> list[tuple[str, float]]:
    """Least squares for ``log_price`` = house effect + month effect + traits.

    House effects are taken out exactly: the cross-products of the other terms, less those
    of their sums within each house, are all that the solution needs.  Both are sums over
    records or over (house, month) pairs, so a house sold very often is combined before it
    is shuffled, and only a table of months by months reaches the driver.  The first month
    has effect 0.
    """
    values = [*traits, log_price]
    mean = records.agg(F.avg(log_price)).first()[0]
    if mean is None:
        return []
    records = records.select(F.col(house).alias("house"), F.col(month).alias("month"),
                             *(F.col(t).cast("double").alias(f"v{i}") for i, t in enumerate(traits)),
                             (F.col(log_price) - F.lit(mean)).alias(f"v{len(traits)}"))
    names = [f"v{i}" for i in range(len(values))]
    sums = [F.sum(n).alias(n) for n in names]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for a in names for b in names]
    by_month = records.groupBy("month").agg(F.count("*").alias("n"), *sums, *products).orderBy("month").collect()
    months = [r["month"] for r in by_month]
    place = {term: i for i, term in enumerate([*months, *names])}
    cross = np.zeros((len(place), len(place)))
    first = len(months)
    for i, r in enumerate(by_month):
        cross[i, i] = r["n"]
        cross[i, first:] = cross[first:, i] = [r[n] for n in names]
        cross[first:, first:] += np.array([[r[a + b] for b in names] for a in names])

    # A house has an entry for each month it was sold in, and one for each value.
    houses = (records.groupBy("house", "month").agg(F.count("*").alias("n"), *sums).groupBy("house").agg(
        F.collect_list(F.struct(F.col("month").alias("term"), F.col("n").cast("double").alias("sum"))).alias("months"),
        F.sum("n").alias("n"), *sums))
    entries = F.concat("months", F.array(*(F.struct(F.lit(n).alias("term"), F.col(n).alias("sum")) for n in names)))
    pairs = (houses.select("n", entries.alias("entries")).select("n", "entries", F.explode("entries").alias("a"))
             .select("n", "a", F.explode("entries").alias("b")).where("a.term <= b.term")
             .groupBy("a.term", F.col("b.term").alias("other")).agg(F.sum(F.expr("a.sum * b.sum / n")).alias("sum")))
    for r in pairs.collect():
        i, j = place[r["term"]], place[r["other"]]
        cross[i, j] -= r["sum"]
        if i != j:
            cross[j, i] -= r["sum"]
    scale = np.sqrt(np.maximum(np.diag(cross), 0))
    scale[scale < 1e-6] = 1.0
    scaled = cross / np.outer(scale, scale)
    solution = np.linalg.lstsq(scaled[1:-1, 1:-1], scaled[1:-1, -1], rcond=1e-11)[0] * scale[-1] / scale[1:-1]
    return list(zip([*months, *traits], [0.0, *solution.tolist()]))


def house_fixed_effects_model(spark: SparkSession, root: str) -> DataFrame:
    """The market month by month, every house compared with itself only: effects on the
    logarithm of the price of each sale month, the condition and a renovation."""
    records = renovation_records(read_table(spark, root, "house_sales"), ["id", "date", "condition"]).where("price > 0")
    records = records.select("id", sale_month("date").alias("month"), F.log("price").alias("log_price"),
                             F.coalesce("condition", F.lit(0)).alias("condition"), "IsRenovated")
    return spark.createDataFrame(house_and_month_effects(records, "id", "month", "log_price", ["condition", "IsRenovated"]),
                                 "term string, coefficient double")


def price_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales and mean prices by district, zipcode and construction decade, with all
    subtotals.  ``location_level`` and ``by_decade`` tell a subtotal from a group whose
    district, zipcode or decade is unknown.  Sales are added up by zipcode and decade
    before they meet the zipcode list, so only that small table is grouped six times."""
    sales = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "yr_built", "price"])
    sums = sales.groupBy("zipcode", (F.col("yr_built") - F.pmod("yr_built", F.lit(10))).alias("decade")).agg(
        F.count("*").alias("n_sales"), F.count("price").alias("n_priced"), F.sum("price").alias("total"))
    areas = read_table(spark, root, "zip_areas").select("zipcode", "district")
    cells = sums.join(areas, "zipcode", "left")
    district, zipcode, decade = (F.col(c) for c in ("district", "zipcode", "decade"))
    sets = [[*place, *time] for place in ([], [district], [district, zipcode]) for time in ([], [decade])]
    level = F.when(F.grouping("zipcode") == 0, "zipcode").when(F.grouping("district") == 0, "district").otherwise("all")
    cube = cells.groupingSets(sets, district, zipcode, decade).agg(
        level.alias("location_level"), (F.grouping("decade") == 0).alias("by_decade"), F.sum("n_sales").alias("n_sales"),
        F.sum("n_priced").alias("n_priced"), F.sum("total").alias("total"))
    return cube.where("n_sales > 0").select(
        "location_level", "by_decade", "district", "zipcode", "decade", "n_sales", "n_priced",
        F.try_divide("total", "n_priced").alias("avg_price"))


def price_levels(values: np.ndarray, least: int = LEAST_MONTHS, cost: float = BREAK_COST) -> list[int]:
    """Where the segments of a series begin, in the cheapest cut.

    A cut costs the squared deviations from each segment's mean and, for every segment after
    the first, ``cost`` of those of the whole series.  Segments have ``least`` values or
    more; a series too short for two stays whole.  Among equal cuts, one with the fewest
    segments is taken.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values[0]
    spread = np.abs(values).max()
    values = values / spread if spread else values
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values * values)]

    def deviations(start: np.ndarray, end: int) -> np.ndarray:
        return np.maximum(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start), 0)

    whole = float(deviations(np.array([0]), n)[0])
    best, segments, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -cost * whole
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        total = best[start] + cost * whole + deviations(start, end)
        equal = np.flatnonzero(total <= total.min() + 1e-12 * whole)
        chosen = equal[np.argmin(segments[equal])]
        best[end], segments[end], begin[end] = total[chosen], segments[chosen] + 1, chosen
    cuts = [int(begin[n])]
    while cuts[-1]:
        cuts.append(int(begin[cuts[-1]]))
    return cuts[::-1]


def zipcode_price_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The months in which a zipcode's price level shifts, with the level of each stretch.
    Sales are averaged by month first, so a task meets a zipcode's months, not its sales."""
    sales = sale_records(read_table(spark, root, "house_sales"), ["zipcode", "date", "price"]).where("price is not null")
    monthly = sales.groupBy("zipcode", sale_month("date").alias("month")).agg(F.avg("price").alias("price"))

    def segments(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        starts = price_levels(months["price"].to_numpy())
        spans = list(zip(starts, [*starts[1:], len(months)]))
        return pd.DataFrame({
            "zipcode": pd.array([months["zipcode"][0]] * len(spans), "Int32"),
            "first_month": [months["month"][a] for a, _ in spans], "last_month": [months["month"][b - 1] for _, b in spans],
            "n_months": [b - a for a, b in spans], "avg_price": [months["price"][a:b].mean() for a, b in spans]})

    return monthly.groupBy("zipcode").applyInPandas(
        segments, "zipcode int, first_month string, last_month string, n_months int, avg_price double")


PRICE_CUBE_SQL = """
WITH s AS (SELECT h.zipcode, h.price, h.yr_built - h.yr_built % 10 AS decade, z.district
           FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales) h LEFT JOIN zip_areas z USING (zipcode))
SELECT CASE WHEN grouping(zipcode) = 0 THEN 'zipcode' WHEN grouping(district) = 0 THEN 'district' ELSE 'all' END
         AS location_level,
       grouping(decade) = 0 AS by_decade, district, zipcode, decade, count(*) AS n_sales, count(price) AS n_priced,
       avg(price) AS avg_price
FROM s GROUP BY GROUPING SETS ((), (decade), (district), (district, decade), (district, zipcode),
                               (district, zipcode, decade))
HAVING count(*) > 0
"""
