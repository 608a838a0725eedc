"""Connected areas of dense, expensive sales, whatever zipcodes they cross.

A sale is expensive if its price is in the top tenth, and a core of an area if at least
0.5% of all expensive sales lie within about 2 km.  Cores within that distance of each other
belong to the same area.

Sales are first combined by spot (a ten-thousandth of a degree).  Counting the neighbours
runs on square tiles of spots, each with a margin as wide as the radius: a tile holds a
bounded number of spots, however many sales there are.  Circles around cores far from each
other don't overlap, and each holds 0.5% of the sales, so all cores lie in at most 200 circles
of twice the radius.  That bounds the cells that are joined into areas at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.nearest import EAST, NORTH, grid
from hedonic.operators.quantiles import nearest_rank_quantiles
from hedonic.operators.records import sale_records
from hedonic.session import written
from hedonic.sources.tables import read_table

EXPENSIVE = 0.9
LEAST_SHARE = 200            # a core has one in so many of the expensive sales around it
RADIUS = 1800                # in the units of NORTH and EAST, about 2 km
_ROWS, _COLUMNS = RADIUS // NORTH, RADIUS // EAST
_TILE = 512
# Any two spots of such a cell are within the radius of each other.
_CELL_ROWS, _CELL_COLUMNS = 128, 182


def _counts_around(spots: pd.DataFrame, row: int, column: int) -> tuple[np.ndarray, np.ndarray]:
    """Which spots lie in the tile itself, and how many sales each of them has around it."""
    y = spots["y"].to_numpy() - row * _TILE + _ROWS
    x = spots["x"].to_numpy() - column * _TILE + _COLUMNS
    sums = np.zeros((_TILE + 2 * _ROWS, _TILE + 2 * _COLUMNS + 1), np.int64)
    sums[y, x + 1] = spots["n"]
    np.cumsum(sums, axis=1, out=sums)
    own = (y >= _ROWS) & (y < _ROWS + _TILE) & (x >= _COLUMNS) & (x < _COLUMNS + _TILE)
    y, x = y[own], x[own]
    around = np.zeros(len(y), np.int64)
    for dy in range(-_ROWS, _ROWS + 1):
        reach = int((RADIUS**2 - (NORTH * dy)**2) ** 0.5 / EAST)
        around += sums[y + dy, x + reach + 1] - sums[y + dy, x - reach]
    return own, around


def core_spots(spots: DataFrame, least: float) -> DataFrame:
    """The ``spots`` (``y``, ``x``, ``n`` and others) with ``least`` or more sales around them."""
    def tiles(name: str, margin: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col(name) - margin) / _TILE), F.floor((F.col(name) + margin) / _TILE)))

    def cores(tile: pd.DataFrame) -> pd.DataFrame:
        own, around = _counts_around(tile, tile["tile_row"].iloc[0], tile["tile_column"].iloc[0])
        return tile[own][around >= least].drop(columns=["tile_row", "tile_column"])

    return (spots.withColumn("tile_row", tiles("y", _ROWS)).withColumn("tile_column", tiles("x", _COLUMNS))
            .groupBy("tile_row", "tile_column").applyInPandas(cores, spots.schema))


def _linked_cells(cores: DataFrame, line: str, across: str, steps: list[tuple[int, int]]) -> DataFrame:
    """Pairs of cells, ``steps`` apart, that have spots within the radius of each other.

    The second cell lies wholly beyond the first in the direction ``across``, so on each line
    only the last spot of the first cell and the first spot of the second matter.
    """
    lines = cores.groupBy("cell", line).agg(F.min(across).alias("begin"), F.max(across).alias("end"))
    others = F.array(*(F.struct((F.col("cell.row") + a).alias("row"), (F.col("cell.column") + b).alias("column"))
                       for a, b in steps))
    here = lines.select("cell", F.col(line).alias("here"), "end", F.explode(others).alias("other"))
    there = lines.select(F.col("cell").alias("other"), F.col(line).alias("there"), "begin")
    units = {"y": NORTH, "x": EAST}
    aside, ahead = units[line] * (F.col("here") - F.col("there")), units[across] * (F.col("begin") - F.col("end"))
    return (here.join(there, "other").where(aside * aside + ahead * ahead <= RADIUS**2)
            .select("cell", "other").distinct())


def _areas(cells: list[tuple], links: list[tuple]) -> list[tuple[int, int, int]]:
    """Each cell with the number of its connected area."""
    above = {cell: cell for cell in cells}

    def top(cell: tuple) -> tuple:
        while above[cell] != cell:
            above[cell] = above[above[cell]]
            cell = above[cell]
        return cell
    for a, b in links:
        above[top(a)] = top(b)
    number = {cell: i for i, cell in enumerate(cells)}
    return [(*cell, number[top(cell)]) for cell in cells]


def hot_spots(records: DataFrame) -> DataFrame:
    """The areas of ``records`` (``sale_id``, ``price``, ``lat``, ``long``, one row per sale)."""
    spark = records.sparkSession
    cutoff = nearest_rank_quantiles(records, "price", {"price": EXPENSIVE}).first()
    dear = records.where(F.col("price") >= F.lit(cutoff["price"] if cutoff else None).cast("double"))
    spots = written(dear.where("lat is not null and long is not null").groupBy(grid("lat").alias("y"), grid("long").alias("x")).agg(
        F.count("*").alias("n"), F.min("sale_id").alias("sale_id"), F.sum("price").alias("price"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("long").alias("min_long"), F.max("long").alias("max_long")), "expensive_spots")
    total = spots.agg(F.sum("n")).first()[0] or 0
    cell = F.struct(F.floor(F.col("y") / _CELL_ROWS).alias("row"), F.floor(F.col("x") / _CELL_COLUMNS).alias("column"))
    cores = written(core_spots(spots, total / LEAST_SHARE).withColumn("cell", cell), "core_spots")
    links = _linked_cells(cores, "y", "x", [(a, b) for a in range(-2, 3) for b in (1, 2)]).unionByName(
        _linked_cells(cores, "x", "y", [(1, 0), (2, 0)]))
    cells = [tuple(r["cell"]) for r in cores.select("cell").distinct().collect()]
    areas = spark.createDataFrame(_areas(cells, [(tuple(a), tuple(b)) for a, b in links.collect()]),
                                  "row long, column long, area int")
    areas = areas.select(F.struct("row", "column").alias("cell"), "area")
    return cores.join(F.broadcast(areas), "cell").groupBy("area").agg(
        F.min("sale_id").alias("area_id"), F.sum("n").alias("n_sales"), (F.sum("price") / F.sum("n")).alias("avg_price"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_long").alias("min_long"), F.max("max_long").alias("max_long")).drop("area")


def price_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """The areas where expensive sales lie close together, one row each."""
    records = sale_records(read_table(spark, root, "house_sales"), ["price", "lat", "long"])
    return hot_spots(written(records, "located_prices"))
