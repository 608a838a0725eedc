"""The nearest points of each place, by grid cells that widen until the answer is certain.

A place looks at the points in its own cell and the eight around it, as far as nothing
outside those cells can be nearer.  If that is enough points, the answer is final; other
places look again with cells four times as wide.  So places in dense areas meet
few points, and only those in sparse areas look far.

However many points share one spot, a place needs only the first few of them by id, so no
cell holds more than a bounded number of points for each spot in it.

Most places have enough points close by.  For these the area is dealt into tiles of a few
thousand points, and only points near a tile's edge are copied to the tiles next to it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.session import written

# Whole ten-thousandths of a degree north and east are 10 and 7 units long, and a cell is
# 7 by 10 of them times the width, which makes it a square.
NORTH, EAST = 10, 7
_CELL_POINTS = 3     # points in a cell to begin with, on average
_WIDER = 4
_SURVEY = 16         # width of the cells that measure how crowded the area is
_TILE_POINTS = 5000  # points in a tile, on average
_TILE_PLACES = 50_000  # places of a tile that are looked up together, at most about
_EDGE = 8            # a tile sees this fraction of its width beyond its edge
_NEIGHBOURS = 30     # points in a cell within a tile, on average


def grid(degrees: str | Column) -> Column:
    """Degrees as whole ten-thousandths."""
    return F.round((F.col(degrees) if isinstance(degrees, str) else degrees) * 10000).cast("long")


def _cell(width: int) -> tuple[Column, Column]:
    return F.floor(F.col("y") / (EAST * width)), F.floor(F.col("x") / (NORTH * width))


def few_of_each_spot(points: DataFrame, most: int) -> DataFrame:
    """The ``points`` (``y``, ``x``, ``id``, ``value``) that can be among the ``most`` nearest
    of some place, written for repeated reading."""
    spot = Window.partitionBy("y", "x").orderBy("id")
    return written(points.withColumn("_n", F.row_number().over(spot)).where(F.col("_n") <= most).drop("_n"), "points")


def _width(points: DataFrame, wanted: int) -> int | None:
    """How wide cells are that hold ``wanted`` points on average where there are any."""
    n, cells = points.groupBy(*(c.alias(n) for c, n in zip(_cell(_SURVEY), "ab"))).agg(F.count("*").alias("n")).agg(
        F.sum("n"), F.count("*")).first()
    return max(int(_SURVEY * (wanted * cells / n) ** 0.5), 1) if n else None


def _nearest_in_tile(y: np.ndarray, x: np.ndarray, py: np.ndarray, px: np.ndarray, most: int,
                     reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place the ``most`` nearest points by distance and position, and their squared
    distances; positions are -1 where fewer points are within ``reach``."""
    found = np.full((len(y), most), -1)
    distances = np.zeros((len(y), most), np.int64)
    n = len(py)
    if n < most:
        return found, distances
    reach = min(reach, int((2**62 / n) ** 0.5))
    area = float(np.ptp(py) + 1) * float(np.ptp(px) + 1)
    radius, todo = min(max(int((area * _NEIGHBOURS / n) ** 0.5), 1), reach), np.arange(len(y))
    while len(todo):
        # Cells are numbered row by row, so a cell and those beside it are one stretch of points.
        low, across = px.min() // radius - 1, px.max() // radius - px.min() // radius + 3
        cell = py // radius * across + px // radius - low
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        column = np.clip(x[todo] // radius - low, 0, across - 1)
        own = y[todo] // radius * across + column
        by_cell = np.argsort(own, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(own[by_cell]) != 0])
        here = own[by_cell][starts]
        stretch = [(np.searchsorted(cell, here + row * across - 1), np.searchsorted(cell, here + row * across + 1, "right"))
                   for row in (-1, 0, 1)]
        left = []
        for i, group in enumerate(np.split(todo[by_cell], starts[1:])):
            near = np.concatenate([order[a[i]:b[i]] for a, b in stretch])
            if len(near) < most:
                left.append(group)
                continue
            for some in np.split(group, range(1000, len(group), 1000)):
                dy, dx = py[near] - y[some, None], px[near] - x[some, None]
                distance = dy * dy + dx * dx
                # Distance and position in one number; what is out of reach comes last.
                key = np.where(distance <= radius * radius, distance * n + near, np.iinfo(np.int64).max)
                key = np.sort(np.partition(key, most - 1, axis=1)[:, :most], axis=1)
                sure = key[:, -1] < np.iinfo(np.int64).max
                found[some[sure]], distances[some[sure]] = key[sure] % n, key[sure] // n
                left.append(some[~sure])
        todo = np.concatenate(left)
        if radius == reach:
            break
        radius = min(2 * radius, reach)
    return found, distances


def with_close_points(places: DataFrame, points: DataFrame, most: int) -> DataFrame:
    """The rows of ``places`` (``y``, ``x`` and others) with ``near``, as from ``nearest_points``,
    or null where that takes a look beyond the place's surroundings.  ``points`` are those of
    ``few_of_each_spot``."""
    near_type = T.ArrayType(T.StructType([T.StructField("distance", T.LongType()), points.schema["id"], points.schema["value"]]))
    width = _width(points, _TILE_POINTS)
    if width is None:
        return places.withColumn("near", F.lit(None).cast(near_type))
    high, wide = EAST * width, NORTH * width
    reach = NORTH * EAST * width // _EDGE
    tile = ["row", "column", "slice"]
    row, column = _cell(width)
    dealt = places.withColumns({"row": row, "column": column})
    crowded = F.broadcast(dealt.groupBy("row", "column").agg(F.ceil(F.count("*") / _TILE_PLACES).alias("slices")).where("slices > 1"))
    slices = F.coalesce("slices", F.lit(1))
    dealt = (dealt.join(crowded, ["row", "column"], "left")
             .withColumn("slice", F.pmod(F.xxhash64(*places.columns), slices)).drop("slices"))

    def around(place: str, size: int, unit: int) -> Column:
        beyond = reach // unit + 1
        return F.explode(F.sequence(F.floor((F.col(place) - beyond) / size), F.floor((F.col(place) + beyond) / size)))
    seen = (points.withColumn("row", around("y", high, NORTH)).withColumn("column", around("x", wide, EAST))
            .join(crowded, ["row", "column"], "left")
            .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))).drop("slices"))
    names = places.columns

    def look(here: pa.Table, there: pa.Table) -> pa.Table:
        there = there.take(pc.sort_indices(there, [("id", "ascending")], null_placement="at_start")).combine_chunks()
        y, x, py, px = (t[c].to_numpy() * unit for t in (here, there) for c, unit in (("y", NORTH), ("x", EAST)))
        found, distance = _nearest_in_tile(y, x, py, px, most, reach)
        sure = found[:, 0] >= 0
        rows = there.select(["id", "value"]).take(pa.array(found[sure].reshape(-1))).combine_chunks()
        parts = [pa.array(distance[sure].reshape(-1)), *(
            c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in rows.columns)]
        ends = pa.array(np.r_[0, np.cumsum(sure) * most].astype(np.int32), mask=np.r_[~sure, False])
        near = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, ["distance", "id", "value"]))
        return here.select(names).append_column("near", near)
    return dealt.groupBy(*tile).cogroup(seen.groupBy(*tile)).applyInArrow(
        look, T.StructType([*places.schema.fields, T.StructField("near", near_type)]))


def nearest_points(places: DataFrame, points: DataFrame, most: int) -> DataFrame:
    """For each distinct place (``y``, ``x``) the ``most`` nearest ``points`` (``y``, ``x``,
    ``id``, ``value``, from ``few_of_each_spot``), or all if there are fewer.

    Returns ``y``, ``x`` and ``near``, an array of ``distance`` (squared, in units), ``id`` and
    ``value`` by distance and id.  Places without any point are left out.
    """
    everything = points.select("y", "x").unionByName(places.select("y", "x")).agg(
        (F.max("y") - F.min("y")).alias("height"), (F.max("x") - F.min("x")).alias("breadth")).first()
    width = _width(points, _CELL_POINTS)
    if width is None:
        return points.select("y", "x", F.array(F.struct(F.col("y").alias("distance"), "id", "value")).alias("near"))
    left, found = places.select("y", "x").distinct(), []
    # Places stay in their cell and points are copied to the cells around theirs, so one
    # shuffle by cell serves the join, the ranking and the gathering.
    cell = ["row", "column"]
    order = Window.partitionBy(*cell, "spot").orderBy("distance", "id")
    while True:
        row, column = _cell(width)
        high, wide = EAST * width, NORTH * width
        last = high >= everything["height"] and wide >= everything["breadth"]
        # How far away the first spot outside the nine cells is at least.
        outside = F.least(NORTH * (F.pmod("y", F.lit(high)) + high + 1), NORTH * (2 * high - F.pmod("y", F.lit(high))),
                          EAST * (F.pmod("x", F.lit(wide)) + wide + 1), EAST * (2 * wide - F.pmod("x", F.lit(wide))))
        here = left.select(row.alias("row"), column.alias("column"), "y", "x", (F.col("y") * 2**32 + F.col("x")).alias("spot"),
                           (outside * outside).alias("outside"))
        there = (points.select(row.alias("row"), column.alias("column"), F.col("y").alias("py"), F.col("x").alias("px"),
                               "id", "value")
                 .withColumn("row", F.explode(F.sequence(F.col("row") - 1, F.col("row") + 1)))
                 .withColumn("column", F.explode(F.sequence(F.col("column") - 1, F.col("column") + 1))))
        # Only points in cells that places look at are shuffled.
        there = there.join(here.select(*cell).distinct(), cell, "left_semi")
        dy, dx = NORTH * (F.col("py") - F.col("y")), EAST * (F.col("px") - F.col("x"))
        near = here.join(there.hint("shuffle_hash"), cell).withColumn("distance", dy * dy + dx * dx)
        if not last:
            near = near.where("distance < outside")
        near = (near.select(*cell, "spot", "y", "x", "distance", "id", "value")
                .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most)
                .groupBy(*cell, "spot", "y", "x")
                .agg(F.array_sort(F.collect_list(F.struct("distance", "id", "value"))).alias("near"))
                .select("y", "x", "near"))
        if last:
            found.append(near)
            break
        near = written(near.where(F.size("near") == most), "nearest")
        found.append(near)
        left = written(left.join(near.select("y", "x"), ["y", "x"], "left_anti"), "places")
        if left.isEmpty():
            break
        width *= _WIDER
    return reduce(DataFrame.unionByName, found)
