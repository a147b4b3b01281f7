"""Nearest site of every point, for site lists of any size.

Points are gathered into the cells of a fixed grid. Each occupied cell gets the few sites that
can be nearest to some place in it, and a point is compared with the sites of its cell only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM, grid_index, haversine_km, haversine_of_angles, reach_degrees
from blotter.operators.joins import small_side
from blotter.session import use_shared_checkpoints

CELLS_PER_DEGREE = 64
# Halving the grid this often leaves one cell for the whole globe.
TOP_LEVEL = 15
# No place in a cell is farther from its centre.
HALF_DIAGONAL_KM = math.sqrt(2) / 2 * math.radians(1 / CELLS_PER_DEGREE) * EARTH_RADIUS_KM * 1.001


def _above(index: Column) -> Column:
    """Index of the cell that holds the cell ``index`` on the row's ``level``."""
    return F.floor(index / F.pow(F.lit(2), F.col("level")))


def _on_every_level(df: DataFrame, *keep: str) -> DataFrame:
    levels = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("level"))
    return levels.select(*keep, "level", _above(F.col("row")).alias("up_row"), _above(F.col("col")).alias("up_col"))


def sites_by_cell(points: DataFrame, sites: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``within, row, col, sites``: for each grid cell that holds a point, the sites (structs of
    the columns of ``sites``) that are nearest to at least one place in the cell, ties included.
    Points have ``lat, lon``, sites ``y, x``; both have the ``within`` columns, which must be
    equal for a site to count.

    Two joins on cells of a pyramid of grids: the first finds a site close to each cell, whose
    distance bounds the nearest one's; the second reads the sites within that bound.
    """
    keys, up = list(within), [*within, "level", "up_row", "up_col"]
    cells = points.select(*keys, grid_index(F.col("lat"), CELLS_PER_DEGREE).alias("row"),
                          grid_index(F.col("lon"), CELLS_PER_DEGREE).alias("col")).distinct()
    lat, lon = ((F.col(c) + 0.5) / CELLS_PER_DEGREE - 180 for c in ("row", "col"))
    cells = cells.select("*", lat.alias("c_lat"), lon.alias("c_lon"))
    record = F.struct(*[c for c in sites.columns if c not in keys]).alias("site")
    placed = sites.select(*keys, record, grid_index(F.col("y"), CELLS_PER_DEGREE).alias("row"),
                          grid_index(F.col("x"), CELLS_PER_DEGREE).alias("col"))
    placed = _on_every_level(placed, *keys, "site")
    km = haversine_km(F.col("c_lat"), F.col("c_lon"), F.col("site.y"), F.col("site.x"))

    cell = [*keys, "row", "col", "c_lat", "c_lon"]
    some = placed.groupBy(*up).agg(F.min("site").alias("site"))
    reach = _on_every_level(cells, *cell).join(some, up).groupBy(*cell).agg(
        (F.min(km) + 2 * HALF_DIAGONAL_KM).alias("reach"))

    height, width = reach_degrees(F.col("c_lat"), F.col("reach"))
    level = F.ceil(F.log2(F.greatest(height, width) * 2 * CELLS_PER_DEGREE))
    over_date_line = F.abs(F.col("c_lon")) + width > 180
    boxes = reach.select("*", height.alias("h"), width.alias("w"), F.when(over_date_line, TOP_LEVEL).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(TOP_LEVEL), level))).cast("int").alias("level"))

    def touched(centre: str, half: str, name: str) -> Column:
        ends = [_above(grid_index(F.col(centre) + side * F.col(half), CELLS_PER_DEGREE)) for side in (-1, 1)]
        whole = F.col("level") == TOP_LEVEL
        return F.explode(F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(*ends))).alias(name)

    boxes = boxes.select("*", touched("c_lat", "h", "up_row")).select("*", touched("c_lon", "w", "up_col"))
    near = boxes.join(placed, up).where(km <= F.col("reach")).groupBy(*keys, "row", "col").agg(
        F.min(km).alias("least"), F.collect_list(F.struct(km.alias("km"), "site")).alias("all"))
    close = F.filter("all", lambda s: s["km"] <= F.col("least") + 2 * HALF_DIAGONAL_KM)
    return near.select(*keys, "row", "col", F.transform(close, lambda s: s["site"]).alias("sites"))


def stored_sites_by_cell(points: DataFrame, sites: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``sites_by_cell``, computed once and stored, since its size decides how it is joined."""
    use_shared_checkpoints(points.sparkSession)
    return sites_by_cell(points, sites, within).checkpoint()


def with_nearest(points: DataFrame, sites: DataFrame, out: str, order: str = "objectid",
                 within: Sequence[str] = (), by_cell: DataFrame | None = None) -> DataFrame:
    """``points`` with ``out``: a struct of the haversine term ``h`` to the nearest site and the
    site's columns; ties go to the smallest ``order``. NULL where no site counts or a
    coordinate is NULL. One row per point, repeats kept. ``by_cell`` takes the stored sites of
    the same arguments, so that callers can prepare several lists at the same time."""
    if by_cell is None:
        by_cell = stored_sites_by_cell(points, sites, within)
    keys, rest = [*within, "row", "col"], [c for c in sites.columns if c not in (*within, order)]
    located = points.select("*", grid_index(F.col("lat"), CELLS_PER_DEGREE).alias("row"),
                            grid_index(F.col("lon"), CELLS_PER_DEGREE).alias("col"))

    # Lambdas run uncompiled, so what depends on one side only is worked out outside of them.
    def angles(lat: Column, lon: Column) -> list[Column]:
        return [F.radians(lat).alias("p"), F.radians(lon).alias("l"), F.cos(F.radians(lat)).alias("c")]

    prepared = F.transform("sites", lambda s: F.struct(
        F.struct(*angles(s["y"], s["x"])).alias("at"), *[s[c].alias(c) for c in (order, *rest)]))

    def offer(s: Column) -> Column:
        return F.struct(haversine_of_angles(F.col("from"), s["at"]).alias("h"), *[s[c].alias(c) for c in (order, *rest)])

    joined = located.join(small_side(by_cell.withColumn("sites", prepared)), keys, "left")
    joined = joined.withColumn("from", F.struct(*angles(F.col("lat"), F.col("lon"))))
    return joined.select(*[F.col(c) for c in points.columns], F.array_min(F.transform("sites", offer)).alias(out))
