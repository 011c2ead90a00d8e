"""Nearest polygon edge within a distance.

Points look for the closest edge of any polygon, not for a polygon around them.  Edges are
listed in grid cells, each in all cells that a point near it can lie in, so a point looks
into its own cell only and the two sides meet in an equi-join.

* **Distances on a Mercator plane** grow towards the poles, and so does the plane distance
  that stands for the limit.  Cells double in size with it (grid levels), and edges are listed
  at the levels that the points need.
* **Long edges** are listed piece by piece, so a diagonal one doesn't fill its whole box.
* **Busy cells** are salted: their points spread over several salts, and the cell's edges are
  copied to each.  As in the containment join, fewer than ``SHARES`` cells can need that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.geometry import MERCATOR_RADIUS_M, has_coordinates
from footfall.operators.spatial import SHARES

_CELL = ["_level", "_cx", "_cy"]

#: Points that one task of the join compares with edges, about.
POINTS_PER_TASK = 200_000

#: Coordinates beyond this are no places on any map; their cells would not fit a long.
_FAR = 1e15


def polygon_edges(polygons: DataFrame, key: str, way: str = "way") -> DataFrame:
    """Every edge of every ring, holes included, as ``key, x1, y1, x2, y2``.

    NULL and empty ways have no edges, and neither has a ring of a single vertex."""
    rings = polygons.select(key, F.explode(F.flatten(way)).alias("_ring")).where(F.size("_ring") > 1)
    ends = F.arrays_zip(F.slice("_ring", 1, F.size("_ring") - 1).alias("a"), F.slice("_ring", 2, F.size("_ring") - 1).alias("b"))
    edges = rings.select(key, F.explode(ends).alias("_edge")).select(
        key, F.col("_edge.a.x").alias("x1"), F.col("_edge.a.y").alias("y1"), F.col("_edge.b.x").alias("x2"), F.col("_edge.b.y").alias("y2"))
    return edges.where(" and ".join(f"abs({c}) < {_FAR}" for c in ("x1", "y1", "x2", "y2"))).distinct()


def _size(limit: float) -> Column:
    return F.lit(float(limit)) * F.pow(F.lit(2.0), F.col("_level").cast("double"))


def _points_on_plane(points: DataFrame, geom: str, limit: float) -> DataFrame:
    """Points in metres on the Mercator plane, with the scale there and their cell.

    Latitudes at or beyond the poles have no place on the plane."""
    lon, lat = F.radians(F.col(geom)["x"]), F.radians(F.col(geom)["y"])
    placed = points.where(has_coordinates(geom) & (F.abs(F.col(geom)["y"]) < 90)).withColumns({
        "_x": MERCATOR_RADIUS_M * lon, "_y": MERCATOR_RADIUS_M * F.ln(F.tan(F.pi() / 4 + lat / 2)), "_scale": F.cos(lat)})
    placed = placed.where((F.abs("_x") < _FAR) & (F.abs("_y") < _FAR))
    leveled = placed.withColumn("_level", F.greatest(F.lit(0), F.ceil(-F.log2("_scale")).cast("int")))
    return leveled.withColumns({"_cx": F.floor(F.col("_x") / _size(limit)), "_cy": F.floor(F.col("_y") / _size(limit))})


def _reached(a: str, b: str, limit: float) -> Column:
    """Whether points of a level can lie near an edge between the heights ``a`` and ``b``.

    The level follows from a point's latitude, and points near an edge have about its own."""
    needs = lambda height: F.log2(F.cosh(height / MERCATOR_RADIUS_M))
    nearer = F.when(F.signum(a) * F.signum(b) < 0, 0.0).otherwise(F.least(F.abs(a), F.abs(b)))
    low, high = F.greatest(F.lit(0.0), nearer - 1.01 * _size(limit)), F.greatest(F.abs(a), F.abs(b)) + 1.01 * _size(limit)
    return (needs(low) <= F.col("_level") + 1e-9) & (needs(high) > F.col("_level") - 1 - 1e-9)


def _edge_cells(edges: DataFrame, levels: list[int], limit: float) -> DataFrame:
    """Edges in every cell from which a point can reach them."""
    at_levels = edges.withColumn("_level", F.explode(F.array(*[F.lit(x) for x in levels]))).where(_reached("y1", "y2", limit))
    length = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    pieces = F.greatest(F.lit(1), F.ceil(length / _size(limit)).cast("int"))
    cut = at_levels.withColumn("_pieces", pieces).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))

    def cells(a: str, b: str) -> Column:
        along = lambda n: F.col(a) + (F.col(b) - F.col(a)) * (F.col("_piece") + n) / F.col("_pieces")
        first, last = F.least(along(0), along(1)), F.greatest(along(0), along(1))
        # one cell further on either side, and a little more for rounding
        return F.sequence(F.floor(first / _size(limit) - 1.000001), F.floor(last / _size(limit) + 1.000001))

    listed = cut.withColumn("_cx", F.explode(cells("x1", "x2"))).withColumn("_cy", F.explode(cells("y1", "y2")))
    return listed.drop("_pieces", "_piece")


def _distance() -> Column:
    """Metres from a point to an edge: to the foot of the perpendicular, or to the nearer end."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    px, py = F.col("_x") - F.col("x1"), F.col("_y") - F.col("y1")
    length = dx * dx + dy * dy
    foot = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / length))).otherwise(0.0)
    return F.hypot(px - foot * dx, py - foot * dy) * F.col("_scale")


def nearest_within(points: DataFrame, edges: DataFrame, point_key: str, edge_key: str, limit: float,
                   geom: str = "geom", same: float = 1e-6, rows_per_split: int = 250_000) -> DataFrame:
    """The nearest polygon of each point that has one at most ``limit`` metres away:
    ``point_key, edge_key, distance_m``.

    ``points`` hold degrees and are read three times, so store them first if they are costly;
    ``edges`` (from ``polygon_edges``) are in Mercator metres.  Polygons within ``same`` metres of
    the smallest distance tie, and the smallest key wins.  A key with several points counts by
    the closest of them.
    """
    placed = _points_on_plane(points.select(point_key, geom), geom, limit)
    counts = placed.groupBy(*_CELL).count()
    in_level = {r[0]: r[1] for r in counts.groupBy("_level").agg(F.sum("count")).collect()}  # about fifty at most
    levels, total = [*in_level] or [0], sum(in_level.values())
    share = max(rows_per_split, total / SHARES)
    busy = F.broadcast(counts.select(*_CELL, F.ceil(F.col("count") / share).cast("int").alias("_salts")).where("_salts > 1"))
    salts = F.coalesce("_salts", F.lit(1))
    salted = placed.join(busy, _CELL, "left").withColumn("_salt", F.pmod(F.xxhash64(point_key, "_x", "_y"), salts).cast("int")).drop("_salts")
    copied = _edge_cells(edges, levels, limit).join(busy, _CELL, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")

    # a point is small but meets hundreds of edges, so tasks are sized by points, not by bytes
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, total // POINTS_PER_TASK)
    dealt = lambda df: df.repartition(tasks, *_CELL, "_salt")
    near = dealt(salted).join(dealt(copied), [*_CELL, "_salt"]).withColumn("distance_m", _distance()).where(F.col("distance_m") <= limit)
    # a polygon has many edges: a cell sends on only the nearest polygons of its points
    cell = [*_CELL, "_salt", point_key]
    each = near.groupBy(*cell, edge_key).agg(F.min("distance_m").alias("distance_m"))
    nearest = lambda rows, keys: rows.withColumn("_least", F.min("distance_m").over(Window.partitionBy(*keys))).where(
        F.col("distance_m") <= F.col("_least") + same).select(point_key, edge_key, "distance_m")
    first = nearest(nearest(each, cell), [point_key])
    return first.groupBy(point_key).agg(F.min(edge_key).alias(edge_key), F.min("distance_m").alias("distance_m"))
