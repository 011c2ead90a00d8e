"""Geometry as plain Spark columns.

A point is ``struct<x: double, y: double>`` (x is longitude).  A multipolygon is
``array<array<array<point>>>``: parts, then closed rings (shell first, holes after),
then vertices.  Everything here is a built-in column expression; nested arrays are
walked with Spark's higher-order functions, so no row ever leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 / spherical-Mercator sphere radius in metres (EPSG:3857).
MERCATOR_RADIUS_M = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x, y) -> Column:
    return F.struct(_col(x).alias("x"), _col(y).alias("y"))


def has_coordinates(geom) -> Column:
    """The point and both of its coordinates are present."""
    g = _col(geom)
    return g.isNotNull() & g["x"].isNotNull() & g["y"].isNotNull()


def mercator_to_degrees(v: Column) -> Column:
    """One EPSG:3857 vertex in metres to EPSG:4326 degrees (spherical Mercator inverse)."""
    return F.struct(
        F.degrees(v["x"] / MERCATOR_RADIUS_M).alias("x"),
        F.degrees(2 * F.atan(F.exp(v["y"] / MERCATOR_RADIUS_M)) - math.pi / 2).alias("y"),
    )


def reproject_way(way, source_srid: int = 3857) -> Column:
    """Transform every vertex of a multipolygon to EPSG:4326.

    4326 is the identity; 3857 applies the spherical Mercator inverse.  Other systems
    are rejected rather than silently mis-projected.
    """
    w = _col(way)
    if source_srid == 4326:
        return w
    if source_srid != 3857:
        raise ValueError(f"unsupported source SRID {source_srid}; expected 3857 or 4326")
    return F.transform(
        w, lambda part: F.transform(part, lambda ring: F.transform(ring, mercator_to_degrees))
    )


def vertices(way) -> Column:
    """All vertices of a multipolygon as one flat array."""
    return F.flatten(F.flatten(_col(way)))


def bbox(way) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` of a multipolygon; NULL fields if it has no vertex."""
    vs = vertices(way)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def reproject_bbox(box, source_srid: int = 3857) -> Column:
    """A bounding box in degrees from one in ``source_srid``.

    The spherical Mercator inverse is monotonic in each axis, so the box of the
    reprojected vertices is the reprojection of the box's corners: four scalar
    transforms instead of one per vertex.
    """
    b = _col(box)
    if source_srid == 4326:
        return b
    if source_srid != 3857:
        raise ValueError(f"unsupported source SRID {source_srid}; expected 3857 or 4326")
    low = mercator_to_degrees(F.struct(b["min_x"].alias("x"), b["min_y"].alias("y")))
    high = mercator_to_degrees(F.struct(b["max_x"].alias("x"), b["max_y"].alias("y")))
    return F.struct(
        low["x"].alias("min_x"), low["y"].alias("min_y"), high["x"].alias("max_x"), high["y"].alias("max_y")
    )


def _ring_state(ring: Column, px: Column, py: Column) -> Column:
    """-1 when the point lies on the ring, else the number of ring edges that a ray
    from the point towards +x crosses.

    For the edge a -> b let c = (b.x - a.x)(p.y - a.y) - (b.y - a.y)(p.x - a.x).  The
    point is on the edge when c = 0 and it lies in the edge's box; the edge is crossed
    when exactly one end is above the point and c > 0 exactly when b is above a.  No
    division is involved, so nothing can raise under ANSI mode.  Edges wholly above or
    below the point are told by their ends alone.
    """

    def edge_code(a, b):  # b is NULL past the last vertex: no edge
        beside = ((a["y"] > py) & (b["y"] > py)) | ((a["y"] < py) & (b["y"] < py))
        c = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        on_edge = (
            (c == 0)
            & (px >= F.least(a["x"], b["x"]))
            & (px <= F.greatest(a["x"], b["x"]))
            & (py >= F.least(a["y"], b["y"]))
            & (py <= F.greatest(a["y"], b["y"]))
        )
        crosses = ((a["y"] > py) != (b["y"] > py)) & ((c > 0) == (b["y"] > a["y"]))
        return F.when(beside, F.lit(0)).when(on_edge, F.lit(2)).when(crosses, F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(
        F.zip_with(ring, F.slice(ring, 2, F.size(ring)), edge_code),
        F.lit(0),
        lambda acc, code: F.when((acc < 0) | (code == 2), F.lit(-1)).otherwise(acc + code),
    )


def _inside_or_on(state: Column) -> Column:
    return (state == -1) | (state % 2 == 1)


def _strictly_inside(state: Column) -> Column:
    return (state >= 0) & (state % 2 == 1)


def contains_point(way, geom) -> Column:
    """True when the multipolygon contains the point, planar in the way's coordinates.

    A point inside or on the shell of some part and not strictly inside one of that
    part's holes is contained, so boundaries (including a hole's edge) count.  A NULL
    point or coordinate and a NULL or empty way contain nothing (false, never NULL).
    """
    g = _col(geom)
    px, py = g["x"], g["y"]

    def part_contains(part):
        shell = F.get(part, 0)
        holes = F.filter(part, lambda _ring, i: i > 0)
        return _inside_or_on(_ring_state(shell, px, py)) & ~F.exists(
            holes, lambda hole: _strictly_inside(_ring_state(hole, px, py))
        )

    return F.coalesce(has_coordinates(g) & F.exists(_col(way), part_contains), F.lit(False))


def shell_is_usable(part) -> Column:
    """A part's shell has at least four vertices, is closed and encloses non-zero area."""
    shell = F.get(_col(part), 0)
    n = F.size(shell)
    twice_area = F.aggregate(
        F.transform(
            shell,
            lambda a, i: F.coalesce(
                a["x"] * F.get(shell, i + 1)["y"] - F.get(shell, i + 1)["x"] * a["y"], F.lit(0.0)
            ),
        ),
        F.lit(0.0),
        lambda acc, t: acc + t,
    )
    closed = (F.get(shell, 0)["x"] == F.get(shell, n - 1)["x"]) & (
        F.get(shell, 0)["y"] == F.get(shell, n - 1)["y"]
    )
    return F.coalesce((n >= 4) & closed & (twice_area != 0), F.lit(False))
