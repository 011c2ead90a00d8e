"""Point-in-polygon join at scale.

A bare containment predicate would plan as a nested loop over every point and every
polygon.  Instead each polygon's bounding box is cut into grid cells, each point gets
the one cell it falls in, and the two sides meet in an ordinary equi-join on the cell;
only the few candidates that share a cell run the exact ring test.

Two refinements keep that join healthy on skewed, real-world data:

* **Grid levels.**  A polygon whose box spans more than ``max_cells_per_axis`` cells
  moves to a coarser level (cell size doubled until it fits), so one park or land-use
  area never explodes into millions of cells.  Points carry one cell per level in use.
* **Hot-cell salting.**  Busy cells (a transit hub can hold a tenth of the feed) are
  split: their points are spread over several salts by a hash of their key and the
  cell's few polygons are copied once per salt.  A salt takes at least one part in
  ``SHARES`` of all points, so fewer than ``SHARES`` cells can need more than one salt,
  and the list of those is small enough to broadcast whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.geometry import bbox, contains_point, has_coordinates, reproject_way

_LEVEL, _CX, _CY, _SALT = "_sj_level", "_sj_cx", "_sj_cy", "_sj_salt"
_BOX, _NSALT = "_sj_box", "_sj_nsalt"

# Polygons may carry their bounding box, already in the join's coordinates, in this
# column; the join then skips computing it from the vertices.
BOX_COLUMN = _BOX

# A salt of a hot cell may hold one part in this many of all points.
SHARES = 10_000


def reproject_polygons(polygons: DataFrame, col: str = "way", source_srid: int = 3857) -> DataFrame:
    """Replace ``col`` by its EPSG:4326 version (identity when already in 4326)."""
    return polygons.withColumn(col, reproject_way(col, source_srid))


def _cell_size(cell_size: float, level: Column) -> Column:
    return F.lit(cell_size) * F.pow(F.lit(2.0), level.cast("double"))


def _grid(value: Column, size: Column) -> Column:
    return F.floor(value / size).cast("long")


def _with_level(polygons: DataFrame, way: str, cell_size: float, max_cells_per_axis: int) -> DataFrame:
    """Adds the bounding box (unless the polygons already carry one in ``_sj_box``)
    and the grid level each polygon needs."""
    box = F.col(_BOX)
    span0 = F.greatest(
        _grid(box["max_x"], F.lit(cell_size)) - _grid(box["min_x"], F.lit(cell_size)) + 1,
        _grid(box["max_y"], F.lit(cell_size)) - _grid(box["min_y"], F.lit(cell_size)) + 1,
    )
    level = F.when(span0 <= max_cells_per_axis, F.lit(0)).otherwise(
        F.ceil(F.log2(span0 / F.lit(float(max_cells_per_axis)))).cast("int")
    )
    boxed = polygons if BOX_COLUMN in polygons.columns else polygons.withColumn(_BOX, bbox(way))
    return (
        boxed.where(F.col(_BOX)["min_x"].isNotNull() & F.col(_BOX)["min_y"].isNotNull())
        .withColumn(_LEVEL, level)
    )


def _point_cells(points: DataFrame, geom: str, cell_size: float, levels: list[int]) -> DataFrame:
    if levels == [0]:
        lvl = F.lit(0)
        out = points.withColumn(_LEVEL, lvl)
    else:
        out = points.withColumn(_LEVEL, F.explode(F.array(*[F.lit(x) for x in levels])))
    size = _cell_size(cell_size, F.col(_LEVEL))
    return out.withColumn(_CX, _grid(F.col(geom)["x"], size)).withColumn(
        _CY, _grid(F.col(geom)["y"], size)
    )


def hot_cells(
    points: DataFrame,
    geom: str = "geom",
    cell_size: float = 0.001,
    levels: tuple[int, ...] = (0,),
    rows_per_split: int = 250_000,
) -> DataFrame:
    """Cells that need more than one salt, with the number they need, as
    ``(_sj_level, _sj_cx, _sj_cy, _sj_nsalt)``.

    A salt holds ``rows_per_split`` points, or one part in ``SHARES`` of all points if
    that is more.  So there are fewer than ``SHARES`` such cells at any data size.
    """
    cells = _point_cells(
        points.where(has_coordinates(geom)).select(geom), geom, cell_size, list(levels)
    )
    counts = cells.groupBy(_LEVEL, _CX, _CY).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
    per_salt = F.greatest(F.lit(float(rows_per_split)), total / F.lit(float(SHARES)))
    return counts.select(_LEVEL, _CX, _CY, F.ceil(F.col("_n") / per_salt).cast("int").alias(_NSALT)).where(
        F.col(_NSALT) > 1
    )


def grid_levels(polygons: DataFrame, way: str = "way", cell_size: float = 0.001,
                max_cells_per_axis: int = 16) -> list[int]:
    """The grid levels the polygons need (a handful of small integers)."""
    cols = [way, _BOX] if _BOX in polygons.columns else [way]
    rows = (
        _with_level(polygons.select(*cols), way, cell_size, max_cells_per_axis)
        .select(_LEVEL)
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows) or [0]


def spatial_join(
    points: DataFrame,
    polygons: DataFrame,
    geom: str = "geom",
    way: str = "way",
    cell_size: float = 0.001,
    max_cells_per_axis: int = 16,
    levels: list[int] | None = None,
    salt_key: str | None = None,
    density: DataFrame | None = None,
    rows_per_split: int = 250_000,
) -> DataFrame:
    """Inner join of points to every polygon that contains them: one row per pair.

    ``points`` needs a ``struct<x, y>`` column ``geom``; ``polygons`` a multipolygon
    column ``way`` in the same coordinates.  Containment is planar, boundaries
    included, holes excluded; NULL or empty geometry matches nothing.  The result has
    all columns of both sides (their names must not clash).

    ``salt_key`` names a point column whose hash spreads the points of a hot cell over
    its salts; without it no salting is done.  ``density`` is the DataFrame whose
    points are counted to find hot cells (defaults to ``points``; pass a cheaper
    scan when ``points`` is expensive to recompute).  ``levels`` skips the small
    job that finds the grid levels in use.
    """
    if levels is None:
        levels = grid_levels(polygons, way, cell_size, max_cells_per_axis)

    polys = _with_level(polygons, way, cell_size, max_cells_per_axis)
    size = _cell_size(cell_size, F.col(_LEVEL))
    box = F.col(_BOX)
    polys = polys.withColumn(
        _CX, F.explode(F.sequence(_grid(box["min_x"], size), _grid(box["max_x"], size)))
    ).withColumn(_CY, F.explode(F.sequence(_grid(box["min_y"], size), _grid(box["max_y"], size))))

    pts = _point_cells(points.where(has_coordinates(geom)), geom, cell_size, levels)

    keys = [_LEVEL, _CX, _CY]
    if salt_key is not None:
        hot = F.broadcast(
            hot_cells(density if density is not None else points, geom, cell_size,
                      tuple(levels), rows_per_split)
        )
        pts = pts.join(hot, keys, "left").withColumn(
            _SALT,
            F.when(
                F.col(_NSALT).isNull(), F.lit(0)
            ).otherwise(F.pmod(F.xxhash64(F.col(salt_key)), F.col(_NSALT)).cast("int")),
        ).drop(_NSALT)
        polys = polys.join(hot, keys, "left").withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT), F.lit(1)) - 1))
        ).drop(_NSALT)
        keys = keys + [_SALT]

    px, py = F.col(geom)["x"], F.col(geom)["y"]
    joined = pts.join(polys, keys, "inner").where(
        (px >= box["min_x"]) & (px <= box["max_x"]) & (py >= box["min_y"]) & (py <= box["max_y"])
    )
    joined = joined.where(contains_point(way, geom))
    return joined.drop(_LEVEL, _CX, _CY, _SALT, _BOX)
