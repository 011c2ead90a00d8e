"""Shared area of polygons that overlap.

Candidates come from a box join: every part's bounding box is listed in the grid cells that
it touches, and boxes that meet in a cell are compared.  A large box moves to a coarser grid
level; smaller ones are listed there too, so both sizes find each other.  Of all the cells in
which two boxes meet, only the one with the lower left corner of their common box reports
them.

The shared area is measured by a sweep: the vertices and crossings of both footprints cut the
plane into vertical slabs.  No two edges cross inside a slab, so what lies between neighbouring
edges is a trapezoid that each footprint covers wholly or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from footfall.functions.geometry import bbox

#: Cells that a box may span along one axis before it moves to a coarser level.
MAX_CELLS = 4


def _rings(parts, origin: tuple[float, float]) -> Iterator[tuple[int, bool, np.ndarray]]:
    """``(part number, whether it is the shell, vertices)`` of all rings, moved to ``origin``."""
    for number, part in enumerate(parts):
        for place, ring in enumerate(part):
            xy = np.array([(v["x"], v["y"]) for v in ring], float).reshape(-1, 2) - origin
            if len(xy) > 2:
                yield number, place == 0, xy


def _edges(footprints: tuple, origin: tuple[float, float]) -> tuple[np.ndarray, list[tuple[int, int, bool]]]:
    """All edges that are not vertical, from left to right, with the ring of each."""
    edges, rings = [], []
    for side, parts in enumerate(footprints):
        for number, shell, xy in _rings(parts, origin):
            ends = np.hstack([xy, np.roll(xy, -1, axis=0)])
            ends = ends[ends[:, 0] != ends[:, 2]]
            turned = ends[:, 0] > ends[:, 2]
            ends[turned] = ends[turned][:, [2, 3, 0, 1]]
            edges.append(np.column_stack([ends, np.full(len(ends), len(rings))]))
            rings.append((side, number, shell))
    return (np.concatenate(edges) if edges else np.zeros((0, 5))), rings


def _cuts(edges: np.ndarray, width: float, height: float) -> np.ndarray:
    """Where slabs begin and end: at all vertices from 0 to ``width``, and where edges cross
    between 0 and ``height``."""
    near = edges[(edges[:, [1, 3]].min(axis=1) <= height) & (edges[:, [1, 3]].max(axis=1) >= 0)]
    x1, y1, x2, y2 = near[:, :4].T
    slope = (y2 - y1) / (x2 - x1)
    rise = y1 - slope * x1
    cuts, step = [edges[:, 0], edges[:, 2], [0.0, width]], max(1, 1_000_000 // max(1, len(near)))
    for i in range(0, len(near), step):  # so that long rings don't need a table of all their edges
        some = slice(i, i + step)
        with np.errstate(divide="ignore", invalid="ignore"):
            cross = (rise[None, :] - rise[some, None]) / (slope[some, None] - slope[None, :])
        cuts.append(cross[(cross > np.maximum(x1[some, None], x1)) & (cross < np.minimum(x2[some, None], x2))])
    found = np.unique(np.concatenate(cuts))
    return found[(found >= 0) & (found <= width)]


def _covered(crossings: np.ndarray, rings: list[tuple[int, int, bool]], side: int) -> np.ndarray:
    """Whether a footprint covers the gaps above each edge of a slab, given the number of
    edges of each ring up to there.  A part covers what is in its shell and in none of its holes."""
    within = crossings % 2 == 1
    found = np.zeros(len(crossings), bool)
    for part in {number for own, number, shell in rings if own == side and shell}:
        shell = [i for i, ring in enumerate(rings) if ring == (side, part, True)]
        holes = [i for i, ring in enumerate(rings) if ring == (side, part, False)]
        found |= within[:, shell].any(axis=1) & ~within[:, holes].any(axis=1)
    return found


def shared_area(a, b) -> float:
    """The area that two multipolygons both cover; parts that overlap count once."""
    corners = [np.array([(v["x"], v["y"]) for part in way for ring in part for v in ring], float).reshape(-1, 2) for way in (a, b)]
    if not all(map(len, corners)):
        return 0.0
    low = np.max([x.min(axis=0) for x in corners], axis=0)
    width, height = np.min([x.max(axis=0) for x in corners], axis=0) - low
    if width <= 0 or height <= 0:
        return 0.0
    edges, rings = _edges((a, b), tuple(low))
    edges = edges[(edges[:, 0] < width) & (edges[:, 2] > 0)]
    total, cuts = 0.0, _cuts(edges, width, height)
    for left, right in zip(cuts[:-1], cuts[1:]):
        own = edges[(edges[:, 0] <= left) & (edges[:, 2] >= right)]
        slope = (own[:, 3] - own[:, 1]) / (own[:, 2] - own[:, 0])
        middle = own[:, 1] + slope * ((left + right) / 2 - own[:, 0])
        order = np.argsort(middle, kind="stable")
        passed = np.cumsum(own[order, 4][:, None] == np.arange(len(rings)), axis=0)
        both = _covered(passed, rings, 0) & _covered(passed, rings, 1)
        # a trapezoid's area is its height in the middle times its width
        total += float((np.diff(middle[order]) * both[:-1]).sum() * (right - left))
    return total


@F.arrow_udf(DoubleType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([shared_area(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def _listed(boxes: DataFrame, cell_size: float) -> DataFrame:
    """Boxes in the cells that they touch, at their own grid level and all coarser ones in use."""
    box = F.col("box")
    span = F.greatest(box["max_x"] - box["min_x"], box["max_y"] - box["min_y"]) / (cell_size * MAX_CELLS)
    leveled = boxes.withColumn("own", F.when(span <= 1, 0).otherwise(F.ceil(F.log2(span))).cast("int"))
    levels = sorted(r[0] for r in leveled.select("own").distinct().collect())  # a few small numbers
    at = F.explode(F.filter(F.array(*[F.lit(x) for x in levels]).cast("array<int>"), lambda x: x >= F.col("own")))
    size = F.lit(float(cell_size)) * F.pow(F.lit(2.0), F.col("level").cast("double"))
    cells = lambda axis: F.explode(F.sequence(F.floor(box[f"min_{axis}"] / size), F.floor(box[f"max_{axis}"] / size)))
    return leveled.withColumn("level", at).withColumn("size", size).withColumn("cx", cells("x")).withColumn("cy", cells("y"))


def _meeting_boxes(boxes: DataFrame, key: str, cell_size: float) -> DataFrame:
    """Pairs of keys, the smaller first, of which two boxes share more than an edge."""
    one = _listed(boxes, cell_size)
    other = one.select(*[F.col(c).alias(f"{c}_b") for c in one.columns])
    a, b = F.col("box"), F.col("box_b")
    corner = lambda axis: F.floor(F.greatest(a[f"min_{axis}"], b[f"min_{axis}"]) / F.col("size"))
    apart = lambda axis: F.least(a[f"max_{axis}"], b[f"max_{axis}"]) <= F.greatest(a[f"min_{axis}"], b[f"min_{axis}"])
    meet = one.join(other, (F.col("level") == F.col("level_b")) & (F.col("cx") == F.col("cx_b")) & (F.col("cy") == F.col("cy_b"))
                    & (F.col(key) < F.col(f"{key}_b")))
    once = (F.col("level") == F.greatest("own", "own_b")) & (F.col("cx") == corner("x")) & (F.col("cy") == corner("y"))
    return meet.where(once & ~apart("x") & ~apart("y")).select(F.col(key).alias("a"), F.col(f"{key}_b").alias("b")).distinct()


def overlapping(footprints: DataFrame, key: str, least: float = 0.1, cell_size: float = 50.0) -> DataFrame:
    """Pairs of footprints (``key``, one ``way`` each) that share more than ``least`` of area:
    ``a, b, shared, share``, with ``share`` relative to the smaller one.

    NULL and empty ways, and parts without area, cover nothing."""
    parts = footprints.select(key, F.explode("way").alias("_part")).select(key, bbox(F.array("_part")).alias("box"))
    pairs = _meeting_boxes(parts.where("box.max_x > box.min_x and box.max_y > box.min_y"), key, cell_size)
    side = lambda name: footprints.select(F.col(key).alias(name), F.col("way").alias(f"way_{name}"))
    measured = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", _shared("way_a", "way_b")).where(F.col("shared") > least)
    areas = footprints.join(measured.select(F.explode(F.array("a", "b")).alias(key)).distinct(), key, "left_semi").select(
        key, _shared("way", "way").alias("_area"))
    area_of = lambda name: areas.select(F.col(key).alias(name), F.col("_area").alias(f"area_{name}"))
    return measured.join(area_of("a"), "a").join(area_of("b"), "b").select(
        "a", "b", "shared", (F.col("shared") / F.least("area_a", "area_b")).alias("share"))
