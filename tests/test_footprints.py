"""Nearest buildings and shared ground against plain searches over a small invented city."""

import math
import random

import pytest
from pyspark.sql import functions as F

from footfall.functions import contains_point, reproject_way
from footfall.operators import nearest
from footfall.operators.nearest import nearest_within, polygon_edges
from footfall.operators.overlaps import shared_area
from footfall.plans.common import GridOptions
from footfall.plans.footprints import building_overlaps, nearest_building_matches
from footfall.sources import schemas

RADIUS = 6378137.0
POLYGONS = "osm_id long, tags map<string,string>, way " + schemas.MULTIPOLYGON.simpleString()
POINTS = "checkin_id long, geom struct<x:double,y:double>"


def ring(*corners):
    return [{"x": float(x), "y": float(y)} for x, y in (*corners, corners[0])]


def box(x, y, w, h=None):
    h = w if h is None else h
    return ring((x, y), (x + w, y), (x + w, y + h), (x, y + h))


def degrees(x, y):
    return {"x": math.degrees(x / RADIUS), "y": math.degrees(2 * math.atan(math.exp(y / RADIUS)) - math.pi / 2)}


def to_edge(px, py, a, b):
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    t = 0 if dx == dy == 0 else max(0, min(1, ((px - a["x"]) * dx + (py - a["y"]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - a["x"] - t * dx, py - a["y"] - t * dy)


def nearest_by_search(points, polygons, limit):
    found = {}
    for key, geom in points:
        if not geom or None in geom.values() or abs(geom["y"]) >= 90:
            continue
        lat = math.radians(geom["y"])
        px, py = RADIUS * math.radians(geom["x"]), RADIUS * math.log(math.tan(math.pi / 4 + lat / 2))
        for osm_id, tags, way in polygons:
            if "building" in (tags or {}):
                for r in (r for part in way or [] for r in part):
                    for a, b in zip(r, r[1:]):
                        found.setdefault(key, []).append((to_edge(px, py, a, b) * math.cos(lat), osm_id))
    best = {}
    for key, each in found.items():
        least = min(each)[0]
        if least <= limit:
            best[key] = (min(i for d, i in each if d <= least + 1e-6), least)
    return best


@pytest.mark.parametrize("north,splits", [(-4_500_000.0, 250_000), (9_000_000.0, 5), (0.0, 20)])
def test_nearest_buildings_equal_a_plain_search(spark, north, splits):
    """Holes, a long thin building, ties, repeated rows, other polygons and missing geometry."""
    rng = random.Random(int(north) + splits)
    polygons = [(i, {"building": "yes"}, [[box(rng.uniform(0, 2_000), north + rng.uniform(0, 2_000), rng.uniform(5, 60))]]) for i in range(60)]
    polygons += [(70, {"building": None}, [[box(3_000, north, 400), box(3_050, north + 50, 300)]]),
                 (71, {"building": "yes"}, [[ring((0, north - 900), (4_000, north - 300), (4_000, north - 290))]]),
                 (72, {"building": "yes"}, [[box(5_000, north, 10)]]), (73, {"building": "yes"}, [[box(5_030, north, 10)]]),
                 (74, {"landuse": "grass"}, [[box(0, north, 4_000)]]), (75, {"building": "yes"}, None), (76, {"building": "yes"}, []), (77, None, None)]
    polygons += polygons[:5]
    at = [(rng.uniform(-200, 4_500), north + rng.uniform(-1_000, 2_200)) for _ in range(400)]
    at += [(3_200 + rng.uniform(-190, 190), north + 200 + rng.uniform(-190, 190)) for _ in range(60)] + [(5_020, north + 5)]
    points = [(i, degrees(*p)) for i, p in enumerate(at)]
    points += [(900, None), (901, {"x": 1.0, "y": None}), (902, {"x": 0.0, "y": 90.0}), (903, {"x": 0.0, "y": -120.0}), (904, {"x": 0.01, "y": 89.9999999})]
    points += [(0, degrees(-200, north)), *points[5:9]]
    layer, rows = spark.createDataFrame(polygons, POLYGONS), spark.createDataFrame(points, POINTS)
    inside = {r[0] for r in rows.crossJoin(layer.where("map_contains_key(tags, 'building')").select(reproject_way("way").alias("way"))).where(
        contains_point("way", "geom")).select("checkin_id").collect()}
    want = nearest_by_search([p for p in points if p[0] not in inside], polygons, 50)
    got = {r.checkin_id: (r.osm_id, r.distance_m) for r in nearest_building_matches(rows, layer, 50, GridOptions(rows_per_split=splits)).collect()}
    assert inside and len(want) > 40
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - want[k][1]) < 1e-6 for k in want)


def test_tie_goes_to_the_smaller_id_and_edges_need_two_vertices(spark):
    polygons = spark.createDataFrame([(9, None, [[box(20, 0, 5)]]), (4, None, [[box(-15, 0, 5)]]), (1, None, [[[{"x": 5.0, "y": 2.0}]]])], POLYGONS)
    edges = polygon_edges(polygons, "osm_id")
    points = spark.createDataFrame([(1, degrees(5, 2))], POINTS)
    assert [tuple(r)[:2] for r in nearest_within(points, edges, "checkin_id", "osm_id", 50).collect()] == [(1, 4)]
    assert nearest_within(points, edges, "checkin_id", "osm_id", 14).count() == 0
    assert nearest_within(points.limit(0), edges, "checkin_id", "osm_id", 14).count() == 0


def test_busy_cells_are_few():
    assert nearest.SHARES <= 10_000


SQUARE = [[box(0, 0, 10)]]


@pytest.mark.parametrize("other,area", [
    ([[box(5, 5, 10)]], 25),
    ([[box(2, 3, 4)]], 16),                                # nested
    ([[box(10, 0, 10)]], 0),                               # touching
    ([[box(0, 0, 10)]], 100),                              # equal
    ([[list(reversed(box(0, 0, 10)))]], 100),              # the other way round
    ([[box(-5, -5, 20), box(-1, -1, 12)]], 0),             # it stands in a hole
    ([[box(-5, -5, 20), box(2, 2, 4)]], 84),
    ([[ring((0, 0), (10, 0), (10, 10))]], 50),
    ([[ring((-5, 5), (5, -5), (15, 5), (5, 15))]], 100),
    ([[ring((5, -5), (10, 5), (5, 15), (0, 5))]], 75),
    ([[box(0, 0, 6)], [box(4, 0, 6, 10)]], 84),            # its parts overlap
    ([[box(20, 20, 1)], [box(9, 9, 5)]], 1),
    ([[ring((0, 0), (5, 5), (10, 10))]], 0),               # no area
    ([[]], 0), ([], 0),
])
def test_shared_area(other, area):
    far = lambda way: [[[{"x": v["x"] + 1.6e7, "y": v["y"] - 4.5e6} for v in r] for r in part] for part in way]
    assert shared_area(far(SQUARE), far(other)) == pytest.approx(area, abs=1e-6)
    assert shared_area(far(other), far(SQUARE)) == pytest.approx(area, abs=1e-6)


def test_overlaps_of_many_buildings(spark):
    """Boxes of very different sizes, whose common areas are known; two-part and repeated buildings."""
    rng = random.Random(4)
    boxes = {i: (rng.uniform(0, 900), rng.uniform(0, 900), rng.choice([3, 20, 20, 60, 700]), rng.choice([5, 30])) for i in range(150)}
    rows = [(i, {"building": "yes"}, [[box(*b)]]) for i, b in boxes.items()]
    rows += rows[:9] + [(500, {"leisure": "park"}, [[box(0, 0, 900)]]), (501, {"building": "yes"}, None), (502, {"building": "yes"}, []),
                        (600, {"building": "yes"}, [[box(2_000, 0, 10)]]), (600, {"building": "yes"}, [[box(2_005, 0, 10)]]),
                        (601, {"building": "no"}, [[box(2_000, 0, 20)]]),
                        (700, {"building": "yes"}, [[box(3_000, 0, 20), ring((3_002, 2), (3_018, 2), (3_002, 18))], [box(3_100, 0, 3)]]),
                        (701, {"building": "yes"}, [[ring((3_000, 0), (3_020, 0), (3_020, 20))]])]
    want = {(600, 601): (150, 1.0), (700, 701): (136, 0.68)}
    for a, (x, y, w, h) in boxes.items():
        for b, (p, q, v, g) in boxes.items():
            area = max(0, min(x + w, p + v) - max(x, p)) * max(0, min(y + h, q + g) - max(y, q))
            if a < b and area > 0.1:
                want[a, b] = area, area / min(w * h, v * g)
    got = {(r.osm_a, r.osm_b): (r.overlap_m2, r.share) for r in building_overlaps(spark.createDataFrame(rows, POLYGONS)).collect()}
    assert got.keys() == want.keys() and len(want) > 80
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
    assert building_overlaps(spark.createDataFrame([], POLYGONS)).count() == 0


def test_share_of_rows_with_null_vertices(spark):
    rows = spark.createDataFrame([(1, {"building": "yes"}, [[box(0, 0, 5)]]), (2, {"building": "yes"}, [[]])], POLYGONS)
    assert building_overlaps(rows.select("osm_id", "tags", F.col("way"))).count() == 0


def test_edges_are_listed_only_where_points_can_be_near(spark):
    """Points on the equator and in the north need grids of their own; an edge is in the one of its latitude."""
    edges = spark.createDataFrame([(1, 0.0, 5.0, 9.0, 5.0), (2, 0.0, 5.6e6, 9.0, 5.6e6)], "osm_id long, x1 double, y1 double, x2 double, y2 double")
    listed = nearest._edge_cells(edges, [0, 1, 2], 50.0).select("osm_id", "_level").distinct().collect()
    assert sorted(map(tuple, listed)) == [(1, 0), (1, 1), (2, 1)]
