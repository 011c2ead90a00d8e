"""The grid join must give exactly the pairs a brute-force containment test gives."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.functions import contains_point
from footfall.operators import spatial_join
from footfall.sources import schemas


def _random_layer(seed: int, n_polygons: int = 40, n_points: int = 400):
    rng = random.Random(seed)
    polygons = []
    for pid in range(n_polygons):
        w = rng.uniform(0, 0.05)
        s = rng.uniform(0, 0.05)
        size = rng.choice([0.0005, 0.002, 0.01, 0.04])  # some boxes span many cells
        e, n = w + size, s + size * rng.uniform(0.5, 1.5)
        shell = [(w, s), (e, s), (e, n), (w, n), (w, s)]
        rings = [shell]
        if rng.random() < 0.3:  # a courtyard
            cx, cy = (w + e) / 2, (s + n) / 2
            d = size / 4
            rings.append([(cx - d, cy - d), (cx + d, cy - d), (cx + d, cy + d), (cx - d, cy + d), (cx - d, cy - d)])
        way = [[[{"x": x, "y": y} for x, y in ring] for ring in rings]]
        polygons.append((pid, way))
        if rng.random() < 0.1:  # an exact duplicate row
            polygons.append((pid, way))
    polygons.append((999, None))
    polygons.append((998, []))
    points = []
    for cid in range(n_points):
        if rng.random() < 0.3:  # a hot spot: many points in one small area
            x, y = 0.0101 + rng.uniform(0, 0.0005), 0.0101 + rng.uniform(0, 0.0005)
        else:
            x, y = rng.uniform(-0.005, 0.1), rng.uniform(-0.005, 0.1)
        geom = None if cid % 97 == 0 else {"x": x, "y": y}
        points.append((cid, geom))
    # points exactly on a vertex and on an edge of the first polygon
    first = polygons[0][1][0][0]
    points.append((n_points, dict(first[0])))
    points.append((n_points + 1, {"x": (first[0]["x"] + first[1]["x"]) / 2, "y": first[0]["y"]}))
    return polygons, points


@pytest.mark.parametrize("seed,cell_size,max_cells,rows_per_split", [
    (1, 0.001, 16, 250_000),
    (2, 0.002, 4, 20),  # coarse levels and salting both active
    (3, 0.0005, 2, 5),
])
def test_grid_join_equals_brute_force(spark, seed, cell_size, max_cells, rows_per_split):
    polygons, points = _random_layer(seed)
    polys = spark.createDataFrame(polygons, "osm_id bigint, way " + schemas.MULTIPOLYGON.simpleString())
    pts = spark.createDataFrame(points, "checkin_id bigint, geom struct<x:double,y:double>")

    got = spatial_join(pts, polys, cell_size=cell_size, max_cells_per_axis=max_cells,
                       salt_key="checkin_id", rows_per_split=rows_per_split)
    got_pairs = sorted((r[0], r[1]) for r in got.select("checkin_id", "osm_id").collect())

    # brute force: every point against every polygon row, small enough for a test
    brute = pts.crossJoin(polys).where(contains_point("way", "geom"))
    want_pairs = sorted((r[0], r[1]) for r in brute.select("checkin_id", "osm_id").collect())
    assert got_pairs == want_pairs
    assert len(want_pairs) > 50


def test_plan_is_an_equi_join_without_python(spark):
    polygons, points = _random_layer(4, 5, 20)
    polys = spark.createDataFrame(polygons, "osm_id bigint, way " + schemas.MULTIPOLYGON.simpleString())
    pts = spark.createDataFrame(points, "checkin_id bigint, geom struct<x:double,y:double>")
    plan = spatial_join(pts, polys, levels=[0])._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_repartitioning_changes_nothing(spark):
    polygons, points = _random_layer(5)
    polys = spark.createDataFrame(polygons, "osm_id bigint, way " + schemas.MULTIPOLYGON.simpleString())
    pts = spark.createDataFrame(points, "checkin_id bigint, geom struct<x:double,y:double>")
    a = spatial_join(pts, polys).groupBy().agg(F.count(F.lit(1))).first()[0]
    b = spatial_join(pts.repartition(7), polys.repartition(3)).groupBy().agg(F.count(F.lit(1))).first()[0]
    assert a == b
