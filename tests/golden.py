"""A hand-made city of six polygons, ten check-ins and eight edges, with known answers.

All rows are made up for the tests.  Polygons are boxes already in EPSG:4326.
"""

from __future__ import annotations

import datetime as dt

from footfall.sources import schemas


def box(w, s, e, n):
    ring = [(w, s), (e, s), (e, n), (w, n), (w, s)]
    return [[[{"x": float(x), "y": float(y)} for x, y in ring]]]


POLYGONS = [
    (1, {"building": "civic", "amenity": "townhall"}, box(144.960, -37.816, 144.962, -37.814)),
    (2, {"building": "yes", "amenity": "townhall"}, box(144.990, -37.802, 144.992, -37.800)),
    (3, {"building": "yes", "amenity": "cafe"}, box(144.961, -37.816, 144.963, -37.814)),
    (4, {"building": "retail"}, box(144.970, -37.812, 144.972, -37.810)),
    (5, {"amenity": "parking"}, box(144.950, -37.820, 145.000, -37.790)),
    (6, {"building": None, "amenity": None}, box(144.980, -37.812, 144.982, -37.810)),
]

_D = dt.date
CHECKINS = [
    (1, 1, _D(2024, 1, 5), "11:59:59", (144.9605, -37.815)),
    (2, 1, _D(2024, 1, 5), "12:30:00", (144.971, -37.811)),
    (3, 1, _D(2024, 1, 5), "20:00:00", (144.991, -37.801)),
    (4, 2, _D(2024, 1, 7), "16:00:00", (144.960, -37.815)),
    (5, 2, _D(2024, 1, 7), "16:00:00", (144.960, -37.815)),
    (6, 2, _D(2024, 1, 8), "09:00:00", (144.981, -37.811)),
    (7, 2, _D(2024, 1, 9), "09:00:00", (145.100, -37.700)),
    (8, 3, _D(2024, 1, 6), "15:59:59", (144.9615, -37.815)),
    (9, 4, None, None, (144.9605, -37.815)),
    (10, 5, _D(2024, 1, 5), "10:00:00", None),
]

EDGES = [(1, 2), (2, 1), (1, 3), (1, 1), (1, 9), (2, None), (4, 4), (9, 1)]


def frames(spark, redeliver: bool = True):
    received = dt.datetime(2024, 2, 1, 0, 0, 0)
    rows = []
    for cid, uid, date, time, geom in CHECKINS:
        point = None if geom is None else {"x": geom[0], "y": geom[1]}
        rows.append((cid, uid, cid, date, time, point, received))
        if redeliver and cid % 3 == 0:
            # a second, later delivery of the same event
            rows.append((cid, uid, cid, date, time, point, received + dt.timedelta(minutes=5)))
    checkins = spark.createDataFrame(rows, schemas.CHECKINS)
    polygons = spark.createDataFrame(POLYGONS, schemas.POLYGONS)
    friends = spark.createDataFrame(EDGES, schemas.FRIENDS)
    return checkins, polygons, friends
