"""First visits that follow a friend's visit to the same building."""

import datetime as dt

from footfall.plans.common import GridOptions
from footfall.plans.social import friend_visit_influence
from footfall.sources import schemas
from golden import box

GRID = GridOptions(cell_size=0.001, source_srid=4326)
DAY = dt.date(2024, 3, 10)


def _influence(spark, visits, edges):
    """``visits`` are made up for the test: ``(user, building, days after DAY)``."""
    polygons = [(b, {"building": "yes"}, box(b, 0, b + 0.002, 0.002)) for b in (1, 2)]
    polygons.append(polygons[0])  # a building row that comes twice
    events = [(n, u, None if d is None else DAY + dt.timedelta(d), {"x": b + 0.001, "y": 0.001})
              for n, (u, b, d) in enumerate(visits)]
    return friend_visit_influence(
        spark.createDataFrame(events, "checkin_id long, uid long, date date, geom struct<x:double,y:double>"),
        spark.createDataFrame(polygons, schemas.POLYGONS),
        spark.createDataFrame(edges, schemas.FRIENDS), grid=GRID)


def test_friends_of_the_week_before(spark):
    visits = [
        (1, 1, 8), (1, 1, 9),                         # first on day 8: days 1 to 7 count
        (2, 1, 1), (2, 1, 1), (2, 1, 5),              # a friend on two days is one friend
        (3, 1, 7), (4, 1, 0), (5, 1, 8), (6, 1, 6),   # in time, too early, too late, no friend
        (7, 1, None), (None, 1, 7), (1, 2, 8),        # without a date or user; a building without friends
    ]
    edges = [(1, 2), (1, 2), (1, 3), (1, 4), (1, 5), (1, 7), (1, 1), (1, None), (2, 4)]
    found = sorted(map(tuple, _influence(spark, visits, edges).collect()))
    assert found == [(1, 1, DAY + dt.timedelta(8), 2), (2, 1, DAY + dt.timedelta(1), 1)]
    assert _influence(spark, [], edges).count() == 0


def test_points_meet_buildings_once(spark):
    """The result reads stored visits, so no ring test is left in its plan."""
    found = _influence(spark, [(1, 1, 1), (2, 1, 0)], [(1, 2)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "way" not in plan and "geom" not in plan
    assert found.count() == 1
