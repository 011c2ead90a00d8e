"""The venue directory and unusual days against plain counts over a small invented city."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from footfall.plans.venues import unusual_visit_days, venue_directory
from footfall.sources import schemas

POLYGONS = "osm_id long, tags map<string,string>, way " + schemas.MULTIPOLYGON.simpleString()
CHECKINS = "checkin_id long, uid long, poi long, date date, geom struct<x:double,y:double>"
SIDE = 100.0
FIRST = dt.date(2023, 3, 1)


def box(column, width=1):
    """A square of ``SIDE`` metres by the equator, or several in a row."""
    x = [column * SIDE, (column + width) * SIDE]
    return [[{"x": a, "y": b} for a, b in ((x[0], 0.0), (x[1], 0.0), (x[1], SIDE), (x[0], SIDE), (x[0], 0.0))]]


def inside(column):
    """The middle of a square, in degrees."""
    return {"x": math.degrees((column + 0.5) * SIDE / 6378137.0), "y": math.degrees(SIDE / 2 / 6378137.0)}


#: Squares 0 to 5; object 3 also has a park row over square 5, and 4 and -4 share square 4.
BUILDINGS = [(0, {"building": "yes"}, [0]), (1, {"building": "shop", "name": "B"}, [1]), (1, {"building": "office", "name": "A", "amenity": None}, [2]),
             (3, {"building": None, "amenity": "cafe"}, [3]), (4, {"building": "yes"}, [4]), (-4, {"building": "no"}, [4])]


@pytest.fixture(scope="module")
def polygons(spark):
    rows = [(i, tags, [box(c) for c in columns]) for i, tags, columns in BUILDINGS]
    rows += [rows[0], (3, {"leisure": "park"}, [box(5)]), (8, {"building": "yes"}, None), (9, {"building": "yes"}, []), (10, None, [box(0, 6)])]
    return spark.createDataFrame(rows, POLYGONS)


@pytest.fixture(scope="module")
def rows():
    """Eight weeks of check-ins, one busy day, repeated deliveries and NULLs in every column."""
    rng = random.Random(3)
    made = [(i, rng.randrange(30), rng.randrange(12), FIRST + dt.timedelta(rng.randrange(56)), rng.randrange(6)) for i in range(900)]
    made += [(1000 + i, i, 3, FIRST + dt.timedelta(20), 2) for i in range(25)]
    made += [(1100 + i, 1, 50, FIRST, c) for i, c in enumerate([1, 4, 4, 2, 5])] + [(1110, 1, 51, FIRST, 5), (1111, 2, 52, None, 0)]
    made += [(1112, None, 53, FIRST, 3), (1113, 5, None, FIRST, 3), (1114, 5, 54, FIRST + dt.timedelta(60), None)]
    return made + made[:40] + made[-5:]


@pytest.fixture(scope="module")
def checkins(spark, rows):
    return spark.createDataFrame([(*r[:4], None if r[4] is None else inside(r[4])) for r in rows], CHECKINS)


def held(rows, by):
    """Different check-ins per value of column ``by`` and building."""
    found = defaultdict(set)
    for row in rows:
        for osm_id, _, columns in BUILDINGS:
            if row[by] is not None and row[4] in columns:
                found[row[by], osm_id].add(row[0])
    return {key: len(ids) for key, ids in found.items()}


def test_venue_directory(checkins, polygons, rows):
    described = {0: (None, "yes"), 1: ("A", "office"), 3: (None, "cafe"), 4: (None, "yes"), -4: (None, "no")}
    ids, users, best = defaultdict(set), defaultdict(set), {}
    for i, uid, poi, *_ in rows:
        if poi is not None:
            ids[poi].add(i)
            users[poi] |= {uid} - {None}
    for (poi, osm_id), n in held(rows, 2).items():
        best[poi] = min(best.get(poi, (0, 0)), (-n, osm_id))
    want = {(p, len(ids[p]), len(users[p]), *((best[p][1], -best[p][0] / len(ids[p]), *described[best[p][1]]) if p in best else (None,) * 4))
            for p in ids}
    assert {tuple(r) for r in venue_directory(checkins, polygons).collect()} == want
    assert {best[50][1], best.get(51)} == {-4, None}


def test_unusual_days(checkins, polygons, rows):
    days = [FIRST + dt.timedelta(k) for k in range(61)]
    weekdays, counts, totals, want = Counter(d.weekday() for d in days), held(rows, 3), Counter(), {}
    for (date, osm_id), n in counts.items():
        totals[osm_id, date.weekday()] += n
    for (date, osm_id), n in counts.items():
        expected = totals[osm_id, date.weekday()] / weekdays[date.weekday()]
        if n >= 5 and n > expected + 3 * math.sqrt(expected):
            want[osm_id, date] = (n, pytest.approx(expected))
    found = {(r.osm_id, r.date): (r.checkins, r.expected) for r in unusual_visit_days(checkins, polygons).collect()}
    assert found == want
    assert (1, FIRST + dt.timedelta(20)) in found


def test_empty_feed(checkins, polygons):
    nothing = checkins.where("false")
    assert venue_directory(nothing, polygons).collect() == unusual_visit_days(nothing, polygons).collect() == []
