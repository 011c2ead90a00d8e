"""Results of jobs that are too involved for one SQL statement, against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from footfall import jobs
from footfall.sources import read_checkins, read_polygons

CLOCK = re.compile(r"([01]\d|2[0-3]):([0-5]\d):([0-5]\d)")
RADIUS = 6378137.0


@pytest.fixture(scope="module")
def events(spark, sf0001):
    """The earliest delivery of every check-in."""
    found = {}
    for r in sorted(read_checkins(spark, sf0001).collect(), key=lambda r: r.received_at, reverse=True):
        found[r.checkin_id] = r
    return [*found.values()]


def on_or_in(ring, x, y):
    """1 inside, 0 on the line, -1 outside."""
    inside = False
    for a, b in zip(ring, ring[1:]):
        c = (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])
        if c == 0 and min(a[0], b[0]) <= x <= max(a[0], b[0]) and min(a[1], b[1]) <= y <= max(a[1], b[1]):
            return 0
        if (a[1] > y) != (b[1] > y) and (c > 0) == (b[1] > a[1]):
            inside = not inside
    return 1 if inside else -1


@pytest.fixture(scope="module")
def buildings(spark, sf0001):
    """``(osm_id, tags, parts in degrees)`` of all rows tagged as buildings."""
    place = lambda v: (math.degrees(v.x / RADIUS), math.degrees(2 * math.atan(math.exp(v.y / RADIUS)) - math.pi / 2))
    return [(r.osm_id, r.tags, [[[place(v) for v in ring] for ring in part] for part in r.way or []])
            for r in read_polygons(spark, sf0001).collect() if "building" in (r.tags or {})]


@pytest.fixture(scope="module")
def inside(events, buildings):
    """The building rows that contain each check-in."""
    found = defaultdict(list)
    for r in events:
        if r.geom and None not in (r.geom.x, r.geom.y):
            for osm_id, tags, parts in buildings:
                if any(on_or_in(shell, r.geom.x, r.geom.y) >= 0 and all(on_or_in(h, r.geom.x, r.geom.y) <= 0 for h in holes) for shell, *holes in parts):
                    found[r.checkin_id].append((osm_id, tags))
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def hour(r):
    return int(r.time[:2]) if r.time and CLOCK.fullmatch(r.time) else None


def test_unmatched_checkins(spark, sf0001, events, inside):
    want = {r.checkin_id for r in events if r.geom and None not in (r.geom.x, r.geom.y)} - inside.keys()
    assert {r.checkin_id for r in jobs.unmatched_checkins(spark, sf0001).collect()} == want
    assert want and inside


def test_home_buildings(spark, sf0001, events, inside):
    nights, total = defaultdict(lambda: defaultdict(list)), Counter()
    for r in events:
        if r.uid is not None and (h := hour(r)) is not None and (h >= 20 or h <= 5) and inside.get(r.checkin_id):
            total[r.uid] += 1
            for osm_id in {i for i, _ in inside[r.checkin_id]}:
                nights[r.uid][osm_id].append(r.date)
    want = []
    for uid, places in nights.items():
        if total[uid] >= 3:
            osm_id = min(places, key=lambda i: (-len({*places[i]} - {None}), -len(places[i]), i))
            want.append((uid, osm_id, len({*places[osm_id]} - {None}), len(places[osm_id])))
    assert want and rows(jobs.user_home_building(spark, sf0001)) == sorted(want, key=str)


def test_place_type_transitions(spark, sf0001, events, inside):
    days = defaultdict(list)
    for r in events:
        kinds = [k for _, tags in inside.get(r.checkin_id, ()) if (k := tags.get("amenity") or tags.get("building")) is not None]
        if kinds and r.uid is not None and r.date:
            days[r.uid, r.date].append((r.time is None, r.time or "", r.checkin_id, min(kinds)))
    moves = defaultdict(list)
    for (uid, _), visits in days.items():
        visits.sort()
        for a, b in zip(visits, visits[1:]):
            moves[a[3], b[3]].append(uid)
    want = [(*k, len(v), len({*v})) for k, v in moves.items()]
    assert want and rows(jobs.place_type_transitions(spark, sf0001)) == sorted(want, key=str)


def test_density_grid(spark, sf0001, events):
    cells = defaultdict(list)
    for r in events:
        if r.geom and None not in (r.geom.x, r.geom.y):
            cells[math.floor(r.geom.x / 0.001), math.floor(r.geom.y / 0.001)].append(r)
    dates = lambda v: [r.date for r in v if r.date]
    want = [(*k, len(v), len({r.uid for r in v} - {None}), min(dates(v), default=None), max(dates(v), default=None)) for k, v in cells.items()]
    assert rows(jobs.checkin_density_grid(spark, sf0001)) == sorted(want, key=str)


def test_time_labels(spark, sf0001, events):
    want = []
    for r in events:
        h, kind = hour(r), "Weekday" if r.date and r.date.weekday() < 5 else "Weekend"
        part = None if h is None else "Morning" if h < 12 else "Afternoon" if h < 16 else "Evening" if h < 20 else "Night"
        at = dt.datetime.combine(r.date, dt.time.fromisoformat(r.time)) if r.date and h is not None else None
        want.append((r.checkin_id, kind, h, part, part and f"{kind}-{part}", at))
    assert rows(jobs.checkin_time_labels(spark, sf0001)) == sorted(want, key=str)


def test_late_arrivals(spark, sf0001, events):
    late = defaultdict(list)
    for r in events:
        if r.date and hour(r) is not None:
            late[r.date].append((r.received_at - dt.datetime.combine(r.date, dt.time.fromisoformat(r.time))).total_seconds())
    got = {r.date: tuple(r)[1:] for r in jobs.late_arrival_profile(spark, sf0001).collect()}
    assert got.keys() == late.keys()
    for date, s in late.items():
        assert got[date][:3] == (len(s), sum(x > 3600 for x in s), sum(x > 86400 for x in s))
        assert got[date][3] == pytest.approx(max(s) / 3600)


def test_radius_of_gyration(spark, sf0001, events):
    """Within a city a local plane is as good as the ellipsoid."""
    points = defaultdict(list)
    for r in events:
        if r.uid is not None and r.geom and None not in (r.geom.x, r.geom.y) and abs(r.geom.x) <= 180 and abs(r.geom.y) <= 90 and any(r.geom):
            points[r.uid].append((r.geom.x, r.geom.y))
    got = {r.uid: r for r in jobs.radius_of_gyration(spark, sf0001).collect()}
    assert got.keys() == {u for u, p in points.items() if len(p) > 1}
    local = 0
    for uid, r in got.items():
        own = points[uid]
        x, y = (sum(p[k] for p in own) / len(own) for k in (0, 1))
        assert (r.n, r.centre.x, r.centre.y) == (len(own), pytest.approx(x), pytest.approx(y))
        if all(abs(p[0] - x) + abs(p[1] - y) < 0.3 for p in own):
            sine = 1 - 0.00669438 * math.sin(math.radians(y)) ** 2
            east, north = math.radians(RADIUS * math.cos(math.radians(y)) / sine**0.5), math.radians(RADIUS * (1 - 0.00669438) / sine**1.5)
            plane = (sum((east * (p[0] - x)) ** 2 + (north * (p[1] - y)) ** 2 for p in own) / len(own)) ** 0.5 / 1000
            assert r.radius_km == pytest.approx(plane, rel=2e-3, abs=1e-6)
            local += 1
    assert local
