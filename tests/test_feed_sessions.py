"""Sessions don't depend on the order in which deliveries arrive, or on how they are split."""

import datetime as dt
import random

from footfall.plans.social import friend_covisits, friend_visit_influence
from footfall.sources import schemas
from footfall.streaming import feed, session_table
from footfall.streaming.session_table import changed_sessions, newest_sessions

SESSION = "uid long, session_start timestamp_ntz, session_end timestamp_ntz, n_checkins long"
START = dt.datetime(2023, 5, 1)


def by_hand(events, gap=30):
    """Sessions of ``(user, minute)`` events."""
    found = []
    for uid in {u for u, _ in events}:
        times = sorted(m for u, m in events if u == uid)
        runs = [[times[0]]]
        for m in times[1:]:
            if m - runs[-1][-1] > gap:
                runs.append([])
            runs[-1].append(m)
        found += [(uid, START + dt.timedelta(minutes=r[0]), START + dt.timedelta(minutes=r[-1]), len(r)) for r in runs]
    return sorted(found)


def test_sessions_merge_in_any_order(spark):
    """Events of few users in random batches: sessions begin, grow at both ends and join."""
    rng = random.Random(11)
    events = [(rng.randrange(3), rng.randrange(0, 2_000)) for _ in range(160)]
    rng.shuffle(events)
    versions = spark.createDataFrame([], SESSION + ", batch long")
    for n in range(4):
        part = events[n * 40:(n + 1) * 40]
        changed = changed_sessions(newest_sessions(versions, "batch"), spark.createDataFrame(by_hand(part), SESSION), 30).collect()
        rows = [*map(tuple, versions.collect()), *((*r, n) for r in changed)]
        versions = spark.createDataFrame(rows, SESSION + ", batch long")
        assert sorted(map(tuple, newest_sessions(versions, "batch").collect())) == by_hand(events[:(n + 1) * 40])


def test_only_touching_sessions_are_joined(spark, monkeypatch):
    """Of many new sessions, one extends a stored one; the others are stored without being sorted again."""
    frame = lambda events: spark.createDataFrame(by_hand(events), SESSION)
    joined, seen = session_table._joined, []

    def counted(stored, fresh, gap):
        seen.append((stored.count(), fresh.count()))
        return joined(stored, fresh, gap)

    monkeypatch.setattr(session_table, "_joined", counted)
    old, new = [(1, 0), (1, 500), (2, 0)], [(1, 20), *((u, 100 * n) for u in (3, 4) for n in range(50))]
    changed = changed_sessions(frame(old), frame(new), 30).collect()
    assert sorted(map(tuple, changed)) == by_hand([(1, 0), *new])
    assert seen == [(1, 1)]


def test_old_deliveries_after_new_ones(spark, tmp_path):
    """The second file holds older deliveries; its session had ended long before it came."""
    tables = feed.FeedTables(str(tmp_path / "tables"))
    row = lambda i, uid, minute: (i, uid, 1, (START + dt.timedelta(minutes=minute)).date(), f"{START + dt.timedelta(minutes=minute):%H:%M:%S}",
                                  None, START + dt.timedelta(minutes=minute + 1))
    files = [[row(1, 1, 20_000), row(2, 1, 20_010)], [row(3, 1, 100), row(4, 1, 110), row(5, 2, 19_995)], [row(6, 1, 130), row(4, 1, 110)]]
    for rows in files:
        spark.createDataFrame(rows, schemas.CHECKINS).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed.run_feed(spark, str(tmp_path / "feed"), tables, ("sessions",))
    want = by_hand([(1, 20_000), (1, 20_010), (1, 100), (1, 110), (2, 19_995), (1, 130)])
    assert sorted(map(tuple, feed.user_sessions(spark, tables).collect())) == want


def test_friends_meet_only_in_rows_tagged_as_buildings(spark):
    """An object with a building row and an untagged row; two friends stand in the untagged one."""
    ring = lambda x: [[[{"x": x + a, "y": b} for a, b in ((0.0, 0.0), (30.0, 0.0), (30.0, 30.0), (0.0, 30.0), (0.0, 0.0))]]]
    polygons = spark.createDataFrame([(1, {"building": "yes"}, ring(0.0)), (1, {"name": "yard"}, ring(100.0))],
                                     "osm_id long, tags map<string,string>, way " + schemas.MULTIPOLYGON.simpleString())
    day, at = START.date(), lambda x: {"x": x / 111_319.5, "y": 1e-4}
    events = [(1, 1, day, at(110.0)), (2, 2, day + dt.timedelta(1), at(110.0)), (3, 2, day, at(110.0))]
    frame = lambda rows: spark.createDataFrame(rows, "checkin_id long, uid long, date date, geom struct<x:double,y:double>")
    friends = spark.createDataFrame([(2, 1), (1, 2)], "aid long, bid long")
    assert friend_covisits(frame(events), polygons, friends).count() == 0
    assert friend_visit_influence(frame(events), polygons, friends).count() == 0
    inside = [(*e[:3], at(10.0)) for e in events]
    assert friend_covisits(frame(inside), polygons, friends).count() == 2
