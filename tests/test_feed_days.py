"""Deliveries that arrive in parts, sessions that close later, and tables of two inputs.
All check-ins here are made up for the tests."""

import datetime as dt

import pytest

from compare import multiset
from footfall.sources import materialize_table, schemas
from footfall.streaming import feed, merge_batches


def _checkins(spark, rows):
    """Rows of (id, user, event time, minutes until delivery)."""
    out = []
    for i, uid, at, late in rows:
        t = dt.datetime.fromisoformat(at)
        out.append((i, uid, 5, t.date(), t.strftime("%H:%M:%S"), (144.9, -37.8), t + dt.timedelta(minutes=late)))
    return spark.createDataFrame(out, schemas.CHECKINS)


def test_sessions_that_stay_as_they_are_are_stored_once(spark, tmp_path):
    batches = [
        [(1, 1, "2024-03-01 10:00", 1), (2, 1, "2024-03-01 10:20", 1), (3, 2, "2024-03-01 10:00", 1)],
        [(4, 2, "2024-03-05 10:00", 1), (5, 2, "2024-03-05 10:30", 1)],
        [(6, 2, "2024-03-09 10:00", 1)],
    ]
    tables = feed.FeedTables(str(tmp_path / "tables"))
    for n, rows in enumerate(batches):
        _checkins(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed.run_feed(spark, str(tmp_path / "feed"), tables, ("sessions",))
    stored = [(r["uid"], r["session_start"].day, r["n_checkins"])
              for r in spark.read.parquet(tables.sessions).collect()]
    assert sorted(stored) == [(1, 1, 2), (2, 1, 1), (2, 5, 2), (2, 9, 1)]
    want = feed.sessions(feed.stored_events(spark, tables))
    assert multiset(feed.user_sessions(spark, tables).collect()) == multiset(want.collect())


@pytest.mark.parametrize("workspace", [None, "own"])
def test_two_inputs_keep_their_own_tables(spark, tmp_path, workspace):
    folder = workspace and str(tmp_path / workspace)
    first = materialize_table(spark.range(3), "numbers", "/data/a", folder)
    second = materialize_table(spark.range(5), "numbers", "/data/b", folder)
    assert (first.count(), second.count()) == (3, 5)
