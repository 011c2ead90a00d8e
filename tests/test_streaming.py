"""The streaming sink must give the batch answer, exactly once, across restarts."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from footfall.operators import events_once
from footfall.sources import read_checkins
from footfall.streaming import feed


@pytest.fixture(scope="module")
def feed_dir(spark, sf0001):
    """The smallest check-in table split into six files in delivery order, so one
    event's deliveries can land in different micro-batches."""
    raw = read_checkins(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="footfall-feed-")
    ranked = raw.withColumn("_part", F.ntile(6).over(Window.orderBy("received_at", "checkin_id")))
    for part in range(1, 7):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/part={part:02d}")
    return folder, raw


def _tables(base):
    return feed.FeedTables(base)


def test_events_once_keeps_earliest_delivery(spark):
    rows = [
        (1, 10, 5, None, "10:00:00", None, "2024-01-02 10:05:00"),
        (1, 10, 5, None, "10:00:00", None, "2024-01-02 10:01:00"),
        (2, 11, 6, None, "11:00:00", None, "2024-01-02 11:00:00"),
    ]
    df = spark.createDataFrame(rows, "checkin_id long, uid long, poi long, date date, time string, "
                                     "geom struct<x:double,y:double>, received_at string").withColumn(
        "received_at", F.to_timestamp_ntz("received_at"))
    got = {r["checkin_id"]: str(r["received_at"]) for r in events_once(df).collect()}
    assert got == {1: "2024-01-02 10:01:00", 2: "2024-01-02 11:00:00"}
