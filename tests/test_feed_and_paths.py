"""Long paths, zone-free durations, feeds stored as folders, and days without points."""

from datetime import date

from footfall import jobs
from footfall.functions.temporal import seconds_between
from footfall.operators.components import connected_components


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(2000, 2001), (5, 5), (None, 3)], "a int, b int")
    found = {r.node: r.component for r in connected_components(path).collect()}
    assert found == {**dict.fromkeys(range(1001), 0), 2000: 2000, 2001: 2000}


def test_durations_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Melbourne")
    try:
        rows = spark.sql("select timestamp_ntz'2023-10-01 02:30:00' a, timestamp_ntz'2023-10-01 03:10:00.5' b")
        assert rows.select(seconds_between("a", "b")).first()[0] == 2400.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/checkins.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "checkins.parquet"))
    streamed = jobs.stream_checkins_to_table(spark, str(tmp_path))
    assert 0 < streamed.count() == jobs.ingest_checkins(spark, str(tmp_path)).count()
