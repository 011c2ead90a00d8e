import pytest
from pyspark.sql import functions as F

from footfall.functions import (
    clock_hour,
    contains_point,
    day_part,
    day_type,
    event_timestamp,
    reproject_way,
    shell_is_usable,
)

WAY = "array<array<array<struct<x:double,y:double>>>>"


def _box(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [
        {"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}
    ]


def _pt(x, y):
    return F.struct(F.lit(x).cast("double").alias("x"), F.lit(y).cast("double").alias("y"))


def test_reprojection_of_mercator_vertex(spark):
    way = F.array(F.array(F.array(_pt(16130000.0, -4560000.0))))
    v = spark.range(1).select(reproject_way(way).alias("w")).first()["w"][0][0][0]
    assert v["x"] == pytest.approx(144.8982553, abs=1e-7)
    assert v["y"] == pytest.approx(-37.8623593, abs=1e-7)


def test_reprojection_rejects_unknown_srid():
    with pytest.raises(ValueError):
        reproject_way("way", 27700)


COURTYARD = [[_box(0, 0, 10, 10), _box(3, 3, 7, 7)]]
TWO_PARTS = [[_box(0, 0, 4, 10)], [_box(6, 0, 10, 10)]]
L_SHAPE = [[[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}, {"x": 10.0, "y": 5.0}, {"x": 5.0, "y": 5.0},
             {"x": 5.0, "y": 10.0}, {"x": 0.0, "y": 10.0}, {"x": 0.0, "y": 0.0}]]]


@pytest.mark.parametrize(
    "way,point,inside",
    [
        (COURTYARD, (1, 1), True),
        (COURTYARD, (5, 5), False),  # strictly inside the hole
        (COURTYARD, (3, 5), True),  # on the hole's edge
        (COURTYARD, (0, 5), True),  # on the shell
        (COURTYARD, (10, 10), True),  # on a vertex
        (COURTYARD, (11, 5), False),
        (COURTYARD, (2, 3), True),  # level with a hole vertex
        (TWO_PARTS, (2, 5), True),
        (TWO_PARTS, (5, 5), False),
        (TWO_PARTS, (8, 5), True),
        (L_SHAPE, (7, 7), False),
        (L_SHAPE, (7, 2), True),
        (L_SHAPE, (5, 7), True),
        ([], (1, 1), False),  # empty way
        (None, (1, 1), False),  # null way
    ],
)
def test_contains_point(spark, way, point, inside):
    df = spark.createDataFrame([(way,)], f"way {WAY}")
    got = df.select(contains_point("way", _pt(*point)).alias("c")).first()["c"]
    assert got is inside


def test_contains_point_null_point_is_false(spark):
    df = spark.createDataFrame([(COURTYARD,)], f"way {WAY}")
    got = df.select(contains_point("way", F.lit(None).cast("struct<x:double,y:double>")).alias("c")).first()["c"]
    assert got is False


def test_shell_usable(spark):
    rows = [
        (_box(0, 0, 1, 1), True),
        (_box(0, 0, 1, 1)[:-1], False),  # not closed
        ([{"x": 1.0, "y": 1.0}] * 5, False),  # degenerate, zero area
        (_box(0, 0, 1, 1)[:3], False),  # fewer than four vertices
    ]
    for ring, usable in rows:
        df = spark.createDataFrame([([ring],)], "part array<array<struct<x:double,y:double>>>")
        assert df.select(shell_is_usable("part").alias("u")).first()["u"] is usable


@pytest.mark.parametrize(
    "time,hour,part",
    [
        ("00:00:00", 0, "Morning"),
        ("11:59:59", 11, "Morning"),
        ("12:00:00", 12, "Afternoon"),
        ("19:59:59", 19, "Evening"),
        ("23:59:59", 23, "Night"),
        ("24:00:00", None, None),
        ("7:05:00", None, None),
        (" 08:15:00", None, None),
        ("", None, None),
        ("noon", None, None),
        ("12:3:09", None, None),
        (None, None, None),
    ],
)
def test_clock_parsing(spark, time, hour, part):
    df = spark.createDataFrame([(time,)], "t string")
    row = df.select(clock_hour("t").alias("h"), day_part(clock_hour("t")).alias("p")).first()
    assert row["h"] == hour and row["p"] == part


def test_day_type_and_timestamp(spark):
    df = spark.createDataFrame(
        [("2024-01-05", "11:59:59"), ("2024-01-06", "10:00:00"), (None, "10:00:00")], "d string, t string"
    ).select(F.col("d").cast("date").alias("d"), "t")
    rows = df.select(day_type("d").alias("k"), event_timestamp("d", "t").alias("ts")).collect()
    assert [r["k"] for r in rows] == ["Weekday", "Weekend", "Weekend"]
    assert str(rows[0]["ts"]) == "2024-01-05 11:59:59" and rows[2]["ts"] is None


def test_ring_test_looks_up_no_vertex_by_number(spark):
    """An edge's two ends come together; only a part's shell is looked up."""
    assert str(contains_point("way", "geom")).count("get(") <= 6
