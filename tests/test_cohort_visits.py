"""The cohort's building visits: narrow pairs, with what is known of a building joined last."""

import golden
from footfall.plans import places, social
from footfall.plans.common import GridOptions, checkin_events
from footfall.sources import reliable_checkpoint, schemas

GRID = GridOptions(cell_size=0.001, source_srid=4326)


def test_pairs_carry_only_what_the_study_reads(spark):
    raw, polygons, _ = golden.frames(spark)
    pairs = places.building_pairs(checkin_events(raw), places.building_layer(polygons, GRID), raw, GRID)
    assert pairs.columns == ["uid", "date", "time", "geom", "building_row", "amenity", "building", "has_amenity"]


def test_place_type_comes_with_the_footprint(spark):
    rows = [
        (1, {"building": "yes", "amenity": "cafe"}, golden.box(0, 0, 1, 1)),
        (1, {"building": "yes", "amenity": "cafe"}, golden.box(0, 0, 1, 1)),  # a row that comes twice
        (2, {"building": "hut", "amenity": None}, golden.box(2, 0, 3, 1)),
        (3, {"building": None}, golden.box(4, 0, 5, 1)),
    ]
    layer = reliable_checkpoint(places.building_layer(spark.createDataFrame(rows, schemas.POLYGONS), GRID))
    number = {r["way"][0][0][0]["x"]: [] for r in layer.collect()}
    for r in layer.collect():
        number[r["way"][0][0][0]["x"]].append(r["building_row"])
    visits = [(uid, None, time, {"x": x + 0.5, "y": 0.5}, n)
              for uid, time, x in ((1, "10:00:00", 0.0), (1, None, 2.0), (2, "late", 4.0), (3, "11:00:00", 0.0), (None, None, 0.0))
              for n in number[x]]
    found = social.cohort_building_visits(
        spark.createDataFrame(visits, "uid long, date date, time string, geom struct<x:double,y:double>, building_row long"),
        spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id long"), layer)
    assert found.columns == ["user_id", "date", "time", "checkin_location", "building", "type_building_not_null"]
    assert sorted((r["user_id"], str(r["time"]), r["building"][0][0][0]["x"], str(r["type_building_not_null"])) for r in found.collect()) == [
        *[(1, "10:00:00", 0.0, "cafe")] * 4, *[(1, "None", 2.0, "hut")] * 2, (2, "late", 4.0, "None")]
