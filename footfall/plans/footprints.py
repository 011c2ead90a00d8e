"""Footprints that check-ins miss, and footprints that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.geometry import has_coordinates
from footfall.functions.tags import has_tags
from footfall.operators.nearest import nearest_within, polygon_edges
from footfall.operators.overlaps import overlapping
from footfall.plans.common import DEFAULT_GRID, GridOptions, match_points, tagged_polygons
from footfall.sources.tables import reliable_checkpoint


def nearest_building_matches(checkins: DataFrame, polygons: DataFrame, max_distance_m: float = 50.0,
                             grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """The nearest building of each check-in outside all buildings, if one is at most
    ``max_distance_m`` away: ``checkin_id, osm_id, distance_m``.

    Positions are inaccurate by some metres, so a visitor often seems to stand beside the
    building.  Deliveries of one check-in with different points count together: if any lies in
    a building the check-in is no miss, else the closest one decides.
    """
    points = checkins.where(has_coordinates("geom")).select("checkin_id", "geom").distinct()
    inside = match_points(points, tagged_polygons(polygons, "building", grid=grid), checkins, grid)
    outside = reliable_checkpoint(points.join(inside.select("checkin_id"), "checkin_id", "left_anti"))
    edges = polygon_edges(polygons.where(has_tags("building")), "osm_id")
    return nearest_within(outside, edges, "checkin_id", "osm_id", max_distance_m, rows_per_split=grid.rows_per_split)


def building_overlaps(polygons: DataFrame, least_m2: float = 0.1) -> DataFrame:
    """Pairs of buildings that share more than ``least_m2`` of ground: ``osm_a, osm_b,
    overlap_m2, share``, with ``share`` relative to the smaller footprint.

    A check-in on shared ground counts for both buildings.  All rows of a building together
    are its footprint; repeated rows and parts that overlap count once.
    """
    buildings = polygons.where(has_tags("building") & F.col("way").isNotNull())
    footprints = buildings.groupBy("osm_id").agg(F.flatten(F.collect_set("way")).alias("way"))
    return overlapping(reliable_checkpoint(footprints), "osm_id", least_m2).select(
        F.col("a").alias("osm_a"), F.col("b").alias("osm_b"), F.col("shared").alias("overlap_m2"), "share")
