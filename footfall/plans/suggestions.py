"""Suggestions from friends: people they know and places they go to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.suggest import suggest
from footfall.plans.common import DEFAULT_GRID, GridOptions, match_points, tagged_polygons
from footfall.sources.tables import reliable_checkpoint


def _friends(friends: DataFrame) -> DataFrame:
    """Distinct friendships ``user -> via`` between two different users."""
    return friends.where("aid != bid").select(F.col("aid").alias("user"), F.col("bid").alias("via")).distinct()


def friend_suggestions(friends: DataFrame, k: int = 10, max_paths: int = 1_000_000) -> DataFrame:
    """The ``k`` users that most of a user's friends list and the user doesn't:
    ``user_id, rank, candidate, common``.  Ties go to the smaller id."""
    links = reliable_checkpoint(_friends(friends))
    onward = links.select(F.col("user").alias("via"), F.col("via").alias("item"))
    listed = links.select("user", F.col("via").alias("item"))
    known = listed.unionByName(links.select("user", F.col("user").alias("item")).distinct())
    return suggest(links, onward, known, k, max_paths=max_paths).select(
        F.col("user").alias("user_id"), "rank", F.col("item").alias("candidate"), "common")


def place_suggestions(checkins: DataFrame, polygons: DataFrame, friends: DataFrame, k: int = 10,
                      max_paths: int = 1_000_000, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """The ``k`` buildings that most of a user's friends have visited and the user hasn't:
    ``user_id, rank, osm_id, friends_visiting``.

    Ties go to the building with more visitors, then to the smaller id.  Users without check-ins
    get suggestions too.
    """
    points = checkins.where(F.col("uid").isNotNull()).select("checkin_id", "uid", "geom")
    inside = match_points(points, tagged_polygons(polygons, "building", grid=grid), checkins, grid)
    visits = reliable_checkpoint(inside.select(F.col("uid").alias("user"), F.col("osm_id").alias("item")).distinct())
    visitors = visits.groupBy("item").agg(F.count("user").alias("weight"))
    return suggest(reliable_checkpoint(_friends(friends)), visits.withColumnRenamed("user", "via"), visits, k, visitors, max_paths).select(
        F.col("user").alias("user_id"), "rank", F.col("item").alias("osm_id"), F.col("common").alias("friends_visiting"))
