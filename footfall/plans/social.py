"""Social: which visitors of a place are friends, and where else their check-ins fall.

The cohort is built from friendship edges whose two ends both visited the winning
amenity category.  It keeps one row per qualifying edge (no ``DISTINCT``), so a member
with k such edges weighs k times in the joins that follow; every cohort join below
pre-aggregates the cohort to ``(user_id, weight)`` and multiplies, rather than
replicating the visit rows k times before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.geodesic import geodesic_distance_m
from footfall.functions.geometry import has_coordinates
from footfall.functions.temporal import clock_hour, day_part, event_epoch_seconds, is_clock_time
from footfall.plans.common import (
    DEFAULT_GRID,
    GridOptions,
    match_points,
    tagged_polygons,
)
from footfall.sources.tables import reliable_checkpoint


def clean_edges(friends: DataFrame) -> DataFrame:
    """Distinct directed edges between two different users (no NULL friend)."""
    return (
        friends.where(F.col("bid").isNotNull() & (F.col("aid") != F.col("bid")))
        .select("aid", "bid")
        .distinct()
    )


def friend_counts(checkins: DataFrame, friends: DataFrame) -> DataFrame:
    """Distinct friends of each user who has checked in and lists someone other than
    themself.  A NULL friend counts as one value and a self-loop as one friend."""
    edges = friends.select("aid", "bid").distinct()
    per_user = edges.groupBy("aid").agg(
        F.count(F.lit(1)).alias("number_of_friends"),
        F.max(F.coalesce(F.col("bid") != F.col("aid"), F.lit(False))).alias("_lists_other"),
    )
    checked_in = checkins.where(F.col("uid").isNotNull()).select(F.col("uid").alias("aid")).distinct()
    return (
        per_user.where("_lists_other")
        .join(checked_in, "aid", "left_semi")
        .select(F.col("aid").alias("user_id"), "number_of_friends")
    )


def category_visitors(visits: DataFrame) -> DataFrame:
    """Distinct non-NULL users among category visits, as ``uid``."""
    return visits.where(F.col("uid").isNotNull()).select("uid").distinct()


def covisiting_friends(visits: DataFrame, friends: DataFrame, distinct: bool = False) -> DataFrame:
    """The cohort: ``aid`` of every friends row whose two (different) ends both visited
    the category, repeated rows included; ``distinct=True`` keeps each user once."""
    visitors = category_visitors(visits)
    edges = friends.where(F.col("bid").isNotNull() & (F.col("aid") != F.col("bid")))
    cohort = (
        edges.join(visitors.withColumnRenamed("uid", "aid"), "aid", "left_semi")
        .join(visitors.withColumnRenamed("uid", "bid"), "bid", "left_semi")
        .select(F.col("aid").alias("user_id"))
    )
    return cohort.distinct() if distinct else cohort


def cohort_weights(cohort: DataFrame) -> DataFrame:
    """``(user_id, weight)``: how many cohort rows each member has."""
    return cohort.groupBy("user_id").agg(F.count(F.lit(1)).alias("weight"))


def cohort_visit_times(visits: DataFrame, cohort: DataFrame) -> DataFrame:
    """Category visits of cohort members, one row per distinct (user, date, clock time),
    with the time replaced by its part of day (so equal rows are legitimate)."""
    members = cohort.select(F.col("user_id").alias("uid")).distinct()
    return (
        visits.join(members, "uid", "left_semi")
        .select("uid", "date", "time")
        .distinct()
        .select("uid", "date", day_part(clock_hour("time")).alias("hour_type"))
    )


def cohort_visits_by_day_part(visit_times: DataFrame) -> DataFrame:
    """Rows of ``cohort_visit_times`` per user and part of day; a NULL part counts 0.
    Part of day descending, NULL first."""
    return (
        visit_times.groupBy("uid", "hour_type")
        .agg(F.count("hour_type").alias("number_of_times_checked_in"))
        .orderBy(F.col("hour_type").desc_nulls_first())
    )


def with_place_type(buildings: DataFrame) -> DataFrame:
    """Adds ``type_building_not_null``: the amenity when not NULL, else the building value."""
    return buildings.withColumn("type_building_not_null", F.coalesce("amenity", "building"))


def cohort_place_profile(visits: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort member and place type, the weighted number of building visits.

    Visits are counted per (user, type) before meeting the cohort, then multiplied by
    the member's weight: the same numbers as joining every cohort row to every visit,
    without materialising the product.  A NULL type shows 0.  Sorted by user.
    """
    counted = visits.where(F.col("uid").isNotNull()).groupBy(
        F.col("uid").alias("user_id"), "type_building_not_null"
    ).agg(F.count("type_building_not_null").alias("_n"))
    return (
        counted.join(cohort_weights(cohort), "user_id")
        .select("user_id", "type_building_not_null", (F.col("_n") * F.col("weight")).alias("num_checkins"))
        .orderBy("user_id")
    )


def cohort_building_visits(visits: DataFrame, cohort: DataFrame, layer: DataFrame) -> DataFrame:
    """The joined rows behind ``cohort_place_profile``: one per (cohort row, event,
    building row), with the footprint and place type from ``layer``.  Each visit joins its
    member's weight and its building once and is then repeated ``weight`` times, after the
    shuffles."""
    visits = visits.select("uid", "date", "time", "geom", "building_row")
    joined = visits.join(cohort_weights(cohort), visits["uid"] == F.col("user_id")).join(
        with_place_type(layer).select("building_row", "way", "type_building_not_null"), "building_row"
    )
    return joined.select(
        "user_id",
        "date",
        "time",
        F.col("geom").alias("checkin_location"),
        F.col("way").alias("building"),
        "type_building_not_null",
        F.explode(F.sequence(F.lit(1), F.col("weight"))).alias("_copy"),
    ).drop("_copy")


def amenity_cohorts(events: DataFrame, polygons: DataFrame, friends: DataFrame,
                    raw_checkins: DataFrame | None = None, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """For every amenity category, its visitors with at least one friend who also
    visited it, and how many such distinct friends they have."""
    polys = tagged_polygons(polygons, "building", grid=grid).where(F.col("amenity").isNotNull())
    usable = events.where(F.col("uid").isNotNull()).select("checkin_id", "uid", "geom")
    visitors = match_points(usable, polys, raw_checkins, grid).select("amenity", "uid").distinct()
    edges = clean_edges(friends)
    a_side = edges.join(visitors.withColumnRenamed("uid", "aid"), "aid")
    both = a_side.join(visitors.withColumnRenamed("uid", "bid"), ["amenity", "bid"])
    return both.groupBy("amenity", F.col("aid").alias("user_id")).agg(
        F.count(F.lit(1)).alias("friends_visiting")
    )


def friend_covisits(events: DataFrame, polygons: DataFrame, friends: DataFrame,
                    raw_checkins: DataFrame | None = None, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Friends who were at the same building on the same date, with each end's number
    of check-ins there that day.  Presence is pre-aggregated per (user, building, date)
    before the edge join, so the join sees one row per presence, not per check-in."""
    usable = events.where(F.col("uid").isNotNull() & F.col("date").isNotNull()).select(
        "checkin_id", "uid", "date", "geom"
    )
    rows = tagged_polygons(polygons, "building", grid=grid)
    presence = (
        match_points(usable, rows, raw_checkins, grid)
        .select("osm_id", "checkin_id", "uid", "date")
        .distinct()
        .groupBy("uid", "osm_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = clean_edges(friends)
    a = presence.select(F.col("uid").alias("aid"), "osm_id", "date", F.col("n").alias("checkins_a"))
    b = presence.select(F.col("uid").alias("bid"), "osm_id", "date", F.col("n").alias("checkins_b"))
    return (
        a.join(edges, "aid")
        .join(b, ["bid", "osm_id", "date"])
        .select("aid", "bid", "osm_id", "date", "checkins_a", "checkins_b")
    )


#: Time buckets that one list of a user's active times covers.
_SPAN = 4096


def _shared_times(timed: DataFrame, friends: DataFrame) -> DataFrame:
    """Time buckets in which a user was active while a friend was in the same or the next
    one: ``aid, bid, bucket``.

    Few of a user's check-ins have a friend active at the time, so friends compare short
    lists of times, and no check-in is copied to every friend."""
    lists = timed.groupBy("uid", F.floor(F.col("bucket") / _SPAN).alias("span")).agg(
        F.collect_set(F.pmod("bucket", F.lit(_SPAN)).cast("int")).alias("times"))
    near = F.array_distinct(F.flatten(F.transform("times", lambda t: F.array(t - 1, t, t + 1))))
    # a time at the end of a span is near the first of the next
    around = lists.select(F.col("uid").alias("bid"), "span", near.alias("near"), F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("on")).select(
        "bid", (F.col("span") + F.col("on")).alias("span"),
        F.filter(F.transform("near", lambda t: t - F.col("on") * _SPAN), lambda t: (t >= 0) & (t < _SPAN)).alias("near"),
    ).where(F.size("near") > 0)
    met = lists.withColumnRenamed("uid", "aid").join(clean_edges(friends), "aid").join(around, ["bid", "span"])
    return met.select("aid", "bid", "span", F.explode(F.array_intersect("times", "near")).alias("time")).select(
        "aid", "bid", (F.col("span") * _SPAN + F.col("time")).alias("bucket")).distinct()


def colocated_friends(events: DataFrame, friends: DataFrame, max_minutes: float = 30.0,
                      max_metres: float = 100.0) -> DataFrame:
    """Pairs of check-ins by two friends (``aid`` then ``bid``) at most ``max_minutes``
    apart and within ``max_metres`` on the ellipsoid.

    Time is cut into buckets of ``max_minutes``.  Friends first find the buckets in which
    both were active; only check-ins of those, and of the neighbouring ones, are then
    tested for exact time and distance.
    """
    width = int(max_minutes * 60)
    timed = events.where(
        F.col("uid").isNotNull() & has_coordinates("geom") & F.col("date").isNotNull() & is_clock_time("time")
    ).select("uid", "checkin_id", "geom", event_epoch_seconds("date", "time").alias("t"))
    timed = timed.withColumn("bucket", F.floor(F.col("t") / width))
    side = lambda end: timed.select(
        F.col("uid").alias(f"{end}id"), "bucket", F.col("checkin_id").alias(f"checkin_{end}"),
        F.col("geom").alias(f"geom_{end}"), F.col("t").alias(f"t_{end}"))
    candidates = (
        _shared_times(timed, friends)
        .join(side("a"), ["aid", "bucket"])
        .withColumn("bucket", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)))
        .join(side("b"), ["bid", "bucket"])
        .where(F.abs(F.col("t_a") - F.col("t_b")) <= width)
    )
    measured = candidates.withColumn("distance_m", geodesic_distance_m("geom_a", "geom_b"))
    return measured.where(F.col("distance_m") <= max_metres).select(
        "aid", "bid", "checkin_a", "checkin_b", "distance_m",
        (F.abs(F.col("t_a") - F.col("t_b")) / 60.0).alias("gap_minutes"),
    )


def friend_visit_influence(events: DataFrame, polygons: DataFrame, friends: DataFrame,
                           raw_checkins: DataFrame | None = None, days_before: int = 7,
                           grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """First visits to a building that follow a friend's visit there within the
    ``days_before`` days before, with the number of such friends.

    The visits are stored: first visits and friends' visits both come from them, and the
    spatial join would run for each."""
    usable = events.where(F.col("uid").isNotNull() & F.col("date").isNotNull()).select(
        "checkin_id", "uid", "date", "geom"
    )
    rows = tagged_polygons(polygons, "building", grid=grid)
    visits = reliable_checkpoint(
        match_points(usable, rows, raw_checkins, grid).select("uid", "osm_id", "date").distinct())
    firsts = visits.groupBy("uid", "osm_id").agg(F.min("date").alias("date"))
    edges = clean_edges(friends).select(F.col("aid").alias("uid"), F.col("bid").alias("friend"))
    friend_visits = visits.select(F.col("uid").alias("friend"), "osm_id", F.col("date").alias("friend_date"))
    influenced = (
        firsts.join(edges, "uid")
        .join(friend_visits, ["friend", "osm_id"])
        .where(
            (F.col("friend_date") >= F.date_sub("date", days_before))
            & (F.col("friend_date") <= F.date_sub("date", 1))
        )
    )
    return influenced.groupBy("uid", "osm_id", "date").agg(F.count_distinct("friend").alias("influencers"))
