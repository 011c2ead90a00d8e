"""Venues and the buildings that house them, and days on which a building is unusually busy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.geometry import has_coordinates
from footfall.functions.tags import has_tags, tag
from footfall.plans.common import DEFAULT_GRID, GridOptions, match_points, tagged_polygons


def _held(checkins: DataFrame, polygons: DataFrame, by: str, grid: GridOptions) -> DataFrame:
    """``(by, osm_id, held)``: how many different check-ins each building holds per value of ``by``."""
    points = checkins.where(has_coordinates("geom") & F.col(by).isNotNull()).select("checkin_id", by, "geom").distinct()
    pairs = match_points(points, tagged_polygons(polygons, "building", grid=grid), checkins, grid)
    return pairs.select(by, "osm_id", "checkin_id").distinct().groupBy(by, "osm_id").agg(F.count(F.lit(1)).alias("held"))


def venue_directory(checkins: DataFrame, polygons: DataFrame, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Each venue with its ``checkins`` and ``users``, the building that holds most of its
    check-ins (``osm_id``), their ``share``, and that building's ``name`` and ``place_type``.

    The feed names venues only by an opaque id; the map tells what stands there.  Ties go to
    the smallest ``osm_id``.  Venues outside all buildings stay, without these four columns.
    """
    venues = checkins.where(F.col("poi").isNotNull()).groupBy("poi").agg(
        F.countDistinct("checkin_id").alias("checkins"), F.countDistinct("uid").alias("users"))
    most = _held(checkins, polygons, "poi", grid).groupBy("poi").agg(F.min(F.struct((-F.col("held")).alias("less"), "osm_id")).alias("most"))
    described = polygons.where(has_tags("building")).groupBy("osm_id").agg(
        F.min(tag("name")).alias("name"), F.coalesce(F.min(tag("amenity")), F.min(tag("building"))).alias("place_type"))
    housed = most.select("poi", "most.osm_id", (-F.col("most.less")).alias("held")).join(described, "osm_id")
    return venues.join(housed, "poi", "left").select(
        "poi", "checkins", "users", "osm_id", (F.col("held") / F.col("checkins")).alias("share"), "name", "place_type")


def unusual_visit_days(checkins: DataFrame, polygons: DataFrame, least: int = 5, deviations: float = 3.0,
                       grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Days on which a building holds far more check-ins than ``expected``, the mean of all
    such weekdays that the feed spans: ``osm_id, date, checkins, expected``.

    Counts scatter by about the square root of their mean, so a day is unusual if it exceeds
    the mean by ``deviations`` times that, and has at least ``least`` check-ins.
    """
    first, last = checkins.agg(F.min("date"), F.max("date")).first()
    before, after = F.datediff("date", F.lit(first).cast("date")), F.datediff(F.lit(last).cast("date"), "date")
    weeks = F.floor(before / 7) + F.floor(after / 7) + 1  # days from first to last that share the weekday
    same_weekday = Window.partitionBy("osm_id", F.dayofweek("date"))
    daily = _held(checkins, polygons, "date", grid).withColumn("expected", F.sum("held").over(same_weekday) / weeks)
    unusual = (F.col("held") >= least) & (F.col("held") > F.col("expected") + deviations * F.sqrt("expected"))
    return daily.where(unusual).select("osm_id", "date", F.col("held").alias("checkins"), "expected")
