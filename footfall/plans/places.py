"""Places: which buildings people check in at, and when.

The study starts from the busiest amenity footprint, then profiles every building of
that amenity category (not only the winning footprint) by date, day type and part of
day.  The other analyses here apply the same point-in-polygon matching to every
building and category in the city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.geometry import has_coordinates
from footfall.functions.tags import has_tags
from footfall.functions.temporal import (
    clock_hour,
    clock_seconds,
    concat_label,
    day_part,
    day_type,
    is_clock_time,
)
from footfall.operators.ordered import consecutive_pairs, top_per_group, top_rows
from footfall.plans.common import (
    DEFAULT_GRID,
    GridOptions,
    match_points,
    objects_with_building_rows,
    polygon_levels,
    tagged_polygons,
)
from footfall.sources.tables import reliable_checkpoint


def building_layer(polygons: DataFrame, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """The polygon rows tagged ``building``, each with a number, ``building_row``.

    Later steps carry the number and look the footprint up where they need it.  The
    numbers hold for a stored copy only, so store the layer before using it twice.
    """
    return tagged_polygons(polygons, "building", grid=grid).withColumn(
        "building_row", F.monotonically_increasing_id()
    )


def building_pairs(events: DataFrame, layer: DataFrame, raw_checkins: DataFrame | None = None,
                   grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Every (event, building row) containment pair: the event's ``uid, date, time, geom``
    and the row's ``building_row, amenity, building, has_amenity``.

    The columns are those that the place study counts or lists, so the join's shuffle
    carries no others; the footprint is found by ``building_row``.

    The place study needs three nested polygon sets (building rows, those that also
    carry an amenity key, and those of the winning amenity); all three are filters of
    this one join, so a study runs the spatial join once.
    """
    return match_points(events, layer, raw_checkins, grid).select(
        "uid", "date", "time", "geom", "building_row", "amenity", "building", "has_amenity"
    )


def busiest_from_pairs(pairs: DataFrame, layer: DataFrame) -> DataFrame:
    """The busiest (amenity, footprint) among ``building_pairs`` rows with an amenity key.

    Pairs are counted by building row; only the counts meet the footprints."""
    counted = pairs.where("has_amenity").groupBy("building_row").agg(F.count("building").alias("_n"))
    groups = layer.join(counted, "building_row").groupBy("amenity", "way").agg(
        F.sum("_n").alias("number_of_checkins"),
        F.min("osm_id").alias("_first_osm_id"),
    )
    best = top_rows(
        groups,
        [F.col("number_of_checkins").desc(), F.col("amenity").asc_nulls_last(), F.col("_first_osm_id").asc()],
        1,
    )
    return best.select("amenity", "way", "number_of_checkins")


def category_from_pairs(pairs: DataFrame, winner: DataFrame) -> DataFrame:
    """The ``building_pairs`` rows whose amenity equals the winner's exactly."""
    return pairs.join(
        F.broadcast(winner.select("amenity").where(F.col("amenity").isNotNull())), "amenity", "left_semi"
    )


def busiest_amenity_building(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                             grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """The (amenity, footprint) with the most check-ins among polygons tagged with both
    ``building`` and ``amenity``: ``amenity, way, number_of_checkins``.

    Rows with the same footprint and amenity merge.  Only pairs whose building value is
    not NULL are counted.  Ties go to the amenity (NULL last), then the smallest
    ``osm_id`` of the group.
    """
    layer = reliable_checkpoint(building_layer(polygons, grid).where("has_amenity"))
    return busiest_from_pairs(building_pairs(events, layer, raw_checkins, grid), layer)


def category_visits(events: DataFrame, polygons: DataFrame, winner: DataFrame,
                    raw_checkins: DataFrame | None = None, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Pairs of an event and a building row of the winning amenity category.

    Covers every building whose amenity equals the winner's exactly, as stored; a
    check-in inside two such rows yields two visits.  ``winner`` is the one-row result
    of ``busiest_amenity_building``; its amenity is applied as a semi-join, which
    broadcasts the single row.
    """
    buildings = tagged_polygons(polygons, "building", grid=grid)
    levels = polygon_levels(buildings, grid)
    polys = buildings.join(F.broadcast(winner.select("amenity").where(F.col("amenity").isNotNull())),
                           "amenity", "left_semi")
    return match_points(events, polys, raw_checkins, grid, levels)


def visits_by_date(visits: DataFrame) -> DataFrame:
    """Category visits per date (NULL date is its own row), date ascending, NULL last."""
    return (
        visits.groupBy("date")
        .agg(F.count(F.lit(1)).alias("number_of_checkins"))
        .orderBy(F.col("date").asc_nulls_last())
    )


def visits_by_day_type(visits: DataFrame) -> DataFrame:
    """Category visits on weekdays and weekends (a NULL date counts as weekend)."""
    return (
        visits.groupBy(day_type("date").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("number_of_checkins"))
        .orderBy(F.col("day_of_week").asc_nulls_last())
    )


def visits_by_day_type_and_part(visits: DataFrame) -> DataFrame:
    """Category visits per day type and part of day, labelled like ``Weekday-Night``.

    Groups on both parts first and builds the label afterwards, so the two groups
    without a part of day stay separate rows, each with a NULL label.
    """
    grouped = visits.groupBy(
        day_type("date").alias("_day_type"), day_part(clock_hour("time")).alias("_day_part")
    ).agg(F.count(F.lit(1)).alias("number_of_checkins"))
    return grouped.orderBy(
        F.col("_day_type").asc_nulls_last(), F.col("_day_part").asc_nulls_last()
    ).select(
        concat_label("_day_type", "_day_part").alias("day_of_type_hour_type"), "number_of_checkins"
    )


def checkin_polygon_matches(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                            grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Every (check-in, polygon row) containment pair, whatever the tags."""
    polys = tagged_polygons(polygons, grid=grid)
    return match_points(events.select("checkin_id", "geom"), polys, raw_checkins, grid).select(
        "checkin_id", "osm_id"
    )


def unmatched_checkins(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                       grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Check-ins with a usable point that no building row contains."""
    usable = events.where(has_coordinates("geom")).select("checkin_id", "uid", "geom")
    buildings = tagged_polygons(polygons, "building", grid=grid)
    matched = match_points(usable.select("checkin_id", "geom"), buildings, raw_checkins, grid)
    return usable.join(matched.select("checkin_id"), "checkin_id", "left_anti")


def _object_visits(events: DataFrame, polygons: DataFrame, raw_checkins, grid) -> DataFrame:
    """Distinct (osm_id, event) pairs for objects that have a building row."""
    rows = objects_with_building_rows(polygons, grid)
    pairs = match_points(events, rows, raw_checkins, grid)
    return pairs.select("osm_id", *events.columns).distinct()


def top_buildings_per_amenity(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                              k: int = 3, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """The ``k`` most visited buildings of each amenity category.

    A building (``osm_id``) belongs to the smallest non-NULL amenity among its rows
    tagged ``building``; its check-ins are the distinct events inside any of its rows.
    """
    amenity_of = (
        polygons.where(has_tags("building"))
        .select("osm_id", F.try_element_at("tags", F.lit("amenity")).alias("amenity"))
        .where(F.col("amenity").isNotNull())
        .groupBy("osm_id")
        .agg(F.min("amenity").alias("amenity"))
    )
    rows = polygons.join(amenity_of.select("osm_id"), "osm_id", "left_semi")
    pairs = match_points(events.select("checkin_id", "uid", "geom"), tagged_polygons(rows, grid=grid),
                         raw_checkins, grid)
    per_building = (
        pairs.select("osm_id", "checkin_id", "uid").distinct()
        .groupBy("osm_id")
        .agg(F.count(F.lit(1)).alias("checkins"), F.count_distinct("uid").alias("visitors"))
    )
    ranked = top_per_group(
        per_building.join(amenity_of, "osm_id"),
        ["amenity"],
        [F.col("checkins").desc(), F.col("osm_id").asc()],
        k,
    )
    return ranked.select("amenity", F.col("rank").cast("int").alias("rank"), "osm_id", "checkins", "visitors")


def _amenity_events(events: DataFrame, polygons: DataFrame, raw_checkins, grid) -> DataFrame:
    """Distinct (amenity, event) pairs: events inside a building row of that amenity."""
    polys = tagged_polygons(polygons, "building", grid=grid).where(F.col("amenity").isNotNull())
    pairs = match_points(events, polys, raw_checkins, grid)
    return pairs.select("amenity", *events.columns).distinct()


def amenity_hourly_profile(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                           grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Check-ins per amenity, day type and hour, with each cell's share of the amenity."""
    timed = events.where(F.col("date").isNotNull() & is_clock_time("time")).select(
        "checkin_id", "date", "time", "geom"
    )
    visits = _amenity_events(timed, polygons, raw_checkins, grid)
    cells = visits.groupBy(
        "amenity", day_type("date").alias("day_type"), clock_hour("time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("checkins"))
    total = F.sum("checkins").over(Window.partitionBy("amenity"))
    return cells.withColumn("share", F.col("checkins") / total)


def amenity_daily_trend(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                        grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Daily visits per amenity over its whole active range, gaps filled with 0, and
    the trailing seven-day mean (fewer days at the start of the range)."""
    dated = events.where(F.col("date").isNotNull()).select("checkin_id", "date", "geom")
    daily = (
        _amenity_events(dated, polygons, raw_checkins, grid)
        .groupBy("amenity", "date")
        .agg(F.count(F.lit(1)).alias("checkins"))
    )
    calendar = (
        daily.groupBy("amenity")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .select("amenity", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("date"))
    )
    filled = calendar.join(daily, ["amenity", "date"], "left").withColumn(
        "checkins", F.coalesce(F.col("checkins"), F.lit(0)).cast("long")
    )
    trailing = Window.partitionBy("amenity").orderBy("date").rowsBetween(-6, 0)
    return filled.withColumn("mean_7d", F.avg("checkins").over(trailing).cast("double"))


def building_new_visitors(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                          grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Per building and month: distinct visitors, and how many came for the first time."""
    usable = events.where(F.col("uid").isNotNull() & F.col("date").isNotNull()).select(
        "checkin_id", "uid", "date", "geom"
    )
    visits = _object_visits(usable, polygons, raw_checkins, grid)
    monthly = visits.select("osm_id", "uid", F.trunc("date", "month").alias("month")).distinct()
    first = Window.partitionBy("osm_id", "uid")
    flagged = monthly.withColumn("_first_month", F.min("month").over(first))
    return flagged.groupBy("osm_id", "month").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("month") == F.col("_first_month"), F.lit(1))).alias("new_visitors"),
    )


def approx_building_visitors(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                             relative_sd: float = 0.01, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Estimated distinct visitors per building (HyperLogLog++, mergeable map-side)."""
    usable = events.where(F.col("uid").isNotNull()).select("checkin_id", "uid", "geom")
    rows = objects_with_building_rows(polygons, grid)
    pairs = match_points(usable, rows, raw_checkins, grid)
    return pairs.groupBy("osm_id").agg(
        F.approx_count_distinct("uid", relative_sd).alias("visitors_est")
    )


def approx_visit_time_quantiles(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                                accuracy: int = 10_000, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Quartiles of visit clock time (seconds after midnight) per amenity, from a
    mergeable quantile sketch; ``n`` is exact."""
    timed = events.where(is_clock_time("time")).select("checkin_id", "time", "geom")
    visits = _amenity_events(timed, polygons, raw_checkins, grid).withColumn("_s", clock_seconds("time"))
    q = F.percentile_approx("_s", [0.25, 0.5, 0.75], accuracy)
    return visits.groupBy("amenity").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "amenity",
        "n",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def user_home_building(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                       min_night_checkins: int = 3, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Each user's likely home: the building with the most distinct nights among their
    night check-ins (20:00-05:59), for users with at least ``min_night_checkins`` of
    them in buildings.  Ties: more night check-ins, then the smallest ``osm_id``."""
    hour = clock_hour("time")
    night = events.where(
        F.col("uid").isNotNull() & (((hour >= 20) & (hour <= 23)) | ((hour >= 0) & (hour <= 5)))
    ).select("checkin_id", "uid", "date", "geom")
    visits = _object_visits(night, polygons, raw_checkins, grid)
    per_building = visits.groupBy("uid", "osm_id").agg(
        F.count_distinct("date").alias("nights"), F.count(F.lit(1)).alias("night_checkins")
    )
    qualified = (
        visits.select("uid", "checkin_id").distinct()
        .groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_night_checkins)
        .select("uid")
    )
    best = top_per_group(
        per_building.join(qualified, "uid", "left_semi"),
        ["uid"],
        [F.col("nights").desc(), F.col("night_checkins").desc(), F.col("osm_id").asc()],
        1,
    )
    return best.select("uid", "osm_id", "nights", "night_checkins")


def place_type_transitions(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                           grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """How often users go from one kind of place to another within a day.

    A check-in's kind is the smallest ``coalesce(amenity, building)`` over the building
    rows containing it; untyped check-ins are skipped.  Consecutive typed check-ins of
    a user and date (time as text, NULL last, then id) form one transition.
    """
    usable = events.where(F.col("uid").isNotNull() & F.col("date").isNotNull()).select(
        "checkin_id", "uid", "date", "time", "geom"
    )
    polys = tagged_polygons(polygons, "building", grid=grid)
    typed = (
        match_points(usable, polys, raw_checkins, grid)
        .groupBy("checkin_id", "uid", "date", "time")
        .agg(F.min(F.coalesce("amenity", "building")).alias("place_type"))
        .where(F.col("place_type").isNotNull())
    )
    pairs = consecutive_pairs(
        typed,
        ["uid", "date"],
        [F.col("time").asc_nulls_last(), F.col("checkin_id").asc()],
        ["place_type"],
    )
    return pairs.groupBy(F.col("place_type").alias("from_type"), F.col("next_place_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("uid").alias("users")
    )


def duplicate_footprints(polygons: DataFrame) -> DataFrame:
    """Footprints stored under two or more object ids, compared vertex by vertex.

    ``same_tags`` compares the tag maps as sorted entry lists, NULL equal to NULL.
    """
    rows = polygons.where(F.col("way").isNotNull() & (F.size("way") > 0)).select(
        "osm_id",
        "way",
        F.struct(F.array_sort(F.map_entries("tags")).alias("t")).alias("_tags"),
    )
    groups = rows.groupBy("way").agg(
        F.array_sort(F.collect_set("osm_id")).alias("osm_ids"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.size(F.collect_set("_tags")) == 1).alias("same_tags"),
    )
    return groups.where(F.size("osm_ids") >= 2).select("osm_ids", "n_rows", "same_tags")


def approx_top_venues(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` venues with the most check-ins.  The counts are exact: a per-venue
    count combines map-side, so each task ships one row per venue it saw, which is as
    cheap as a sketch while the venue count stays far below the event count."""
    counts = events.where(F.col("poi").isNotNull()).groupBy("poi").agg(F.count(F.lit(1)).alias("checkins_est"))
    return top_rows(counts, [F.col("checkins_est").desc(), F.col("poi").asc()], k)
