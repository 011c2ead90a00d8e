"""Entry points: one function per analysis, taking ``(spark, tables_dir)``.

``tables_dir`` holds the raw inputs ``checkins.parquet``, ``osm_polygons.parquet``
and ``friends.parquet``.  Each job reads them, runs its analysis and returns a lazy
DataFrame (jobs that must store a result for later steps write it first and return the
stored copy).  Check-ins always count once per ``checkin_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import activity, footprints, graph, places, prediction, quality, social, suggestions, trajectory, venues
from footfall import streaming
from footfall.operators.stays import stay_points as _stay_points
from footfall.plans.common import checkin_events
from footfall.study import run_study
from footfall.streaming import building_days
from footfall.sources.tables import is_folder
from footfall.sources import (
    materialize_table,
    read_checkins,
    read_friends,
    read_polygons,
    reliable_checkpoint,
)

# Names of the tables the place-to-trajectory study stores for its later steps.
WINNER_TABLE = "amenity_building_with_max_checkins"
COHORT_TABLE = "users_checked_in_with_friends"
MEMBER_TABLE = "user_to_study_trajectory_of"
DAYS_TABLE = "checkins_of_user_with_most_more_than_one_per_day"
SEQUENCED_TABLE = "more_than_one_checkins_per_day_of_most_user"
TOP_DAYS_TABLE = "date_with_max_most_distance_travelled"
LINES_TABLE = "trajectories"


def _events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_checkins(spark, tables_dir)
    return raw, checkin_events(raw)


# ---- the place study ----------------------------------------------------------------


def _building_pairs(spark, tables_dir):
    """Events, building rows, and the pairs of both, computed once per job and stored,
    because the winner, the category visits and the cohort's building visits filter them."""
    raw, events = _events(spark, tables_dir)
    layer = reliable_checkpoint(places.building_layer(read_polygons(spark, tables_dir)))
    return events, layer, reliable_checkpoint(places.building_pairs(events, layer, raw))


def _category_visits(spark, tables_dir):
    events, layer, pairs = _building_pairs(spark, tables_dir)
    return events, layer, pairs, places.category_from_pairs(pairs, places.busiest_from_pairs(pairs, layer))


def busiest_amenity_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest amenity footprint, stored as a table for the later steps."""
    raw, events = _events(spark, tables_dir)
    winner = places.busiest_amenity_building(events, read_polygons(spark, tables_dir), raw)
    return materialize_table(winner, WINNER_TABLE, tables_dir)


def visits_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.visits_by_date(_category_visits(spark, tables_dir)[3])


def visits_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.visits_by_day_type(_category_visits(spark, tables_dir)[3])


def visits_by_day_type_and_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.visits_by_day_type_and_part(_category_visits(spark, tables_dir)[3])


def checkin_polygon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.checkin_polygon_matches(events, read_polygons(spark, tables_dir), raw)


def unmatched_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.unmatched_checkins(events, read_polygons(spark, tables_dir), raw)


def top_buildings_per_amenity(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.top_buildings_per_amenity(events, read_polygons(spark, tables_dir), raw)


def amenity_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.amenity_hourly_profile(events, read_polygons(spark, tables_dir), raw)


def amenity_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.amenity_daily_trend(events, read_polygons(spark, tables_dir), raw)


def building_new_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.building_new_visitors(events, read_polygons(spark, tables_dir), raw)


def approx_building_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.approx_building_visitors(events, read_polygons(spark, tables_dir), raw)


def approx_visit_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.approx_visit_time_quantiles(events, read_polygons(spark, tables_dir), raw)


def user_home_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.user_home_building(events, read_polygons(spark, tables_dir), raw)


def place_type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return places.place_type_transitions(events, read_polygons(spark, tables_dir), raw)


def approx_top_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.approx_top_venues(_events(spark, tables_dir)[1])


def amenity_from_visit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    profiles = reliable_checkpoint(
        prediction.building_visit_profiles(events, read_polygons(spark, tables_dir), raw))
    return prediction.amenity_from_visit_profile(profiles)


def next_place_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    typed = reliable_checkpoint(prediction.typed_checkins(events, read_polygons(spark, tables_dir), raw))
    return prediction.next_place_type(typed)


def nearest_building_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return footprints.nearest_building_matches(read_checkins(spark, tables_dir), read_polygons(spark, tables_dir))


def building_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return footprints.building_overlaps(read_polygons(spark, tables_dir))


def venue_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venues.venue_directory(read_checkins(spark, tables_dir), read_polygons(spark, tables_dir))


def unusual_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venues.unusual_visit_days(read_checkins(spark, tables_dir), read_polygons(spark, tables_dir))


def duplicate_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.duplicate_footprints(read_polygons(spark, tables_dir))


# ---- the social study ---------------------------------------------------------------


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_counts(read_checkins(spark, tables_dir), read_friends(spark, tables_dir))


def _cohort(spark, tables_dir):
    events, layer, pairs, visits = _category_visits(spark, tables_dir)
    return events, layer, pairs, visits, social.covisiting_friends(visits, read_friends(spark, tables_dir))


def covisiting_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort, stored as a table for the later steps."""
    return materialize_table(_cohort(spark, tables_dir)[4], COHORT_TABLE, tables_dir)


def cohort_visit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, visits, cohort = _cohort(spark, tables_dir)
    return social.cohort_visit_times(visits, cohort)


def cohort_visits_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, _, visits, cohort = _cohort(spark, tables_dir)
    return social.cohort_visits_by_day_part(social.cohort_visit_times(visits, cohort))


def cohort_place_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, pairs, _, cohort = _cohort(spark, tables_dir)
    return social.cohort_place_profile(social.with_place_type(pairs), cohort)


def cohort_building_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, layer, pairs, _, cohort = _cohort(spark, tables_dir)
    return social.cohort_building_visits(pairs, cohort, layer)


def amenity_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return social.amenity_cohorts(events, read_polygons(spark, tables_dir), read_friends(spark, tables_dir), raw)


def friend_covisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return social.friend_covisits(events, read_polygons(spark, tables_dir), read_friends(spark, tables_dir), raw)


# ---- the trajectory study -----------------------------------------------------------


def _member(spark, tables_dir):
    events, _, _, _, cohort = _cohort(spark, tables_dir)
    return events, trajectory.most_active_member(events, cohort)


def most_active_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most active cohort member, stored as a table for the later steps."""
    return materialize_table(_member(spark, tables_dir)[1], MEMBER_TABLE, tables_dir)


def _days(spark, tables_dir):
    events, member = _member(spark, tables_dir)
    return events, trajectory.multi_checkin_days(events, member)


def multi_checkin_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize_table(_days(spark, tables_dir)[1], DAYS_TABLE, tables_dir)


def _sequenced(spark, tables_dir):
    events, days = _days(spark, tables_dir)
    return events, trajectory.sequenced_checkins(events, days)


def sequenced_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize_table(_sequenced(spark, tables_dir)[1], SEQUENCED_TABLE, tables_dir)


def trajectory_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.trajectory_legs(_sequenced(spark, tables_dir)[1])


def _daily(spark, tables_dir):
    events, sequenced = _sequenced(spark, tables_dir)
    return events, trajectory.daily_travel_stats(trajectory.trajectory_legs(sequenced))


def daily_travel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir)[1]


def longest_travel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize_table(trajectory.longest_travel_days(_daily(spark, tables_dir)[1]), TOP_DAYS_TABLE, tables_dir)


def trajectory_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, daily = _daily(spark, tables_dir)
    lines = trajectory.trajectory_lines(events, trajectory.longest_travel_days(daily))
    return materialize_table(lines, LINES_TABLE, tables_dir)


def reference_workload(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The whole study from raw tables to trajectory lines.

    Each of the seven intermediate results is stored as a named table and the next
    step reads the stored table, so no step re-runs the spatial join of an earlier one
    and a rerun (or a restart after a failure) replaces every table with the same rows.
    """
    events, layer, pairs = _building_pairs(spark, tables_dir)
    friends = read_friends(spark, tables_dir)
    winner = materialize_table(places.busiest_from_pairs(pairs, layer), WINNER_TABLE, tables_dir, workspace)
    visits = places.category_from_pairs(pairs, winner)
    cohort = materialize_table(social.covisiting_friends(visits, friends), COHORT_TABLE, tables_dir, workspace)
    member = materialize_table(trajectory.most_active_member(events, cohort), MEMBER_TABLE, tables_dir, workspace)
    days = materialize_table(trajectory.multi_checkin_days(events, member), DAYS_TABLE, tables_dir, workspace)
    sequenced = materialize_table(trajectory.sequenced_checkins(events, days), SEQUENCED_TABLE, tables_dir, workspace)
    daily = trajectory.daily_travel_stats(trajectory.trajectory_legs(sequenced))
    top_days = materialize_table(trajectory.longest_travel_days(daily), TOP_DAYS_TABLE, tables_dir, workspace)
    return materialize_table(trajectory.trajectory_lines(events, top_days), LINES_TABLE, tables_dir, workspace)


def full_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seventeen results of the study over one spatial join, each stored as a table,
    and a report with a row for each; a stopped run goes on where it ended."""
    return run_study(spark, tables_dir)


def all_user_trajectory_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.all_user_legs(_events(spark, tables_dir)[1])


def all_user_daily_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.all_user_daily_travel(trajectory.all_user_legs(_events(spark, tables_dir)[1]))


def all_user_trajectory_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.all_user_lines(_events(spark, tables_dir)[1])


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.speed_outliers(trajectory.all_user_legs(_events(spark, tables_dir)[1]))


def radius_of_gyration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.radius_of_gyration(_events(spark, tables_dir)[1])


def trips_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectory.trips_by_gap(_events(spark, tables_dir)[1])


# ---- ingest and quality -------------------------------------------------------------


def ingest_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and de-duplicate the feed; write the quarantine and the clean table."""
    validated = reliable_checkpoint(quality.validated_checkins(read_checkins(spark, tables_dir)))
    materialize_table(quality.quarantined_checkins(validated), "checkins_quarantine", tables_dir)
    return materialize_table(quality.clean_checkins(validated), "checkins_clean", tables_dir)


def ingest_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count dropped edge rows by reason, then write the clean, mutual-marked edges."""
    friends = read_friends(spark, tables_dir)
    materialize_table(quality.dropped_friend_rows(friends), "friends_dropped", tables_dir)
    return materialize_table(quality.clean_friends(friends), "friends_clean", tables_dir)


def ingest_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge object pieces, drop unusable parts, quarantine unusable objects and write
    the clean polygon table in degrees."""
    objects = reliable_checkpoint(quality.polygon_objects(read_polygons(spark, tables_dir)))
    materialize_table(quality.quarantined_polygons(objects), "polygons_quarantine", tables_dir)
    return materialize_table(quality.clean_polygons(objects), "polygons_clean", tables_dir)


def checkin_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.checkin_quality_report(read_checkins(spark, tables_dir))


def polygon_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.polygon_quality_report(read_polygons(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_profile(read_checkins(spark, tables_dir))


# ---- activity -----------------------------------------------------------------------


def checkin_time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.checkin_time_labels(_events(spark, tables_dir)[1])


def checkin_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.checkin_time_histogram(_events(spark, tables_dir)[1])


def checkin_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.checkin_density_grid(_events(spark, tables_dir)[1])


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hotspot_clusters(_events(spark, tables_dir)[1])


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(_events(spark, tables_dir)[1])


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_retention(_events(spark, tables_dir)[1])


# ---- the friendship graph -----------------------------------------------------------


def friend_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.friend_degree_distribution(read_friends(spark, tables_dir))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.friend_components(read_friends(spark, tables_dir))


def hops_to_followed_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.hops_to_account(read_friends(spark, tables_dir), target=7)


def user_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.user_pagerank(read_friends(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triangle_counts(read_friends(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.friend_communities(read_friends(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.friend_suggestions(read_friends(spark, tables_dir))


def place_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.place_suggestions(read_checkins(spark, tables_dir), read_polygons(spark, tables_dir), read_friends(spark, tables_dir))


def colocated_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.colocated_friends(_events(spark, tables_dir)[1], read_friends(spark, tables_dir))


def friend_visit_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, events = _events(spark, tables_dir)
    return social.friend_visit_influence(events, read_polygons(spark, tables_dir), read_friends(spark, tables_dir), raw)


# ---- the live feed ------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str, job: str, outputs: tuple[str, ...]):
    folder = tables_dir.rstrip("/")
    feed = f"{folder}/checkins.parquet"
    tables = streaming.feed_tables(spark, job, feed)
    if is_folder(spark, feed):  # a table of part files
        streaming.run_feed(spark, feed, tables, outputs)
    else:
        streaming.run_feed(spark, folder, tables, outputs, file_pattern="checkins.parquet")
    return tables


def stream_checkins_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly delivered events to the clean table, once each, resuming from
    saved progress; returns the clean table once the feed is drained."""
    return streaming.clean_table(spark, _feed(spark, tables_dir, "checkins_to_table", ()))


def stream_hourly_venue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _feed(spark, tables_dir, "hourly_venue_counts", ("hourly",))
    return streaming.hourly_counts(spark, tables)


def stream_busy_venue_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _feed(spark, tables_dir, "busy_venue_alerts", ("alerts",))
    return streaming.busy_venue_alerts(spark, tables)


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _feed(spark, tables_dir, "user_sessions", ("sessions",))
    return streaming.user_sessions(spark, tables)


def stay_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where users stayed: same-day runs within 200 m of their start, 20 min or longer."""
    return _stay_points(_events(spark, tables_dir)[1])


def merge_checkin_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed into the clean table day batch by day batch, resuming after the
    last committed batch; returns the clean table."""
    raw = read_checkins(spark, tables_dir)
    tables = streaming.feed_tables(spark, "merge_checkin_batches", f"{tables_dir.rstrip('/')}/checkins.parquet")
    return streaming.merge_batches(spark, raw, tables)


def building_day_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits per building; a run adds only what came since the last one."""
    table = building_days.building_days(spark, tables_dir)
    return building_days.refresh(table, read_checkins(spark, tables_dir), read_polygons(spark, tables_dir))
