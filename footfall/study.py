"""The whole study as one run over stored tables.

The events, the building layer and the pairs of both are stored first, so every result
counts the same rows and the spatial join runs once.  Each of the seventeen results is
then stored as a table that the later ones read, and counted while it is written.  Rows
that several results share, such as the visits to the winning category, are stored too,
so the large tables are not filtered again for each of them.  A log names the tables that the
current run has finished: a run that was stopped goes on after the last of them, over
the events that it had stored, and a run after a finished one replaces every table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.plans import places, social, trajectory
from footfall.plans.common import DEFAULT_GRID, GridOptions, checkin_events
from footfall.sources import read_checkins, read_friends, read_polygons
from footfall.sources.tables import replace_table, table_location

REPORT = "step int, result string, n_rows bigint, total bigint"
#: Columns that a result's total is the sum of; no result has two of them.
_COUNTS = ("number_of_checkins", "number_of_friends", "number_of_times_checked_in", "num_checkins", "count")
LAST = "trajectory_lines"


def _store_counted(df: DataFrame, location: str) -> tuple[DataFrame, dict[str, int]]:
    """Store ``df`` and count it in the same pass: the stored table, and its ``n_rows`` and
    ``total`` (absent without a column to sum)."""
    measures = [F.count(F.lit(1)).alias("n_rows")]
    measures += [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("total") for c in _COUNTS if c in df.columns]
    seen = Observation()
    return replace_table(df.observe(seen, *measures), location), seen.get


class StudyRun:
    """The stored tables of a run and the log of those that are finished."""

    def __init__(self, spark: SparkSession, source: str, workspace: str | None = None):
        self._spark = spark
        self._base = table_location(spark, "study", source, workspace)
        self._log = f"{self._base}/_finished"
        self._append([])
        self._done = {r["result"]: r for r in self._finished().collect()}  # one row a table
        if LAST in self._done:
            self._spark.createDataFrame([], REPORT).write.mode("overwrite").parquet(self._log)
            self._done = {}
        self._steps = 0

    def _append(self, rows: list[tuple]) -> None:
        self._spark.createDataFrame(rows, REPORT).coalesce(1).write.mode("append").parquet(self._log)

    def _finished(self) -> DataFrame:
        return self._spark.read.schema(REPORT).parquet(self._log)

    def table(self, name: str, make: Callable[[], DataFrame], step: int | None = None) -> DataFrame:
        """The stored table ``name``, made now unless this run has finished it."""
        location = f"{self._base}/{name}"
        if name in self._done:
            return self._spark.read.parquet(location)
        if step is None:
            made, seen = replace_table(make(), location), {}
        else:
            made, seen = _store_counted(make(), location)
        self._append([(step, name, seen.get("n_rows"), seen.get("total"))])
        return made

    def result(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The next result of the study, which the report lists."""
        self._steps += 1
        return self.table(name, make, self._steps)

    def report(self) -> DataFrame:
        """One row for each result, kept apart from the log that a later run replaces."""
        rows = self._finished().where("step is not null").orderBy("step").collect()
        return self._spark.createDataFrame(rows, REPORT)


def run_study(spark: SparkSession, tables_dir: str, workspace: str | None = None,
              grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Run or continue the study over ``tables_dir``; returns ``step, result, n_rows, total``."""
    run = StudyRun(spark, tables_dir, workspace)
    friends = read_friends(spark, tables_dir)
    events = run.table("events", lambda: checkin_events(read_checkins(spark, tables_dir)))
    layer = run.table("buildings", lambda: places.building_layer(read_polygons(spark, tables_dir), grid))
    pairs = run.table("building_pairs", lambda: places.building_pairs(events, layer, grid=grid))

    winner = run.result("busiest_amenity_building", lambda: places.busiest_from_pairs(pairs, layer))
    visits = run.table("category_visits", lambda: places.category_from_pairs(pairs, winner).select("uid", "date", "time"))
    run.result("visits_by_date", lambda: places.visits_by_date(visits))
    run.result("visits_by_day_type", lambda: places.visits_by_day_type(visits))
    run.result("visits_by_day_type_and_part", lambda: places.visits_by_day_type_and_part(visits))

    run.result("friend_counts", lambda: social.friend_counts(events, friends))
    cohort = run.result("covisiting_friends", lambda: social.covisiting_friends(visits, friends))
    times = run.result("cohort_visit_times", lambda: social.cohort_visit_times(visits, cohort))
    run.result("cohort_visits_by_day_part", lambda: social.cohort_visits_by_day_part(times))
    run.result("cohort_place_profile", lambda: social.cohort_place_profile(social.with_place_type(pairs), cohort))
    run.result("cohort_building_visits", lambda: social.cohort_building_visits(pairs, cohort, layer))

    member = run.result("most_active_member", lambda: trajectory.most_active_member(events, cohort))
    own = run.table("member_events", lambda: events.join(member.select("uid"), "uid", "left_semi"))
    days = run.result("multi_checkin_days", lambda: trajectory.multi_checkin_days(own, member))
    sequenced = run.result("sequenced_checkins", lambda: trajectory.sequenced_checkins(own, days))
    legs = run.result("trajectory_legs", lambda: trajectory.trajectory_legs(sequenced))
    daily = run.result("daily_travel_stats", lambda: trajectory.daily_travel_stats(legs))
    longest = run.result("longest_travel_days", lambda: trajectory.longest_travel_days(daily))
    run.result(LAST, lambda: trajectory.trajectory_lines(own, longest))
    return run.report()
