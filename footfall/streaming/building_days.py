"""A table of daily visits per building, kept current batch by batch.

A batch is one calendar day of deliveries.  Each run matches only the new batches to the
buildings, and rewrites only the (building, date) rows that gained a visit; a check-in that
comes days late corrects the row of its own date.

Distinct check-ins and users can't be added up, so the visits themselves are kept as well.
A commit appends the visits that no earlier commit has, then the new totals of the rows that
they touch, and at last one line to the commit log.  Readers see only what the log names, so a
run that stops anywhere leaves the table as it was, and the next one goes on from there.  Files
of unfinished commits stay behind unread.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.plans.common import DEFAULT_GRID, GridOptions, match_points, polygon_levels, tagged_polygons
from footfall.sources.tables import reliable_checkpoint, source_key, workspace_dir

_LOG = T.StructType().add("number", "long").add("commit", "string").add("last_day", T.DateType())
_VISITS = (T.StructType().add("osm_id", "long").add("date", T.DateType()).add("checkin_id", "long").add("uid", "long")
           .add("batch", T.DateType()).add("commit", "string"))
_DAYS = (T.StructType().add("osm_id", "long").add("date", T.DateType()).add("checkins", "long").add("users", "long")
         .add("last_batch", T.DateType()).add("number", "long").add("commit", "string"))
_ROW = ["osm_id", "date"]


@dataclass(frozen=True)
class BuildingDays:
    """The stored table of one feed, in the folder ``base``."""

    spark: SparkSession
    base: str

    def __post_init__(self) -> None:
        for name, schema in (("log", _LOG), ("visits", _VISITS), ("days", _DAYS)):  # so that readers find a table
            self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.base}/{name}")

    def log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.base}/log")

    def _committed(self, name: str, schema: T.StructType) -> DataFrame:
        """What the log's commits have written."""
        rows = self.spark.read.schema(schema).parquet(f"{self.base}/{name}")
        return rows.join(F.broadcast(self.log().select("commit")), "commit", "left_semi")

    def current(self) -> DataFrame:
        """One row per building and date with visits."""
        newest = F.max_by(F.struct("checkins", "users", "last_batch"), "number").alias("_row")
        return self._committed("days", _DAYS).groupBy(*_ROW).agg(newest).select(*_ROW, "_row.*")

    def add(self, visits: DataFrame, last_day: dt.date) -> None:
        """Commit ``visits`` (``osm_id, date, checkin_id, uid, batch``) up to the batch ``last_day``."""
        number = (self.log().agg(F.max("number")).first()[0] or 0) + 1
        commit = uuid.uuid4().hex
        new = reliable_checkpoint(visits.groupBy(*_ROW, "checkin_id", "uid").agg(F.min("batch").alias("batch")))
        first, last = new.agg(F.min("date"), F.max("date")).first()
        if first is not None:
            # only the dates at hand are read back, which the stored files' statistics make cheap
            earlier = self._committed("visits", _VISITS).where(F.col("date").between(F.lit(first), F.lit(last)))
            known = earlier.select(*[F.col(c).alias(f"_{c}") for c in (*_ROW, "checkin_id", "uid")])
            same = (F.col("osm_id") == F.col("_osm_id")) & (F.col("date") == F.col("_date")) & (F.col("checkin_id") == F.col("_checkin_id"))
            fresh = reliable_checkpoint(new.join(known, same & F.col("uid").eqNullSafe(F.col("_uid")), "left_anti"))
            fresh.withColumn("commit", F.lit(commit)).sortWithinPartitions("date").write.mode("append").parquet(f"{self.base}/visits")
            touched = fresh.select(*_ROW).distinct()
            every = fresh.unionByName(earlier.drop("commit").join(touched, _ROW, "left_semi"))
            # a check-in counts from its first batch on, whatever user a later delivery names
            once = every.groupBy(*_ROW, "checkin_id").agg(F.min("batch").alias("batch"))
            users = every.groupBy(*_ROW).agg(F.count_distinct("uid").alias("users"))
            totals = once.groupBy(*_ROW).agg(F.count("checkin_id").alias("checkins"), F.max("batch").alias("last_batch")).join(users, _ROW)
            totals.select(*_ROW, "checkins", "users", "last_batch", F.lit(number).cast("long").alias("number"), F.lit(commit).alias("commit")).write.mode(
                "append").parquet(f"{self.base}/days")
        self._publish(number, commit, last_day)

    def _publish(self, number: int, commit: str, last_day: dt.date) -> None:
        self.spark.createDataFrame([(number, commit, last_day)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.base}/log")


def building_days(spark: SparkSession, source: str) -> BuildingDays:
    """The table of the feed at ``source``, in the shared workspace."""
    return BuildingDays(spark, f"{workspace_dir(spark)}/footfall-streams/building-days-{source_key(source)}")


def refresh(table: BuildingDays, checkins: DataFrame, polygons: DataFrame, rows_per_commit: int = 50_000_000,
            stop_after: int | None = None, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Bring ``table`` up to date with all deliveries in ``checkins``; returns its rows.

    The last committed day is read again, since more of it may have come.  Consecutive days are
    committed together while they hold at most ``rows_per_commit`` rows, so a first run over years
    of small days needs few commits.  ``stop_after`` ends the run after that many.
    """
    day = F.to_date("received_at")
    done = table.log().agg(F.max("last_day")).first()[0]
    pending = checkins if done is None else checkins.where(day >= F.lit(done))
    sizes = pending.groupBy(day.alias("day")).count()
    run = F.floor((F.sum("count").over(Window.orderBy("day")) - 1) / rows_per_commit)  # one row a day
    runs = sizes.withColumn("run", run).groupBy("run").agg(F.min("day"), F.max("day")).orderBy("run").collect()
    if not runs:
        return table.current()

    layer = reliable_checkpoint(tagged_polygons(polygons, "building", grid=grid))
    levels = polygon_levels(layer, grid)
    for _, first, last in runs[:stop_after]:
        batch = checkins.where(day.between(F.lit(first), F.lit(last)) & F.col("date").isNotNull())
        points = batch.select("checkin_id", "uid", "date", "geom", day.alias("batch"))
        table.add(match_points(points, layer, batch, grid, levels).select("osm_id", "date", "checkin_id", "uid", "batch"), last)
    return table.current()
