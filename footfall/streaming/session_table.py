"""Sessions that grow with the feed, in whatever order its events arrive.

A session is a run of events without a long gap, so sessions can be joined without their
events: new events form sessions of their own, and those that touch stored ones merge with
them.  A micro-batch therefore reads only stored sessions around its own events' times, and
none of the events before it.  Only sessions that touch are brought together; the others
are added as they are.

The table is only added to.  A row is a version of the session that begins at its start; the
newest version counts.  A session that another one has taken in gets a last version without
events.  Later versions never end earlier, so a filter on times that keeps a version also
keeps all newer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.temporal import seconds_between
from footfall.sources.tables import reliable_checkpoint

_SESSION = ["uid", "session_start", "session_end", "n_checkins"]


def newest_sessions(versions: DataFrame, version: str) -> DataFrame:
    """The sessions as they stand: the newest version of each that still has events."""
    newest = F.max_by(F.struct("session_end", "n_checkins"), version).alias("_newest")
    rows = versions.groupBy("uid", "session_start").agg(newest).select("uid", "session_start", "_newest.*")
    return rows.where("n_checkins > 0").select(*_SESSION)


def _apart(before: str, after: str, gap_minutes: int) -> Column:
    return seconds_between(before, after) > gap_minutes * 60


def _touching(rows: DataFrame, others: DataFrame, gap_minutes: int, how: str) -> DataFrame:
    """The sessions of ``rows`` that touch one of ``others`` (``left_semi``) or none (``left_anti``)."""
    other = others.select(F.col("uid").alias("_uid"), F.col("session_start").alias("_start"), F.col("session_end").alias("_end"))
    touches = ((F.col("uid") == F.col("_uid")) & ~_apart("session_end", "_start", gap_minutes) & ~_apart("_end", "session_start", gap_minutes))
    return rows.join(other, touches, how).select(*_SESSION)


def changed_sessions(stored: DataFrame, fresh: DataFrame, gap_minutes: int) -> DataFrame:
    """The versions to add for ``fresh`` sessions: what they and the ``stored`` ones that they
    touch become, and an empty version for each stored session that begins one no longer.

    Neither stored sessions nor fresh ones touch each other, so those that a fresh one touches
    are all that it can join, and one that touches none stays as it is."""
    touched = reliable_checkpoint(_touching(stored, fresh, gap_minutes, "left_semi"))
    joining = _touching(fresh, touched, gap_minutes, "left_semi")
    return _touching(fresh, touched, gap_minutes, "left_anti").unionByName(_joined(touched, joining, gap_minutes))


def _joined(stored: DataFrame, fresh: DataFrame, gap_minutes: int) -> DataFrame:
    """The versions to add for sessions that touch."""
    rows = stored.withColumn("_stored", F.lit(True)).unionByName(fresh.withColumn("_stored", F.lit(False)))

    order = Window.partitionBy("uid").orderBy("session_start", "session_end", "_stored")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = rows.withColumn("_reach", reach).withColumn("_begins", (F.col("_reach").isNull() | _apart("_reach", "session_start", gap_minutes)).cast("int"))
    numbered = begins.withColumn("_number", F.sum("_begins").over(order))
    merged = numbered.groupBy("uid", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_checkins").alias("n_checkins"))
    first = F.min("session_start").over(Window.partitionBy("uid", "_number"))
    taken_in = numbered.withColumn("_first", first).where(F.col("_stored") & (F.col("session_start") > F.col("_first")))
    return merged.select(*_SESSION).unionByName(taken_in.select("uid", "session_start", "session_end", F.lit(0).cast("long").alias("n_checkins")))
