"""Structured Streaming over the live check-in feed.

The feed (Parquet files arriving in a folder, read with the declared schema) is
processed in micro-batches by one ``foreachBatch`` sink:

1. re-deliveries inside the micro-batch collapse to the earliest delivery;
2. events already stored by an earlier micro-batch are dropped (anti-join on
   ``checkin_id`` against the stored batches before this one, of which only files with ids
   in the same range are read);
3. each output is written to a table partitioned by micro-batch id with dynamic
   partition overwrite, so replaying a micro-batch after a crash rewrites the same
   partition: nothing is lost and nothing is counted twice.

Progress (offsets and committed micro-batches) is kept in the stream's checkpoint
folder, so a restart resumes from the first uncommitted micro-batch.  Final results
are read from the stored tables once the stream is drained.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.temporal import seconds_between
from footfall.operators.ordered import OrderedScan
from footfall.plans.quality import CLEAN_CHECKIN_COLUMNS, validated_checkins
from footfall.sources import schemas
from footfall.sources.tables import reliable_checkpoint, source_key, workspace_dir
from footfall.streaming.session_table import changed_sessions, newest_sessions

BATCH = "batch_id"
MAX_LATENESS_S = 48 * 3600

_EVENT_SCHEMA = T.StructType(
    list(schemas.CHECKINS.fields)
    + [
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("lateness_s", T.DoubleType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField(BATCH, T.LongType(), True),
    ]
)
_COUNT_SCHEMA = T.StructType([
    T.StructField("poi", T.LongType(), True),
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("checkins", T.LongType(), True),
    T.StructField(BATCH, T.LongType(), True),
])
_SESSION_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType(), True),
    T.StructField("session_start", T.TimestampNTZType(), True),
    T.StructField("session_end", T.TimestampNTZType(), True),
    T.StructField("n_checkins", T.LongType(), True),
    T.StructField(BATCH, T.LongType(), True),
])


@dataclass(frozen=True)
class FeedTables:
    """Where one streaming job keeps its progress and its tables."""

    base: str

    @property
    def progress(self) -> str:
        return f"{self.base}/_progress"

    @property
    def clean(self) -> str:
        return f"{self.base}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def hourly(self) -> str:
        return f"{self.base}/hourly_counts"

    @property
    def quarter(self) -> str:
        return f"{self.base}/quarter_counts"

    @property
    def alerts(self) -> str:
        return f"{self.base}/alerts"

    @property
    def sessions(self) -> str:
        return f"{self.base}/sessions"


def feed_tables(spark: SparkSession, job: str, source: str) -> FeedTables:
    """A folder for ``job`` reading ``source``, under the shared workspace."""
    return FeedTables(f"{workspace_dir(spark)}/footfall-streams/{job}-{source_key(source)}")


def _ensure(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty partitioned table so readers never meet a missing folder."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int | Column) -> None:
    """Replace the partition of ``batch_id``, or of each batch that a column gives.

    Rows of several batches are brought together by batch first, so that each gets few files."""
    rows = df.withColumn(BATCH, (F.lit(batch_id) if isinstance(batch_id, int) else batch_id).cast("long"))
    (
        (rows if isinstance(batch_id, int) else rows.hint("rebalance", BATCH))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def counted(events: DataFrame, *required: str) -> DataFrame:
    """Events that the windowed jobs count: the ``required`` columns present, a
    well-formed time, and received at most 48 hours after the event."""
    cond = F.col("event_ts").isNotNull() & (F.col("lateness_s") <= MAX_LATENESS_S)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def window_counts(events: DataFrame, minutes: int) -> DataFrame:
    """Counted events per venue and fixed event-time window of ``minutes``."""
    w = F.window("event_ts", f"{minutes} minutes")
    return (
        counted(events, "poi")
        .groupBy("poi", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("checkins"))
        .select("poi", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "checkins")
    )


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, maximal runs of counted events whose gaps are at most ``gap_minutes``."""
    rows = counted(events, "uid").select("uid", "checkin_id", "event_ts")
    # an ordered scan, not a per-user window, so a very active user spans many tasks
    scan = OrderedScan(rows, ["uid"], ["event_ts", "checkin_id"])
    prev = scan.neighbour(["event_ts"], "_prev", -1)
    gap = seconds_between("_prev.event_ts", "event_ts")
    flagged = prev.withColumn("_new", F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    numbered = scan.running_sum(F.col("_new"), "_s", rows=flagged)
    return numbered.groupBy("uid", "_s").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_checkins"),
    ).drop("_s")


def stored_events(spark: SparkSession, tables: FeedTables, before: int | None = None) -> DataFrame:
    """All first-seen events stored so far (valid and quarantined), optionally only
    those of micro-batches before ``before``."""
    both = _read(spark, tables.clean, _EVENT_SCHEMA).unionByName(_read(spark, tables.quarantine, _EVENT_SCHEMA))
    return both if before is None else both.where(F.col(BATCH) < before)


def store_events(deliveries: DataFrame, tables: FeedTables, first_batch: int, batch_id: int | Column) -> None:
    """Validate ``deliveries`` and store the events that no batch before ``first_batch``
    holds, valid and quarantined ones apart."""
    low, high = deliveries.agg(F.min("checkin_id"), F.max("checkin_id")).first()
    if low is None:
        return
    validated = validated_checkins(deliveries).withColumnRenamed("problem", "reason")
    # ids grow over time, so only files of about the deliveries' age hold any in this range
    near = F.col("checkin_id").between(low, high)
    seen = stored_events(deliveries.sparkSession, tables, before=first_batch).where(near).select("checkin_id")
    first_seen = reliable_checkpoint(validated.join(seen, "checkin_id", "left_anti"))
    _write_batch(first_seen.where(F.col("reason").isNull()), tables.clean, batch_id)
    _write_batch(first_seen.where(F.col("reason").isNotNull()), tables.quarantine, batch_id)


class FeedSink:
    """The ``foreachBatch`` function shared by the streaming jobs."""

    def __init__(self, tables: FeedTables, outputs: tuple[str, ...], threshold: int = 20,
                 gap_minutes: int = 30):
        self.tables = tables
        self.outputs = outputs
        self.threshold = threshold
        self.gap_minutes = gap_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = self.tables
        store_events(batch, t, batch_id, batch_id)
        fresh = stored_events(spark, t).where(F.col(BATCH) == batch_id)
        if "hourly" in self.outputs:
            _write_batch(window_counts(fresh, 60), t.hourly, batch_id)
        if "alerts" in self.outputs:
            self._alerts(spark, fresh, batch_id)
        if "sessions" in self.outputs:
            self._sessions(spark, fresh, batch_id)

    def _alerts(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> None:
        t = self.tables
        _write_batch(window_counts(fresh, 15), t.quarter, batch_id)
        counts = _read(spark, t.quarter, _COUNT_SCHEMA).where(F.col(BATCH) <= batch_id)
        totals = counts.groupBy("poi", "window_start").agg(
            F.sum(F.when(F.col(BATCH) < batch_id, F.col("checkins")).otherwise(0)).alias("_before"),
            F.sum("checkins").alias("_after"),
        )
        crossed = totals.where((F.col("_before") < self.threshold) & (F.col("_after") >= self.threshold))
        _write_batch(crossed.select("poi", "window_start", F.col("_after").alias("checkins")), t.alerts, batch_id)

    def _sessions(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> None:
        """Sessions that this micro-batch's events begin, extend or join."""
        new = reliable_checkpoint(sessions(fresh, self.gap_minutes))
        first, last = new.agg(F.min("session_start"), F.max("session_end")).first()
        if first is None:
            return
        gap = dt.timedelta(minutes=self.gap_minutes)
        earlier = _read(spark, self.tables.sessions, _SESSION_SCHEMA).where(
            (F.col(BATCH) < batch_id) & (F.col("session_end") >= F.lit(str(first - gap)).cast("timestamp_ntz"))
            & (F.col("session_start") <= F.lit(str(last + gap)).cast("timestamp_ntz")))
        _write_batch(changed_sessions(newest_sessions(earlier, BATCH), new, self.gap_minutes), self.tables.sessions, batch_id)


def run_feed(spark: SparkSession, source: str, tables: FeedTables, outputs: tuple[str, ...] = (),
             max_files_per_trigger: int | None = None, threshold: int = 20,
             file_pattern: str | None = None) -> None:
    """Process every file now in the folder ``source`` (only names matching
    ``file_pattern`` when given), resuming from saved progress, and stop."""
    for path, schema in [(tables.clean, _EVENT_SCHEMA), (tables.quarantine, _EVENT_SCHEMA),
                         (tables.hourly, _COUNT_SCHEMA), (tables.quarter, _COUNT_SCHEMA),
                         (tables.alerts, _COUNT_SCHEMA), (tables.sessions, _SESSION_SCHEMA)]:
        _ensure(spark, path, schema)
    reader = spark.readStream.schema(schemas.CHECKINS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(FeedSink(tables, outputs, threshold))
        .option("checkpointLocation", tables.progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def clean_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return _read(spark, tables.clean, _EVENT_SCHEMA).select(*CLEAN_CHECKIN_COLUMNS)


def hourly_counts(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return (
        _read(spark, tables.hourly, _COUNT_SCHEMA)
        .groupBy("poi", "window_start")
        .agg(F.sum("checkins").alias("checkins"))
    )


def busy_venue_alerts(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Each alert raised once, with its window's final count."""
    fired = _read(spark, tables.alerts, _COUNT_SCHEMA).select("poi", "window_start").distinct()
    final = (
        _read(spark, tables.quarter, _COUNT_SCHEMA)
        .groupBy("poi", "window_start")
        .agg(F.sum("checkins").alias("checkins"))
    )
    return fired.join(final, ["poi", "window_start"])


def user_sessions(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """All sessions of the events processed so far."""
    return newest_sessions(_read(spark, tables.sessions, _SESSION_SCHEMA), BATCH)
