"""Batch-by-batch upserts of the check-in feed into the clean event table.

Deliveries are split into batches by the calendar day of ``received_at``.  An event
belongs to the batch of its earliest delivery and changes nothing in later ones.  Each
batch's rows land in their own partition, so replaying a batch rewrites the same rows.
A commit log records the days written.  A later run merges the last committed day
again, because more of it may have arrived since, and goes on from there.

Up to ``days_per_commit`` days are merged by one job, which writes one partition a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.streaming.feed import _EVENT_SCHEMA, FeedTables, _ensure, clean_table, store_events

EPOCH = dt.date(1970, 1, 1)

_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("first_day", T.DateType(), False),
    T.StructField("last_day", T.DateType(), False),
])


def _log_path(tables: FeedTables) -> str:
    return f"{tables.base}/_committed"


def committed_batches(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(tables))


def merge_batches(spark: SparkSession, raw: DataFrame, tables: FeedTables, days_per_commit: int = 31,
                  stop_after: int | None = None) -> DataFrame:
    """Merge the last committed and every later delivery day of ``raw`` in order; returns the clean table.

    ``stop_after`` ends the run after that many commits (a planned stop, to resume later).
    """
    for path in (tables.clean, tables.quarantine):
        _ensure(spark, path, _EVENT_SCHEMA)
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").parquet(_log_path(tables))

    done = committed_batches(spark, tables).agg(F.max("last_day")).first()[0]
    delivery_day = F.to_date("received_at")
    pending = raw.select(delivery_day.alias("d")).distinct()
    if done is not None:
        pending = pending.where(F.col("d") >= F.lit(done))
    days = [r["d"] for r in pending.orderBy("d").collect()]  # one small row per delivery day

    commits = 0
    for i in range(0, len(days), days_per_commit):
        run = days[i:i + days_per_commit]
        batch_id = (run[0] - EPOCH).days
        batch = raw.where((delivery_day >= F.lit(run[0])) & (delivery_day <= F.lit(run[-1])))
        store_events(batch, tables, batch_id, F.unix_date(delivery_day))
        spark.createDataFrame([(batch_id, run[0], run[-1])], _LOG_SCHEMA).write.mode("append").parquet(
            _log_path(tables)
        )
        commits += 1
        if stop_after is not None and commits >= stop_after:
            break
    return clean_table(spark, tables)
