"""One row per event from a feed that may deliver an event more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _delivery_order():
    """Deterministic tie-break between deliveries of one event: earliest delivery
    first, then the content itself, so a recomputed task always keeps the same row."""
    return [
        F.col("received_at").asc_nulls_last(),
        F.col("uid").asc_nulls_last(),
        F.col("poi").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("time").asc_nulls_last(),
        F.col("geom.x").asc_nulls_last(),
        F.col("geom.y").asc_nulls_last(),
    ]


def events_once(checkins: DataFrame) -> DataFrame:
    """Collapse re-deliveries: one row per ``checkin_id``, the earliest delivery.

    Plans as a shuffle on ``checkin_id`` with a map-side group limit, so each task
    ships at most one delivery per event; a hot event id costs one row, not all of
    its copies.
    """
    w = Window.partitionBy("checkin_id").orderBy(*_delivery_order())
    return (
        checkins.withColumn("_delivery", F.row_number().over(w))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """``DISTINCT`` on the given columns (all columns when none are given)."""
    return (df.select(*cols) if cols else df).distinct()
