"""Stay detection: runs of one user's same-day check-ins that stay near their start.

A stay starts at a check-in and extends over the following ones while each lies within
``radius_m`` of the stay's first check-in, so each step depends on where the current
stay began.  Spark brings each user-day together and sorts it; Python then takes the days
batch by batch, and all days of a batch take their steps at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.geodesic import vincenty_metres
from footfall.functions.geometry import has_coordinates
from footfall.functions.temporal import clock_seconds, is_clock_time

# Ship this module's functions to Python workers by value (see footfall.functions.geodesic).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOUND_SCHEMA = "uid long, _day int, first_checkin_id long, n_checkins long, _from int, _to int, x double, y double"


def _batch_stays(rows: pd.DataFrame, radius_m: float, min_seconds: int) -> pd.DataFrame:
    """All stays in whole user-days, which come in order.

    All user-days advance together: each looks from the start of its current stay over the next
    few check-ins, twice as many whenever they all belong to the stay."""
    uid, day, secs = (rows[c].to_numpy() for c in ("uid", "_day", "_s"))
    xs, ys = rows["x"].to_numpy(float), rows["y"].to_numpy(float)
    n = len(rows)
    first = np.flatnonzero(np.r_[True, (uid[1:] != uid[:-1]) | (day[1:] != day[:-1])]) if n else np.empty(0, np.int64)
    stop = np.append(first[1:], n)[: len(first)]
    begin, seen, width = first, first + 1, np.ones(len(first), np.int64)
    begins, ends = [], []
    while True:
        # what is left of a day may be too short for a stay
        long = (begin < stop) & (secs[stop - 1] - secs[np.minimum(begin, n - 1)] >= min_seconds)
        begin, seen, stop, width = begin[long], seen[long], stop[long], width[long]
        if not len(begin):
            break
        look = np.minimum(width, stop - seen)
        offset = np.cumsum(look) - look
        at = np.repeat(seen - offset, look) + np.arange(look.sum())
        anchor = np.repeat(begin, look)
        beyond = ~(vincenty_metres(xs[anchor], ys[anchor], xs[at], ys[at]) <= radius_m)
        end = seen + look
        owner = np.repeat(np.arange(len(begin)), look)[beyond]
        np.minimum.at(end, owner, at[beyond])
        ended = (end < seen + look) | (end == stop)
        begins.append(begin[ended])
        ends.append(end[ended])
        begin, seen, width = np.where(ended, end, begin), np.where(ended, end + 1, end), np.where(ended, 1, 2 * width)
    a, b = (np.concatenate(v) if v else np.empty(0, np.int64) for v in (begins, ends))
    kept = secs[b - 1] - secs[a] >= min_seconds
    a, b = a[kept], b[kept]
    mean = lambda v: np.array([v[i:j].mean() for i, j in zip(a, b)], dtype=float)
    return pd.DataFrame({"uid": uid[a], "_day": day[a], "first_checkin_id": rows["checkin_id"].to_numpy()[a], "n_checkins": b - a,
                         "_from": secs[a], "_to": secs[b - 1], "x": mean(xs), "y": mean(ys)})


def _stays(batches: Iterator[pd.DataFrame], radius_m: float, min_seconds: int) -> Iterator[pd.DataFrame]:
    """Stays of rows ordered by user-day; a day that a batch cuts waits for its other rows."""
    waiting: list[pd.DataFrame] = []
    for rows in batches:
        if rows.empty:
            continue
        uid, day = rows["uid"].to_numpy(), rows["_day"].to_numpy()
        if waiting and (waiting[0]["uid"].iloc[0], waiting[0]["_day"].iloc[0]) == (uid[-1], day[-1]):
            waiting.append(rows)  # still the same day
            continue
        last = int(np.flatnonzero((uid == uid[-1]) & (day == day[-1]))[0])
        yield _batch_stays(pd.concat([*waiting, rows.iloc[:last]], ignore_index=True), radius_m, min_seconds)
        waiting = [rows.iloc[last:]]
    if waiting:
        yield _batch_stays(pd.concat(waiting, ignore_index=True), radius_m, min_seconds)


def _clock(seconds: str) -> Column:
    """``HH:mm:ss`` of seconds after midnight."""
    s = F.col(seconds)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def stay_points(events: DataFrame, radius_m: float = 200.0, min_minutes: float = 20.0,
                buckets: int | None = None) -> DataFrame:
    """Stays of at least ``min_minutes`` within ``radius_m`` of their first check-in.

    User-days are dealt to ``buckets`` tasks (default: the shuffle partition count), and
    each task reads its own in order, a batch at a time; a user-day is never split.
    """
    usable = events.where(
        F.col("uid").isNotNull() & F.col("date").isNotNull() & has_coordinates("geom") & is_clock_time("time")
    ).select(
        "uid", F.unix_date("date").alias("_day"), "checkin_id", clock_seconds("time").alias("_s"),
        F.col("geom.x").alias("x"), F.col("geom.y").alias("y"),
    )
    min_seconds = int(min_minutes * 60)
    dealt = usable.repartition(buckets, "uid", "_day") if buckets else usable.repartition("uid", "_day")
    found = dealt.sortWithinPartitions("uid", "_day", "_s", "checkin_id").mapInPandas(
        lambda batches: _stays(batches, radius_m, min_seconds), _FOUND_SCHEMA)
    return found.select(
        "uid", F.date_from_unix_date("_day").alias("date"), "first_checkin_id", "n_checkins",
        _clock("_from").alias("start_time"), _clock("_to").alias("end_time"), F.struct("x", "y").alias("centre"))
