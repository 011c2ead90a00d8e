"""Date and clock-time column expressions.

Clock times arrive as text.  Only an exact ``HH:mm:ss`` (hour 00-23, minute and second
00-59) is a usable time; anything else (``7:05:00``, ``24:00:00``, a leading space,
an empty string, ``noon``) yields NULL hours, NULL timestamps and NULL durations
instead of an error, so one malformed row never aborts a job.

Durations are computed from the calendar day number and the clock fields, without
any time zone, so a daylight-saving change never shifts a wall-clock difference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact wall-clock time: hour 00-23, minute and second 00-59.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Part-of-day labels and the first hour of each; hours 0-11 are morning.
DAY_PARTS = [(0, "Morning"), (12, "Afternoon"), (16, "Evening"), (20, "Night")]

WEEKDAY = "Weekday"
WEEKEND = "Weekend"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_time(time) -> Column:
    """True for an exact ``HH:mm:ss`` time, false for a malformed one, NULL for NULL."""
    t = _col(time)
    return (F.length(t) == 8) & t.rlike(CLOCK_TIME_PATTERN)


def clock_hour(time) -> Column:
    """Hour of a well-formed time, else NULL."""
    t = _col(time)
    return F.when(is_clock_time(t), F.substring(t, 1, 2).cast("int"))


def clock_seconds(time) -> Column:
    """Seconds after midnight of a well-formed time, else NULL."""
    t = _col(time)
    return F.when(
        is_clock_time(t),
        F.substring(t, 1, 2).cast("int") * 3600
        + F.substring(t, 4, 2).cast("int") * 60
        + F.substring(t, 7, 2).cast("int"),
    )


def day_type(date) -> Column:
    """'Weekday' for Monday to Friday, else 'Weekend' (a NULL date is 'Weekend')."""
    return F.when(F.weekday(_col(date)) < 5, F.lit(WEEKDAY)).otherwise(F.lit(WEEKEND))


def day_part(hour) -> Column:
    """Morning (0-11), Afternoon (12-15), Evening (16-19), Night (20-23); NULL otherwise."""
    h = _col(hour)
    return (
        F.when((h >= 0) & (h <= 11), F.lit("Morning"))
        .when((h >= 12) & (h <= 15), F.lit("Afternoon"))
        .when((h >= 16) & (h <= 19), F.lit("Evening"))
        .when((h >= 20) & (h <= 23), F.lit("Night"))
    )


def concat_label(left, right, sep: str = "-") -> Column:
    """``left || sep || right``; NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def event_epoch_seconds(date, time) -> Column:
    """Zone-less seconds since 1970-01-01 00:00:00 of ``date`` at clock ``time``.

    NULL when the date is NULL or the time is not an exact ``HH:mm:ss``.
    """
    return F.unix_date(_col(date)).cast("long") * 86400 + clock_seconds(time)


def event_timestamp(date, time) -> Column:
    """``date`` plus a well-formed ``time`` as a TIMESTAMP_NTZ, else NULL."""
    d, t = _col(date), _col(time)
    return F.when(
        is_clock_time(t) & d.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d),
            F.month(d),
            F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("int"),
        ),
    )


def seconds_between(start, end) -> Column:
    """Seconds from one zone-less timestamp to another, whatever the session's time zone."""
    clock = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t).cast("double")
    start, end = _col(start), _col(end)
    return F.date_diff(end.cast("date"), start.cast("date")) * 86400 + clock(end) - clock(start)


def elapsed_minutes(start_seconds, end_seconds) -> Column:
    """End minus start, in fractional minutes."""
    return (_col(end_seconds) - _col(start_seconds)) / 60.0


def speed_kmh(km, minutes) -> Column:
    """Kilometres per hour; NULL when either input is NULL or the duration is zero."""
    return F.try_divide(_col(km), _col(minutes) / 60.0)


def week_start(date) -> Column:
    """The Monday on or before ``date``."""
    d = _col(date)
    return F.date_sub(d, F.weekday(d))
