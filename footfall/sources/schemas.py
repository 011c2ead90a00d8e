"""Declared schemas of the three raw inputs.

Reading with a declared schema (instead of trusting whatever a file says) makes a
mis-typed delivery fail at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
])

# parts -> closed rings (shell first, then holes) -> vertices
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT, True), True), True)

LINE = T.ArrayType(POINT, True)

CHECKINS = T.StructType([
    T.StructField("checkin_id", T.LongType(), True),
    T.StructField("uid", T.LongType(), True),
    T.StructField("poi", T.LongType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("time", T.StringType(), True),
    T.StructField("geom", POINT, True),
    T.StructField("received_at", T.TimestampNTZType(), True),
])

POLYGONS = T.StructType([
    T.StructField("osm_id", T.LongType(), True),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType(), True), True),
    T.StructField("way", MULTIPOLYGON, True),
])

FRIENDS = T.StructType([
    T.StructField("aid", T.LongType(), True),
    T.StructField("bid", T.LongType(), True),
])

# Columns of a check-in event, as carried through every analysis (no delivery time).
EVENT_COLUMNS = ["checkin_id", "uid", "poi", "date", "time", "geom"]
