"""Friends near each other at the same time, against a plain comparison of all check-ins."""

import random

import numpy as np
from pyspark.sql import functions as F
from footfall.plans import social


def test_only_times_with_an_active_friend_go_on(spark):
    timed = spark.range(1000).select(F.col("id").alias("uid"), F.explode(F.array(F.lit(5).cast("long"), F.col("id") * 10 + 9000)).alias("bucket"))
    friends = spark.createDataFrame([(a, a + d) for a in range(990) for d in range(1, 10)], "aid long, bid long")
    got = social._shared_times(timed, friends)
    assert got.where("bucket != 5").isEmpty() and got.count() == 990 * 9
