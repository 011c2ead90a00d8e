"""Ordered scans against sorted Python lists, with one key holding most rows.

Partition coalescing is switched off here so the heavy key really is spread over
several tasks and the slice-edge repair is exercised.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.operators.ordered import OrderedScan, consecutive_pairs, sequence_number


@pytest.fixture(scope="module")
def skewed(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 30), rng.randint(0, 500), i) for i in range(8000)]
    rows += [(None, 5, 8000), (None, 3, 8001), (2, None, 8002)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    groups = defaultdict(list)
    for k, t, i in rows:
        # ascending time with NULL last, then id, as the scans below order
        groups[k].append((t is None, t or 0, i))
    ordered = {k: [i for _, _, i in sorted(v)] for k, v in groups.items()}
    yield df, ordered
    spark.conf.set(key, before)



def _order():
    return [F.col("t").asc_nulls_last(), F.col("id").asc()]


def test_heavy_key_spans_several_tasks(skewed):
    df, _ = skewed
    scan = OrderedScan(df, ["k"], _order())
    assert scan.rows.where("k = 1").select("_part").distinct().count() > 1


def test_sequence_numbers_run_across_task_edges(skewed):
    df, ordered = skewed
    want = {i: n for ids in ordered.values() for n, i in enumerate(ids, 1)}
    got = {r["id"]: r["n"] for r in sequence_number(df, ["k"], _order(), "n").collect()}
    assert got == want


def test_next_rows_cross_task_edges(skewed):
    df, ordered = skewed
    want = {a: b for ids in ordered.values() for a, b in zip(ids, ids[1:])}
    got = {r["id"]: r["next_id"] for r in consecutive_pairs(df, ["k"], _order(), ["id"]).collect()}
    assert got == want


def test_previous_rows_cross_task_edges(skewed):
    df, ordered = skewed
    want = {}
    for ids in ordered.values():
        want[ids[0]] = None
        want.update({b: a for a, b in zip(ids, ids[1:])})
    scan = OrderedScan(df, ["k"], _order())
    got = {r["id"]: r["p"]["id"] if r["p"] else None for r in scan.neighbour(["id"], "p", -1).collect()}
    assert got == want


def test_running_sums_cross_task_edges(skewed):
    df, ordered = skewed
    want = {}
    for ids in ordered.values():
        total = 0
        for i in ids:
            total += i
            want[i] = total
    got = {r["id"]: r["s"] for r in OrderedScan(df, ["k"], _order()).running_sum(F.col("id"), "s").collect()}
    assert got == want
