"""Connected components of a graph of any shape, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.tables import scratch_table


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; a component is named
    after its smallest node.

    Each pass hangs a node's larger neighbours, then its smaller ones, on the smallest
    neighbour.  Paths halve in each pass, so long chains need few of them, and the passes
    end when nothing changes; there is no limit on their number.  NULL ends and loops are
    ignored.
    """
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = scratch_table(pairs.distinct(), "components")
    before = _state(stars.rows)
    while True:
        # larger neighbours of a node move to the smallest node that it sees
        both = stars.rows.union(stars.rows.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        hung = scratch_table(large, "components")
        # a node and its smaller neighbours move to the smallest of them
        least = hung.rows.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        small = hung.rows.join(least, F.col("a") == F.col("u"))
        small = small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()
        after = scratch_table(small, "components")
        hung.drop()
        stars.drop()
        stars, now = after, _state(after.rows)
        if now == before:
            break
        before = now
    roots = stars.rows.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
