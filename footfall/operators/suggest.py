"""The best items two steps away: those that most of a user's neighbours lead to.

Counting them means listing every path user -> neighbour -> item.  Items are numbered in
the order that breaks ties, and each neighbour's numbers travel to its users as one list,
so the paths themselves are only listed where a user's are counted.

A neighbour that many users have and that leads to many items would list every pair of
both, so such hubs are kept apart:

* paths through all other neighbours are listed and counted;
* a counted item that even the votes of all the user's hubs can't lift among the best is dropped;
* users with the same hubs share one list of what those hubs lead to, ranked once;
* a counted item gets its hubs' votes by looking itself up in that list;
* items that only hubs lead to are read from the top of the list, as far as it takes to pass
  everything the user knows or has counted already.  A user whose counted items have more votes
  than there are hubs reads none.

The result is exact, whatever the limit that makes a neighbour a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.ordered import sequence_number, top_per_group
from footfall.sources.tables import reliable_checkpoint

#: Paths that one task counts, about.
PATHS_PER_TASK = 1_000_000

_PAIR = ["user", "place"]


def _paths_through(links: DataFrame, onward: DataFrame) -> DataFrame:
    """The number of paths through each neighbour: ``via, paths``."""
    users = links.groupBy("via").agg(F.count("user").alias("_users"))
    items = onward.groupBy("via").agg(F.count("place").alias("_items"))
    return users.join(items, "via").select("via", (F.col("_users") * F.col("_items")).alias("paths"))


def _places(onward: DataFrame, weights: DataFrame | None) -> DataFrame:
    """The items that neighbours lead to, numbered in the order that breaks ties: ``item, place``."""
    items = onward.select("item").distinct()
    if weights is None:
        return sequence_number(items, [], ["item"], "place")
    weighed = items.join(weights, "item", "left").withColumn("weight", F.coalesce("weight", F.lit(0)))
    return sequence_number(weighed, [], [F.col("weight").desc(), "item"], "place").select("item", "place")


def _counted(links: DataFrame, onward: DataFrame, known: DataFrame, tasks: int) -> DataFrame:
    """Paths from each user to each item that the user doesn't know: ``user, place, common, n_hubs``.

    ``links`` have the user's number of hubs as ``n_hubs``."""
    lists = onward.groupBy("via").agg(F.collect_list("place").alias("places"))
    paths = links.join(lists, "via").select("user", "places", "n_hubs", F.lit(1).alias("path"))
    passed = known.select("user", F.array("place").alias("places"), F.lit(0).alias("n_hubs"), F.lit(None).cast("int").alias("path"))
    rows = paths.unionByName(passed).repartition(tasks, "user").select("user", F.explode("places").alias("place"), "n_hubs", "path")
    counts = rows.groupBy(*_PAIR).agg(F.count("path").alias("common"), F.count(F.lit(1)).alias("_rows"), F.max("n_hubs").alias("n_hubs"))
    return counts.where(F.col("common") == F.col("_rows")).drop("_rows")


def suggest(links: DataFrame, onward: DataFrame, known: DataFrame, k: int = 10,
            weights: DataFrame | None = None, max_paths: int = 1_000_000) -> DataFrame:
    """The ``k`` items that most of each user's neighbours lead to: ``user, rank, item, common``.

    ``links`` (``user, via``), ``onward`` (``via, item``) and ``known`` (``user, item``, what is
    never suggested) have distinct rows without NULLs, and are read several times.  Ties go to
    the larger ``weight`` in ``weights`` (``item, weight``), then to the smaller item.
    """
    places = reliable_checkpoint(_places(onward, weights))
    onward = reliable_checkpoint(onward.join(places, "item").select("via", "place"))
    known = reliable_checkpoint(known.join(places, "item").select(*_PAIR))
    order = [F.col("common").desc(), "place"]
    best = lambda rows: top_per_group(rows, ["user"], order, k).join(places, "place").select("user", "rank", "item", "common")

    through = reliable_checkpoint(_paths_through(links, onward))
    hubs, light = through.where(F.col("paths") > max_paths).select("via"), through.where(F.col("paths") <= max_paths)
    tasks = 1 + light.agg(F.coalesce(F.sum("paths"), F.lit(0))).first()[0] // PATHS_PER_TASK
    # neighbours with a list of at most max_paths items
    leads = onward.join(light, "via", "left_semi")
    if hubs.isEmpty():
        return best(_counted(links.withColumn("n_hubs", F.lit(0)), leads, known, tasks))

    own = links.join(hubs, "via", "left_semi").groupBy("user").agg(F.array_sort(F.collect_list("via")).alias("_via"))
    own = reliable_checkpoint(own.select("user", "_via", F.array_join("_via", ",").alias("hubs"), F.size("_via").alias("n_hubs")))
    others = links.join(hubs, "via", "left_anti").join(own.select("user", "n_hubs"), "user", "left")
    counted = _counted(others.withColumn("n_hubs", F.coalesce("n_hubs", F.lit(0))), leads, known, tasks)
    by_user = Window.partitionBy("user").orderBy(*order)
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.withColumn("_n", F.row_number().over(by_user)).withColumn("_least", F.nth_value("common", k).over(so_far))
    in_reach = (F.col("n_hubs") > 0) & (F.col("common") + F.col("n_hubs") >= F.col("_least"))
    counted = reliable_checkpoint(placed.where((F.col("_n") <= k) | in_reach).select(*_PAIR, "common", "_n"))

    reached = own.select("hubs", "_via").distinct().select("hubs", F.explode("_via").alias("via")).join(onward, "via")
    lists = reached.groupBy("hubs", "place").agg(F.count("via").alias("votes"))
    ranked = reliable_checkpoint(sequence_number(lists, ["hubs"], [F.col("votes").desc(), "place"], "position"))

    voted = counted.join(own.select("user", "hubs"), "user", "left").join(ranked.select("hubs", "place", "votes"), ["hubs", "place"], "left")
    # an item that only hubs lead to needs as many votes as the k-th counted one
    least = counted.where(F.col("_n") == k).select("user", F.col("common").alias("_least"))
    readers = own.join(least, "user", "left").withColumn("_least", F.coalesce("_least", F.lit(1))).where(F.col("n_hubs") >= F.col("_least"))
    passed = known.select("user").unionByName(counted.select("user")).groupBy("user").agg(F.count("user").alias("_passed"))
    length = ranked.groupBy("hubs").agg(F.max("position").alias("_length"))
    depth = F.least(F.col("_length"), k + F.coalesce("_passed", F.lit(0)))
    read = readers.select("user", "hubs", "_least").join(length, "hubs").join(passed, "user", "left").select(
        "user", "hubs", "_least", F.explode(F.sequence(F.lit(1).cast("long"), depth)).alias("position"))
    only_hubs = read.join(ranked, ["hubs", "position"]).where(F.col("votes") >= F.col("_least")).join(
        known, _PAIR, "left_anti").join(counted, _PAIR, "left_anti")
    return best(voted.select(*_PAIR, (F.col("common") + F.coalesce("votes", F.lit(0))).alias("common")).unionByName(
        only_hubs.select(*_PAIR, F.col("votes").alias("common"))))
