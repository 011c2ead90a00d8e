"""Mixing sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 (all sources alike) and
1 (as they come) and normalised to a weight.  The exponent is found by bisection: it is
the smallest at which the mix is no more even than asked and no source is repeated more
often than allowed.  The weights are realised without random draws: a source is taken in
whole permutations of its documents and one part of a permutation, cut where its tokens
reach the source's budget.  Every copy of a document gets a block of the training run, and
every block holds the sources in about the target weights.

Only DataFrame functions are used.  No source is gathered in one task: the cut is found
from token sums over ranges of the permutation, then from the rows of the one range in
which it lies.

A document has one token for each word and one for its end, so empty and NULL texts can be
mixed too.  NULL sources form one source.  Copies of a document count as documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Ranges of each source's permutation whose tokens are summed before single rows are.
RANGES = 4096
#: Up to this many sources, their cuts are sent to every task.
BROADCAST_SOURCES = 100_000

_GRID = 32


def _mix_at(sources: DataFrame, exponents: list[float], budget: float | None) -> list[dict[str, float]]:
    """Entropy, most repeats, sum of powered shares and budget (as a multiple of all tokens)
    for each exponent, from one pass over the sources."""
    columns = [F.min("share").alias("least"), F.max("share").alias("most")]
    for i, a in enumerate(exponents):
        power = F.pow("share", F.lit(a))
        columns += [F.sum(power).alias(f"sum{i}"), F.sum(power * F.log("share")).alias(f"logs{i}")]
    row = sources.agg(*columns).first()
    found = []
    for i, a in enumerate(exponents):
        total = row[f"sum{i}"]
        times = budget or total * row["most"] ** (1 - a)
        found.append({"exponent": a, "entropy": math.log(total) - a * row[f"logs{i}"] / total,
                      "repeats": times * row["least"] ** (a - 1) / total, "sum": total, "budget": times})
    return found


def find_exponent(sources: DataFrame, evenness: float, max_repeats: float, budget: float | None = None) -> dict[str, float]:
    """The mix with the smallest allowed exponent, for ``sources`` with their ``share``.

    ``evenness`` sets the target entropy between that of the shares (0) and that of equal
    weights (1).  Where even the shares themselves break the repetition limit, because the
    budget is that large, they are the mix.
    """
    flat, natural = _mix_at(sources, [0.0, 1.0], budget)
    target = natural["entropy"] + evenness * (flat["entropy"] - natural["entropy"]) + 1e-12
    low, high, best = 0.0, 1.0, natural
    for _ in range(5):  # each pass cuts the interval into 32 parts
        mixes = _mix_at(sources, [low + (high - low) * i / _GRID for i in range(_GRID + 1)], budget)
        first = next((i for i, m in enumerate(mixes) if m["entropy"] <= target and m["repeats"] <= max_repeats + 1e-9), _GRID)
        best = mixes[first]
        if first == 0:
            break
        low, high = mixes[first - 1]["exponent"], best["exponent"]
    return best


def _cuts(rows: DataFrame, sources: DataFrame, mix: dict[str, float]) -> DataFrame:
    """For each source: ``repeats`` in all, and ``cut``, the last place of its part permutation."""
    total = sources.agg(F.sum("tokens")).first()[0]
    weight = F.pow("share", F.lit(mix["exponent"])) / F.lit(mix["sum"])
    planned = sources.select("source", (weight * F.lit(mix["budget"] * total) / F.col("tokens")).alias("repeats"), "tokens")
    # a repetition that is whole but for rounding has no part permutation
    whole = F.floor(F.col("repeats") + 1e-9)
    planned = planned.select("source", "repeats", whole.alias("whole"),
                             (F.greatest(F.col("repeats") - whole, F.lit(0.0)) * F.col("tokens")).alias("rest"))
    ranges = rows.groupBy("source", F.floor(F.col("place") * RANGES).alias("range")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("range"))
    crossed = (ranges.withColumn("upto", upto).join(planned, "source")
               .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest")))
               .select("source", "range", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    places = (rows.join(F.broadcast(crossed) if sources.count() <= BROADCAST_SOURCES else crossed, "source")
              .where(F.floor(F.col("place") * RANGES) == F.col("range"))
              .groupBy("source", "place", "range", "left").agg(F.sum("tokens").alias("tokens")))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    cut = (places.withColumn("running", running).groupBy("source", "range")
           .agg(F.max(F.when(F.col("running") <= F.col("left"), F.col("place"))).alias("last")))
    # without a fitting row in its range, a source is cut just below the range
    cut = cut.select("source", F.coalesce("last", F.col("range") / RANGES - 2.0 ** -53).alias("cut"))
    return planned.join(cut, "source", "left").select("source", "repeats", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut"))


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                evenness: float = 0.5, max_repeats: float = 4.0, budget: float | None = None,
                blocks: int = 100, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with ``tokens``, ``copies`` and ``blocks``.

    ``budget`` is the length of the run as a multiple of all tokens; by default it is the
    least at which every document is taken.  ``blocks`` lists the block of each copy.
    Columns of ``docs`` with one of the three names are replaced.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), source, F.lit(seed)), 11) * F.lit(2.0 ** -53)
    tokens = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1
    rows = stored(docs.select(source.alias("source"), tokens.alias("tokens"), place.alias("place")), "mix-rows")
    sums = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = rows.agg(F.sum("tokens")).first()[0]
    new = ["tokens", "copies", "blocks"]
    kept = [c for c in docs.columns if c not in new]
    if not total:
        return docs.limit(0).select(*kept, F.lit(0).cast("long").alias("tokens"), F.lit(0).alias("copies"),
                                    F.array().cast("array<int>").alias("blocks"))
    sources = stored(sums.withColumn("share", F.col("tokens") / F.lit(total)), "mix-sources")
    mix = find_exponent(sources, evenness, max_repeats, budget)
    cuts = stored(_cuts(rows, sources, mix), "mix-cuts").select(*[F.col(c).alias(f"_{c}") for c in ("source", "repeats", "whole", "cut")])
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    copies = (F.col("_whole") + (F.col("_place") <= F.col("_cut")).cast("int")).cast("int")
    block = lambda k: F.least(F.floor((k + F.col("_place")) / F.col("_repeats") * blocks), F.lit(blocks - 1)).cast("int")
    return (docs.join(cuts, source == F.col("_source")).withColumn("_place", place).withColumn("_copies", copies)
            .where("_copies > 0")
            .select(*kept, tokens.alias("tokens"), F.col("_copies").alias("copies"),
                    F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), block).alias("blocks")))
