"""Documents that share most of their word shingles, joined through parity sketches.

A document is the set of its distinct shingles.  Two documents link when their sets have a
Jaccard similarity of at least 3/4; then they differ in at most (|A| + |B|) / 7 shingles.

* **Sketches.** Shingles are XOR-hashed into bits: each flips one bit of the sketch.  The
  Hamming distance of two sketches never exceeds the number of shingles in which the sets
  differ, so a larger distance than allowed rules a pair out.
* **Rare shingles.** Linked sets share three quarters of the larger one, so with all
  shingles in one order, the first quarter of each set (and one more) has a shingle that is
  among the first of the other too.  Sets of fewer than 64 shingles meet in these.  Rare
  ones come first, so a phrase that many unlike documents share brings few together.
* **Pigeonholes.** The shingles of larger sets are dealt into parts, about two to four for
  each part, by size band, and a part is named by the XOR of all its shingles.  So few
  differences can't touch every part, and linked documents meet in a part that is equal in
  both.  Sets of up to 127 use all their parts; larger ones use 48 parts, of which a pair
  at the threshold has an equal one with a probability above 1 - 1e-8, and closer pairs sooner.
* **Verification.** Pairs that meet and whose sketches allow it are compared shingle by
  shingle.  The first pass tries one partner for each member of a part, which joins groups
  of near copies without listing their pairs.  The second pass tries every pair that is
  still in different groups, so no link between groups is missed.  Members of a large part
  are dealt into blocks: the first pass stays within small ones, the second takes each pair
  of blocks as a task's unit of work, without those inside the part's largest group.
* **Crowded parts.** A long notice makes parts equal in many documents that have little else
  in common.  The second pass doesn't compare the members of such a part.  They meet in
  their rare shingles instead, whatever their size, which brings all linked ones together.

Copies of a set are one node.  Rows that share an id count as one document.  Texts without
words, NULL texts and NULL ids link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.sorted_rows import SharedKeys
from footfall.llm.storage import stored
from footfall.llm.text_arrays import NOT_SPACE, mixed, slices, word_hashes
from footfall.operators.components import connected_components

SKETCH_BITS = 2048
PARTS = 48
#: Sets below this size meet in their rare shingles.
SMALL = 64
#: Counters for how common shingles are; those that share one count together.
COUNTERS = 1 << 20
#: Members of a part that look for a partner among each other in the first pass.
FIRST_BLOCK = 256
#: Members of a part that are compared with each other at a time in the second pass.
BLOCK = 4096
#: Pairs whose sketches are compared at a time.
PAIRS_AT_ONCE = 1 << 13
#: A part is crowded if its members have more than this many others outside their group, on average.
CROWD = 128
#: Up to this many documents are named to every task when their sets are read again.
BROADCAST_IDS = 2_000_000

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, at = word_hashes(texts, NOT_SPACE)
    shingles = words.copy()
    for k in range(1, min(size, words.size)):
        shingles[:-k] = shingles[:-k] * _MULTIPLIER + words[k:]
    shingles = mixed(shingles)
    found = []
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= size:
            found.append(np.unique(shingles[start:end - size + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for word in words[start:end]:
                whole = mixed(whole * _MULTIPLIER + word)
            found.append(whole)
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def sketch(shingles: np.ndarray) -> bytes:
    """The parity of the shingles that fall on each bit."""
    bits = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def part_names(shingles: np.ndarray) -> np.ndarray:
    """Names of the parts in which a set can meet larger ones, or any if it is large itself."""
    n, names = shingles.size, []
    if n < SMALL:
        bands = [SMALL]
    else:
        bands = [1 << (n.bit_length() - 1), 2 << (n.bit_length() - 1)]
    # the band above has partners for the largest sets only
    bands = [low for low in bands if 4 * n >= 3 * low]
    for low in bands:
        part = (shingles >> np.uint64(11)) % np.uint64(low // 2)
        chosen = part < PARTS
        order = np.argsort(part[chosen], kind="stable")
        part, tokens = part[chosen][order], shingles[chosen][order]
        if part.size:
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            names.append(mixed(np.bitwise_xor.reduceat(tokens, first) + part[first] * _MULTIPLIER + np.uint64(low)))
    return np.concatenate(names) if names else shingles[:0]


def rarest(sets: pa.Array, counts: np.ndarray) -> pa.Array:
    """The first quarter of each set, and one more, with its shingles from rare to common."""
    size = sets.value_lengths().to_numpy(zero_copy_only=False)
    shingles = sets.flatten().to_numpy()
    row = np.repeat(np.arange(size.size), size)
    order = np.lexsort((shingles, counts[shingles & (COUNTERS - 1)], row))
    wanted = np.minimum(size, size // 4 + 1)
    place = np.arange(shingles.size) - np.repeat(np.cumsum(size) - size, size)
    ends = np.append(0, np.cumsum(wanted)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[order][place < wanted[row]]))


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in ``sets`` (shingles)."""
    counter = F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("counter")
    found = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).count().toArrow()
    counts = np.zeros(COUNTERS, np.uint32)
    counts[found["counter"].to_numpy()] = np.minimum(found["count"].to_numpy(), 2**32 - 1)
    return counts


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text (id, text)."""
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            sets = [s.view(np.int64) for s in shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text its set's size, 128-bit name, sketch, part names and, if it is small, shingles."""
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            sets = shingle_sets(part.column(1))
            second = [mixed(s + np.uint64(1)) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([s.size for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in second], np.uint64).view(np.int64)),
                pa.array([sketch(s) for s in sets], pa.binary()),
                pa.array([part_names(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([s.view(np.int64) if s.size < SMALL else [] for s in sets], pa.list_(pa.int64())),
            ], ["id", "n", "high", "low", "sketch", "parts", "shingles"])


def _pairs(exhaustive: bool):
    """Pairs of members of a cell that may link, from rows sorted by cell.

    Without ``exhaustive`` each member gets one partner at most.  In a cell of two blocks,
    told apart by ``side``, only members of different ones are paired."""

    def may_link(rows, i, j):
        small, large = np.minimum(rows["n"][i], rows["n"][j]), np.maximum(rows["n"][i], rows["n"][j])
        fits = 4 * small >= 3 * large
        i, j = i[fits], j[fits]
        apart = (rows["component"][i] != rows["component"][j]) & ((rows["side"][i] != rows["side"][j]) | (rows["side"][i] == 0))
        i, j = i[apart], j[apart]
        near = np.zeros(i.size, bool)
        for at in range(0, i.size, PAIRS_AT_ONCE):
            a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
            distance = np.bitwise_count(rows["sketch"][a] ^ rows["sketch"][b]).sum(axis=1, dtype=np.int64)
            near[at:at + PAIRS_AT_ONCE] = 7 * distance <= rows["n"][a] + rows["n"][b]
        return i[near], j[near]

    def meet(rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cell = rows["cell"]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        group = np.repeat(first, np.diff(np.append(first, cell.size)))
        open_rows = np.arange(cell.size)
        if not exhaustive:
            rest = open_rows[group != open_rows]
            i, j = may_link(rows, rest, group[rest])
            yield i, j
            done = np.zeros(cell.size, bool)
            done[i] = True
            open_rows = open_rows[~done]
        step = 1
        while True:
            open_rows = open_rows[open_rows + step < cell.size]
            open_rows = open_rows[cell[open_rows] == cell[open_rows + step]]
            if not open_rows.size:
                return
            i, j = may_link(rows, open_rows, open_rows + step)
            yield i, j
            if not exhaustive:
                open_rows = np.setdiff1d(open_rows, i, assume_unique=True)
            step += 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
            rows = {c: table[c].to_numpy() for c in ("cell", "id", "n", "component", "side")}
            rows["sketch"] = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
            for i, j in meet(rows):
                if i.size:
                    a, b = rows["id"][i], rows["id"][j]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column(0).to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            if last or held and held[-1].column(0)[-1].as_py() != cell[0]:
                yield from pairs_of(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from pairs_of(pa.Table.from_batches(held))

    return search


def _shared(block: int):
    """The rows whose part has other members, from rows sorted by part, in blocks of a part's members."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, last, seen = SharedKeys("part"), None, 0

        def in_blocks(rows: pa.Table | None) -> Iterator[pa.RecordBatch]:
            nonlocal last, seen
            if not rows:
                return
            part = rows["part"].to_numpy()
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            place = np.arange(part.size) - np.repeat(first, np.diff(np.append(first, part.size)))
            if part[0] == last:
                place[part == last] += seen
            last, seen = part[-1], int(place[-1]) + 1
            yield from rows.append_column("block", pa.array(place // block)).combine_chunks().to_batches()

        for batch in batches:
            yield from in_blocks(shared.push(pa.Table.from_batches([batch])))
        yield from in_blocks(shared.rest())

    return search


def _less_crowded(docs: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(part, id, component)`` of ``members`` (part, id), with the rare shingles of their
    texts in place of crowded parts."""

    def grouped(rows: DataFrame) -> DataFrame:
        known = rows.join(groups.withColumnRenamed("node", "id"), "id", "left")
        return known.select("part", "id", F.coalesce("component", "id").alias("component"))

    placed = grouped(members)
    size = F.col("count").cast("double")
    crowded = placed.groupBy("part", "component").count().groupBy("part").agg(F.sum(size).alias("size"), F.sum(size * size).alias("within"))
    crowded = stored(crowded.where(F.col("size") * F.col("size") - F.col("within") > CROWD * F.col("size")).select("part"), "crowded-parts")
    ids = stored(placed.join(crowded, "part", "left_semi").select("id").distinct(), "crowded-documents")
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")
    counts = _shingle_counts(texts.mapInArrow(_sets, "id long, shingles array<long>"))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sets(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), rarest(batch.column(1), counts)], ["id", "shingles"])

    met = texts.mapInArrow(rare, "id long, shingles array<long>").select(F.explode("shingles").alias("shingle"), "id").distinct()
    met = met.select(F.xxhash64("shingle", F.lit("rare")).alias("part"), "id")
    return placed.join(crowded, "part", "left_anti").union(grouped(_in_blocks(met, BLOCK).select("part", "id")))


def _in_blocks(members: DataFrame, block: int) -> DataFrame:
    """``members`` (part, id) of parts with others, in blocks.

    Each part has an order of its own, so groups of near copies grow together across blocks."""
    order = members.repartition("part").sortWithinPartitions("part", F.xxhash64("part", "id"))
    return stored(order.mapInArrow(_shared(block), "part long, id long, block long"), "shared-parts")


def _block_pairs(members: DataFrame, block: int) -> DataFrame:
    """``members`` of parts with several groups, once for each cell in which they are compared.

    A small part is one cell.  In a larger one, each pair of blocks is a cell, except pairs
    within the part's largest group, whose members are linked already."""
    sizes = members.groupBy("part", "component").count().groupBy("part").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("main")).where("size > main.count")
    large = F.col("size") > block
    in_main = large & (F.col("component") == F.col("main.component"))
    blocks = lambda count: F.ceil(count / block)
    others = F.when(large, blocks(F.col("size") - F.col("main.count"))).otherwise(1)
    mains = F.when(large, blocks(F.col("main.count"))).otherwise(0)
    draw = F.xxhash64("part", "id")
    own = F.when(in_main, F.col("others") + F.pmod(draw, F.col("mains"))).otherwise(F.pmod(draw, F.col("others")))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    placed = members.join(sizes, "part").withColumns({"others": others, "mains": mains}).withColumns({"own": own, "last": last})
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "component",
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"))


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of at least 3/4."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())], ["id", "set"])

    @F.arrow_udf("boolean")
    def link(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = np.intersect1d(x, y, assume_unique=True).size
            found.append(100 * both >= 75 * (x.size + y.size - both))
        return pa.array(found, pa.bool_())

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    ids = F.broadcast(ids) if pairs.count() <= BROADCAST_IDS else ids
    read = stored(docs.join(ids, "id", "left_semi").mapInArrow(sets, "id long, set binary"), "shingle-sets")
    a, b = (read.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").where(link("set_a", "set_b")).select("a", "b").distinct()


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component)`` for each row of ``docs``: the size of its set and the
    smallest id that it reaches through links, its own included."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    profiles = stored(rows.mapInArrow(_profiles, "id long, n long, high long, low long, sketch binary, parts array<long>, shingles array<long>"), "profiles")
    known = profiles.where("id is not null and n > 0")
    sets = known.groupBy("high", "low").agg(F.min("id").alias("first"))
    copies = stored(known.select("id", "high", "low").join(sets, ["high", "low"]).select("id", "first"), "equal-sets")
    firsts = copies.where("id = first").select("id").distinct()
    nodes = known.join(firsts, "id", "left_semi").dropDuplicates(["id", "high", "low"])
    counts = _shingle_counts(known)

    @F.arrow_udf("array<long>")
    def rare(sets: pa.Array) -> pa.Array:
        return rarest(sets, counts)

    in_parts = nodes.select(F.explode(F.concat("parts", rare("shingles"))).alias("part"), "id")
    shared = _in_blocks(in_parts, FIRST_BLOCK)
    sketches = nodes.select("id", "n", "sketch")

    def candidates(members: DataFrame, exhaustive: bool) -> DataFrame:
        order = members.join(sketches, "id").select("cell", "id", "n", "sketch", "component", "side")
        order = order.repartition("cell").sortWithinPartitions("cell", "n", "id")
        return order.mapInArrow(_pairs(exhaustive), "a long, b long").distinct()

    blocks = shared.select(F.xxhash64("part", "block").alias("cell"), "id", F.col("id").alias("component"), F.lit(0).alias("side"))
    tried = stored(candidates(blocks, False), "tried-pairs")
    links = stored(_verified(rows, tried), "links")
    groups = stored(connected_components(links), "link-groups")
    members = stored(_less_crowded(rows, shared.select("part", "id"), groups), "open-parts")
    rest = stored(candidates(_block_pairs(members, BLOCK), True).join(tried, ["a", "b"], "left_anti"), "open-pairs")
    more = stored(_verified(rows, rest), "more-links")
    equal = copies.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    # the groups of the first pass connect the same documents as its links, with fewer edges
    found = groups.where("node != component").selectExpr("node a", "component b")
    final = connected_components(found.union(more).union(equal)).select(F.col("node").alias("id"), "component")
    return profiles.select("id", "n").join(stored(final, "similar-groups"), "id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one document of each group of near copies: the one
    with the smallest id.  Rows without an id stay."""
    others = link_documents(docs).where("component != id").select(F.col("id").alias("_other_id")).distinct()
    return docs.join(others, docs["doc_id"].cast("long") == others["_other_id"], "left_anti")
