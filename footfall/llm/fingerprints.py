"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on.  Where a phrase
begins depends only on a few symbols around it: after runs of one symbol are joined,
deterministic coin tossing turns each symbol into the position and value of the lowest bit
in which it differs from the one before.  Three rounds leave a handful of labels, no two
neighbours alike, and phrases begin at the labels' local maxima.  A phrase's name is a hash
of the names in it, so equal substrings have equal names inside, wherever they stand.

The fingerprint samples the names: the smallest ones of all levels, and those of the levels
with phrases of about 40 bytes and more.  The likeness of two fingerprints estimates the
share of names that the texts have in common, from the longer phrases if both texts have
enough of them.

NULL and empty texts have an empty fingerprint; two of these are alike, and unlike any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from footfall.llm.text_arrays import _powers, mixed, slices, text_bytes

LEVELS = 6
#: Names of phrases from this level on are the long ones.
LONG_LEVEL = 3
SAMPLE = 64
#: Fewer long names than this don't tell texts apart.
ENOUGH = 12

_NO_ID = np.iinfo(np.int64).min


def _tossed(names: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit position in which a symbol differs from the one before, plus its bit."""
    differ = names ^ before
    lowest = differ & (~differ + names.dtype.type(1))
    place = np.bitwise_count(lowest - names.dtype.type(1))
    return (place * np.uint8(2) + ((names & lowest) != 0)).astype(np.uint8)


def _before(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each symbol's left neighbour; a row's first symbol has its own complement."""
    shifted = np.empty_like(symbols)
    shifted[1:] = symbols[:-1]
    first = rows[:-1][np.diff(rows) > 0]
    shifted[first] = ~symbols[first]
    return shifted


def _phrases(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level and the rows' offsets in them."""
    first = np.zeros(names.size, bool)
    first[rows[:-1][np.diff(rows) > 0]] = True
    # runs of one symbol become one symbol that knows its length
    opens = first.copy()
    opens[0] = True
    opens[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(opens)
    if at.size < names.size:
        length = np.diff(np.append(at, names.size))
        names = np.where(length > 1, mixed(names[at] + length.astype(np.uint64)), names[at].astype(np.uint64))
        first, rows = first[at], np.searchsorted(at, rows)
    labels = names
    for _ in range(3):
        labels = _tossed(labels, _before(labels, rows))
    # a phrase begins at a row's first symbol and at each local maximum
    begins = first
    if labels.size > 2:
        begins[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    start = np.flatnonzero(begins)
    end = np.append(start[1:], names.size)
    up, down = _powers(1 << max(16, int(names.size + 1).bit_length()))
    sums = np.zeros(names.size + 1, np.uint64)
    np.cumsum(mixed(names.astype(np.uint64)) * up[:names.size], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64)), np.searchsorted(start, rows)


def phrase_names(texts: pa.Array, levels: int = LEVELS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the phrase names of all texts and the texts' offsets in them."""
    names, rows = text_bytes(texts)
    found = []
    for _ in range(levels):
        if names.size:
            names, rows = _phrases(names, rows)
        found.append((names.astype(np.uint64), rows))
    return found


def _sample(names: list[np.ndarray]) -> np.ndarray:
    """The smallest distinct names, as 32-bit numbers."""
    every = np.concatenate(names)
    if every.size > 4 * SAMPLE:
        # names are uniform, so few of them can be among the smallest
        limit = np.uint64(min(2**64 - 1, 2**64 * 4 * SAMPLE // every.size))
        some = np.unique(every[every < limit])
        every = some if some.size >= SAMPLE else every
    return (np.unique(every)[:SAMPLE] >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: pa.Array) -> list[str]:
    """A hexadecimal fingerprint for each text: its sample of all names, then of long ones."""
    found = []
    for start, end in slices(texts):
        levels = phrase_names(texts.slice(start, end - start))
        for row in range(end - start):
            own = [names[at[row]:at[row + 1]] for names, at in levels]
            if not own[0].size:
                found.append("")
                continue
            samples = _sample(own), _sample(own[LONG_LEVEL - 1:])
            found.append("-".join(s.astype(">u4").tobytes().hex() for s in samples))
    return found


def _overlap(a: str, b: str) -> float:
    x, y = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (a, b))
    smallest = sorted(x | y)[:SAMPLE] if max(len(x), len(y)) >= SAMPLE else x | y
    return sum(v in x and v in y for v in smallest) / len(smallest)


def likeness(a: str, b: str) -> float:
    """The estimated share of phrases that two fingerprinted texts have in common."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    (fine_a, long_a), (fine_b, long_b) = a.split("-"), b.split("-")
    return _overlap(long_a, long_b) if min(len(long_a), len(long_b)) >= 8 * ENOUGH else _overlap(fine_a, fine_b)


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts), pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    return _fingerprint(text.cast("string"))


def _in_slices(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) in slices of consecutive ids, sorted downwards in each.

    ``ahead`` marks the row that follows a slice's last one: a copy of the next slice's
    first row, and for the lowest slice of the very first."""
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / count for i in range(1, count + 1)]
    largest = docs.agg(F.max("id")).first()[0] or 0
    # where slices end; quantiles are doubles, so large ones may be no id
    ends = {min(int(q), largest) for q in docs.select("id").approxQuantile("id", steps, 0.2 / count)}
    tops = np.array(sorted(ends | {largest}), np.int64)

    @F.arrow_udf("int")
    def slice_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(tops, ids.to_numpy(zero_copy_only=False)).astype(np.int32))

    rows = docs.withColumn("slice", slice_of("id"))
    held = sorted(rows.groupBy("slice").agg(F.max("id").alias("top")).collect())
    above = {r["slice"]: following["slice"] for r, following in zip(held, held[1:] + held[:1])}
    after = rows.where(F.col("id").isin([r["top"] for r in held])).withColumn(
        "slice", F.get(F.array(*[F.lit(above.get(s, 0)) for s in range(len(tops))]), F.col("slice")))
    both = rows.withColumn("ahead", F.lit(False)).unionByName(after.withColumn("ahead", F.lit(True)))
    # a partition for each slice; hashing the few slice numbers would pile them up
    return both.repartitionById(count, "slice").sortWithinPartitions("slice", "ahead", F.desc("id"), "text")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints follow an edit: each text is compared with itself after its second
    half was overwritten by the beginning of the next text, and with that next text.

    The next text is that of the next smaller id, after the smallest that of the largest.
    Rows that share an id follow each other by text; NULL ids come last.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that still waits for the one after it: slice, id, text, fingerprint

        def pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal last
            prints = fingerprints(batch.column(1))
            found = []
            for id_, text, slice_, ahead, own in zip(*(batch.column(k).to_pylist() for k in range(4)), prints):
                if last and last[0] == slice_:
                    half = len(last[2]) // 2
                    found.append((last[1], len(last[2]), last[2][:len(last[2]) - half] + text[:half], last[3], likeness(last[3], own)))
                last = None if ahead else (slice_, id_, text, own)
            edited = fingerprints(pa.array([f[2] for f in found], pa.string()))
            return pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                pa.array([hashlib.sha256(f[2].encode()).hexdigest() for f in found], pa.string()),
                pa.array([f[3] for f in found], pa.string()), pa.array(edited, pa.string()),
                pa.array([likeness(f[3], e) for f, e in zip(found, edited)], pa.float64()),
                pa.array([f[4] for f in found], pa.float64()),
            ], ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        for batch in batches:
            for start, end in slices(batch.column(1)):
                yield pairs(batch.slice(start, end - start))

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID))).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = _in_slices(rows).select("id", "text", "slice", "ahead").mapInArrow(
        compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("id", F.when(F.col("id") != int(_NO_ID), F.col("id")))
