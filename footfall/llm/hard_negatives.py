"""Hard negatives for contrastive training, from exact integer products.

For an anchor, a positive is one of the most similar rows with its label, and a hard negative
is a row of another label that is almost, but not quite, as similar as the positive.

Vectors are scaled to integers, so scores are exact and ties are real.  All anchors meet all
rows, in blocks: rows are dealt to blocks by a hash of their id, anchors to sections, and each
task scores one section against one block.  Within a task several rows are packed into one
wide integer for each component: their components are shifted to be positive and put into
fields that are wide enough for a whole product.  Multiplying that integer by the anchor's
component multiplies all its fields at once, and the sums are taken apart again at the end.
Packed integers stay below 2**53, where double-precision matrix products are exact; vectors
too large for that take the same way through Python's unbounded integers.

A task returns only its best rows for each anchor, so what is shuffled afterwards grows with
the anchors and blocks, not with the pairs.

Rows without id or label, and rows whose vector is NULL or has a NULL, NaN or infinite
component, take no part.  A shorter vector counts as if it ended in zeros.  Rows that repeat
an id count once, by their smallest label and vector.  Empty tables give no rows.  Scores
beyond 64 bits count as the nearest 64-bit number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block and anchors in a section, about.
BLOCK_ROWS, SECTION_ROWS = 16_384, 16_384
#: Blocks at least, so that small tables use all cores too.
MIN_BLOCKS = 48
#: Scores held at a time.
TILE = 2_000_000
#: Integers up to here are exact in double precision.
EXACT_BITS = 53
#: Rows with a component beyond this are packed apart, so they don't widen the others' fields.
ORDINARY = 1 << 12

_LONG = np.iinfo(np.int64)
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


@dataclass
class Vectors:
    """Rows of integer vectors, ordered by id."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    rows: np.ndarray  # of the table they come from

    def take(self, at: np.ndarray) -> Vectors:
        return Vectors(self.ids[at], self.labels[at], self.values[at], self.rows[at])


def read_vectors(table: pa.Table, scale: int) -> Vectors:
    """The usable rows of a table with ``id``, ``label`` and ``vector``."""
    vectors = table["vector"].combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    size = np.nan_to_num(np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    width = int(size.max(initial=0))
    values = np.zeros((len(size), width))
    values[np.arange(width) < size[:, None]] = flat
    usable = np.isfinite(values).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False)
    for column in ("id", "label"):
        usable &= table[column].is_valid().to_numpy()
    rows = np.flatnonzero(usable)
    values = np.floor(values[rows] * scale)
    ids, labels = (table[c].fill_null(0).to_numpy()[rows] for c in ("id", "label"))
    order = np.lexsort((labels, ids))
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*values.T[::-1], labels, ids))
    first = np.ones(len(order), bool)
    first[1:] = ids[order][1:] != ids[order][:-1]
    order = order[first]
    return Vectors(ids[order], labels[order], values[order], rows[order])


def _whole(values: np.ndarray) -> np.ndarray:
    """Doubles that hold integers, as Python's integers."""
    return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner products of all anchors with all rows, through packed integers."""
    width = rows.shape[1]
    if not (len(anchors) and len(rows) and width):
        return np.zeros((len(anchors), len(rows)), np.int64)
    down_a, down_r = (max(0, -int(x.min())) for x in (anchors, rows))
    largest = width * (int(anchors.max()) + down_a) * (int(rows.max()) + down_r)
    bits = max(1, largest.bit_length())
    if bits > EXACT_BITS:
        anchors, rows = _whole(anchors), _whole(rows)
    fields = max(1, EXACT_BITS // bits)
    a, r = anchors + down_a, rows + down_r
    each = -(-len(rows) // fields)
    wide = r[:each].copy()
    for field in range(1, fields):
        part = r[field * each:(field + 1) * each]
        wide[:len(part)] += part * (1 << (field * bits))
    sums = a.dot(wide.T)
    if bits <= EXACT_BITS:
        sums = sums.astype(np.int64)
    parts = [(sums >> (field * bits)) & ((1 << bits) - 1) for field in range(fields)]
    found = np.concatenate(parts, axis=1)[:, :len(rows)]
    # (x + p)(y + q) summed is xy + q sum(x) + p sum(y) + n p q
    kind = object if bits > EXACT_BITS else np.int64
    found = found - (down_r * anchors.sum(axis=1).astype(kind))[:, None] - (down_a * rows.sum(axis=1).astype(kind))[None, :] - width * down_a * down_r
    return found if kind is np.int64 else np.clip(found, _LONG.min + 1, _LONG.max).astype(np.int64)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of vectors of any size and length."""
    width = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :width], rows[:, :width]
    found = np.zeros((len(anchors), len(rows)), np.int64)
    large = [np.abs(x).max(axis=1, initial=0) > ORDINARY for x in (anchors, rows)]
    for some in (np.flatnonzero(large[0]), np.flatnonzero(~large[0])):
        for others in (np.flatnonzero(large[1]), np.flatnonzero(~large[1])):
            if len(some) and len(others):
                found[np.ix_(some, others)] = packed_products(anchors[some], rows[others])
    return found


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``k`` ranks the lines that have one, and its column; ties go to the first column."""
    left = np.where(allowed, scores, _LONG.min)
    for _ in range(min(k, scores.shape[1])):
        column = left.argmax(axis=1)
        line = np.arange(len(left))
        has = left[line, column] > _LONG.min
        if not has.any():
            return
        yield line[has], column[has]
        left[line, column] = _LONG.min


def _found(anchor: np.ndarray, positive: np.ndarray, positive_score: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"anchor_id": anchor, "positive_id": positive, "positive_score": positive_score, "id": ids, "score": scores})


def _tiles(anchors: Vectors, rows: Vectors) -> Iterator[tuple[Vectors, np.ndarray]]:
    step = max(1, TILE // max(1, len(rows.ids)))
    for start in range(0, len(anchors.ids) if len(rows.ids) else 0, step):
        some = anchors.take(np.arange(start, min(start + step, len(anchors.ids))))
        yield some, products(some.values, rows.values)


def _score_blocks(anchors: DataFrame, rows: DataFrame, blocks: int, sections: int,
                  pick: Callable[[pa.Table, pa.Table], list[pa.Table]]) -> DataFrame:
    """What ``pick`` returns for every section of anchors and every block of rows."""
    dealt = lambda df, n: F.pmod(F.xxhash64(F.col("id")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("section", dealt(anchors, sections)).withColumn("block", every(blocks))
    # anchors are rows too: new names for the columns keep the two sides apart
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumn("block", dealt(rows, blocks)).withColumn("section", every(sections))

    def score(one: pa.Table, other: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64)
        return pa.concat_tables([_found(*[empty] * 5), *pick(one, other)])

    keys = ("section", "block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, _FOUND)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of ``anchors``, which are rows of ``vectors`` (``id``, ``label``, ``vector``).

    Each anchor is paired with its ``positives`` most similar other rows of the same label.  For
    each pair the result has the ``negatives`` most similar rows of other labels whose score is
    between ``least`` and ``most`` percent of the positive's, as ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.  Ties go to the smaller id.
    """
    fields = ["id", "label", "vector"]
    rows, anchors = vectors.select(*fields), anchors.select(*fields)
    blocks = max(MIN_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    sections = max(1, -(-anchors.count() // SECTION_ROWS))

    def nearest(one: pa.Table, other: pa.Table) -> list[pa.Table]:
        found, others = [], read_vectors(other, scale)
        for some, scores in _tiles(read_vectors(one, scale), others):
            allowed = (some.labels[:, None] == others.labels) & (some.ids[:, None] != others.ids)
            for line, column in best(scores, allowed, positives):
                none = np.zeros(len(line), np.int64)
                found.append(_found(some.ids[line], none, none, others.ids[column], scores[line, column]))
        return found

    order = [F.col("score").desc(), F.col("id")]
    ranked = lambda df, keys, k: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    pairs = ranked(_score_blocks(anchors, rows, blocks, sections, nearest), ["anchor_id"], positives)
    chosen = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("positives"))

    def hard(one: pa.Table, other: pa.Table) -> list[pa.Table]:
        found, others, all_anchors = [], read_vectors(other, scale), read_vectors(one, scale)
        wanted = one["positives"].to_pylist()
        for some, scores in _tiles(all_anchors, others):
            differs = some.labels[:, None] != others.labels
            own = [wanted[row] for row in some.rows]
            for n in range(positives):
                has = np.flatnonzero([len(x) > n for x in own])
                pair = [(own[i][n]["id"], own[i][n]["score"]) for i in has]
                if not pair:
                    break
                positive, score = (np.array(x, np.int64) for x in zip(*pair))
                # whole bounds: 100 x >= least * score and 100 x <= most * score
                low, high = (np.array([x for x in bound], np.int64)[:, None] for bound in (
                    [-(-least * s // 100) for _, s in pair], [most * s // 100 for _, s in pair]))
                near = scores[has]
                for line, column in best(near, differs[has] & (near >= low) & (near <= high), negatives):
                    found.append(_found(some.ids[has][line], positive[line], score[line], others.ids[column], near[line, column]))
        return found

    mined = _score_blocks(anchors.join(chosen.hint("merge"), "id"), rows, blocks, sections, hard)
    return ranked(mined, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
