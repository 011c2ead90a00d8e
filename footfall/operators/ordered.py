"""Operators over rows in a defined order: numbering, neighbours, lines and top-k.

Every ordering here is total (it ends in a unique key), so results do not depend on
how rows happen to be spread over tasks, and a recomputed task yields the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.tables import reliable_checkpoint


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


_PART = "_part"


def _join_slices(rows: DataFrame, table: DataFrame, slice_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to a per-slice ``table`` on the slice columns, NULL keys equal.

    The table's slice columns are renamed first, so the two sides never share a
    column name even though both come from the same scan."""
    renamed = table.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(slice_cols)],
                           *[c for c in table.columns if c not in slice_cols])
    cond = None
    for i, c in enumerate(slice_cols):
        term = F.col(c).eqNullSafe(F.col(f"_r{i}"))
        cond = term if cond is None else cond & term
    joined = rows.join(renamed, cond, how)
    return joined.drop(*[f"_r{i}" for i in range(len(slice_cols))])


class OrderedScan:
    """Rows sorted by ``keys`` then ``order``, spread over tasks by value ranges.

    A window keyed by user puts all of one user's rows into one task; an account
    holding a third of the rows would make that task a third of the job.  Here the
    rows are range-partitioned on the whole sort order, so a heavy key spans many
    tasks, and the sorted copy is stored (in the shared checkpoint folder) so every
    pass below sees the same split.  Each pass works on one (task, key) slice at a
    time, then repairs the slice edges through a table with one row per (task, key)
    slice, which grows with the number of tasks and keys, not with the rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence):
        self.keys = list(keys)
        self.order = _cols(order)
        sort_keys = [F.col(k).asc_nulls_last() for k in self.keys]
        stored = reliable_checkpoint(df.orderBy(*sort_keys, *self.order))
        self.rows = stored.withColumn(_PART, F.spark_partition_id())
        self.columns = df.columns
        self._slice = Window.partitionBy(_PART, *self.keys).orderBy(*self.order)
        self._across = Window.partitionBy(*self.keys).orderBy(_PART)

    def running_sum(self, value: Column, name: str, rows: DataFrame | None = None) -> DataFrame:
        """Every row with the sum of ``value`` over its key's rows up to and including it.

        ``rows`` may be any frame derived row for row from this scan (it keeps the
        task column), such as the output of ``neighbour``; it is not sorted again.
        """
        rows = self.rows if rows is None else rows
        upto = self._slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = rows.withColumn("_local", F.sum(value).over(upto))
        totals = rows.groupBy(_PART, *self.keys).agg(F.sum(value).alias("_total"))
        before = totals.select(
            _PART, *self.keys,
            F.coalesce(
                F.sum("_total").over(self._across.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_before"),
        )
        joined = _join_slices(local, before, [_PART, *self.keys])
        return joined.select(*rows.columns, (F.col("_local") + F.col("_before")).alias(name))

    def neighbour(self, carry: Sequence[str], name: str, offset: int = 1) -> DataFrame:
        """Every row with a struct of ``carry`` from the next (``offset=1``) or previous
        (``offset=-1``) row of its key, NULL at the key's end."""
        if offset not in (1, -1):
            raise ValueError("offset must be 1 or -1")
        fields = F.struct(*[F.col(c).alias(c) for c in carry])
        local = F.lead(fields) if offset == 1 else F.lag(fields)
        marked = (
            self.rows.withColumn(name, local.over(self._slice))
            .withColumn("_rn", F.row_number().over(self._slice))
            .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(_PART, *self.keys)))
        )
        first, last = F.col("_rn") == 1, F.col("_rn") == F.col("_cnt")
        # a slice's first row is the successor of the previous slice's last row
        handed, open_end = (first, last) if offset == 1 else (last, first)
        across = F.lead("_edge") if offset == 1 else F.lag("_edge")
        edges = marked.where(handed).select(_PART, *self.keys, fields.alias("_edge"))
        bridge = edges.select(_PART, *self.keys, across.over(self._across).alias("_bridge"))
        ends = marked.where(open_end)
        fixed = _join_slices(ends.drop(name), bridge, [_PART, *self.keys], "left").select(
            *self.columns, _PART, F.col("_bridge").alias(name)
        )
        inner = marked.where(~open_end).select(*self.columns, _PART, name)
        return inner.unionByName(fixed)


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "id") -> DataFrame:
    """Dense 1..n numbering of each key group's rows in ``order`` (a running count
    over an ``OrderedScan``, so one large group is numbered by many tasks)."""
    numbered = OrderedScan(df, keys, order).running_sum(F.lit(1), name)
    return numbered.select(*df.columns, F.col(name).cast("long").alias(name))


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Each row with the next row of its key group, as ``prefix``-named columns.

    The last row of a group has no successor and is dropped, so a group of n rows
    gives n - 1 pairs.  This is the offset self-join ``t1.id + 1 = t2.id`` written as
    one sorted pass over an ``OrderedScan``, without a join on the data.
    """
    paired = OrderedScan(df, keys, order).neighbour(carry, "_next", 1).where(F.col("_next").isNotNull())
    return paired.select(
        *df.columns, *[F.col("_next")[c].alias(prefix + c) for c in carry]
    )


def make_line(df: DataFrame, keys: Sequence[str], order: Sequence[str], point: str,
              name: str = "path") -> DataFrame:
    """One line per key group: its non-NULL points in ``order``, repeats kept.

    ``order`` columns sort ascending with NULLs last, then the next column, and so on.
    """
    sort_fields = []
    for i, c in enumerate(order):
        sort_fields.append(F.col(c).isNull().alias(f"_n{i}"))
        sort_fields.append(F.col(c).alias(f"_v{i}"))
    rows = df.select(
        *keys, F.struct(*sort_fields, F.col(point).alias("_p")).alias("_item")
    )
    return rows.groupBy(*keys).agg(
        F.transform(
            F.filter(F.sort_array(F.collect_list("_item")), lambda s: s["_p"].isNotNull()), lambda s: s["_p"]
        ).alias(name)
    )


def top_rows(df: DataFrame, order: Sequence, k: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order`` (a global top-k: each task keeps its own k
    best rows and only those are merged)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, k: int,
                  rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key group in ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
