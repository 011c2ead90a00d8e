"""Repeated lines, removed from all documents but one.

Lines are known by the 128-bit hash of their key: the line without white space at its
ends and with A-Z lower-cased.  Spark counts the documents that hold each key; keys in
enough of them go into a sharded index.  Each shard is a minimal perfect hash (levels of
bit arrays in which each key finds a slot of its own) over compact arrays with the key's
fingerprint, its number of documents and the document that keeps it.  Documents look
their lines up in these arrays, in packed batches for each shard; lines are never joined
with lines.

A NULL or empty text is one empty line.  A repeated row counts as a document of its own.
Where rows share the largest id, all of them keep the line.  A NULL id is the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.text_arrays import mixed, slices

#: Keys of one shard of the index (about 2.5 MB).
SHARD_KEYS = 1 << 17
#: Shards that together stay below this many keys are sent to every executor.
BROADCAST_KEYS = 1 << 21

_NO_ID = np.iinfo(np.int64).min
_SHARD = "shard int, sizes array<long>, slots binary, fingerprints binary, documents binary, keepers binary"


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 16-byte key for each line, None where the line is too short to count."""
    keys = []
    for line in text.split(b"\n"):
        line = line.strip()
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line.lower()) if long else None)
    return keys


def _packed(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each text as (row, two 64-bit halves)."""
    rows, keys = [], []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if text:
            own = {k for k in line_keys(text, min_chars) if k}
            keys.extend(sorted(own))
            rows.extend([row] * len(own))
    return np.array(rows, np.int64), np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(level + 1))) % np.uint64(size)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, slot bits of all levels, and each key's number (0 to n - 1).

    A key takes its slot on the first level on which no other remaining key wants it; its
    number is the count of taken slots before that one.
    """
    sizes, bits, slot, base = [], [], np.zeros(len(keys), np.int64), 0
    rest = np.arange(len(keys))
    while rest.size:
        size = 64 * max(1, -(-2 * rest.size // 64))
        wanted = _slot(keys[rest], len(sizes), size).astype(np.int64)
        alone = np.bincount(wanted, minlength=size) == 1
        placed = alone[wanted]
        slot[rest[placed]] = base + wanted[placed]
        rest = rest[~placed]
        sizes.append(size)
        bits.append(alone)
        base += size
    taken = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, taken, (np.cumsum(taken) - 1)[slot] if len(keys) else slot


class Shard:
    """One shard of the index, ready for lookups."""

    def __init__(self, sizes, slots, fingerprints, documents, keepers):
        self.sizes = [int(x) for x in sizes]
        self.taken = np.unpackbits(np.frombuffer(slots, np.uint8)).astype(bool)
        self.number = np.cumsum(self.taken) - 1
        self.fingerprints = np.frombuffer(fingerprints, "<u8")
        self.documents = np.frombuffer(documents, "<i8")
        self.keepers = np.frombuffer(keepers, "<i8")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that the shard doesn't hold."""
        found, rest, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + _slot(keys[rest], level, size).astype(np.int64)
            here = self.taken[at]
            found[rest[here]] = self.number[at[here]]
            rest, base = rest[~here], base + size
        known = found >= 0
        found[known] = np.where(self.fingerprints[found[known]] == keys[known, 1], found[known], -1)
        return found


def build_index(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> tuple[DataFrame, int]:
    """The index over keys that at least ``min_docs`` documents hold, and its shard count.

    ``docs`` has the columns ``id`` and ``text``.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                rows, keys = _packed(part.column(1), min_chars)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)), pa.array(ids[rows].astype(np.int64))],
                    ["high", "low", "id"])

    counted = docs.mapInArrow(keys_of, "high long, low long, id long").groupBy("high", "low").agg(
        F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")).where(F.col("documents") >= min_docs)
    counted = stored(counted, "repeated-lines")
    shards = -(-counted.count() // SHARD_KEYS) or 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["high", "low"])
        keys = rows[["high", "low"]].to_numpy(np.int64).view(np.uint64)
        sizes, taken, number = perfect_hash(keys)
        order = np.argsort(number)
        column = lambda name: rows[name].to_numpy(np.int64)[order].tobytes()
        return pd.DataFrame({"shard": [key[0]], "sizes": [sizes], "slots": [np.packbits(taken).tobytes()],
                             "fingerprints": [column("low")], "documents": [column("documents")], "keepers": [column("keeper")]})

    sharded = counted.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    return stored(sharded.groupBy("shard").applyInPandas(build, _SHARD), "line-index"), shards


def _lines_to_drop(docs: DataFrame, index: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """``(id, lines)``: the keys that each document loses."""

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                rows, keys = _packed(part.column(1), min_chars)
                # the same residue as Spark's pmod of the signed number
                shard = np.mod(keys[:, 0].view(np.int64), shards)
                for s in np.unique(shard):
                    mine = shard == s
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([int(s)], pa.int32()), "ids": [ids[rows[mine]].tobytes()], "keys": [keys[mine].tobytes()]})

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shard = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != last:
                    last, shard = row["shard"], Shard(*(row[k] for k in ("sizes", "slots", "fingerprints", "documents", "keepers")))
                ids, keys = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["keys"], "<u8").reshape(-1, 2)
                found = shard.find(keys)
                lost = (found >= 0) & (shard.keepers[found] != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[lost]), pa.array(keys[lost, 0].view(np.int64))], ["id", "line"])

    packed = docs.mapInArrow(probes, "shard int, ids binary, keys binary")
    if shards * SHARD_KEYS <= BROADCAST_KEYS:
        # without a shuffle between packing and lookup, each task would hold a Python worker for either
        packed, index = stored(packed, "packed-lines"), F.broadcast(index)
    lost = packed.join(index, "shard").mapInArrow(lookup, "id long, line long")
    return lost.groupBy("id").agg(F.collect_set("line").alias("lines"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines cut from the text, and ``n_lines`` and ``n_dropped``.

    A line that at least ``min_docs`` documents hold stays only in the document with the
    largest id.  Lines under ``min_chars`` characters always stay.  Columns of ``docs``
    named like the two new ones are replaced.
    """

    def cut_slice(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for text, drop in zip(texts.cast(pa.binary()).to_pylist(), drops.to_pylist()):
            text = text or b""
            if not drop:
                kept.append(text)
                lines.append(text.count(b"\n") + 1)
                dropped.append(0)
                continue
            drop = set(drop)
            parts = text.split(b"\n")
            stay = [x for x, key in zip(parts, line_keys(text, min_chars))
                    if not key or int.from_bytes(key[:8], "little", signed=True) not in drop]
            kept.append(b"\n".join(stay))
            lines.append(len(parts))
            dropped.append(len(parts) - len(stay))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        # an empty batch still needs an array of the right type
        parts = [*slices(texts)] or [(0, 0)]
        return pa.concat_arrays([cut_slice(texts.slice(a, b - a), drops.slice(a, b - a)) for a, b in parts])

    key = F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID)))
    rows = docs.select(key.alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    index, shards = build_index(rows, min_docs, min_chars)
    drops = stored(_lines_to_drop(rows, index, shards, min_chars), "dropped-lines").select(
        F.col("id").alias("_line_id"), F.col("lines").alias("_lines"))
    # one way at every size: each document meets its own lines on its id
    result = docs.join(drops.hint("merge"), key == drops["_line_id"], "left").withColumn("_cut", cut(F.col(text_col).cast("string"), F.col("_lines")))
    plain = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    columns = [F.col("_cut.text").alias(text_col) if c == text_col else F.col(c) for c in docs.columns if c == text_col or c in plain]
    return result.select(*columns, "_cut.n_lines", "_cut.n_dropped")
