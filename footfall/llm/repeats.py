"""Long byte strings that occur more than once in a corpus.

A byte is a repeat if a string of ``length`` bytes covers it that also begins anywhere else,
in the same text or another.  The texts are parsed as for a run-length index of repetitive
text: each window of ``length`` bytes chooses an anchor, the block of bytes in it with the
smallest hash.  Equal windows choose the same anchor, so only windows with equal anchors are
ever compared, and neighbouring windows share their anchor and form a phrase.

* Phrases that are equal as a whole repeat as a whole: the inside of every copied passage.
* Where an anchor occurs in different phrases, at the edges of copied passages, the windows
  of one of each of these phrases are parsed again with anchors almost as long as a window.
  Only the few windows whose long anchors still occur in different phrases are compared
  one by one.

All comparisons are sorts and neighbour checks over narrow rows, so a passage in every
document is no group that a task must hold.  Windows never cross texts.  NULL texts are
empty; texts shorter than a window have no repeats.  Repeated rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.sorted_rows import SharedKeys
from footfall.llm.storage import stored
from footfall.llm.text_arrays import SpanHashes, slices, text_bytes

#: Bytes of an anchor: long enough to be rare, short enough for many windows to share it.
ANCHOR = 64
#: Bytes by which a window exceeds its anchor when the edges of passages are parsed.
EDGE = 20
#: Up to this many spans of all documents are sent to every task (about 40 MB).
BROADCAST_SPANS = 1_000_000

_PLACE_BITS = np.uint64(30)


def phrases(texts: pa.Array, length: int, anchor: int, spans: pa.Array | None = None) -> dict[str, np.ndarray]:
    """The phrases of all texts: ``row``, first and last window (``first``, ``last``, counted in
    the text), and the hashes of the ``anchor`` and of the whole ``phrase``.

    ``spans`` lists the windows to parse of each text; without it all are."""
    data, rows = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if data.size < length:
        return dict.fromkeys(("row", "first", "last", "anchor", "phrase"), none)
    hashes = SpanHashes(data)
    at = np.arange(data.size - anchor + 1)
    # the hash above the place, so that the smallest is also the first of equals
    least = (hashes.of(at, at + anchor) >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    width, reach = length - anchor + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:least.size - (width - reach)], least[width - reach:])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(rows)
    inside = np.repeat(rows[1:] - length, sizes)[:place.size] >= np.arange(place.size)
    if spans is not None:
        base = np.repeat(rows[:-1], spans.value_lengths().to_numpy())
        depth = np.zeros(inside.size + 1, np.int32)
        np.add.at(depth, base + spans.flatten().field("first").to_numpy(), 1)
        np.add.at(depth, base + spans.flatten().field("last").to_numpy() + 1, -1)
        inside &= np.cumsum(depth[:-1]) > 0
    windows = np.flatnonzero(inside)
    if not windows.size:
        return dict.fromkeys(("row", "first", "last", "anchor", "phrase"), none)
    anchors = place[windows]
    opens = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)))
    first, last = windows[opens], windows[np.append(opens[1:], windows.size) - 1]
    anchors = anchors[opens]
    row = np.searchsorted(rows, first, side="right") - 1
    return {"row": row, "first": first - rows[row], "last": last - rows[row],
            "anchor": hashes.of(anchors, anchors + anchor).view(np.int64), "phrase": hashes.of(first, last + length).view(np.int64)}


def _parsed(length: int, anchor: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                found = phrases(part.column(1), length, anchor, part.column(2) if part.num_columns > 2 else None)
                doc = part.column(0).to_numpy()[found["row"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"]), pa.array(found["phrase"]), pa.array(doc),
                     pa.array(found["first"].astype(np.int32)), pa.array(found["last"].astype(np.int32))],
                    ["anchor", "phrase", "doc", "first", "last"])

    return parse


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From phrases sorted by anchor and phrase: those that repeat as a whole, and one of each
    of the phrases (``open``) that share an anchor but differ."""
    whole, mixed = SharedKeys("phrase"), SharedKeys("anchor")
    before = None

    def marked(rows: pa.Table | None, is_open: bool) -> Iterator[pa.RecordBatch]:
        if rows is not None and rows.num_rows:
            rows = rows.select(["doc", "first", "last"])
            yield from rows.append_column("open", pa.array(np.full(rows.num_rows, is_open))).combine_chunks().to_batches()

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not rows.num_rows:
            continue
        yield from marked(whole.push(rows), False)
        phrase = rows["phrase"].to_numpy()
        new = np.append(before is None or phrase[0] != before, phrase[1:] != phrase[:-1])
        before = phrase[-1]
        yield from marked(mixed.push(rows.take(pa.array(np.flatnonzero(new)))), True)
    yield from marked(whole.rest(), False)
    yield from marked(mixed.rest(), True)


def _windows(length: int):
    """The hashes of all windows in the open phrases of each text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                data, rows = text_bytes(part.column(1))
                places, docs = [], []
                for row, (doc, spans) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist())):
                    for span in spans:
                        places.append(np.arange(span["first"], span["last"] + 1) + rows[row])
                        docs.append((doc, rows[row], places[-1].size))
                at = np.concatenate(places)
                doc, base = (np.repeat(np.array([d[k] for d in docs], np.int64), [d[2] for d in docs]) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(SpanHashes(data).of(at, at + length).view(np.int64)), pa.array(doc), pa.array((at - base).astype(np.int32))],
                    ["window", "doc", "first"])

    return hashed


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shared = SharedKeys("window")
    for batch in batches:
        yield from shared.push(pa.Table.from_batches([batch])).select(["doc", "first"]).combine_chunks().to_batches()
    if shared.rest() is not None:
        yield from shared.rest().select(["doc", "first"]).to_batches()


def _by_doc(spans: DataFrame, name: str) -> DataFrame:
    """The spans (doc, first, last) of each document without overlaps, stored; sent to every task if they are few."""

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def joined(lists: pa.Array) -> pa.Array:
        merged = []
        for own in lists:
            first, last = (own.values.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(first, kind="stable")
            first, reach = first[order], np.maximum.accumulate(last[order])
            opens = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1))
            ends = reach[np.append(opens[1:], first.size) - 1]
            merged.append([{"first": a, "last": b} for a, b in zip(first[opens].tolist(), ends.tolist())])
        return pa.array(merged, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    lists = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    kept = stored(lists.select("doc", joined("spans").alias("spans")), name)
    total = kept.agg(F.sum(F.size("spans"))).first()[0] or 0
    return F.broadcast(kept) if total <= BROADCAST_SPANS else kept


def cut_repeats(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Columns of ``docs`` with one of these names are replaced."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # rows with the same columns have the same name, and the same repeats
    name = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map" not in kind])
    texts = docs.select(name.alias("doc"), text.alias("text"))

    def compared(rows: DataFrame, anchor: int) -> DataFrame:
        parsed = rows.mapInArrow(_parsed(length, anchor), "anchor long, phrase long, doc long, first int, last int")
        ordered = parsed.repartition("anchor").sortWithinPartitions("anchor", "phrase")
        return stored(ordered.mapInArrow(_compared, "doc long, first int, last int, open boolean"), "phrases")

    def opened(phrases: DataFrame) -> DataFrame:
        spans = _by_doc(phrases.where("open"), "open-phrases")
        return texts.join(spans, "doc").select("doc", "text", "spans")

    inner = compared(texts, ANCHOR)
    edges = compared(opened(inner), length - EDGE)
    windows = opened(edges).mapInArrow(_windows(length), "window long, doc long, first int").repartition("window").sortWithinPartitions("window")
    single = windows.mapInArrow(_repeated_windows, "doc long, first int").select("doc", "first", F.col("first").alias("last"))
    whole = inner.union(edges).where("not open").select("doc", "first", "last")
    found = _by_doc(whole.union(single), "repeats")

    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans):
            if not own.is_valid:
                kept.append(text)
                counts.append((len(text), 0, 0))
                continue
            first, last = (own.values.field(k).to_numpy() for k in (0, 1))
            depth = np.zeros(len(text) + 1, np.int32)
            np.add.at(depth, first, 1)
            np.add.at(depth, last + length, -1)
            inside = np.cumsum(depth[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~inside].tobytes())
            counts.append((len(text), int(inside.sum()), int((inside & ~np.append(False, inside[:-1])).sum())))
        counts = np.array(counts, np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(counts[:, k]) for k in range(3))],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])

    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    spans = found.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_name", name).join(spans, F.col("_name") == F.col("_doc"), "left").withColumn("_cut", cut(text, F.col("_spans")))
    return joined.select(*[c for c in docs.columns if c not in new], *[f"_cut.{c}" for c in new])
