"""Benchmark passages in a corpus, found through a distributed positional index.

``build_index`` tokenises the corpus once and stores, for each segment of documents, the
positions of every term.  ``find_windows`` looks up windows of benchmark words: it starts
from the positions of the term that is rarest in the segment, shifts them to where the
window would begin, and keeps those at which every other term stands in its place too.
With ``slack`` a term may stand that many words off its place, which finds passages with
words swapped, added or removed.

Segments are small and independent, so no term or document forms a group of its own, and
a common word costs only its positions.  Benchmark windows are sent to the tasks in blocks
of bounded size, one pass over the index for each block.

NULL texts and texts without words have no windows and are never hit.  Repeated documents
and ids are kept as they come, each row with its own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored
from footfall.llm.text_arrays import WORD, slices, word_hashes

#: Benchmark words that one pass over the index looks up; more words make more passes.
BLOCK_WORDS = 2_000_000

_INDEX = "segment long, ids array<string>, words array<int>, terms binary, counts binary, positions binary"
_HITS = "segment long, row int, hit array<int>, items array<string>"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gap: int = 64) -> DataFrame:
    """The positional index of ``docs``: one row for each segment of documents.

    Word positions run through the whole segment, with ``gap`` unused ones after each
    document, so that a window of up to ``gap`` words never matches across two documents.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                terms, at = word_hashes(part.column(1), WORD)
                words = np.diff(at)
                place = np.arange(terms.size) + np.repeat(np.arange(words.size) * gap, words)
                order = np.argsort(terms, kind="stable")
                known, first = np.unique(terms[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([number], pa.int64()),
                    "ids": pa.array([part.column(0).to_pylist()], pa.list_(pa.string())),
                    "words": pa.array([words.tolist()], pa.list_(pa.int32())),
                    "terms": [known.tobytes()],
                    "counts": [np.diff(np.append(first, terms.size)).astype(np.int32).tobytes()],
                    "positions": [place[order].astype(np.int32).tobytes()],
                })
                number += 1

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(rows.mapInArrow(segments, _INDEX), "positions")


def item_windows(words: np.ndarray, size: int) -> np.ndarray:
    """All runs of ``size`` words; a shorter text with words is one window."""
    if words.size <= size:
        return words.reshape(1, -1) if words.size else words.reshape(0, 1)
    return np.lib.stride_tricks.sliding_window_view(words, size)


def _blocks(items: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items with their windows, a bounded number of words at a time."""
    block, words = [], 0
    for item, text in items.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        hashes, _ = word_hashes(pa.array([text], pa.string()), WORD)
        if hashes.size:
            block.append((item or "", item_windows(hashes, size)))
            words += hashes.size
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def _starts(window: np.ndarray, lists: list[np.ndarray], slack: int) -> np.ndarray:
    """Positions at which the window begins, from its terms' position lists."""
    rarest = min(range(len(lists)), key=lambda k: lists[k].size)
    found = lists[rarest] - rarest
    for k in sorted(range(len(lists)), key=lambda k: lists[k].size):
        if k == rarest:
            continue
        if not found.size:
            break
        at = np.searchsorted(lists[k], found + (k - slack))
        near = lists[k][np.minimum(at, lists[k].size - 1)]
        found = found[(at < lists[k].size) & (near <= found + (k + slack))]
    return found


def find_windows(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                 window: int = 10, slack: int = 0, gap: int = 64) -> DataFrame:
    """One row per indexed document: ``id``, ``n_words``, ``hit`` (word numbers inside any
    match) and ``items`` (sorted ids of the items that match)."""
    if window + slack > gap:
        raise ValueError("the index's gap must hold a window and its slack")

    def lookup(block):
        sizes = sorted({w.shape[1] for _, w in block})
        names = [name for name, _ in block]
        by_size = [(
            np.concatenate([w for _, w in block if w.shape[1] == size]),
            np.concatenate([np.full(len(w), i) for i, (_, w) in enumerate(block) if w.shape[1] == size]),
        ) for size in sizes]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    segment, words, terms, counts, positions = (batch.column(k)[row] for k in range(5))
                    words = np.array(words.as_py(), np.int64)
                    terms = np.frombuffer(terms.as_py(), np.uint64)
                    if not terms.size:
                        continue
                    ends = np.cumsum(np.frombuffer(counts.as_py(), np.int32), dtype=np.int64)
                    begins = ends - np.frombuffer(counts.as_py(), np.int32)
                    positions = np.frombuffer(positions.as_py(), np.int32).astype(np.int64)
                    offsets = np.concatenate([[0], np.cumsum(words + gap)])
                    found = []
                    for windows, owner in by_size:
                        at = np.minimum(np.searchsorted(terms, windows), terms.size - 1)
                        for w in np.flatnonzero((terms[at] == windows).all(axis=1)):
                            starts = _starts(windows[w], [positions[begins[t]:ends[t]] for t in at[w]], slack)
                            if starts.size:
                                found.append((starts, np.full(starts.size, owner[w]), np.full(starts.size, windows.shape[1])))
                    if not found:
                        continue
                    starts, owners, lengths = (np.concatenate(x) for x in zip(*found))
                    docs = np.searchsorted(offsets, starts + (starts < 0), side="right") - 1
                    for doc in np.unique(docs):
                        mine = docs == doc
                        own = starts[mine] - offsets[doc]
                        covered = np.unique(np.concatenate([np.arange(s, s + n) for s, n in set(zip(own.tolist(), lengths[mine].tolist()))]))
                        covered = covered[(covered >= 0) & (covered < words[doc])]
                        yield pa.RecordBatch.from_pydict({
                            "segment": pa.array([segment.as_py()], pa.int64()),
                            "row": pa.array([int(doc)], pa.int32()),
                            "hit": pa.array([covered.tolist()], pa.list_(pa.int32())),
                            "items": pa.array([[names[i] for i in np.unique(owners[mine])]], pa.list_(pa.string())),
                        })

        return search

    postings = index.select("segment", "words", "terms", "counts", "positions")
    hits = None
    for block in _blocks(items, item_col, text_col, window):
        part = stored(postings.mapInArrow(lookup(block), _HITS), "passages")
        hits = part if hits is None else hits.unionByName(part)
    documents = index.select("segment", F.posexplode(F.arrays_zip("ids", "words")).alias("row", "doc")).select(
        "segment", "row", F.col("doc.ids").alias("id"), F.col("doc.words").cast("long").alias("n_words"))
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    if hits is None:
        return documents.select("id", "n_words", none[0].alias("hit"), none[1].alias("items"))
    merged = hits.groupBy("segment", "row").agg(
        F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return documents.join(merged, ["segment", "row"], "left").select(
        "id", "n_words", F.coalesce("hit", none[0]).alias("hit"), F.coalesce("items", none[1]).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window.

    An id is contaminated if any row that has it is; rows without an id count as one.
    """
    found = find_windows(build_index(docs), items, window=window).where(F.size("hit") > 0)
    ids = found.select(F.col("id").alias("_hit_id")).distinct()
    return docs.join(ids, docs["doc_id"].cast("string").eqNullSafe(ids["_hit_id"]), "left_anti")
