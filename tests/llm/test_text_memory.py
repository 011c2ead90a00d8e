"""Text passes need little memory besides the texts, however long these are."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.line_dedup import _lines_to_drop, build_index
from footfall.llm.near_duplicates import shingle_sets
from footfall.llm.text_arrays import NOT_SPACE, SpanHashes, word_hashes


def _text(seed, words):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, words))


@pytest.mark.parametrize("texts", [[_text(i, 250) for i in range(1000)], [_text(0, 250_000)]], ids=["many", "one long"])
def test_hashing_words_takes_bounded_memory(texts):
    column = pa.array(texts)
    tracemalloc.start()
    shingle_sets(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_word_hashes_do_not_depend_on_their_place():
    """Also for words beyond the bytes that are hashed at a time."""
    texts = ["One two", None, "", _text(1, 60_000), "x" * 600_000 + " TWO one", "  "]
    hashes, at = word_hashes(pa.array(texts), NOT_SPACE)
    words = [(t or "").lower().split() for t in texts]
    assert np.diff(at).tolist() == [len(w) for w in words]
    expected = []
    for word in (w for own in words for w in own):
        data = np.frombuffer(word.encode(), np.uint8)
        expected.append(int(SpanHashes(data).of(np.array([0]), np.array([data.size]))[0]))
        if len(expected) > 2000:
            break
    assert hashes[:len(expected)].tolist() == expected
    assert hashes[at[4] + 1:at[5]].tolist() == hashes[[1, 0]].tolist()


def test_line_lookup_needs_one_python_worker_for_each_task(spark, capsys):
    """Lines are packed in a stage of their own, not in the tasks that look them up."""
    line = "a line that all three documents hold"
    docs = spark.createDataFrame([(i, f"{line}\nshort {i}") for i in range(3)], "id long, text string")
    lost = _lines_to_drop(docs, *build_index(docs), 20)
    lost.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted((r.id, len(r.lines)) for r in lost.collect()) == [(0, 1), (1, 1)]
