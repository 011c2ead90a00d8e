"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
import pytest

from footfall.llm import hard_negatives
from footfall.llm.hard_negatives import mine_negatives, packed_products, products

SCHEMA = "id long, label long, vector array<double>, rank string, score string"


def plain_search(rows, is_anchor, scale=256):
    """All rows sorted by score for every anchor, in Python's integers."""
    usable = {i: (label, [math.floor(scale * x) for x in v]) for i, label, v, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in filter(is_anchor, usable):
        score = {i: sum(x * y for x, y in zip(usable[a][1], v)) for i, (_, v) in usable.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        same = [i for i in order if usable[i][0] == usable[a][0] and i != a][:5]
        for p in same:
            hard = [i for i in order if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            found |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(hard)}
    return found


def mined(spark, rows, is_anchor, **options):
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    anchors = spark.createDataFrame([(*r, "x", "y") for r in rows if r[0] is not None and is_anchor(r[0])], SCHEMA)
    return [tuple(r) for r in mine_negatives(vectors, anchors, **options).collect()]


def test_equals_plain_search_on_odd_rows(spark):
    """Ties, equal vectors, repeated rows, NULLs, NaN, infinities, short, empty and very large vectors."""
    rng = random.Random(5)
    rows = [(i, i % 3, [rng.randrange(-4, 9) / 8 for _ in range(6)]) for i in range(120)]
    rows += [(200 + i, i % 2, [0.5, 0.25, 0.5, 0.0, 0.0, 1.0]) for i in range(20)]
    rows += [(300, None, [1.0] * 6), (301, 1, None), (302, 1, [1.0, None]), (303, 2, [math.nan] * 6), (304, 2, [math.inf] * 6),
             (None, 1, [1.0] * 6), (305, 1, [0.9, 0.9]), (306, 2, []), (310, 1, [3e6] * 6), (311, 2, [2e6] * 6), (312, 0, [-5e5] * 6)]
    is_anchor = lambda i: i % 10 == 0
    found = mined(spark, rows + rows[:15], is_anchor)
    assert len(found) == len(set(found))
    assert set(found) == plain_search(rows, is_anchor)


def test_many_sections_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "SECTION_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "MIN_BLOCKS", 1)
    monkeypatch.setattr(hard_negatives, "TILE", 8)
    rng = random.Random(6)
    rows = [(i, i % 2, [rng.random() for _ in range(4)]) for i in range(60)]
    assert set(mined(spark, rows, lambda i: i % 3 == 0)) == plain_search(rows, lambda i: i % 3 == 0)


def test_empty_tables(spark):
    assert mined(spark, [], lambda i: True) == []
    assert mined(spark, [(1, 1, [1.0])], lambda i: False) == []


@pytest.mark.parametrize("size", [1, 100, 4_000, 10**6, 10**12])
def test_packed_products_are_exact(size):
    rng = random.Random(size)
    draw = lambda n: [[rng.randrange(-size, size + 1) for _ in range(7)] for _ in range(n)]
    a, r = draw(5), draw(11)
    exact = [[sum(x * y for x, y in zip(p, q)) for q in r] for p in a]
    limit = np.iinfo(np.int64).max
    expected = [[max(-limit, min(limit, x)) for x in line] for line in exact]
    for multiply in (packed_products, products):
        assert multiply(np.array(a, float), np.array(r, float)).tolist() == expected
