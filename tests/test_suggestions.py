"""Suggestions against a plain count, with hubs that many users share and that lead everywhere."""

import random
from collections import Counter, defaultdict

import pytest

from footfall.operators import suggest as suggest_module
from footfall.operators.suggest import suggest
from footfall.plans.suggestions import friend_suggestions


def best(links, onward, known, weight, k):
    """Items by votes, weight and id for each user, from sets of neighbours and items."""
    found = set()
    for user, via in links.items():
        votes = Counter(i for v in via for i in onward.get(v, ()) if i not in known.get(user, ()))
        order = sorted(votes, key=lambda i: (-votes[i], -weight.get(i, 0), i))[:k]
        found |= {(user, n + 1, i, votes[i]) for n, i in enumerate(order)}
    return found


def pairs(sets):
    return [(a, b) for a, each in sets.items() for b in each]


@pytest.mark.parametrize("max_paths", [0, 150, 10**9])
def test_friends_of_friends(spark, max_paths):
    """User 7 and 8 are followed by most users and follow most back; loops, NULLs and repeats."""
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    edges += [(i, 7) for i in range(50)] + [(7, i) for i in range(0, 60, 2)] + [(i, 8) for i in range(30, 60)] + [(8, i) for i in range(40)]
    edges += edges[:20] + [(3, 3), (70, 7)]
    rows = spark.createDataFrame([*edges, (4, None)], "aid long, bid long")
    friends = defaultdict(set)
    for a, b in edges:
        if a != b:
            friends[a].add(b)
    want = best(friends, friends, {a: b | {a} for a, b in friends.items()}, {}, 10)
    assert {tuple(r) for r in friend_suggestions(rows, max_paths=max_paths).collect()} == want


@pytest.mark.parametrize("max_paths", [20, 10**9])
def test_weights_break_ties(spark, max_paths):
    rng = random.Random(2)
    links = {u: {v for v in range(100, 112) if rng.random() < 0.4} for u in range(40)}
    onward = {v: {i for i in range(30) if rng.random() < (0.9 if v == 100 else 0.15)} for v in range(100, 112)}
    known = {u: {i for i in range(30) if rng.random() < 0.2} for u in range(40)}
    weight = {i: rng.randrange(3) for i in range(25)}
    frame = lambda rows, names: spark.createDataFrame(rows, names)
    got = suggest(frame(pairs(links), "user long, via long"), frame(pairs(onward), "via long, item long"),
                  frame(pairs(known), "user long, item long"), 4, frame([*weight.items()], "item long, weight long"), max_paths)
    assert {tuple(r) for r in got.collect()} == best(links, onward, known, weight, 4)


def test_few_counted_items_are_stored_for_hubs(spark, monkeypatch):
    """Everybody follows one hub.  Their other neighbours agree on a few items and differ in
    many: those can't be among the best, so they are counted but not stored."""
    links = {u: {0, *range(1, 6)} for u in range(100, 140)}
    onward = {0: set(range(400)), **{v: {*range(4), *range(v * 1000, v * 1000 + 200)} for v in range(1, 6)}}
    frame = lambda sets, names: spark.createDataFrame(pairs(sets), names)
    stored, keep = [], suggest_module.reliable_checkpoint

    def counted(df):
        made = keep(df)
        stored.append(made.count())
        return made

    monkeypatch.setattr(suggest_module, "reliable_checkpoint", counted)
    got = suggest(frame(links, "user long, via long"), frame(onward, "via long, item long"), frame({100: {0}}, "user long, item long"), 3, max_paths=12_000)
    assert {tuple(r) for r in got.collect()} == best(links, onward, {100: {0}}, {}, 3)
    assert max(stored) < 40 * 5 * 200 / 10
