"""Toxicity scores from a weighted lexicon.

Texts are folded first: compatibility forms, letters of other scripts that look Latin and
digits used as letters become plain lower-case letters.  An Aho-Corasick automaton then
finds all lexicon stems in one pass; a stem counts where a word begins.  Exception phrases
are matched by the same pass and silence the stems inside them.  The summed weights are
divided by a slowly growing function of the text's length, and a logistic curve turns the
result into a score from 0 to 1.

``learn_lexicon`` finds stems and weights from labelled documents.  It picks stems one by
one, each time the one that explains most toxic documents that are still unexplained, so
words that merely occur in the same documents are not picked up.

NULL and empty texts score like any text without a match.  Repeated rows are scored alike.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a lexicon is learned from; more are sampled down to about this many.
MAX_LABELLED = 12_000

#: Common English insults, known before any labels are seen.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting",
           "clown", "imbecile", "dumbass", "bastard", "asshole", "bitch", "retard", "scumbag", "degenerate")

#: Phrases in which an insult is a plain word.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "clownfish",
              "pond scum", "degenerate matter", "degenerate case")

#: Cyrillic and Greek letters, and the Latin letters they look like.
_LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝһαβεικνορτυχγω", "abekmhopctyxijsdqwhabeiknoptuxyw"))
_FOLDED = str.maketrans(_LOOKALIKES | {"i": "l", "|": "l", "ı": "l"})
_AS_LETTERS = str.maketrans("013457@$!", "oleastasl")
_DISGUISED = re.compile(r"(?<=[^\W\d_])[013457]+|(?<![013457])[013457]++(?=[^\W\d_])|(?<=[^\W\d_])[@$!]+(?=[^\W\d_])")
_WORDS = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """Lower-case letters only where other characters stand for them; ``i`` and ``l`` are one."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    text = text.lower().translate(_FOLDED)
    return _DISGUISED.sub(lambda m: m.group().translate(_AS_LETTERS), text)


@dataclass
class Lexicon:
    """Folded stems with their weights, folded exception phrases, and the score's curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.5
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found


def strength(text: str, automaton: ahocorasick.Automaton) -> float:
    """The weights found in ``text``, normalised by its length."""
    text = fold(text)
    hits, silent = [], []
    for end, (size, weight) in automaton.iter(text):
        start = end - size + 1
        if start and text[start - 1].isalnum():
            continue
        if weight:
            hits.append((start, end, weight))
        elif not text[end + 1:end + 2].isalnum():
            silent.append((start, end))
    silent.sort()
    starts, reach = [a for a, _ in silent], [*accumulate((b for _, b in silent), max)]
    # the exceptions that begin no later than a hit silence it if one of them reaches its end
    total = sum(w for s, e, w in hits if not ((n := bisect_right(starts, s)) and reach[n - 1] >= e))
    return total / (1 + math.log1p(len(text) / 1000))


def _stems(text: str) -> set[str]:
    found = set()
    for word in set(_WORDS.findall(text)):
        found.update(word[:k] for k in range(min(4, len(word)), min(len(word), 16) + 1))
    return found


def fit(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """The lexicon of labelled texts; copies of a text count once."""
    labelled = {fold(t): bool(y) for t, y in zip(texts, toxic)}
    bad = [t for t, y in labelled.items() if y]
    good = [t for t, y in labelled.items() if not y]
    least = max(3, len(bad) // 200)
    seen: dict[str, list[int]] = defaultdict(list)
    for i, text in enumerate(bad):
        for stem in _stems(text):
            seen[stem].append(i)
    seen = {s: docs for s, docs in seen.items() if len(docs) >= least}
    clean = dict.fromkeys(seen, 0)
    for text in good:
        for stem in _stems(text) & seen.keys():
            clean[stem] += 1
    odds = lambda s: math.log((len(seen[s]) + 0.5) / (len(bad) + 1)) - math.log((clean[s] + 0.5) / (len(good) + 1))
    weights = {fold(s): 5.0 for s in INSULTS}
    open_docs = {i for i, t in enumerate(bad) if not any(s in weights for s in _stems(t))}
    # the gain of a stem only shrinks, so the top of the heap is right once it is up to date
    heap = [(-len(docs), -len(s), s) for s, docs in seen.items() if odds(s) > 3]
    heapq.heapify(heap)
    while heap and len(open_docs) >= least:
        gain, size, stem = heapq.heappop(heap)
        now = len(open_docs.intersection(seen[stem]))
        if now < least:
            continue
        if now < -gain:
            heapq.heappush(heap, (-now, size, stem))
            continue
        weights[stem] = odds(stem)
        open_docs.difference_update(seen[stem])
    lexicon = Lexicon(weights, tuple(fold(p) for p in EXCEPTIONS))
    automaton = lexicon.automaton()
    x = np.array([strength(t, automaton) for t in labelled])
    y = np.array([*labelled.values()], float)
    if 0 < y.sum() < len(y):
        lexicon.slope, lexicon.offset = _curve(x, y)
    return lexicon


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """A ridge-damped logistic fit of labels on strengths, by Newton's method."""
    design, coef = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ coef, -30, 30)))
        gradient = design.T @ (p - y) + 0.05 * coef
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2), gradient)
        coef -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(coef[0]), float(coef[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """The lexicon of ``docs`` (doc_id, text) whose toxicity ``labels`` (doc_id, toxic) state.

    With more than ``max_labelled`` labels, a fixed pseudo-random sample of about that
    many is used.  Without labels, the lexicon is the built-in one.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        found = fit(group["text"].tolist(), group["_toxic"].to_numpy())
        return pd.DataFrame({"stems": [[*found.weights]], "weights": [[*found.weights.values()]],
                             "slope": [found.slope], "offset": [found.offset]})

    learned = rows.join(F.broadcast(sample), "doc_id").groupBy().applyInPandas(
        learn, "stems array<string>, weights array<double>, slope double, offset double").collect()
    exceptions = tuple(fold(p) for p in EXCEPTIONS)
    if not learned:
        return Lexicon({fold(s): 5.0 for s in INSULTS}, exceptions)
    row = learned[0]
    return Lexicon(dict(zip(row.stems, row.weights)), exceptions, row.slope, row.offset)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 (higher: likelier toxic)."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        automaton = lexicon.automaton()
        x = np.array([strength(t.as_py() or "", automaton) for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -30, 30))))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
