"""Very long unbroken strings take linear time, and patterns keep their matches.  All strings are made up."""

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from footfall.llm import pii, secrets, toxicity

SIZE = 5_000_000
RUNS = {"letters": "x" * SIZE, "digits": "1" * SIZE, "zeros": "0" * SIZE, "base64": "aB3_" * (SIZE // 4), "dots": "1." * (SIZE // 2)}

UNBROKEN = ("letters", "digits", "zeros", "base64")


@pytest.mark.parametrize("name", RUNS)
def test_secrets_and_toxicity_read_long_runs_once(name):
    start = time.monotonic()
    secrets.find_secrets(f"token {RUNS[name]} a@b.c")
    toxicity.strength(f"{RUNS[name]} a@b.c", toxicity.Lexicon({"abc": 1.0}, ("trash can",)).automaton())
    assert time.monotonic() - start < 60


def test_personal_data_reads_long_runs_once(spark):
    start = time.monotonic()
    docs = spark.createDataFrame([(i, f"me@example.org {RUNS[run]} [at] you@example.org") for i, run in enumerate(UNBROKEN)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans if s.kind == "email"] for r in pii.find_personal_data(docs.repartition(4)).collect()}
    assert [len(found[i]) for i in range(len(UNBROKEN))] == [2] * len(UNBROKEN)
    assert time.monotonic() - start < 240


def test_addresses_equal_the_plain_patterns(spark):
    """Random strings of the characters that matter; some matches directly follow others."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(2)
    texts = ["a@b.c_d@e.f", "x a@b.c%d@e.f@g.h", *("".join(rng.choices("a1.@_- ", (3, 4, 4, 2, 1, 1, 1), k=40)) for _ in range(2_000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", *[F.regexp_extract_all("text", F.lit(pii.PATTERNS[k]), F.lit(0)).alias(k) for k in plain]).collect()
    for r in found:
        for kind, pattern in plain.items():
            assert r[kind] == [m[0] for m in re.finditer(pattern, texts[r.doc_id])], texts[r.doc_id]


def test_exceptions_silence_the_words_inside_them():
    lexicon = toxicity.Lexicon({"trash": 1.0, "can": 1.0}, ("trash can", "can do"))
    strength = lambda text: round(toxicity.strength(text, lexicon.automaton()) * (1 + math.log1p(len(text) / 1000)))
    assert [strength(t) for t in ("trash", "trash can", "trash can do", "can trash can", "trash candy")] == [1, 0, 0, 1, 2]
    assert strength("trash can " * 100_000) == 0
