"""Corpus operators against brute-force versions and on small tables with odd rows."""

import base64
import hashlib
import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import (decontamination, fingerprints, html_extraction, line_dedup, mixing, near_duplicates, pii, repeats,
                          secrets, toxicity)

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, source string, n_lines string, spans string, shard int"


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "source")


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and long texts, repeated rows and ids, clashing column names."""
    line = "a line that several documents share"
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(1, line, "a"), (2, f"{line}\nown words of the second", "a"), (3, f"  {line.upper()}  ", None), (3, "other text", "b"),
            (None, line, "a"), (4, None, "b"), (5, "", None), (6, long, "b"), (6, long, "b"), (None, None, None)]
    return spark.createDataFrame([(*r, "x", "y", 7) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_benchmark_windows(spark, documents, texts, data_dir):
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    found = {int(r.id): r for r in decontamination.find_windows(decontamination.build_index(documents), items).collect()}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item in items.collect():
        w = words(item.text, pattern)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item.item_id))
    hits = 0
    for doc, text in texts.items():
        w, hit, ids = words(text, pattern), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    ids |= own
        assert (found[doc].n_words, sorted(found[doc].hit), found[doc]["items"]) == (len(w), sorted(hit), sorted(ids))
        hits += bool(hit)
    assert hits


def test_benchmark_proximity(spark):
    docs = spark.createDataFrame([(1, "x one two gap three four y"), (2, "one then nothing"), (3, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    index = decontamination.build_index(docs)
    hit = lambda slack: {r.id for r in decontamination.find_windows(index, items, slack=slack).collect() if r.hit}
    assert hit(0) == {"3"}
    assert hit(1) == {"1", "3"}


def test_repeated_lines(documents, texts):
    found = {r.doc_id: r for r in line_dedup.dedup_lines(documents).collect()}
    key = lambda x: k if len(k := x.strip(" \t\n\x0b\x0c\r").translate(LOWER)) >= 20 else None
    held, last = Counter(), {}
    for doc, text in texts.items():
        for k in {key(x) for x in text.split("\n")} - {None}:
            held[k] += 1
            last[k] = max(doc, last.get(k, doc))
    for doc, text in texts.items():
        kept = [x for x in text.split("\n") if not (key(x) and held[key(x)] >= 3 and last[key(x)] != doc)]
        assert found[doc].text == "\n".join(kept)
        assert found[doc].n_dropped == text.count("\n") + 1 - len(kept)


def test_perfect_hash_is_minimal():
    import numpy as np

    keys = line_dedup.mixed(np.arange(20_000, dtype=np.uint64)).reshape(-1, 2)
    _, _, number = line_dedup.perfect_hash(keys)
    assert sorted(number) == list(range(10_000))


def _groups(texts):
    sets = {}
    for doc, text in texts.items():
        w = words(text, r"[^\x20\x09-\x0D]+")
        sets[doc] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return sets, group


def test_near_duplicates(documents, texts):
    found = {r.id: (r.n_shingles, r.component) for r in near_duplicates.link_documents(documents).collect()}
    sets, group = _groups(texts)
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in texts}
    assert any(group[d] != d for d in texts)


def test_near_duplicates_at_the_threshold(spark):
    """Small sets with exactly and just under three quarters in common, and a chain of edits."""
    word = lambda *ids: " ".join(f"w{i}" for i in ids)
    texts = {1: word(*range(8)), 2: word(*range(7)), 3: word(*range(100, 107)), 4: word(*range(100, 105), 9, 8),
             5: "one two", 6: "ONE  two", 7: "two one"}
    for step in range(8):
        texts[10 + step] = " ".join(f"e{i}" if i >= 12 * step else f"f{i}" for i in range(400))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.id: r.component for r in near_duplicates.link_documents(docs).collect()}
    assert found == _groups(texts)[1]
    assert found[2] == 1 and found[6] == 5 and found[7] == 7 and found[17] == 10


def test_link_of_medium_sets(spark):
    """Sets of 47 and 62 shingles; the 15 more fall on every part of sixteen that the others fill."""
    short = " ".join(f"w7735x{k}" for k in range(51))
    docs = spark.createDataFrame([(1, short), (2, short + " " + " ".join(f"v936x{k}" for k in range(15)))], "doc_id long, text string")
    assert {(r.id, r.n_shingles, r.component) for r in near_duplicates.link_documents(docs).collect()} == {(1, 47, 1), (2, 62, 1)}


def test_common_phrase_brings_no_unlike_documents_together(spark):
    import numpy as np
    import pyarrow as pa

    texts = pa.array([f"all rights reserved by us {' '.join(f'w{i}x{k}' for k in range(i % 20))}" for i in range(5, 500)])
    sets = [s.view(np.int64) for s in near_duplicates.shingle_sets(texts) if s.size > 3]
    counts = near_duplicates._shingle_counts(spark.createDataFrame([(s.tolist(),) for s in sets], "shingles array<long>"))
    met = Counter(x for names in near_duplicates.rarest(pa.array(sets, pa.list_(pa.int64())), counts).to_pylist() for x in names)
    assert max(met.values()) == 1


def test_shared_notice_costs_linear_work(spark, monkeypatch):
    """Unlike documents with a long common notice, and a near copy of every fiftieth one."""
    compared = []
    block_pairs = near_duplicates._block_pairs

    def counted(members, block):
        groups = members.groupBy("part", "component").count().groupBy("part").agg(F.sum("count").alias("n"), F.sum(F.col("count") ** 2).alias("own"))
        compared.append(groups.agg(F.sum((F.col("n") ** 2 - F.col("own")) / 2)).first()[0] or 0)
        return block_pairs(members, block)

    monkeypatch.setattr(near_duplicates, "_block_pairs", counted)
    notice = " ".join(f"notice{k}" for k in range(104))
    for size in (500, 2000):
        texts = {i: f"{notice} " + " ".join(f"d{i}w{k}" for k in range(100)) for i in range(size)}
        texts |= {size + i: texts[i] + " and an end" for i in range(0, size, 50)}
        docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
        found = {r.id: r.component for r in near_duplicates.link_documents(docs).collect()}
        assert found == {i: i % size for i in texts}
    assert compared[1] <= 5 * max(compared[0], size)


def test_large_parts_are_compared_in_blocks(spark, monkeypatch):
    """One group of near copies, pairs of near copies and single texts around common phrases."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "FIRST_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "CROWD", 5)
    phrase = "one phrase that they all share "
    texts = {i: phrase * 2 + " ".join(f"g{k}" for k in range(60)) + f" end{i}" for i in range(40)}
    texts |= {100 + i: phrase + " ".join(f"p{i // 2}q{k}" for k in range(12)) + f" end{i}" for i in range(40)}
    texts |= {200 + i: phrase + " ".join(f"s{(i + k) // 3}" for k in range(i % 6)) for i in range(40)}
    found = {r.id: r.component for r in near_duplicates.link_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert found == _groups(texts)[1]

    # every pair of members from different groups shares a cell, and none of them holds a whole part
    members = spark.createDataFrame([(7, i, 0 if i < 50 else i) for i in range(70)], "part long, id long, component long")
    cells = {}
    for r in near_duplicates._block_pairs(members, 10).collect():
        cells.setdefault(r.cell, []).append(r)
    met = Counter((x.id, y.id) for rows in cells.values() for x in rows for y in rows
                  if x.id < y.id and y.id >= 50 and (x.side != y.side or x.side == 0))
    assert met == {(x, y): 1 for y in range(50, 70) for x in range(y)}
    assert max(map(len, cells.values())) < 50


def test_repeated_bytes(spark):
    """Passages inside one text, across texts, over non-ASCII characters, and runs of one byte."""
    passage = "".join(f"é{i}-" for i in range(80))
    texts = {1: f"begin {passage} middle {passage} end", 2: f"x{passage[3:]}y", 3: "z" * 500, 4: "ab" * 99, 5: passage[:40], 6: None, 7: "ab" * 150}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(t[k:k + 200] for t in data.values() for k in range(len(t) - 199))
    for row in repeats.cut_repeats(docs).collect():
        text = data[row.doc_id]
        gone = {b for k in range(len(text) - 199) if seen[text[k:k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(row.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), sum(b - 1 not in gone for b in gone))


def test_fingerprints_follow_content():
    text = " ".join(str(i * i) for i in range(2000))
    import pyarrow as pa

    a, same, moved, half, other, none = fingerprints.fingerprints(pa.array(
        [text, text, "shift" + text, text[:len(text) // 2], " ".join(str(i * i) for i in range(5000, 7000)), None]))
    assert a == same and none == ""
    assert fingerprints.likeness(a, moved) > 0.95
    assert 0.3 < fingerprints.likeness(a, half) < 0.7
    assert fingerprints.likeness(a, other) < 0.1


def test_every_large_id_has_a_next_text(spark):
    ids = [2**63 - 1 - 97 * i for i in range(300)] + [-(2**62) + i for i in range(100)]
    docs = spark.createDataFrame([(id_, f"text {id_} " * 3) for id_ in ids], "doc_id long, text string")
    texts, order = {r.doc_id: r.text for r in docs.collect()}, sorted(ids, reverse=True)
    found = {r.id: r.edited_sha256 for r in fingerprints.compare_with_edits(docs).collect()}
    half = {id_: len(text) // 2 for id_, text in texts.items()}
    assert found == {a: hashlib.sha256((texts[a][:len(texts[a]) - half[a]] + texts[b][:half[a]]).encode()).hexdigest()
                     for a, b in zip(order, order[1:] + order[:1])}


def test_toxicity_lexicon(spark):
    """Made-up insults ('blarg...') are learned; disguised ones are found; exceptions are silent."""
    rows = [(i, f"some plain words {i} " + (f"you blarg{'abcde'[i % 5]} there" if i % 4 == 0 else "are here"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.select("doc_id", "text").where("doc_id < 300"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), lexicon).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scored)
    automaton = lexicon.automaton()
    assert toxicity.strength("what an 1d10t", automaton) > 0 and toxicity.strength("аn idiоt", automaton) > 0
    assert toxicity.strength("put it in the trash can", automaton) == 0 < toxicity.strength("this is trash", automaton)


def test_mixture(spark):
    rows = [(i, "word " * (i % 7 + 1), "big" if i % 10 else f"small{i % 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, evenness=0.6, max_repeats=50).collect()
    assert len(mixed) == 3000 and all(r.copies == len(r.blocks) and 0 <= min(r.blocks) and max(r.blocks) < 100 for r in mixed)
    tokens, taken = Counter(), Counter()
    for r in mixed:
        tokens[r.source] += r.tokens
        taken[r.source] += r.tokens * r.copies
    entropy = lambda c: -sum(v / sum(c.values()) * math.log(v / sum(c.values())) for v in c.values())
    target = entropy(tokens) + 0.6 * (math.log(len(tokens)) - entropy(tokens))
    assert abs(entropy(taken) - target) < 0.02
    limited = mixing.mix_sources(docs, evenness=1.0, max_repeats=2.0).collect()
    assert max(r.copies for r in limited) <= 2


def test_page_text(spark):
    page = lambda i, extra="": (f'<html><body><nav><a>Menu</a></nav><div class="box">Same on all pages</div>{extra}<article><header><h1>Title {i}</h1></header>'
                                f"<p>Fish &amp; chips\n {i}<br>more<p>last <b>bold</b></p><div class='comments'><p>reader</p></div></article><footer>end</footer>")
    pages = [(i, f"http://a.org/{i}", page(i)) for i in range(5)] + [(8, None, None), (9, "http://b.org", "<p>loose &lt; text<script>x = '<p>no</p>'")]
    found = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\nFish & chips {i} more\nlast bold" for i in range(5)}, 8: "", 9: "loose < text"}


def test_text_after_scripts_is_kept():
    page = "<p>one</p><script>for(i=0;i<n;i++)f('i)</script><p>two</p><STYLE>a<b{}</Style ><p>three</p><script>if(a<b)"
    assert [text for _, _, text in html_extraction.blocks(page)] == ["one", "two", "three"]


def test_secrets():
    """All credentials here are made up for the test."""
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    key = base64.b64encode(b"\x30\x82\x01\x04" + b"\x02\x01\x00" + b"\x02\x81\xfe" + bytes(range(254))).decode()
    kinds = lambda text: [k for _, k, _ in secrets.find_secrets(text)]
    assert kinds('PassWord: "abc123"') == ["assign"] and kinds("password: abc") == []
    assert kinds("AKIA" + "A1" * 8) == ["access"] and kinds("0123456789abcdef" * 2) == ["hex"]
    assert kinds(f"{header}.e30.c2ln") == ["token"] and kinds(f"{'A' * 20}.e30.c2ln") == []
    assert kinds(f"x {key} y") == ["der_key"] and kinds(f"x {key[:-8]} y") == []
    assert secrets.find_secrets("é secret=hunter22") == [(2, "assign", 17)]


def test_personal_data(spark):
    """All personal data here is made up for the test."""
    text = "é a.b@mail.example.com 10.0.0.255 10.0.0.256 and 4111 1111 1111 1111 or 4111111111111112 +1 (555) 010-9999"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans if s.kind in pii.BASE] for r in pii.find_personal_data(docs).collect()}
    assert found[1] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[2] == found[3] == []


def test_personal_data_in_long_runs(spark):
    """Made-up texts with one run of tens of thousands of digits or labels, and an address after it."""
    runs = ["0 1 " * 15_000, "a@b" + ".c" * 30_000, "a (at) b" + " (dot) c" * 30_000]
    docs = spark.createDataFrame([(i, f"{run}; 10.0.0.1") for i, run in enumerate(runs)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert all(("ip", len(run) + 2, len(run) + 10) in found[i] for i, run in enumerate(runs))
    assert ("email", 0, len(runs[1])) in found[1]


def test_threshold_covers_all_spans_not_trained_on(spark, monkeypatch):
    """Made-up numbers; a stand-in for the trees notes which spans it is given."""
    given = []

    class Trees:
        def __init__(self, **settings):
            pass

        def fit(self, rows):
            given.append({r.value for r in rows.where("checked").collect()})
            return self

        def transform(self, rows):
            given.append({r.value for r in rows.where("checked").collect()})
            return rows.withColumn("probability", F.col("features"))

    monkeypatch.setattr(pii, "GBTClassifier", Trees)
    monkeypatch.setattr(pii, "MAX_TRAINING", 100)
    spans = spark.createDataFrame([(f"{i}-{i}", "", "", i % 2 == 0) for i in range(400)], "value string, before string, after string, checked boolean")
    pii._judged(spans)
    learned, unseen = given[:2]
    assert learned and not learned & unseen and learned | unseen == {f"{i}-{i}" for i in range(0, 400, 2)}


OPERATORS = {
    "decontamination": lambda d: decontamination.find_windows(
        decontamination.build_index(d), d.select(d.doc_id.alias("item_id"), d.text).where("item_id = 1")),
    "line_dedup": line_dedup.dedup_lines,
    "near_duplicates": near_duplicates.link_documents,
    "keep_first": near_duplicates.keep_first,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_lexicon(d, d.selectExpr("doc_id", "1 as toxic"))),
    "mixing": mixing.mix_sources,
    "fingerprints": fingerprints.compare_with_edits,
    "repeats": repeats.cut_repeats,
    "html": lambda d: html_extraction.extract_text(d, "doc_id", "source", "text", "main"),
    "pii": pii.find_personal_data,
    "secrets": lambda d: d.select(secrets.secret_spans(d.text).alias("spans")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(name, odd, empty):
    kept = OPERATORS[name](odd).count()
    assert kept == (odd.count() if name != "keep_first" else kept) and kept >= 8 - 2 * (name == "keep_first")
    assert OPERATORS[name](empty).count() == 0
