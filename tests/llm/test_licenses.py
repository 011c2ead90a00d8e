"""License notices against a plain search, and notices with edits."""

import re

import pytest

from footfall.llm import licenses
from footfall.llm.queries import license_notices

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, n_words string, licenses int, label string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def phrase_places(text):
    """Every place of every phrase, by comparing words."""
    found, w = [], words(text)
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        found += [(label, i) for i in range(len(w)) if w[i:i + len(own)] == own]
    return sorted(found)


def places(row):
    return sorted((p.label, p.first) for p in row.licenses if p.cover == 1 and p.label not in licenses.NOTICES or p.last - p.first < 5)


def test_phrases_equal_a_plain_search(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert found.keys() == texts.keys()
    assert any(r.licenses for r in found.values())
    for doc, text in texts.items():
        assert found[doc].n_words == len(words(text))
        assert places(found[doc]) == phrase_places(text)


def test_odd_rows(spark):
    """NULLs, empty texts, repeated rows, a long unbroken run, overlapping and repeated phrases,
    letters that only look like ASCII when lower-cased, and clashing column names."""
    texts = ["CC BY cc-by, CC  BY-SA", "", None, "x" * 2_000_000, "All Rights\nReserved", "all rights un reserved", "CC",
             "PUBLIC DOMAIN; public Komain", "cc by " * 5_000, "general public license"]
    rows = [(i, t, "n", 3, None) for i, t in enumerate(texts)] + [(0, texts[0], "n", 3, None), (None, texts[0], None, None, "z")]
    found = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id or 0]
        assert (r.n_words, places(r)) == (len(words(text)), phrase_places(text))
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices_survive_edits(spark):
    """A quoted notice counts with a few words added or lost, but not when half of it is gone."""
    own = licenses.NOTICES["mit"].split()
    edited = own[:12] + ["really", "quite"] + own[12:30] + own[31:]
    docs = spark.createDataFrame([(1, "before " + " ".join(edited) + " after"), (2, " ".join(own[:20])), (3, " ".join([*own, *own]))],
                                 "doc_id long, text string")
    found = {r.doc_id: [p for p in r.licenses if p.label == "mit"] for r in licenses.find_licenses(docs).collect()}
    assert [len(found[i]) for i in (1, 2, 3)] == [1, 0, 2]
    assert found[1][0].first == 1 and 0.7 <= found[1][0].cover < 1


def test_document_report(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    base = {"cc-by", "gpl", "reserved"}
    for r in license_notices(spark, f"{data_dir}/sf0.001").collect():
        all_places = phrase_places(texts[r.doc_id])
        own = [i for label, i in all_places if label in base]
        assert (r.n_base, r.first_word, r.last_word) == (len(own), min(own, default=None), max(own, default=None))
        assert r.base_labels == ",".join(sorted({x for x, _ in all_places} & base))
        assert set(r.labels.split(",")) >= {x for x, _ in all_places} and 0 <= r.score <= 1


@pytest.mark.parametrize("label", licenses.NOTICES)
def test_every_notice_is_longer_than_its_grams(label):
    assert len(words(licenses.NOTICES[label])) > licenses.NOTICE_GRAM + licenses.MAX_SHIFT
