"""The corpus pipeline on small made-up tables, stage by stage and as a whole."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "This line stands in several of the documents"
PASSAGE = "which of these seven rivers crosses the old border twice before noon"


def _prose(seed, size=60):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.randrange(400)}" for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Clean texts and one case for each stage.  The insults ('blargface') are made up."""
    texts = {i: _prose(i) for i in range(1, 61)}
    for i in (2, 3, 4):
        texts[i] += f"\n{NOTICE}\n{_prose(500 + i, 8)}"
    texts[5] += f" {PASSAGE} {_prose(505, 8)}"
    texts |= {100 + i: " ".join(f"{_prose(100 * i + k, 4)} you blargface" for k in range(6)) for i in range(20)}
    texts |= {200: texts[1] + " indeed", 201: texts[1], 300: None, 301: ""}
    made = [(i, t, "en", "web" if i % 4 else "books", len(t or "")) for i, t in texts.items()]
    return made + [(302, _prose(302), None, None, None), (303, _prose(303), "en", "web", 1), (303, _prose(303), "en", "web", 1),
                   (None, _prose(304), "en", "web", 1)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(1, 41)] + [(100 + i, 0, 1) for i in range(12)] + [(None, None, None), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


CLEAN = {*range(1, 61), 200, 201, 300, 301, 302, 303, None}


@pytest.mark.parametrize("stage, left", [
    ("toxicity", CLEAN),
    ("line dedup", CLEAN | {*range(100, 120)}),
    ("n-gram Jaccard join", (CLEAN | {*range(100, 120)}) - {200, 201}),
    ("benchmark decontamination", (CLEAN | {*range(100, 120)}) - {5}),
    ("mixing sources to target weights", CLEAN | {*range(100, 120)}),
])
def test_stage_keeps_all_but_its_own_cases(spark, tables, stage, left):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert kept.columns[:5] == docs.columns
    found = [r.doc_id for r in kept.select("doc_id").collect()]
    assert set(found) == left
    assert found.count(303) == 2 and len(found) == len(left) + 1


def test_repeated_line_stays_in_its_last_document(spark, tables, rows):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, tables).where("doc_id < 60").collect()}
    for i, text, *_ in rows[:59]:
        assert kept[i].text == (text.replace(f"{NOTICE}\n", "") if i in (2, 3) else text)
        assert kept[i].n_chars == len(kept[i].text)


def test_whole_run(spark, tables):
    """Every clean document is in the mix, with as many blocks as copies."""
    mix = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in mix} == CLEAN - {5, 200, 201}
    assert all(r.copies == len(r.blocks) > 0 for r in mix)


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
